"""Helpers for adding intermediate columns to documents without colliding with their original columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def digest(text: Column) -> Column:
    """Return the SHA-256 hash of the text truncated to 128 bits, or null for null input."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def pack_document(documents: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a `document` struct and add `columns` alongside it, avoiding name collisions."""
    return documents.select(
        F.struct("*").alias("document"),
        *(value.alias(name) for name, value in columns.items())
    )


def unpack_document(
    packed_df: DataFrame, text: Column | None = None, **extra_columns: Column
) -> DataFrame:
    """Flatten the `document` struct created by `pack_document`.

    Passing `text` replaces the text and recomputes `n_chars` if present. Extra columns overwrite existing
    columns of the same name.
    """
    document = F.col("document")
    if text is not None:
        packed_df = packed_df.withColumn("new_text", text)
        document = document.withField("text", F.col("new_text"))
        document_schema = packed_df.schema["document"].dataType
        if "n_chars" in document_schema.names:
            document = document.withField("n_chars", F.length("new_text").cast("long"))
    for name, value in extra_columns.items():
        document = document.withField(name, value)
    return packed_df.select(document.alias("document")).select("document.*")
