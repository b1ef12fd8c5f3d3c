"""Helpers for building small test corpora. All texts, names and vectors are synthetic."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es or nt ea ti st ou ing".split(),
    "de": "sch ung keit ein ver ge be zu ach ie tz pf ä ö ü lich heit ber".split(),
    "ru": "про ст ово ени ка ли но ра ть ый щи жд ом при ск ая".split(),
}
# Intermediate and output column names used by the operators, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = """key document verdict score node block epoch tokens rank kept lot mentions hex leaf position links
    digest tree note words weight place toxic restored""".split()
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
_EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def generate_text(seed: int, num_words: int = 120, language: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang[, source]]) rows, adding `n_chars` and `CONFLICTING_COLUMNS`."""
    df = _create_dataframe(
        spark,
        _DOCUMENTS_SCHEMA,
        [(*row, *("en", "web")[len(row) - 2 :]) for row in rows],
    )
    return df.withColumn("n_chars", F.length("text").cast("long"))


def embeddings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (vec_id, embedding[, label]) rows, adding `CONFLICTING_COLUMNS`."""
    return _create_dataframe(spark, _EMBEDDINGS_SCHEMA, [(*row, 0)[:3] for row in rows])


def isotropic_embeddings(spark: SparkSession, count: int, dim: int = 64) -> DataFrame:
    """Generate isotropic Gaussian vectors with a single label, so that no index can prune comparisons."""
    embedding = F.array(*(F.randn(seed * 1000) for seed in range(dim))).cast(
        "array<float>"
    )
    return spark.range(count).select(
        F.col("id").alias("vec_id"),
        embedding.alias("embedding"),
        F.lit(0).alias("label"),
    )


def write_corpus(output_dir: Path, **tables: DataFrame) -> str:
    """Write each table to `<name>.parquet` as job input and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def make_degenerate_vectors(first_id: int, dim: int) -> list[tuple]:
    padding = [1.0] * (dim - 1)
    vectors = [
        None,
        [],
        [0.0] * dim,
        [None, *padding],
        [np.nan, *padding],
        [np.inf, *padding],
        [-np.inf, *padding],
    ]
    return list(enumerate(vectors, first_id))


def _create_dataframe(
    spark: SparkSession, schema: pa.Schema, rows: list[tuple]
) -> DataFrame:
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.repartition(3).withColumns(
        {name: F.lit("theirs") for name in CONFLICTING_COLUMNS}
    )
