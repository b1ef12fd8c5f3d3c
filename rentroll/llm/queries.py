"""Jobs that run each operator with production settings on a directory of `documents`, `labels` and `embeddings`."""

import os
import warnings
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.llm import (
    collocations,
    embedding_duplicates,
    language,
    licenses,
    merkle,
    mixing,
    near_duplicates,
    neighbors,
    packing,
    pii,
    quality,
    secret_scan,
    tokens,
    toxicity,
)

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_SECRET_CONF = "spark.rentroll.surrogate.secret"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def nearest_neighbors(
    spark: SparkSession, source_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the `k` nearest neighbors of each vector whose ID is divisible by `query_every`, excluding itself."""
    embeddings_df = read_table(spark, source_dir, "embeddings")
    queries_df = embeddings_df.filter(F.col("vec_id") % query_every == 0)
    index = neighbors.build_index(embeddings_df)
    calibration = neighbors.calibrate(index, queries_df, k)
    neighbors_df = neighbors.search(index, queries_df, k, calibration.leaf_visits)
    return neighbors_df.withColumn("calibrated_recall", F.lit(calibration.recall))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's expected grade (toxic < junk < good) and flag those likely to be good."""
    documents = read_table(spark, source_dir, "documents")
    ratings_df = quality.grades_from_flags(read_table(spark, source_dir, "labels"))
    return quality.score_quality(
        documents, quality.fit_quality_model(documents, ratings_df), quality.GOOD
    )


def pseudonymized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the PII in each document's text with surrogates.

    Set `spark.rentroll.surrogate.secret` before sharing the result: the fallback key is public, so
    anyone could use it to confirm a guess at an original value.
    """
    secret = spark.conf.get(SURROGATE_SECRET_CONF, None)
    if not secret:
        warnings.warn(
            f"{SURROGATE_SECRET_CONF} is not set, so the surrogates are made with a public key.",
            stacklevel=2,
        )
    return pii.pseudonymize(
        read_table(spark, source_dir, "documents").select("doc_id", "text"),
        secret or "rentroll",
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return licenses.scan_licenses(read_table(spark, source_dir, "documents"))


def is_held_out() -> Column:
    """Return true for the 25% of documents whose labels are held out from classifier training."""
    return (_id_checksum() % 4).eqNullSafe(2)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identify each document's language with a model trained on the documents that are not held out."""
    documents = read_table(spark, source_dir, "documents")
    predictions_df = language.identify_languages(
        documents, language.fit_language_model(documents.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a temperature sampling schedule over the sources, the same size as the corpus."""
    return mixing.build_mixing_schedule(read_table(spark, source_dir, "documents"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return, per document, counts and a digest of its base-rule findings, and all its spans as `kind:start:end`.

    In addition to the base-rule matches, `spans` includes the value span of each live credential, with kind
    `live`. Each document is treated as a repository, and its source as the owner.
    """
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    kind_order = F.lit([*base_kinds, secret_scan.LIVE])

    def build_span(kind: Column, start: Column, end: Column) -> Column:
        formatted = F.concat_ws(":", kind, start.cast("string"), end.cast("string"))
        return F.struct(
            start.alias("start"),
            F.array_position(kind_order, kind).alias("kind"),
            formatted.alias("written"),
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(F.array_distinct(F.sort_array(spans)["written"]), ",")

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    base_spans = F.transform(
        filter_findings("kind", *base_kinds),
        lambda finding: build_span(finding.kind, finding.start, finding.end),
    )
    live_spans = F.transform(
        filter_findings("verdict", secret_scan.LIVE),
        lambda finding: build_span(
            finding.verdict, finding.value_start, finding.value_end
        ),
    )
    return secret_scan.scan_secrets(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.concat(base_spans, live_spans)).alias("spans"),
        (F.size(live_spans) > 0).alias("has_live"),
        (F.size(filter_findings("verdict", secret_scan.EXAMPLE)) > 0).alias(
            "has_example"
        ),
    )


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None, lanes: int = 1
) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum in place of its token IDs."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks_df = tokens.tokenize_into_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack_pieces(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        SEQUENCE_TOKENS,
        lanes=lanes,
    )


def packed_documents(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the packing manifest for all documents."""
    return packing_manifest(read_table(spark, source_dir, "documents"), tokenizer_dir)


def duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each vector to a near-duplicate cluster within its label, at a cosine similarity threshold of 0.98."""
    return embedding_duplicates.cluster_duplicate_embeddings(
        read_table(spark, source_dir, "embeddings")
    )


def duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return near_duplicates.cluster_near_duplicates(
        read_table(spark, source_dir, "documents")
    )


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each language's top 2000 collocations of two to five words, among those that occur at least 100 times."""
    return collocations.mine_collocations(read_table(spark, source_dir, "documents"))


def dataset_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a Merkle tree per language and verify each document's inclusion proof.

    To exercise tamper detection, a third of the documents are verified with A to Z lowercased in their text.
    """
    metadata_columns = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    text = F.col("text")
    tampered_leaf = merkle.leaf_digest(
        [*metadata_columns, F.translate(text, ascii_uppercase, ascii_lowercase)]
    )
    manifest = merkle.build_manifest(
        read_table(spark, source_dir, "documents"),
        merkle.leaf_digest([*metadata_columns, text]),
        note=F.when(_id_checksum() % 3 == 0, tampered_leaf),
    )
    root = F.lit(manifest.root).cast("string")
    proofs_df = merkle.build_inclusion_proofs(
        manifest.records, manifest.root, manifest.leaves
    ).select(
        "doc_id",
        "leaf",
        "subroot",
        root.alias("root"),
        merkle.combine_digests(F.flatten("proof.siblings")).alias("proof_sha256"),
        merkle.compute_root_from_proof(
            F.coalesce("note", "leaf"), F.col("proof")
        ).alias("folded_root"),
    )
    return proofs_df.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's toxicity probability after normalizing obfuscated words."""
    documents, labels_df = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    scored_df = toxicity.score_toxicity(
        documents,
        toxicity.fit_toxicity_model(documents, labels_df.filter(~is_held_out())),
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def _id_checksum() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary"))
