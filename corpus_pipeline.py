"""Training data pipeline: language identification, deduplication, secret masking, source mixing and packing.

Every stage processes full texts of any length and returns an empty result for empty input. All stages but
the last preserve their input columns, regardless of name. A null id is treated like any other id.
"""

import logging
import math

from pyspark.sql import DataFrame, SparkSession

from rentroll.llm import language, mixing, near_duplicates, queries, secret_scan
from rentroll.operators.ranking import number_rows
from rentroll.sources.files import remove_temporary_folder
from rentroll.sources.scratch import scratch_folder, temporary_scratch

log = logging.getLogger(__name__)

MIXTURE = mixing.MixtureConfig()


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that cannot be identified as one of the corpus languages.

    Null texts, texts without letters and ties between languages are dropped. Duplicate rows are kept or
    dropped together. A null `lang` is filled with the detected language. If there are no labeled rows to
    train on, texts are kept as `und`.
    """
    return language.filter_identified_documents(
        docs, language.fit_language_model(docs.filter(~queries.is_held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the one with the smallest id, nulls last.

    Duplicate rows collapse to one. Each null text is its own cluster, and all empty texts share a cluster.
    """
    return near_duplicates.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all credentials except widely copied examples, and recompute `n_chars`.

    All rows are kept, including duplicates, and null or empty texts are unchanged. A null source does not
    count as the owner of a credential.
    """
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the corpus word count.

    Null sources form one group. Null and empty texts are dropped, and duplicate rows are sampled together.
    """
    return mixing.mix_documents(docs, MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into training sequences, placing copies of an upsampled document in different sequences.

    `sequence_id` is the training order: any contiguous range preserves the source mixture proportions.
    `draw` numbers the copies of a piece from 1, so (`doc_id`, `piece`, `draw`) is a unique key. A null or
    empty text yields only the end token. Pieces of equal length are packed in id order.
    """
    manifest = queries.packing_manifest(docs, lanes=math.ceil(MIXTURE.max_epochs))
    return number_rows(
        manifest, "draw", ["sequence_id", "offset"], within=["doc_id", "piece"]
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet for the next stage.

    Once a stage's output is written, its scratch tables and the previous stage's output are deleted. Input
    and output row counts are logged for each stage.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    rows_in, stage_dirs = docs.count(), []
    for name, stage in STAGES:
        stage_dirs.append(scratch_folder(spark))
        with temporary_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{stage_dirs[-1]}/{name}")
        if len(stage_dirs) > 1:
            remove_temporary_folder(spark, stage_dirs[-2])
        docs = spark.read.parquet(f"{stage_dirs[-1]}/{name}")
        log.info(
            "%s took in %d rows and gave out %d.",
            name,
            rows_in,
            rows_out := docs.count(),
        )
        rows_in = rows_out
    return docs
