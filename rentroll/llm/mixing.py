"""Temperature sampling: smooth the sources' token shares, then sample each source's budget from shuffled blocks.

A source's weight is its token share raised to an exponent, then normalized. An exponent of 1 preserves the
corpus distribution, and 0 weights all sources equally. This module uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentroll.llm.documents import pack_document, unpack_document
from rentroll.llm.settings import prepare_session
from rentroll.llm.words import UNSPACED_SCRIPT_RANGES
from rentroll.operators.combine import broadcast_if_small
from rentroll.sources.scratch import materialize

# Each pass over the sources evaluates every midpoint that this many bisection steps could reach.
_BISECTIONS_PER_PASS = 7
_BISECTION_PASSES = 3


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for the data mixture.

    The exponent is lowered until the weights' entropy reaches `target_entropy`, as a fraction of the
    entropy of uniform weights, or until a source would be read more than `max_epochs` times, whichever
    comes first. `budget` is the number of tokens to sample, as a multiple of the corpus token count.
    """

    target_entropy: float = 0.999
    max_epochs: float = 1.25
    budget: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "The budget must be positive, and no larger than max_epochs allows."
            )


def word_count() -> Column:
    """Return the default token count: whitespace-delimited words, or single characters in unspaced scripts."""
    spaced_count, mixed_count = (
        F.regexp_count("text", F.lit(pattern))
        for pattern in (r"\S+", rf"[^\s{UNSPACED_SCRIPT_RANGES}]+|\S")
    )
    # These checks are only an optimization: a multi-range character class is far slower than one enclosing range.
    has_unspaced = F.col("text").rlike(r"[\u0e00-\u9fff]") & F.col("text").rlike(
        f"[{UNSPACED_SCRIPT_RANGES}]"
    )
    return F.when(has_unspaced, mixed_count).otherwise(spaced_count)


def compute_source_weights(
    sources: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add `exponent`, `weight` and `budget` (in tokens), given one row per source with positive `source_tokens`.

    The bisection for the exponent runs on Spark, so it scales to as many sources as a web crawl has hosts.
    """
    tokens = F.col("source_tokens")
    raw_weight = F.pow(tokens, "exponent")
    entropy = F.log(F.sum(raw_weight)) - F.sum(raw_weight * F.log(raw_weight)) / F.sum(
        raw_weight
    )
    max_source_epochs = (
        config.budget * F.sum(tokens) * F.max(raw_weight / tokens) / F.sum(raw_weight)
    )
    is_feasible = (entropy <= config.target_entropy * F.log(F.count("*"))) & (
        max_source_epochs <= config.max_epochs
    )

    exponent, step_size, total_weight, total_tokens = 1.0, 1.0, 1.0, 0
    for _ in range(_BISECTION_PASSES):
        step_size /= 2**_BISECTIONS_PER_PASS
        steps = sources.withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.lit(2**_BISECTIONS_PER_PASS)))
        )
        candidates = steps.withColumn(
            "exponent", exponent - F.col("step") * step_size
        ).filter("exponent >= 0")
        evaluated = candidates.groupBy("exponent").agg(
            F.sum(raw_weight), F.sum(tokens), is_feasible.alias("high_enough")
        )
        feasible = [
            row[:3]
            for row in evaluated.collect()
            if row.high_enough or row.exponent == exponent
        ]
        exponent, total_weight, total_tokens = min(
            feasible, default=(exponent, total_weight, total_tokens)
        )

    weight = F.round(F.pow(tokens, exponent) / total_weight, 12)
    budget = F.round(weight * config.budget * total_tokens).cast("long")
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": budget}
    )


def build_mixing_schedule(
    documents: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return one row per document and epoch in which it is sampled.

    The columns are `doc_id`, `source`, `epoch`, `tokens`, `position` (tokens sampled before it from its
    source), `progress` (`position` as a fraction of the source's budget; sorting by it interleaves the
    sources), `weight` and `exponent`. Each epoch reshuffles a source's blocks, and sampling stops within
    half a document of the budget.

    Null sources count as one source. Documents without tokens, such as null or empty texts, are never sampled.
    Duplicate rows are sampled together, as one row with their summed tokens, and a null id is treated like
    any other id. Sources of equal size get equal weights, and a document with exactly half its tokens within
    the budget is included. Texts are counted and sampled without truncation. Other columns are ignored, and
    empty input gives an empty schedule.
    """
    progress = (F.col("position") / F.col("budget")).alias("progress")
    sampled = _sample_within_budget(
        documents, config, word_count() if token_count is None else token_count
    )
    return sampled.select(
        "doc_id",
        "origin.source",
        "epoch",
        "tokens",
        "position",
        progress,
        "weight",
        "exponent",
    )


def mix_documents(
    documents: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return the documents with all their columns, each repeated as often as `build_mixing_schedule` samples it.

    A row's sort key in any epoch can be recomputed, so only each source's cutoff needs to be joined back.
    """
    sampled = _sample_within_budget(
        documents, config, word_count() if token_count is None else token_count
    )
    last_sampled = F.max(F.struct("epoch", _document_sort_key().alias("place"))).alias(
        "last"
    )
    cutoffs = materialize(
        sampled.groupBy("origin", "blocks")
        .agg(last_sampled)
        .select("origin", "blocks", "last.*")
    )
    has_tokens = F.col("text").rlike(r"\S") if token_count is None else token_count > 0
    with_cutoffs = pack_document(
        documents.filter(has_tokens), **_sampling_key_columns(config)
    ).join(broadcast_if_small(cutoffs), "origin")
    num_copies = F.col("epoch") + (_document_sort_key() <= F.col("place")).cast("int")
    return unpack_document(
        with_cutoffs.withColumn("block", _block_id()).withColumn(
            "copy", F.explode(F.array_repeat(F.lit(0), num_copies))
        )
    )


def _sample_within_budget(
    documents: DataFrame, config: MixtureConfig, token_count: Column
) -> DataFrame:
    """Concatenate each source's shuffled blocks across epochs and keep the documents within its budget.

    A source of n documents is split into about sqrt(n) blocks of sqrt(n) documents, so neither cumulative
    sum pulls a large source into a single partition.
    """
    prepare_session(documents.sparkSession)
    key_columns = [
        column.alias(name) for name, column in _sampling_key_columns(config).items()
    ]
    with_tokens = documents.select(
        "doc_id", *key_columns, token_count.cast("long").alias("tokens")
    )
    doc_tokens = with_tokens.groupBy("doc_id", "origin", "lot").agg(
        F.sum("tokens").alias("tokens")
    )
    doc_tokens = materialize(doc_tokens.filter("tokens > 0"))
    source_aggs = [
        F.sum("tokens").alias("source_tokens"),
        F.ceil(F.sqrt(F.count("*"))).alias("blocks"),
    ]
    sources = broadcast_if_small(
        compute_source_weights(
            materialize(doc_tokens.groupBy("origin").agg(*source_aggs)), config
        )
    )

    epochs = F.sequence(F.lit(0), F.expr("budget div source_tokens").cast("int"))
    doc_epochs = (
        doc_tokens.join(sources, "origin")
        .withColumn("block", _block_id())
        .withColumn("epoch", F.explode(epochs))
    )
    block_keys = ["origin", "epoch", "block"]
    blocks = doc_epochs.groupBy(*block_keys).agg(F.sum("tokens").alias("tokens"))
    blocks = blocks.select(
        *block_keys,
        _cumulative_token_offset(block_keys[:2], _block_sort_key()).alias(
            "block_start"
        ),
    )
    offset_in_epoch = F.col("block_start") + _cumulative_token_offset(
        block_keys, _document_sort_key()
    )
    positioned = doc_epochs.join(blocks, block_keys).withColumn(
        "position", F.col("epoch") * F.col("source_tokens") + offset_in_epoch
    )
    return positioned.filter("2 * position + tokens <= 2 * budget")


def _sampling_key_columns(config: MixtureConfig) -> dict[str, Column]:
    """Return the source as a null-safe join key (`origin`) and the seeded hash that drives shuffling (`lot`)."""
    return {
        "origin": F.struct("source"),
        "lot": F.xxhash64(F.lit(config.seed), "doc_id", "text"),
    }


def _block_id() -> Column:
    return F.pmod("lot", "blocks")


def _block_sort_key() -> Column:
    return F.xxhash64("origin", "epoch", "block")


def _document_sort_key() -> Column:
    """Return the key that orders a source's documents in an epoch: first by block, then within the block."""
    return F.struct(
        _block_sort_key().alias("block_turn"), F.xxhash64("epoch", "lot").alias("turn")
    )


def _cumulative_token_offset(partition_by: list[str], order_by: Column) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("tokens").over(window) - F.col("tokens")
