"""Near-duplicate detection using BagMinHash signatures, LSH banding and exact verification of the texts.

1. Signatures are computed before any shuffle, and exact duplicates are collapsed before bucketing.
2. Each bucket's most central text is chosen as its pivot, and the other members are verified against it.
   This resolves a group of close duplicates of any size in linear time.
3. Members that do not match their pivot may still match each other, or a member that did match. They are
   compared with all of these in tiles of bounded size, so no bucket is capped and no candidate is skipped.
   Each tile returns a spanning forest of its links rather than every matching pair.
4. When many members do not match, as when boilerplate fills a bucket, the tile count would grow
   quadratically. Such oversized groups are first split losslessly by prefix filtering on their rarest shingles.
5. The clusters are the connected components of the verified links.

Texts are fetched and filtered by file and row position, so only candidate texts are ever shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentroll.llm.bag_minhash import (
    compute_band_keys,
    compute_paired_similarity,
    build_shingle_bags,
    compute_signatures,
    find_similar_pairs,
)
from rentroll.llm.components import find_local_roots, with_component_minimum
from rentroll.llm.documents import digest, unpack_document
from rentroll.llm.places import RowBitmapFilter, placed
from rentroll.llm.settings import prepare_session
from rentroll.llm.words import iter_slices
from rentroll.operators.combine import join_aggregated
from rentroll.sources.scratch import materialize


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for MinHash LSH and candidate verification.

    A pair with similarity s shares no bucket with probability (1 - s ** rows_per_band) ** bands, which by
    default is five in a million at the threshold. A tile holds two blocks, each of about `block_texts` texts
    or `block_shingles` shingles, whichever is smaller. A pivot's group is oversized if its unmatched members
    fill more than `crowd_blocks` blocks. These three settings only partition the work and do not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    rows_per_band: int = 6
    block_texts: int = 256
    block_shingles: int = 250_000
    crowd_blocks: int = 8


def cluster_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return each document's `doc_id`, `cluster_id` (smallest id in the cluster) and `kept` (true once per cluster).

    Texts are linked if they are equal, or if the similarity of their shingle bags reaches the threshold. A null
    text matches nothing, and a text without words matches only its exact duplicates. The document with the
    smallest id is kept, with null ids last and ties broken by text digest. Duplicate rows count as one
    document, and different texts with the same id count separately. Texts are hashed and verified without
    truncation. Other columns are ignored, and empty input gives an empty result.
    """
    return _assign_clusters(
        placed(documents.select("doc_id", "text")), settings
    ).select("doc_id", "cluster_id", "kept")


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the documents that `cluster_near_duplicates` keeps, with all their columns and no duplicate rows."""
    rows = placed(documents)
    return unpack_document(
        RowBitmapFilter(_assign_clusters(rows, settings).filter("kept")).marked(rows)
    )


def _assign_clusters(rows: DataFrame, settings: MinHashSettings) -> DataFrame:
    prepare_session(rows.sparkSession)
    rows = rows.select(
        "place", F.col("document.doc_id").cast("long").alias("doc_id"), "document.text"
    )
    # Node ids are nondeterministic, so materialize them to keep them stable across reads and retries.
    signatures = materialize(
        _add_signatures(rows, settings).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    has_null_id = F.col("doc_id").isNull().alias("is_unnamed")
    first_copy = F.min(F.struct(has_null_id, "doc_id", "node", "place")).alias("first")
    by_digest = signatures.filter("digest IS NOT NULL").groupBy("digest")
    unique_docs = materialize(by_digest.agg(first_copy).select("digest", "first.*"))

    members = _drop_singleton_keys(
        RowBitmapFilter(unique_docs)
        .marked(signatures)
        .select("node", F.explode("buckets").alias("bucket")),
        "bucket",
    )
    candidates = materialize(
        unique_docs.select("node", "place").join(
            members.select("node").distinct(), "node"
        )
    )
    texts = materialize(
        RowBitmapFilter(candidates)
        .marked(rows)
        .join(candidates, "place")
        .select("node", "text")
    )
    links = _find_verified_links(members, texts, settings)

    sort_key = F.struct(has_null_id, "doc_id", "digest")
    clusters = with_component_minimum(unique_docs, links, sort_key).select(
        "digest", "minimum"
    )
    documents = (
        signatures.groupBy("doc_id", "digest")
        .agg(F.min("place").alias("place"))
        .join(clusters, "digest", "left")
    )
    representative = F.coalesce("minimum", sort_key)
    return documents.withColumns(
        {"cluster_id": representative.doc_id, "kept": representative == sort_key}
    )


def _add_signatures(rows: DataFrame, settings: MinHashSettings) -> DataFrame:
    def compute_lsh_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                bags = build_shingle_bags(batch["text"][chunk], settings.shingle_words)
                has_words = bags.sizes() > 0
                band_keys = compute_band_keys(
                    compute_signatures(bags, settings.bands * settings.rows_per_band),
                    settings.bands,
                )
                offsets = np.append(0, np.cumsum(has_words) * settings.bands).astype(
                    np.int32
                )
                buckets = pa.ListArray.from_arrays(
                    offsets, band_keys[has_words].ravel()
                )
                yield batch[chunk].select(["place", "doc_id", "digest"]).append_column(
                    "buckets", buckets
                )

    schema = "place struct<file: long, row: long>, doc_id long, digest binary, buckets array<long>"
    return rows.withColumn("digest", digest(F.col("text"))).mapInArrow(
        compute_lsh_buckets, schema
    )


def _drop_singleton_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs more than once, with the key's row count as `members`.

    Most keys occur only once. A single sort, which spreads hot keys across tasks, lets these be dropped
    before the count and join. Rows at batch boundaries always pass this prefilter and are decided by the count.
    """

    def prefilter_singletons(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            equals_next = np.diff(batch[key].to_numpy()) == 0
            yield batch.filter(
                np.append(True, equals_next) | np.append(equals_next, True)
            )

    sorted_df = df.repartitionByRange(key, "node").sortWithinPartitions(key)
    df = materialize(sorted_df.mapInArrow(prefilter_singletons, df.schema))
    key_counts = (
        df.groupBy(key).agg(F.count("*").alias("members")).filter("members > 1")
    )
    return materialize(df.join(materialize(key_counts), key))


def _find_verified_links(
    members: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return links that connect, directly or transitively, every pair of similar texts that share a bucket."""
    checked = _check_against_pivots(_assign_pivots(members), texts, settings)
    unresolved = _find_unresolved_members(checked, settings)
    is_oversized = F.col("failed_blocks") > settings.crowd_blocks
    if not unresolved.filter(is_oversized).isEmpty():
        oversized_group_texts = texts.join(
            unresolved.filter(is_oversized), "node", "left_semi"
        )
        rechecked = _check_against_pivots(
            _assign_pivots(
                _build_prefix_filter_buckets(oversized_group_texts, settings)
            ),
            texts,
            settings,
        )
        checked = checked.union(rechecked)
        unresolved = unresolved.filter(~is_oversized).union(
            _find_unresolved_members(rechecked, settings)
        )
    tile_links = materialize(_check_in_tiles(unresolved, texts, settings))
    return checked.filter("linked").select("node", "pivot").union(tile_links)


def _build_prefix_filter_buckets(
    texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Bucket each text by its prefix: all its shingles except the `needed - 1` most frequent.

    `needed` is the minimum overlap required for a match. With shingles in a global order, rarest first, the
    first one that two similar texts share is in both prefixes. Shingles unique to one text count toward its
    prefix but do not create a bucket.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                bags = build_shingle_bags(batch["text"][chunk], settings.shingle_words)
                text_indices, occurrences = bags.occurrences()
                min_overlap = np.ceil(bags.sizes() * settings.threshold - 1e-9).astype(
                    np.int32
                )
                columns = [
                    batch["node"][chunk].take(text_indices),
                    occurrences.view(np.int64),
                    min_overlap[text_indices],
                ]
                yield pa.record_batch(columns, ["node", "shingle", "needed"])

    shared_shingles = _drop_singleton_keys(
        texts.mapInArrow(explode_shingles, "node long, shingle long, needed int"),
        "shingle",
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("members"), "shingle")
    prefixes = shared_shingles.withColumn(
        "place", F.row_number().over(frequency_window)
    ).filter("place >= needed")
    return _drop_singleton_keys(
        materialize(prefixes.selectExpr("node", "shingle AS bucket")), "bucket"
    )


def _assign_pivots(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's pivot: the text with the most collisions, typically the unedited original."""
    collisions = members.groupBy("node").agg(F.sum("members").alias("collisions"))
    central_node = F.max_by("node", F.struct("collisions", F.bitwise_not("node")))
    pivots = (
        members.join(collisions, "node")
        .groupBy("bucket")
        .agg(central_node.alias("pivot"))
    )
    return (
        join_aggregated(members, pivots, ["bucket"])
        .filter("node != pivot")
        .select("pivot", "node")
        .distinct()
    )


def _check_against_pivots(
    pairs: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            member_is_longer = pc.greater(
                pc.binary_length(batch["text"]), pc.binary_length(batch["pivot_text"])
            )
            for chunk in iter_slices(
                pc.if_else(member_is_longer, batch["text"], batch["pivot_text"])
            ):
                member_bags = build_shingle_bags(
                    batch["text"][chunk], settings.shingle_words
                )
                pivot_bags = build_shingle_bags(
                    batch["pivot_text"][chunk], settings.shingle_words
                )
                is_match = (
                    compute_paired_similarity(member_bags, pivot_bags)
                    >= settings.threshold
                )
                columns = [
                    batch["pivot"][chunk],
                    batch["node"][chunk],
                    member_bags.sizes(),
                    is_match,
                ]
                yield pa.record_batch(columns, ["pivot", "node", "shingles", "linked"])

    text_pairs = pairs.join(texts, "node").join(
        texts.toDF("pivot", "pivot_text"), "pivot"
    )
    return materialize(
        text_pairs.mapInArrow(
            verify_pairs, "pivot long, node long, shingles long, linked boolean"
        )
    )


def _find_unresolved_members(
    checked: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the members of pivots with several members and at least one mismatch, with failed and passed block counts."""
    block_fraction = F.greatest(
        F.lit(1 / settings.block_texts), F.col("shingles") / settings.block_shingles
    )
    pivot_stats = checked.groupBy("pivot").agg(
        F.ceil(F.sum(F.when(~F.col("linked"), block_fraction).otherwise(0))).alias(
            "failed_blocks"
        ),
        F.ceil(F.sum(F.when(F.col("linked"), block_fraction).otherwise(0))).alias(
            "passed_blocks"
        ),
        F.count("*").alias("members"),
    )
    return materialize(
        join_aggregated(
            checked, pivot_stats.filter("failed_blocks > 0 AND members > 1"), ["pivot"]
        )
    )


def _check_in_tiles(
    unsettled: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Find links between the members that did not match a pivot and all other members of that pivot's buckets."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        bags = build_shingle_bags(tile["text"].combine_chunks(), settings.shingle_words)
        roots = nodes[
            find_local_roots(len(nodes), *find_similar_pairs(bags, settings.threshold))
        ]
        return pa.table({"node": nodes, "root": roots}).filter(roots != nodes)

    # Failed blocks are numbered first. Members that passed are already connected, so they pair only with failed blocks.
    block_sql = "if(linked, failed_blocks + pmod(xxhash64(node), passed_blocks), pmod(xxhash64(node), failed_blocks))"
    partners_sql = "sequence(0, failed_blocks - 1 + if(linked, 0, passed_blocks))"
    replicated = unsettled.join(texts, "node").selectExpr(
        "pivot",
        "node",
        "text",
        f"{block_sql} AS block",
        f"explode({partners_sql}) AS partner",
    )
    tiles = replicated.selectExpr(
        "pivot",
        "least(block, partner) low",
        "greatest(block, partner) high",
        "node",
        "text",
    )
    # Range partitioning balances row counts, whereas hash partitioning would give some tasks several full tiles.
    tile_keys = ["pivot", "low", "high"]
    return (
        tiles.repartitionByRange(*tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(build_spanning_forest, "node long, root long")
    )
