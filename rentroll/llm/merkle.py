"""Merkle manifest of a dataset: a root hash that commits to every row, with an inclusion proof for each.

Each group's leaves are hashed in chunks of `fan_out`, level by level, up to the group's subroot. The
subroots are hashed the same way up to the root. Storage is content-addressed, with each record mapping a
digest to its children, so identical subtrees are stored once and two versions of a dataset can share a
records table. A leaf's address is its group's rank followed by its own rank, both as base-`fan_out` digits.
A proof request follows these digits down from the root and collects the sibling digests at each level;
reversing those segments gives the leaf's inclusion proof.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.llm.settings import prepare_session
from rentroll.operators.combine import union_by_name, with_group_totals
from rentroll.operators.ranking import number_rows
from rentroll.sources.scratch import materialize

_EMPTY_PROOF_SQL = (
    "cast(array() AS array<struct<position: int, siblings: array<string>>>)"
)


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle `root` (None if the dataset is empty) and the tables that store its tree.

    `records` has the `digest` and `children` of each distinct internal node. `leaves` has one row per
    input row: `doc_id`, `leaf`, `subroot`, `address`, and the caller-supplied `note`.
    """

    root: str | None
    records: DataFrame
    leaves: DataFrame


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Return the SHA-256 of the fields as strings, each encoded as `<byte count>:<value>`, or `-` if null."""
    values = [field.cast("string") for field in fields]
    length_prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(
        F.concat(*(F.coalesce(encoded, F.lit("-")) for encoded in length_prefixed)), 256
    )


def build_manifest(
    documents: DataFrame,
    leaf_hash: Column,
    group_col: str = "lang",
    fan_out: int = 8,
    note: Column | None = None,
) -> Manifest:
    """Build the Merkle tree from row digests, hashing each row once before any shuffle.

    Leaves are sorted by `doc_id` and groups in byte order, both ascending with nulls first. Rows that share
    an id are sorted by digest, and each duplicate row gets its own leaf. A partial final chunk is still
    hashed, but a group's only leaf becomes its subroot, and a single subroot becomes the root. Texts are
    never truncated, and an empty text hashes differently from a null one. Other columns are ignored.
    """
    if fan_out < 2:
        raise ValueError("A tree needs a fan-out of at least 2.")
    prepare_session(documents.sparkSession)
    note = F.lit(None).cast("string") if note is None else note
    # Wrap the group in a struct to make the join key null-safe.
    hashed = documents.select(
        "doc_id",
        F.struct(group_col).alias("tree"),
        leaf_hash.alias("digest"),
        note.alias("note"),
    )
    # Duplicate rows give identical leaves in any order. The row id only lets the sort spread them across tasks.
    hashed = materialize(hashed.withColumn("row", F.monotonically_increasing_id()))
    leaves = _rank_nodes(hashed, ["doc_id", "digest", "row"])
    group_records, subroots = _build_tree_levels(leaves, fan_out)
    subroots = _rank_nodes(
        subroots.selectExpr("tree AS group", "0 AS tree", "digest", "height"), ["group"]
    )
    top_records, roots = _build_tree_levels(subroots, fan_out)
    root, top_height = roots.select("digest", "height").first() or (None, 0)

    group_address = _rank_digits(F.lit(top_height), fan_out).alias("group_address")
    groups = subroots.select(
        F.col("group").alias("tree"),
        F.col("digest").alias("subroot"),
        "height",
        group_address,
    )
    address = F.concat("group_address", _rank_digits(F.col("height"), fan_out)).alias(
        "address"
    )
    addressed = leaves.join(groups, "tree").select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", address, "note"
    )
    records = union_by_name(
        level.select("digest", "children") for level in group_records + top_records
    ).distinct()
    return Manifest(root, materialize(records), materialize(addressed))


def build_inclusion_proofs(
    records: DataFrame, root: str | None, requests: DataFrame
) -> DataFrame:
    """Add a `proof` for each row's `address`: the `position` and `siblings` at each level, from the leaf up.

    Shared address prefixes are deduplicated, so a record is looked up once per position in the tree and
    the root does not become a hot key. An address that is not in the tree gets a null proof.
    """
    address_length = F.size("address")
    parent_address = F.when(
        address_length > 0, F.slice("address", 1, address_length - 1)
    )
    parents = requests.select(parent_address.alias("address")).dropna().distinct()
    prefixes = F.transform(
        F.sequence(F.lit(0), address_length),
        lambda length: F.slice("address", 1, length),
    )
    ancestors = materialize(
        parents.select(F.explode(prefixes).alias("address")).distinct()
    )

    def join_parents(nodes: DataFrame, parent_nodes: DataFrame, how: str) -> DataFrame:
        return nodes.withColumn("parent", parent_address).join(
            parent_nodes.withColumnRenamed("address", "parent"), "parent", how
        )

    child_index = F.get("address", address_length - 1)
    child = F.get("children", child_index)
    siblings = F.filter("children", lambda _, position: position != child_index)
    segments = F.array_append(
        "segments", F.struct(child_index.alias("position"), siblings.alias("siblings"))
    )
    root_record = records.filter(F.col("digest") == F.lit(root)).withColumn(
        "address", F.array().cast("array<int>")
    )
    levels = [
        materialize(
            root_record.select(
                "address", "children", F.expr(_EMPTY_PROOF_SQL).alias("segments")
            )
        )
    ]
    for depth in range(ancestors.agg(F.max(address_length)).first()[0] or 0):
        frontier = join_parents(
            ancestors.filter(address_length == depth + 1), levels[-1], "inner"
        )
        frontier = frontier.select(
            "address", child.alias("digest"), segments.alias("segments")
        )
        levels.append(materialize(frontier.join(records, "digest").drop("digest")))

    proof = F.when(address_length == 0, F.expr(_EMPTY_PROOF_SQL)).when(
        child.isNotNull(), F.reverse(segments)
    )
    joined = join_parents(
        requests.select(F.struct("*").alias("request"), "address"),
        union_by_name(levels),
        "left",
    )
    return joined.select(
        F.col("request").withField("proof", proof).alias("request")
    ).select("request.*")


def compute_root_from_proof(leaf_hash: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest's root only if the row is unchanged."""

    def compute_parent_digest(digest: Column, segment: Column) -> Column:
        return combine_digests(
            F.array_insert(segment.siblings, segment.position + 1, digest)
        )

    return F.aggregate(proof, leaf_hash, compute_parent_digest)


def combine_digests(digests: Column) -> Column:
    """Return the SHA-256 of an array of hex digests, concatenated in order."""
    return F.sha2(F.array_join(digests, ""), 256)


def _rank_nodes(nodes: DataFrame, order_by: list[str]) -> DataFrame:
    """Add each node's zero-based `rank` within its `tree`, and the tree's node count as `width`."""
    numbered = number_rows(nodes, "rank", ["tree", *order_by])
    with_totals = with_group_totals(
        numbered, ["tree"], first=F.min("rank"), width=F.count("*")
    )
    return materialize(
        with_totals.withColumn("rank", F.col("rank") - F.col("first")).drop("first")
    )


def _build_tree_levels(
    nodes: DataFrame, fan_out: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the internal levels built on the ranked nodes, and the root `digest` and `height` of each `tree`."""
    levels = [nodes]
    max_width = nodes.agg(F.max("width")).first()[0] or 0
    children = F.array_sort(F.collect_list(F.struct("rank", "digest")))["digest"]
    while len(levels) == 1 or fan_out ** (len(levels) - 1) < max_width:
        chunks = (
            levels[-1]
            .filter("width > 1")
            .groupBy("tree", "width", F.expr(f"rank div {fan_out}").alias("run"))
        )
        parents = chunks.agg(children.alias("children")).withColumnRenamed(
            "run", "rank"
        )
        width = F.expr(f"(width + {fan_out - 1}) div {fan_out}")
        levels.append(
            materialize(
                parents.withColumns(
                    {"width": width, "digest": combine_digests(F.col("children"))}
                )
            )
        )
    level_roots = (
        level.filter("width = 1").withColumn("height", F.lit(height))
        for height, level in enumerate(levels)
    )
    return levels[1:], union_by_name(
        roots.select("tree", "digest", "height") for roots in level_roots
    )


def _rank_digits(height: Column, fan_out: int) -> Column:
    """Return `rank` as `height` digits in base `fan_out`, most significant first."""
    powers = [fan_out**exponent for exponent in range(63) if fan_out**exponent < 2**63]
    place_values = F.reverse(F.slice(F.lit(powers).cast("array<long>"), 1, height))
    return F.transform(
        place_values,
        lambda power: (F.call_function("div", F.col("rank"), power) % fan_out).cast(
            "int"
        ),
    )
