"""Secret scanning that uses corpus-wide ownership to distinguish copied examples from live credentials.

Regex rules find the candidates. A value that appears under many owners is documentation or a test
fixture; a high-entropy value under a single owner is probably a live credential. The scan emits only
hashes of the values. Everything here uses built-in Spark functions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentroll.llm.documents import digest, unpack_document
from rentroll.llm.places import RowBitmapFilter, placed
from rentroll.llm.settings import prepare_session
from rentroll.operators.combine import join_aggregated
from rentroll.sources.scratch import materialize


class SecretRule(NamedTuple):
    """A detection regex. Capture `group` holds the value, and `trailing` characters follow it in the match."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    trailing: int = 0


# Matches of these rules are always reported.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# These rules are prone to false positives, so a match is reported only if its value looks random.
LOOSE_RULES = (
    SecretRule(
        "opaque",
        r"(?<![\w-])(?=[\w-]{24})(?=[\w-]*[a-z])(?=[\w-]*[A-Z])(?=[\w-]*[A-Za-z]\d+[A-Za-z])[\w-]+",
    ),
    SecretRule("url", r"://[^\s:/@]{1,64}:([^\s/@]{6,256})@", group=1, trailing=1),
)
LIVE = "live"
EXAMPLE = "example"
DOUBTFUL = "doubtful"
MASK = "[SECRET]"
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|xxxx|12345678|[$<{]"
)
_MIN_BITS_PER_CHARACTER = 2.5


@dataclass(frozen=True)
class OwnershipConfig:
    """The repository and owner column names, and the minimum distinct count of each for a value to be an example.

    A null repository or owner is treated as unknown and does not count toward these thresholds.
    """

    repository: str = "doc_id"
    owner: str = "source"
    example_repositories: int = 5
    example_owners: int = 3


def scan_secrets(
    documents: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return `doc_id` and `findings` for every row, including duplicates and rows with a null ID.

    A finding has `start` and `end` (zero-based code point offsets, end exclusive), `kind`, the credential's
    `value_start` and `value_end`, the number of `repositories` and `owners` that contain that value,
    and a `verdict`: `example` if widely copied, `live` if random-looking and under one owner, otherwise
    `doubtful`. Matches of the same kind are leftmost and non-overlapping. Findings are sorted by start, then
    by rule order. Null or empty texts have no findings, and run time is linear in text length. Other columns
    are ignored, and empty input gives an empty result.
    """
    required_columns = dict.fromkeys(
        ["doc_id", "text", ownership.repository, ownership.owner]
    )
    scanned_df = _scan_texts(
        placed(documents.select(*required_columns)), ownership, F.length
    )
    fields = [
        "start",
        "rule",
        "end",
        "kind",
        "value_start",
        "value_end",
        "repositories",
        "owners",
        "verdict",
    ]
    sorted_findings = F.transform(
        F.sort_array(F.collect_list(F.struct(*fields))),
        lambda finding: finding.dropFields("rule"),
    )
    findings_df = (
        _build_findings(scanned_df, ownership)
        .groupBy("place")
        .agg(sorted_findings.alias("findings"))
    )
    joined_df = scanned_df.select("place", "doc_id").join(findings_df, "place", "left")
    return joined_df.select(
        "doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def mask_secrets(
    documents: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Replace each non-example value found by `scan_secrets` with `MASK`, preserving all rows and columns.

    Overlapping values share one mask, and `n_chars` is updated for modified texts. Other texts, including
    nulls, pass through unchanged and are not shuffled. Run time is linear in text length.
    """
    positioned_df = placed(documents)
    # Use byte offsets: character offsets would require scanning from the start of the text for each substring.
    secrets_df = _build_findings(
        _scan_texts(positioned_df, ownership, F.octet_length), ownership
    ).filter(F.col("verdict") != EXAMPLE)
    preceding_window = (
        Window.partitionBy("place")
        .orderBy("value_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    secrets_df = secrets_df.withColumn(
        "covered", F.max("value_end").over(preceding_window)
    )
    starts_new_mask = F.col("covered").isNull() | (
        F.col("value_start") > F.col("covered")
    )
    unmasked_span = F.struct(
        F.coalesce("covered", F.lit(0)).alias("start"),
        F.col("value_start").alias("end"),
    )
    aggregations = [
        F.sort_array(F.collect_list(F.when(starts_new_mask, unmasked_span))).alias(
            "kept"
        ),
        F.max("value_end").alias("tail"),
    ]
    edits_df = materialize(secrets_df.groupBy("place").agg(*aggregations))

    def apply_masks(text_bytes: Column) -> Column:
        segments = F.transform(
            "kept",
            lambda span: F.substr(text_bytes, span.start + 1, span.end - span.start),
        )
        return F.concat_ws(
            MASK,
            segments.cast("array<string>"),
            F.substr(text_bytes, F.col("tail") + 1).cast("string"),
        )

    # Binding the bytes to a lambda argument evaluates them once instead of once per segment.
    masked_text = F.transform(
        F.array(F.col("document.text").cast("binary")), apply_masks
    )[0]
    edit_filter = RowBitmapFilter(edits_df)
    return unpack_document(edit_filter.unmarked(positioned_df)).union(
        unpack_document(
            edit_filter.marked(positioned_df).join(edits_df, "place"), masked_text
        )
    )


def _scan_texts(
    positioned_df: DataFrame,
    ownership: OwnershipConfig,
    length_fn: Callable[[Column], Column],
) -> DataFrame:
    """Match all rules in a single pass over the texts, with offsets in the units of `length_fn`.

    The materialized result is narrow and contains no plaintext secrets.
    """
    prepare_session(positioned_df.sparkSession)
    rules = BASE_RULES + LOOSE_RULES
    document = F.col("document")
    matched_df = positioned_df.select(
        "place",
        "document.doc_id",
        "document.text",
        document[ownership.repository].alias("repository"),
        document[ownership.owner].alias("owner"),
        *(
            F.regexp_extract_all(document.text, F.lit(rule.pattern), 0).alias(rule.kind)
            for rule in rules
        ),
    )
    matches = F.concat(
        *(
            _describe_matches(rule_index, rule, length_fn)
            for rule_index, rule in enumerate(rules)
        )
    )
    return materialize(
        matched_df.select(
            "place", "doc_id", "repository", "owner", matches.alias("matches")
        )
    )


def _describe_matches(
    rule_index: int, rule: SecretRule, length_fn: Callable[[Column], Column]
) -> Column:
    """Build an array of metadata structs, one per match of `rule`.

    Spark does not return match positions, so each struct stores `advance`, the distance from the end of the
    previous match to the end of this one.
    """

    def measure_match(match: Column, gap: Column) -> Column:
        value = (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return F.struct(
            length_fn(gap).alias("gap"),
            length_fn(match).alias("size"),
            value.alias("value"),
        )

    def describe_match(match: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule_index).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            index.alias("index"),
            (match.gap + match.size).alias("advance"),
            match.size.alias("size"),
            length_fn(match.value).alias("value_size"),
            F.lit(rule.trailing).alias("trailing"),
            F.when(F.length(match.value) >= rule.min_length, digest(match.value)).alias(
                "value_hash"
            ),
            _looks_random(match.value).alias("looks_random"),
        )

    matches = F.col(rule.kind)
    gaps = F.slice(F.split("text", rule.pattern), 1, F.size(matches))
    return F.when(
        F.size(matches) > 0,
        F.transform(F.zip_with(matches, gaps, measure_match), describe_match),
    ).otherwise(F.array())


def _looks_random(value: Column) -> Column:
    """Check that a value meets the Shannon entropy threshold and does not match the placeholder pattern."""
    characters = F.array_distinct(F.split(value, ""))
    probabilities = F.transform(
        characters,
        lambda character: 1 - F.length(F.replace(value, character)) / F.length(value),
    )
    entropy = F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))
    return (entropy >= _MIN_BITS_PER_CHARACTER) & ~value.rlike(_PLACEHOLDER_PATTERN)


def _build_findings(scanned_df: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return one row per finding. Distinct counts run in two stages, which mitigates skew from hot values."""
    matches_df = scanned_df.select("place", "repository", "owner", F.inline("matches"))
    ownership_counts_df = matches_df.groupBy("value_hash").agg(
        F.count_distinct("repository").alias("repositories"),
        F.count_distinct("owner").alias("owners"),
    )
    end = (
        F.sum("advance")
        .over(Window.partitionBy("place", "rule").orderBy("index"))
        .cast("int")
    )
    value_end = F.col("end") - F.col("trailing")
    start_offsets = {
        "start": F.col("end") - F.col("size"),
        "value_start": value_end - F.col("value_size"),
    }
    reported_df = matches_df.withColumn("end", end).filter(
        (F.col("rule") < len(BASE_RULES)) | F.col("looks_random")
    )

    owner_count = F.col("owners")
    is_example = (owner_count >= ownership.example_owners) & (
        F.col("repositories") >= ownership.example_repositories
    )
    verdict = (
        F.when(is_example, EXAMPLE)
        .when(F.col("looks_random") & (owner_count <= 1), LIVE)
        .otherwise(DOUBTFUL)
    )
    joined_df = join_aggregated(reported_df, ownership_counts_df, ["value_hash"])
    return joined_df.withColumns(
        {**start_offsets, "value_end": value_end, "verdict": verdict}
    )
