"""Pseudonymize text by replacing personally identifiable information (PII) with realistic surrogates.

The mapping is consistent across the corpus: an entity always gets the same surrogate, no two entities share
one, and no surrogate matches a real entity in the corpus. Initials, birthdays and single-character family names
have too few possible values for the last rule, so they are permuted instead. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.llm.documents import unpack_document
from rentroll.llm.pii_birthdays import with_surrogate_birthday
from rentroll.llm.pii_detection import SPAN_PATTERN, has_identifier, with_entities
from rentroll.llm.pii_names import extract_name_parts, find_capitalized_runs
from rentroll.llm.pii_surrogates import (
    STRICT_ATTEMPTS,
    surrogate_initial,
    with_surrogate,
    format_like_mention,
)
from rentroll.llm.places import RowBitmapFilter, placed
from rentroll.llm.settings import prepare_session
from rentroll.sources.scratch import materialize

_ENTITY_KEY = ["kind", "value"]
# Number of characters after a name to check for an honorific.
_ADDRESS_LENGTH = 4


def pseudonymize(documents: DataFrame, secret: str) -> DataFrame:
    """Replace PII in `text` and count the replacements in `n_replaced`, keeping all rows and columns.

    Detects email, IP, MAC and street addresses; card, account, social security and phone numbers; and names
    in Latin, Cyrillic or Greek script. Once a name is detected in a document, standalone mentions of the given
    or family name are replaced there too. Dates of birth, passport and other record numbers, and Chinese and
    Korean names are detected only next to a context keyword. The result depends on the secret and the corpus,
    but not on row order.

    Null, empty and PII-free texts pass through unchanged without a shuffle. Runtime is linear in text length,
    regardless of PII density. Duplicate rows and rows without an id get no special treatment. `n_chars` is
    updated for changed texts, and an existing `n_replaced` column is overwritten. Empty input returns an
    empty DataFrame.
    """
    prepare_session(documents.sparkSession)
    rows = placed(documents)
    text = F.col("document.text")
    scanned = materialize(
        rows.select(
            "place",
            has_identifier(text).alias("identifies"),
            find_capitalized_runs(text).alias("runs"),
        )
    )
    name_parts = materialize(
        extract_name_parts(scanned.select("place", F.inline("runs")), rows.select(text))
    )
    pii_filter = RowBitmapFilter(
        scanned.filter("identifies").select("place").union(name_parts.select("place"))
    )

    # Split each text once into candidate spans and the gaps between them, then reassemble it by position.
    split_columns = {
        "gaps": F.split(text, SPAN_PATTERN),
        "spans": F.regexp_extract_all(text, F.lit(SPAN_PATTERN), 0),
    }
    document_without_text = F.col("document").withField("text", F.lit(""))
    split_texts = materialize(
        pii_filter.marked(rows).withColumns(
            split_columns | {"document": document_without_text}
        )
    )
    right_contexts = F.transform(
        F.slice("gaps", 2, F.size("spans")),
        lambda gap: F.left(gap, F.lit(_ADDRESS_LENGTH)),
    )
    spans_with_context = F.arrays_zip(
        F.col("spans").alias("surface"), right_contexts.alias("after")
    )
    spans = split_texts.select(
        "place", F.posexplode(spans_with_context).alias("index", "span")
    ).select("place", "index", "span.*")
    spans = (
        spans.withColumn("part", F.lower("surface"))
        .join(name_parts, ["place", "part"], "left")
        .drop("part")
    )
    spans = materialize(with_entities(spans))

    segments = F.zip_with(
        "gaps", "written", lambda gap, replacement: F.concat_ws("", gap, replacement)
    )
    with_replacements = split_texts.drop("spans").join(
        _build_replacements(spans, secret), "place"
    )
    pseudonymized = unpack_document(
        with_replacements, F.array_join(segments, ""), n_replaced=F.col("n_replaced")
    )
    return unpack_document(pii_filter.unmarked(rows), n_replaced=F.lit(0)).union(
        pseudonymized
    )


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Assign each distinct `kind` and `value`, with its `gender`, a unique `surrogate` that matches no real value.

    In each round, every pending entity claims its first available candidate, and collisions go to the smallest
    entity key. Almost all entities are assigned in the first round. The loop terminates because a format that
    keeps running out of candidates is widened.
    """
    pending = entities = materialize(entities)
    assigned = entities.select(*_ENTITY_KEY, F.col("value").alias("surrogate")).limit(0)
    attempts = range(1)
    while True:
        used_keys = assigned.select(_uniqueness_key("surrogate")).union(
            entities.select(_uniqueness_key("value"))
        )
        candidates = with_surrogate(
            pending.withColumn("attempt", F.explode(F.lit(list(attempts)))), secret
        )
        available = (
            materialize(candidates)
            .select("*", _uniqueness_key("surrogate"))
            .join(used_keys, "claim", "left_anti")
        )
        claims = available.groupBy(*_ENTITY_KEY).agg(
            F.min_by("claim", "attempt").alias("claim")
        )
        newly_assigned = claims.groupBy("claim").agg(
            F.min(F.struct(*_ENTITY_KEY)).alias("entity")
        )
        newly_assigned = materialize(
            newly_assigned.select("entity.*", F.col("claim.word").alias("surrogate"))
        )
        assigned = assigned.union(newly_assigned)
        if newly_assigned.count() == pending.count():
            return assigned
        pending = materialize(pending.join(newly_assigned, _ENTITY_KEY, "left_anti"))
        attempts = range(attempts.stop, attempts.stop + STRICT_ATTEMPTS)


def _uniqueness_key(word: str) -> Column:
    """Build the key used to detect surrogate collisions. Given and family names share one pool of values."""
    pool = F.when(F.col("kind") == "family", "given").otherwise(F.col("kind"))
    return F.struct(pool.alias("pool"), F.col(word).alias("word")).alias("claim")


def _build_replacements(spans: DataFrame, secret: str) -> DataFrame:
    """Return, per `place`, the output text of each span in order (`written`) and the number of spans replaced."""
    kind, surface = F.col("kind"), F.col("surface")
    mentions = spans.filter("kind NOT IN ('initial', 'birthday')")
    surrogates = assign_surrogates(
        mentions.groupBy(*_ENTITY_KEY).agg(F.min("gender").alias("gender")), secret
    )
    replaced = mentions.join(surrogates, _ENTITY_KEY).withColumn(
        "written", format_like_mention(surface, kind, F.col("surrogate"))
    )
    surface_or_initial = F.when(kind.isNull(), surface).otherwise(
        surrogate_initial(surface, secret)
    )
    other_spans = spans.filter("kind IS NULL OR kind = 'initial'").withColumn(
        "written", surface_or_initial
    )
    birthdays = with_surrogate_birthday(spans.filter("kind = 'birthday'"), secret)
    ordered_replacements = F.sort_array(F.collect_list(F.struct("index", "written")))[
        "written"
    ]
    by_document = (
        replaced.drop("surrogate")
        .unionByName(other_spans)
        .unionByName(birthdays)
        .groupBy("place")
    )
    return by_document.agg(
        ordered_replacements.alias("written"),
        F.count("kind").cast("int").alias("n_replaced"),
    )
