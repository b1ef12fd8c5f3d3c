"""Detect person names among runs of capitalized words, using corpus-wide statistics.

1. An honorific or a given name from the lexicon marks a run as a name. These matches are the anchors.
2. A word is a proper noun unless it is frequent in lowercase or mostly appears in non-person entities. Two
   consecutive proper nouns within a sentence are a name, as is one after a greeting, job title or initial.
3. Context words are scored by how often they appear next to anchors versus clear non-names. A high score
   lets common words count as a name, and a low score overrides step 2.
4. The given and family names found so far are then matched in all other runs: in all caps, inverted
   ("Family, Given"), after an initial or alone on a line.

Statistics are computed over distinct runs and contexts, so duplicate documents neither add weight nor cause skew.
"""

import re
from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rentroll.llm.pii_detection import CLOSE, NAME_PART_PATTERN, OPEN
from rentroll.llm.pii_lexicon import (
    FEMALE,
    GIVEN_NAMES,
    GREETINGS,
    MALE,
    NON_PERSON_WORDS,
    JOB_TITLES,
    SENTENCE_STARTERS,
    PARTICLES,
    TITLES,
)
from rentroll.operators.combine import join_aggregated
from rentroll.sources.scratch import materialize

# A word is common if it appears in lowercase at least once per `_USES_PER_LOWERCASE` uses in runs, or if its
# uses in non-person entities exceed its other uses by at least `_LEAD_OF_THINGS`.
_USES_PER_LOWERCASE, _LEAD_OF_THINGS = 4, 3
# Thresholds for a run's context score, which ranges from -2 to 2.
_GOOD_CONTEXT, _BAD_CONTEXT = 1.0, -1.0


def _any_of(words: Iterable[str]) -> str:
    return "(?:{})".format("|".join(map(re.escape, words)))


_TITLES = list(chain(*TITLES.values()))
_HERALDS = GREETINGS + JOB_TITLES
_TITLE_PATTERN = f"{_any_of(_TITLES + _HERALDS)}(?= )"
_WORD_PATTERN = f"(?>{NAME_PART_PATTERN}(?:-{NAME_PART_PATTERN}){{0,3}}){CLOSE}"
_ELEMENT_PATTERN = rf"(?:{_TITLE_PATTERN}|\p{{Lu}}\.|{_WORD_PATTERN})"
_SEPARATOR_PATTERN = rf"(?:[ \xa0](?:{_any_of(PARTICLES)}[ -])?|(?<=\.))"
_INVERTED_NAME_PATTERN = rf"{_WORD_PATTERN},(?: (?!{_TITLE_PATTERN}){_WORD_PATTERN}(?! \p{{L}})|(?: ?\p{{Lu}}\.){{1,3}}+(?! ?\p{{Lu}}))"
_LOWERCASE_TITLE_INITIALS = "".join(
    sorted({title[0] for title in _TITLES + _HERALDS if title.islower()})
)
_CAPITALIZED_RUN_PATTERN = rf"(?=[\p{{Lu}}{_LOWERCASE_TITLE_INITIALS}]){OPEN}(?:{_INVERTED_NAME_PATTERN}|{_ELEMENT_PATTERN}(?:{_SEPARATOR_PATTERN}{_ELEMENT_PATTERN}){{1,63}})"
# Exclude parts of email addresses, URLs and paths, which are lowercase even when they contain a name.
_LOWERCASE_WORD_PATTERN = r"(?<!\S)\p{Ll}{2,30}+(?![^\s.,;:!?]|\.\S)"


def find_capitalized_runs(text: Column) -> Column:
    """Return an array of structs, one per `run` of capitalized words, with the token `before` and `after` it.

    The context is empty at a line boundary, except that a trailing comma or colon carries over to the next line.
    """

    def last_token(gap: Column) -> Column:
        return F.regexp_extract(
            F.lower(F.right(gap, F.lit(24))), r"(\p{L}+|\S)(?: ?|(?<=[,:])\s+)\z", 1
        )

    def first_token(gap: Column) -> Column:
        return F.regexp_extract(F.lower(F.left(gap, F.lit(24))), r"^ ?(\p{L}+|\S)", 1)

    def extract_runs(gaps: Column) -> Column:
        def attach_context(run: Column, index: Column) -> Column:
            return F.struct(
                run.alias("run"),
                last_token(gaps[index]).alias("before"),
                first_token(gaps[index + 1]).alias("after"),
            )

        return F.when(
            F.size(gaps) > 1,
            F.transform(
                F.regexp_extract_all(text, F.lit(_CAPITALIZED_RUN_PATTERN), 0),
                attach_context,
            ),
        )

    # Bind the split to a lambda argument so that it is evaluated once per text rather than once per run.
    return F.transform(F.array(F.split(text, _CAPITALIZED_RUN_PATTERN)), extract_runs)[
        0
    ]


def extract_name_parts(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the parts of the person names found in each document.

    `runs` has `place` and the fields from `find_capitalized_runs`; `texts` has every `text` in the corpus.
    Each output row has `place`, the lowercase `part`, its `kind` (`given`, `family` or `initial`), and the
    `gender` of a given name if known from the lexicon or an honorific. A part used as both a given and a
    family name in one document is classified as a given name.
    """
    run_contexts = materialize(runs.select("run", "before", "after").distinct())
    words = materialize(_build_word_features(run_contexts, texts))
    is_candidate = F.expr(
        "is_titlecase AND next.is_titlecase AND word != next.word AND NOT (is_inverted OR is_thing)"
    )
    proper_noun_match = F.expr("is_proper AND next.is_proper AND in_sentence") & (
        F.col("context") > _BAD_CONTEXT
    )
    initial_match = F.expr(
        "is_initial AND next.is_proper AND next.is_titlecase AND (is_inverted OR NOT opens_sentence)"
    )
    initial_match &= ~F.col("is_thing") & (F.col("context") > _BAD_CONTEXT)
    context_match = (F.col("context") >= _GOOD_CONTEXT) & (
        F.count_if("is_titlecase").over(_run_window()) == 1
    )
    starts_name = (
        F.col("is_anchor")
        | initial_match
        | (is_candidate & (proper_noun_match | context_match))
    )
    first_pass = words.join(_context_scores(run_contexts, words), "run").withColumn(
        "opens", starts_name
    )
    first_pass = materialize(_with_name_kinds(first_pass, F.col("is_listed")))

    kind_flags = [
        F.max(F.col("kind") == kind).alias(f"is_{kind}") for kind in ("given", "family")
    ]
    learned_names = (
        first_pass.filter("kind IS NOT NULL AND is_proper")
        .groupBy("word")
        .agg(*kind_flags)
    )
    enriched = join_aggregated(first_pass, learned_names, ["word"], "left")
    can_start_name = F.expr(
        "is_initial OR is_titlecase AND (is_proper OR index > 0 OR NOT opens_sentence)"
    )
    precedes_family_name = (
        can_start_name
        & _next_word_value(F.struct("is_family")).is_family
        & F.expr("NOT is_inverted")
    )
    learned_name_match = (
        precedes_family_name | F.expr("is_given AND takes_next")
    ) & F.expr("word != next.word AND NOT is_thing")
    second_pass = _with_name_kinds(
        enriched.withColumn("opens", F.col("opens") | learned_name_match),
        F.expr("is_listed OR is_given"),
    )

    kind = F.coalesce("kind", F.when(F.expr("is_family AND NOT is_thing"), "family"))
    parts = (
        second_pass.withColumn("kind", kind)
        .dropna(subset="kind")
        .withColumn("part", F.explode(F.split("word", "-")))
    )
    lexicon_genders = [
        F.when(F.col("part").isin(_lowercase(names)), gender)
        for (_, gender), names in GIVEN_NAMES.items()
    ]
    gender = F.when(
        F.col("kind") == "given", F.coalesce(*lexicon_genders, "addressed_as")
    ).alias("gender")
    parts = materialize(
        parts.select("run", "part", F.struct("kind", gender).alias("role"))
    )
    mentions = runs.select("place", "run").distinct().join(parts, "run")
    return (
        mentions.groupBy("place", "part")
        .agg(F.max("role").alias("role"))
        .select("place", "part", "role.*")
    )


def _build_word_features(run_contexts: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per word of each distinct run, with lexicon and corpus capitalization features."""
    runs = run_contexts.groupBy("run").agg(
        F.count("*").alias("uses"),
        F.expr("max(before != '' OR after != '')").alias("in_sentence"),
        F.min(F.col("before").isin("", ".", "!", "?")).alias("opens_sentence"),
    )
    is_inverted = F.col("run").contains(",")
    tokens = F.regexp_extract_all("run", F.lit(OPEN + _ELEMENT_PATTERN), 0)
    ordered_tokens = F.posexplode(
        F.when(is_inverted, F.reverse(tokens)).otherwise(tokens)
    ).alias("index", "written")
    word, surface = F.col("word"), F.col("written")
    is_non_person = F.exists(
        tokens, lambda token: F.lower(token).isin(_lowercase(NON_PERSON_WORDS))
    ).alias("is_thing")
    words = (
        runs.select("*", is_non_person)
        .select("*", ordered_tokens)
        .withColumn("word", F.replace(F.lower(surface), F.lit(".")))
    )
    words = materialize(words.withColumn("stem", F.substring_index(word, "-", 1)))

    is_non_person_word = word.isin(_lowercase(NON_PERSON_WORDS))
    is_title = surface.isin(_TITLES)
    title_genders = [
        F.when(surface.isin(TITLES[gender]), gender) for gender in (FEMALE, MALE)
    ]
    previous_token, next_token = (
        F.lag(surface, offset, "").over(_run_window()) for offset in (1, -1)
    )
    previous_in_text = F.when(is_inverted, next_token).otherwise(previous_token)
    features = join_aggregated(
        words, _flag_common_stems(words, texts), ["stem"], "left"
    ).withColumns(
        {
            "is_inverted": is_inverted,
            "is_initial": F.length(word) == 1,
            "is_barred": is_non_person_word
            | is_title
            | word.isin(_lowercase(SENTENCE_STARTERS + _HERALDS)),
            "is_listed": F.exists(
                F.split(word, "-"),
                lambda part: part.isin(_lowercase(chain(*GIVEN_NAMES.values()))),
            ),
            "follows_title": F.lag(is_title, default=False).over(_run_window()),
            "follows_herald": previous_in_text.isin(_HERALDS),
            "is_greeted": previous_in_text.isin(GREETINGS),
            "addressed_as": F.last(F.coalesce(*title_genders), ignorenulls=True).over(
                _run_window()
            ),
        }
    )
    is_eligible = F.expr("NOT (is_initial OR is_barred)")
    is_titlecase = is_eligible & surface.rlike(r"\p{Ll}")
    is_proper = is_eligible & ~F.col("is_common")
    # All-caps and comma-inverted runs are weak signals, so they require the next word to be a proper noun.
    can_pair_with_next = F.expr(
        "next.is_proper OR is_titlecase AND next.is_titlecase AND NOT is_inverted"
    )
    follows_name_cue = F.expr(
        "follows_title AND NOT is_barred OR follows_herald AND is_proper AND is_titlecase"
    )
    is_anchor = follows_name_cue | (F.col("is_listed") & can_pair_with_next)
    return (
        features.withColumns({"is_titlecase": is_titlecase, "is_proper": is_proper})
        .withColumn(
            "next", _next_word_value(F.struct("word", "is_titlecase", "is_proper"))
        )
        .withColumns({"takes_next": can_pair_with_next, "is_anchor": is_anchor})
    )


def _flag_common_stems(words: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct `stem` in `words` with an `is_common` flag based on its usage in the corpus."""
    lowercase_words = texts.select(
        F.explode(
            F.regexp_extract_all("text", F.lit(_LOWERCASE_WORD_PATTERN), 0)
        ).alias("stem")
    )
    usage_counts = words.groupBy("stem").agg(
        F.sum("uses").alias("uses"), F.expr("sum(if(is_thing, uses, -uses)) AS lead")
    )
    is_often_lowercase = F.expr("nvl(count, 0)") * _USES_PER_LOWERCASE >= F.col("uses")
    stem_stats = usage_counts.join(
        lowercase_words.groupBy("stem").count(), "stem", "left"
    )
    return stem_stats.select(
        "stem",
        (is_often_lowercase | (F.col("lead") >= _LEAD_OF_THINGS)).alias("is_common"),
    )


def _context_scores(run_contexts: DataFrame, words: DataFrame) -> DataFrame:
    """Score each run by how often its neighbors appear next to anchors versus non-person entities and common words."""
    vote = F.expr(
        "CASE WHEN max(is_thing) THEN -1 WHEN max(is_anchor) THEN 1 WHEN NOT max(is_proper) THEN -1 END"
    )
    neighbors = materialize(
        run_contexts.unpivot("run", ["before", "after"], "side", "neighbor").distinct()
    )
    votes = join_aggregated(
        neighbors.filter("neighbor != ''"),
        words.groupBy("run").agg(vote.alias("vote")),
        ["run"],
    )
    # Smooth with a pseudocount of two so that a rare context cannot decide the outcome.
    neighbor_scores = votes.groupBy("neighbor", "side").agg(
        (F.sum("vote") / (F.count("vote") + 2)).alias("leaning")
    )
    left_score, right_score = (
        F.expr(f"avg(if(side = '{side}', nvl(leaning, 0), NULL))")
        for side in ("before", "after")
    )
    scored_neighbors = join_aggregated(
        neighbors, neighbor_scores, ["neighbor", "side"], "left"
    )
    return scored_neighbors.groupBy("run").agg(
        F.round(left_score + right_score, 9).alias("context")
    )


def _with_name_kinds(words: DataFrame, is_given: Column) -> DataFrame:
    """Set `kind` for each word from the start of a name (`opens`) up to the next word that cannot be part of one.

    A common word can be a family name, but once a name has a family name, two consecutive common words end it.
    """
    expects_name_part = F.lag(
        F.expr("opens IS TRUE OR is_initial"), default=False
    ).over(_run_window())
    precedes_common = F.expr("(next.is_titlecase AND NOT next.is_proper) IS TRUE")
    may_continue = F.col("is_titlecase") & (expects_name_part | ~precedes_common)
    ends_name = ~(may_continue | F.expr("is_proper OR is_initial OR opens IS TRUE"))
    in_name = F.last(
        F.when(ends_name, False).when(F.col("opens"), True), ignorenulls=True
    ).over(_run_window())
    previous_in_name, next_in_name = (
        F.lag("in_name", offset).over(_run_window()).eqNullSafe(True)
        for offset in (1, -1)
    )
    in_given_position = F.col("is_greeted") | (
        next_in_name & (~previous_in_name | is_given)
    )
    kind = (
        F.when(F.col("is_initial"), "initial")
        .when(in_given_position, "given")
        .otherwise("family")
    )
    return words.withColumn("in_name", in_name).withColumn(
        "kind", F.when(F.col("in_name"), kind)
    )


def _next_word_value(value: Column) -> Column:
    """Return `value` for the next word in the run, skipping initials."""
    following_words = (
        Window.partitionBy("run")
        .orderBy(F.desc("index"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last(F.when(~F.col("is_initial"), value), ignorenulls=True).over(
        following_words
    )


def _run_window() -> WindowSpec:
    return Window.partitionBy("run").orderBy("index")


def _lowercase(words: Iterable[str]) -> list[str]:
    return [word.lower() for word in words]
