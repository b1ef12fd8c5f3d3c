"""Mine collocations: phrases whose parts co-occur far more often than expected by chance."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.llm.de_bruijn import build_compacted_graph, count_phrases
from rentroll.llm.language import UNDETERMINED
from rentroll.operators.ranking import number_rows
from rentroll.sources.scratch import materialize

_PHRASE_KEYS = ["lang", "phrase"]


@dataclass(frozen=True)
class CollocationCriteria:
    """Thresholds for selecting the `top` collocations per language.

    A candidate has 2 to `longest` words and occurs at least `min_count` times. It is dropped if a longer
    candidate containing it accounts for at least `absorbed_percent` percent of its occurrences.
    """

    longest: int = 5
    min_count: int = 100
    absorbed_percent: int = 100
    top: int = 2000


def mine_collocations(
    documents: DataFrame, criteria: CollocationCriteria = CollocationCriteria()
) -> DataFrame:
    """Return the top collocations per language using exact counts. See `rank_collocations` for the output columns.

    Phrases do not span punctuation or line breaks, and occurrences may overlap. A null `lang` becomes `und`.
    Null and empty texts contribute no words, long texts are not truncated, and duplicate rows are all counted.
    Ids and other columns are ignored, and empty input gives an empty result.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED))
    graph = build_compacted_graph(
        documents.select(lang.alias("lang"), "text").dropna(), criteria.longest
    )
    return rank_collocations(
        materialize(count_phrases(graph, criteria.min_count)), criteria
    )


def rank_collocations(
    phrase_counts: DataFrame, criteria: CollocationCriteria = CollocationCriteria()
) -> DataFrame:
    """Score and rank the output of `count_phrases`, returning `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    A phrase occurs `a` times among its language's `n` words. For each two-way split, the parts occur `l` and `r`
    times and the score is floor(1000 * a * n / (l * r)), in exact arithmetic. The lowest-scoring split is used,
    or the leftmost on a tie. Phrases are ranked by score, then by `a`, both descending, and then in byte order.
    """
    candidates = phrase_counts.withColumnRenamed("occurrences", "a").withColumn(
        "cuts", F.regexp_count("phrase", F.lit(" "))
    )
    splits = candidates.filter("cuts > 0").withColumn(
        "cut", F.explode(F.sequence(F.lit(1), "cuts"))
    )
    splits = splits.selectExpr(
        "*",
        "substring_index(phrase, ' ', cut) AS head",
        "substring_index(phrase, ' ', cut - cuts - 1) AS tail",
    )
    # Extending a phrase never increases its count, so only superphrases that are one word longer need checking.
    subphrases = F.array_compact(
        F.array(
            F.when(F.expr("cut = cuts"), F.col("head")),
            F.expr("if(cut = 1, tail, NULL)"),
        )
    )
    superphrase_counts = (
        splits.select("lang", F.explode(subphrases).alias("phrase"), "a")
        .groupBy(_PHRASE_KEYS)
        .agg(F.max("a").alias("held"))
    )
    is_not_subsumed = F.col("held").isNull() | (
        100 * F.col("held") < criteria.absorbed_percent * F.col("a")
    )

    scored_splits = (
        splits.join(superphrase_counts, _PHRASE_KEYS, "left")
        .filter(is_not_subsumed)
        .join(phrase_counts.toDF("lang", "head", "l"), ["lang", "head"])
        .join(phrase_counts.toDF("lang", "tail", "r"), ["lang", "tail"])
        .join(
            phrase_counts.filter("phrase = ''").selectExpr("lang", "occurrences AS n"),
            "lang",
        )
        .withColumn(
            "score",
            F.expr(
                "(1000 * cast(a AS decimal(38)) * n) div (cast(l AS decimal(38)) * r)"
            ),
        )
    )
    min_score_splits = scored_splits.groupBy(*_PHRASE_KEYS, "a", "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    )
    phrases = materialize(min_score_splits.select(*_PHRASE_KEYS, "a", "n", "weakest.*"))
    ranked = number_rows(
        phrases, "rank", [F.desc("score"), F.desc("a"), "phrase"], within=["lang"]
    )
    return ranked.filter(F.col("rank") <= criteria.top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
