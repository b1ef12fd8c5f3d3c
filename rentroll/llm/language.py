"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentroll.llm.documents import pack_document, unpack_document
from rentroll.llm.settings import prepare_session
from rentroll.llm.words import UNSPACED_SCRIPT_RANGES, iter_slices
from rentroll.operators.combine import broadcast_if_small
from rentroll.operators.running import with_running_sums
from rentroll.sources.scratch import materialize

UNDETERMINED = "und"
# Compress texts in frames of this size; otherwise back-references within a long text would outweigh the dictionary.
_FRAME_BYTES = 2048
# A token is a word, or up to two characters in scripts that are written without spaces.
_TOKEN_PATTERN = rf"[{UNSPACED_SCRIPT_RANGES}]{{1,2}}|[\p{{L}}\p{{M}}&&[^{UNSPACED_SCRIPT_RANGES}]]{{1,32}}"
_PROFILE_WORDS = 256
_SAME_LANGUAGE_COSINE = 0.8
_ASCII_NON_LETTERS = re.sub(rb"[A-Za-z]", b"", bytes(range(128)))
_NON_LETTERS_TO_SPACES = bytes.maketrans(
    _ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS)
)
_PREDICTION_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]
)


@dataclass(frozen=True)
class LanguageModel:
    """A raw-content Zstandard dictionary and a list of alias labels for each language."""

    dictionaries: dict[str, bytes]
    aliases: dict[str, list[str]] = field(default_factory=dict)


def fit_language_model(
    labeled_df: DataFrame,
    texts_per_language: int = 512,
    dictionary_bytes: int = 1 << 17,
    model_bytes: int = 1 << 26,
) -> LanguageModel:
    """Build a dictionary for each `lang` from the words with the highest document frequency in a sample.

    Up to `texts_per_language` distinct texts are sampled by hash and tokenized in full, so ids, row order and
    duplicates do not affect the sample. Rows with a null language or no letters are ignored. All dictionaries
    have the same size limit: `dictionary_bytes`, reduced if necessary to keep the total within `model_bytes`.
    Labels with similar top-word frequencies, such as `en` and `en-US`, become aliases of one another.
    """
    valid_df = labeled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sample_key = F.xxhash64("text") / 2.0**64 + 0.5
    valid_df = valid_df.select(
        F.col("lang").cast("string"), sample_key.alias("draw"), "text"
    )
    languages_df = materialize(
        valid_df.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts"))
    )
    byte_limit = min(dictionary_bytes, model_bytes // max(languages_df.count(), 1))

    # Only the lowest sample keys can be selected, so prefilter each language to about twice its sample size before ranking.
    is_candidate = F.col("draw") * F.col("texts") <= 2 * texts_per_language + 32
    candidates_df = (
        valid_df.join(broadcast_if_small(languages_df), "lang")
        .filter(is_candidate)
        .distinct()
    )
    ranked_df = candidates_df.withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    tokens = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(_TOKEN_PATTERN), 0)
    )
    words_df = ranked_df.filter(F.col("place") <= texts_per_language).select(
        "lang", F.explode(tokens).alias("word")
    )
    counts_df = materialize(words_df.groupBy("lang", "word").count()).withColumns(
        {
            "rarity": -F.col("count"),
            "lot": F.xxhash64("word"),
            "bytes": F.octet_length("word") + 1,
        }
    )
    vocab_df = with_running_sums(
        counts_df, ["lang"], ["rarity", "lot"], filled="bytes"
    ).filter(F.col("filled") <= byte_limit)

    counts: dict[str, dict[str, int]] = {}
    table = (
        vocab_df.select("lang", "word", "count", "filled").toArrow().sort_by("filled")
    )
    for language, word, count, _ in zip(*table.to_pydict().values()):
        counts.setdefault(language, {})[word] = count
    # Matches near the end of a dictionary are cheapest to encode, so put the most frequent words last.
    return LanguageModel(
        {lang: " ".join(reversed(vocab)).encode() for lang, vocab in counts.items()},
        _find_label_aliases(counts),
    )


def predict_language(
    text: Column, model: LanguageModel, min_margin: float = 0.02
) -> Column:
    """Predict the language of each full text as a struct of `lang_pred`, `score` and `rejected`.

    The score, from 0 to 1, is the fraction of bytes the best dictionary saves over the best non-alias
    alternative, or over plain compression if there is none. Texts scoring below `min_margin` are rejected.
    Ties go to the language that sorts first. Null texts and texts with no letters are `und`, score 0 and
    are rejected. An empty model predicts `und` for every text, but does not reject texts that contain letters.
    """

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            language: _build_compressor(content)
            for language, content in model.dictionaries.items()
        }
        baseline_compressor = _build_compressor(b"")

        def predict_text(normalized: bytes) -> tuple[str, float, bool]:
            if not normalized or not compressors:
                return UNDETERMINED, 0.0, not normalized
            frames = [
                normalized[start : start + _FRAME_BYTES]
                for start in range(0, len(normalized), _FRAME_BYTES)
            ]
            (best_size, best_lang), *others = sorted(
                (_compressed_size(frames, c), lang) for lang, c in compressors.items()
            )
            other_sizes = [
                size
                for size, lang in others
                if lang not in model.aliases.get(best_lang, ())
            ]
            margin = max(
                0.0,
                1
                - best_size
                / (
                    other_sizes[0]
                    if other_sizes
                    else _compressed_size(frames, baseline_compressor)
                ),
            )
            return best_lang, margin, margin < min_margin

        for texts in batches:
            predictions = [
                predict_text(normalized)
                for chunk in iter_slices(texts)
                for normalized in _normalize_texts(texts[chunk])
            ]
            yield pa.array(predictions, _PREDICTION_TYPE)

    return classify(text)


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Return `doc_id` and the `predict_language` fields for every row, including duplicates and null ids.

    No shuffle is required. Other columns are ignored, and empty input produces an empty result.
    """
    prepare_session(documents.sparkSession)
    prediction = predict_language(F.col("text"), model, min_margin)
    return documents.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_identified_documents(
    documents: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Drop rejected documents and fill null `lang` values with the prediction, preserving all columns."""
    prepare_session(documents.sparkSession)
    # Wrap the UDF in a generator (explode) so it is evaluated once for both the filter and the projection.
    predicted_df = pack_document(
        documents,
        verdict=F.explode(F.array(predict_language(F.col("text"), model, min_margin))),
    )
    return unpack_document(
        predicted_df.filter("NOT verdict.rejected"),
        lang=F.coalesce("document.lang", "verdict.lang_pred"),
    )


def _find_label_aliases(counts: dict[str, dict[str, int]]) -> dict[str, list[str]]:
    """Map each label to its aliases by cosine similarity of word counts, which must be in descending order."""
    top_words = {
        language: set(list(vocab)[:_PROFILE_WORDS])
        for language, vocab in counts.items()
    }

    def cosine_similarity(left: str, right: str) -> float:
        pairs = [
            (counts[left].get(word, 0), counts[right].get(word, 0))
            for word in top_words[left] | top_words[right]
        ]
        return sum(x * y for x, y in pairs) / math.prod(
            math.hypot(*vector) for vector in zip(*pairs)
        )

    def is_alias(left: str, right: str) -> bool:
        return (
            left != right
            and bool(top_words[left] & top_words[right])
            and cosine_similarity(left, right) >= _SAME_LANGUAGE_COSINE
        )

    return {
        language: sorted(other for other in counts if is_alias(language, other))
        for language in counts
    }


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Return lowercase UTF-8 with ASCII non-letters collapsed to single spaces; texts with no letters become empty."""
    lowercased = pc.if_else(
        pc.match_substring_regex(texts, r"\pL"), pc.utf8_lower(texts), ""
    ).fill_null("")
    return [
        b" ".join(text.translate(_NON_LETTERS_TO_SPACES).split())
        for text in lowercased.cast(pa.large_binary()).to_pylist()
    ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that greedily matches short strings and writes minimal frame headers."""
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=18,
        hash_log=17,
        chain_log=16,
        search_log=2,
        min_match=4,
        write_content_size=False,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=parameters)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_size(frames: list[bytes], compressor: zstandard.ZstdCompressor) -> int:
    return sum(len(compressor.compress(frame)) for frame in frames)
