"""License detection: match passages of normalized text to templates by the Dice coefficient of their word bigrams.

For a passage of n bigrams and a template of m with s in common, the coefficient is 2s / (n + m). To reach
a threshold t, a passage must share at least m·t / (2 - t) bigrams and contain at most m·(2 - t) / t. These
bounds prune nearly all (template, position) candidates before any coefficient is computed.

Related licenses differ in too few bigrams for the coefficient to separate them. A passage must therefore also
contain a template bigram for each keyword and, for each related template, at least half of the discriminative
bigrams (those with a word that the related template lacks).
"""

import math
import re
from bisect import bisect
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.llm.license_templates import (
    CATEGORIES,
    RESERVED,
    TEMPLATES,
    LicenseTemplate,
)
from rentroll.llm.settings import prepare_session
from rentroll.llm.words import (
    HASH_INCREMENT,
    WordBatch,
    mix64,
    iter_slices,
    split_words,
)

_BLOOM_HASH_BITS = 20
_MAX_WINDOW_CELLS = 1 << 18
# Another license's template counts as related if it contains at least this fraction of a template's bigrams.
_RELATED_TEMPLATE_THRESHOLD = 1 / 3
# "All rights reserved" within this many words of a license grant is treated as part of its copyright line.
_COPYRIGHT_LINE_WORDS = 100
# Phrases that precede a license name in a negation or comparison.
_NEGATION_PATTERN = (
    "(?:(?:not|never|no longer) (?:(?:licen[cs]ed?|released|distributed|published|available) )?under"
    "|(?:not|no longer) (?:covered by|subject to)|(?:in)?compatible with|unlike|instead of|rather than)"
)
_DISCLAIMER = re.compile(
    rf"\bdisclaimer{_NEGATION_PATTERN}(?: (?:the|an?|terms|of|gnu))*\b"
)
_DISCLAIMER_WORDS = 10
# Regex replacements applied in order to lowercased text. "Version 2.0" and "v2" become "2"; "2.1" becomes one token.
# The last term of an SPDX expression gets its own tag, and "Apache-2.0" is renamed to distinguish it from the web server.
# Negations are marked before punctuation is stripped, so that they cannot match across clause boundaries.
_NORMALIZATION_RULES = (
    (rf"\b({_NEGATION_PATTERN} )".replace(" ", r"[\s#*/]+"), r"disclaimer\1"),
    (r"(identifier:[^\n]{0,80}) (?:or|and) ", r"\1 spdx license identifier "),
    (r"apache-(\d)", r"asl \1"),
    (r"(\d)\.0\b", r"\1"),
    (r"(\d)\.(\d)", r"\1p\2"),
    (r"[^\pL\pN\s]+", " "),
    (r"\bv(?:ersion)?\s*(\d)", r"\1"),
    (r"plv?(\d)", r"pl \1"),
    (r"licen[cs]e[ds]?\b", "license"),
    (r"creativecommons org license", "cc"),
    (r"commons\s+legal\s+code", "commons"),
    (r"non\s+commercial", "noncommercial"),
    (r"share\s+alike", "sharealike"),
    (r"no\s*deriv(?:s|atives|ative\s+works)\b", "noderivatives"),
)
_MATCH_TYPE = pa.struct(
    {
        "license_id": pa.string(),
        "category": pa.string(),
        "dice": pa.float64(),
        "word": pa.int64(),
        "words": pa.int64(),
    }
)


class Bigrams(NamedTuple):
    """Flattened word bigram hashes for a batch of texts. `owners` holds the text index of each bigram."""

    hashes: np.ndarray
    owners: np.ndarray


class TemplatePattern(NamedTuple):
    """A template's distinct bigrams and counts. A match needs at least `needed[i]` bigrams from mask `telling[i]`."""

    hashes: np.ndarray
    counts: np.ndarray
    telling: np.ndarray
    needed: np.ndarray


class CandidatePassage(NamedTuple):
    """A candidate template match over bigrams `start:stop`. `evidence` is shared minus differing bigrams."""

    evidence: int
    dice: float
    template: int
    start: int
    stop: int


class LicenseMatch(NamedTuple):
    license_id: str
    category: str
    dice: float
    word: int
    words: int


def match_licenses(
    text: Column,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
) -> Column:
    """Return an array of the template matches in each full text, ordered by position.

    Each match has `license_id`, `category`, `dice`, `word` (zero-based offset) and `words` (length in words).
    Overlaps are resolved by highest evidence, then highest Dice coefficient, then template order. An
    unversioned match is dropped if the text also matches a version of that license, and a rights-reserved
    notice is dropped if a license grant is nearby. Negations and comparisons, such as "not released under"
    or "compatible with", are excluded. Null and empty texts produce an empty array.
    """
    template_bigrams = extract_word_bigrams(
        pa.array([template.text for template in templates], pa.string())
    )
    patterns = _compile_patterns(templates, template_bigrams)
    min_shared = np.array([_size_bounds(pattern, threshold)[0] for pattern in patterns])

    @F.arrow_udf(
        "array<struct<license_id: string, category: string, dice: double, word: long, words: long>>"
    )
    def scan(texts: pa.Array) -> pa.Array:
        bloom_filter = np.zeros(1 << _BLOOM_HASH_BITS, bool)
        bloom_filter[_bloom_slots(template_bigrams.hashes)] = True
        matches: list[list[LicenseMatch]] = [[] for _ in range(len(texts))]
        for chunk in iter_slices(texts):
            normalized = _normalize_and_tokenize(texts[chunk])
            bigrams = _hash_bigrams(normalized)
            bloom_hits = np.flatnonzero(bloom_filter[_bloom_slots(bigrams.hashes)])
            unique_hashes, codes = np.unique(
                bigrams.hashes[bloom_hits], return_inverse=True
            )
            hit_counts = np.bincount(
                template_bigrams.owners[
                    np.isin(template_bigrams.hashes, unique_hashes)
                ],
                minlength=len(patterns),
            )
            passages = []
            for template_idx in np.flatnonzero(hit_counts >= min_shared):
                hits = bloom_hits[
                    np.isin(unique_hashes, patterns[template_idx].hashes)[codes]
                ]
                passages += _find_candidate_passages(
                    bigrams, hits, template_idx, patterns[template_idx], threshold
                )
            for passage in _remove_overlaps(passages, len(bigrams.hashes)):
                text_idx = bigrams.owners[passage.start]
                template = templates[passage.template]
                word_offset = passage.start - np.searchsorted(bigrams.owners, text_idx)
                word_count = passage.stop - passage.start + 1
                if not _is_negated(normalized, text_idx, word_offset):
                    matches[chunk.start + text_idx].append(
                        LicenseMatch(
                            *template[:2], passage.dice, word_offset, word_count
                        )
                    )
        return pa.array(
            [_drop_redundant_matches(row) if row else row for row in matches],
            pa.list_(_MATCH_TYPE),
        )

    return scan(text)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return `doc_id`, the `license_id`, `category` and `dice` of the most restrictive match, and all `matches`.

    Ties are broken by highest Dice coefficient, then earliest position; categories not in `CATEGORIES` rank
    lowest. The three fields are null if nothing matches. Every row is scanned in full, including duplicates and
    null ids, without a shuffle. Other columns are ignored, and empty input produces an empty result.
    """

    def precedence(match: Column) -> Column:
        return F.struct(
            F.array_position(F.lit(list(CATEGORIES)), match.category), match.dice
        )

    def select_stricter(acc: Column, match: Column) -> Column:
        return F.when(precedence(match) > precedence(acc), match).otherwise(acc)

    prepare_session(documents.sparkSession)
    matches_df = documents.select(
        "doc_id", match_licenses(F.col("text"), templates, threshold).alias("matches")
    )
    resolved_df = matches_df.withColumn(
        "ruling", F.aggregate("matches", F.get("matches", 0), select_stricter)
    )
    return resolved_df.select(
        "doc_id", "ruling.license_id", "ruling.category", "ruling.dice", "matches"
    )


def extract_word_bigrams(texts: pa.Array) -> Bigrams:
    """Normalize case, punctuation, whitespace, version numbers and some spellings, then hash the word bigrams."""
    return _hash_bigrams(_normalize_and_tokenize(texts))


def _hash_bigrams(words: WordBatch) -> Bigrams:
    hashes = words.hashes()
    is_same_text = words.owners[1:] == words.owners[:-1]
    return Bigrams(
        (hashes[:-1] * HASH_INCREMENT + hashes[1:])[is_same_text],
        words.owners[1:][is_same_text],
    )


def _normalize_and_tokenize(texts: pa.Array) -> WordBatch:
    normalized = pc.utf8_lower(texts)
    for pattern, replacement in _NORMALIZATION_RULES:
        normalized = pc.replace_substring_regex(normalized, pattern, replacement)
    return split_words(normalized)


def _compile_patterns(
    templates: Sequence[LicenseTemplate], bigrams: Bigrams
) -> list[TemplatePattern]:
    bigram_counts = [
        np.unique(bigrams.hashes[bigrams.owners == idx], return_counts=True)
        for idx in range(len(templates))
    ]
    bigram_sets = [frozenset(hashes.tolist()) for hashes, _ in bigram_counts]
    tokens = _normalize_and_tokenize(
        pa.array([text for t in templates for text in (t.text, t.names)], pa.string())
    )
    token_hashes = np.split(
        tokens.hashes(), np.searchsorted(tokens.owners, range(1, 2 * len(templates)))
    )
    word_sets = [set(words.tolist()) for words in token_hashes[::2]]

    def iter_constraints(idx: int) -> Iterator[tuple[frozenset[int], int]]:
        template, bigram_set, (words, keywords) = (
            templates[idx],
            bigram_sets[idx],
            token_hashes[2 * idx : 2 * idx + 2],
        )
        pairs = dict(
            zip(
                (words[:-1] * HASH_INCREMENT + words[1:]).tolist(),
                pairwise(words.tolist()),
            )
        )
        for keyword in keywords.tolist():
            yield frozenset(
                bigram for bigram, pair in pairs.items() if keyword in pair
            ), 1
        for other, other_bigrams, other_words in zip(templates, bigram_sets, word_sets):
            if other.license_id != template.license_id and len(
                bigram_set & other_bigrams
            ) >= _RELATED_TEMPLATE_THRESHOLD * len(bigram_set):
                discriminative = frozenset(
                    bigram
                    for bigram, pair in pairs.items()
                    if not other_words.issuperset(pair)
                )
                yield discriminative, math.ceil(len(discriminative) / 2)

    def build_pattern(idx: int) -> TemplatePattern:
        (hashes, counts), constraints = bigram_counts[idx], set(iter_constraints(idx))
        masks = np.array(
            [
                [bigram in subset for bigram in hashes.tolist()]
                for subset, _ in constraints
            ],
            np.float32,
        )
        min_counts = np.array([min_count for _, min_count in constraints])
        return TemplatePattern(
            hashes, counts, masks.reshape(len(constraints), len(hashes)), min_counts
        )

    return list(map(build_pattern, range(len(templates))))


def _size_bounds(pattern: TemplatePattern, threshold: float) -> tuple[int, int]:
    """Return the minimum shared bigram count and the maximum length, in bigrams, of a matching passage."""
    size = int(pattern.counts.sum())
    return math.ceil(size * threshold / (2 - threshold) - 1e-9), math.floor(
        size * (2 - threshold) / threshold + 1e-9
    )


def _bloom_slots(hashes: np.ndarray) -> np.ndarray:
    return (mix64(hashes) >> np.uint64(64 - _BLOOM_HASH_BITS)).view(np.int64)


def _find_candidate_passages(
    bigrams: Bigrams,
    hits: np.ndarray,
    template_idx: int,
    pattern: TemplatePattern,
    threshold: float,
) -> Iterator[CandidatePassage]:
    """Yield the best passage from each start within the size bounds. The best passage always starts and ends on a hit."""
    hashes, counts, masks, min_counts = pattern
    size, (min_shared, max_length) = int(counts.sum()), _size_bounds(pattern, threshold)
    if not 0 < min_shared <= len(hits):
        return
    start_hits = np.flatnonzero(
        hits[min_shared - 1 :] - hits[: len(hits) - min_shared + 1] < max_length
    )
    if not len(start_hits):
        return

    # Multiset intersection: a hit counts as shared unless the passage already has that bigram as often as the template.
    codes = np.searchsorted(hashes, bigrams.hashes[hits])
    order = np.argsort(codes, kind="stable")
    lag_idx = np.arange(len(hits)) - counts[codes[order]]
    saturated_from = np.empty(len(hits), np.int64)
    saturated_from[order] = np.where(
        (lag_idx >= 0) & (codes[order[lag_idx.clip(0)]] == codes[order]),
        order[lag_idx.clip(0)],
        -1,
    )

    text_ends = np.searchsorted(
        bigrams.owners, bigrams.owners[hits[start_hits]], "right"
    )
    last_hits = (
        np.searchsorted(hits, np.minimum(hits[start_hits] + max_length, text_ends)) - 1
    )
    for offset in range(
        0, len(start_hits), batch_size := _MAX_WINDOW_CELLS // max_length + 1
    ):
        first = start_hits[offset : offset + batch_size, None]
        last = last_hits[offset : offset + batch_size, None]
        hit_indices = first + np.arange((last - first).max() + 1)
        window = np.minimum(hit_indices, last)
        rows = np.arange(len(first))
        shared = np.cumsum(
            (hit_indices <= last) & (saturated_from[window] < first), axis=1
        )
        best = (shared / (hits[window] - hits[first] + 1 + size)).argmax(axis=1)
        has_bigram = np.zeros((len(first), len(hashes)), np.float32)
        has_bigram[rows[:, None], codes[np.minimum(window, first + best[:, None])]] = 1

        starts = hits[first[:, 0]]
        stops = hits[first[:, 0] + best] + 1
        shared = shared[rows, best]
        evidence = 3 * shared - (stops - starts + size)
        dice = 2 * shared / (stops - starts + size)
        for row in np.flatnonzero(
            (dice >= threshold) & (has_bigram @ masks.T >= min_counts).all(axis=1)
        ):
            yield CandidatePassage(
                evidence[row], dice[row], template_idx, starts[row], stops[row]
            )


def _remove_overlaps(
    passages: list[CandidatePassage], bigram_count: int
) -> list[CandidatePassage]:
    covered = np.zeros(bigram_count, bool)
    selected = []
    for passage in sorted(
        passages, key=lambda p: (-p.evidence, -p.dice, p.template, p.start)
    ):
        if not covered[passage.start : passage.stop].any():
            covered[passage.start : passage.stop] = True
            selected.append(passage)
    return sorted(selected, key=lambda p: p.start)


def _is_negated(words: WordBatch, text_idx: int, word_offset: int) -> bool:
    """Return whether a negation phrase directly precedes a passage or extends into its first two words."""
    start = np.searchsorted(words.owners, text_idx) + word_offset
    *preceding, first, second = words.vocabulary.take(
        words.codes[start - min(word_offset, _DISCLAIMER_WORDS) : start + 2]
    )
    prefix = " ".join(map(str, preceding))
    return any(
        match.start() < len(prefix) <= match.end()
        for match in _DISCLAIMER.finditer(f"{prefix} {first} {second}")
    )


def _drop_redundant_matches(matches: list[LicenseMatch]) -> list[LicenseMatch]:
    """Drop a text's unversioned matches that have a versioned counterpart, and rights-reserved notices near a grant."""
    versioned_families = {
        id_match[1]
        for match in matches
        if (id_match := re.match(r"(.*?)-[1-9]", match.license_id))
    }
    grants = [match for match in matches if match.category != RESERVED]
    boundaries = [
        offset
        for grant in grants
        for offset in (grant.word, grant.word + grant.words - 1)
    ]

    def is_copyright_line(match: LicenseMatch) -> bool:
        num_nearby = bisect(boundaries, match.word + _COPYRIGHT_LINE_WORDS) - bisect(
            boundaries, match.word - _COPYRIGHT_LINE_WORDS
        )
        return match.category == RESERVED and num_nearby > 0

    return [
        match
        for match in matches
        if match.license_id not in versioned_families and not is_copyright_line(match)
    ]
