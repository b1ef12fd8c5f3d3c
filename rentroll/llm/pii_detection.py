"""Detect candidate PII spans in text and resolve them to normalized entities."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.llm.pii_birthdays import DATE
from rentroll.llm.pii_caseless import (
    CASELESS_NAME_PART_PATTERN,
    FAMILY_NAME_CHARS,
    CASELESS_LETTER_PATTERN,
    gender_from_honorific,
)
from rentroll.llm.pii_lexicon import (
    BIRTH_KEYWORDS,
    GENDERED_ENDING_PATTERN,
    RECORD_KEYWORDS,
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV6_GROUP = r"\p{XDigit}{1,4}+"
_IPV6_NEXT_GROUP = f"(?::{_IPV6_GROUP})"
# In order of precedence. All quantifiers are bounded to keep matching linear in text length.
IDENTIFIER_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+'-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "iban": r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?(?![A-Z]{4})[A-Z\d]{4}){2,6}(?: ?(?=[A-Z]{0,2}\d)[A-Z\d]{1,3})?",
    "ipv6": rf"(?=[23fF]\p{{XDigit}}{{3}}:)(?=[a-fA-F:]{{0,9}}\d){_IPV6_GROUP}"
    rf"(?:{_IPV6_NEXT_GROUP}{{7}}|{_IPV6_NEXT_GROUP}{{0,5}}:{_IPV6_NEXT_GROUP}{{1,6}})",
    "mac": r"(?=[a-fA-F:]{0,9}\d)\p{XDigit}{2}(?::\p{XDigit}{2}){5}(?!:\p{XDigit})",
    "ip": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "card": r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}(?:-\d\d-| \d\d )\d{4}",
    "street": r"\d{1,5}+[A-Z]?(?: \p{Lu}\p{Ll}{1,24}+){1,3} (?:St(?:reet)?|Ave(?:nue)?|Road|Rd|Lane|Boulevard|Blvd)",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:(?:\(\d{2,4}\)[ .-]?|\d{3}[.-])\d{3,4}[ .-]|[2-9]\d\d \d{3}[ -])\d{4}"
    r"|\+\d(?:[ .-]?\d){8,13}|0[1-9](?:(?:[ .]\d\d){4}|\d{1,3}[ /]\d{3,4} ?\d{3,4})",
    "birthday": DATE,
    "record": r"(?=[A-Z]{0,3}\d)[A-Z\d]{6,14}+(?![.,-]\d)",
}
_CONTEXT_KEYWORDS = {"birthday": BIRTH_KEYWORDS, "record": RECORD_KEYWORDS}
_KEYWORD_SUFFIX_PATTERN = r"(?: number| no| no\.| nr\.)?(?: is| was)?[\s:#=\"']{1,4}"

OPEN = r"(?<![\p{L}\p{N}])"
CLOSE = r"(?![\p{L}\p{N}])"
# A capitalized word such as Smith, O'Hara or McDonald, or an all-caps word.
NAME_PART_PATTERN = (
    r"(?:\p{Lu}['’])?(?:(?:\p{Lu}[\p{Ll}\p{M}]{1,30}+){1,2}+|\p{Lu}{2,30}+)"
)
# Optimization only: this lookahead rejects most positions before the long alternation is tried.
_NUMBER_LOOKAHEAD = (
    r"(?=[\d(+fF]|[A-Z](?:[A-Z]{0,2}+|[a-z]{2,8}+ )\d|[a-eA-E]\p{XDigit}:)"
)
# The keyword lookbehind is expensive, so it runs only where the identifier pattern already matches.
_CONTEXTUAL_PATTERNS = IDENTIFIER_PATTERNS | {
    kind: f"(?={IDENTIFIER_PATTERNS[kind]})(?<={OPEN}(?iu:(?:{'|'.join(map(re.escape, keywords))}){_KEYWORD_SUFFIX_PATTERN}))(?:{IDENTIFIER_PATTERNS[kind]})"
    for kind, keywords in _CONTEXT_KEYWORDS.items()
}
_NUMBER_PATTERN = "{}(?:{})".format(
    _NUMBER_LOOKAHEAD,
    "|".join(
        _CONTEXTUAL_PATTERNS[kind] for kind in IDENTIFIER_PATTERNS if kind != "email"
    ),
)
# Texts are split on these spans. Each span is then either replaced in full or left unchanged.
SPAN_PATTERN = rf"{OPEN}(?:{IDENTIFIER_PATTERNS['email']}|{_NUMBER_PATTERN}|{NAME_PART_PATTERN}|\p{{Lu}}(?=\.)){CLOSE}|{CASELESS_NAME_PART_PATTERN}"


def has_identifier(text: Column) -> Column:
    """Check whether `text` contains one of the `IDENTIFIER_PATTERNS` or a caseless-script name. Null for null text."""
    has_email = text.contains("@") & text.rlike(
        f"{OPEN}{IDENTIFIER_PATTERNS['email']}{CLOSE}"
    )
    has_caseless_name = text.rlike(CASELESS_LETTER_PATTERN) & text.rlike(
        CASELESS_NAME_PART_PATTERN
    )
    return (
        has_email
        | has_caseless_name
        | (text.rlike(r"\d") & text.rlike(f"{OPEN}{_NUMBER_PATTERN}{CLOSE}"))
    )


def with_entities(spans: DataFrame) -> DataFrame:
    """Resolve each span to an entity using its `surface` and `after` columns. Capitalized names already have a `kind`.

    An entity is a `kind` and a normalized `value`: a lowercased and fully expanded address, the digits of a
    number without its country code, a given name, or a family name without its gendered suffix.
    Single-character family names are treated as initials. `kind` stays null for spans that are not PII.
    """
    kind, surface = F.col("kind"), F.col("surface")
    identifier_kind = F.coalesce(
        *(
            F.when(surface.rlike(f"^(?:{pattern})$"), name)
            for name, pattern in IDENTIFIER_PATTERNS.items()
        )
    )
    digits = F.regexp_replace(surface, r"^\+\d{1,3}(?=\D)|\D", "")
    normalized_value = (
        F.when(kind == "phone", F.regexp_replace(F.right(digits, F.lit(10)), "^0", ""))
        .when(kind.isin("card", "ssn"), digits)
        .when(kind == "iban", F.replace(surface, F.lit(" ")))
        .when(kind == "mac", F.replace(F.lower(surface), F.lit(":")))
        .when(kind == "ipv6", _expand_ipv6(F.lower(surface)))
        .when(
            kind == "family",
            F.regexp_replace(F.lower(surface), f"(?<=..){GENDERED_ENDING_PATTERN}", ""),
        )
        .otherwise(F.lower(surface))
    )
    is_caseless = surface.rlike(CASELESS_LETTER_PATTERN)
    caseless_kind = F.when(surface.isin(*FAMILY_NAME_CHARS), "initial")
    detected_kind = (
        F.when(surface.rlike(r"[\d@]"), identifier_kind)
        .when(is_caseless, caseless_kind.otherwise("given"))
        .otherwise(kind)
    )
    gender = F.when(is_caseless, gender_from_honorific(F.col("after"))).otherwise(
        F.col("gender")
    )
    return (
        spans.withColumns({"kind": detected_kind, "gender": gender})
        .withColumn("value", normalized_value)
        .drop("after")
    )


def _expand_ipv6(address: Column) -> Column:
    """Expand an IPv6 address to eight groups without leading zeros."""
    omitted_groups = F.repeat(
        F.lit("0:"), 8 - F.regexp_count(address, F.lit(_IPV6_GROUP))
    )
    return F.regexp_replace(
        F.replace(address, F.lit("::"), F.concat(F.lit(":"), omitted_groups)),
        r"\b0+(?=\w)",
        "",
    )
