"""Detect Chinese and Korean names, which cannot be identified by capitalization.

A name is a common single-character family name followed by a given name. It matches only before an honorific
or after an introductory phrase. The two parts are matched as separate spans, so a family name gets the same
surrogate with or without the given name.
"""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentroll.llm.pii_lexicon import (
    CASELESS_CONVENTIONS,
    FEMALE,
    MALE,
    NamingConvention,
)

FAMILY_NAME_CHARS = "".join(naming.families for naming in CASELESS_CONVENTIONS)
CASELESS_LETTER_PATTERN = "[{}]".format(
    "".join(f"{naming.first}-{naming.last}" for naming in CASELESS_CONVENTIONS)
)


def _family_name_pattern(naming: NamingConvention) -> str:
    """Build the regex for a family name, with lookarounds for the required context."""
    left_boundary, quantifier = (
        (r"(?<!\p{L})", "{2}") if naming.is_spaced else ("", "{0,2}")
    )
    before_honorific = (
        f"(?={_given_letter_pattern(naming)}{quantifier} ?{_honorific_pattern(naming)})"
    )
    after_introduction = f"(?<=(?:{'|'.join(naming.introductions)})[：: ]{{0,2}}.)(?={_given_letter_pattern(naming)})"
    return (
        f"{left_boundary}[{naming.families}](?:{before_honorific}|{after_introduction})"
    )


def _given_name_pattern(naming: NamingConvention) -> str:
    """Build the regex for a given name, anchored to the end of the preceding family name match."""
    return (
        rf"\G(?<={_family_name_pattern(naming)}){_given_letter_pattern(naming)}{{1,2}}"
    )


def _given_letter_pattern(naming: NamingConvention) -> str:
    return f"(?:(?!{_honorific_pattern(naming)}|[{naming.grammatical}])[{naming.first}-{naming.last}])"


def _honorific_pattern(naming: NamingConvention) -> str:
    return "(?:{})".format("|".join(chain(*naming.addresses.values())))


CASELESS_NAME_PART_PATTERN = "(?={})(?:{})".format(
    CASELESS_LETTER_PATTERN,
    "|".join(
        [
            *map(_given_name_pattern, CASELESS_CONVENTIONS),
            *map(_family_name_pattern, CASELESS_CONVENTIONS),
        ]
    ),
)


def gender_from_honorific(right_context: Column) -> Column:
    """Return the gender implied by an honorific at the start of `right_context`, or null if there is none."""

    def starts_with_honorific(gender: str) -> Column:
        return right_context.rlike(
            "^ ?(?:{})".format(
                "|".join(
                    chain(
                        *(naming.addresses[gender] for naming in CASELESS_CONVENTIONS)
                    )
                )
            )
        )

    return F.when(starts_with_honorific(FEMALE), FEMALE).when(
        starts_with_honorific(MALE), MALE
    )
