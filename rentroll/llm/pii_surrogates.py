"""Keyed surrogate generation for PII entities, as expressions over the columns `kind`, `value`, `gender` and `attempt`.

An entity whose surrogate collides is retried with the next attempt number. A format may have too few values for
all its entities, so it is relaxed by one level every `STRICT_ATTEMPTS`: names gain a syllable, addresses gain digits,
and IP addresses no longer preserve octet widths. Fixed-length numbers keep their length for several levels,
so they only gain digits when nearly all numbers of that length are taken.
"""

import hmac
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.llm.pii_lexicon import (
    UPPERCASE_ALPHABETS,
    CASELESS_CONVENTIONS,
    CONSONANTS,
    FEMALE,
    FEMALE_ENDING_PATTERN,
    GENDERED_ENDING_PATTERN,
    GIVEN_NAME_ENDINGS,
    MALE,
    VOWELS,
    NamingConvention,
)

STRICT_ATTEMPTS = 16
_STEPS_AT_FIXED_LENGTH = 3


def with_surrogate(attempts_df: DataFrame, secret: str) -> DataFrame:
    """Add a `surrogate` column: a fake value of the entity's kind that cannot be derived without the secret."""
    inner_hash = F.sha2(
        F.concat_ws(
            "|", F.lit(secret), "kind", "value", F.col("attempt").cast("string")
        ),
        256,
    )
    seeded_df = attempts_df.withColumn(
        "seed", F.sha2(F.concat(F.lit(secret), inner_hash), 256)
    )
    number_generators = dict(
        ip=_fake_ipv4,
        ipv6=_fake_ipv6,
        mac=_fake_mac,
        iban=_fake_iban,
        card=_fake_card_number,
        ssn=_fake_ssn,
        phone=_fake_phone,
    )
    generators = dict(
        email=_fake_email,
        street=_fake_street,
        record=_fake_record_id,
        given=_fake_given_name,
        family=_fake_family_name,
        **number_generators,
    )
    surrogate = F.coalesce(
        *(
            F.when(F.col("kind") == kind, generate(F.col("value")))
            for kind, generate in generators.items()
        )
    )
    return seeded_df.withColumn("surrogate", surrogate).drop("seed")


def format_like_mention(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format a surrogate to match the separators, prefix, case and gendered ending of the mention it replaces."""

    def fill_template(char_class: str) -> Column:
        """Overwrite the mention's last `char_class` characters with the surrogate, preserving any country code."""
        original_chars = F.regexp_replace(mention, f"[^{char_class}]", "")
        new_chars = F.concat(
            F.left(original_chars, F.length(original_chars) - F.length(surrogate)),
            surrogate,
        )
        return _join_characters(
            F.zip_with(
                F.split(mention, f"[{char_class}]"),
                F.split(new_chars, ""),
                _concat_pair,
            )
        )

    def match_case(original_char: Column, new_char: Column) -> Column:
        return F.when(original_char.rlike(r"\p{Lu}"), F.upper(new_char)).otherwise(
            new_char
        )

    def match_all_caps(formatted: Column) -> Column:
        return F.when(
            mention.rlike(r"^\P{Ll}*$") & mention.rlike(r"\p{Lu}"), F.upper(formatted)
        ).otherwise(formatted)

    significant_hex_pattern = r"[1-9a-fA-F]\p{XDigit}*"
    new_groups = F.regexp_extract_all(surrogate, F.lit(significant_hex_pattern), 0)
    ipv6_groups = F.zip_with(
        F.split(mention, significant_hex_pattern), new_groups, _concat_pair
    )
    case_matched = _join_characters(
        F.zip_with(F.split(mention, ""), F.split(surrogate, ""), match_case)
    )
    gendered_ending = F.regexp_extract(
        F.lower(mention), f"(?<=..){GENDERED_ENDING_PATTERN}", 0
    )
    house_number = F.substring_index(surrogate, " ", 1)
    return (
        F.when(kind == "ip", surrogate)
        .when(kind == "record", F.upper(surrogate))
        .when(kind == "ipv6", match_all_caps(_join_characters(ipv6_groups)))
        .when(kind == "mac", match_all_caps(fill_template(r"\p{XDigit}")))
        .when(
            kind == "street",
            F.concat(
                F.upper(house_number),
                F.initcap(F.substr(surrogate, F.length(house_number) + 1)),
            ),
        )
        .when(
            kind == "email",
            F.when(mention.rlike(r"\p{Lu}"), case_matched).otherwise(surrogate),
        )
        .when(kind == "given", match_all_caps(F.initcap(surrogate)))
        .when(
            kind == "family",
            match_all_caps(F.concat(F.initcap(surrogate), gendered_ending)),
        )
        .when(kind == "iban", fill_template(r"A-Z\d"))
        .otherwise(fill_template(r"\d"))
    )


def surrogate_initial(initial: Column, secret: str) -> Column:
    """Map an initial through a keyed cyclic permutation of its script, or to X if it is in no known alphabet.

    Using a cycle ensures that no known initial maps to itself and that no two collide.
    """
    cycles = [
        "".join(
            sorted(
                alphabet,
                key=lambda letter: hmac.digest(
                    secret.encode(), letter.encode(), "sha256"
                ),
            )
        )
        for alphabet in [
            *UPPERCASE_ALPHABETS,
            *(convention.families for convention in CASELESS_CONVENTIONS),
        ]
    ]
    permuted = F.translate(
        initial, "".join(cycles), "".join(cycle[1:] + cycle[0] for cycle in cycles)
    )
    return F.when(permuted == initial, "X").otherwise(permuted)


def _fake_email(value: Column) -> Column:
    """Generate an email address, preserving the top-level domain."""
    substituted = _substitute_characters(F.regexp_replace(value, r"\.[^.]+$", ""))
    extended = F.replace(
        substituted,
        F.lit("@"),
        F.concat(_random_digits(_relaxation_level()), F.lit("@")),
    )
    return F.concat(extended, F.regexp_extract(value, r"\.[^.]+$", 0))


def _fake_street(value: Column) -> Column:
    """Generate a street address, preserving the street suffix."""
    substituted = F.concat(
        _random_digits(_relaxation_level()),
        _substitute_characters(F.regexp_replace(value, r"\S+$", "")),
    )
    return F.concat(
        F.regexp_replace(substituted, "^0", "1"), F.substring_index(value, " ", -1)
    )


def _fake_record_id(value: Column) -> Column:
    """Generate a record ID, preserving the positions of letters and digits."""
    return F.concat(_substitute_characters(value), _random_digits(_extra_length()))


def _substitute_characters(value: Column) -> Column:
    """Replace each digit, vowel and consonant with a random character of the same class and script."""

    def substitute(character: Column, index: Column) -> Column:
        def sample_from(alphabet: str) -> Column:
            return F.substr(
                F.lit(alphabet), 1 + _random_int(index, len(alphabet)), F.lit(1)
            )

        # The first alphabets are only a fast path: they let most characters skip the regex fallback.
        alphabets = [CONSONANTS["Latin"], "0123456789", *VOWELS.values()]
        fallback = F.when(
            character.rlike(r"\p{L}"),
            _random_letter(_detect_script(character), F.lit(False), index),
        )
        alphabet_cases = [
            F.when(F.contains(F.lit(alphabet), character), sample_from(alphabet))
            for alphabet in alphabets
        ]
        return F.coalesce(
            *alphabet_cases,
            fallback.when(character.rlike(r"\p{N}"), sample_from("0123456789")),
            character,
        )

    return _join_characters(F.transform(F.split(value, ""), substitute))


def _fake_ipv4(value: Column) -> Column:
    def substitute(octet: Column, index: Column) -> Column:
        width = F.when(_relaxation_level() == 0, F.length(octet)).otherwise(0)
        min_value = F.lit([0, 0, 10, 100])[width]
        range_size = F.lit([256, 10, 90, 156])[width]
        return (min_value + _random_int(index, range_size)).cast("string")

    return F.array_join(
        F.transform(
            F.split(F.concat(value, F.repeat(F.lit(".0"), _extra_length())), r"\."),
            substitute,
        ),
        ".",
    )


def _fake_ipv6(value: Column) -> Column:
    """Generate an IPv6 address, preserving the first group (the address type), zero groups and group widths."""

    def substitute(group: Column, index: Column) -> Column:
        min_value = F.pow(16, F.length(group) - 1).cast("int")
        random_group = F.concat(
            F.lower(F.hex(min_value + _random_int(-index, 15 * min_value))),
            _random_digits(_extra_length()),
        )
        return F.when(
            (group == "0") | ((index == 0) & (_relaxation_level() == 0)), group
        ).otherwise(random_group)

    return F.array_join(F.transform(F.split(value, ":"), substitute), ":")


def _fake_mac(value: Column) -> Column:
    """Generate a MAC address, preserving the first byte, which identifies the address type."""
    return F.concat(F.left(value, F.lit(2)), F.left("seed", 10 + _extra_length()))


def _fake_iban(value: Column) -> Column:
    """Generate an IBAN with valid check digits, preserving the country code and the positions of letters and digits."""

    def substitute(character: Column, index: Column) -> Column:
        letter = F.substr(F.lit(ascii_uppercase), 1 + _random_int(index, 26), F.lit(1))
        return F.when(character > "9", letter).otherwise(
            _random_int(index, 10).cast("string")
        )

    def mod97_step(remainder: Column, character: Column) -> Column:
        return (
            remainder * F.when(character > "9", 100).otherwise(10)
            + F.conv(character, 36, 10).cast("int")
        ) % 97

    country = F.left(value, F.lit(2))
    template = F.concat(
        F.substr(value, F.lit(5)), F.repeat(F.lit("0"), _extra_length())
    )
    account = _join_characters(F.transform(F.split(template, ""), substitute))
    check_digits = 98 - F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), mod97_step
    )
    return F.format_string("%s%02d%s", country, check_digits, account)


def _fake_card_number(value: Column) -> Column:
    """Generate a card number with a valid Luhn check digit, preserving the first digit, which identifies the network."""
    payload = F.concat(
        F.left(value, F.lit(1)), _random_digits(F.length(value) - 2 + _extra_length())
    )

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = F.transform(F.split(F.reverse(payload), ""), luhn_term)
    total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _fake_ssn(value: Column) -> Column:
    """Generate an SSN whose area, group and serial numbers are within the issued ranges."""
    parts = [
        1 + _random_int(F.lit(-max_value), max_value) for max_value in (665, 99, 9999)
    ]
    return F.format_string("%03d%02d%04d%s", *parts, _random_digits(_extra_length()))


def _fake_phone(value: Column) -> Column:
    """Generate a phone number whose first digit is 2 to 9, so that it is not mistaken for a dialing prefix."""
    return F.concat(
        (2 + _random_int(F.lit(-1), 8)).cast("string"),
        _random_digits(F.length(value) - 1 + _extra_length()),
    )


def _fake_given_name(value: Column) -> Column:
    """Generate a random stem with an ending that matches the name's script and gender (inferred from the name if null)."""
    gender = F.coalesce(
        "gender", F.when(value.rlike(FEMALE_ENDING_PATTERN), FEMALE).otherwise(MALE)
    )
    endings = [
        F.when(
            (_detect_script(value) == script) & (gender == ending_gender),
            F.lit(choices)[_random_int(F.lit(-1), len(choices))],
        )
        for (script, ending_gender), choices in GIVEN_NAME_ENDINGS.items()
    ]
    caseless_names = [
        F.when(
            value.rlike(f"[{convention.first}-{convention.last}]"),
            _fake_caseless_given_name(value, convention),
        )
        for convention in CASELESS_CONVENTIONS
    ]
    return F.coalesce(
        *caseless_names,
        F.concat(_random_stem(value, F.length(value) - 2), F.coalesce(*endings)),
    )


def _fake_caseless_given_name(value: Column, convention: NamingConvention) -> Column:
    """Generate a name of the same length from letters typical of the gender.

    Once the format is relaxed, the last letter can be any letter of the script.
    """
    is_female = F.coalesce(
        F.col("gender") == FEMALE, value.rlike(f"[{convention.given[FEMALE]}]")
    )
    gendered_letters = F.when(is_female, convention.given[FEMALE]).otherwise(
        convention.given[MALE]
    )

    def sample_letter(letters: Column, index: Column) -> Column:
        code_point = ord(convention.first) + _random_int(
            index, ord(convention.last) - ord(convention.first) + 1
        )
        is_unconstrained = (_relaxation_level() > 0) & (index >= F.length(value) - 1)
        sampled = F.substr(letters, 1 + _random_int(index, F.length(letters)), F.lit(1))
        return F.when(
            is_unconstrained, F.decode(F.unhex(F.hex(code_point)), "UTF-16BE")
        ).otherwise(sampled)

    return _join_characters(
        F.transform(
            F.array_repeat(gendered_letters, F.length(value) + _extra_length()),
            sample_letter,
        )
    )


def _fake_family_name(value: Column) -> Column:
    return _random_stem(value, F.length(value))


def _random_stem(value: Column, target_length: Column) -> Column:
    """Generate alternating consonants and vowels in the name's script.

    The stem has about `target_length` letters, but at least five, and ends in a consonant.
    """
    scripts = F.array_repeat(
        _detect_script(value),
        F.greatest(target_length, F.lit(4)).bitwiseOR(1) + 2 * _relaxation_level(),
    )
    return _join_characters(
        F.transform(
            scripts, lambda script, index: _random_letter(script, index % 2 == 1, index)
        )
    )


def _detect_script(word: Column) -> Column:
    non_latin_cases = [
        F.when(word.rlike(rf"\p{{Is{script}}}"), script)
        for script in VOWELS
        if script != "Latin"
    ]
    return F.coalesce(*non_latin_cases, F.lit("Latin"))


def _random_letter(script: Column, is_vowel: Column, index: Column) -> Column:
    vowels, consonants = (
        F.map_from_arrays(F.lit(list(by_script)), F.lit(list(by_script.values())))
        for by_script in (VOWELS, CONSONANTS)
    )
    alphabet = F.when(is_vowel, vowels).otherwise(consonants)[script]
    return F.substr(alphabet, 1 + _random_int(index, F.length(alphabet)), F.lit(1))


def _random_digits(count: Column) -> Column:
    return _join_characters(
        F.transform(
            F.array_repeat(F.lit(10), count),
            lambda base, index: _random_int(index, base).cast("string"),
        )
    )


def _random_int(index: Column, choices: Column | int) -> Column:
    """Return a pseudorandom integer in [0, `choices`), determined by the attempt's seed and `index`."""
    return F.pmod(F.xxhash64("seed", index), F.lit(choices)).cast("int")


def _relaxation_level() -> Column:
    return F.floor(F.col("attempt") / STRICT_ATTEMPTS).cast("int")


def _extra_length() -> Column:
    return F.greatest(_relaxation_level() - _STEPS_AT_FIXED_LENGTH, F.lit(0))


def _concat_pair(first: Column, second: Column) -> Column:
    return F.concat_ws("", first, second)


def _join_characters(characters: Column) -> Column:
    return F.array_join(characters, "")
