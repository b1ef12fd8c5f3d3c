"""Tests that PII surrogates are format-preserving, unique and consistent. All people and numbers are fictitious."""

import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rentroll.llm import pii_surrogates, queries
from rentroll.llm.pii import assign_surrogates, pseudonymize
from rentroll.llm.pii_lexicon import (
    CHINESE,
    FEMALE,
    GIVEN_NAME_ENDINGS,
    GIVEN_NAMES,
    KOREAN,
    MALE,
)
from tests.llm.corpus import write_corpus, documents, generate_text


def given_name_pattern(script: str, gender: str) -> str:
    """Return a regex that captures a surrogate given name for the script and gender."""
    letters = {
        "Latin": "[A-Z][a-z]+",
        "Cyrillic": "[А-Я][а-я]+",
        "Greek": "[Α-Ω][α-ω]+",
    }[script]
    return "({}(?:{}))".format(letters, "|".join(GIVEN_NAME_ENDINGS[script, gender]))


HE = given_name_pattern("Latin", MALE)
SHE = given_name_pattern("Latin", FEMALE)
FAMILY = "[A-Z][a-z]+"
LONG_TEXT = generate_text(1, 200_000)
PII_FREE_TEXT = "Version 1.2.3.4.5 of 2026-06-30 costs 1,234.56 @home; 999.1.1.1 is no address. Paul. So"
PII_FREE_TEXT += " says the Apache License of Quarzfeld University.\nZorblat Fennick\nIT IS ALL QUIET, Hmm Hmm."
PII_FREE_TEXT += " Dear Customer, a customer reads the Quarzfeld Times. A. Blorf at 10:20:30. Hello World!"
PII_FREE_TEXT += "".join(
    f"\n{word} the Grand Quarz Bank {word}"
    for word in "opens lends saves grows closes".split()
)
PII_FREE_TEXT += "\nthe Grand Quarz\nBank"
PII_FREE_TEXT += "\na stubborn 1984-03-07, built on 7 March 1984, part C03005988, an account of 12345678 words"
PII_FREE_TEXT += "\n王国的先生们在黄河边，这位女士姓名不详。 고객님, 김치찌개 주세요."
# Each case is (input text, expected output regex). Backreferences check that the same surrogate is reused.
CASES = {
    "email": (
        "To Jo.Doe7@post.example.org, jo.doe7@post.example.org.",
        r"To ([A-Z][a-z]\.[A-Z][a-z]{2}\d@\w{4}\.\w{7}\.org), (?i:\1)\.",
    ),
    "apostrophe": ("D'Arcy@mail.example.com", r"[A-Z]'[A-Z][a-z]{3}@\w{4}\.\w{7}\.com"),
    "cyrillic_email": ("пётр@почта.рф", r"[а-я]{4}@[а-я]{5}\.рф"),
    "phone": (
        "+1 (212) 555-0147 or 212.555.0147",
        r"\+1 \((\d{3})\) (\d{3})-(\d{4}) or \1\.\2\.\3",
    ),
    "foreign_phone": ("+33 1 23 45 67 89", r"\+33 \d( \d\d){4}"),
    "card": (
        "4111 2222 3333 4444=4111222233334444",
        r"(4\d{3}) (\d{4}) (\d{4}) (\d{4})=\1\2\3\4",
    ),
    "ssn": ("(078-05-1120)", r"\(\d{3}-\d\d-\d{4}\)"),
    "ip": ("😀 203.0.113.42!!", r"😀 [12]\d\d\.\d\.[12]\d\d\.\d\d!!"),
    "woman": (
        "Maria Oakes left. Oakes, or Maria",
        given_name_pattern("Latin", FEMALE) + r" ([A-Z][a-z]+) left\. \2, or \1",
    ),
    "man": (
        "Mr. Zebulon O'Hara",
        rf"Mr\. {given_name_pattern('Latin', MALE)} [A-Z][a-z]+",
    ),
    "couple": (
        "Иван Петров, Анна Петрова",
        rf"{given_name_pattern('Cyrillic', MALE)} ([А-Я][а-я]+ов), {given_name_pattern('Cyrillic', FEMALE)} \2а",
    ),
    "greek": ("Ελένη Νικολάου", given_name_pattern("Greek", FEMALE) + " [Α-Ω][α-ω]+ου"),
    "spaced_phone": (
        "646 555 0199, 01 23 45 67 89",
        r"\d{3} \d{3} \d{4}, 0\d( \d\d){4}",
    ),
    "iban": ("GB82 WEST 1234 5698 7654 32 BIC", r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d BIC"),
    "ipv6": (
        "2001:db8::8a2e:370 2001:0DB8:0:0:0:0:8A2E:0370",
        r"2001:(\w{3})::(\w{4}):(\w{3}) (?i:2001:0\1(:0){4}:\2:0\3)",
    ),
    "double": (
        "Hans-Peter Müller und Jean-Pierre Dupont",
        f"{HE}-{HE} {FAMILY} und {HE}-{HE} {FAMILY}",
    ),
    "two_families": ("Maria Garcia Lopez", f"{SHE} {FAMILY} {FAMILY}"),
    "unlisted": (
        "Kevin Smith met Aisha Khan and Wei Zhang",
        f"{HE} {FAMILY} met {SHE} {FAMILY} and {HE} {FAMILY}",
    ),
    "initial": ("John F. Kennedy", rf"{HE} (?!F)[A-Z]\. {FAMILY}"),
    "capitals": (
        "JOHN SMITH; Smith, John",
        r"([A-Z]+) ([A-Z]+); (?=[A-Z][a-z]+, [A-Z][a-z]+$)(?i:\2, \1)",
    ),
    "particle": ("Peter van Dyke", f"{HE} van {FAMILY}"),
    "learned": (
        "AISHA OKAFOR\nNovak, Kevin\nby Q. Zhang",
        rf"[A-Z]+ [A-Z]+\n{FAMILY}, {HE}\nby (?!Q)[A-Z]\. {FAMILY}",
    ),
    "opener": ("And Tomasz Wrona left", f"And {HE} {FAMILY} left"),
    "greeting": ("Dear Anselm, my name is Odilia.", rf"Dear {HE}, my name is {SHE}\."),
    "office": (
        "Senator Quibble met Sir Elmo Vantreek Jr.",
        rf"Senator {FAMILY} met Sir {HE} {FAMILY} Jr\.",
    ),
    "citation": (
        "see Brandvold, J. and K. Lisk",
        rf"see {FAMILY}, (?!J)[A-Z]\. and (?!K)[A-Z]\. {FAMILY}",
    ),
    "street": (
        "at 221B Old Quarz Street",
        r"at [1-9]\d\d[A-Z] [A-Z][a-z]{2} [A-Z][a-z]{4} Street",
    ),
    "hardware": (
        "ac:1a:2b:3c:4d:5e AC:1A:2B:3C:4D:5E",
        r"(ac(?::[\da-f]{2}){5}) (?=[^a-z]+$)(?i:\1)(?<!4D:5E)",
    ),
    "spaced_ssn": ("078 05 1120", r"\d{3} \d\d \d{4}"),
    "trailing": (
        "Anna Vollrath Top Tip, a top tip",
        f"{SHE} {FAMILY} Top Tip, a top tip",
    ),
    "birthday": (
        "DOB: 1984-03-07, née le 07.03.1984",
        r"DOB: 1984-(?!03-07)(\d\d)-(\d\d), née le \2\.\1\.1984",
    ),
    "spelled_birthday": (
        "Anna Vollrath, born March 7th, 1984",
        rf"{SHE} {FAMILY}, born \w+ \d\d?(st|nd|rd|th), 1984",
    ),
    "record": (
        "Passport no. C03005988, MRN #4417729",
        r"Passport no\. [A-Z]\d{8}, MRN #\d{7}",
    ),
    "chinese": (
        "请王小林先生和赵文女士来，王先生说：我叫陈小林今年",
        rf"请(?!王)([{CHINESE.families}])([{CHINESE.given[MALE]}]{{2}})先生和(?!赵|\1).[{CHINESE.given[FEMALE]}]女士来，"
        r"\1先生说：我叫(?!陈|\1).\2今年",
    ),
    "korean": (
        "김민희 씨, 제 이름은 김도훈입니다",
        rf"(?!김)([{KOREAN.families}])[{KOREAN.given[FEMALE]}]{{2}} 씨, 제 이름은 \1[{KOREAN.given[MALE]}]{{2}}입니다",
    ),
    "elsewhere": ("Dr. Oakes", r"Dr\. [A-Z][a-z]+"),
}
NON_PII_WORDS = {
    "left",
    "2001",
    "Dear",
    "name",
    "Senator",
    "Street",
    "born",
    "1984",
    "Passport",
}
ROWS = [(doc_id, text, name) for doc_id, (name, (text, _)) in enumerate(CASES.items())]
EDGE_CASE_ROWS = [
    (50, None, "null"),
    (51, "", "empty"),
    (52, PII_FREE_TEXT, "clean"),
    (53, f"{LONG_TEXT} 203.0.113.42", "long"),
]
EDGE_CASE_ROWS += [
    (54, "a" * 10**6 + "@", "run"),
    (None, "078-05-1120", "twice", None),
    (None, "078-05-1120", "twice", None),
]


@pytest.fixture(scope="module")
def result(spark):
    return pseudonymize(
        documents(spark, ROWS + EDGE_CASE_ROWS), "first secret"
    ).collect()


@pytest.fixture(scope="module")
def texts(result):
    return {row.lang: row.text for row in result}


@pytest.mark.parametrize("name", CASES)
def test_surrogate_preserves_format_and_differs_from_original(texts, name):
    original, pattern = CASES[name]
    assert re.fullmatch(pattern, texts[name]), texts[name]
    assert not set(re.findall(r"\w{4,}", original)) - NON_PII_WORDS & set(
        re.findall(r"\w{4,}", texts[name])
    )


def test_card_surrogate_passes_luhn_check(texts):
    digits = [int(digit) for digit in texts["card"][:-17:-1]]
    assert (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def test_iban_surrogate_passes_mod_97_check(texts):
    iban = texts["iban"].removesuffix("BIC").replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def test_surrogates_are_consistent_across_documents(texts):
    assert texts["elsewhere"].split()[1] == texts["woman"].split()[1]
    assert texts["long"] == f"{LONG_TEXT} {texts['ip'][2:-2]}"
    assert texts["spaced_phone"][-13:] == texts["foreign_phone"][-13:]
    assert texts["capitals"].split()[-1] == texts["initial"].split()[0]
    assert texts["twice"] == texts["ssn"][1:-1] == texts["spaced_ssn"].replace(" ", "-")


def test_handles_edge_case_rows(result, texts):
    assert [texts[name] for name in ("null", "empty", "clean")] == [
        None,
        "",
        PII_FREE_TEXT,
    ]
    counts = Counter((row.lang, row.n_replaced) for row in result)
    assert (
        counts["twice", 1] == 2
        and counts["woman", 4] == counts["null", 0] == counts["run", 0] == 1
    )
    assert len(result) == len(ROWS + EDGE_CASE_ROWS)
    assert all(
        row.n_chars == len(row.text) and row.mentions == "theirs"
        for row in result
        if row.text
    )


def test_surrogates_depend_on_secret_but_not_row_order(spark, texts):
    def pseudonymize_reversed(secret):
        return (
            pseudonymize(documents(spark, ROWS[::-1]).repartition(2), secret)
            .select("lang", "text")
            .collect()
        )

    assert all(
        text == texts[name] for name, text in pseudonymize_reversed("first secret")
    )
    assert all(
        text != texts[name] for name, text in pseudonymize_reversed("second secret")
    )


def test_surrogates_in_small_value_spaces_do_not_collide_with_each_other_or_real_values(
    spark,
):
    entities = [
        ("ip", ".".join(f"{number:04d}"), None) for number in range(0, 10_000, 2)
    ]
    entities += [("given", name.lower(), MALE) for name in GIVEN_NAMES["Greek", MALE]]
    entities += [
        ("given", "小" + chr(ord(CHINESE.first) + number), FEMALE)
        for number in range(2000)
    ]
    mapping_df = assign_surrogates(
        spark.createDataFrame(entities, "kind string, value string, gender string"),
        "secret",
    )
    values, surrogates = zip(*mapping_df.select("value", "surrogate").collect())
    assert len(values) == len(set(values)) == len(set(surrogates)) == len(entities)
    assert not set(values) & set(surrogates)
    assert (
        sum(
            bool(re.fullmatch(f"[{CHINESE.given[FEMALE]}][一-龥]", surrogate))
            for surrogate in surrogates
        )
        == 2000
    )


def test_surrogates_are_lengthened_when_value_space_is_exhausted(spark, monkeypatch):
    monkeypatch.setattr(pii_surrogates, "_STEPS_AT_FIXED_LENGTH", 0)
    phones_df = spark.range(2, 10).selectExpr(
        "'phone' kind", "string(id) value", "string(NULL) gender"
    )
    surrogates = {
        row.surrogate for row in assign_surrogates(phones_df, "secret").collect()
    }
    assert len(surrogates) == 8 and all(
        re.fullmatch(r"\d{2,3}", surrogate) for surrogate in surrogates
    )


def test_100k_given_names_get_distinct_single_word_surrogates(spark):
    name_col = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    synthetic_df = spark.range(100_000).select(name_col.alias("value"))
    lexicon_df = spark.createDataFrame(
        [(name.lower(),) for name in GIVEN_NAMES["Latin", FEMALE]], "value string"
    )
    entities_df = synthetic_df.union(lexicon_df).withColumns(
        {"kind": F.lit("given"), "gender": F.lit(FEMALE)}
    )
    mapping = assign_surrogates(entities_df, "secret").toArrow().to_pydict()
    assert len(set(mapping["surrogate"]) - set(mapping["value"])) == entities_df.count()
    assert all(
        re.fullmatch(SHE, surrogate.capitalize()) for surrogate in mapping["surrogate"]
    )


UNLISTED_GIVEN_NAMES = """Aarav Akira Amara Bjorn Chidi Dmitri Eszter Farid Giulia Hiroshi Ingrid Jamal Kwame Leila Mateo Nadia
    Oksana Pavel Quentin Rohan Siobhan Tariq Uma Vikram Wanjiru Ximena Yusuf Zainab""".split()
SURNAMES = """Abara Bianchi Castellanos Dubois Eriksen Fujimoto Gallagher Haddad Ivanovic Jankowski Kowalczyk Lindqvist
    Mbeki Nakamura Okonkwo Papadakis Quiroga Rasmussen Sandoval Takahashi Uchenna Vasquez Wojcik Yilmaz""".split()
# NOUNS are common nouns that are also person names. THINGS are words used to build non-person entity names.
NOUNS = "grace hope hunter rose baker cook hill stone".split()
THINGS = "golden silent autumn harbor valley".split()
PLACES = ["Kuala Lumpur", "Buenos Aires", "Addis Ababa", "Phnom Penh", "Sierra Leone"]
PERSON_TEMPLATES = ["said {} yesterday", "thanks to {} who", "interviewed {} about"]
PLACE_TEMPLATES = ["located in {} near", "flights to {} are"]


def test_names_outside_lexicon_are_detected_and_replaced_one_to_one(spark):
    rng = random.Random(0)
    lexicon_names = GIVEN_NAMES["Latin", MALE] + GIVEN_NAMES["Latin", FEMALE]
    generators = {
        "listed": lambda: (
            f"{rng.choice(lexicon_names)} {rng.choice(SURNAMES)}",
            PERSON_TEMPLATES,
        ),
        "unlisted": lambda: (
            f"{rng.choice(UNLISTED_GIVEN_NAMES)} {rng.choice(SURNAMES + NOUNS).title()}",
            ["{}"],
        ),
        "unique": lambda: (
            generate_text(rng.random(), 2, "de").title(),
            ["{}", *PERSON_TEMPLATES],
        ),
        "nouns": lambda: (
            f"{rng.choice(NOUNS[:4])} {rng.choice(NOUNS[4:])}".title(),
            PERSON_TEMPLATES,
        ),
        "thing": lambda: (
            " ".join(rng.sample(THINGS, 2)).title(),
            ["{}", *PLACE_TEMPLATES],
        ),
        "place": lambda: (rng.choice(PLACES), PLACE_TEMPLATES),
    }
    cases = [
        (kind, *generators[kind]())
        for kind in rng.choices(list(generators), [3, 2, 2, 1, 1, 1], k=1000)
    ]
    common_words = " ".join(NOUNS + THINGS)
    texts = [
        f"{generate_text(i, 9)} {rng.choice(templates).format(name)} {generate_text(-i, 9)}. {common_words}"
        for i, (_, name, templates) in enumerate(cases)
    ]
    df = documents(spark, list(enumerate(texts)))
    results = sorted(pseudonymize(df, "secret").select("doc_id", "text").collect())

    pairs, replaced = set(), Counter()
    for (kind, name, _), before, (_, after) in zip(cases, texts, results, strict=True):
        changed = {
            pair
            for pair in zip(before.split(), after.split(), strict=True)
            if pair[0] != pair[1]
        }
        assert {old for old, _ in changed} <= set(name.split())
        replaced[kind] += (
            bool(changed)
            if kind in ("thing", "place")
            else len(changed) == len(set(name.split()))
        )
        pairs |= {((name.split().index(old), old), new) for old, new in changed}
    rates = {
        kind: replaced[kind] / count
        for kind, count in Counter(kind for kind, _, _ in cases).items()
    }
    assert rates == pytest.approx(
        dict(listed=1, unlisted=1, unique=1, nouns=1, thing=0, place=0), abs=0.02
    )
    assert len(pairs) == len(dict(pairs)) == len({new for _, new in pairs})


def test_runtime_scales_linearly_on_pii_dense_text(spark):
    def measure_seconds(count: int) -> float:
        text = " ".join(f"é user{number}@example.org" for number in range(count))
        start = time.perf_counter()
        (row,) = pseudonymize(documents(spark, [(1, text)]), "secret").collect()
        assert (row.n_replaced, len(row.text)) == (
            count,
            len(text),
        ) and "example" not in row.text
        return time.perf_counter() - start

    assert 4 * measure_seconds(20_000) > measure_seconds(80_000)


def test_job_warns_when_using_public_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(queries.pii, "pseudonymize", lambda df, secret: df)
    with pytest.warns(UserWarning, match="public key"):
        queries.pseudonymized_documents(
            spark, write_corpus(tmp_path, documents=documents(spark, []))
        )


def test_empty_table(spark):
    assert pseudonymize(documents(spark, []), "secret").count() == 0
