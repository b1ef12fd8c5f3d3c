"""Tests for secret spans (compared against Python's `re`) and ownership-based verdicts. All credentials are fake."""

import hashlib
import random
import re
import time
from collections import Counter

from rentroll.llm import queries
from rentroll.llm.secret_scan import OwnershipConfig, mask_secrets, scan_secrets
from tests.llm.corpus import documents, generate_text

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
HEX = "9f86d081884c7d659a2feaa0c55ad015"
ACCESS = "AKIA" + "Q7W3E9R1T5Y8U2I6"
OPAQUE = "tk_3Fq9Zr7Lm2Xw8Vb4Nc6Hs1Jd"


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_counts_and_digests_match_reference(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "Token",
        "API_KEY",
        "passwd",
        "to\u212aen",
        "=",
        "= '",
        '":',
        " ",
        "\n",
        "😀",
        "é",
        "short",
    ]
    parts += [HEX, HEX[:23], ACCESS, "AKIA"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(500)]
    texts += [
        None,
        "",
        "token=token = abcdefg",
        f"{generate_text(1, 200_000)} {HEX}",
        f"😀 secret={HEX} " * 3000,
        "a" * 10**6,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (0, HEX), (None, HEX, None, None)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    results = queries.document_secrets(spark, str(tmp_path)).collect()

    def build_expected_row(doc_id, text, *_):
        spans = reference_spans(text or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = Counter(kind for kind, *_ in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        return (
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            digest,
            serialized,
        )

    actual = [
        (
            *row[:5],
            ",".join(span for span in row.spans.split(",") if "live" not in span),
        )
        for row in results
    ]
    assert Counter(actual) == Counter(build_expected_row(*row) for row in rows)
    assert any("live" in row.spans for row in results)


CORPUS = [
    *((i, f"key {ACCESS}", "en", f"owner{i % 3}") for i in range(5)),
    *((i, f'token = "{HEX}" in copy {i}', "en", "one owner") for i in range(10, 20)),
    (20, "password: changeme", "en", None),
    (
        21,
        f"😀 {OPAQUE} and db://admin:Tr0ub4dor@host, not AVeryLongButOrdinaryClassName2",
        "en",
        "owner0",
    ),
    (22, None),
    (23, ""),
]


def test_ownership_classifies_secrets_as_example_or_live(spark):
    findings_by_doc = dict(scan_secrets(documents(spark, CORPUS)).collect())
    verdicts = {
        doc_id: [
            (finding.kind, finding.repositories, finding.owners, finding.verdict)
            for finding in findings
        ]
        for doc_id, findings in findings_by_doc.items()
    }
    assert verdicts[0] == [("access", 5, 3, "example")]
    assert verdicts[10] == [("assign", 10, 1, "live"), ("hex", 10, 1, "live")]
    assert verdicts[20] == [("assign", 1, 0, "doubtful")]
    assert verdicts[21] == [("opaque", 1, 1, "live"), ("url", 1, 1, "live")]
    assert verdicts[22] == verdicts[23] == []
    single_repo_row = scan_secrets(
        documents(spark, CORPUS[:5]), OwnershipConfig(repository="lang")
    ).first()
    assert single_repo_row.findings[0].verdict == "doubtful"


def test_masks_all_secrets_except_examples(spark):
    df = documents(spark, [*CORPUS, CORPUS[5], (None, HEX)])
    masked_df = mask_secrets(df)
    assert masked_df.columns == df.columns
    rows = masked_df.collect()
    texts = {row.doc_id: row.text for row in rows}
    assert len(rows) == len(CORPUS) + 2 and all(
        row.n_chars == len(row.text) for row in rows if row.text
    )
    assert [texts[doc_id] for doc_id in (0, 10, 20, 21, 22, 23, None)] == [
        f"key {ACCESS}",
        'token = "[SECRET]" in copy 10',
        "password: [SECRET]",
        "😀 [SECRET] and db://admin:[SECRET]@host, not AVeryLongButOrdinaryClassName2",
        None,
        "",
        "[SECRET]",
    ]


def test_ownership_counts_match_reference(spark):
    rng = random.Random(1)
    values = [hashlib.sha256(bytes([number])).hexdigest() for number in range(60)]
    secret_pairs = [
        rng.choices(values, [1 / rank for rank in range(1, 61)], k=2)
        for _ in range(150)
    ]
    rows = [
        (
            rng.choice([None, *range(40)]),
            " ".join(pair),
            "en",
            rng.choice([None, *"aabcd"]),
        )
        for pair in secret_pairs
    ]

    def compute_ownership(value: str) -> tuple:
        repositories, owners = (
            len({row[i] for row in rows if value in row[1]} - {None}) for i in (0, 3)
        )
        verdict = (
            "example"
            if repositories >= 5 and owners >= 3
            else "live" if owners <= 1 else "doubtful"
        )
        return repositories, owners, verdict

    results = scan_secrets(documents(spark, rows)).collect()
    expected = [
        (row[0], *map(compute_ownership, pair)) for row, pair in zip(rows, secret_pairs)
    ]
    assert Counter(
        (row.doc_id, *(finding[-3:] for finding in row.findings)) for row in results
    ) == Counter(expected)


def test_masking_runtime_scales_linearly_on_secret_dense_text(spark):
    def measure_seconds(count: int) -> float:
        text = "".join(
            f"é {hashlib.sha256(str(number).encode()).hexdigest()[:46]}\n"
            for number in range(count)
        )
        start = time.perf_counter()
        assert (
            mask_secrets(documents(spark, [(1, text)])).collect()[0].text
            == "é [SECRET]\n" * count
        )
        return time.perf_counter() - start

    assert 5 * measure_seconds(25_000) > measure_seconds(100_000)


def test_empty_table(spark):
    assert scan_secrets(documents(spark, [])).count() == 0
