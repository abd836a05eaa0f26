"""Test secret scanning against Python regular expressions. All credentials here are fake."""

import random
import re
import string
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from hazeline.llm import queries, secret_scan
from tests.compare import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS

RANDOM_TOKEN = "q7ZxK2mW9vR4tLp8YbN3"
REFERENCE_PATTERNS = [
    ("assign", re.compile(secret_scan.ASSIGNMENT_PATTERN, re.ASCII), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
]


def find_secrets_with_regex(text):
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


@pytest.fixture(scope="module")
def model(spark, tiny):
    docs = queries.read_table(spark, tiny, "documents")
    return secret_scan.train(secret_scan.build_training_samples(docs, 50))


def test_pattern_matches_use_code_point_offsets(corpus, model):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        "😀é",
        "AKIA",
        "\n",
    ]
    fragments += ["0123abcd", "ABCD2345", "x.y/z+1", "toKen=", "token="]
    texts = ["".join(rng.choices(fragments, k=120)) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, "é 0123456789abcdef " * 5000]
    for row in secret_scan.scan_secrets(
        corpus(texts, [None] * len(texts), secrets=1), model
    ).collect():
        actual = [
            tuple(finding)[:3] for finding in row.secrets if finding.kind != "random"
        ]
        assert actual == find_secrets_with_regex(row.text)


def test_model_distinguishes_unseen_random_strings_from_identifiers(corpus, model):
    rng = random.Random(1)
    alphabet = string.ascii_letters + string.digits
    secrets = ["".join(rng.choices(alphabet, k=32)) for _ in range(200)]
    identifiers = [
        name for name in [*dir(F), *dir(corpus([])), *dir(pytest)] if len(name) >= 16
    ]
    flagged = secret_scan.scan_secrets(corpus([*secrets, *identifiers]), model).where(
        "size(secrets) > 0"
    )
    flagged = {text for (text,) in collect_sorted_rows(flagged, "text")}
    assert len(identifiers) > 100
    assert len(flagged.intersection(secrets)) >= 196
    assert not flagged.intersection(identifiers)


def test_redaction_replaces_each_secret_once_and_preserves_other_text(corpus, model):
    cases = {
        'é token = "0123456789abcdef0123" é': 'é token = "[SECRET]" é',
        f"AKIA{'X' * 14} and {RANDOM_TOKEN}": "[SECRET] and [SECRET]",
        f"password={RANDOM_TOKEN}.tail; next": "password=[SECRET]; next",
        "password=short": "password=short",
        "": "",
        None: None,
    }
    redacted = collect_sorted_rows(secret_scan.redact(corpus(list(cases)), model))
    assert redacted == list(enumerate(cases.values()))


def test_redacts_all_secrets_in_long_text(corpus, model):
    line = "é😀 token={} and more\n"
    text = line.format("0123456789abcdef") * 40_000
    redacted = secret_scan.redact(corpus([text]), model).first().text
    assert (
        redacted.splitlines(keepends=True)
        == [line.format(secret_scan.REDACTED)] * 40_000
    )


def test_fully_redacts_secret_after_invalid_utf8(spark, model):
    texts = [(0, b"\xff\xe9 0123456789abcdef end"), (1, b"\xff clean")]
    docs = spark.createDataFrame(texts, "doc_id long, text binary")
    redacted = secret_scan.redact(
        docs.withColumn("text", docs.text.cast("string")), model
    )
    assert collect_sorted_rows(
        redacted.withColumn("text", redacted.text.cast("binary"))
    ) == [
        (0, "\ufffd\ufffd [SECRET] end".encode()),
        texts[1],
    ]


def test_untrained_model_reports_only_pattern_matches(corpus):
    untrained_model = secret_scan.train(secret_scan.build_training_samples(corpus([])))
    (row,) = secret_scan.scan_secrets(
        corpus([f"{RANDOM_TOKEN} {'f' * 16}"]), untrained_model
    ).collect()
    assert [finding.kind for finding in row.secrets] == ["hex"]


def test_query_reports_findings_without_python_udfs_or_shuffle(
    spark, tiny, tiny_texts, capsys
):
    scanned = queries.markov_secret_scan(spark, tiny)
    scanned.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    for row in scanned.collect():
        expected_findings = find_secrets_with_regex(tiny_texts[row.doc_id])
        expected_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in expected_findings
        ]
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(row.spans.split(","))
        for kind, *_ in REFERENCE_PATTERNS:
            assert row[f"n_{kind}"] == sum(
                finding[0] == kind for finding in expected_findings
            )
