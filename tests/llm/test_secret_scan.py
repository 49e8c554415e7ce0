"""Tests for secret detection and redaction. All credentials in this file are fake."""

import base64
import hashlib
import random
import re
import string
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from doorstep.llm.queries import secret_report
from doorstep.llm.secret_samples import generate_labelled_samples
from doorstep.llm.secret_scan import find_secrets, redact, train_model
from doorstep.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    create_df,
    with_conflicting_columns,
)
from tests.support import read_rows, sample_dir

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]
SAMPLES_SCHEMA = "sample string, is_random boolean"


@pytest.fixture(scope="module")
def model(spark):
    return train_model(
        generate_labelled_samples(
            read_corpus_table(spark, sample_dir("sf0.01"), "documents")
        )
    )


def spans_by_brute_force(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_flagged_fraction(spark, model, texts):
    rows = (
        find_secrets(documents(spark, enumerate(texts)), model)
        .select("secrets")
        .collect()
    )
    return sum(
        any(span.kind == "random" for span in row.secrets) for row in rows
    ) / len(rows)


def test_known_patterns_match_brute_force(spark, model):
    fragments = [
        "token",
        "PassWd",
        "API_key",
        "apikey",
        "ſecret",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
    ]
    fragments += [
        "AKIA",
        "ABCDEF12",
        "0123456789abcdef",
        "abcd",
        "token=",
        "secret = '",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=n % 60)) for n in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret: abcdefghij",
        "f" * 31,
        "f" * 32,
        "AKIA" + "X" * 11,
    ]
    texts += ["é token=abcdefgh " * 30_000, "a" * 300_000, "AKIA" + "X" * 12]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts * 2]), "secrets start a.b"
    )
    for row in find_secrets(docs, model).collect():
        pattern_spans = [span for span in row.secrets if span.kind != "random"]
        assert pattern_spans == spans_by_brute_force(row.text)


def test_detects_held_out_keys(spark, model):
    rng = random.Random(1)
    keys = [base64.b64encode(rng.randbytes(18 + n % 30)).decode() for n in range(300)]
    keys += [base64.b32encode(rng.randbytes(20)).decode() for _ in range(100)]
    keys += [rng.randbytes(16).hex().upper() for _ in range(100)]
    keys += [str(uuid.UUID(bytes=rng.randbytes(16))) for _ in range(100)]
    keys += [
        "key_" + "".join(rng.choices(string.ascii_letters, k=30)) for _ in range(100)
    ]
    assert (
        compute_flagged_fraction(spark, model, [f"Use {key} here." for key in keys])
        >= 0.99
    )


def test_false_positive_rate_is_low_on_held_out_identifiers_and_prose(spark, model):
    modules = [
        __import__(name) for name in ("os", "socket", "numpy", "pyarrow", "builtins")
    ]
    identifiers = {
        name
        for obj in [*modules, F, spark.catalog]
        for name in dir(obj)
        if len(name) >= 20
    }
    assert (
        len(identifiers) > 50
        and compute_flagged_fraction(spark, model, identifiers) <= 0.03
    )

    texts = [row["text"] for row in read_rows(sample_dir("sf0.1"), "documents")]
    words = {word for text in texts for word in re.findall(r"\b[A-Za-z]{20,}\b", text)}
    assert words and compute_flagged_fraction(spark, model, words) == 0


def test_model_scores_reflect_training_labels(spark):
    samples = [
        ("ababab", True),
        ("aabbaa", False),
        (None, True),
        ("zz", None),
        ("", False),
    ]
    model = train_model(create_df(spark, samples, SAMPLES_SCHEMA))
    tokens_df = create_df(spark, [("ababab",), ("aaabbb",), ("é",)], "token string")
    random_score, non_random_score, non_ascii_score = (
        row[0] for row in tokens_df.select(model.score(col("token"))).collect()
    )
    assert random_score > non_ascii_score == 0 > non_random_score


def test_overlapping_spans_are_redacted_once(spark, model):
    key = "0123456789abcdef" * 2
    expected = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        key: "[SECRET]",
        f'😀 token="x.{key}.y", {key}\né': '😀 token="[SECRET]", [SECRET]\né',
        f"{key} " * 20_000: "[SECRET] " * 20_000,
    }
    scanned_df = find_secrets(documents(spark, enumerate(expected)), model)
    redacted_df = scanned_df.select("text", redact(col("text"), col("secrets")))
    assert dict(redacted_df.collect()) == expected


def test_training_samples_exclude_oversized_words(spark):
    samples_df = generate_labelled_samples(
        documents(spark, [(1, "short " + "x" * 100_000)]), per_source=10
    )
    assert max(len(row.sample) for row in samples_df.collect()) < 100


def test_training_and_scanning_handle_empty_input(spark):
    assert set(train_model(create_df(spark, [], SAMPLES_SCHEMA)).log_ratios) == {0}
    docs = documents(spark, [])
    assert find_secrets(
        docs, train_model(generate_labelled_samples(docs, per_source=10))
    ).isEmpty()


def test_report_assignment_spans_include_key_name(spark, tmp_path):
    expected = {
        None: "",
        "password=1234567": "",
        "token=secret: abcdefgh": "",
        "password=12345678": "assign:0:17",
        "😀 Api_Key' : 'abcdefgh', é passwd=abcdefgh": "assign:2:22,assign:27:42",
        f'token = "{"a" * 32}"': "assign:0:41,hex:9:41",
        f"secret:AKIA{'X' * 12}": "assign:0:23,access:7:23",
    }
    documents(spark, enumerate(expected)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(secret_report(spark, str(tmp_path)).collect())
    for row, expected_spans in zip(rows, expected.values(), strict=True):
        assert re.sub(r",random:\d+:\d+", "", row.spans) == expected_spans
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [
            expected_spans.count(k) for k, *_ in SECRET_PATTERNS
        ]


def test_report_matches_brute_force_on_sample_data(spark):
    def build_expected_row(row):
        spans = spans_by_brute_force(row["text"], whole_matches=True)
        spans_str = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [spans_str.count(kind) for kind, *_ in SECRET_PATTERNS]
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(spans_str.encode()).hexdigest(),
            spans_str,
        )

    rows = secret_report(spark, sample_dir("sf0.01")).collect()
    actual_rows = [
        (*row[:-1], re.sub(r"random:\d+:\d+,?", "", row.spans).rstrip(","))
        for row in rows
    ]
    assert to_multiset(actual_rows) == to_multiset(
        map(build_expected_row, read_rows(sample_dir("sf0.01"), "documents"))
    )
