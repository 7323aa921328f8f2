"""Test secret spans against Python's regular expressions, and the Markov models on unseen tokens.

All credentials in this file are fake test data.
"""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import size

from reelrank.llm import queries, secret_scan
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df

FRAGMENTS = [
    "token",
    "API_KEY",
    "apikey",
    "Passwd",
    ": ",
    *'= "\n😀é',
    "abc12",
    "AKIA",
    "Q7" * 8,
    "0f" * 6,
]
IDENTIFIERS = (
    "getUserAccountSettings MAX_RETRY_ATTEMPT_COUNT internationalization AbstractSingletonProxyFactoryBean "
    "read_parquet_with_schema com/articles/2024/how-to-bake-bread 4111111111111111 Donaudampfschifffahrt "
    "backup_2024-01-15_final XMLHttpRequestUpload CHARACTERISTICALLY ------------------------"
).split()


@pytest.fixture(scope="module")
def models(spark):
    return secret_scan.train(
        secret_scan.generate_training_samples(
            create_documents_df(spark, map(prose, range(100)))
        )
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(80))) for _ in range(300)
    ]
    boundary_cases = [
        "token: token: abcdefg",
        "secret=abcde",
        "secret=abcdef",
        "AKIA" + "B" * 15,
        "AKIA" + "B" * 16,
        "f" * 23,
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *boundary_cases,
        "ſecret=abcdefg",
        f"é😀 password={'0a' * 12} {prose(1, 20)} " * 5000,
    ]


def test_pattern_spans_match_brute_force(spark, models, texts):
    findings = collect_by_id(
        secret_scan.scan(
            with_conflicting_columns(create_documents_df(spark, texts)), models
        )
    )
    for doc_id, text in enumerate(texts):
        pattern_spans = [
            tuple(span) for span in findings[doc_id].secrets if span.kind != "random"
        ]
        assert pattern_spans == brute_force.pattern_spans(text)


def test_redaction_masks_exactly_the_detected_spans(spark, models, texts):
    docs_df = with_conflicting_columns(create_documents_df(spark, texts))
    findings = collect_by_id(secret_scan.scan(docs_df, models))
    redacted_df = secret_scan.redact(docs_df, models)
    assert redacted_df.columns == docs_df.columns
    for doc_id, row in collect_by_id(redacted_df).items():
        characters = list(texts[doc_id] or "")
        for span in findings[doc_id].secrets:
            characters[span.start : span.end] = "\1" * (span.end - span.start)
        assert row.text == (
            texts[doc_id]
            and re.sub("\1+", secret_scan.PLACEHOLDER, "".join(characters))
        )


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + string.digits,
        "0123456789abcdef",
    ],
)
def test_detects_random_strings_without_pattern_match(spark, models, alphabet):
    rng = random.Random(1)
    docs_df = create_documents_df(
        spark,
        [f"é use {''.join(rng.choices(alphabet, k=22))} here" for _ in range(300)],
    )
    spans_per_doc = [
        list(map(tuple, row.secrets))
        for row in secret_scan.scan(docs_df, models).collect()
    ]
    assert spans_per_doc.count([("random", 6, 28)]) >= 0.93 * len(spans_per_doc)


def test_ordinary_identifiers_are_not_flagged(spark, models):
    assert (
        not secret_scan.scan(create_documents_df(spark, IDENTIFIERS), models)
        .where(size("secrets") > 0)
        .collect()
    )


def test_models_learn_from_provided_labels(spark):
    rows = [("xy" * 20, True), ("ab" * 20, False), (None, True), ("ab" * 90, None)]
    training_df = create_df(spark, "sample string, is_secret boolean", rows)
    docs_df = create_documents_df(spark, ["xy" * 10, "ab" * 10])
    findings = collect_by_id(secret_scan.scan(docs_df, secret_scan.train(training_df)))
    assert len(findings[0].secrets) == 1 and not findings[1].secrets
    assert not any(
        row.secrets
        for row in secret_scan.scan(
            docs_df, secret_scan.train(training_df.limit(0))
        ).collect()
    )


def test_scans_sample_data_without_python_udfs_or_shuffle(spark, samples):
    result_df = queries.secret_findings(spark, str(samples / "sf0.1"))
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    findings = collect_by_id(result_df)
    n_false_positives = 0
    for doc in read_sample_rows(samples, "documents", "sf0.1"):
        row = findings[doc["doc_id"]]
        expected_spans = [
            ":".join(map(str, span)) for span in brute_force.pattern_spans(doc["text"])
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(expected_spans) and set(
            expected_spans
        ) <= set(row.spans.split(","))
        n_false_positives += bool(row.spans) and not expected_spans
    assert n_false_positives <= 2
