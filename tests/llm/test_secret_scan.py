"""All passwords, keys and tokens in this module are fake test data."""

import hashlib
import random
import re
import string

import pytest

from mendline.llm.markov import RandomnessModel, generate_labelled_samples
from mendline.llm.queries import secret_spans
from mendline.llm.secret_scan import scan_secrets
from mendline.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sorted_rows,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def brute_force(text):
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, text or "")
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text or "")
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs_df = documents(
        spark, enumerate([*EDGE_CASE_TEXTS, *(prose(rng, 200) for _ in range(30))])
    )
    return RandomnessModel.train(
        generate_labelled_samples(with_conflicting_columns(docs_df, "words"))
    )


def test_pattern_spans_match_python_regex_search(spark, model):
    rng = random.Random(2)
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "abc",
    ]
    fragments += ["AKIA", "A1B2C3D4", "0f" * 6]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        "token=token: abcdefg",
        "é password=hunter22 " * 20_000,
        "f" * 300_000,
    ]
    rows = [*enumerate(texts), (None, "secret: 'abcdef'"), (4, "one")]

    scanned_rows = (
        scan_secrets(with_conflicting_columns(documents(spark, rows)), model)
        .select("doc_id", "spans", "word")
        .collect()
    )

    actual = (
        (doc_id, [tuple(span) for span in spans if span.kind != "random"], extra)
        for doc_id, spans, extra in scanned_rows
    )
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, brute_force(text), "extra") for doc_id, text in rows
    )


def test_detects_random_strings_and_ignores_identifiers(spark, model):
    rng = random.Random(3)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
        "0123456789abcdef",
    ]
    keys = [
        rng.choice(["", "key_"]) + "".join(rng.choices(rng.choice(alphabets), k=30))
        for _ in range(200)
    ]
    non_secrets = [
        "getUserAccountBalance",
        "MAX_RETRIES_PER_MINUTE",
        "internationalization",
        "quarterly_report_2024_final",
    ]
    non_secrets += [
        "AbstractSingletonProxyFactoryBean",
        "/usr/local/share/fonts",
        "a-very-long-article-slug",
    ]
    non_secrets += ["=" * 9 + "-" * 40]
    docs_df = documents(spark, enumerate(f"é {token}." for token in keys + non_secrets))

    scanned_rows = scan_secrets(docs_df, model).collect()

    detected = {
        row.text[span.start : span.end]
        for row in scanned_rows
        for span in row.spans
        if span.kind == "random"
    }
    assert detected <= set(keys) and len(detected) >= 0.97 * len(keys)


def test_no_usable_samples_yield_zero_log_ratios_and_empty_input_returns_no_rows(spark):
    samples_df = create_local_df(
        spark,
        [{"token": "abc"}, {"is_random": True}],
        "token string, is_random boolean",
    )
    untrained_model = RandomnessModel.train(samples_df)
    assert set(untrained_model.log_ratios) == {0}
    assert scan_secrets(documents(spark, []), untrained_model).collect() == []


def test_query_computes_span_digests_without_python_udfs(spark, sample):
    scanned_df = secret_spans(spark, sample)
    expected = []
    for doc_id, text in (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    ):
        spans = brute_force(text)
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append((doc_id, *counts, digest))
    assert sorted_rows(scanned_df.drop("spans").collect()) == sorted_rows(expected)
    assert not re.search(
        "Python|Arrow|Pandas",
        scanned_df._jdf.queryExecution().executedPlan().toString(),
    )
