"""Tests for URL classification. All URLs are synthetic test data."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from regatlas.llm.queries import read_table
from regatlas.llm.url_filter import (
    UrlRule,
    UrlModel,
    classify_urls,
    parse_urls,
    train_url_model,
)
from tests.llm.support import prose, uses_python_workers, with_placeholder_columns
from tests.support.frames import get_physical_plan, collect_rows

RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("allow", "tie.org", "/a"),
    UrlRule("block", "tie.org", "/a"),
]
ALLOW_ALL = UrlModel(np.zeros(4), -3.0)
BLOCK_ALL = UrlModel(np.zeros(4), 3.0)


def make_urls_df(spark, *urls):
    return spark.createDataFrame([(url,) for url in urls], "url STRING")


def make_labelled_df(spark, seeds):
    """Build labelled URLs that are blocked only if the host contains `casino` or the path contains `warez`."""
    rows = []
    for seed in seeds:
        name, page = prose(seed, 2).split()
        rows += [
            (f"https://{name}casino.example/{page}", True),
            (f"https://{name}.example/warez/{page}", True),
            (f"https://{name}warez.example/{page}", False),
            (f"https://{name}.example/casino/{page}", False),
            (f"https://{name}.example/{page}", False),
        ]
    return spark.createDataFrame(rows, "url STRING, blocked BOOLEAN")


def test_parses_host_and_path(spark):
    expected = {
        "https://WWW.Example.COM/A/b?x=/y#z": ("www.example.com", "/A/b"),
        "http://Äb.de:80#/x": ("Äb.de:80", ""),
        "a://h?u=b://c/d": ("h", ""),
        "x:///only\npath": ("", "/only\npath"),
        "example.com/no-scheme": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    assert {
        url: (host, path)
        for url, host, path in collect_rows(parse_urls(make_urls_df(spark, *expected)))
    } == expected


@pytest.mark.parametrize(
    ("model", "otherwise"), [(ALLOW_ALL, "allow"), (BLOCK_ALL, "block")]
)
def test_applies_longest_matching_rule_and_falls_back_to_model(spark, model, otherwise):
    expected = {
        "http://a.b.example.net/en/1": ("example.net/en/", "allow"),
        "http://EXAMPLE.net/en/": ("example.net/en/", "allow"),
        "http://example.net/EN/": ("net/", "block"),
        "http://badexample.net/en/": ("net/", "block"),
        "http://tie.org/ab": ("tie.org/a", "block"),
        "http://example.net": (None, otherwise),
        "http://internet/": (None, otherwise),
        None: (None, otherwise),
    }
    rows = collect_rows(
        classify_urls(make_urls_df(spark, *expected), model, RULES),
        "url",
        "rule",
        "verdict",
    )
    assert {url: (rule, verdict) for url, rule, verdict in rows} == expected


def test_model_distinguishes_host_from_path_on_unseen_urls(spark):
    nulls_df = spark.createDataFrame(
        [(None, True), ("http://a/", None)], "url STRING, blocked BOOLEAN"
    )
    model = train_url_model(
        make_labelled_df(spark, range(60)).union(nulls_df), max_examples=250
    )
    rows = collect_rows(
        classify_urls(make_labelled_df(spark, range(100, 140)), model),
        "blocked",
        "verdict",
    )
    assert (
        np.mean([blocked == (verdict == "block") for blocked, verdict in rows]) > 0.97
    )


def test_risk_is_logistic_function_of_hashed_ngrams(spark):
    model = UrlModel(np.random.default_rng(0).normal(size=64).round(3), 0.25)
    parts = {"host": "^ab.io$", "path": "^/xyz$"}
    ngrams = [
        (part, text[start : start + n])
        for part, text in parts.items()
        for n in (3, 4, 5)
        for start in range(len(text) - n + 1)
    ]
    hashes = collect_rows(
        spark.createDataFrame(ngrams, "part STRING, gram STRING").select(
            F.hash("part", "gram")
        )
    )
    buckets = list({value % 64 for (value,) in hashes})
    log_odds = model.bias + model.weights[buckets].sum() / math.sqrt(len(buckets))
    row = classify_urls(make_urls_df(spark, "http://ab.io/XYZ"), model).first()
    assert row.risk == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_handles_edge_case_inputs(spark):
    untrained_model = train_url_model(make_labelled_df(spark, []))
    long_url = "http://a.org/" + "abcdefghij" * 20_000
    urls_df = with_placeholder_columns(
        make_urls_df(spark, long_url, long_url, None),
        "host",
        "risk",
        "VERDICT",
        "result",
    )
    classified_df = classify_urls(urls_df, untrained_model)
    assert collect_rows(classified_df, "host", "risk", "verdict", "result") == [
        (host, 0.5, "allow", "result") for host in ("a.org", "a.org", "")
    ]
    assert classify_urls(make_urls_df(spark), untrained_model, RULES).count() == 0


def test_classification_avoids_python_workers_and_shuffle(spark, sample_store):
    classified_df = classify_urls(
        read_table(spark, sample_store, "pages"), BLOCK_ALL, RULES
    ).select("page_id", "verdict")
    assert not uses_python_workers(classified_df)
    assert "Exchange" not in get_physical_plan(
        classified_df
    ) and "html" not in get_physical_plan(classified_df)
