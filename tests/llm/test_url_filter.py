"""Test URL rule matching and model accuracy on held-out URLs. All sites are fictitious."""

from __future__ import annotations

import random

import pytest

from reelkin.llm.url_filter import UrlModel, classify_urls
from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import table, words

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"
RULES_SCHEMA = "host string, path string, verdict string"
ALLOW_ALL_MODEL = UrlModel((0.0,), 0.0)


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        ("org", "/", "allow"),
        ("Example.org", "/es/", "block"),
        ("a.example.org", "/e", "allow"),
    ]
    rules += [
        ("test", None, "block"),
        ("test", None, "block"),
        (None, "/", "block"),
        ("net", "/", None),
    ]
    cases = {
        "https://WWW.Example.ORG/es/1?x=/y#z": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://a.example.org/es/": (
            "a.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        "http://a.example.org/en": ("a.example.org", "/en", "a.example.org/e", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?to=http://x.test/": ("example.org", "", None, "allow"),
        "x://É.test#/": ("É.test", "", "test", "block"),
        "http://x.net/a\nb": ("x.net", "/a\nb", None, "allow"),
        "http://"
        + "é." * 100_000
        + "test/": ("é." * 100_000 + "test", "/", "test", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(page_id, url) for url in cases for page_id in (1, 1, None)]
    classified_df = classify_urls(
        table(spark, pages, PAGES),
        spark.createDataFrame(rules, RULES_SCHEMA),
        ALLOW_ALL_MODEL,
    )
    assert_same_rows(
        classified_df.drop("block_probability"),
        [(page_id, *cases[url]) for page_id, url in pages],
    )


def test_held_out_accuracy(spark):
    rng = random.Random(1)

    def make_example(index):
        site, page = words(rng, 2)
        spam_keyword = rng.choice(["casino", "pills", "bets"]) if index % 3 == 0 else ""
        url = (
            f"http://{site}{spam_keyword}.example/{page}"
            if index % 2
            else f"http://{site}.example/{page}-{spam_keyword}"
        )
        return url, bool(spam_keyword)

    train_rows = [make_example(i) for i in range(600)]
    held_out = [make_example(i) for i in range(300)]
    train_rows += [(None, True), ("http://x.example/", None)]
    model = UrlModel.fit(table(spark, train_rows, LABELLED), sample_rows=500)
    pages_df = table(spark, enumerate(url for url, _ in held_out), PAGES)
    classified_df = classify_urls(
        pages_df, spark.createDataFrame([], RULES_SCHEMA), model
    )
    assert sum(
        (row.verdict == "block") == held_out[row.page_id][1]
        for row in classified_df.collect()
    ) >= 0.98 * len(held_out)


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([False], "allow"), ([True], "block")]
)
def test_fit_on_single_class_or_empty_table(spark, labels, verdict):
    model = UrlModel.fit(
        table(spark, [("http://a.example/", label) for label in labels], LABELLED)
    )
    classified_df = classify_urls(
        table(spark, [(1, "http://b.test/")], PAGES),
        spark.createDataFrame([], RULES_SCHEMA),
        model,
    )
    assert collect_rows(classified_df.select("verdict")) == [(verdict,)]


def test_empty_table(spark):
    assert classify_urls(
        table(spark, [], PAGES),
        spark.createDataFrame([], RULES_SCHEMA),
        ALLOW_ALL_MODEL,
    ).isEmpty()
