"""Tests for URL filtering. All URLs are synthetic."""

import pyarrow as pa
import pytest

from tests.llm.corpus import table
from tests.support import assert_same_rows, executed_plan
from tillroll.llm.bloom import MAX_BITS, build_cascade
from tillroll.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls

RULES = [
    UrlRule(ALLOW, "test"),
    UrlRule(BLOCK, "shop.test", "/en/"),
    UrlRule(ALLOW, "www.shop.test", "/en/"),
]

LONG_HOST = "a." * 20_000 + "bad.example"

# Each case is a URL followed by its expected host, path, matched rule and verdict.
CASES = [
    ("http://SHOP.Test/en/x?q=/y#z", "shop.test", "/en/x", "shop.test/en/", BLOCK),
    (
        "http://m.www.shop.test/en/",
        "m.www.shop.test",
        "/en/",
        "www.shop.test/en/",
        ALLOW,
    ),
    ("http://myshop.test/en/", "myshop.test", "/en/", "test/", ALLOW),
    ("http://shop.test/EN/", "shop.test", "/EN/", "test/", ALLOW),
    ("http://listed.test/", "listed.test", "/", "test/", ALLOW),
    ("http://listed.test?u=http://a/b", "listed.test", "", None, BLOCK),
    ("https://a.b.bad.example/x", "a.b.bad.example", "/x", None, BLOCK),
    ("https://notbad.example/x", "notbad.example", "/x", None, ALLOW),
    ("https://good.example/Spam#top", "good.example", "/Spam", None, BLOCK),
    ("https://good.example/spam", "good.example", "/spam", None, ALLOW),
    ("://Ä.example/a\nb", "Ä.example", "/a\nb", None, ALLOW),
    (f"http://{LONG_HOST}", LONG_HOST, "", None, BLOCK),
    ("bad.example/x", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def keys(spark, values):
    return spark.createDataFrame(zip(values), "key string").coalesce(2)


@pytest.mark.parametrize("max_filter_bits", [MAX_BITS, 0])
def test_rules_take_precedence_over_blocklist(spark, max_filter_bits):
    pages_df = table(spark, [case[:1] for case in CASES * 2], "url string")
    blocklist_df = keys(
        spark, ["BAD.example", "listed.test", "good.example/Spam", "", None] * 2
    )
    classified_df = classify_urls(pages_df, blocklist_df, RULES, max_filter_bits)
    assert_same_rows(
        classified_df.select("page.url", "host", "path", "rule", "verdict"), CASES * 2
    )
    assert classified_df.select("page.*").dtypes == pages_df.dtypes
    assert ("Join" in executed_plan(classified_df)) == (max_filter_bits == 0)


def test_bloom_cascade_is_exact_over_universe_despite_per_level_false_positives(spark):
    universe = [f"host{i}.example" for i in range(40_000)]
    blocked_hosts = universe[::4] + [f"unvisited{i}.example" for i in range(2000)]
    cascade = build_cascade(
        keys(spark, blocked_hosts), keys(spark, universe * 2), error_rate=0.3
    )
    assert len(cascade.levels) >= 3
    assert cascade.holds(pa.array(universe)).tolist() == [
        n % 4 == 0 for n in range(40_000)
    ]
    assert sum(level.cells.nbytes for level in cascade.levels) < 2 * len(blocked_hosts)


def test_empty_tables(spark):
    assert (
        classify_urls(table(spark, [], "url string"), keys(spark, ["a.test"])).collect()
        == []
    )
    classified_df = classify_urls(
        table(spark, [("http://a.test/",)], "url string"), keys(spark, [])
    )
    assert_same_rows(classified_df.select("rule", "verdict"), [(None, ALLOW)])


def test_rejects_invalid_rules():
    with pytest.raises(ValueError, match="deny"):
        UrlRule("deny", "a.test")
    with pytest.raises(ValueError, match="lower case"):
        UrlRule(BLOCK, "A.test")
