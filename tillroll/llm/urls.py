"""URL filtering with a few hand-written rules and a large blocklist.

The blocklist is encoded as a Bloom filter cascade over all lookup keys in the corpus. It takes a few
bytes per blocklist key, is exact for that corpus, and lets each task classify pages without a join.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bloom import MAX_BITS, bits_needed, build_cascade
from tillroll.llm.documents import ascii_lower
from tillroll.operators.joins import join_lookup
from tillroll.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a ``path`` prefix on a lowercase host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict}")
        if re.search("[A-Z]", self.host):
            raise ValueError(f"a rule's host must be in lower case, unlike {self.host}")

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_filter_bits: int = MAX_BITS,
) -> DataFrame:
    """Classify each page by its ``url``, returning ``page``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``page`` is the input row as a struct, regardless of its column names. The host runs from the
    first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path continues to ``?`` or ``#``.
    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page
    is blocked when its ``listed`` flag is set: the single-column ``blocklist`` contains its host, a
    parent domain, or its host and path, such as ``example.org/spam.html``.

    Null URLs and URLs without ``://`` have an empty host and path and are allowed. Null and empty
    entries are ignored, duplicate rows get the same verdict, and empty input returns no rows. If the
    first Bloom filter would exceed ``max_filter_bits``, a join is used instead, with the same result.
    """
    host, path = _parse_host_and_path(F.col("page.url"), "://")
    parsed_pages = pages.select(F.struct("*").alias("page")).withColumns(
        {"host": host, "path": path}
    )
    best_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule.verdict == BLOCK)
    ):
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        rule_struct = F.struct(name.alias("rule"), verdict.alias("verdict"))
        best_match = F.when(
            rule.fits(F.col("host"), F.col("path")), rule_struct
        ).otherwise(best_match)
    blocklist_verdict = F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    return _with_blocklist_flag(parsed_pages, blocklist, max_filter_bits).withColumns(
        {
            "rule": best_match.rule,
            "verdict": F.coalesce(best_match.verdict, blocklist_verdict),
        }
    )


def _parse_host_and_path(url: Column, prefix_pattern: str) -> tuple[Column, Column]:
    url = F.coalesce(url, F.lit(""))
    host, path = (
        F.regexp_extract(url, prefix_pattern + _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return ascii_lower(host), path


def _with_blocklist_flag(
    parsed_pages: DataFrame, blocklist: DataFrame, max_filter_bits: int
) -> DataFrame:
    normalized_key = F.concat(*_parse_host_and_path(F.col("entry"), "^")).alias("key")
    blocklist_keys = (
        blocklist.toDF("entry")
        .select(normalized_key)
        .filter(F.col("key") != "")
        .distinct()
    )
    blocklist_keys = materialize(blocklist_keys, "blocklist")
    n_blocklist_keys, max_labels = blocklist_keys.agg(
        F.count("*"), F.max(_count_domain_labels(F.col("key")))
    ).first()
    lookup_keys = _blocklist_lookup_keys(max_labels or 1)
    # At this rate level 0 yields about as many false positives as there are blocklist keys, which
    # keeps the total cascade size near its minimum.
    n_lookup_keys = parsed_pages.agg(F.sum(F.size(lookup_keys))).first()[0] or 0
    false_positive_rate = (n_blocklist_keys + 1) / (
        n_lookup_keys + 2 * n_blocklist_keys + 2
    )
    if bits_needed(n_blocklist_keys, false_positive_rate) <= max_filter_bits:
        cascade = build_cascade(
            blocklist_keys,
            parsed_pages.select(F.explode(lookup_keys).alias("key")),
            false_positive_rate,
        )
        return parsed_pages.withColumn("listed", cascade.holds_any(lookup_keys))
    url_keys = (
        parsed_pages.select("host", "path")
        .distinct()
        .withColumn("key", F.explode(lookup_keys))
    )
    matched_urls = (
        join_lookup(url_keys, blocklist_keys, "key", how="left_semi")
        .groupBy("host", "path")
        .count()
    )
    joined = join_lookup(
        parsed_pages, materialize(matched_urls, "listed-urls"), "host", "path"
    )
    return joined.withColumn("listed", F.col("count").isNotNull()).drop("count")


def _blocklist_lookup_keys(max_labels: int) -> Column:
    """Return a page's lookup keys: domain suffixes of up to ``max_labels`` labels, and host plus path."""
    depths = F.sequence(
        F.lit(1), F.least(_count_domain_labels(F.col("host")), F.lit(max_labels))
    )
    domains = F.transform(
        depths,
        lambda depth: F.call_function("substring_index", "host", F.lit("."), -depth),
    )
    return F.array_append(domains, F.concat("host", "path"))


def _count_domain_labels(address: Column) -> Column:
    return F.size(F.split(F.substring_index(address, "/", 1), r"\."))
