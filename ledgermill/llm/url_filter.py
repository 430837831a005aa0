"""URL filtering for pages: a small set of site rules, then a block list of any size with a Bloom prefilter."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.logic import make_struct
from ledgermill.llm.bloom import BITS_PER_KEY, MAX_BLOCKS, BloomFilteredTable
from ledgermill.llm.urls import canonical_url, extract_host, extract_path


class Rule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def _best_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    match_exprs = []
    for rule in sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != "block",
            rule.host,
        ),
    ):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(
                f"A rule's verdict is allow or block, not {rule.verdict!r}."
            )
        rule_host = rule.host.lower()
        is_match = (
            (host == rule_host) | host.endswith(f".{rule_host}")
        ) & path.startswith(rule.path)
        match_exprs.append(
            F.when(
                is_match,
                make_struct(
                    name=F.lit(rule_host + rule.path), verdict=F.lit(rule.verdict)
                ),
            )
        )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[Rule] = (),
    bits_per_key: int = BITS_PER_KEY,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Classify each row of ``pages`` as allowed or blocked based on its ``url``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page is blocked when
    its canonical URL matches that of a ``url`` in ``block_list``. A Bloom filter rules out most pages during the scan
    and an exact join checks the rest, so the filter size does not affect the results.

    Returns one row per input row, including duplicates: the input row nested in a ``page`` struct to avoid column name
    collisions, then ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed``. A URL that is null or
    has no "://" gets an empty host and path and is allowed; such URLs are ignored in the block list. An empty block
    list blocks nothing.
    """
    blocked_urls = block_list.select(canonical_url("url").alias("url")).distinct()
    joined = BloomFilteredTable(blocked_urls, "url", bits_per_key, max_blocks).look_up(
        pages, canonical_url("url")
    )
    parsed = joined.withColumns(
        {
            "host": extract_host("row.url"),
            "path": extract_path("row.url"),
            "listed": F.isnotnull("match"),
        }
    )
    return parsed.withColumn(
        "rule", _best_matching_rule(rules, F.col("host"), F.col("path"))
    ).selectExpr(
        "row AS page",
        "host",
        "path",
        "rule.name AS rule",
        "coalesce(rule.verdict, if(listed, 'block', 'allow')) AS verdict",
        "key AS canonical_url",
        "listed",
    )


def drop_blocked(
    pages: DataFrame, block_list: DataFrame, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Return the rows of ``pages`` that :func:`classify_urls` allows, preserving all columns."""
    return (
        classify_urls(pages, block_list, rules)
        .filter("verdict = 'allow'")
        .select("page.*")
    )
