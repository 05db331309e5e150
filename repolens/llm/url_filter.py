"""Judges URLs by a few hand-written rules and, where none fits, by a long list of URLs.

Listed URLs are compared in a canonical form. A blocked Bloom filter of the list
comes first: each URL has one block of 256 bits and sets one bit in each of its
four words, so a lookup is one small join. Only URLs that may be listed are
shuffled, to an exact join that removes the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Listed URLs that share a block: 256 bits for 16 URLs give about one false positive in 400.
URLS_PER_BLOCK = 16
#: Most blocks of a filter (about 100 MB in memory). A longer list fills them more, so more URLs
#: go to the exact join; the result stays the same.
MOST_BLOCKS = 1 << 20
WORDS = ("w0", "w1", "w2", "w3")

#: Query parameters that tell where a visitor came from and not what the page shows.
TRACKING = r"(utm_.*|ref|fbclid|gclid|mc_cid|mc_eid|igshid)(=.*)?"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` for all URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One form for the addresses of a page: without scheme, ``www.``, default port, fragment,
    tracking parameters, the order of the others, and an ending slash or ``index.html``.

    Null for a URL that is null or has no ``://``.
    """
    host = F.regexp_replace(host_of(url), r"^www\.|:(80|443)?$", "")
    path = F.regexp_replace(path_of(url), r"(?s)(/index\.html?|/+)\z", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    own = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(f"(?s)^{TRACKING}$"))
    return F.when(
        F.contains(url, F.lit("://")),
        F.concat(host, path, F.when(F.size(own) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(own), "&"))).otherwise("")),
    )


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule (verdict, rule) that fits, or null.

    Rules become one expression, so they are meant to be a few hundred at most.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for rule in sorted(rules, key=lambda rule: len(rule.host) + len(rule.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.host + rule.path).alias("rule"))
        found = F.when(fits, value).otherwise(found)
    return found


def _place(url: Column, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(url), blocks)


def _bits(url: Column) -> list[Column]:
    """One bit for each word of the URL's block, from four parts of a second hash."""
    second = F.xxhash64(url, F.lit(1))
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(second, 6 * i).bitwiseAND(63).cast("int"))
        for i in range(len(WORDS))
    ]


def bloom_blocks(urls: DataFrame, blocks: int) -> DataFrame:
    """The blocks (block, w0 to w3) of a filter of the column ``listed``; empty ones are left out."""
    placed = urls.select(
        _place(F.col("listed"), F.lit(blocks)).alias("block"),
        *(bit.alias(word) for bit, word in zip(_bits(F.col("listed")), WORDS, strict=True)),
    )
    return placed.groupBy("block").agg(*(F.bit_or(word).alias(word) for word in WORDS))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], listed: DataFrame) -> DataFrame:
    """Rows (page_id, url, host, path, rule, verdict), one for each row of ``pages``.

    The longest rule that fits decides. Without one, URLs whose canonical form
    is that of a URL in ``listed`` (column url) are blocked and others allowed.
    Null URLs have an empty host and path and are allowed, as are all without a
    rule if the list is empty. Other columns are ignored.
    """
    known = listed.select(canonical(F.col("url")).alias("listed")).where("listed is not null").distinct()
    blocks = min(known.count() // URLS_PER_BLOCK + 1, MOST_BLOCKS)
    # At most MOST_BLOCKS rows of five numbers.
    bloom = F.broadcast(bloom_blocks(known, blocks))

    host, path = host_of(F.col("url")), path_of(F.col("url"))
    ruled = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn(
        "found", matching_rule(F.col("host"), F.col("path"), rules)
    )
    form = F.when(F.col("found").isNull(), canonical(F.col("url")))
    tested = ruled.withColumn("form", form).withColumn("place", _place(F.col("form"), F.lit(blocks)))
    held = [F.col(word).bitwiseAND(bit) != 0 for word, bit in zip(WORDS, _bits(F.col("form")), strict=True)]
    probed = tested.join(bloom, F.col("place") == F.col("block"), "left").withColumn(
        "possible", F.coalesce(F.col("form").isNotNull() & held[0] & held[1] & held[2] & held[3], F.lit(False))
    )

    possible = probed.where("possible").join(known.hint("shuffle_hash"), F.col("form") == F.col("listed"), "left")
    columns = ["page_id", "url", "host", "path", F.col("found.rule").alias("rule")]
    return probed.where("not possible").select(
        *columns, F.coalesce("found.verdict", F.lit("allow")).alias("verdict")
    ).unionAll(
        possible.select(*columns, F.when(F.col("listed").isNotNull(), "block").otherwise("allow").alias("verdict"))
    )
