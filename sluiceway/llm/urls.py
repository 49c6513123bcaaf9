"""URL filtering by rules for hosts and path prefixes, and by a list of single addresses.

A list of unwanted addresses blocks every spelling of them: both sides are brought to one
canonical form (see ``canonical_url``).  Rules come first.  A rule such as ``example.org/es/`` covers its host and all subdomains, for
paths that start with its path; the longest rule that fits decides.  Both may
be large: a blocked Bloom filter of its entries, bounded in size whatever the list
holds, discards nearly all lookups on the spot, and an exact hash join removes the
filter's false positives.

Each 256-bit block has four 64-bit words, and an entry sets one bit in each word of
its block.  All work is done by SQL functions.  Urls are judged once per distinct
host and path.  Null urls and texts without ``://`` have an empty host and path, and are on no list.
Columns of the input that are named like results are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# 65,536 blocks of 32 bytes: 2 MB, about one false positive in 100 for a million entries.
FILTER_BLOCKS = 1 << 16
FILTER_WORDS = 4

DEFAULT_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The part from the host's end up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


# Parameters that tell where a visitor came from, not which page is meant.
TRACKING = r"^(utm_[^=]*|gclid|fbclid|msclkid|ref)(=|$)"


def canonical_url(url: Column) -> Column:
    """One form for the spellings of an address, null without ``://``.

    The scheme, ``www.``, the standard ports, the fragment, closing slashes and tracking parameters go;
    the other parameters are sorted.
    """
    host = F.regexp_replace(F.regexp_replace(url_host(url), r":(80|443)?$", ""), r"^www\.", "")
    path = F.regexp_replace(url_path(url), r"/+$", "")
    asked = F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "&")
    query = F.array_join(F.array_sort(F.filter(asked, lambda p: (p != "") & ~p.rlike(TRACKING))), "&")
    return F.when(F.contains(url, F.lit("://")), F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def _bits(key: Column) -> dict[str, Column]:
    return {f"bit{i}": F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64(F.lit(i), key), F.lit(64)).cast("int"))
            for i in range(FILTER_WORDS)}


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def bloom_filter(keys: DataFrame, key: str, blocks: int = FILTER_BLOCKS) -> DataFrame:
    """One row per used block with its four words; at most ``blocks`` rows."""
    return (keys.select(_block(F.col(key), blocks).alias("block"), *[b.alias(n) for n, b in _bits(F.col(key)).items()])
            .groupBy("block").agg(*[F.bit_or(f"bit{i}").alias(f"word{i}") for i in range(FILTER_WORDS)]))


def _possible(keys: DataFrame, key: str, listed: DataFrame, blocks: int) -> DataFrame:
    """The rows whose key the filter of ``listed`` can't rule out.  The filter is broadcast: its size is fixed."""
    words = F.broadcast(bloom_filter(listed, key, blocks))
    held = keys.withColumn("block", _block(F.col(key), blocks)).join(words, "block")
    for i, bit in enumerate(_bits(F.col(key)).values()):
        held = held.where(F.col(f"word{i}").bitwiseAND(bit) != 0)
    return held.drop("block", *[f"word{i}" for i in range(FILTER_WORDS)])


def listed_urls(urls: DataFrame, unwanted: DataFrame, url: str = "url", blocks: int = FILTER_BLOCKS) -> DataFrame:
    """(address) of the distinct canonical forms of ``urls`` that ``unwanted`` (url) lists in any spelling."""
    listed = unwanted.select(canonical_url(F.col("url")).alias("address")).where("address is not null").distinct()
    asked = urls.select(canonical_url(F.col(url)).alias("address")).where("address is not null").distinct()
    return _possible(asked, "address", listed, blocks).join(listed, "address", "left_semi")


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow",
               blocks: int = FILTER_BLOCKS, unwanted: DataFrame | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the deciding entry or null) and ``verdict``.

    ``rules`` has host, path and verdict.  If one entry is listed twice with
    different verdicts, it blocks.  Urls that no entry fits are blocked if ``unwanted`` (url) lists them,
    else they get ``default``.
    """
    urls = urls.select([c for c in urls.columns if c == url or c not in ("host", "path", "rule", "verdict")])
    fallback = F.lit(default)
    if unwanted is not None:
        hits = listed_urls(urls, unwanted, url, blocks).select(F.col("address").alias("__address"), F.lit(True).alias("__listed"))
        urls = urls.withColumn("__address", canonical_url(F.col(url))).join(hits, "__address", "left").drop("__address")
        fallback = F.when(F.col("__listed"), F.lit("block")).otherwise(default)
    listed = (rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
              .select(F.concat(F.translate("host", UPPER, LOWER), "path").alias("key"), "verdict",
                      F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")))
    # The shapes of entries: number of host labels and length of the path.  Urls bound both.
    shapes = [tuple(r) for r in listed.select("labels", "chars").distinct().orderBy("labels", "chars").collect()]
    parsed = urls.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    if not shapes:
        return parsed.withColumns({"rule": F.lit(None).cast("string"), "verdict": fallback}).drop("__listed")
    prefixes = F.array_distinct(F.array(*[
        F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, chars)) for labels, chars in shapes]))
    entries = listed.groupBy("key").agg(F.max("verdict").alias("verdict"))
    sites = parsed.select("host", "path").distinct()
    hits = _possible(sites.select("host", "path", F.explode(prefixes).alias("key")), "key", entries, blocks)
    best = (hits.join(entries, "key")
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("key").alias("n"), F.col("key"), F.col("verdict"))).alias("__best")))
    return (parsed.join(best, ["host", "path"], "left")
            .select(*parsed.columns, F.col("__best.key").alias("rule"), F.coalesce("__best.verdict", fallback).alias("verdict"))
            .drop("__listed"))


def copied_pages(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """(url) of pages that only repeat a page with a smaller key; null and empty pages repeat nothing."""
    known = pages.where(F.length(html) > 0).select(key, "url", F.xxhash64(html).alias("__a"), F.crc32(html).alias("__b"))
    first = known.groupBy("__a", "__b").agg(F.min(key).alias("__first"), F.count("*").alias("__n")).where("__n > 1")
    return known.join(first, ["__a", "__b"]).where(F.col(key) > F.col("__first")).select("url")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict under the default rules.

    Where no rule decides, addresses that only serve a copy of an earlier page are blocked.
    """
    rules = spark.createDataFrame(list(DEFAULT_RULES), "host string, path string, verdict string")
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return judge_urls(pages.select("page_id", "url"), rules, unwanted=copied_pages(pages)).select("page_id", "host", "path", "rule", "verdict")
