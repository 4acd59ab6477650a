"""Allow and block lists for URLs: a blocked Bloom filter, then an exact hash join.

A URL is looked up under its host and all parent domains, with its path and every folder above it.
Most of these keys are on no list. The Bloom filter, a table of 64-bit blocks in which each listed
key sets four bits of one block, passes the listed keys and a few others, which the exact join
removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.fields import computed_once
from tallyloom.operators.lookups import broadcast_if_small
from tallyloom.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Listed keys per block, and the most blocks (16 bytes each) that the filter may have. Beyond
# that it passes more keys on to the exact join.
KEYS_PER_BLOCK, MOST_BLOCKS = 6, 1 << 21
MAX_BROADCAST_KEYS = 500_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host after the first ``://``, and the path up to ``?`` or ``#``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    full = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(full, pattern, 1), UPPER, LOWER),
            F.regexp_extract(full, pattern, 2))


def _keys(host: Column, path: Column) -> Column:
    """Every host and parent domain joined with the path and every folder above it."""
    labels, parts = F.split(host, r"\."), F.split(path, "/")
    hosts = F.transform(labels, lambda _, i: F.array_join(
        F.slice(labels, i + 1, F.size(labels)), "."))
    folders = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda _, i: F.concat(
        F.array_join(F.slice(parts, 1, i + 1), "/"), F.lit("/")))
    paths = F.array_distinct(F.concat(folders, F.array(path)))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def _block(key: str, blocks: int) -> Column:
    return F.xxhash64(key).bitwiseAND(F.lit(blocks - 1))


def _bits(key: str) -> Column:
    """Four of 64 bits, chosen by a second hash."""
    code = F.xxhash64(F.lit(1), key)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(
        code, 6 * k).bitwiseAND(F.lit(63)).cast("int")) for k in range(4)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def url_verdicts(pages: DataFrame, rules: DataFrame, listed: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages (page_id, url, ...)``.

    ``rules (host, path, verdict)`` hold for a host and its subdomains, for paths that start with
    the rule's path, which ends in ``/``. The longest rule that fits gives its verdict, ``allow``
    or ``block``; ``rule`` names it as ``host`` and ``path``. Other URLs are blocked when their
    host and path are those of a URL in ``listed (url)``, and allowed otherwise. A URL that is
    null or has no ``://`` has an empty host and path and is allowed. Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    places = computed_once(pages.select("page_id", "url"), {"host": host, "path": path})
    listed_places = computed_once(listed.select("url"), {"host": host, "path": path})
    known = stored(
        rules.select(F.concat("host", "path").alias("key"), "verdict", F.lit(True).alias("is_rule"))
        .unionByName(listed_places.where("host != ''").select(
            F.concat("host", "path").alias("key"), F.lit("block").alias("verdict"),
            F.lit(False).alias("is_rule"))).distinct(), "listed-urls")
    blocks = 1
    while blocks < min(known.count() / KEYS_PER_BLOCK, MOST_BLOCKS):
        blocks *= 2
    bloom = known.groupBy(_block("key", blocks).alias("block")).agg(
        F.bit_or(_bits("key")).alias("filter"))

    urls = stored(places.select("host", "path").where("host != ''").distinct(), "urls")
    keys = urls.select("host", "path", F.explode(_keys(F.col("host"), F.col("path"))).alias("key"))
    possible = (keys.withColumn("block", _block("key", blocks)).join(F.broadcast(bloom), "block")
                .where(F.col("filter").bitwiseAND(_bits("key")) == _bits("key")))
    # A rule also holds below its folder; a listed URL is only itself.
    fits = F.col("is_rule") | (F.col("key") == F.concat("host", "path"))
    found = (possible.join(broadcast_if_small(known, MAX_BROADCAST_KEYS), "key").where(fits)
             .groupBy("host", "path").agg(F.max(F.struct(
                 "is_rule", F.length("key").alias("length"), "key", "verdict")).alias("best")))
    verdicts = stored(found.select("host", "path", F.when(F.col("best.is_rule"), F.col("best.key"))
                                   .alias("rule"), F.col("best.verdict").alias("verdict")),
                      "verdicts")
    return places.join(verdicts, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
