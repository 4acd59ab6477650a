"""Benchmark items inside documents, by size-partitioned MinHash containment search.

A short item inside a long document has a tiny Jaccard similarity, so documents are probed for
the items' minimum hashes instead. Items are partitioned by their number of shingles. Each
partition keeps, per item, its smallest shingle hashes: one more than the shingles that a
contained item of that size may lack. A document that holds enough of an item thus always holds
one of them. Documents proposed this way are checked on the exact shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.fields import computed_once
from tallyloom.llm.word_columns import NOT_PLAIN, runs, split_words
from tallyloom.operators.lookups import broadcast_if_small
from tallyloom.session import stored

# Words of a shingle, and the share of an item's shingles that a document must hold, in percent.
SHINGLE_WORDS, PERCENT = 5, 80
# Most rows sent to every executor: hashes or ids (24 bytes each) and whole shingles (about 100).
MAX_BROADCAST_HASHES = 2_000_000
MAX_BROADCAST_SHINGLES = 500_000


def _words(df: DataFrame) -> DataFrame:
    return computed_once(df, {"_words": split_words(F.lower("text"), NOT_PLAIN)})


def _exact(words: Column, size: int) -> Column:
    """The distinct shingles themselves."""
    return F.array_distinct(runs(words, size, lambda *run: F.concat_ws(" ", *run)))


def _minimum_hashes(shingles: DataFrame, percent: int) -> DataFrame:
    """``run, item_id``: the smallest hashes of each item, as many as its size partition needs."""
    # A partition spans the sizes from a power of two up to the next one.
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("shingles"))) + 1) - 1
    missing = F.floor(largest * (100 - percent) / 100).cast("int")
    hashes = F.array_sort(F.transform("shingles", lambda s: F.xxhash64(s)))
    return shingles.select("item_id", F.explode(F.slice(hashes, 1, missing + 1)).alias("run"))


def _found(docs: DataFrame, items: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``doc_id, text_key, item_id, n_shingles, n_shared`` for every text and item found in it.

    ``text_key`` is the hash of the text, which tells rows of one id apart.
    """
    shingles = stored(_words(items.select("item_id", "text")).select(
        "item_id", _exact(F.col("_words"), shingle_words).alias("shingles"))
        .where(F.size("shingles") > 0), "items")
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")

    probes = _minimum_hashes(shingles, percent).select("run").distinct()
    held = _words(texts).select("doc_id", F.xxhash64("text").alias("text_key"), F.explode(runs(
        F.col("_words"), shingle_words, lambda *run: F.xxhash64(F.concat_ws(" ", *run))))
        .alias("run"))
    proposed = stored(held.join(broadcast_if_small(probes, MAX_BROADCAST_HASHES), "run")
                      .select(F.col("doc_id").alias("id"), "text_key").distinct(), "proposed")

    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("text_key"))
    checked = _words(texts.join(broadcast_if_small(proposed, MAX_BROADCAST_HASHES), same)).select(
        "doc_id", "text_key", F.explode(_exact(F.col("_words"), shingle_words)).alias("shingle"))
    wanted = shingles.select("item_id", F.size("shingles").alias("n_shingles"),
                             F.explode("shingles").alias("shingle"))
    return (checked.distinct().join(broadcast_if_small(wanted, MAX_BROADCAST_SHINGLES), "shingle")
            .groupBy("doc_id", "text_key", "item_id", "n_shingles")
            .agg(F.count(F.lit(1)).alias("n_shared"))
            .where(100 * F.col("n_shared") >= percent * F.col("n_shingles")))


def contaminated(docs: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS,
                 percent: int = PERCENT) -> DataFrame:
    """``doc_id, item_id, n_shared, n_shingles, containment`` for every item found in a document.

    An item of ``items (item_id, text)`` is found when a row of ``docs (doc_id, text, ...)`` has
    at least ``percent`` % of its distinct shingles of ``shingle_words`` words. Words are runs of
    letters and digits in either case; an item with fewer words is one shingle, which only a
    document of just these words can hold. Null or wordless items and documents match nothing.
    Rows that repeat an id are checked one by one, and each pair is returned once. Other columns
    are ignored.
    """
    found = _found(docs, items, shingle_words, percent)
    return (found.groupBy("doc_id", "item_id", "n_shingles").agg(F.max("n_shared").alias("n_shared"))
            .select("doc_id", "item_id", "n_shared", "n_shingles",
                    (F.col("n_shared") / F.col("n_shingles")).alias("containment")))


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no item is found, with all their columns.

    Rows are told apart by id and text: a clean row stays when another row of its id, or another
    row without an id, holds an item.
    """
    found = stored(_found(docs, items, SHINGLE_WORDS, PERCENT).select(
        F.col("doc_id").alias("_found"), F.col("text_key").alias("_text_key")).distinct(),
        "contaminated")
    return docs.join(broadcast_if_small(found, MAX_BROADCAST_HASHES),
                     docs["doc_id"].eqNullSafe(F.col("_found"))
                     & (F.xxhash64(docs["text"]) == F.col("_text_key")), "left_anti")
