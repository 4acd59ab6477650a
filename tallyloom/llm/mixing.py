"""Mix sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order, up to three passes over them. A document's
virtual finish time is the number of words its source has queued up to and including it, divided
by the source's weight. Taking documents in the order of their finish times serves all sources in
proportion to their weights; a source that runs out leaves its share to the others. The queue is
cut where the total budget, the number of words in the corpus, is reached.

Running totals are taken over range partitions, so neither a source with a third of all documents
nor the common queue passes through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.word_columns import split_words
from tallyloom.operators.lookups import broadcast_if_small
from tallyloom.operators.running import running_totals
from tallyloom.session import stored

# Times a document can be taken.
PASSES = 3
# Sources weigh 1, 2, 3, 1, 2, 3, ... in the order of their names.
WEIGHTS = 3
# Most sources (a name and five numbers each) sent to every executor.
MAX_BROADCAST_SOURCES = 200_000


def _source_targets(items: DataFrame) -> DataFrame:
    """``source, source_size, before, weight, target`` of every source.

    ``before`` counts the words of the sources that sort earlier.
    """
    by_name = [F.col("source").asc_nulls_last()]
    sizes = items.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = running_totals(sizes.withColumn("one", F.lit(1)), by_name,
                             {"place": "one", "total": "source_size"})
    sources = sources.select(
        "source", "source_size", (F.col("total") - F.col("source_size")).alias("before"),
        ((F.col("place") - 1) % WEIGHTS + 1).alias("weight"),
        (PASSES * F.col("source_size")).alias("most"))
    # Raise the words per unit of weight until the budget is spent: sources fill up in the order
    # of most / weight, and those that do so within the budget keep all their passes.
    sources = running_totals(
        sources.withColumn("level", F.col("most") / F.col("weight")),
        [F.col("level"), *by_name], {"filled": "most", "weight_filled": "weight"})
    total = sources.agg(F.sum("source_size").alias("budget"), F.sum("weight").alias("weights"))
    sources = stored(sources.join(F.broadcast(total)).withColumn(
        "full", F.col("filled") + F.col("level") * (F.col("weights") - F.col("weight_filled"))
        <= F.col("budget")), "sources")
    rest = sources.agg(
        (F.max("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))), F.lit(0)))
        .alias("words_left"), F.sum(F.when(~F.col("full"), F.col("weight"))).alias("weight_left"))
    return sources.join(F.broadcast(rest)).select(
        "source", "source_size", "before", "weight",
        F.when(F.col("full"), F.col("most").cast("double"))
        .otherwise(F.col("weight") * F.col("words_left") / F.col("weight_left")).alias("target"))


def _shuffle_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _queue(docs: DataFrame, seed: int) -> tuple[DataFrame, list[Column]]:
    """The queued items, and for every pass whether it takes an item."""
    items = stored(docs.select("doc_id", "source", F.size(split_words(F.col("text"))).cast("long")
                               .alias("size"), _shuffle_key(seed).alias("shuffle_key"))
                   .groupBy("source", "shuffle_key", "doc_id", "size")
                   .agg(F.count(F.lit(1)).alias("rows"))
                   .withColumn("words", F.col("size") * F.col("rows")), "items")
    targets = stored(_source_targets(items), "targets").withColumnRenamed("source", "_source")
    order = [F.col("source").asc_nulls_last(), *map(F.col, ("shuffle_key", "doc_id", "size"))]
    queued = stored(
        running_totals(items, order, {"queued": "words"})
        .join(broadcast_if_small(targets, MAX_BROADCAST_SOURCES),
              F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("queued", F.col("queued") - F.col("before")).drop("_source", "before"), "queue")

    def finish(number: Column) -> Column:
        return (number * F.col("source_size") + F.col("queued")) / F.col("weight")

    passes = queued.where("words > 0").select(
        "words", "shuffle_key", F.explode(F.sequence(F.lit(0), F.lit(PASSES - 1))).alias("number"),
        finish(F.col("number")).alias("finish"))
    budget = items.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    last = (running_totals(passes, [F.col("finish"), F.col("shuffle_key"), F.col("number")],
                           {"total": "words"})
            .where(F.col("total") <= budget).agg(F.max("finish")).first()[0])
    return queued, [(F.col("words") > 0) & F.coalesce(finish(F.lit(n)) <= F.lit(last), F.lit(False))
                    for n in range(PASSES)]


def mix_plan(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id, size, source_size, target, taken, passes`` for every row of ``docs``.

    ``size`` is the document's number of words, ``target`` the words its source should give,
    ``taken`` the words that the mix takes from the document in ``passes`` passes. The same rows
    and ``seed`` give the same mix. Sources sort by code point with null last. Null and empty
    texts have no words and are never taken. Repeated rows are queued as one item and share its
    number of passes. Other columns of ``docs (doc_id, text, source, ...)`` are ignored.
    """
    queued, takes = _queue(docs, seed)
    counted = [take.cast("int") for take in takes]
    return (queued.withColumn("passes", sum(counted[1:], counted[0]))
            .withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("passes")).alias("taken"), "passes"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mix_plan` takes it.

    A source is queued in the order of the shuffle keys, so what a pass takes from it is all up to
    one key. The texts therefore stay where they are and are compared with their source's keys.
    """
    queued, takes = _queue(docs, seed)
    last_keys = stored(queued.groupBy(F.col("source").alias("_source")).agg(F.array(
        *[F.max(F.when(take, F.col("shuffle_key"))) for take in takes]).alias("_last")), "last-keys")
    rows = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(
        F.struct("*").alias("doc"), F.col("source"), _shuffle_key(seed).alias("_key"))
    return (rows.join(broadcast_if_small(last_keys, MAX_BROADCAST_SOURCES),
                      F.col("source").eqNullSafe(F.col("_source")))
            .select("doc", F.explode(F.filter("_last", lambda last: F.col("_key") <= last)))
            .select("doc.*"))
