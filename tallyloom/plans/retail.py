"""Retail reports from point-of-sale lines and the store master.

Sales are valid with 4+ fields, an integer quantity and a price with at most two decimals;
quantity reports need only 3+ fields and an integer quantity. Returns (negative quantities) are
included. Money is summed exactly as decimals. Store ids match the master as exact text, so
``011`` and `` 11`` are unknown even when ``11`` is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.values import utc_date_of
from tallyloom.operators.aggregates import sorted_values_by_key, sum_by_key, sum_product_by_key
from tallyloom.operators.lookups import (
    LookupSpec,
    broadcast_if_few_keys,
    check_lookup,
    current_lookup,
    estimate_keys,
    first_unmatched,
    lookup_fields,
    lookup_left,
    lookup_strict,
)
from tallyloom.operators.running import running_totals
from tallyloom.operators.validate import rejected_rows, valid_rows
from tallyloom.plans.records import parse_quantities, parse_roster, parse_sales
from tallyloom.session import stored

STORE_MASTER = LookupSpec("store_master_lines", "state", value_pos=2, min_fields=3)

SALE_COLUMNS = ["file", "line_no", "store_id", "item_id", "qty_sold", "unit_price", "sold_at",
                "loaded_at"]


class UnknownStoreError(ValueError):
    """A point-of-sale row names a store the master does not list."""


def ingest_pos(lines: DataFrame) -> DataFrame:
    """Typed sales with provenance: one row per valid line, repeats included."""
    return valid_rows(parse_sales(lines), SALE_COLUMNS)


def pos_rejects(lines: DataFrame) -> DataFrame:
    """Point-of-sale lines set aside, with reason ``short``, ``bad_qty`` or ``bad_price``."""
    return rejected_rows(parse_sales(lines))


def quantities(lines: DataFrame) -> DataFrame:
    """Valid ``store_id, item_id, qty_sold`` rows for the quantity reports."""
    return valid_rows(parse_quantities(lines), ["store_id", "item_id", "qty_sold"])


def _sales_value():
    return F.sum(F.col("qty_sold") * F.col("unit_price"))


def item_quantity_sold(lines: DataFrame) -> DataFrame:
    """``item_id, total_qty`` across all stores."""
    return sum_by_key(quantities(lines), "item_id", "qty_sold", "total_qty")


def store_total_sales(lines: DataFrame) -> DataFrame:
    """``store_id, total_sales``: exact sum of quantity times unit price."""
    return sum_product_by_key(ingest_pos(lines), "store_id", "qty_sold", "unit_price", "total_sales")


def store_item_quantity(lines: DataFrame) -> DataFrame:
    """``store_id, item_id, total_qty, total_sales`` per store and item."""
    return ingest_pos(lines).groupBy("store_id", "item_id").agg(
        F.sum("qty_sold").alias("total_qty"), _sales_value().alias("total_sales"))


def store_daily_sales(lines: DataFrame) -> DataFrame:
    """``store_id, sale_day, total_qty, total_sales``; a sale without a valid time has a null
    day. Late lines count toward their own sale day."""
    sales = ingest_pos(lines).withColumn("sale_day", utc_date_of("sold_at"))
    return sales.groupBy("store_id", "sale_day").agg(
        F.sum("qty_sold").alias("total_qty"), _sales_value().alias("total_sales"))


def top_items_by_quantity(lines: DataFrame, k: int = 10) -> DataFrame:
    """``rank, item_id, total_qty`` for the ``k`` items selling the most units.

    Ties go to the smaller item id by bytes. The limit runs as a per-task top-k merged once.
    """
    totals = item_quantity_sold(lines)
    top = totals.orderBy(F.col("total_qty").desc(), F.col("item_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total_qty").desc(), F.col("item_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "item_id", "total_qty")


def store_returns(lines: DataFrame) -> DataFrame:
    """``store_id, n_returns, units_returned, value_returned`` over valid sales with a negative
    quantity; units and value are reported as positive amounts."""
    returns = ingest_pos(lines).where(F.col("qty_sold") < 0)
    return returns.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_returns"),
        (-F.sum("qty_sold")).alias("units_returned"),
        (-_sales_value()).alias("value_returned"))


def item_quantity_lists(lines: DataFrame) -> DataFrame:
    """``item_id, quantities``: every valid quantity of the item in ascending order."""
    return sorted_values_by_key(quantities(lines), "item_id", "qty_sold", "quantities")


def item_store_reach(lines: DataFrame) -> DataFrame:
    """``item_id, n_stores, total_qty``: distinct stores selling each item, and units sold."""
    per_store = quantities(lines).groupBy("item_id", "store_id").agg(
        F.sum("qty_sold").alias("qty"))
    return per_store.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_stores"), F.sum("qty").alias("total_qty"))


def item_abc_classes(lines: DataFrame) -> DataFrame:
    """``item_id, total_sales, sales_rank, cum_share, abc_class``: items by their part of all sales.

    Items are ranked by total sales value, ties by id. ``cum_share`` is the share of all sales made
    by an item and those above it. Those above an item of class A make less than 80 %, of class B
    less than 95 %, and the rest are C. Negative totals count as 0 in shares; if no total is above
    0, shares are null and every item is C. Ranks and shares are running totals over range
    partitions, so no task holds all items.
    """
    totals = ingest_pos(lines).groupBy("item_id").agg(_sales_value().cast("decimal(38,2)")
                                                      .alias("total_sales"))
    counted = totals.select("*", F.greatest("total_sales", F.lit(0).cast("decimal(38,2)"))
                            .alias("counted"), F.lit(1).alias("one"))
    ranked = stored(running_totals(counted, [F.col("total_sales").desc(), F.col("item_id")],
                                   {"sales_rank": "one", "reached": "counted"}), "ranked-items")
    everything = ranked.agg(F.max("reached")).first()[0] or 0
    above = F.col("reached") - F.col("counted")
    abc = (F.when(F.lit(everything) <= 0, "C").when(above * 100 < F.lit(80 * everything), "A")
           .when(above * 100 < F.lit(95 * everything), "B").otherwise("C"))
    share = F.when(F.lit(everything) > 0,
                   F.col("reached").cast("double") / F.lit(float(everything) or 1.0))
    return ranked.select("item_id", "total_sales", "sales_rank", share.alias("cum_share"),
                         abc.alias("abc_class"))


def load_store_master(lines: DataFrame) -> DataFrame:
    """``key, state, file, line_no``: the store-to-state lookup (strict)."""
    check_lookup(lines, STORE_MASTER)
    return current_lookup(lines, STORE_MASTER)


def enrich_store_state(pos: DataFrame, master: DataFrame) -> DataFrame:
    """``file, line_no, line, store_id, state`` for every point-of-sale row (strict).

    Fails when the master is empty or has a short line, and evaluating the result fails on the
    first store id the master does not list.
    """
    approx_keys = check_lookup(master, STORE_MASTER)
    rows = parse_roster(pos, "store_id")
    enriched = lookup_strict(rows, current_lookup(master, STORE_MASTER), "store_id", ["state"],
                             approx_keys=approx_keys, what="store_id")
    return enriched.select("file", "line_no", "line", "store_id", "state")


def check_known_stores(pos: DataFrame, master: DataFrame) -> None:
    """Raise :class:`UnknownStoreError` naming one unknown store id, before any output is made."""
    approx_keys = check_lookup(master, STORE_MASTER)
    missing = first_unmatched(parse_roster(pos, "store_id"), current_lookup(master, STORE_MASTER),
                              "store_id", approx_keys=approx_keys)
    if missing is not None:
        raise UnknownStoreError(f"no store master entry for store_id {missing!r}")


def enrich_store_state_lenient(pos: DataFrame, master: DataFrame) -> DataFrame:
    """Like :func:`enrich_store_state`, with a null state for unknown stores instead of failing.

    Master lines with fewer than 3 fields are skipped. The row count equals the input's.
    """
    rows = parse_roster(pos, "store_id")
    enriched = lookup_left(rows, current_lookup(master, STORE_MASTER), "store_id", ["state"],
                           approx_keys=estimate_keys(master, STORE_MASTER))
    return enriched.select("file", "line_no", "line", "store_id", "state")


def unknown_store_rows(pos: DataFrame, master: DataFrame) -> DataFrame:
    """``file, line_no, line, store_id`` for rows whose store id the master does not list."""
    known = lookup_fields(master, STORE_MASTER).where(
        F.col("n_fields") >= STORE_MASTER.min_fields).select(
        F.col("key").alias("_known")).distinct()
    known = broadcast_if_few_keys(known, estimate_keys(master, STORE_MASTER))
    rows = parse_roster(pos, "store_id")
    missing = rows.join(known, rows["store_id"] == known["_known"], "left_anti")
    return missing.select("file", "line_no", "line", "store_id")


def state_total_sales(pos: DataFrame, master: DataFrame) -> DataFrame:
    """``state, total_sales, n_stores`` per state, unknown stores under a null state.

    Sales are summed per store before the join, so only one row per store meets the master.
    """
    per_store = ingest_pos(pos).groupBy("store_id").agg(_sales_value().alias("store_sales"))
    with_state = lookup_left(per_store, current_lookup(master, STORE_MASTER), "store_id",
                             ["state"], approx_keys=estimate_keys(master, STORE_MASTER))
    return with_state.groupBy("state").agg(
        F.sum("store_sales").alias("total_sales"), F.count(F.lit(1)).alias("n_stores"))
