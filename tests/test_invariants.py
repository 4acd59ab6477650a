"""Laws that hold on any input: results independent of partitioning, every row either valid
or rejected, lookups keep the row count, and min <= mean <= max."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyloom import catalog
from tallyloom.plans import calls, retail, speed, stocks
from tallyloom.sources.tables import read_line_table


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("table,ingest,rejects", [
    ("quote_lines", stocks.ingest_quotes, stocks.quote_rejects),
    ("stock_detail_lines", stocks.ingest_stock_details, stocks.stock_detail_rejects),
    ("speed_lines", speed.ingest_speed_readings, speed.speed_rejects),
    ("call_lines", calls.ingest_calls, calls.call_rejects),
    ("pos_lines", retail.ingest_pos, retail.pos_rejects),
])
def test_every_row_is_valid_or_rejected_once(spark, root, table, ingest, rejects):
    lines = read_line_table(spark, root, table)
    n_valid, n_rejected = ingest(lines).count(), rejects(lines).count()
    assert n_valid + n_rejected == lines.count()
    keys = ingest(lines).select("file", "line_no").intersect(
        rejects(lines).select("file", "line_no"))
    assert keys.count() == 0


@pytest.mark.parametrize("job,table", [(calls.heavy_callers, "call_lines"),
                                       (stocks.stock_avg_volume, "quote_lines"),
                                       (speed.speeding_percent, "speed_lines"),
                                       (retail.store_total_sales, "pos_lines")])
def test_results_do_not_depend_on_partitioning(spark, root, job, table):
    lines = read_line_table(spark, root, table)
    one = _rows(job(lines.coalesce(1)))
    many = _rows(job(lines.repartition(13, F.rand(seed=1))))
    assert one == many


def test_min_mean_max_order(spark, root):
    summary = catalog.stock_volume_summary(spark, root)
    bad = summary.where((F.col("min_volume") > F.col("avg_volume")) |
                        (F.col("avg_volume") > F.col("max_volume")))
    assert bad.count() == 0


def test_enrichment_keeps_every_row(spark, root):
    assert catalog.enrich_employees(spark, root).count() == \
        read_line_table(spark, root, "employee_lines").count()
    assert catalog.enrich_store_state_lenient(spark, root).count() == \
        read_line_table(spark, root, "pos_lines").count()


def test_token_rows_add_up_to_word_counts(spark, root):
    total = catalog.word_count(spark, root).agg(F.sum("n")).first()[0]
    assert catalog.tokens_per_line(spark, root).count() == total
    per_file = catalog.word_count_per_file(spark, root).groupBy("word").agg(F.sum("n").alias("n"))
    assert _rows(per_file) == _rows(catalog.word_count(spark, root))


def test_quantity_lists_sum_to_totals(spark, root):
    lists = catalog.item_quantity_lists(spark, root).select(
        "item_id", F.aggregate("quantities", F.lit(0).cast("long"), lambda a, x: a + x))
    assert _rows(lists) == _rows(catalog.item_quantity_sold(spark, root))
