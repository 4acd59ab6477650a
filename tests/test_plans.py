"""Physical plans: no Python evaluation, one shuffle per aggregate, lookups broadcast, and
projections and filters pushed into the Parquet scan."""

from __future__ import annotations

import os

import pytest

from tallyloom import catalog


@pytest.fixture()
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


AGGREGATES = ["word_count", "stock_total_volume", "stock_max_volume", "stock_min_volume",
              "stock_avg_volume", "speeding_percent", "heavy_callers", "item_quantity_sold",
              "store_total_sales", "symbol_daily_volume", "call_minutes_by_flag"]


@pytest.mark.parametrize("name", AGGREGATES)
def test_aggregates_shuffle_once_after_partial_aggregation(spark, root, name):
    plan = _plan(getattr(catalog, name)(spark, root))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("name", ["enrich_employees", "enrich_store_state_lenient"])
def test_lookups_do_not_shuffle_the_main_input(spark, root, name):
    plan = _final_plan(getattr(catalog, name)(spark, root))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_scan_reads_only_the_line_column(spark, root):
    plan = _plan(catalog.word_count(spark, root))
    assert "ReadSchema: struct<line:string>" in plan


BATCH_JOBS = sorted(n for n, f in vars(catalog).items()
                    if callable(f) and getattr(f, "__module__", "") == "tallyloom.catalog"
                    and not n.startswith("_"))


def test_no_job_evaluates_python_per_row(spark, root):
    for name in BATCH_JOBS:
        plan = _plan(getattr(catalog, name)(spark, root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "PythonUDF" not in plan and "MapInPandas" not in plan, name


@pytest.mark.parametrize("name", ["caller_peak_hours", "store_returns", "stock_price_range",
                                  "word_count_by_collection"])
def test_added_aggregates_shuffle_once(spark, root, name):
    plan = _plan(getattr(catalog, name)(spark, root))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_" in plan
