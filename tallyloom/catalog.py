"""Every batch job bound to a folder of line tables.

Each function takes a session and the folder holding ``<table>.parquet`` line tables, reads the
tables the job needs and returns the job's result as a DataFrame. Nothing is computed until the
result is used, except the up-front checks of strict lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans import (
    calls,
    employees,
    forecasts,
    payroll,
    prices,
    quality,
    reports,
    retail,
    search,
    speed,
    stocks,
    words,
)
from tallyloom.plans.models import vehicle_speed_clusters as _speed_clusters
from tallyloom.plans.models import volume_anomalies as _volume_anomalies
from tallyloom.session import scratch_path
from tallyloom.sources.tables import read_line_table

LINE_TABLES = ["quote_lines", "stock_detail_lines", "speed_lines", "call_lines",
               "employee_lines", "salary_lines", "designation_lines", "store_master_lines",
               "pos_lines", "corpus_lines"]


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_line_table(spark, root, name)


# Corpus ---------------------------------------------------------------------------------------

def word_count(spark: SparkSession, root: str) -> DataFrame:
    return words.word_count(_t(spark, root, "corpus_lines"))


def tokens_per_line(spark: SparkSession, root: str) -> DataFrame:
    return words.tokens_per_line(_t(spark, root, "corpus_lines"))


def word_count_per_file(spark: SparkSession, root: str) -> DataFrame:
    return words.word_count_per_file(_t(spark, root, "corpus_lines"))


def word_count_by_collection(spark: SparkSession, root: str) -> DataFrame:
    return words.word_count_by_collection(_t(spark, root, "corpus_lines"))


def word_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    return words.word_document_frequency(_t(spark, root, "corpus_lines"))


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    return words.approx_distinct_words(_t(spark, root, "corpus_lines"))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    return words.approx_top_words(_t(spark, root, "corpus_lines"))


def phrase_candidates(spark: SparkSession, root: str) -> DataFrame:
    return words.phrase_candidates(_t(spark, root, "corpus_lines"))


def search_index(spark: SparkSession, root: str) -> DataFrame:
    """The word index, written in the folders that :func:`tallyloom.plans.search.find_word` reads."""
    path = scratch_path(spark, "search-index")
    search.write_index(search.search_index(_t(spark, root, "corpus_lines")), path)
    return search.read_index(spark, path)


# Quotes and stock details ---------------------------------------------------------------------

def ingest_quotes(spark: SparkSession, root: str) -> DataFrame:
    return stocks.ingest_quotes(_t(spark, root, "quote_lines"))


def quote_rejects(spark: SparkSession, root: str) -> DataFrame:
    return stocks.quote_rejects(_t(spark, root, "quote_lines"))


def ingest_stock_details(spark: SparkSession, root: str) -> DataFrame:
    return stocks.ingest_stock_details(_t(spark, root, "stock_detail_lines"))


def stock_detail_rejects(spark: SparkSession, root: str) -> DataFrame:
    return stocks.stock_detail_rejects(_t(spark, root, "stock_detail_lines"))


def stock_total_volume(spark: SparkSession, root: str) -> DataFrame:
    return stocks.stock_total_volume(_t(spark, root, "stock_detail_lines"))


def stock_max_volume(spark: SparkSession, root: str) -> DataFrame:
    return stocks.stock_max_volume(_t(spark, root, "quote_lines"))


def stock_min_volume(spark: SparkSession, root: str) -> DataFrame:
    return stocks.stock_min_volume(_t(spark, root, "quote_lines"))


def stock_avg_volume(spark: SparkSession, root: str) -> DataFrame:
    return stocks.stock_avg_volume(_t(spark, root, "quote_lines"))


def stock_max_volume_legacy(spark: SparkSession, root: str) -> DataFrame:
    return stocks.stock_max_volume_legacy(_t(spark, root, "quote_lines"))


def stock_min_volume_legacy(spark: SparkSession, root: str) -> DataFrame:
    return stocks.stock_min_volume_legacy(_t(spark, root, "quote_lines"))


def stock_volume_summary(spark: SparkSession, root: str) -> DataFrame:
    return stocks.stock_volume_summary(_t(spark, root, "quote_lines"))


def stock_price_range(spark: SparkSession, root: str) -> DataFrame:
    return stocks.stock_price_range(_t(spark, root, "quote_lines"))


def symbol_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    return stocks.symbol_daily_volume(_t(spark, root, "quote_lines"))


def venue_total_volume(spark: SparkSession, root: str) -> DataFrame:
    return stocks.venue_total_volume(_t(spark, root, "quote_lines"))


def approx_median_volume(spark: SparkSession, root: str) -> DataFrame:
    return stocks.approx_median_volume(_t(spark, root, "quote_lines"))


def late_quote_lines(spark: SparkSession, root: str) -> DataFrame:
    return stocks.late_quote_lines(_t(spark, root, "quote_lines"))


def symbol_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    return stocks.symbol_spelling_variants(_t(spark, root, "quote_lines"))


def volume_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    return _volume_anomalies(stocks.symbol_daily_volume(_t(spark, root, "quote_lines")))


def stock_monthly_bars(spark: SparkSession, root: str) -> DataFrame:
    return prices.stock_monthly_bars(_t(spark, root, "quote_lines"))


def stock_backtest(spark: SparkSession, root: str) -> DataFrame:
    return prices.stock_backtest(_t(spark, root, "quote_lines"))


def volume_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return prices.volume_reconciliation(_t(spark, root, "quote_lines"), _t(spark, root, "stock_detail_lines"))


# Speed readings -------------------------------------------------------------------------------

def ingest_speed_readings(spark: SparkSession, root: str) -> DataFrame:
    return speed.ingest_speed_readings(_t(spark, root, "speed_lines"))


def speed_rejects(spark: SparkSession, root: str) -> DataFrame:
    return speed.speed_rejects(_t(spark, root, "speed_lines"))


def speeding_percent(spark: SparkSession, root: str) -> DataFrame:
    return speed.speeding_percent(_t(spark, root, "speed_lines"))


def speeding_percent_by_camera(spark: SparkSession, root: str) -> DataFrame:
    return speed.speeding_percent_by_camera(_t(spark, root, "speed_lines"))


def vehicle_max_speed(spark: SparkSession, root: str) -> DataFrame:
    return speed.vehicle_max_speed(_t(spark, root, "speed_lines"))


def approx_speed_p95(spark: SparkSession, root: str) -> DataFrame:
    return speed.approx_speed_p95(_t(spark, root, "speed_lines"))


def vehicle_speed_clusters(spark: SparkSession, root: str) -> DataFrame:
    return _speed_clusters(speed.ingest_speed_readings(_t(spark, root, "speed_lines")))


def camera_trips(spark: SparkSession, root: str) -> DataFrame:
    return speed.camera_trips(_t(spark, root, "speed_lines"))


# Calls ----------------------------------------------------------------------------------------

def ingest_calls(spark: SparkSession, root: str) -> DataFrame:
    return calls.ingest_calls(_t(spark, root, "call_lines"))


def call_rejects(spark: SparkSession, root: str) -> DataFrame:
    return calls.call_rejects(_t(spark, root, "call_lines"))


def heavy_callers(spark: SparkSession, root: str) -> DataFrame:
    return calls.heavy_callers(_t(spark, root, "call_lines"))


def heavy_callers_legacy(spark: SparkSession, root: str) -> DataFrame:
    return calls.heavy_callers_legacy(_t(spark, root, "call_lines"))


def caller_flagged_minutes(spark: SparkSession, root: str) -> DataFrame:
    return calls.caller_flagged_minutes(_t(spark, root, "call_lines"))


def daily_heavy_callers(spark: SparkSession, root: str) -> DataFrame:
    return calls.daily_heavy_callers(_t(spark, root, "call_lines"))


def caller_peak_hours(spark: SparkSession, root: str) -> DataFrame:
    return calls.caller_peak_hours(_t(spark, root, "call_lines"))


def call_minutes_by_flag(spark: SparkSession, root: str) -> DataFrame:
    return calls.call_minutes_by_flag(_t(spark, root, "call_lines"))


def calls_per_caller(spark: SparkSession, root: str) -> DataFrame:
    return calls.calls_per_caller(_t(spark, root, "call_lines"))


def caller_callee_pairs(spark: SparkSession, root: str) -> DataFrame:
    return calls.caller_callee_pairs(_t(spark, root, "call_lines"))


def long_distance_calls(spark: SparkSession, root: str) -> DataFrame:
    return calls.long_distance_calls(_t(spark, root, "call_lines"))


def approx_distinct_callers_daily(spark: SparkSession, root: str) -> DataFrame:
    return calls.approx_distinct_callers_daily(_t(spark, root, "call_lines"))


def call_graph_components(spark: SparkSession, root: str) -> DataFrame:
    return calls.call_graph_components(_t(spark, root, "call_lines"))


def call_graph_rank(spark: SparkSession, root: str) -> DataFrame:
    return calls.call_graph_rank(_t(spark, root, "call_lines"))


def call_triangles(spark: SparkSession, root: str) -> DataFrame:
    return calls.call_triangles(_t(spark, root, "call_lines"))


def peak_concurrent_calls(spark: SparkSession, root: str) -> DataFrame:
    return calls.peak_concurrent_calls(_t(spark, root, "call_lines"))


def caller_churn_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.caller_churn_forecast(_t(spark, root, "call_lines"))


# Employees ------------------------------------------------------------------------------------

def load_salaries(spark: SparkSession, root: str) -> DataFrame:
    return employees.load_salaries(_t(spark, root, "salary_lines"))


def load_designations(spark: SparkSession, root: str) -> DataFrame:
    return employees.load_designations(_t(spark, root, "designation_lines"))


def enrich_employees(spark: SparkSession, root: str) -> DataFrame:
    return employees.enrich_employees(_t(spark, root, "employee_lines"),
                                      _t(spark, root, "salary_lines"),
                                      _t(spark, root, "designation_lines"))


def employee_text_report(spark: SparkSession, root: str) -> DataFrame:
    return employees.employee_text_report(_t(spark, root, "employee_lines"),
                                          _t(spark, root, "salary_lines"),
                                          _t(spark, root, "designation_lines"))


def employees_missing_lookups(spark: SparkSession, root: str) -> DataFrame:
    return employees.employees_missing_lookups(_t(spark, root, "employee_lines"),
                                               _t(spark, root, "salary_lines"),
                                               _t(spark, root, "designation_lines"))


def designation_headcount(spark: SparkSession, root: str) -> DataFrame:
    return employees.designation_headcount(_t(spark, root, "employee_lines"),
                                           _t(spark, root, "designation_lines"))


def repeated_employees(spark: SparkSession, root: str) -> DataFrame:
    return employees.repeated_employees(_t(spark, root, "employee_lines"))


def department_payroll(spark: SparkSession, root: str) -> DataFrame:
    return payroll.department_payroll(_t(spark, root, "employee_lines"), _t(spark, root, "salary_lines"))


def salary_history(spark: SparkSession, root: str) -> DataFrame:
    return payroll.salary_history(_t(spark, root, "salary_lines"))


# Retail ---------------------------------------------------------------------------------------

def ingest_pos(spark: SparkSession, root: str) -> DataFrame:
    return retail.ingest_pos(_t(spark, root, "pos_lines"))


def pos_rejects(spark: SparkSession, root: str) -> DataFrame:
    return retail.pos_rejects(_t(spark, root, "pos_lines"))


def item_quantity_sold(spark: SparkSession, root: str) -> DataFrame:
    return retail.item_quantity_sold(_t(spark, root, "pos_lines"))


def store_total_sales(spark: SparkSession, root: str) -> DataFrame:
    return retail.store_total_sales(_t(spark, root, "pos_lines"))


def store_item_quantity(spark: SparkSession, root: str) -> DataFrame:
    return retail.store_item_quantity(_t(spark, root, "pos_lines"))


def store_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return retail.store_daily_sales(_t(spark, root, "pos_lines"))


def top_items_by_quantity(spark: SparkSession, root: str) -> DataFrame:
    return retail.top_items_by_quantity(_t(spark, root, "pos_lines"))


def store_returns(spark: SparkSession, root: str) -> DataFrame:
    return retail.store_returns(_t(spark, root, "pos_lines"))


def item_quantity_lists(spark: SparkSession, root: str) -> DataFrame:
    return retail.item_quantity_lists(_t(spark, root, "pos_lines"))


def item_store_reach(spark: SparkSession, root: str) -> DataFrame:
    return retail.item_store_reach(_t(spark, root, "pos_lines"))


def load_store_master(spark: SparkSession, root: str) -> DataFrame:
    return retail.load_store_master(_t(spark, root, "store_master_lines"))


def enrich_store_state(spark: SparkSession, root: str) -> DataFrame:
    return retail.enrich_store_state(_t(spark, root, "pos_lines"),
                                     _t(spark, root, "store_master_lines"))


def enrich_store_state_lenient(spark: SparkSession, root: str) -> DataFrame:
    return retail.enrich_store_state_lenient(_t(spark, root, "pos_lines"),
                                             _t(spark, root, "store_master_lines"))


def unknown_store_rows(spark: SparkSession, root: str) -> DataFrame:
    return retail.unknown_store_rows(_t(spark, root, "pos_lines"),
                                     _t(spark, root, "store_master_lines"))


def state_total_sales(spark: SparkSession, root: str) -> DataFrame:
    return retail.state_total_sales(_t(spark, root, "pos_lines"),
                                    _t(spark, root, "store_master_lines"))


def text_report_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The store master lookup written as text under the shared folder and read back."""
    rows = retail.load_store_master(_t(spark, root, "store_master_lines"))
    return reports.text_report_roundtrip(spark, rows, scratch_path(spark, "report"))


def item_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    return retail.item_abc_classes(_t(spark, root, "pos_lines"))


def store_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.store_sales_forecast(_t(spark, root, "pos_lines"))


# Data quality ---------------------------------------------------------------------------------

def _lookups(spark: SparkSession, root: str):
    return {"salary_lines": (_t(spark, root, "salary_lines"), employees.SALARY),
            "designation_lines": (_t(spark, root, "designation_lines"), employees.DESIGNATION),
            "store_master_lines": (_t(spark, root, "store_master_lines"), retail.STORE_MASTER)}


def repeated_lines_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_lines_report({n: _t(spark, root, n) for n in LINE_TABLES})


def lookup_line_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.lookup_line_check(_lookups(spark, root))


def duplicate_lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_lookup_keys(_lookups(spark, root))
