"""Streaming jobs: resuming after a stop, replaying an uncommitted batch, and late lines.

Every record here is made up for the test, including the malformed ones.
"""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F

from tallyloom.plans import calls as call_jobs
from tallyloom.session import session_settings
from tallyloom.streaming import jobs
from tests.conftest import lines_df

STORE = "spark.sql.streaming.stateStore.providerClass"
PARTITIONS = "spark.sql.shuffle.partitions"
IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def _drop(spark, folder, i, rows):
    lines_df(spark, rows).write.parquet(f"{folder}/drop-{i:04d}")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _paths(scratch):
    return (f"{scratch}/source", f"{scratch}/checkpoint", f"{scratch}/result")


def _forget_last_commit(checkpoint):
    """Leave the checkpoint as after a crash between a batch's write and its commit."""
    last = max(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(last)
    checksum = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    source, ckpt, result = _paths(scratch)
    rows = [("calls/2016-01-01/p.csv", 1, "A,x,2016-01-01 10:00:00,2016-01-01 10:40:00,1"),
            ("calls/2016-01-02/p.csv", 1, "A,x,2016-01-02 10:00:00,2016-01-02 10:30:00,1")]
    _drop(spark, source, 0, rows[:1])
    _drop(spark, source, 1, rows[1:])
    jobs.run_running_aggregate(spark, "heavy_callers", f"{source}/*", ckpt, result, 1)
    _forget_last_commit(ckpt)
    jobs.run_running_aggregate(spark, "heavy_callers", f"{source}/*", ckpt, result, 1)
    got = _rows(jobs.read_running_aggregate(spark, "heavy_callers", result))
    assert got == [("A", 70)]
    assert got == _rows(call_jobs.heavy_callers(lines_df(spark, rows)))


def test_late_lines_count_in_their_own_hour(spark, scratch):
    source, ckpt, result = _paths(scratch)
    _drop(spark, source, 0, [("c/2016-01-05/p", 1, "A,x,2016-01-05 10:10:00,2016-01-05 10:20:00,1")])
    # Arrives weeks later but belongs to an earlier hour.
    _drop(spark, source, 1, [("c/2016-01-26/p", 1, "B,x,2016-01-05 10:59:59,2016-01-05 11:10:00,1"),
                             ("c/2016-01-26/p", 2, "B,x,2016-01-05 09:00:00,2016-01-05 09:00:59,0")])
    jobs.run_running_aggregate(spark, "call_minutes_hourly", f"{source}/*", ckpt, result, 1)
    got = jobs.read_running_aggregate(spark, "call_minutes_hourly", result)
    assert _rows(got.select(F.date_format("window_start", "yyyy-MM-dd HH:mm"), "n_calls",
                            "total_minutes")) == [("2016-01-05 10:00", 2, 20)]


def test_lookup_upsert_last_line_wins_and_short_lines_set_aside(spark, scratch):
    source, ckpt, result = _paths(scratch)
    _drop(spark, source, 0, [("s/2016-02-01/p", 1, "7,50000"), ("s/2016-02-01/p", 2, "8")])
    # An older file arriving later must not override the newer line.
    _drop(spark, source, 1, [("s/2016-01-01/p", 1, "7,40000"), ("s/2016-03-01/p", 1, "9,1")])
    jobs.run_lookup_upsert(spark, "salary_upsert", f"{source}/*", ckpt, result,
                           f"{scratch}/rejects", 1)
    got = _rows(jobs.read_running_aggregate(spark, "salary_upsert", result))
    assert got == [("7", "50000", "s/2016-02-01/p", 1), ("9", "1", "s/2016-03-01/p", 1)]
    rejects = jobs.read_ingest_rejects(spark, f"{scratch}/rejects")
    assert _rows(rejects.select("line", "reason")) == [("8", "short")]


def test_incremental_ingest_takes_each_position_once(spark, scratch):
    source, ckpt, result = _paths(scratch)
    good = ("pos/2016-01-01/p", 1, "11,100001,2,12.50,2016-01-01 10:00:00,T1")
    bad = ("pos/2016-01-01/p", 2, "11,100001,one,12.50")
    _drop(spark, source, 0, [good, bad])
    jobs.run_incremental_ingest(spark, "pos", f"{source}/*", ckpt, result, f"{scratch}/rej", 1)
    # The same file loaded again, plus one new line.
    _drop(spark, source, 1, [good, bad, ("pos/2016-01-02/p", 1, "12,100002,1,5")])
    jobs.run_incremental_ingest(spark, "pos", f"{source}/*", ckpt, result, f"{scratch}/rej", 1)
    typed = jobs.read_ingested(spark, "pos", result)
    assert _rows(typed.select("file", "line_no", "qty_sold")) == [
        ("pos/2016-01-01/p", 1, 2), ("pos/2016-01-02/p", 1, 1)]
    rejects = jobs.read_ingest_rejects(spark, f"{scratch}/rej")
    assert _rows(rejects.select("line_no", "reason")) == [(2, "bad_qty")]


def _conf_of(checkpoint):
    """The settings that a query's first batch recorded."""
    with open(f"{checkpoint}/offsets/0") as fh:
        return json.loads(fh.read().splitlines()[1])["conf"]


def _store_of(checkpoint):
    return _conf_of(checkpoint)[STORE].rsplit(".", 1)[-1]


def test_ingestion_keeps_positions_on_disk_in_any_session(spark, scratch):
    source, ckpt, result = _paths(scratch)
    _drop(spark, source, 0, [("pos/2016-01-01/p", 1, "11,100001,2,12.50,2016-01-01 10:00:00,T1")])
    with session_settings(spark, {STORE: IN_MEMORY}):
        jobs.run_incremental_ingest(spark, "pos", f"{source}/*", ckpt, result, f"{scratch}/rej", 1)
        assert spark.conf.get(STORE) == IN_MEMORY
    assert _store_of(f"{ckpt}/table") == _store_of(f"{ckpt}/rejects") == "RocksDBStateStoreProvider"


def test_ingestion_state_has_few_partitions_however_many_a_shuffle_has(spark, scratch):
    source, ckpt, result = _paths(scratch)
    _drop(spark, source, 0, [("pos/2016-01-01/p", 1, "11,100001,2,12.50,2016-01-01 10:00:00,T1")])
    with session_settings(spark, {PARTITIONS: "300"}):
        jobs.run_incremental_ingest(spark, "pos", f"{source}/*", ckpt, result, f"{scratch}/rej", 1)
        assert spark.conf.get(PARTITIONS) == "300"
    most = max(32, 3 * spark.sparkContext.defaultParallelism)
    assert [int(_conf_of(f"{ckpt}/{part}")[PARTITIONS]) for part in ("table", "rejects")] == [most] * 2
    assert jobs.read_ingested(spark, "pos", result).count() == 1


def test_running_totals_are_kept_on_disk_in_any_session(spark, scratch):
    source, ckpt, result = _paths(scratch)
    _drop(spark, source, 0, [("q/2016-01-01/p", 1, "EXA,S1,2016-01-01,1,1,1,1,10,1")])
    with session_settings(spark, {STORE: IN_MEMORY}):
        jobs.run_running_aggregate(spark, "symbol_daily_volume", f"{source}/*", ckpt, result, 1)
    assert _store_of(ckpt) == "RocksDBStateStoreProvider"


def test_replayed_ingestion_adds_nothing(spark, scratch):
    source, ckpt, result = _paths(scratch)
    _drop(spark, source, 0, [("pos/2016-01-01/p", 1, "11,100001,2,12.50,2016-01-01 10:00:00,T1"),
                             ("pos/2016-01-01/p", 2, "11,100001,one,12.50")])
    for _ in range(2):
        jobs.run_incremental_ingest(spark, "pos", f"{source}/*", ckpt, result, f"{scratch}/rej", 1)
        assert jobs.read_ingested(spark, "pos", result).count() == 1
        assert jobs.read_ingest_rejects(spark, f"{scratch}/rej").count() == 1
        _forget_last_commit(f"{ckpt}/table")
        _forget_last_commit(f"{ckpt}/rejects")


def test_results_are_empty_before_any_line_arrives(spark, scratch):
    source, ckpt, result = _paths(scratch)
    _drop(spark, source, 0, [])
    jobs.run_running_aggregate(spark, "word_count", f"{source}/*", f"{ckpt}/words", result, 1)
    assert _rows(jobs.read_running_aggregate(spark, "word_count", result)) == []
    jobs.run_incremental_ingest(spark, "pos", f"{source}/*", f"{ckpt}/pos", f"{scratch}/sales",
                                f"{scratch}/rej", 1)
    assert _rows(jobs.read_ingested(spark, "pos", f"{scratch}/sales")) == []


def test_streaming_command_line(spark, scratch):
    from tallyloom.streaming.cli import main

    source, ckpt, result = _paths(scratch)
    _drop(spark, source, 0, [("s/2016-02-01/p", 1, "11,Central,MH"), ("s/2016-02-01/p", 2, "12")])
    main(["store_master_upsert", "--source", f"{source}/*", "--checkpoint", ckpt,
          "--result", result, "--rejects", f"{scratch}/short"])
    got = _rows(jobs.read_running_aggregate(spark, "store_master_upsert", result))
    assert got == [("11", "MH", "s/2016-02-01/p", 1)]


def test_running_totals_from_arriving_text_files(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.txt", "w") as fh:
        fh.write("to be\nor not\n")
    ckpt, result = f"{scratch}/ckpt", f"{scratch}/result"
    jobs.run_running_aggregate(spark, "word_count", f"{scratch}/in", ckpt, result, 1, "text")
    with open(f"{scratch}/in/b.txt", "w") as fh:
        fh.write("to\tbe\r\n")
    jobs.run_running_aggregate(spark, "word_count", f"{scratch}/in", ckpt, result, 1, "text")
    got = dict(_rows(jobs.read_running_aggregate(spark, "word_count", result)))
    # A carriage return separates tokens, so "be\r" counts as "be".
    assert got == {"to": 2, "be": 2, "or": 1, "not": 1}
