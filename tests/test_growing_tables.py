"""Jobs over tables that grow: folders of part files, runs added one at a time, unusable log lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from triageflow.plans import jobs
from triageflow.plans import queries as Q
from triageflow.session import fresh_dir
from triageflow.sources.epochs import latest_epochs, parse_epoch_lines


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("query,tables", [(Q.ingest_epoch_logs, ["epoch_log"]), (Q.live_best_epoch, ["epoch_log"])])
def test_streams_read_files_and_folders_alike(spark, data_root, query, tables):
    source, folder = f"{data_root}/sf0.001", fresh_dir(spark, "parts")
    for name in tables:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    whole = rows(query(spark, source))
    assert whole and rows(query(spark, folder)) == whole


def test_leaderboard_ranks_runs_added_one_at_a_time(spark, sf001):
    runs = spark.read.parquet(f"{sf001}/train_runs.parquet").where("finished_at is not null").limit(3)
    epochs = latest_epochs(parse_epoch_lines(spark.read.parquet(f"{sf001}/epoch_log.parquet")))
    table = fresh_dir(spark, "board")
    for name in [r.run_name for r in runs.collect()]:
        board = jobs.leaderboard_job(spark, runs.where(F.col("run_name") == name), epochs, table)
    got = board.collect()
    assert len(got) == 3
    assert all(r.rank == 1 + sum(o.macro_f1 > r.macro_f1 for o in got) for r in got)


def test_impossible_dates_and_epochs_are_set_aside(spark):
    # Made-up log lines with deliberately corrupted values.
    lines = ['{"epoch": 1, "timestamp": "2024-02-30T10:00:00+00:00"}', '{"epoch": 99999999999, "timestamp": "2024-02-03T10:00:00+00:00"}',
             '{"epoch": 2, "timestamp": "2024-02-03T10:00:00+00:00"}']
    log = spark.createDataFrame([("r", i, x) for i, x in enumerate(lines)], "run_name string, line_no int, line string").withColumn("ingested_at", F.current_timestamp())
    assert [r.reason for r in parse_epoch_lines(log).orderBy("line_no").collect()] == ["bad_timestamp", "bad_epoch", None]
