"""Streaming jobs equal their batch form, across a restart, with redelivered rows."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import rows_of_spark
from triageflow.operators import history as HI
from triageflow.plans import jobs
from triageflow.sources import epochs as EP
from triageflow.sources.tables import read_table
from triageflow.streaming import epochs as SE


def _split_by_arrival(src: str, out: str, column: str, parts: int = 2) -> list[str]:
    """Write the table as ``parts`` files in arrival order; returns their paths."""
    t = pq.read_table(src).sort_by(column)
    n = t.num_rows
    paths = []
    for i in range(parts):
        p = f"{out}/part-{i}.parquet"
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), p)
        paths.append(p)
    return paths


def test_live_best_epoch_equals_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="epochs-")
    src = f"{work}/src"
    staged = f"{work}/staged"
    os.makedirs(src)
    os.makedirs(staged)
    files = _split_by_arrival(f"{sf001}/epoch_log.parquet", staged, "ingested_at", parts=3)
    for i, f in enumerate(files):
        os.rename(f, f"{src}/p{i}.parquet")
        SE.run_live_best_epoch(spark, src, f"{work}/changes", f"{work}/ckpt")
    got = rows_of_spark(SE.read_live_best_epoch(spark, f"{work}/changes"))
    batch = HI.best_epoch(EP.ingest_epoch_logs(read_table(spark, sf001, "epoch_log")))
    assert got == rows_of_spark(batch)


def test_epoch_ingest_job_is_incremental(spark, sf001):
    work = tempfile.mkdtemp(prefix="ingest-")
    src = f"{work}/src"
    staged = f"{work}/staged"
    os.makedirs(src)
    os.makedirs(staged)
    files = _split_by_arrival(f"{sf001}/epoch_log.parquet", staged, "ingested_at", parts=2)
    for i, f in enumerate(files):
        os.rename(f, f"{src}/p{i}.parquet")
        jobs.ingest_epoch_logs_job(spark, src, f"{work}/table", f"{work}/ckpt")
    jobs.ingest_epoch_logs_job(spark, src, f"{work}/table", f"{work}/ckpt")
    table = jobs.read_epoch_table(spark, f"{work}/table").select(*EP.EPOCH_COLUMNS)
    batch = EP.ingest_epoch_logs(read_table(spark, sf001, "epoch_log"))
    assert rows_of_spark(table) == rows_of_spark(batch)
    quarantine = spark.read.parquet(f"{work}/table/_quarantine")
    assert quarantine.filter(F.col("reason").isNull()).count() == 0
