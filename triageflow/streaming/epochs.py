"""Live best epoch per run while epoch-log lines stream in.

A stateful processor keyed by run keeps, per run, the latest copy of every epoch seen so far, each as
a state entry of its own, so a new line writes one entry (epochs per run are bounded by the
training schedule). Each micro-batch folds the run's epochs in order to its best epoch and emits the
run only when that changes, so a re-logged epoch that arrives late replaces its earlier copy and a file ingested
twice changes nothing. State lives in the checkpoint, so a restart neither loses nor repeats
lines. Results go to an append-only change log; readers take the last row per run.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from triageflow.plans.store import latest_by_key
from triageflow.sources.epochs import parse_epoch_lines
from triageflow.sources.tables import EPOCH_LOG
from triageflow.session import ship_package, use_disk_state

OUTPUT = "run_name string, best_epoch int, best_sensitivity double, best_macro_f1 double"
COPY = "logged_us long, line_no int, sensitivity double, macro_f1 double"


def _num(x) -> float:
    if x is None:
        return -1.0
    x = float(x)
    return x


def fold_best(epochs: dict[int, list]) -> tuple[int, float, float]:
    """Walk epochs in order: improve on higher sensitivity, or equal with higher F1 (NaN never)."""
    bs, bf, be = -1.0, -1.0, -1
    for e in sorted(epochs):
        s, f = _num(epochs[e][2]), _num(epochs[e][3])
        gt_s = not math.isnan(s) and not math.isnan(bs) and s > bs
        eq_s = not math.isnan(s) and not math.isnan(bs) and s == bs
        gt_f = not math.isnan(f) and not math.isnan(bf) and f > bf
        if gt_s or (eq_s and gt_f):
            bs, bf, be = s, f, e
    return be, bs, bf


class BestEpoch(StatefulProcessor):
    """Per run, a map from epoch to its latest copy, and the best epoch reported last."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.epochs = handle.getMapState("epochs", "epoch int", COPY)
        self.reported = handle.getValueState("reported", "text string")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        for row in rows:
            entry, new = (row.epoch,), (row.logged_us, row.line_no, row.val_sensitivity, row.val_macro_f1)
            if not self.epochs.containsKey(entry) or new[:2] > tuple(self.epochs.getValue(entry))[:2]:
                self.epochs.updateValue(entry, new)
        best = fold_best({epoch[0]: copy for epoch, copy in self.epochs.iterator()})
        if not self.reported.exists() or self.reported.get()[0] != repr(best):
            self.reported.update((repr(best),))
            yield Row(run_name=key[0], best_epoch=best[0], best_sensitivity=best[1], best_macro_f1=best[2])

    def close(self) -> None:
        pass


def live_best_epoch_stream(lines: DataFrame) -> DataFrame:
    """Streaming best-epoch updates from a stream of raw epoch-log lines."""
    ship_package(lines.sparkSession)
    use_disk_state(lines.sparkSession)
    parsed = parse_epoch_lines(lines).filter("usable").select(
        "run_name", "epoch", F.unix_micros("logged_at").alias("logged_us"), "line_no",
        # Null metrics count as -1.0; done here because pandas cannot tell null from NaN.
        F.coalesce("val_sensitivity", F.lit(-1.0)).alias("val_sensitivity"),
        F.coalesce("val_macro_f1", F.lit(-1.0)).alias("val_macro_f1"),
    )
    return parsed.groupBy("run_name").transformWithState(BestEpoch(), OUTPUT, "Update", "None")


def run_live_best_epoch(spark: SparkSession, source: str, changelog: str, checkpoint: str,
                        pattern: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Process all log lines that arrived since the last run; append changed bests to the log."""
    reader = spark.readStream.schema(EPOCH_LOG)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    updates = live_best_epoch_stream(reader.parquet(source))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{changelog}/batch_id={batch_id}"
        )

    q = (
        updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(write).trigger(availableNow=True).start()
    )
    q.awaitTermination()


def read_live_best_epoch(spark: SparkSession, changelog: str) -> DataFrame:
    return latest_by_key(spark.read.parquet(changelog), ["run_name"]).select(
        "run_name", F.col("best_epoch").cast("int"), "best_sensitivity", "best_macro_f1"
    )
