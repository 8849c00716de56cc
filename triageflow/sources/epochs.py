"""Per-epoch JSON-lines training logs: parse, validate and keep the last copy of each epoch.

Lines are parsed with Spark's JSON reader (NaN tokens allowed). A line is usable when it is a
JSON object with an integer ``epoch`` and an ISO 8601 ``timestamp`` carrying an offset. Runs
restarted from a checkpoint log some epochs again; the copy with the latest timestamp wins (ties
to the later line), which is a grouped max with a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Logged metric keys and the epoch-table columns they fill, in log order.
METRIC_KEYS = (
    ("train/loss", "train_loss"),
    ("val/loss", "val_loss"),
    ("val/accuracy", "val_accuracy"),
    ("val/macro_f1", "val_macro_f1"),
    ("val/urgent_sensitivity", "val_sensitivity"),
    ("val/urgent_specificity", "val_specificity"),
    ("val/roc_auc", "val_roc_auc"),
    ("val/ece", "val_ece"),
    ("val/abstain_rate", "val_abstain_rate"),
)
_KNOWN = ("epoch", "timestamp") + tuple(k for k, _ in METRIC_KEYS)

_LINE_SCHEMA = T.StructType(
    [T.StructField("epoch", T.LongType()), T.StructField("timestamp", T.StringType())]
    + [T.StructField(k, T.DoubleType()) for k, _ in METRIC_KEYS]
)
_JSON_OPTS = {"allowNonNumericNumbers": "true", "mode": "PERMISSIVE"}
_ISO_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$"

EPOCH_COLUMNS = ("run_name", "epoch", "logged_at") + tuple(c for _, c in METRIC_KEYS)


def parse_epoch_lines(epoch_log: DataFrame) -> DataFrame:
    """Every log line with its parsed fields and ``usable`` / ``reason`` flags."""
    line = F.col("line")
    as_map = F.from_json(line, T.MapType(T.StringType(), T.StringType()), _JSON_OPTS)
    rec = F.from_json(line, _LINE_SCHEMA, _JSON_OPTS)
    epoch_text = F.trim(as_map["epoch"])
    ts_text = as_map["timestamp"]
    is_object = F.trim(line).startswith("{") & as_map.isNotNull()
    int_epoch = epoch_text.rlike(r"^-?\d+$") & rec["epoch"].try_cast("int").isNotNull()
    good_ts = ts_text.rlike(_ISO_OFFSET)
    parsed = epoch_log.select(
        "run_name", "line_no", "ingested_at", "line",
        F.when(is_object & int_epoch, rec["epoch"].try_cast("int")).alias("epoch"),
        F.when(good_ts, ts_text.try_cast("timestamp")).alias("logged_at"),
        *[rec[k].alias(c) for k, c in METRIC_KEYS],
        F.map_filter(as_map, lambda k, v: ~k.isin(*_KNOWN)).alias("extra"),
        is_object.alias("_obj"), int_epoch.alias("_int"), good_ts.alias("_ts"),
    )
    reason = (
        F.when(F.trim(F.coalesce(line, F.lit(""))) == "", "blank")
        .when(~F.coalesce(F.col("_obj"), F.lit(False)), "not_json_object")
        .when(~F.col("_int"), "bad_epoch")
        .when(~F.coalesce(F.col("_ts"), F.lit(False)) | F.col("logged_at").isNull(), "bad_timestamp")
    )
    return parsed.withColumn("reason", reason).withColumn("usable", F.col("reason").isNull()).drop(
        "_obj", "_int", "_ts"
    )


def latest_epochs(parsed: DataFrame, keep_extra: bool = False) -> DataFrame:
    """One row per (run_name, epoch): the usable copy with the latest timestamp, then line."""
    usable = parsed.filter("usable")
    payload = [c for _, c in METRIC_KEYS] + (["extra"] if keep_extra else [])
    best = usable.groupBy("run_name", "epoch").agg(
        F.max_by(F.struct("logged_at", "line_no", *payload), F.struct("logged_at", "line_no")).alias("_b")
    )
    keep = ["line_no"] if keep_extra else []
    return best.select(
        "run_name", "epoch", F.col("_b.logged_at").alias("logged_at"),
        *[F.col(f"_b.{c}").alias(c) for c in keep + payload],
    )


def last_copies(epochs: DataFrame) -> DataFrame:
    """The last logged row of each epoch among rows of ``latest_epochs`` from several batches of lines."""
    payload = F.struct(*[c for c in epochs.columns if c not in ("run_name", "epoch")])
    last = epochs.groupBy("run_name", "epoch").agg(F.max_by(payload, F.struct("logged_at", "line_no")).alias("_b"))
    return last.select("run_name", "epoch", "_b.*")


def ingest_epoch_logs(epoch_log: DataFrame) -> DataFrame:
    """The epoch metrics table of all runs."""
    return latest_epochs(parse_epoch_lines(epoch_log)).select(*EPOCH_COLUMNS)
