"""Explicit schemas and readers for the lesion triage tables.

Every table is read with its declared schema, so a scan never infers types and Catalyst can
prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LESION_EXPORT = T.StructType(
    [
        T.StructField("image_id", T.StringType()),
        T.StructField("export_batch", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("image_path", T.StringType()),
        T.StructField("diagnosis_1", T.StringType()),
        T.StructField("diagnosis", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("age_approx", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("anatom_site_general", T.StringType()),
        T.StructField("attribution", T.StringType()),
        T.StructField("copyright_license", T.StringType()),
    ]
)

IMAGE_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

IMAGE_FEATURES = T.StructType(
    [
        T.StructField("image_id", T.StringType()),
        T.StructField("backbone", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
        T.StructField("feature", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]
)

TRAIN_RUNS = T.StructType(
    [
        T.StructField("run_name", T.StringType()),
        T.StructField("study", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("backbone", T.StringType()),
        T.StructField("loss", T.StringType()),
        T.StructField("lr", T.DoubleType()),
        T.StructField("image_size", T.IntegerType()),
        T.StructField("t_high", T.DoubleType()),
        T.StructField("t_low", T.DoubleType()),
        T.StructField("git_hash", T.StringType()),
        T.StructField("config_yaml", T.StringType()),
    ]
)

EPOCH_LOG = T.StructType(
    [
        T.StructField("run_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

EVAL_LOGITS = T.StructType(
    [
        T.StructField("run_name", T.StringType()),
        T.StructField("eval_set", T.StringType()),
        T.StructField("image_path", T.StringType()),
        T.StructField("logits", T.ArrayType(T.DoubleType())),
        T.StructField("label", T.IntegerType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

UPLOADS = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.BinaryType()),
    ]
)

HEAD_WEIGHTS = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("backbone", T.StringType()),
        T.StructField("class_index", T.IntegerType()),
        T.StructField("class_name", T.StringType()),
        T.StructField("bias", T.DoubleType()),
        T.StructField("weight", T.ArrayType(T.DoubleType())),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "lesion_export": LESION_EXPORT,
    "image_files": IMAGE_FILES,
    "photo_files": IMAGE_FILES,
    "export_files": IMAGE_FILES,
    "image_features": IMAGE_FEATURES,
    "train_runs": TRAIN_RUNS,
    "epoch_log": EPOCH_LOG,
    "eval_logits": EVAL_LOGITS,
    "uploads": UPLOADS,
    "head_weights": HEAD_WEIGHTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
