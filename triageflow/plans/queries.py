"""Named queries over a folder of lesion triage tables.

Each function takes a session and the folder holding the Parquet tables, and returns the result
as a DataFrame (lazy where possible). Jobs that keep state between runs (merges, streams) do
their work in fresh sub-folders of the session's shared work folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triageflow.operators import bootstrap as B
from triageflow.operators import calibration as C
from triageflow.operators import ensemble as EN
from triageflow.operators import heads as H
from triageflow.operators import held_out as HO
from triageflow.operators import history as HI
from triageflow.operators import manifest as MF
from triageflow.operators import metrics as M
from triageflow.operators import near_photos as NP
from triageflow.operators import review as R
from triageflow.operators import run_comparison as RC
from triageflow.operators import scoring as S
from triageflow.operators import splits as SP
from triageflow.operators.head_fit import Loss
from triageflow.plans import jobs, store
from triageflow.session import fresh_dir
from triageflow.sources import epochs as EP
from triageflow.sources import export as EX
from triageflow.functions.text import null_tokens, strip_unicode
from triageflow.sources.tables import read_table, table_path
from triageflow.streaming import epochs as SE

BY = ["run_name", "eval_set"]


def _stream_path(d: str, name: str) -> str:
    """A table's path for a file stream, be the table one file or a folder of part files.

    A stream takes a single file only through a pattern, so the last letter is written as one.
    """
    return f"{d}/{name}.parque[t]"


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def _export(spark: SparkSession, d: str) -> DataFrame:
    """The raw export; fails if the stored table itself lacks a column that every export needs."""
    EX.check_dialect(spark.read.parquet(table_path(d, "lesion_export")))
    return _t(spark, d, "lesion_export")


def _scored(spark: SparkSession, d: str) -> DataFrame:
    return S.scored_rows(_t(spark, d, "eval_logits"))


def _manifest(spark: SparkSession, d: str) -> DataFrame:
    return MF.prepare_manifest(_export(spark, d))


def _labelled(spark: SparkSession, d: str) -> DataFrame:
    return MF.map_labels(_manifest(spark, d))


def _epochs(spark: SparkSession, d: str) -> DataFrame:
    return EP.ingest_epoch_logs(_t(spark, d, "epoch_log"))


def _board(spark: SparkSession, d: str) -> DataFrame:
    return HI.leaderboard(_t(spark, d, "train_runs"), _epochs(spark, d))


# ------------------------------------------------------------------ manifest


def read_manifest(spark: SparkSession, d: str) -> DataFrame:
    return EX.read_manifest(_t(spark, d, "lesion_export"))


def normalize_export(spark: SparkSession, d: str) -> DataFrame:
    return EX.normalize_export(_export(spark, d)).select(
        "image_id", "exported_at", "image_path", "diagnosis", "patient_id", "age", "sex", "anatom_site"
    )


def prepare_manifest(spark: SparkSession, d: str) -> DataFrame:
    """Build the manifest with the preparation job (checks, write, report) and read it back."""
    table = fresh_dir(spark, "manifest")
    jobs.prepare_manifest_job(spark, _export(spark, d), table)
    return store.read_current(spark, table)


def ingest_export_files(spark: SparkSession, d: str) -> DataFrame:
    """Read whole CSV files into the export table, quarantine the rest, and return the table."""
    return jobs.ingest_export_files_job(spark, _t(spark, d, "export_files"), fresh_dir(spark, "exports"))


def dedup_first(spark: SparkSession, d: str) -> DataFrame:
    return MF.dedup_first(_t(spark, d, "lesion_export"))


def duplicate_paths(spark: SparkSession, d: str) -> DataFrame:
    return MF.duplicate_paths(_t(spark, d, "lesion_export"))


def required_nulls(spark: SparkSession, d: str) -> DataFrame:
    return MF.required_nulls(_manifest(spark, d))


def map_labels(spark: SparkSession, d: str) -> DataFrame:
    return _labelled(spark, d)


def class_distribution(spark: SparkSession, d: str) -> DataFrame:
    return MF.class_distribution(_labelled(spark, d))


def encode_metadata(spark: SparkSession, d: str) -> DataFrame:
    return MF.encode_metadata(_manifest(spark, d))


def majority_label(spark: SparkSession, d: str) -> DataFrame:
    return MF.majority_label(_labelled(spark, d))


def export_drift(spark: SparkSession, d: str) -> DataFrame:
    """Distance of each export batch's class, sex, site and age mix from all earlier batches."""
    return MF.export_drift(_t(spark, d, "lesion_export"))


def export_batch_profile(spark: SparkSession, d: str) -> DataFrame:
    return MF.export_batch_profile(_t(spark, d, "lesion_export"))


def merge_manifest(spark: SparkSession, d: str) -> DataFrame:
    table = fresh_dir(spark, "manifest")
    export = _t(spark, d, "lesion_export")
    for batch in jobs.batch_names(export):
        jobs.merge_batch(spark, export.filter(F.col("export_batch") == batch), table, batch)
    return jobs.read_manifest_table(spark, table)


# ------------------------------------------------------------------ splits


def row_split(spark: SparkSession, d: str) -> DataFrame:
    return SP.row_split(_labelled(spark, d))


def split_dataset(spark: SparkSession, d: str) -> DataFrame:
    """Run the split job (checks, leakage guard, write by split) and return the reloaded splits."""
    out = fresh_dir(spark, "splits")
    jobs.split_dataset_job(spark, _manifest(spark, d), out)
    return jobs.load_splits(spark, out).select("image_path", "patient_id", "class_name", "label", "split")


def split_leakage(spark: SparkSession, d: str) -> DataFrame:
    """Patients in two sets of a run; a missing-value token in the export is no patient."""
    export = _t(spark, d, "lesion_export")
    owners = export.select(F.concat("image_id", F.lit(".jpg")).alias("image_path"), null_tokens(F.col("patient_id")).alias("patient_id"))
    members = _t(spark, d, "eval_logits").select("run_name", "eval_set", "image_path").join(owners.where("patient_id is not null"), "image_path")
    return SP.split_leakage(members)


def sample_cap(spark: SparkSession, d: str) -> DataFrame:
    return SP.sample_cap(_t(spark, d, "eval_logits"))


def balanced_subset(spark: SparkSession, d: str) -> DataFrame:
    return SP.balanced_subset(_labelled(spark, d))


# ------------------------------------------------------------------ audit and images


def validate_image_set(spark: SparkSession, d: str) -> DataFrame:
    """Write the findings table of flagged rows and return the one-row summary."""
    rows = EX.normalize_export(_t(spark, d, "lesion_export"))
    return jobs.validate_image_set_job(spark, rows, _t(spark, d, "image_files"), fresh_dir(spark, "findings"))


def ingest_image_files(spark: SparkSession, d: str) -> DataFrame:
    """Decode new files into the image and quarantine tables; return the stored file index."""
    table = fresh_dir(spark, "images")
    return jobs.ingest_images_job(spark, _t(spark, d, "image_files"), table).select(
        "path", "name", "length", "is_image", "height", "width", "n_channels", "error"
    )


def _written_tensors(tensors: DataFrame, name: str) -> DataFrame:
    """Write a tensor table and return its index: a tensor takes 600 KB in memory, so they stay in the table."""
    out = fresh_dir(tensors.sparkSession, name)
    tensors.write.option("compression", "zstd").parquet(out)
    return tensors.sparkSession.read.parquet(out).drop("tensor").withColumn("tensor_table", F.lit(out))


def near_duplicate_photos(spark: SparkSession, d: str) -> DataFrame:
    return NP.near_duplicate_photos(_t(spark, d, "photo_files"))


# ------------------------------------------------------------------ scoring and evaluation


def calibrated_probs(spark: SparkSession, d: str) -> DataFrame:
    return S.calibrated_probs(_t(spark, d, "eval_logits"))


def triage(spark: SparkSession, d: str) -> DataFrame:
    return S.triage(_t(spark, d, "eval_logits"), S.run_thresholds(_t(spark, d, "train_runs")))


def confusion_matrix(spark: SparkSession, d: str) -> DataFrame:
    return M.confusion_matrix(M.cell_counts(_scored(spark, d)))


def classification_metrics(spark: SparkSession, d: str) -> DataFrame:
    return M.classification_metrics(M.cell_counts(_scored(spark, d)))


def triage_metrics(spark: SparkSession, d: str) -> DataFrame:
    return M.triage_metrics(M.cell_counts(_scored(spark, d)))


def ece(spark: SparkSession, d: str) -> DataFrame:
    return M.ece(_scored(spark, d))


def reliability_curve(spark: SparkSession, d: str) -> DataFrame:
    return M.reliability_curve(_scored(spark, d))


def roc_curve(spark: SparkSession, d: str) -> DataFrame:
    return M.roc_curve(_scored(spark, d))


def roc_auc(spark: SparkSession, d: str) -> DataFrame:
    return M.roc_auc(_scored(spark, d))


def average_precision(spark: SparkSession, d: str) -> DataFrame:
    return M.average_precision(_scored(spark, d))


def approx_roc_auc(spark: SparkSession, d: str) -> DataFrame:
    return M.approx_roc_auc(_scored(spark, d))


def cross_entropy(spark: SparkSession, d: str) -> DataFrame:
    return M.cross_entropy(_t(spark, d, "eval_logits"))


def focal_loss(spark: SparkSession, d: str) -> DataFrame:
    return M.focal_loss(_t(spark, d, "eval_logits"))


def top_errors(spark: SparkSession, d: str) -> DataFrame:
    return M.top_errors(_scored(spark, d))


def operating_points(spark: SparkSession, d: str) -> DataFrame:
    return M.operating_points(_scored(spark, d))


def metric_suite(spark: SparkSession, d: str) -> DataFrame:
    return M.metric_suite(_scored(spark, d))


def cohort_metrics(spark: SparkSession, d: str) -> DataFrame:
    sex = F.lower(strip_unicode(F.col("sex")))
    manifest = _manifest(spark, d).select("image_path", F.when(sex.isin("male", "female"), sex).alias("_sex"))
    scored = _scored(spark, d).join(manifest, "image_path", "left").withColumn(
        "cohort", F.coalesce(F.col("_sex"), F.lit("unknown"))
    )
    return M.cohort_metrics(scored)


def bootstrap_ci(spark: SparkSession, d: str) -> DataFrame:
    scored = S.scored_rows(_t(spark, d, "eval_logits"), eval_set="test")
    return B.bootstrap_ci(scored, ["run_name"], n_boot=500, seed=42)


# ------------------------------------------------------------------ calibration


def fit_temperature(spark: SparkSession, d: str) -> DataFrame:
    return C.fit_temperature(_t(spark, d, "eval_logits"))


def tune_thresholds(spark: SparkSession, d: str) -> DataFrame:
    scored = S.scored_rows(_t(spark, d, "eval_logits"), eval_set="val")
    return C.tune_thresholds(scored)


def threshold_stability(spark: SparkSession, d: str) -> DataFrame:
    """Tuned thresholds of each run and their spread over 200 validation resamples."""
    scored = S.scored_rows(_t(spark, d, "eval_logits"), eval_set="val")
    return B.threshold_stability(scored, ["run_name"], n_boot=200, seed=42)


def calibration_gain(spark: SparkSession, d: str) -> DataFrame:
    logits = _t(spark, d, "eval_logits")
    return C.calibration_gain(logits, C.fit_temperature(logits))


def run_calibration_report(spark: SparkSession, d: str) -> DataFrame:
    """Test reliability bins of each run at T = 1 and at its validation-fitted temperature."""
    logits = _t(spark, d, "eval_logits")
    return C.calibration_report(logits, C.fit_temperature(logits))


def calibrate_run(spark: SparkSession, d: str) -> DataFrame:
    """Upsert each run's temperature and thresholds into a calibration table and read it back."""
    table = fresh_dir(spark, "calibration")
    return jobs.calibrate_job(spark, _t(spark, d, "eval_logits"), table).select(
        "run_name", "temperature", "t_high", "t_low", "tuned"
    )


def evaluate_run(spark: SparkSession, d: str) -> DataFrame:
    """Calibrate, then write metrics, confusion rows, top errors and bootstrap intervals per run."""
    work = fresh_dir(spark, "evaluation")
    logits = _t(spark, d, "eval_logits")
    jobs.calibrate_job(spark, logits, f"{work}/calibration")
    return jobs.evaluate_job(spark, logits, f"{work}/calibration", f"{work}/tables")


# ------------------------------------------------------------------ run history


def ingest_epoch_logs(spark: SparkSession, d: str) -> DataFrame:
    """Ingest the log lines with the resumable job (quarantine, upsert) and read the epoch table."""
    work = fresh_dir(spark, "epochs")
    jobs.ingest_epoch_logs_job(spark, _stream_path(d, "epoch_log"), f"{work}/table", f"{work}/checkpoint")
    return jobs.read_epoch_table(spark, f"{work}/table").select(*EP.EPOCH_COLUMNS)


def best_epoch(spark: SparkSession, d: str) -> DataFrame:
    return HI.best_epoch(_epochs(spark, d))


def leaderboard(spark: SparkSession, d: str) -> DataFrame:
    """Upsert the leaderboard table by run name and read it back."""
    return jobs.leaderboard_job(spark, _t(spark, d, "train_runs"), _epochs(spark, d), fresh_dir(spark, "leaderboard"))


def plateau_stop(spark: SparkSession, d: str) -> DataFrame:
    return HI.plateau_stop(_t(spark, d, "train_runs"), _board(spark, d))


def study_progress(spark: SparkSession, d: str) -> DataFrame:
    return HI.study_progress(_board(spark, d))


def live_best_epoch(spark: SparkSession, d: str) -> DataFrame:
    work = fresh_dir(spark, "live-best-epoch")
    SE.run_live_best_epoch(spark, _stream_path(d, "epoch_log"), f"{work}/changes", f"{work}/checkpoint")
    return SE.read_live_best_epoch(spark, f"{work}/changes")


def run_changes(spark: SparkSession, d: str) -> DataFrame:
    """Each study's research log: the settings every run changed, and what that did to its metrics."""
    return RC.run_changes(_t(spark, d, "train_runs"), _board(spark, d))


def compare_runs(spark: SparkSession, d: str) -> DataFrame:
    """Every two runs of a study on shared test images, each at its own calibration and thresholds."""
    logits = _t(spark, d, "eval_logits")
    scored = jobs.scored_test_rows(logits.withColumn("_scored_at", F.col("scored_at")), C.calibrate(logits))
    return RC.compare_runs(scored, _t(spark, d, "train_runs"))


# ------------------------------------------------------------------ models


def class_weights(spark: SparkSession, d: str) -> DataFrame:
    return H.class_weights(H.training_rows(_t(spark, d, "image_features"), ["label"]))


def invalid_labels(spark: SparkSession, d: str) -> DataFrame:
    return H.invalid_labels(_t(spark, d, "image_features"))


def train_head(spark: SparkSession, d: str) -> DataFrame:
    """Train the heads and store them in the head-weights layout; return the trained heads."""
    return jobs.train_head_job(spark, _t(spark, d, "image_features"), fresh_dir(spark, "heads"))


def train_focal_head(spark: SparkSession, d: str) -> DataFrame:
    """Train and store heads as ``train_head`` does, with focal loss."""
    return jobs.train_head_job(spark, _t(spark, d, "image_features"), fresh_dir(spark, "heads"), loss=Loss(gamma=2.0))


def train_validate_heads(spark: SparkSession, d: str) -> DataFrame:
    """Train heads on patient-level splits, keep each one's best epoch, and return its held-out logits."""
    rows = H.training_rows(_t(spark, d, "image_features")).withColumn("image_path", F.concat("image_id", F.lit(".jpg")))
    rows = rows.join(split_dataset(spark, d).select("image_path", "split"), "image_path")
    return jobs.train_validated_heads(spark, rows, fresh_dir(spark, "training")).select(
        "run_name", "eval_set", "image_path", "logits", "label")


def fuse_features(spark: SparkSession, d: str) -> DataFrame:
    return H.fuse_features(_t(spark, d, "image_features"), _manifest(spark, d))


def train_fused_head(spark: SparkSession, d: str) -> DataFrame:
    rows = H.training_rows(_t(spark, d, "image_features"))
    fused = H.fuse_features(rows, _manifest(spark, d))
    return H.train_head(fused, H.class_weights(rows), vec="fused")


def score_batch(spark: SparkSession, d: str) -> DataFrame:
    heads = H.stored_heads(_t(spark, d, "head_weights"))
    return H.score_features(_t(spark, d, "image_features"), heads)


def ensemble_gain(spark: SparkSession, d: str) -> DataFrame:
    return EN.ensemble_gain(_t(spark, d, "image_features"), H.stored_heads(_t(spark, d, "head_weights")))


def batch_inference(spark: SparkSession, d: str) -> DataFrame:
    """Upsert predictions of the latest extractions, partitioned by backbone, and read them back."""
    table = fresh_dir(spark, "predictions")
    stored = jobs.batch_inference_job(spark, _t(spark, d, "image_features"), _t(spark, d, "head_weights"), table)
    return stored.select("image_id", "backbone", "image_path", "p_urgent", "p_monitor", "p_uncertain",
                         "triage_decision", "confidence", "disclaimer")


def train_run(spark: SparkSession, d: str) -> DataFrame:
    return jobs.train_run(spark, _t(spark, d, "image_files"), _t(spark, d, "lesion_export"), fresh_dir(spark, "training"))


def label_conflicts(spark: SparkSession, d: str) -> DataFrame:
    return R.label_conflicts(EX.normalize_export(_t(spark, d, "lesion_export")), _t(spark, d, "image_features"))


def patient_worklist(spark: SparkSession, d: str) -> DataFrame:
    """Rank patients by the stored predictions of their images."""
    patients = MF.dedup_first(_t(spark, d, "lesion_export")).withColumn("patient_id", null_tokens(F.col("patient_id")))
    return R.patient_worklist(batch_inference(spark, d), patients)


def suspect_labels(spark: SparkSession, d: str) -> DataFrame:
    return HO.suspect_labels(H.training_rows(_t(spark, d, "image_features")), _t(spark, d, "lesion_export"))


def learning_curve(spark: SparkSession, d: str) -> DataFrame:
    return HO.learning_curve(H.training_rows(_t(spark, d, "image_features")), _t(spark, d, "lesion_export"))


def external_validation(spark: SparkSession, d: str) -> DataFrame:
    rows = H.training_rows(_t(spark, d, "image_features"))
    return jobs.external_validation_job(spark, rows, _t(spark, d, "lesion_export"), fresh_dir(spark, "external-logits"))


def release_heads(spark: SparkSession, d: str) -> DataFrame:
    """Train, calibrate, tune and test a head per backbone, and return every image scored with the result."""
    return jobs.release_heads(spark, _t(spark, d, "image_features"), split_dataset(spark, d), fresh_dir(spark, "release"))


# ------------------------------------------------------------------ streams
