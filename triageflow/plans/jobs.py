"""End-to-end jobs: the steps around the queries that write, merge, resume and report.

Every writer goes through :mod:`triageflow.plans.store`, so a job that fails midway leaves the
previous committed version readable and can simply be rerun.
"""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triageflow.functions.probs import DEFAULT_T_HIGH, DEFAULT_T_LOW, decision_name, softmax3, triage_decision
from triageflow.operators import bootstrap as B
from triageflow.operators import calibration as C
from triageflow.operators import heads as H
from triageflow.operators import held_out as HO
from triageflow.operators import history as HI
from triageflow.operators import images as I
from triageflow.operators import manifest as MF
from triageflow.operators import metrics as M
from triageflow.operators import scoring as S
from triageflow.operators import splits as SP
from triageflow.operators.head_fit import Loss, best_pass, fit_heads
from triageflow.plans import store
from triageflow.session import cut_lineage
from triageflow.sources import epochs as EP
from triageflow.sources.csv_files import read_export_files, read_export_folder
from triageflow.sources.export import MANIFEST_COLUMNS, check_dialect
from triageflow.sources.image_files import decode_images
from triageflow.sources.tables import EPOCH_LOG

log = logging.getLogger(__name__)


# ------------------------------------------------------------------ manifest


def prepare_manifest_job(spark: SparkSession, export: DataFrame, table: str) -> dict:
    """Check the dialect, build the manifest, write it as the table's next version, and report.

    Row counts per diagnosis are written beside it, as part ``diagnoses``.
    """
    check_dialect(export)
    manifest = MF.prepare_manifest(export).persist()
    store.commit(spark, table, {"data": manifest, "diagnoses": manifest.groupBy("diagnosis").count()})
    n_in = export.count()
    n_out = manifest.count()
    manifest.unpersist()
    report = {"rows_in": n_in, "rows_out": n_out, "repeats_removed": n_in - n_out}
    log.info("manifest: %s", report)
    return report


def ingest_export_files_job(spark: SparkSession, files: DataFrame | str, table: str) -> DataFrame:
    """Read CSV exports and write the export table, replacing the previous one; returns it.

    ``files`` is a table of whole files or the folder that holds them. Beside the table, in the same
    commit, are ``bad_files`` with the reason why each gives no rows, and ``bad_records`` with more
    values than their file has columns.
    """
    read = (read_export_folder(spark, files) if isinstance(files, str) else read_export_files(files)).persist()
    store.commit(spark, table, {
        "data": read.where("problem is null").drop("problem", "n_values"),
        "bad_files": read.where("record_no is null").select("path", F.col("problem").alias("reason")),
        "bad_records": read.where("problem is not null and record_no is not null").select("path", "record_no", "n_values"),
    })
    read.unpersist()
    return store.read_current(spark, table)


def batch_names(export: DataFrame) -> list[str]:
    """Export batch names in order of their first export."""
    rows = export.groupBy("export_batch").agg(F.min("exported_at").alias("t")).orderBy("t", "export_batch")
    return [r[0] for r in rows.collect()]


def _first_per_path(rows: DataFrame) -> DataFrame:
    return MF.first_per_key(rows, "image_path", MF.MANIFEST_ORDER, rows.columns)


def merge_batch(spark: SparkSession, batch: DataFrame, table: str, name: str) -> bool:
    """Add one export batch to the stored manifest; False if it was merged before.

    Only the batch's own rows are written. They keep their ordering fields, by which
    ``read_manifest_table`` finds the first row of each path, in whatever order batches arrive. Batches may be
    merged at the same time, and the same one twice.
    """
    merged = store.read_current(spark, table, "batches")
    if merged is not None and merged.filter(F.col("export_batch") == name).limit(1).count():
        return False
    names = spark.createDataFrame([(name,)], "export_batch string")
    store.append(spark, table, {"data": MF.prepare_manifest(batch, keep_order_columns=True), "batches": names}, {"data": _first_per_path})
    return True


def read_manifest_table(spark: SparkSession, table: str) -> DataFrame:
    return _first_per_path(store.read_current(spark, table)).select(*MANIFEST_COLUMNS)


# ------------------------------------------------------------------ splits


def split_dataset_job(spark: SparkSession, manifest: DataFrame, out: str, seed: int = 42) -> dict:
    """Check, label, split by patient, verify no leakage, write by split, reload and re-check.

    A missing column or a null path fails the job; null diagnoses are reported and labelled
    uncertain like any other unmapped diagnosis.
    """
    manifest = cut_lineage(manifest)
    nulls = MF.check_required(manifest, nulls_allowed=("diagnosis",))
    if nulls.get("diagnosis"):
        log.warning("%d manifest rows have no diagnosis; they are labelled uncertain", nulls["diagnosis"])
    labelled = MF.map_labels(manifest)
    splits = SP.group_split(labelled, MF.majority_label(labelled), seed=seed).persist()
    SP.verify_no_leakage(splits)
    splits.write.mode("overwrite").partitionBy("split").parquet(out)
    splits.unpersist()
    reloaded = load_splits(spark, out)
    counts = {(r["split"], r["class_name"]): r["count"]
              for r in reloaded.groupBy("split", "class_name").count().collect()}
    log.info("split class counts: %s", counts)
    return counts


def load_splits(spark: SparkSession, out: str) -> DataFrame:
    """Read written splits; fail if one is absent, and re-check leakage."""
    df = spark.read.parquet(out)
    present = {r[0] for r in df.select("split").distinct().collect()}
    missing = [s for s in SP.SPLITS if s not in present]
    if missing:
        raise FileNotFoundError(f"splits missing under {out}: {', '.join(missing)}")
    SP.verify_no_leakage(df)
    return df


# ------------------------------------------------------------------ calibration and evaluation


def calibrate_job(spark: SparkSession, eval_logits: DataFrame, table: str,
                  target_sensitivity: float = 0.90) -> DataFrame:
    """Fit and tune per run; upsert one row per run (with the target used) into ``table``."""
    calib = C.calibrate(eval_logits, target_sensitivity).withColumn(
        "target_sensitivity", F.lit(float(target_sensitivity))
    )
    store.upsert(spark, table, calib, ["run_name"])
    return store.read_current(spark, table)


def scored_test_rows(eval_logits: DataFrame, calib: DataFrame | None) -> DataFrame:
    """Test rows scored at each run's temperature and thresholds (1.0, 0.6, 0.3 when absent)."""
    test = eval_logits.filter(F.col("eval_set") == "test")
    if calib is not None:
        test = test.join(calib.select(
            "run_name", F.col("temperature").alias("_t"), F.col("t_high").alias("_th"),
            F.col("t_low").alias("_tl"),
        ), "run_name", "left")
    else:
        for c in ("_t", "_th", "_tl"):
            test = test.withColumn(c, F.lit(None).cast("double"))
    test = (
        test.withColumn("_t", F.coalesce("_t", F.lit(1.0)))
        .withColumn("_th", F.coalesce("_th", F.lit(0.6)))
        .withColumn("_tl", F.coalesce("_tl", F.lit(0.3)))
    )
    return S.scored_rows(test, temperature=F.col("_t"), t_high=F.col("_th"), t_low=F.col("_tl"))


def evaluate(eval_logits: DataFrame, calib: DataFrame | None) -> DataFrame:
    """Metric suite of each run's test set at its calibration, with the parameters used."""
    return evaluate_scored(scored_test_rows(eval_logits, calib))


def evaluate_scored(scored: DataFrame) -> DataFrame:
    """Metric suite per run of rows from ``scored_test_rows``, with the parameters used."""
    suite = M.metric_suite(scored, ["run_name"])
    params = scored.groupBy("run_name").agg(
        F.first("_t").alias("temperature"), F.first("_th").alias("t_high"), F.first("_tl").alias("t_low")
    )
    return params.join(suite, "run_name").select(
        "run_name", "temperature", "t_high", "t_low", "n", "accuracy", "macro_f1", "sensitivity",
        "specificity", "abstain_rate", "n_false_negative", "n_false_positive", "roc_auc",
        "average_precision", "ece",
    )


def evaluate_job(spark: SparkSession, eval_logits: DataFrame, calibration_table: str, out: str,
                 n_boot: int = 500, seed: int = 42) -> DataFrame:
    """Score each run's test set with its stored calibration and write all evaluation tables.

    Metrics are upserted by run; confusion matrices, top errors and bootstrap intervals are
    replaced for the runs evaluated.
    """
    calib = store.read_current(spark, calibration_table)
    scored = scored_test_rows(eval_logits, calib).persist()
    metrics = evaluate_scored(scored)
    store.upsert(spark, f"{out}/metrics", metrics, ["run_name"])
    store.upsert(spark, f"{out}/confusion", M.confusion_matrix(M.cell_counts(scored, ["run_name"]), ["run_name"]),
                 ["run_name", "y_true", "decision"])
    store.upsert(spark, f"{out}/top_errors", M.top_errors(scored, ["run_name"]), ["run_name"],
                 replaced=scored.select("run_name"))
    store.upsert(spark, f"{out}/bootstrap", B.bootstrap_ci(scored, ["run_name"], n_boot, seed),
                 ["run_name", "metric"])
    scored.unpersist()
    return store.read_current(spark, f"{out}/metrics")


# ------------------------------------------------------------------ epoch logs


def ingest_epoch_logs_job(spark: SparkSession, source: str, table: str, checkpoint: str,
                          pattern: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Parse log lines that arrived since the last run; add their epochs, quarantine bad lines.

    The file-stream checkpoint records which files were read, so a rerun reads only new lines.
    ``read_epoch_table`` takes the last copy of each epoch, so a micro-batch that is replayed changes nothing.
    """
    reader = spark.readStream.schema(EPOCH_LOG)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        parsed = EP.parse_epoch_lines(batch).persist()
        bad = parsed.filter(~F.col("usable")).select("run_name", "line_no", "ingested_at", "reason")
        bad.write.mode("overwrite").parquet(f"{table}/_quarantine/batch_id={batch_id}")
        store.append(spark, f"{table}/epochs", {"data": EP.latest_epochs(parsed, keep_extra=True)}, {"data": EP.last_copies})
        parsed.unpersist()

    q = (
        reader.parquet(source).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge).trigger(availableNow=True).start()
    )
    q.awaitTermination()


def read_epoch_table(spark: SparkSession, table: str) -> DataFrame:
    """The last logged copy of every epoch that ``ingest_epoch_logs_job`` stored."""
    return EP.last_copies(store.read_current(spark, f"{table}/epochs"))


def leaderboard_job(spark: SparkSession, train_runs: DataFrame, epochs: DataFrame, table: str) -> DataFrame:
    """Build the leaderboard and upsert it into ``table`` by run_name; return the stored table."""
    store.upsert(spark, table, HI.leaderboard(train_runs, epochs).drop("rank"), ["run_name"])
    return read_leaderboard(spark, table)


def read_leaderboard(spark: SparkSession, table: str) -> DataFrame:
    """All stored runs, ranked when read, so that ranks stay right whichever runs are added."""
    return HI.rank_descending(store.read_current(spark, table), "macro_f1")


def train_head_job(spark: SparkSession, features: DataFrame, table: str, version: str = "v1",
                   loss: Loss = Loss()) -> DataFrame:
    """Train a head per backbone and store it in the head-weights layout, replacing earlier rows
    of the same model and class; returns the trained head with its objective.

    The objective of every pass is logged by ``head_fit.fit_heads``.
    """
    rows = H.training_rows(features)
    head = H.train_head(rows, H.class_weights(rows), loss=loss)
    store.upsert(spark, table, H.as_head_weights(head, version), ["model_name", "class_index"])
    return head


def train_validated_heads(spark: SparkSession, rows: DataFrame, out: str, loss: Loss = Loss(), epochs: int = 30,
                          version: str = "v1") -> DataFrame:
    """Train a head per backbone, validate every epoch, keep the best, and score held-out rows with it.

    ``rows`` need backbone, image_path, feature, label and split; a backbone without rows in every
    split is left out. Under ``out`` the job writes the tables ``epochs`` (metrics of every
    epoch), ``heads`` (head-weights layout), ``leaderboard`` and ``logits``, replacing earlier rows
    of the same runs. Returns the logits of this run's validation and test rows.
    """
    rows = rows.select("backbone", "image_path", "feature", "label", "split").persist()
    full = rows.groupBy("backbone").agg(F.count_distinct("split").alias("n")).where(F.col("n") == len(SP.SPLITS))
    complete = [r.backbone for r in full.collect()]
    started = datetime.now(UTC)
    seen = rows.where((F.col("split") != "test") & F.col("backbone").isin(complete))
    fitted = fit_heads(seen.withColumn("held", F.col("split") == "val"), H.class_weights(seen.where("split = 'train'")),
                       loss, max_passes=epochs, must_settle=False)
    last = H.head_rows(spark, {name: (head, head.passes[-1]) for name, head in fitted.items()})
    kept = H.head_rows(spark, {name: (head, best_pass(head)) for name, head in fitted.items()})

    # Ranking metrics need every score, so they are measured once, for the last epoch.
    scored = S.scored_rows(H.head_logits(rows.where("split = 'val'"), last)).persist()
    auc = {r.run_name: r.roc_auc for r in M.roc_auc(scored, ["run_name"]).collect()}
    ece = {r.run_name: r.ece for r in M.ece(scored, ["run_name"]).collect()}
    scored.unpersist()
    log_rows = [
        {"run_name": f"head_{name}", "epoch": p.number, "logged_at": datetime.now(UTC), "train_loss": float(p.objective),
         **{k: float(v) for k, v in p.metrics.items()},
         **({"val_roc_auc": auc.get(f"head_{name}"), "val_ece": ece.get(f"head_{name}")} if p is head.passes[-1] else {})}
        for name, head in fitted.items() for p in head.passes
    ]
    metrics = ", ".join(f"{c} double" for c in EP.EPOCH_COLUMNS[3:])
    epoch_rows = spark.createDataFrame(log_rows, f"run_name string, epoch int, logged_at timestamp, {metrics}")
    store.upsert(spark, f"{out}/epochs", epoch_rows, ["run_name"])
    store.upsert(spark, f"{out}/heads", H.as_head_weights(kept, version), ["model_name", "class_index"])
    runs = spark.createDataFrame(
        [(f"head_{name}", "heads", started, datetime.now(UTC), name, DEFAULT_T_HIGH, DEFAULT_T_LOW, "unknown",
          f"epochs: {epochs}\ngamma: {loss.gamma}\nsmoothing: {loss.smoothing}\nreg: {loss.reg}\n") for name in fitted],
        "run_name string, study string, started_at timestamp, finished_at timestamp, backbone string, t_high double, "
        "t_low double, git_hash string, config_yaml string")
    leaderboard_job(spark, runs, epoch_rows, f"{out}/leaderboard")
    store.upsert(spark, f"{out}/logits", H.head_logits(rows.where("split <> 'train'"), kept), ["run_name"])
    rows.unpersist()
    return store.read_current(spark, f"{out}/logits").join(runs.select("run_name"), "run_name", "left_semi")


def release_heads(spark: SparkSession, features: DataFrame, splits: DataFrame, out: str, loss: Loss = Loss(), epochs: int = 30) -> DataFrame:
    """The whole triage job: train, calibrate, tune and test a head per backbone, then score every image.

    ``splits`` has image_path and split. Validation rows set temperature and thresholds, test rows only
    measure. Under ``out`` the job writes ``training`` (see ``train_validated_heads``), ``calibration``,
    ``evaluation`` (see ``evaluate_job``), ``released`` (each head with its temperature and thresholds)
    and ``scored``, which is replaced last, when all other steps have succeeded.
    """
    path = F.concat("image_id", F.lit(".jpg"))
    rows = H.training_rows(features).withColumn("image_path", path).join(splits.select("image_path", "split"), "image_path")
    logits = train_validated_heads(spark, rows, f"{out}/training", loss, epochs)
    calibrate_job(spark, logits, f"{out}/calibration")
    evaluate_job(spark, logits, f"{out}/calibration", f"{out}/evaluation")
    run = F.concat(F.lit("head_"), "backbone")
    settings = store.read_current(spark, f"{out}/calibration").select("run_name", "temperature", "t_high", "t_low")
    heads = store.read_current(spark, f"{out}/training/heads").withColumn("run_name", run).join(logits.select("run_name").distinct(), "run_name", "left_semi")
    store.commit(spark, f"{out}/released", {"data": heads.join(settings, "run_name").drop("run_name")})

    released = store.read_current(spark, f"{out}/released")
    settings = released.select("backbone", "temperature", "t_high", "t_low").distinct()
    label = F.when(F.col("label").between(0, 2), F.col("label")).cast("int")
    scored = (H.latest_extraction(features).withColumn("image_path", path).join(splits.select("image_path", "split"), "image_path", "left")
              .join(F.broadcast(H.pivot_heads(released).join(settings, "backbone")), "backbone")
              .select("image_id", "backbone", "split", label.alias("label"), H.pivoted_logits().alias("logits"), "temperature", "t_high", "t_low"))
    scored = scored.withColumn("p_urgent", softmax3(F.col("logits"), F.col("temperature"))[0])
    decision = decision_name(triage_decision(F.col("p_urgent"), F.col("t_high"), F.col("t_low")))
    store.commit(spark, f"{out}/scored", {"data": scored.withColumn("triage_decision", decision)})
    return store.read_current(spark, f"{out}/scored")


def external_validation_job(spark: SparkSession, rows: DataFrame, export: DataFrame, out: str) -> DataFrame:
    """Test heads at institutions they never saw; writes their logits to ``out`` in the layout of evaluation logits."""
    scored = cut_lineage(HO.external_logits(rows, export))
    store.commit(spark, out, {"data": scored.select(
        F.concat(F.lit("head_"), "head").alias("run_name"), F.lit("test").alias("eval_set"),
        F.concat("image_id", F.lit(".jpg")).alias("image_path"), "logits", F.col("label").cast("int").alias("label"),
        F.current_timestamp().alias("scored_at"))})
    return HO.external_validation(scored)


# ------------------------------------------------------------------ images and inference


def ingest_images_job(spark: SparkSession, files: DataFrame, table: str) -> DataFrame:
    """Decode files not ingested yet and add them to ``table``; returns its index of all files.

    Each run adds only the new files: their index, the decoded images with pixels and the quarantined
    files. A stopped run commits nothing, and the next one does its files again.
    """
    done = store.read_current(spark, table, "index")
    todo = files if done is None else files.join(done.select("path"), "path", "left_anti")
    images = decode_images(todo).persist()
    index = I.index_images(todo, images)
    store.append(spark, table, {
        "images": images,
        "quarantine": index.where(~F.col("is_image")).select("path", "name", "length", "error"),
        "index": index,
    })
    images.unpersist()
    return store.read_current(spark, table, "index")


def batch_inference_job(spark: SparkSession, features: DataFrame, head_weights: DataFrame, table: str) -> DataFrame:
    """Score the latest extraction per image and backbone; upsert predictions by (image_id, backbone)."""
    heads = H.stored_heads(head_weights)
    latest = H.latest_extraction(features, cols=("feature",))
    preds = H.score_features(latest, heads)
    store.upsert(spark, table, preds, ["image_id", "backbone"], partition_by=["backbone"])
    return store.read_current(spark, table)


def validate_image_set_job(spark: SparkSession, rows: DataFrame, files: DataFrame, out: str) -> DataFrame:
    """Write one findings row per flagged manifest row, with its reasons; return the summary."""
    audit = I.image_audit(rows, files)
    reasons = F.array_compact(F.array(
        F.when(F.col("missing_file"), F.lit("missing_file")),
        F.when(F.col("invalid_label"), F.lit("invalid_label")),
        F.when(F.col("repeated_path"), F.lit("repeated_path")),
    ))
    findings = audit.withColumn("reasons", reasons).filter(F.size("reasons") > 0).select(
        "image_id", "export_batch", "exported_at", "image_path", "label", "missing_file",
        "invalid_label", "repeated_path", "reasons",
    )
    findings.write.mode("overwrite").parquet(out)
    return I.validate_image_set(rows, files)


def train_run(spark: SparkSession, files: DataFrame, export: DataFrame, out: str, image_size: int = 224,
              copies: int = 1, seed: int = 42, backbone: str = I.POOLED, model_loader=None, epochs: int = 30) -> DataFrame:
    """Train an image classifier end to end; returns its leaderboard row.

    Images are decoded, augmented and embedded where they are read, so only feature vectors are
    joined to labels and patient-level splits. Training images count with ``copies`` augmented
    versions besides the original. See ``train_validated_heads`` for the tables written to ``out``.
    """
    labelled = MF.map_labels(MF.prepare_manifest(export))
    splits = SP.group_split(labelled, MF.majority_label(labelled), seed=seed)
    keyed = splits.select(I.resolve_path(F.col("image_path")).alias("path"), "image_path", "label", "split")
    I.embed_images(files, image_size, model_loader, copies, seed).write.mode("overwrite").parquet(f"{out}/features")
    rows = spark.read.parquet(f"{out}/features").join(keyed, "path").where(F.col("copy").isNull() | (F.col("split") == "train"))
    train_validated_heads(spark, rows.withColumn("backbone", F.lit(backbone)), out, epochs=epochs)
    return read_leaderboard(spark, f"{out}/leaderboard").where(F.col("run_name") == f"head_{backbone}")
