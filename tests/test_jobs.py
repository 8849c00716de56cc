"""Writing jobs: versions, upserts, reruns and guards."""

from __future__ import annotations

import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from triageflow.operators import manifest as MF
from triageflow.plans import jobs, store
from triageflow.plans import queries as Q
from triageflow.sources.tables import read_table


def test_prepare_manifest_job_writes_and_reports(spark, sf001):
    out = tempfile.mkdtemp(prefix="manifest-")
    export = read_table(spark, sf001, "lesion_export")
    report = jobs.prepare_manifest_job(spark, export, out)
    stored = store.read_current(spark, out)
    assert rows_of_spark(stored) == rows_of_spark(Q.prepare_manifest(spark, sf001))
    assert report["repeats_removed"] == report["rows_in"] - report["rows_out"] > 0
    assert store.read_current(spark, out, "diagnoses").agg(F.sum("count")).first()[0] == report["rows_out"]
    jobs.prepare_manifest_job(spark, export, out)
    assert store.current_version(spark, out) == 2
    with pytest.raises(ValueError, match="diagnosis"):
        jobs.prepare_manifest_job(spark, export.drop("diagnosis", "diagnosis_1"), out)


def test_merge_is_idempotent_and_order_free(spark, sf001):
    table = tempfile.mkdtemp(prefix="merge-")
    export = read_table(spark, sf001, "lesion_export")
    names = jobs.batch_names(export)
    for b in reversed(names):
        assert jobs.merge_batch(spark, export.filter(F.col("export_batch") == b), table, b)
    version = store.current_version(spark, table)
    assert not jobs.merge_batch(spark, export.filter(F.col("export_batch") == names[0]), table, names[0])
    assert store.current_version(spark, table) == version
    assert rows_of_spark(jobs.read_manifest_table(spark, table)) == rows_of_spark(Q.prepare_manifest(spark, sf001))


def test_split_job_writes_reloads_and_guards(spark, sf001):
    out = tempfile.mkdtemp(prefix="splits-") + "/splits"
    manifest = Q.prepare_manifest(spark, sf001)
    counts = jobs.split_dataset_job(spark, manifest, out)
    assert sum(counts.values()) == manifest.count()
    assert {s for s, _ in counts} == {"train", "val", "test"}
    partial = tempfile.mkdtemp(prefix="splits-") + "/partial"
    spark.read.parquet(out).filter("split <> 'test'").write.partitionBy("split").parquet(partial)
    with pytest.raises(FileNotFoundError, match="test"):
        jobs.load_splits(spark, partial)
    with pytest.raises(ValueError, match="image_path"):
        jobs.split_dataset_job(spark, manifest.withColumn("image_path", F.lit(None).cast("string")), out)
    with pytest.raises(ValueError, match="diagnosis"):
        jobs.split_dataset_job(spark, manifest.drop("diagnosis"), out)


def test_calibrate_and_evaluate_jobs(spark, sf001):
    work = tempfile.mkdtemp(prefix="calib-")
    logits = read_table(spark, sf001, "eval_logits")
    calib = jobs.calibrate_job(spark, logits, f"{work}/calibration")
    assert calib.filter(F.col("target_sensitivity") != 0.9).count() == 0
    again = jobs.calibrate_job(spark, logits, f"{work}/calibration")
    assert again.count() == calib.count() == calib.select("run_name").distinct().count()
    metrics = jobs.evaluate_job(spark, logits, f"{work}/calibration", f"{work}/eval", n_boot=50)
    expected = Q.evaluate_run(spark, sf001)
    assert rows_of_spark(metrics) == rows_of_spark(expected)
    boot = store.read_current(spark, f"{work}/eval/bootstrap")
    assert boot.count() == 3 * metrics.count()
    assert store.read_current(spark, f"{work}/eval/confusion").count() == 9 * metrics.count()


def test_batch_inference_rerun_replaces(spark, sf001):
    table = tempfile.mkdtemp(prefix="preds-")
    feats = read_table(spark, sf001, "image_features")
    heads = read_table(spark, sf001, "head_weights")
    first = jobs.batch_inference_job(spark, feats, heads, table).count()
    second = jobs.batch_inference_job(spark, feats, heads, table)
    assert second.count() == first == second.select("image_id", "backbone").distinct().count()
    assert rows_of_spark(second.select(*Q.batch_inference(spark, sf001).columns)) == rows_of_spark(
        Q.batch_inference(spark, sf001))


def test_image_ingest_only_new_paths(spark, sf001):
    table = tempfile.mkdtemp(prefix="images-")
    files = read_table(spark, sf001, "image_files")
    half = files.filter(F.col("path") < "file:/lake/lesions/lesion images/LSN_000002")
    jobs.ingest_images_job(spark, half, table)
    index = jobs.ingest_images_job(spark, files, table)
    assert rows_of_spark(index) == rows_of_spark(Q.ingest_image_files(spark, sf001))
    q, images = store.read_current(spark, table, "quarantine"), store.read_current(spark, table, "images")
    assert q.filter(F.col("error").isNull()).count() == 0
    assert q.count() + images.count() == files.count()
    assert images.filter(F.length("data") != F.col("height") * F.col("width") * F.col("n_channels")).count() == 0
    assert rows_of_spark(jobs.ingest_images_job(spark, files, table)) == rows_of_spark(index)


def test_image_ingest_after_a_stop_between_writing_and_committing(spark, sf001):
    table = tempfile.mkdtemp(prefix="images-")
    files = read_table(spark, sf001, "image_files").limit(20).persist()
    files.write.parquet(f"{table}/v=1/images")
    assert jobs.ingest_images_job(spark, files, table).count() == 20
    assert store.read_current(spark, table, "images").count() + store.read_current(spark, table, "quarantine").count() == 20


def test_evaluation_rerun_with_fewer_errors_leaves_none_behind(spark, sf001):
    work = tempfile.mkdtemp(prefix="errors-")
    logits = read_table(spark, sf001, "eval_logits").where("eval_set = 'test' and label is not null and size(logits) = 3")
    one = logits.where(F.col("run_name") == logits.agg(F.min("run_name")).first()[0])
    jobs.evaluate_job(spark, one, f"{work}/none", f"{work}/eval", n_boot=5)
    assert store.read_current(spark, f"{work}/eval/top_errors").count() > 0
    # Made-up logits that put every row in its own class.
    right = F.transform(F.sequence(F.lit(0), F.lit(2)), lambda c: F.when(c == F.col("label"), 9.0).otherwise(0.0))
    jobs.evaluate_job(spark, one.withColumn("logits", right), f"{work}/none", f"{work}/eval", n_boot=5)
    assert store.read_current(spark, f"{work}/eval/top_errors").count() == 0


def test_validation_findings(spark, sf001):
    out = tempfile.mkdtemp(prefix="findings-") + "/f"
    from triageflow.sources.export import normalize_export
    rows = normalize_export(read_table(spark, sf001, "lesion_export"))
    summary = jobs.validate_image_set_job(spark, rows, read_table(spark, sf001, "image_files"), out).first()
    findings = spark.read.parquet(out)
    assert findings.filter("missing_file").count() == summary.n_missing
    assert findings.filter("repeated_path").count() == summary.n_duplicate_paths
    assert findings.filter(F.size("reasons") == 0).count() == 0
    assert MF is not None


def test_an_upsert_writes_only_its_rows_and_groups_are_replaced_whole(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = lambda *r: spark.createDataFrame(r, "run string, k int, x double")
    stored = lambda: sorted(tuple(r) for r in store.read_current(spark, table).collect())
    store.upsert(spark, table, rows(("a", 1, 1.0), ("a", 2, 2.0), ("b", 1, 3.0), (None, 1, 0.5)), ["run"])
    v = store.upsert(spark, table, rows(("a", 3, 9.0)), ["run"])
    assert spark.read.parquet(f"{table}/v={v}/data").count() == 1
    store.upsert(spark, table, rows((None, 7, 7.0)), ["run"])
    assert sorted(map(str, store.read_current(spark, table).collect())) == sorted(map(str, rows(("a", 3, 9.0), ("b", 1, 3.0), (None, 7, 7.0)).collect()))
    store.upsert(spark, table, rows(("c", 1, 1.0)), ["run"], replaced=rows(("b", 0, 0.0), (None, 0, 0.0)))
    assert stored() == [("a", 3, 9.0), ("c", 1, 1.0)]
    store.compact(spark, table)
    store.upsert(spark, table, rows(("c", 2, 2.0)), ["run"])
    assert stored() == [("a", 3, 9.0), ("c", 2, 2.0)]


def test_writers_at_once_lose_nothing(spark, tmp_path):
    table, row = str(tmp_path / "t"), lambda i: spark.createDataFrame([(i % 30, i)], "k int, x int")
    with ThreadPoolExecutor(8) as pool:
        versions = list(pool.map(lambda i: store.upsert(spark, table, row(i), ["k"]), range(40)))
    assert len(set(versions)) == 40
    last = {}
    for i, v in enumerate(versions):
        last[i % 30] = max(last.get(i % 30, (0, 0)), (v, i))
    assert {r.k: r.x for r in store.read_current(spark, table).collect()} == {k: i for k, (_, i) in last.items()}
    assert store.read_current(spark, table).count() == 30


def test_a_late_commit_counts_after_its_neighbours_were_merged(spark, tmp_path, monkeypatch):
    table, row = str(tmp_path / "t"), lambda k, x: spark.createDataFrame([(k, x)], "k int, x int")
    store.upsert(spark, table, row(1, 1), ["k"])
    late = store._claim(spark, table)
    store.upsert(spark, table, row(2, 2), ["k"])
    store.compact(spark, table)
    monkeypatch.setattr(store, "_claim", lambda *_: late)
    store.upsert(spark, table, row(1, 5).union(row(2, 5)), ["k"])
    assert sorted(tuple(r) for r in store.read_current(spark, table).collect()) == [(1, 5), (2, 2)]
