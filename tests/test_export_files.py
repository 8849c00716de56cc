"""Whole CSV exports against Python's own reader; the odd files are made up for the test."""

from __future__ import annotations

import csv
import io

import pytest

from triageflow.functions.text import MISSING_TOKENS
from triageflow.plans import jobs, queries as Q, store
from triageflow.sources import csv_files as C

MADE_UP = {
    "good": b'\xef\xbb\xbfimage_id,extra,diagnosis\r\n a ,"x,\r\n""y""",nevus\r\n\r\nb,NA,"NA"\r\nc\r\n"",,"q""q"\r\nd,1,2,3\r\ne,,melanoma',
    "latin": "image_id,diagnosis\na,n\xe9vus\n".encode("latin-1"),
    "open": b'image_id,diagnosis\na,"nevus\n',
    "no_diagnosis": b"image_id,sex\na,male\n",
    "no_image": b"diagnosis,sex\nnevus,male\n",
    "header": b"diagnosis_1,image_path",
    "empty": b"",
    "null": None,
}


def test_made_up_files(spark, tmp_path):
    files = spark.createDataFrame([(k, None if v is None else bytearray(v)) for k, v in MADE_UP.items()], "path string, content binary")
    out = str(tmp_path / "exports")
    rows = jobs.ingest_export_files_job(spark, files, out).orderBy("record_no").collect()
    assert [(r.path, r.record_no, r.image_id, r.diagnosis) for r in rows] == [
        ("good", 1, " a ", "nevus"), ("good", 2, "b", None), ("good", 3, "c", None), ("good", 4, None, 'q"q'), ("good", 6, "e", "melanoma")]
    assert rows[0].diagnosis_1 is None and "extra" not in rows[0]
    bad = {r.path: r.reason for r in store.read_current(spark, out, "bad_files").collect()}
    assert set(bad) == {"latin", "open", "no_diagnosis", "no_image", "empty", "null"}
    assert bad["latin"] == "not UTF-8" and bad["open"] == "ends inside quotes"
    assert [tuple(r) for r in store.read_current(spark, out, "bad_records").collect()] == [("good", 5, 4)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_files(spark, data_root, folder):
    want = set()
    for f in spark.read.parquet(f"{data_root}/{folder}/export_files.parquet").select("path", "content").collect():
        try:
            text = bytes(f.content or b"").decode("utf-8-sig")
            names, *lines = [r for r in csv.reader(io.StringIO(text, newline=""), strict=True) if r]
        except (ValueError, csv.Error):
            continue
        if not {"diagnosis_1", "diagnosis"} & set(names) or not {"image_id", "image_path"} & set(names):
            continue
        for number, values in enumerate(lines, 1):
            if len(values) <= len(names):
                row = dict(zip(names, values))
                cells = [row.get(c) for c in C.EXPORT_COLUMNS]
                want.add((f.path, number, *[None if v in MISSING_TOKENS else v for v in cells]))
    got = [tuple(r) for r in Q.ingest_export_files(spark, f"{data_root}/{folder}").collect()]
    assert len(got) >= len(want) > 0 and set(got) == want


def test_a_folder_gives_the_same_rows_and_large_files_are_split(spark, sf001, tmp_path, monkeypatch):
    folder = tmp_path / "some exports"
    (folder / "more").mkdir(parents=True)
    given = spark.read.parquet(f"{sf001}/export_files.parquet").select("path", "content").collect()
    contents = {f"a+b%20 {i}.csv": bytes(r.content) for i, r in enumerate(given)} | {f"more/{k}.csv": v for k, v in MADE_UP.items()}
    lines = "".join(f'\n{" " if i % 50 else ""}\nL{i},"a, ""{i}""",nevus{",x" * (i % 97 == 0)}' for i in range(20_000))
    contents["large.csv"] = ("\ufeffimage_id,attribution,diagnosis" + lines).encode()
    contents = {k: v for k, v in contents.items() if v}
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    monkeypatch.setattr(C, "use_all_cores", lambda df: df)
    files = spark.createDataFrame([(f"file:{folder}/{k}", bytearray(v)) for k, v in contents.items()], "path string, content binary")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        assert spark.read.text(f"{folder}/large.csv").rdd.getNumPartitions() > 3
        got = [tuple(r) for r in C.read_export_folder(spark, str(folder)).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [tuple(r) for r in C.read_export_files(files).collect()]
    assert len(want) > 20_000 and sorted(got, key=str) == sorted(want, key=str)
