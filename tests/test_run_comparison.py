"""Comparisons of runs against plain Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from triageflow.operators import run_comparison as RC
from triageflow.plans import queries as Q
from triageflow.sources.tables import read_table


def p_value(k, m):
    return min(1.0, 2 * sum(math.comb(m, i) for i in range(k + 1)) / 2 ** m)


def test_sign_test(spark):
    cases = [(k, m) for m in (0, 1, 2, 7, 40, 3001) for k in {0, m // 3, m // 2}]
    df = spark.createDataFrame(cases, "k long, m long")
    for r in df.withColumn("p", RC.sign_test(F.col("k"), F.col("m"))).collect():
        assert r.p == pytest.approx(p_value(r.k, r.m), rel=1e-9)


def test_compare_runs(spark):
    # Made-up decisions; some images are scored again, and some labels differ between runs.
    rng, start = random.Random(4), datetime(2025, 1, 1)
    rows = [(run, f"{i}.jpg", rng.choice([0, 0, 1, 2]) if i % 9 == 0 else i % 3, [rng.random(), 0.0, 0.0], rng.randrange(3), start + timedelta(hours=rng.randrange(3)))
            for run in "abcdx" for i in range(60) for _ in range(1 + (i % 5 == 0)) if rng.random() < 0.8]
    scored = spark.createDataFrame(rows, "run_name string, image_path string, label int, logits array<double>, decision int, _scored_at timestamp")
    runs = spark.createDataFrame([("a", "s"), ("b", "s"), ("c", "s"), ("d", "t")], "run_name string, study string")
    last = {}
    for run, image, label, logits, decision, at in rows:
        key = (start - at, logits, label, decision)
        last[run, image] = min(last.get((run, image), key), key)
    want = {}
    for a, b in (("a", "b"), ("a", "c"), ("b", "c")):
        shared = [(last[a, i], last[b, i]) for r, i in last if r == a and (b, i) in last and last[a, i][2] == last[b, i][2]]
        right = [((x[3] == 0) == (x[2] == 0), (y[3] == 0) == (y[2] == 0), x[2] == 0) for x, y in shared]
        only_a, only_b = [u for x, y, u in right if x > y], [u for x, y, u in right if y > x]
        want[a, b] = (len(shared), len(only_a), len(only_b), sum(only_a), sum(only_b), pytest.approx(p_value(min(len(only_a), len(only_b)), len(only_a) + len(only_b))))
    got = RC.compare_runs(scored, runs).collect()
    assert {(r.run_a, r.run_b): (r.n, r.only_a_right, r.only_b_right, r.urgent_only_a, r.urgent_only_b, r.p_value) for r in got} == want
    assert {r.study for r in got} == {"s"}
    assert RC.compare_runs(scored.limit(0), runs).count() == 0


def lines_as_settings(text):
    """Dotted names by indentation, for texts of plain mappings and lists."""
    found, above = defaultdict(list), []
    for line in text.splitlines():
        depth, line = (len(line) - len(line.lstrip())) // 2, line.strip()
        if line.startswith("- "):
            found[".".join(above)].append(line[2:])
        elif line:
            key, _, value = line.partition(":")
            above = [*above[:depth], key]
            if value:
                found[".".join(above)].append(value.strip())
    return {k: ",".join(v) for k, v in found.items() if k != "run_name"}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_run_changes(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    settings = {r.run_name: lines_as_settings(r.config_yaml or "") for r in read_table(spark, tables, "train_runs").collect()}
    runs = {(r.study, r.seq): r for r in Q.study_progress(spark, tables).collect()}
    want = {}
    for (study, seq), run in runs.items():
        if before := runs.get((study, seq - 1)):
            new, old = settings[run.run_name], settings[before.run_name]
            changes = [None if {-1.0} & {x, y} or x != x or y != y else pytest.approx(x - y, abs=1e-9)
                       for x, y in ((run.macro_f1, before.macro_f1), (run.sensitivity, before.sensitivity))]
            want |= {(run.run_name, k): (study, seq, old.get(k), new.get(k), *changes, run.improved)
                     for k in new.keys() | old.keys() if new.get(k) != old.get(k)}
    got = {(r.run_name, r.setting): (r.study, r.seq, r.old_value, r.new_value, r.f1_change, r.sensitivity_change, r.improved)
           for r in Q.run_changes(spark, tables).collect()}
    assert got == want


def test_settings_of_odd_texts():
    import pandas as pd

    # Made-up configurations.
    texts = pd.Series([None, "", "plain", "a: {b: '1', c: [x, 2.0]}\nrun_name: r\nd:\n", "- 1\n- 2"])
    assert RC.config_settings(texts).tolist() == [{}, {}, {}, {"a.b": "1", "a.c": "x,2.0", "d": ""}, {}]
