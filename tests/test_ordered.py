"""Ordered numbering over range slices, against plain Python on small tables with a hot key."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from triageflow.operators.ordered import number_in_order


def _rows():
    # One key holds most rows (with ties and null order values), a null key, and single rows.
    rows = []
    for i in range(600):
        rows.append(("hot", (i * 7919) % 211 if i % 13 else None, f"r{i:04d}"))
    for i in range(5):
        rows.append((None, i % 2, f"n{i}"))
    for i in range(40):
        rows.append((f"k{i:02d}", i, f"s{i}"))
    return rows


def _expected(rows):
    out = {}
    groups: dict = {}
    for k, v, rid in rows:
        groups.setdefault(k, []).append((v, rid))
    for k, items in groups.items():
        # Nulls first, then by value; the row id breaks ties so the test order is fixed.
        items.sort(key=lambda t: (t[0] is not None, t[0] if t[0] is not None else 0, t[1]))
        prev = None
        for n, (v, rid) in enumerate(items, start=1):
            out[rid] = (n, prev)
            prev = rid
    return out


def test_number_in_order_matches_python_across_slices(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, v int, rid string")
    order = [F.col("v").asc_nulls_first(), F.col("rid").asc()]
    for slices in (1, 7, 32):
        got = number_in_order(df, ["k"], order, out="occ", previous=["rid"], slices=slices).collect()
        assert len(got) == len(rows)
        assert {r.rid: (r.occ, r.previous_rid) for r in got} == _expected(rows)


def test_number_in_order_spreads_a_hot_key(spark):
    df = spark.createDataFrame(_rows(), "k string, v int, rid string")
    from triageflow.operators.ordered import slice_by_order

    sliced = slice_by_order(df, ["k"], [F.col("v").asc_nulls_first(), F.col("rid").asc()], slices=8)
    hot_slices = sliced.filter(F.col("k") == "hot").select("_slice").distinct().count()
    assert hot_slices >= 4


def _python_fold(seq, df, ds):
    bf, bs, k, out = -1.0, -1.0, 0, []
    for f, s in seq:
        imp = (f - bf) >= df or (s - bs) >= ds
        if imp:
            bf = max(bf, f) if not math.isnan(f) else bf
            bs = max(bs, s) if not math.isnan(s) else bs
            k = 0
        else:
            k += 1
        out.append((imp, k, bf, bs))
    return out


@pytest.mark.parametrize("df,ds", [(0.005, 0.01), (0.0, 0.01), (0.05, 0.0)])
def test_study_trace_matches_a_python_fold(spark, df, ds):
    from triageflow.operators.history import plateau_stop, study_progress

    rng = np.random.default_rng(7)
    rows = []
    # One large study of slowly drifting, rounded metrics with NaN, -1 and repeats; small studies.
    for i in range(700):
        f = round(float(min(1.0, 0.3 + i / 1400 + rng.normal(0, 0.02))), 4)
        s = round(float(rng.choice([0.5, 0.6, 0.7, 0.8, 0.9, 1.0])), 4)
        if i % 37 == 0:
            f = float("nan")
        if i % 53 == 0:
            s = -1.0
        rows.append(("big", f"run{i:04d}", f, s, i // 2))
    for j in range(30):
        rows.append((f"small{j % 6}", f"x{j:02d}", round(float(rng.random()), 4), round(float(rng.random()), 4), j))
    board = spark.createDataFrame(rows, "study string, run_name string, macro_f1 double, sensitivity double, t int")
    board = board.withColumn("finished_at", F.timestamp_seconds("t")).drop("t")
    got = {(r.study, r.seq): r for r in study_progress(board, min_f1_delta=df, min_sens_delta=ds).collect()}
    stops = {r.study: r for r in plateau_stop(board.select("study"), board, min_f1_delta=df, min_sens_delta=ds).collect()}
    studies: dict = {}
    for st, name, f, s, t in rows:
        studies.setdefault(st, []).append((t, name, f, s))
    assert len(got) == len(rows)
    for st, items in studies.items():
        items.sort(key=lambda r: (r[0], r[1]))
        want = _python_fold([(f, s) for _, _, f, s in items], df, ds)
        for i, ((_, name, _, _), (imp, k, bf, bs)) in enumerate(zip(items, want), start=1):
            g = got[(st, i)]
            assert (g.run_name, g.improved, g.streak, g.best_f1, g.best_sensitivity) == (name, imp, k, bf, bs)
        last = want[-1]
        assert (stops[st].n_runs, stops[st].streak, stops[st].best_f1) == (len(items), last[1], last[2])
