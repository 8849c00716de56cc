"""Ensembles of backbones against NumPy."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from triageflow.operators import heads as H
from triageflow.plans import queries as Q
from triageflow.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ensemble_gain(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    heads = defaultdict(dict)
    for r in H.stored_heads(read_table(spark, tables, "head_weights")).collect():
        heads[r.backbone][r.class_index] = (r.bias, np.array(r.weight))
    latest = {}
    for r in read_table(spark, tables, "image_features").collect():
        if r.backbone in heads:
            key = (-r.extracted_at.timestamp(), r.feature, -1 if r.label is None else r.label)
            latest[r.image_id, r.backbone] = min(latest.get((r.image_id, r.backbone), key), key)
    images = defaultdict(dict)
    for (image, backbone), (_, feature, label) in latest.items():
        z = np.array([heads[backbone][c][0] + np.dot(feature, heads[backbone][c][1]) for c in range(3)])
        e = np.exp(z - z.max())
        images[image][backbone] = (e / e.sum(), label)
    rows = defaultdict(list)
    for each in images.values():
        labels = {label for _, label in each.values() if label != -1}
        if len(each) > 1 and len(labels) == 1 and (label := labels.pop()) in (0, 1, 2):
            members = "+".join(sorted(each))
            for name, (p, _) in each.items():
                rows[members, name].append((p, label))
            rows[members, "ensemble"].append((np.mean([p for p, _ in each.values()], axis=0), label))
    got = {(r.members, r.model): r for r in Q.ensemble_gain(spark, tables).collect()}
    assert set(got) == set(rows) and rows
    for key, group in rows.items():
        p, y = np.array([g[0] for g in group]), np.array([g[1] for g in group])
        pos, neg = p[y == 0, 0], p[y != 0, 0]
        auc = ((pos[:, None] > neg).mean() + (pos[:, None] == neg).mean() / 2) if len(pos) and len(neg) else None
        assert got[key].n == len(y)
        assert got[key].accuracy == pytest.approx((p.argmax(1) == y).mean())
        assert got[key].log_loss == pytest.approx(-np.log(p[np.arange(len(y)), y]).mean())
        assert got[key].roc_auc == (None if auc is None else pytest.approx(auc))
        bins = np.floor(p[:, 0] * 15).astype(int)
        want = sum(abs(p[bins == b, 0].sum() - (y[bins == b] == 0).sum()) for b in range(15)) / len(y)
        assert got[key].ece == pytest.approx(want, abs=1e-9)
