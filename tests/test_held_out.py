"""Heads judged by unseen images: who trains and who tests, against plain Python."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from triageflow.functions.text import MISSING_TOKENS
from triageflow.operators import heads as H
from triageflow.operators import held_out as HO
from triageflow.plans import queries as Q
from triageflow.sources.tables import LESION_EXPORT, read_table


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return H.training_rows(read_table(spark, sf001, "image_features")).collect()


@pytest.fixture(scope="module")
def exports(spark, sf001):
    known = lambda text: None if text in MISSING_TOKENS else text
    return {r.image_id: (known(r.patient_id), known(r.attribution)) for r in Q.dedup_first(spark, sf001).collect()}


def number(exports, image):
    owner = exports.get(image, (None, None))[0] or image
    return int(hashlib.md5(owner.encode()).hexdigest()[:8], 16)


def probabilities(spark, train, test):
    """Class probabilities of ``test`` by a head trained on ``train`` alone."""
    df = spark.createDataFrame([(r.backbone, r.label, r.feature) for r in train], "backbone string, label int, feature array<float>")
    head = sorted(H.train_head(df, H.class_weights(df)).collect(), key=lambda r: r.class_index)
    z = np.array([r.feature for r in test]) @ np.array([r.weight for r in head]).T + [r.bias for r in head]
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def test_suspect_labels(spark, sf001, rows, exports):
    got = Q.suspect_labels(spark, sf001).collect()
    assert len(got) == len({(r.image_id, r.backbone) for r in got}) == len(rows)
    for r in got:
        assert r["rank"] == 1 + sum(o.p_label < r.p_label for o in got if o.backbone == r.backbone)
    mine = [r for r in rows if r.backbone == "efficientnet_b3"]
    test = [r for r in mine if number(exports, r.image_id) % 5 == 2]
    p = probabilities(spark, [r for r in mine if number(exports, r.image_id) % 5 != 2], test)
    found = {(r.image_id, r.backbone): r for r in got}
    for r, own in zip(test, p, strict=True):
        assert found[r.image_id, r.backbone].p_label == pytest.approx(own[r.label], abs=0.01)
        assert own.max() - own[found[r.image_id, r.backbone].predicted] < 0.02


def test_learning_curve(spark, sf001, rows, exports):
    got = {(r.backbone, r.share): r for r in Q.learning_curve(spark, sf001).collect()}
    want, h = {}, {r.image_id: number(exports, r.image_id) for r in rows}
    for backbone in {r.backbone for r in rows}:
        test = [r for r in rows if r.backbone == backbone and h[r.image_id] % 5 == 0]
        for share in (0.0625, 0.125, 0.25, 0.5, 1.0):
            train = [r for r in rows if r.backbone == backbone and h[r.image_id] % 5 and h[r.image_id] // 5 % 16 < 16 * share]
            if train and test:
                want[backbone, share] = (len(train), sum(r.label == 0 for r in train), len(test))
            if backbone == "efficientnet_b3" and share == 1:
                p = probabilities(spark, train, test)
                assert got[backbone, share].log_loss == pytest.approx(np.mean([-np.log(x[r.label]) for x, r in zip(p, test, strict=True)]), abs=0.01)
    assert {k: (r.n_train, r.n_urgent, r.n_test) for k, r in got.items()} == want


def test_external_validation(spark, sf001, rows, exports):
    place = {i: (a or "").split(":")[0].strip() for i, (_, a) in exports.items()}
    seen = defaultdict(Counter)
    for image, (patient, _) in exports.items():
        if patient and place[image]:
            seen[patient][place[image]] += 1
    home = {p: min(c, key=lambda name: (-c[name], name)) for p, c in seen.items()}
    own = {i: (place[i], home.get(exports[i][0], place[i])) for i in exports if place[i]}
    want = {}
    for backbone in {r.backbone for r in rows}:
        mine = [(r.label, own[r.image_id]) for r in rows if r.backbone == backbone and r.image_id in own]
        for name in {p for _, pair in mine for p in pair}:
            train, test = [y for y, pair in mine if name not in pair], [y for y, pair in mine if pair == (name, name)]
            if train and test:
                want[backbone, name] = (len(train), len(test), test.count(0))
    got = Q.external_validation(spark, sf001).collect()
    assert {(r.backbone, r.institution): (r.n_train, r.n_test, r.n_urgent) for r in got} == want


def test_release_heads(spark, sf001):
    got = Q.release_heads(spark, sf001).collect()
    features = H.latest_extraction(read_table(spark, sf001, "image_features")).collect()
    released = {r.backbone for r in got}
    assert released and {(r.image_id, r.backbone) for r in got} == {(r.image_id, r.backbone) for r in features if r.backbone in released}
    feature = {(r.image_id, r.backbone): [1.0, *r.feature] for r in features}
    for backbone in released:
        mine = [r for r in got if r.backbone == backbone]
        x, z = np.array([feature[r.image_id, backbone] for r in mine]), np.array([r.logits for r in mine])
        assert abs(x @ np.linalg.lstsq(x, z, rcond=None)[0] - z).max() < 1e-6
        assert len({(r.temperature, r.t_high, r.t_low) for r in mine}) == 1
    for r in got:
        e = np.exp((np.array(r.logits) - max(r.logits)) / r.temperature)
        p = e[0] / e.sum()
        assert r.p_urgent == pytest.approx(p)
        assert r.triage_decision == ("monitor" if r.p_urgent <= r.t_low else "urgent" if r.p_urgent >= r.t_high else "uncertain")


def test_rows_are_joined_to_their_patients_and_institutions_once(spark):
    rows = spark.createDataFrame([("a", "b", 0, [1.0]), ("c", "b", 1, [2.0])], "image_id string, backbone string, label int, feature array<float>")
    day = datetime(2025, 1, 1)
    export = spark.createDataFrame(
        [{"image_id": "a", "export_batch": "1", "exported_at": day, "patient_id": "P1", "attribution": "Clinic: ward"},
         {"image_id": "c", "export_batch": "1", "exported_at": day}], LESION_EXPORT)
    for found, ids in ((HO.with_patients(rows, export), ["a", "c"]), (HO.with_institutions(rows, export), ["a"])):
        assert sorted(r.image_id for r in found.collect()) == ids
        assert found.inputFiles() and "Join" not in found._jdf.queryExecution().toString()
