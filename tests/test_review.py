"""Review lists against plain Python."""

from __future__ import annotations

from collections import defaultdict

from triageflow.operators import manifest as MF
from triageflow.plans import queries as Q
from triageflow.sources.export import normalize_export
from triageflow.sources.tables import read_table

TOKENS_SEEN = ("", "NA", "N/A", "nan", "NaN", "null", "None")


def test_label_conflicts(spark, odd):
    exports = MF.map_labels(normalize_export(read_table(spark, odd, "lesion_export"))).collect()
    votes = defaultdict(lambda: (set(), set(), set()))
    for r in exports:
        if r.diagnosis is not None and r.image_id is not None:
            votes[r.image_id][0].add(r.diagnosis)
            votes[r.image_id][1].add(r.label)
    for r in read_table(spark, odd, "image_features").collect():
        if r.label is not None and r.image_id is not None:
            votes[r.image_id][2].add(r.label)
    want = {k: tuple(sorted(x) for x in v) for k, v in votes.items() if len(v[1] | v[2]) > 1}
    got = Q.label_conflicts(spark, odd).collect()
    assert {r.image_id: (r.diagnoses, r.export_labels, r.feature_labels) for r in got} == want
    assert len(got) == len(want) > 0


def test_patient_worklist(spark, sf001):
    patient = {r.image_id: None if r.patient_id in TOKENS_SEEN else r.patient_id
               for r in Q.dedup_first(spark, sf001).collect()}
    groups = defaultdict(list)
    for r in Q.batch_inference(spark, sf001).collect():
        owner = patient.get(r.image_id)
        groups[("patient", owner) if owner else ("image", r.image_id)].append(r)
    rows = {}
    for (kind, key), items in groups.items():
        top = min(items, key=lambda r: (-r.p_urgent, r.image_id))
        urgent = {r.image_id for r in items if r.triage_decision == "urgent"}
        rows[top.image_id] = (key if kind == "patient" else None, top.p_urgent, len({r.image_id for r in items}), len(urgent))
    scores = [r[1] for r in rows.values()]
    got = Q.patient_worklist(spark, sf001).collect()
    assert {r.top_image_id: (r.patient_id, r.p_urgent, r.n_images, r.n_urgent) for r in got} == rows
    assert all(r["rank"] == 1 + sum(s > r.p_urgent for s in scores) for r in got)
