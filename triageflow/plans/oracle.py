"""DuckDB statements of what queries return, over views named after the tables.

They restate each query's definition independently of the Spark plans (plain window functions
and scans over the whole table), and the tests compare the two engines on the same tables.
"""

from __future__ import annotations

# Scored evaluation rows: distinct rows with a label, softmax at T = 1, arg-max, decision 0.6 / 0.3.
_SCORED = """
base AS (
  SELECT DISTINCT run_name, eval_set, image_path, logits, label, scored_at
  FROM eval_logits WHERE label IS NOT NULL
), z AS (
  SELECT *, logits[1] AS z0, logits[2] AS z1, CASE WHEN len(logits) >= 3 THEN logits[3] END AS z2 FROM base
), e AS (
  SELECT *, exp(z0 - greatest(z0, z1, coalesce(z2, z0))) AS e0,
            exp(z1 - greatest(z0, z1, coalesce(z2, z0))) AS e1,
            CASE WHEN z2 IS NULL THEN 0.0 * exp(z0 - greatest(z0, z1, z0))
                 ELSE exp(z2 - greatest(z0, z1, z2)) END AS e2
  FROM z
), p AS (
  SELECT run_name, eval_set, image_path, label, logits,
         e0 / (e0 + e1 + e2) AS p_urgent, e1 / (e0 + e1 + e2) AS p_monitor, e2 / (e0 + e1 + e2) AS p_uncertain
  FROM e
), scored AS (
  SELECT *,
    CASE WHEN isnan(p_urgent) OR isnan(p_monitor) OR isnan(p_uncertain) THEN NULL
         WHEN p_urgent >= p_monitor AND p_urgent >= p_uncertain THEN 0
         WHEN p_monitor >= p_uncertain THEN 1 ELSE 2 END AS y_pred,
    CASE WHEN isnan(p_urgent) THEN 2 WHEN p_urgent <= 0.3 THEN 1 WHEN p_urgent >= 0.6 THEN 0 ELSE 2 END AS decision
  FROM p
)
"""

TRIAGE_METRICS_SQL = "WITH " + _SCORED + """
SELECT run_name, eval_set, count(*)::BIGINT AS n,
  coalesce(sum(CASE WHEN label = 0 AND decision = 0 THEN 1 ELSE 0 END)
    / nullif(sum(CASE WHEN label = 0 THEN 1 ELSE 0 END), 0), 0.0) AS sensitivity,
  coalesce(sum(CASE WHEN label <> 0 AND decision <> 0 THEN 1 ELSE 0 END)
    / nullif(sum(CASE WHEN label <> 0 THEN 1 ELSE 0 END), 0), 0.0) AS specificity,
  sum(CASE WHEN decision = 2 THEN 1 ELSE 0 END) / count(*) AS abstain_rate,
  sum(CASE WHEN label = 0 AND decision <> 0 THEN 1 ELSE 0 END)::BIGINT AS n_false_negative,
  sum(CASE WHEN label <> 0 AND decision = 0 THEN 1 ELSE 0 END)::BIGINT AS n_false_positive
FROM scored GROUP BY run_name, eval_set
"""

CONFUSION_MATRIX_SQL = "WITH " + _SCORED + """,
groups AS (SELECT DISTINCT run_name, eval_set FROM scored),
grid AS (SELECT run_name, eval_set, t.y AS y_true, d.d AS decision
         FROM groups, range(3) t(y), range(3) d(d)),
cnt AS (SELECT run_name, eval_set, label AS y_true, decision, count(*) AS n FROM scored
        WHERE label BETWEEN 0 AND 2 GROUP BY ALL)
SELECT g.run_name, g.eval_set, g.y_true::INT AS y_true, g.decision::INT AS decision,
  coalesce(c.n, 0)::BIGINT AS n,
  coalesce(coalesce(c.n, 0) / nullif(sum(coalesce(c.n, 0)) OVER (PARTITION BY g.run_name, g.eval_set, g.y_true), 0), 0.0)
    AS row_fraction
FROM grid g LEFT JOIN cnt c USING (run_name, eval_set, y_true, decision)
"""

CLASSIFICATION_METRICS_SQL = "WITH " + _SCORED + """,
classes AS (SELECT run_name, eval_set, label AS c FROM scored
            UNION SELECT run_name, eval_set, y_pred FROM scored WHERE y_pred IS NOT NULL),
f1 AS (
  SELECT k.run_name, k.eval_set, k.c,
    coalesce(2.0 * sum(CASE WHEN s.label = k.c AND s.y_pred = k.c THEN 1 ELSE 0 END)
      / nullif(sum(CASE WHEN s.label = k.c THEN 1 ELSE 0 END) + sum(CASE WHEN s.y_pred = k.c THEN 1 ELSE 0 END), 0), 0.0) AS f
  FROM classes k JOIN scored s USING (run_name, eval_set) GROUP BY ALL
)
SELECT s.run_name, s.eval_set, count(*)::BIGINT AS n,
  sum(CASE WHEN s.y_pred = s.label THEN 1 ELSE 0 END) / count(*) AS accuracy,
  (SELECT avg(f) FROM f1 WHERE f1.run_name = s.run_name AND f1.eval_set = s.eval_set) AS macro_f1
FROM scored s GROUP BY s.run_name, s.eval_set
"""

ECE_SQL = "WITH " + _SCORED + """,
b AS (
  SELECT run_name, eval_set, p_urgent AS p, CASE WHEN label = 0 THEN 1 ELSE 0 END AS pos,
    CASE WHEN isnan(p_urgent) THEN NULL ELSE
      (SELECT max(i) FROM range(16) r(i) WHERE i / 15.0 <= p_urgent) END AS bin
  FROM scored
), per AS (SELECT run_name, eval_set, bin, count(*) AS nb, sum(p) AS sp, sum(pos) AS spos FROM b GROUP BY ALL)
SELECT run_name, eval_set, sum(nb)::BIGINT AS n,
  sum(CASE WHEN bin BETWEEN 0 AND 14 THEN abs(sp - spos) ELSE 0 END) / sum(nb) AS ece
FROM per GROUP BY run_name, eval_set
"""

RELIABILITY_CURVE_SQL = "WITH " + _SCORED + """,
b AS (
  SELECT run_name, eval_set, p_urgent AS p, label,
    greatest(coalesce((SELECT min(i) FROM range(15) r(i) WHERE (i + 1) / 15.0 >= p_urgent), 14), 0) AS bin
  FROM scored WHERE NOT isnan(p_urgent)
)
SELECT run_name, eval_set, bin::INT AS bin, avg(p) AS mean_score,
  avg(CASE WHEN label = 0 THEN 1.0 ELSE 0.0 END) AS positive_rate, count(*)::BIGINT AS n
FROM b GROUP BY ALL
"""

_RANK_COUNTS = """,
cnt AS (
  SELECT run_name, eval_set, p_urgent AS s, sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN label <> 0 THEN 1 ELSE 0 END) AS neg
  FROM scored WHERE NOT isnan(p_urgent) GROUP BY ALL
), cum AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY run_name, eval_set) AS P, sum(neg) OVER (PARTITION BY run_name, eval_set) AS N
  FROM cnt WINDOW w AS (PARTITION BY run_name, eval_set ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), nan AS (
  SELECT run_name, eval_set, sum(CASE WHEN isnan(p_urgent) THEN 1 ELSE 0 END) AS n_nan,
         sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS all_pos, count(*) AS all_n
  FROM scored GROUP BY ALL
)
"""

ROC_AUC_SQL = "WITH " + _SCORED + _RANK_COUNTS + """,
auc AS (
  SELECT run_name, eval_set, max(P) AS P, max(N) AS N,
         sum(pos * (N - fp + neg / 2.0)) / nullif(max(P) * max(N), 0) AS a
  FROM cum GROUP BY ALL
)
SELECT n.run_name, n.eval_set,
  (CASE WHEN n.n_nan > 0 THEN n.all_pos ELSE coalesce(a.P, 0) END)::BIGINT AS n_positive,
  (CASE WHEN n.n_nan > 0 THEN n.all_n - n.all_pos ELSE coalesce(a.N, 0) END)::BIGINT AS n_negative,
  CASE WHEN n.n_nan > 0 OR a.P = 0 OR a.N = 0 THEN NULL ELSE a.a END AS roc_auc
FROM nan n LEFT JOIN auc a USING (run_name, eval_set)
"""

AVERAGE_PRECISION_SQL = "WITH " + _SCORED + _RANK_COUNTS + """,
ap AS (SELECT run_name, eval_set, max(P) AS P, sum(pos * tp / (tp + fp)) / nullif(max(P), 0) AS a FROM cum GROUP BY ALL)
SELECT n.run_name, n.eval_set, CASE WHEN n.n_nan > 0 OR a.P = 0 THEN NULL ELSE a.a END AS average_precision
FROM nan n LEFT JOIN ap a USING (run_name, eval_set)
"""

_LOSS_ROWS = """
base AS (
  SELECT DISTINCT run_name, eval_set, image_path, logits, label, scored_at FROM eval_logits
  WHERE label BETWEEN 0 AND 2 AND len(logits) = 3
    AND NOT isnan(logits[1]) AND NOT isnan(logits[2]) AND NOT isnan(logits[3])
), lp AS (
  SELECT run_name, eval_set, label AS y, logits[1] AS z0, logits[2] AS z1, logits[3] AS z2,
         greatest(logits[1], logits[2], logits[3]) AS m FROM base
), l AS (
  SELECT *, ln(exp(z0 - m) + exp(z1 - m) + exp(z2 - m)) AS lse FROM lp
), loss AS (
  SELECT run_name, eval_set,
    -((CASE WHEN y = 0 THEN 0.9 ELSE 0.0 END + 0.1 / 3) * (z0 - m - lse)
      + (CASE WHEN y = 1 THEN 0.9 ELSE 0.0 END + 0.1 / 3) * (z1 - m - lse)
      + (CASE WHEN y = 2 THEN 0.9 ELSE 0.0 END + 0.1 / 3) * (z2 - m - lse)) AS l,
    exp(CASE y WHEN 0 THEN z0 WHEN 1 THEN z1 ELSE z2 END - m - lse) AS py
  FROM l
)
"""

CROSS_ENTROPY_SQL = "WITH " + _LOSS_ROWS + """
SELECT run_name, eval_set, count(*)::BIGINT AS n, sum(l) / count(*) AS loss FROM loss GROUP BY ALL
"""

FOCAL_LOSS_SQL = "WITH " + _LOSS_ROWS + """
SELECT run_name, eval_set, count(*)::BIGINT AS n, avg(pow(1 - py, 2) * l) AS loss FROM loss GROUP BY ALL
"""

OPERATING_POINTS_SQL = "WITH " + _SCORED + """,
grid AS (SELECT i, CASE WHEN i = 49 THEN 0.99 ELSE 0.01 + i * (0.98 / 49) END AS g FROM range(50) r(i)),
groups AS (SELECT run_name, eval_set, sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS P,
                  sum(CASE WHEN label <> 0 THEN 1 ELSE 0 END) AS N FROM scored GROUP BY ALL)
SELECT s.run_name, s.eval_set, grid.i::INT AS grid_index, grid.g AS threshold,
  count(*) FILTER (WHERE s.p_urgent >= grid.g AND NOT isnan(s.p_urgent))::BIGINT AS n_at_or_above,
  coalesce(count(*) FILTER (WHERE s.label = 0 AND s.p_urgent >= grid.g AND NOT isnan(s.p_urgent)) / nullif(max(g2.P), 0), 0.0) AS sensitivity,
  coalesce(count(*) FILTER (WHERE s.label <> 0 AND NOT (s.p_urgent >= grid.g AND NOT isnan(s.p_urgent))) / nullif(max(g2.N), 0), 0.0) AS specificity
FROM scored s JOIN groups g2 USING (run_name, eval_set), grid GROUP BY s.run_name, s.eval_set, grid.i, grid.g
"""

TOP_ERRORS_SQL = "WITH " + _SCORED + """,
err AS (
  SELECT *, CASE WHEN label = 0 THEN 'false_negative' ELSE 'false_positive' END AS kind FROM scored
  WHERE (label = 0 AND decision <> 0) OR (label <> 0 AND decision = 0)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_name, eval_set, kind ORDER BY
      CASE WHEN kind = 'false_negative' THEN (CASE WHEN isnan(p_urgent) THEN -1e308 ELSE p_urgent END) ELSE -p_urgent END,
      image_path, label) AS rank,
    count(*) OVER (PARTITION BY run_name, eval_set, kind) AS n_total
  FROM err
)
SELECT run_name, eval_set, kind, rank::INT AS rank, image_path, label, decision::INT AS decision, p_urgent,
  n_total::BIGINT AS n_total FROM ranked WHERE rank <= 20
"""

CALIBRATED_PROBS_SQL = "WITH z AS (SELECT *, logits[1] AS z0, logits[2] AS z1, " \
    "CASE WHEN len(logits) >= 3 THEN logits[3] END AS z2 FROM eval_logits), " + """
e AS (
  SELECT *, exp(z0 - greatest(z0, z1, coalesce(z2, z0))) AS e0, exp(z1 - greatest(z0, z1, coalesce(z2, z0))) AS e1,
    CASE WHEN z2 IS NULL THEN 0.0 * exp(z0 - greatest(z0, z1, z0)) ELSE exp(z2 - greatest(z0, z1, z2)) END AS e2
  FROM z
), p AS (
  SELECT run_name, eval_set, image_path, label, e0 / (e0 + e1 + e2) AS p_urgent, e1 / (e0 + e1 + e2) AS p_monitor,
    e2 / (e0 + e1 + e2) AS p_uncertain FROM e
)
SELECT *, CASE WHEN isnan(p_urgent) OR isnan(p_monitor) OR isnan(p_uncertain) THEN NULL
         WHEN p_urgent >= p_monitor AND p_urgent >= p_uncertain THEN 0
         WHEN p_monitor >= p_uncertain THEN 1 ELSE 2 END::INT AS y_pred,
  greatest(p_urgent, p_monitor, p_uncertain) AS confidence FROM p
"""

# Missing-value tokens and Unicode white space, as in the Spark helpers.
_TOKENS = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
           "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _nt(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _num(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({_nt(c)}, '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?\\s*') "
            f"THEN CAST(trim({_nt(c)}) AS DOUBLE) END")


READ_MANIFEST_SQL = f"""
SELECT {_nt('image_id')} AS image_id, {_nt('export_batch')} AS export_batch, exported_at,
  {_nt('image_path')} AS image_path, {_nt('diagnosis_1')} AS diagnosis_1, {_nt('diagnosis')} AS diagnosis,
  {_nt('patient_id')} AS patient_id, {_num('age_approx')} AS age_approx, {_nt('sex')} AS sex,
  {_nt('anatom_site_general')} AS anatom_site_general, {_nt('attribution')} AS attribution,
  {_nt('copyright_license')} AS copyright_license
FROM lesion_export
"""

_NORMALIZED = f"""
norm AS (
  SELECT {_nt('image_id')} AS image_id, exported_at, {_nt('export_batch')} AS export_batch,
    coalesce({_nt('image_path')}, {_nt('image_id')} || '.jpg') AS image_path,
    lower(regexp_replace(coalesce({_nt('diagnosis_1')}, {_nt('diagnosis')}), '^{_WS}+|{_WS}+$', '', 'g')) AS diagnosis,
    {_nt('patient_id')} AS patient_id, {_num('age_approx')} AS age, {_nt('sex')} AS sex,
    {_nt('anatom_site_general')} AS anatom_site, {_nt('age_approx')} AS age_approx
  FROM lesion_export
)
"""

NORMALIZE_EXPORT_SQL = "WITH " + _NORMALIZED + """
SELECT image_id, exported_at, image_path, diagnosis, patient_id, age, sex, anatom_site FROM norm
"""

_MANIFEST = "WITH " + _NORMALIZED + """,
manifest AS (
  SELECT image_path, diagnosis, patient_id, age, sex, anatom_site FROM (
    SELECT *, row_number() OVER (PARTITION BY image_path ORDER BY exported_at NULLS FIRST, export_batch NULLS FIRST,
      image_id NULLS FIRST, diagnosis NULLS FIRST, patient_id NULLS FIRST, age_approx NULLS FIRST, sex NULLS FIRST,
      anatom_site NULLS FIRST) AS rn FROM norm) WHERE rn = 1
)
"""

PREPARE_MANIFEST_SQL = _MANIFEST + "SELECT * FROM manifest"

_LABELLED = _MANIFEST + """,
labelled AS (
  SELECT *, CASE WHEN lower(regexp_replace(diagnosis, '^\\s+|\\s+$', '', 'g')) = 'malignant' THEN 'urgent'
                 WHEN lower(regexp_replace(diagnosis, '^\\s+|\\s+$', '', 'g')) = 'benign' THEN 'monitor'
                 ELSE 'uncertain' END AS class_name
  FROM manifest
)
"""

MAP_LABELS_SQL = _LABELLED + """
SELECT *, (CASE class_name WHEN 'urgent' THEN 0 WHEN 'monitor' THEN 1 ELSE 2 END)::INT AS label FROM labelled
"""

CLASS_DISTRIBUTION_SQL = _LABELLED + """,
d AS (SELECT 'diagnosis' AS dimension, diagnosis AS value, count(*) AS n FROM labelled WHERE diagnosis IS NOT NULL GROUP BY ALL
      UNION ALL SELECT 'class_name', class_name, count(*) FROM labelled GROUP BY ALL)
SELECT dimension, value, n::BIGINT AS n, n / sum(n) OVER (PARTITION BY dimension) AS share FROM d
"""

MAJORITY_LABEL_SQL = _LABELLED + """,
c AS (SELECT patient_id, class_name, count(*) AS k FROM labelled WHERE patient_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY k DESC, class_name) AS rn,
             sum(k) OVER (PARTITION BY patient_id) AS n_images FROM c)
SELECT patient_id, class_name, (CASE class_name WHEN 'urgent' THEN 0 WHEN 'monitor' THEN 1 ELSE 2 END)::INT AS label,
  n_images::BIGINT AS n_images FROM r WHERE rn = 1
"""

ENCODE_METADATA_SQL = _MANIFEST + """
SELECT image_path,
  (CASE WHEN sex IS NULL THEN 2 WHEN lower(sex) = 'male' THEN 0 WHEN lower(sex) = 'female' THEN 1
        WHEN lower(sex) = 'unknown' THEN 2 ELSE 0 END)::INT AS sex_idx,
  (CASE WHEN anatom_site IS NULL THEN 6
   ELSE coalesce((SELECT min(i) FROM (VALUES (0, 'head/neck'), (1, 'upper extremity'), (2, 'lower extremity'),
        (3, 'torso'), (4, 'palms/soles'), (5, 'oral/genital'), (6, 'unknown')) v(i, e)
        WHERE contains(e, lower(anatom_site)) OR contains(lower(anatom_site), e)), 6) END)::INT AS site_idx,
  age / 100.0 AS age_scaled
FROM manifest
"""

REQUIRED_NULLS_SQL = _MANIFEST + """
SELECT 'image_path' AS column_name, true AS present, count(*) FILTER (WHERE image_path IS NULL)::BIGINT AS n_null,
  count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE image_path IS NULL) = 0 AS ok FROM manifest
UNION ALL
SELECT 'diagnosis', true, count(*) FILTER (WHERE diagnosis IS NULL)::BIGINT, count(*)::BIGINT,
  count(*) FILTER (WHERE diagnosis IS NULL) = 0 FROM manifest
"""

DEDUP_FIRST_SQL = """
SELECT image_id, export_batch, exported_at, image_path, diagnosis_1, diagnosis, patient_id, age_approx, sex,
  anatom_site_general, attribution, copyright_license FROM (
  SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY exported_at NULLS FIRST, export_batch NULLS FIRST,
    image_path NULLS FIRST, diagnosis_1 NULLS FIRST, diagnosis NULLS FIRST, patient_id NULLS FIRST,
    age_approx NULLS FIRST, sex NULLS FIRST, anatom_site_general NULLS FIRST, attribution NULLS FIRST,
    copyright_license NULLS FIRST) AS rn FROM lesion_export) WHERE rn = 1
"""

DUPLICATE_PATHS_SQL = "WITH " + _NORMALIZED + """
SELECT image_path, occurrence::INT AS occurrence, image_id, export_batch, exported_at FROM (
  SELECT *, row_number() OVER (PARTITION BY image_path ORDER BY exported_at NULLS FIRST, export_batch NULLS FIRST,
    image_id NULLS FIRST, diagnosis NULLS FIRST, patient_id NULLS FIRST, age NULLS FIRST, sex NULLS FIRST,
    anatom_site NULLS FIRST) AS occurrence FROM norm) WHERE occurrence >= 2
"""

EXPORT_BATCH_PROFILE_SQL = f"""
WITH c AS (
  SELECT export_batch, image_id, exported_at, {_nt('diagnosis_1')} AS d1, {_nt('diagnosis')} AS d,
    {_nt('patient_id')} AS pid, {_nt('image_path')} AS ip FROM lesion_export
), rep AS (
  SELECT export_batch, sum(k - 1) AS r FROM (SELECT *, count(*) AS k FROM lesion_export GROUP BY ALL) GROUP BY ALL
)
SELECT c.export_batch,
  CASE WHEN count(d1) > 0 THEN 'challenge' WHEN count(d) > 0 THEN 'archive' ELSE 'none' END AS dialect,
  count(*)::BIGINT AS n_rows, count(DISTINCT image_id)::BIGINT AS n_distinct_ids, max(rep.r)::BIGINT AS n_exact_repeats,
  count(*) FILTER (WHERE d1 IS NULL AND d IS NULL)::BIGINT AS n_null_diagnosis,
  count(*) FILTER (WHERE pid IS NULL)::BIGINT AS n_null_patient, count(ip) > 0 AS has_image_path,
  min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at
FROM c JOIN rep USING (export_batch) GROUP BY c.export_batch
"""

MISSING_FILES_SQL = _MANIFEST + """
SELECT image_path, patient_id, diagnosis FROM manifest m
WHERE NOT EXISTS (SELECT 1 FROM image_files f WHERE f.path = 'file:/lake/lesions/lesion images/' || m.image_path)
"""

DUPLICATE_CONTENT_SQL = """
SELECT path, duplicate_of, sha256 FROM (
  SELECT path, sha256(content) AS sha256, lag(path) OVER (PARTITION BY sha256(content) ORDER BY path) AS duplicate_of
  FROM image_files) WHERE duplicate_of IS NOT NULL
"""

INVALID_LABELS_SQL = """
SELECT image_id, backbone, extracted_at, label FROM image_features WHERE label IS NULL OR label NOT IN (0, 1, 2)
"""

CLASS_WEIGHTS_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY image_id, backbone ORDER BY extracted_at DESC, label) AS rn
                 FROM image_features) WHERE rn = 1 AND label IN (0, 1, 2)
), cnt AS (
  SELECT b.backbone, c.c AS class_index, count(l.label) AS n
  FROM (SELECT DISTINCT backbone FROM latest) b CROSS JOIN range(3) c(c)
  LEFT JOIN latest l ON l.backbone = b.backbone AND l.label = c.c GROUP BY ALL
)
SELECT backbone, class_index::INT AS class_index, n::BIGINT AS n,
  CASE WHEN n > 0 THEN sum(n) OVER (PARTITION BY backbone) / (count(*) FILTER (WHERE n > 0) OVER (PARTITION BY backbone) * n)
       ELSE 1.0 END AS weight
FROM cnt
"""

_HEADS = """
heads AS (
  SELECT backbone,
    max(bias) FILTER (WHERE class_index = 0) AS b0, max(bias) FILTER (WHERE class_index = 1) AS b1,
    max(bias) FILTER (WHERE class_index = 2) AS b2,
    max(weight) FILTER (WHERE class_index = 0) AS w0, max(weight) FILTER (WHERE class_index = 1) AS w1,
    max(weight) FILTER (WHERE class_index = 2) AS w2
  FROM head_weights WHERE model_name = 'head_' || backbone || '_v1' GROUP BY backbone
)
"""

_SCORE_HEADS = """
z AS (
  SELECT f.image_id, f.backbone,
    h.b0 + list_sum(list_transform(list_zip(f.feature, h.w0), lambda x: x[1] * x[2])) AS z0,
    h.b1 + list_sum(list_transform(list_zip(f.feature, h.w1), lambda x: x[1] * x[2])) AS z1,
    h.b2 + list_sum(list_transform(list_zip(f.feature, h.w2), lambda x: x[1] * x[2])) AS z2
  FROM feats f JOIN heads h USING (backbone)
), p AS (
  SELECT image_id, backbone,
    exp(z0 - greatest(z0, z1, z2)) / (exp(z0 - greatest(z0, z1, z2)) + exp(z1 - greatest(z0, z1, z2)) + exp(z2 - greatest(z0, z1, z2))) AS p0,
    exp(z1 - greatest(z0, z1, z2)) / (exp(z0 - greatest(z0, z1, z2)) + exp(z1 - greatest(z0, z1, z2)) + exp(z2 - greatest(z0, z1, z2))) AS p1,
    exp(z2 - greatest(z0, z1, z2)) / (exp(z0 - greatest(z0, z1, z2)) + exp(z1 - greatest(z0, z1, z2)) + exp(z2 - greatest(z0, z1, z2))) AS p2
  FROM z
)
SELECT image_id, backbone, image_id || '.jpg' AS image_path, round_even(p0, 4) AS p_urgent,
  round_even(p1, 4) AS p_monitor, round_even(p2, 4) AS p_uncertain,
  CASE WHEN p0 <= 0.3 THEN 'monitor' WHEN p0 >= 0.6 THEN 'urgent' ELSE 'uncertain' END AS triage_decision,
  round_even(greatest(p0, p1, p2), 4) AS confidence, 'Research use only; not a diagnostic device.' AS disclaimer
FROM p
"""

SCORE_BATCH_SQL = "WITH " + _HEADS + ", feats AS (SELECT * FROM image_features), " + _SCORE_HEADS

BATCH_INFERENCE_SQL = "WITH " + _HEADS + """, feats AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY image_id, backbone ORDER BY extracted_at DESC, feature) AS rn
                 FROM image_features) WHERE rn = 1
), """ + _SCORE_HEADS

TRIAGE_SQL = """
WITH z AS (SELECT *, logits[1] AS z0, logits[2] AS z1, CASE WHEN len(logits) >= 3 THEN logits[3] END AS z2 FROM eval_logits),
e AS (
  SELECT *, exp(z0 - greatest(z0, z1, coalesce(z2, z0))) AS e0, exp(z1 - greatest(z0, z1, coalesce(z2, z0))) AS e1,
    CASE WHEN z2 IS NULL THEN 0.0 * exp(z0 - greatest(z0, z1, z0)) ELSE exp(z2 - greatest(z0, z1, z2)) END AS e2
  FROM z
), p AS (
  SELECT e.run_name, eval_set, image_path, e0 / (e0 + e1 + e2) AS p_urgent,
    coalesce(r.t_high, 0.6) AS t_high, coalesce(r.t_low, 0.3) AS t_low
  FROM e LEFT JOIN train_runs r ON r.run_name = e.run_name
)
SELECT *, (CASE WHEN isnan(p_urgent) THEN 2 WHEN p_urgent <= t_low THEN 1 WHEN p_urgent >= t_high THEN 0 ELSE 2 END)::INT
  AS decision FROM p
"""

SPLIT_LEAKAGE_SQL = f"""
WITH m AS (
  SELECT DISTINCT l.run_name, l.eval_set, {_nt("x.patient_id")} AS patient_id FROM eval_logits l
  JOIN lesion_export x ON x.image_id || '.jpg' = l.image_path WHERE {_nt("x.patient_id")} IS NOT NULL
), pairs AS (
  SELECT a.run_name, a.eval_set AS split_a, b.eval_set AS split_b, a.patient_id
  FROM m a JOIN m b ON a.run_name = b.run_name AND a.patient_id = b.patient_id AND a.eval_set < b.eval_set
)
SELECT run_name, split_a, split_b, count(*)::BIGINT AS n_shared, list_sort(list(patient_id ORDER BY patient_id)[1:5]) AS examples
FROM pairs GROUP BY ALL
"""

FUSE_FEATURES_SQL = _MANIFEST + """,
meta AS (
  SELECT image_path,
    CASE WHEN sex IS NULL THEN 2 WHEN lower(sex) = 'male' THEN 0 WHEN lower(sex) = 'female' THEN 1
         WHEN lower(sex) = 'unknown' THEN 2 ELSE 0 END AS sex_idx,
    CASE WHEN anatom_site IS NULL THEN 6
    ELSE coalesce((SELECT min(i) FROM (VALUES (0, 'head/neck'), (1, 'upper extremity'), (2, 'lower extremity'),
         (3, 'torso'), (4, 'palms/soles'), (5, 'oral/genital'), (6, 'unknown')) v(i, e)
         WHERE contains(e, lower(anatom_site)) OR contains(lower(anatom_site), e)), 6) END AS site_idx,
    age / 100.0 AS age_scaled
  FROM manifest
)
SELECT f.image_id, f.backbone, f.extracted_at,
  list_concat(CAST(f.feature AS DOUBLE[]), [coalesce(m.age_scaled, 0.0)],
    list_transform(range(3), lambda i: CASE WHEN i = coalesce(m.sex_idx, 2) THEN 1.0 ELSE 0.0 END),
    list_transform(range(7), lambda i: CASE WHEN i = coalesce(m.site_idx, 6) THEN 1.0 ELSE 0.0 END)) AS fused,
  f.label
FROM image_features f LEFT JOIN meta m ON m.image_path = f.image_id || '.jpg'
"""

COHORT_METRICS_SQL = _MANIFEST + "," + _SCORED + f""",
cs AS (
  SELECT s.*, coalesce(CASE WHEN lower(regexp_replace(m.sex, '^{_WS}+|{_WS}+$', '', 'g')) IN ('male', 'female')
                            THEN lower(regexp_replace(m.sex, '^{_WS}+|{_WS}+$', '', 'g')) END, 'unknown') AS cohort
  FROM scored s LEFT JOIN manifest m USING (image_path)
), tri AS (
  SELECT run_name, eval_set, cohort, count(*)::BIGINT AS n,
    coalesce(sum(CASE WHEN label = 0 AND decision = 0 THEN 1 ELSE 0 END)
      / nullif(sum(CASE WHEN label = 0 THEN 1 ELSE 0 END), 0), 0.0) AS sensitivity,
    coalesce(sum(CASE WHEN label <> 0 AND decision <> 0 THEN 1 ELSE 0 END)
      / nullif(sum(CASE WHEN label <> 0 THEN 1 ELSE 0 END), 0), 0.0) AS specificity,
    sum(CASE WHEN decision = 2 THEN 1 ELSE 0 END) / count(*) AS abstain_rate,
    sum(CASE WHEN isnan(p_urgent) THEN 1 ELSE 0 END) AS n_nan
  FROM cs GROUP BY ALL
), cnt AS (
  SELECT run_name, eval_set, cohort, p_urgent AS s, sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN label <> 0 THEN 1 ELSE 0 END) AS neg
  FROM cs WHERE NOT isnan(p_urgent) GROUP BY ALL
), cum AS (
  SELECT *, sum(neg) OVER (PARTITION BY run_name, eval_set, cohort ORDER BY s DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
         sum(pos) OVER (PARTITION BY run_name, eval_set, cohort) AS P, sum(neg) OVER (PARTITION BY run_name, eval_set, cohort) AS N
  FROM cnt
), auc AS (
  SELECT run_name, eval_set, cohort, sum(pos * (N - fp + neg / 2.0)) / nullif(max(P) * max(N), 0) AS a FROM cum GROUP BY ALL
)
SELECT t.run_name, t.eval_set, t.cohort, t.n, t.sensitivity, t.specificity, t.abstain_rate,
  CASE WHEN t.n_nan > 0 THEN NULL ELSE a.a END AS roc_auc
FROM tri t LEFT JOIN auc a USING (run_name, eval_set, cohort)
"""

_SITES = "['head/neck', 'upper extremity', 'lower extremity', 'torso', 'palms/soles', 'oral/genital', 'unknown']"

# Drift of each batch against all earlier batches, over the full batch x value grid.
EXPORT_DRIFT_SQL = "WITH " + _NORMALIZED + f""",
v AS (
  SELECT export_batch, exported_at,
    CASE diagnosis WHEN 'malignant' THEN 'urgent' WHEN 'benign' THEN 'monitor' ELSE 'uncertain' END AS class_name,
    CASE WHEN lower(regexp_replace(sex, '^{_WS}+|{_WS}+$', '', 'g')) IN ('male', 'female')
         THEN lower(regexp_replace(sex, '^{_WS}+|{_WS}+$', '', 'g')) ELSE 'unknown' END AS sex,
    {_SITES}[1 + CASE WHEN anatom_site IS NULL THEN 6
     ELSE coalesce((SELECT min(i) FROM (VALUES (0, 'head/neck'), (1, 'upper extremity'), (2, 'lower extremity'),
          (3, 'torso'), (4, 'palms/soles'), (5, 'oral/genital'), (6, 'unknown')) s(i, e)
          WHERE contains(e, lower(anatom_site)) OR contains(lower(anatom_site), e)), 6) END] AS site,
    CASE WHEN age IS NULL THEN 'unknown' ELSE CAST(CAST(floor(age) AS BIGINT) AS VARCHAR) END AS age
  FROM norm
), batches AS (
  SELECT export_batch, min(exported_at) AS first_exported_at FROM v GROUP BY ALL
), long AS (
  SELECT export_batch, 'class_name' AS dimension, class_name AS value FROM v
  UNION ALL SELECT export_batch, 'sex', sex FROM v
  UNION ALL SELECT export_batch, 'site', site FROM v
  UNION ALL SELECT export_batch, 'age', age FROM v
), cnt AS (
  SELECT export_batch, dimension, value, count(*) AS n FROM long GROUP BY ALL
), grid AS (
  SELECT b.export_batch, b.first_exported_at, d.dimension, d.value, coalesce(c.n, 0) AS n
  FROM batches b CROSS JOIN (SELECT DISTINCT dimension, value FROM cnt) d
  LEFT JOIN cnt c ON c.export_batch = b.export_batch AND c.dimension = d.dimension AND c.value = d.value
), cum AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY dimension, value ORDER BY first_exported_at, export_batch
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS e FROM grid
), tot AS (
  SELECT *, sum(n) OVER (PARTITION BY export_batch, dimension) AS n_rows,
    sum(e) OVER (PARTITION BY export_batch, dimension) AS n_earlier FROM cum
)
SELECT export_batch, first_exported_at, dimension, n_rows::BIGINT AS n_rows, n_earlier::BIGINT AS n_earlier,
  count(*) FILTER (WHERE n > 0)::BIGINT AS n_values,
  (CASE WHEN n_earlier > 0 THEN count(*) FILTER (WHERE n > 0 AND e = 0) END)::BIGINT AS new_values,
  CASE WHEN n_earlier > 0 THEN 0.5 * sum(abs(n / n_rows - e / n_earlier)) END AS tvd
FROM tot GROUP BY export_batch, first_exported_at, dimension, n_rows, n_earlier
"""

ORACLE_SQL: dict[str, str] = {
    "triage_metrics": TRIAGE_METRICS_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "classification_metrics": CLASSIFICATION_METRICS_SQL,
    "ece": ECE_SQL,
    "reliability_curve": RELIABILITY_CURVE_SQL,
    "roc_auc": ROC_AUC_SQL,
    "average_precision": AVERAGE_PRECISION_SQL,
    "cross_entropy": CROSS_ENTROPY_SQL,
    "focal_loss": FOCAL_LOSS_SQL,
    "operating_points": OPERATING_POINTS_SQL,
    "top_errors": TOP_ERRORS_SQL,
    "calibrated_probs": CALIBRATED_PROBS_SQL,
    "read_manifest": READ_MANIFEST_SQL,
    "normalize_export": NORMALIZE_EXPORT_SQL,
    "prepare_manifest": PREPARE_MANIFEST_SQL,
    "map_labels": MAP_LABELS_SQL,
    "class_distribution": CLASS_DISTRIBUTION_SQL,
    "majority_label": MAJORITY_LABEL_SQL,
    "encode_metadata": ENCODE_METADATA_SQL,
    "required_nulls": REQUIRED_NULLS_SQL,
    "dedup_first": DEDUP_FIRST_SQL,
    "duplicate_paths": DUPLICATE_PATHS_SQL,
    "export_batch_profile": EXPORT_BATCH_PROFILE_SQL,
    "invalid_labels": INVALID_LABELS_SQL,
    "class_weights": CLASS_WEIGHTS_SQL,
    "score_batch": SCORE_BATCH_SQL,
    "batch_inference": BATCH_INFERENCE_SQL,
    "triage": TRIAGE_SQL,
    "split_leakage": SPLIT_LEAKAGE_SQL,
    "fuse_features": FUSE_FEATURES_SQL,
    "cohort_metrics": COHORT_METRICS_SQL,
    "export_drift": EXPORT_DRIFT_SQL,
}
