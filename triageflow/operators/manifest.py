"""Manifest preparation and audit: first-row de-duplication, labels, distributions, encodings.

"Keep the first row per key" is written as ``min(struct(order..., payload...))`` grouped by the
key: an aggregation with a map-side partial step, so a key repeated many times never gathers its
rows into one task. Each task sorts its own rows by key for it, as the structs hold texts. Struct
comparison orders nulls first, which is the tie rule the manifest uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triageflow.functions.text import normalize_label_text, strip_unicode
from triageflow.operators.ordered import number_in_order
from triageflow.sources.export import MANIFEST_COLUMNS, normalize_export

# Manifest order within an image path: earliest export, then these fields ascending, nulls first.
MANIFEST_ORDER = ("exported_at", "export_batch", "image_id", "diagnosis", "patient_id",
                  "age_approx", "sex", "anatom_site")

# Export order within an image id, for keeping an id's first raw row.
EXPORT_ORDER = ("exported_at", "export_batch", "image_path", "diagnosis_1", "diagnosis",
                "patient_id", "age_approx", "sex", "anatom_site_general", "attribution",
                "copyright_license")

# Default label mapping: whole-value matches, urgent tested first.
URGENT_DIAGNOSES = ("malignant",)
MONITOR_DIAGNOSES = ("benign",)
CLASS_INDEX = {"urgent": 0, "monitor": 1, "uncertain": 2}

# Metadata vocabularies of the metadata-aware model, in index order.
SEX_VOCAB = ("male", "female", "unknown")
SITE_VOCAB = ("head/neck", "upper extremity", "lower extremity", "torso", "palms/soles",
              "oral/genital", "unknown")


def first_per_key(df: DataFrame, key: str, order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row that is smallest by ``order`` (nulls first), with ``payload``."""
    cols = [c for c in payload if c not in order and c != key]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in cols])).alias("_first")
    picked = df.groupBy(key).agg(best)
    return picked.select(key, *[F.col(f"_first.{c}").alias(c) for c in (*order, *cols)])


def prepare_manifest(export: DataFrame, keep_order_columns: bool = False) -> DataFrame:
    """The clean manifest: one row per image path, the earliest export row winning.

    With ``keep_order_columns`` the ordering fields stay, so the manifest can later be merged
    with new batches by the same rule.
    """
    rows = normalize_export(export)
    first = first_per_key(rows, "image_path", MANIFEST_ORDER, MANIFEST_COLUMNS)
    if keep_order_columns:
        return first
    return first.select(*MANIFEST_COLUMNS)


def dedup_first(export: DataFrame) -> DataFrame:
    """The first raw export row of each image id (earliest, then by every other column)."""
    return first_per_key(export, "image_id", EXPORT_ORDER, export.columns).select(*export.columns)


# Occurrence order within an image path of normalized export rows.
PATH_OCCURRENCE_ORDER = ("exported_at", "export_batch", "image_id", "diagnosis", "patient_id", "age", "sex",
                         "anatom_site")


def with_occurrence(rows: DataFrame, out: str = "occurrence", repeated_only: bool = False) -> DataFrame:
    """Add ``out``: each normalized export row's occurrence number within its image path.

    A pre-aggregation that reads only the path finds the repeated paths; rows of paths seen once
    get 1 without any sort. Rows of repeated paths are numbered in ``PATH_OCCURRENCE_ORDER``
    (ascending, nulls first) on range slices, so a path exported a very large number of times is
    still spread over many tasks. With ``repeated_only`` the single rows are left out.
    """
    repeated = rows.groupBy("image_path").count().filter(F.col("count") > 1).select("image_path")
    order = [F.col(c).asc_nulls_first() for c in PATH_OCCURRENCE_ORDER]
    numbered = number_in_order(rows.join(repeated, "image_path", "left_semi"), ["image_path"], order, out=out)
    if repeated_only:
        return numbered
    singles = rows.join(repeated, "image_path", "left_anti").withColumn(out, F.lit(1).cast("long"))
    return singles.unionByName(numbered)


def duplicate_paths(export: DataFrame) -> DataFrame:
    """Every occurrence of an image path after its first, numbered in manifest order."""
    numbered = with_occurrence(normalize_export(export), repeated_only=True)
    return numbered.filter(F.col("occurrence") >= 2).select(
        "image_path", F.col("occurrence").cast("int"), "image_id", "export_batch", "exported_at"
    )


def required_nulls(manifest: DataFrame, required: Sequence[str] = ("image_path", "diagnosis")) -> DataFrame:
    """One row per required column: present, null count, row count and ok."""
    present = [c for c in required if c in manifest.columns]
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.sum(F.col(c).isNull().cast("long")).alias(f"_null_{i}") for i, c in enumerate(required)
        if c in present
    ]
    stats = manifest.agg(*aggs)
    parts = []
    for i, c in enumerate(required):
        n_null = F.coalesce(F.col(f"_null_{i}"), F.lit(0)) if c in present else F.lit(0)
        parts.append(F.struct(
            F.lit(c).alias("column_name"), F.lit(c in present).alias("present"),
            n_null.cast("long").alias("n_null"),
        ))
    return stats.select(F.explode(F.array(*parts)).alias("r"), "_rows").select(
        "r.column_name", "r.present", "r.n_null", F.col("_rows").cast("long").alias("n_rows"),
        (F.col("r.present") & (F.col("r.n_null") == 0)).alias("ok"),
    )


def check_required(manifest: DataFrame, required: Sequence[str] = ("image_path", "diagnosis"),
                   nulls_allowed: Sequence[str] = ()) -> dict[str, int]:
    """Fail naming the required columns that are absent or hold nulls; returns null counts.

    Columns in ``nulls_allowed`` must exist, but their nulls are only counted (for example a
    null diagnosis, which labelling maps to the uncertain class).
    """
    rows = required_nulls(manifest, required).collect()
    bad = [r.column_name for r in rows
           if not r.present or (r.n_null and r.column_name not in nulls_allowed)]
    if bad:
        raise ValueError(f"required columns missing or with nulls: {', '.join(bad)}")
    return {r.column_name: r.n_null for r in rows}


def class_name_of(diagnosis, urgent: Sequence[str] = URGENT_DIAGNOSES,
                  monitor: Sequence[str] = MONITOR_DIAGNOSES, policy: str = "uncertain"):
    """Class name of a diagnosis column: urgent, monitor, or uncertain (null when excluded)."""
    d = normalize_label_text(diagnosis)
    u = [x.lower() for x in urgent]
    m = [x.lower() for x in monitor]
    unmapped = F.lit("uncertain") if policy == "uncertain" else F.lit(None).cast("string")
    return F.when(d.isin(*u), F.lit("urgent")).when(d.isin(*m), F.lit("monitor")).otherwise(unmapped)


def class_index_of(class_name) -> F.Column:
    return (
        F.when(class_name == "urgent", F.lit(0))
        .when(class_name == "monitor", F.lit(1))
        .when(class_name == "uncertain", F.lit(2))
    )


def map_labels(manifest: DataFrame, urgent: Sequence[str] = URGENT_DIAGNOSES,
               monitor: Sequence[str] = MONITOR_DIAGNOSES, policy: str = "uncertain") -> DataFrame:
    """Add class_name and label; unmapped diagnoses become uncertain or, under another policy, drop."""
    name = class_name_of(F.col("diagnosis"), urgent, monitor, policy)
    out = manifest.withColumn("class_name", name).withColumn("label", class_index_of(F.col("class_name")))
    if policy != "uncertain":
        out = out.filter(F.col("class_name").isNotNull())
    return out


def class_distribution(labelled: DataFrame) -> DataFrame:
    """Rows per diagnosis and per class name, with their share of the non-null values."""
    def dim(name: str) -> DataFrame:
        return (
            labelled.filter(F.col(name).isNotNull())
            .groupBy(F.lit(name).alias("dimension"), F.col(name).alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
    counts = dim("diagnosis").unionByName(dim("class_name"))
    totals = counts.groupBy("dimension").agg(F.sum("n").alias("_total"))
    return counts.join(totals, "dimension").select(
        "dimension", "value", F.col("n").cast("long"), (F.col("n") / F.col("_total")).alias("share")
    )


def sex_index(sex) -> F.Column:
    s = F.lower(sex)
    return (
        F.when(sex.isNull(), F.lit(2))
        .when(s == SEX_VOCAB[0], F.lit(0))
        .when(s == SEX_VOCAB[1], F.lit(1))
        .when(s == SEX_VOCAB[2], F.lit(2))
        .otherwise(F.lit(0))
    )


def site_index(site) -> F.Column:
    s = F.lower(site)
    expr = F.lit(len(SITE_VOCAB) - 1)
    for i in reversed(range(len(SITE_VOCAB))):
        entry = F.lit(SITE_VOCAB[i])
        expr = F.when(entry.contains(s) | s.contains(entry), F.lit(i)).otherwise(expr)
    return F.when(site.isNull(), F.lit(len(SITE_VOCAB) - 1)).otherwise(expr)


def encode_metadata(manifest: DataFrame) -> DataFrame:
    """sex and site as category indexes, age scaled by 1/100."""
    return manifest.select(
        "image_path",
        sex_index(F.col("sex")).alias("sex_idx"),
        site_index(F.col("anatom_site")).alias("site_idx"),
        (F.col("age") / 100.0).alias("age_scaled"),
    )


def majority_label(labelled: DataFrame) -> DataFrame:
    """Each patient's most frequent class; ties to the alphabetically first class name."""
    per_class = (
        labelled.filter(F.col("patient_id").isNotNull() & F.col("class_name").isNotNull())
        .groupBy("patient_id", "class_name").agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_class.groupBy("patient_id").agg(
        F.min(F.struct(-F.col("_n"), F.col("class_name"))).alias("_best"),
        F.sum("_n").alias("n_images"),
    ).select(
        "patient_id", F.col("_best.class_name").alias("class_name"),
        class_index_of(F.col("_best.class_name")).alias("label"),
        F.col("n_images").cast("long"),
    )


def export_batch_profile(export: DataFrame) -> DataFrame:
    """Per export batch: dialect, rows, distinct ids, exact repeats, missing key fields, time span."""
    from triageflow.sources.export import read_manifest

    clean = read_manifest(export)
    distinct_rows = export.groupBy(*export.columns).count().groupBy("export_batch").agg(
        F.sum(F.col("count") - 1).alias("n_exact_repeats")
    )
    prof = clean.groupBy("export_batch").agg(
        F.max(F.col("diagnosis_1").isNotNull().cast("int")).alias("_has_d1"),
        F.max(F.col("diagnosis").isNotNull().cast("int")).alias("_has_d"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("image_id").alias("n_distinct_ids"),
        F.sum((F.col("diagnosis_1").isNull() & F.col("diagnosis").isNull()).cast("long")).alias("n_null_diagnosis"),
        F.sum(F.col("patient_id").isNull().cast("long")).alias("n_null_patient"),
        F.max(F.col("image_path").isNotNull()).alias("has_image_path"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
    )
    return prof.join(distinct_rows, "export_batch").select(
        "export_batch",
        F.when(F.col("_has_d1") == 1, "challenge").when(F.col("_has_d") == 1, "archive")
        .otherwise("none").alias("dialect"),
        F.col("n_rows").cast("long"), F.col("n_distinct_ids").cast("long"),
        F.col("n_exact_repeats").cast("long"), F.col("n_null_diagnosis").cast("long"),
        F.col("n_null_patient").cast("long"), "has_image_path", "first_exported_at", "last_exported_at",
    )


# Dimensions compared between an export batch and all batches before it.
DRIFT_DIMENSIONS = ("class_name", "sex", "site", "age")


def export_drift(export: DataFrame) -> DataFrame:
    """Per export batch and dimension (class, sex, body site, age): how far the batch's value
    distribution lies from that of all earlier batches together, as a total variation distance.

    Batches are ordered by their first export time, then name; each batch's own normalized rows
    count, repeats included. Values: class name as mapped, sex as male / female / unknown, site as
    its metadata category, age as a whole number or ``unknown``. The distance needs no batch ×
    value grid: with p the batch's shares and e the earlier shares,
    Σ_v |p_v − e_v| = Σ_{v in batch} |p_v − e_v| + (1 − Σ_{v in batch} e_v), and the earlier count of
    each value comes from a window over the small (batch, dimension, value) count table.
    ``tvd`` and ``new_values`` (values never seen before) are null for a batch with no earlier rows.
    """
    rows = map_labels(normalize_export(export))
    sex = F.lower(strip_unicode(F.col("sex")))
    site = F.element_at(F.array(*[F.lit(v) for v in SITE_VOCAB]), site_index(F.col("anatom_site")) + 1)
    age = F.when(F.col("age").isNull(), F.lit("unknown")).otherwise(F.floor("age").cast("long").cast("string"))
    values = rows.select(
        "export_batch", "exported_at", "class_name",
        F.when(sex.isin("male", "female"), sex).otherwise(F.lit("unknown")).alias("sex"),
        site.alias("site"), age.alias("age"),
    )
    long = values.select("export_batch", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DRIFT_DIMENSIONS
    ])).alias("_d")).select("export_batch", "_d.dimension", "_d.value")
    counts = long.groupBy("export_batch", "dimension", "value").agg(F.count(F.lit(1)).alias("n"))
    batches = rows.groupBy("export_batch").agg(F.min("exported_at").alias("first_exported_at"))
    counts = counts.join(batches, "export_batch")
    order = ["first_exported_at", "export_batch"]
    before_value = Window.partitionBy("dimension", "value").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_e", F.coalesce(F.sum("n").over(before_value), F.lit(0)))
    totals = counts.groupBy("export_batch", "first_exported_at", "dimension").agg(F.sum("n").alias("n_rows"))
    before_batch = Window.partitionBy("dimension").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("n_earlier", F.coalesce(F.sum("n_rows").over(before_batch), F.lit(0)))
    j = counts.join(totals, ["export_batch", "first_exported_at", "dimension"])
    per = j.groupBy("export_batch", "first_exported_at", "dimension", "n_rows", "n_earlier").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.sum((F.col("_e") == 0).cast("long")).alias("_new"),
        F.sum(F.abs(F.col("n") / F.col("n_rows") - F.try_divide(F.col("_e"), F.col("n_earlier")))).alias("_abs"),
        F.sum(F.try_divide(F.col("_e"), F.col("n_earlier"))).alias("_pe"),
    )
    has_earlier = F.col("n_earlier") > 0
    return per.select(
        "export_batch", "first_exported_at", "dimension",
        F.col("n_rows").cast("long"), F.col("n_earlier").cast("long"), F.col("n_values").cast("long"),
        F.when(has_earlier, F.col("_new")).cast("long").alias("new_values"),
        F.when(has_earlier, 0.5 * (F.col("_abs") + F.greatest(F.lit(0.0), 1.0 - F.col("_pe")))).alias("tvd"),
    )
