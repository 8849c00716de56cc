"""Raw lesion export: read as text, clean missing-value tokens, project onto the manifest.

Exports come in two dialects: "challenge" batches carry a coarse ``diagnosis_1`` (and sometimes
an ``image_path``), "archive" batches a fine ``diagnosis``. Resolving the dialect per row with
``coalesce`` gives the same answer as resolving it per batch, and needs no extra pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triageflow.functions.text import decimal_or_null, normalize_label_text, null_tokens
from triageflow.sources.tables import LESION_EXPORT

MANIFEST_COLUMNS = ("image_path", "diagnosis", "patient_id", "age", "sex", "anatom_site")


def check_dialect(export: DataFrame) -> None:
    """Fail unless the export has a diagnosis column and an image id or path column."""
    cols = set(export.columns)
    missing = []
    if not ({"diagnosis_1", "diagnosis"} & cols):
        missing.append("diagnosis_1 or diagnosis")
    if not ({"image_id", "image_path"} & cols):
        missing.append("image_id or image_path")
    if missing:
        raise ValueError("export lacks required columns: " + "; ".join(missing))


def _with_optional(export: DataFrame) -> DataFrame:
    """Add any absent optional column as typed nulls, so both dialects share one projection."""
    out = export
    for f in LESION_EXPORT.fields:
        if f.name not in out.columns:
            out = out.withColumn(f.name, F.lit(None).cast(f.dataType))
    return out


def read_manifest(export: DataFrame) -> DataFrame:
    """Every export row with missing-value tokens as null and ``age_approx`` as a double.

    Repeats stay; columns that are not text keep their values and types.
    """
    out = []
    for f in export.schema.fields:
        c = F.col(f.name)
        if f.name == "age_approx":
            out.append(decimal_or_null(null_tokens(c.cast("string"))).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            out.append(null_tokens(c).alias(f.name))
        else:
            out.append(c)
    return export.select(*out)


def normalize_export(export: DataFrame) -> DataFrame:
    """Project each export row onto the manifest columns, repeats kept.

    Adds ``image_id``, ``exported_at`` and ``export_batch`` plus the raw ``age_approx`` text, so
    later steps can order and de-duplicate. Diagnosis is stripped of Unicode white space and
    lower-cased; the path falls back to ``image_id + '.jpg'``.
    """
    check_dialect(export)
    e = _with_optional(export)
    c = {name: null_tokens(F.col(name)) for name in
         ("image_id", "export_batch", "image_path", "diagnosis_1", "diagnosis", "patient_id",
          "age_approx", "sex", "anatom_site_general")}
    return e.select(
        c["image_id"].alias("image_id"),
        F.col("exported_at"),
        c["export_batch"].alias("export_batch"),
        F.coalesce(c["image_path"], F.concat(c["image_id"], F.lit(".jpg"))).alias("image_path"),
        normalize_label_text(F.coalesce(c["diagnosis_1"], c["diagnosis"])).alias("diagnosis"),
        c["patient_id"].alias("patient_id"),
        decimal_or_null(c["age_approx"]).alias("age"),
        c["sex"].alias("sex"),
        c["anatom_site_general"].alias("anatom_site"),
        c["age_approx"].alias("age_approx"),
    )
