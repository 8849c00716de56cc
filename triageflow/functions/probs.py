"""Probability and decision expressions over a logits array.

The number of classes is small and fixed (urgent, monitor, uncertain), so softmax is unrolled
into plain arithmetic: it stays inside whole-stage code generation, unlike higher-order array
functions, and subtracting the largest logit first keeps it stable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

URGENT, MONITOR, UNCERTAIN = 0, 1, 2
CLASS_NAMES = ("urgent", "monitor", "uncertain")
DEFAULT_T_HIGH = 0.6
DEFAULT_T_LOW = 0.3
MIN_TEMPERATURE = 1e-6


def _lit(x) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def logit_columns(logits: Column) -> tuple[Column, Column, Column]:
    """The first three logits; the third is null for a two-class row."""
    return (
        F.get(logits, 0).cast("double"),
        F.get(logits, 1).cast("double"),
        F.get(logits, 2).cast("double"),
    )


def softmax3(logits: Column, temperature=1.0) -> tuple[Column, Column, Column]:
    """(p_urgent, p_monitor, p_uncertain) of ``softmax(z / max(T, 1e-6))``.

    Two-logit rows get p_uncertain = 0.0. A NaN logit makes every probability NaN.
    """
    t = F.greatest(_lit(temperature), F.lit(MIN_TEMPERATURE))
    z0, z1, z2 = logit_columns(logits)
    m = F.greatest(z0, z1, z2)
    e0 = F.exp((z0 - m) / t)
    e1 = F.exp((z1 - m) / t)
    e2 = F.exp((z2 - m) / t)
    s = e0 + e1 + F.coalesce(e2, F.lit(0.0))
    three = z2.isNotNull()
    return e0 / s, e1 / s, F.when(three, e2 / s).otherwise(F.when(s.isNotNull(), F.lit(0.0) * s))


def argmax3(p0: Column, p1: Column, p2: Column) -> Column:
    """First index of the largest probability; null when a probability is NaN or null."""
    bad = F.isnan(p0) | F.isnan(p1) | F.isnan(p2) | p0.isNull() | p1.isNull() | p2.isNull()
    return (
        F.when(bad, F.lit(None).cast("int"))
        .when((p0 >= p1) & (p0 >= p2), F.lit(0))
        .when(p1 >= p2, F.lit(1))
        .otherwise(F.lit(2))
    )


def max3(p0: Column, p1: Column, p2: Column) -> Column:
    return F.greatest(p0, p1, p2)


def triage_decision(p_urgent: Column, t_high=DEFAULT_T_HIGH, t_low=DEFAULT_T_LOW) -> Column:
    """2 (abstain) for NaN or null; else 1 when p <= t_low; else 0 when p >= t_high; else 2.

    The low rule is tested before the high one, so it wins when the thresholds cross.
    """
    return (
        F.when(p_urgent.isNull() | F.isnan(p_urgent), F.lit(2))
        .when(p_urgent <= _lit(t_low), F.lit(1))
        .when(p_urgent >= _lit(t_high), F.lit(0))
        .otherwise(F.lit(2))
    )


def decision_name(decision: Column) -> Column:
    return F.when(decision == 0, "urgent").when(decision == 1, "monitor").otherwise("uncertain")


def log_softmax_at(logits: Column, index: Column, temperature=1.0) -> Column:
    """log softmax(z / T) at class ``index`` (0-2) of a three-logit row."""
    t = F.greatest(_lit(temperature), F.lit(MIN_TEMPERATURE))
    z0, z1, z2 = logit_columns(logits)
    m = F.greatest(z0, z1, z2)
    lse = F.log(F.exp((z0 - m) / t) + F.exp((z1 - m) / t) + F.exp((z2 - m) / t))
    zy = F.when(index == 0, z0).when(index == 1, z1).otherwise(z2)
    return (zy - m) / t - lse


def round4(col: Column) -> Column:
    """Round half to even to four decimals."""
    return F.bround(col, 4)
