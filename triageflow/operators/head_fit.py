"""Fitting linear softmax heads: every pass is one Spark job over the rows of all heads.

Rows are first packed into blocks, matrices of features that train the same heads, and dealt out over
all cores. In a pass every core sums loss, gradient and validation counts of its blocks, so the driver sees
one number per coefficient and core, however many rows there are. There it
takes the next step by L-BFGS, scaled by each feature's mean square, for each head on its own.

With logits z = b + W x, the loss of a row is l = −Σ_c a_c log p_c, where
a_c = (1 − ε) w_y [c = y] + ε w_c / K (class weights w, label smoothing ε). Cross-entropy minimises
Σ l / Σ w_y; focal loss minimises the plain mean of (1 − p_y)^γ l. Both add (λ / 2) Σ W².
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triageflow.functions.probs import DEFAULT_T_HIGH, DEFAULT_T_LOW
from triageflow.session import ship_package

log = logging.getLogger(__name__)

K = 3
# Sums that a pass takes besides gradient and mean squares: loss, Σ w_y and rows of the training set,
# loss and Σ w_y of the validation set, and its rows by label, arg-max and decision.
_SCALARS = 5
_CELLS = K * K * 3


@dataclass(frozen=True)
class Loss:
    """``gamma`` None is cross-entropy; a number is focal loss with that exponent."""

    gamma: float | None = None
    smoothing: float = 0.1
    reg: float = 1e-4

    def rows(self, z: np.ndarray, y: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per row: its loss, the loss's derivative by the logits, and the class probabilities.

        ``z`` holds the logits, one line a class, as do derivative and probabilities.
        """
        z = z - z.max(axis=0)
        log_p = z - np.log(np.exp(z).sum(axis=0))
        p, at = np.exp(log_p), np.arange(len(y))
        a = np.repeat(self.smoothing * w[:, None] / K, len(y), axis=1)
        a[y, at] += (1 - self.smoothing) * w[y]
        loss, slope = -(a * log_p).sum(axis=0), a.sum(axis=0) * p - a
        if self.gamma:
            own = p[y, at]
            rest = np.maximum(1 - own, 1e-300)
            pull = self.gamma * rest ** (self.gamma - 1) * own * loss
            slope = rest ** self.gamma * slope + pull * p
            slope[y, at] -= pull
            loss = rest ** self.gamma * loss
        return loss, slope, p


@dataclass
class Pass:
    """One accepted step: the objective, and metrics of the validation rows if there are any."""

    number: int
    theta: np.ndarray
    objective: float
    metrics: dict[str, float]


@dataclass
class Head:
    """A head being fitted: its accepted passes and what L-BFGS remembers."""

    theta: np.ndarray
    n_train: int = 0
    value: float = np.inf
    slope: np.ndarray | None = None
    scale: np.ndarray | None = None
    direction: np.ndarray | None = None
    step: float = 1.0
    settled: bool = False
    moves: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    passes: list[Pass] = field(default_factory=list)

    @property
    def trial(self) -> np.ndarray:
        return self.theta if self.direction is None else self.theta + self.step * self.direction

    def take(self, value: float, slope: np.ndarray, metrics: dict[str, float], tol: float) -> None:
        """Accept the trial point if the objective fell enough, else halve the step."""
        if self.direction is not None:
            fall = 1e-4 * self.step * float((self.slope * self.direction).sum())
            if not value <= self.value + fall + 1e-14 * abs(self.value):
                self.step /= 2
                self.settled = self.step < 1e-12
                return
            moved, turned = self.step * self.direction, slope - self.slope
            if (moved * turned).sum() > 1e-14:
                self.moves = [*self.moves[-19:], (moved, turned)]
        self.theta, self.value, self.slope, self.step = self.trial, value, slope, 1.0
        self.passes.append(Pass(len(self.passes), self.theta, value, metrics))
        self.settled = float(abs(slope).max()) <= tol
        self.direction = -self._towards(slope)

    def _towards(self, slope: np.ndarray) -> np.ndarray:
        q, used = slope.copy(), []
        for moved, turned in reversed(self.moves):
            share = (moved * q).sum() / (moved * turned).sum()
            q -= share * turned
            used.append(share)
        q = q / self.scale
        if self.moves:
            moved, turned = self.moves[-1]
            q *= (moved * turned).sum() / (turned * turned / self.scale).sum()
        for (moved, turned), share in zip(self.moves, reversed(used), strict=True):
            q += moved * (share - (turned * q).sum() / (moved * turned).sum())
        return q


_BLOCK = "heads array<string>, x binary, y binary, held binary"


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of the rows (heads, x, y, held) of a batch that belong to the same heads."""
    for batch in batches:
        if not len(batch):
            continue
        numbers: dict[tuple, int] = {}
        code = np.array([numbers.setdefault(tuple(heads), len(numbers)) for heads in batch.column(0).to_pylist()])
        x = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
        columns = [x, batch.column(2).to_numpy(), batch.column(3).to_numpy(zero_copy_only=False)]
        blocks = [[c[code == k].tobytes() for c in columns] for k in numbers.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([list(heads) for heads in numbers], pa.list_(pa.string())), *[pa.array(c, pa.binary()) for c in zip(*blocks, strict=True)]],
            ["heads", "x", "y", "held"])


def _partial_sums(loss: Loss, points: dict[str, np.ndarray], weights: dict[str, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for heads, *block in (row for batch in batches for row in zip(*batch.columns, strict=True)):
            x, y, held = (np.frombuffer(c.as_buffer(), kind) for c, kind in zip(block, (np.float64, np.int64, np.bool_), strict=True))
            names = [name for name in heads.as_py() if name in points]
            if not names:
                continue
            # One product gives the logits of all heads, and one their gradients.
            x, theta, taught = x.reshape(len(y), -1), np.concatenate([points[name] for name in names]), ~held
            logits = (theta[:, 1:] @ x.T + theta[:, :1]).reshape(len(names), K, len(y))
            found = [loss.rows(z, y, weights[name]) for name, z in zip(names, logits, strict=True)]
            slopes = np.concatenate([slope for _, slope, _ in found])
            if held.any():
                x, slopes = x[taught], slopes[:, taught]
            squares, slopes = np.einsum("ij,ij->j", x, x), np.column_stack([slopes.sum(axis=1), slopes @ x])
            for i, (name, (value, _, p)) in enumerate(zip(names, found, strict=True)):
                w = weights[name]
                cells = np.zeros(_CELLS)
                if len(x) < len(y):
                    decision = np.where(p[0] >= DEFAULT_T_HIGH, 0, np.where(p[0] <= DEFAULT_T_LOW, 1, 2))
                    cells = np.bincount(((y * K + p.argmax(axis=0)) * 3 + decision)[held], minlength=_CELLS)
                part = np.concatenate([
                    [value[taught].sum(), w[y[taught]].sum(), len(x), value[held].sum(), w[y[held]].sum()],
                    cells, squares, slopes[i * K:(i + 1) * K].ravel(),
                ])
                sums[name] = sums[name] + part if name in sums else part
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64()))],
            ["backbone", "sums"],
        )
    return run


def _validation(cells: np.ndarray, loss: float) -> dict[str, float]:
    """Metrics of validation rows from their counts by label, arg-max and triage decision."""
    n = cells.sum()
    if not n:
        return {}
    table, urgent, other = cells.sum(axis=2), cells[0].sum(axis=0), cells[1:].sum(axis=(0, 1))
    hits, sizes = np.diag(table), table.sum(axis=0) + table.sum(axis=1)
    return {
        "val_loss": loss, "val_accuracy": hits.sum() / n,
        "val_macro_f1": float(np.mean(2 * hits[sizes > 0] / sizes[sizes > 0])),
        "val_sensitivity": urgent[0] / urgent.sum() if urgent.sum() else 0.0,
        "val_specificity": other[1:].sum() / other.sum() if other.sum() else 0.0,
        "val_abstain_rate": cells[..., 2].sum() / n,
    }


def fit_heads(rows: DataFrame, weights: DataFrame, loss: Loss, vec: str = "feature", max_passes: int = 500,
              tol: float = 5e-6, must_settle: bool = True) -> dict[str, Head]:
    """Fit one head per backbone; rows need backbone, ``vec`` (array of numbers) and label (0-2).

    An optional array column ``trains`` names the heads that a row trains, in place of its backbone.
    Rows whose optional column ``held`` is true only validate. A head settles when no partial
    derivative exceeds ``tol``. Passes stop at ``max_passes``: an unsettled head is then an error,
    unless ``must_settle`` is false, as in training for a given number of epochs.
    """
    ship_package(rows.sparkSession)
    held = F.coalesce(F.col("held"), F.lit(False)) if "held" in rows.columns else F.lit(False)
    name = "trains" if "trains" in rows.columns else "backbone"
    kept = rows.select((F.col(name) if name == "trains" else F.array(name)).alias("heads"), F.col(vec).cast("array<double>").alias("x"),
                       F.col("label").cast("long").alias("y"), held.alias("held")).where(F.size("heads") > 0)
    dealt = kept.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    if name == "trains":
        # Rows that train the same heads lie together, so that their blocks are large.
        dealt = dealt.sortWithinPartitions("heads")
    blocks = dealt.mapInArrow(_packed, _BLOCK).persist()
    by_class: dict[str, np.ndarray] = {}
    for r in weights.select("backbone", "class_index", "weight").collect():
        by_class.setdefault(r.backbone, np.ones(K))[r.class_index] = r.weight
    width = (F.length("x") / F.length("y")).cast("int")
    widths = blocks.select(F.explode("heads").alias("backbone"), width.alias("width")).groupBy("backbone").agg(F.max("width")).collect()
    heads = {name: Head(np.zeros((K, 1 + width))) for name, width in widths}
    try:
        while any(not h.settled and len(h.passes) < max_passes for h in heads.values()):
            points = {name: h.trial for name, h in heads.items() if not h.settled and len(h.passes) < max_passes}
            parts = blocks.mapInArrow(_partial_sums(loss, points, by_class), "backbone string, sums array<double>")
            found = {name: np.zeros(_SCALARS + _CELLS + (K + 1) * points[name].shape[1] - 1) for name in points}
            for name, sums in parts.collect():
                found[name] += sums
            for name, total in found.items():
                _advance(name, heads[name], total, loss, tol)
    finally:
        blocks.unpersist()
    unsettled = [name for name, h in heads.items() if not h.settled]
    if unsettled and must_settle:
        raise RuntimeError(f"heads not settled after {max_passes} passes: {', '.join(unsettled)}")
    return heads


def _advance(name: str, head: Head, total: np.ndarray, loss: Loss, tol: float) -> None:
    value, weight, n, held_value, held_weight = total[:_SCALARS]
    if not n:
        head.settled = True
        return
    cells, rest = np.split(total[_SCALARS:], [_CELLS])
    theta, width = head.trial, head.theta.shape[1] - 1
    size = weight if loss.gamma is None else n
    if head.scale is None:
        head.n_train = int(n)
        head.scale = np.concatenate([[1.0], rest[:width] / n]) / 4 * weight / size + loss.reg
    slope = rest[width:].reshape(K, -1) / size
    slope[:, 1:] += loss.reg * theta[:, 1:]
    objective = value / size + loss.reg / 2 * float((theta[:, 1:] ** 2).sum())
    held_rows = cells.sum()
    held_size = held_weight if loss.gamma is None else held_rows
    metrics = _validation(cells.reshape(K, K, 3), held_value / held_size if held_rows else np.nan)
    before = len(head.passes)
    head.take(objective, slope, metrics, tol)
    if len(head.passes) > before:
        log.info("head %s pass %d: objective %.8f %s", name, before, objective, metrics)


def best_pass(head: Head) -> Pass:
    """The pass with the highest urgent sensitivity, then macro F1, then the earliest."""
    return max(head.passes, key=lambda p: (p.metrics["val_sensitivity"], p.metrics["val_macro_f1"], -p.number))
