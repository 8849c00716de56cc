"""Photos that are re-encoded or resized copies of another, found by the mean colours of an 8 x 8 grid.

The distance of two photos is the mean absolute difference of their 192 means (0 to 255). Sums of the
means with weights of at most 1, divided by 192, differ by no more than that distance. A few such
sums place every photo in a cell, and near photos lie in the same or in neighbouring cells.

Large groups of copies are thinned before photos are compared in pairs: in one pass over each cell by
path, a photo within ``THIN`` of an earlier one that stayed is a copy of it and leaves. What stays is
compared within ``NEAR + THIN``, so a photo whose near copy has left still meets the one it left for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triageflow.operators.images import decoded_pixels
from triageflow.session import cut_lineage, ship_package
from triageflow.sources.image_files import decode_images

GRID = 8
# Every photo with a copy at this distance is found.
NEAR = 3.0
THIN = 0.9
# Slack for rounding; no pair further apart than NEAR + THIN + SLACK is reported.
SLACK = 0.05
# Width of a cell along each sum.
WIDTH = 24.0


def _weights() -> np.ndarray:
    """Brightness, halves, quarters, middle against edge (both ways), and red against blue: (7, 192)."""
    half = np.repeat([1.0, -1.0], GRID // 2)
    middle = np.where(np.abs(np.arange(GRID) - (GRID - 1) / 2) < GRID / 4, 1.0, -1.0)
    one, grey = np.ones(GRID), np.ones(3)
    shapes = [(one, one, grey), (half, one, grey), (one, half, grey), (half, half, grey), (middle, one, grey),
              (one, middle, grey), (one, one, np.array([1.0, 0.0, -1.0]))]
    return np.stack([np.einsum("i,j,k->ijk", *shape).ravel() for shape in shapes])


WEIGHTS = _weights()


def _shares(pixels: int) -> np.ndarray:
    """(GRID, pixels): how much of each grid cell a pixel covers, by length."""
    edges = np.arange(GRID + 1) * pixels / GRID
    at = np.arange(pixels)
    covered = np.minimum(edges[1:, None], at + 1) - np.maximum(edges[:-1, None], at)
    return np.clip(covered, 0, None) * GRID / pixels


def grid_means(rgb: np.ndarray) -> np.ndarray:
    """Mean red, green and blue (0 to 255) of each grid cell of an image with values in [0, 1]."""
    return np.einsum("iy,yxc,jx->ijc", _shares(rgb.shape[0]), rgb * 255.0, _shares(rgb.shape[1]), optimize=True).ravel()


def _measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for path, rgb in decoded_pixels([pdf]):
            means = grid_means(rgb)
            sums = WEIGHTS @ means / means.size
            rows.append((path, np.floor(sums / WIDTH).astype(np.int32), sums, means))
        yield pd.DataFrame(rows, columns=["path", "cell", "sums", "means"])


def _thinned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``near_of`` of rows sorted by cell and path that lie within THIN of an earlier row of the cell."""
    cell, names, kept = None, [], np.empty((0, WEIGHTS.shape[1]))
    for pdf in batches:
        near_of = []
        for path, place, means in zip(pdf["path"], pdf["cell"], pdf["means"], strict=True):
            if cell != tuple(place):
                cell, names = tuple(place), []
            gaps = np.abs(kept[:len(names)] - means).mean(1)
            if len(gaps) and gaps.min() <= THIN:
                near_of.append(names[int(gaps.argmin())])
                continue
            near_of.append(None)
            if len(names) == len(kept):
                kept = np.concatenate([kept, np.empty((max(64, len(kept)), kept.shape[1]))])
            kept[len(names)] = means
            names.append(path)
        yield pdf.assign(near_of=pd.Series(near_of, index=pdf.index, dtype=object))


def near_duplicate_photos(files: DataFrame) -> DataFrame:
    """(path, near_of) of every photo with a near copy at a smaller path; files that are no images are left out."""
    ship_package(files.sparkSession)
    photos = "path string, cell array<int>, sums array<double>, means array<double>"
    # Ranges are cut by sampling, so the photos they are cut from must not change.
    measured = cut_lineage(decode_images(files).mapInPandas(_measured, photos))
    ranged = measured.repartitionByRange("cell", "path").sortWithinPartitions("cell", "path")
    rows = cut_lineage(ranged.mapInPandas(_thinned, f"{photos}, near_of string"))
    stayed = rows.where("near_of is null")

    reach = NEAR + THIN + SLACK
    later = stayed.select(F.col("path").alias("later"), F.col("sums").alias("later_sums"), F.col("means").alias("later_means"))
    for i in range(len(WEIGHTS)):
        low, high = (F.floor((F.col("later_sums")[i] + F.lit(d)) / WIDTH).cast("int") for d in (-reach, reach))
        later = later.withColumn(f"c{i}", F.explode(F.sequence(low, high)))
    later = later.withColumn("cell", F.array(*[f"c{i}" for i in range(len(WEIGHTS))]))
    pairs = stayed.select("cell", "path", "sums", "means").join(later, "cell").where(F.col("path") < F.col("later"))
    for i in range(len(WEIGHTS)):
        pairs = pairs.where(F.abs(F.col("sums")[i] - F.col("later_sums")[i]) <= reach)
    gap = F.aggregate(F.zip_with("means", "later_means", lambda a, b: F.abs(a - b)), F.lit(0.0), lambda s, v: s + v)
    found = pairs.where(gap / WEIGHTS.shape[1] <= reach).groupBy("later").agg(F.min("path").alias("near_of"))
    return rows.where("near_of is not null").select("path", "near_of").union(found)
