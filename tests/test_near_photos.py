"""Near copies of photos against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from pyspark.sql import DataFrame
from triageflow.operators import near_photos as N


def test_grid_means_weigh_pixels_by_area():
    rgb = np.random.default_rng(1).random((11, 5, 3))
    fine = np.repeat(np.repeat(rgb, 8, 0), 8, 1).reshape(8, 11, 8, 5, 3).mean((1, 3)) * 255
    np.testing.assert_allclose(N.grid_means(rgb), fine.ravel())
