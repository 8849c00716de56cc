"""Images from tables and folders, against known pixels and Java's own image reader."""

from __future__ import annotations

import os
import struct
import tracemalloc
import uuid
import zlib
from pathlib import Path

import numpy as np
import pytest

from triageflow.operators import bootstrap as B


def _java_pixels(spark, content: bytes) -> np.ndarray | None:
    jvm = spark._jvm
    image = jvm.javax.imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(content))
    if image is None:
        return None
    bgr = jvm.java.awt.image.BufferedImage(image.getWidth(), image.getHeight(), 5)
    bgr.getGraphics().drawImage(image, 0, 0, None)
    pixels = np.frombuffer(bytes(bgr.getRaster().getDataBuffer().getData()), np.uint8)
    return pixels.reshape(image.getHeight(), image.getWidth(), 3)[..., ::-1].astype(np.float64)


@pytest.mark.parametrize("m", [1, 100, 100_000, 10_000_000])
def test_resampling_weights_follow_one_law_at_every_cell_size(m):
    draws = B.stratified_poisson(np.random.default_rng(0), np.array([m]), 4000)[0]
    assert draws.mean() == pytest.approx(m, abs=0.02 * m ** 0.5 + 0.01)
    assert draws.var() == pytest.approx(m, rel=0.05)
