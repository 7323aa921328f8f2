"""Test the compression used to send co-rating tiles batched arrays instead of one row per user."""

import random

import numpy as np
import pytest

from reelrank.kernels.compact import deflated, decompress_array


@pytest.mark.parametrize(
    "numbers",
    [[], [0, 255], [-1, 3], [-(2**63), 2**63 - 1], [0.5, 4.0], [0.1, 1e300], [True]],
)
def test_array_compression_round_trips(numbers):
    array = np.array(numbers)
    assert decompress_array(deflated(array), array.dtype.str).tolist() == numbers
