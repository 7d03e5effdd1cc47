from __future__ import annotations

import numpy as np
import pytest
from hypothesis import strategies as st
from counterweight.functions.probabilities import normalize_weights
from tests.helpers import balanced_accuracy, to_pandas

TIE_PRONE_VALUES = st.sampled_from([0.0, 0.1, 0.2, 0.3, 1 / 3, 0.5, 1.0])


@pytest.mark.parametrize(
    ("weights", "expected"),
    [
        ([2, 6], [0.25, 0.75]),
        ([-1, 3], [0, 1]),
        ([0, 0], [0.5, 0.5]),
        ([-1, -2], [0.5, 0.5]),
    ],
)
def test_normalizes_weights(weights, expected):
    assert normalize_weights(weights) == expected
