"""Tests for optimizations that reduce the cost of each training pass. All offers and trees are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from farepick.functions.batches import to_binary_array, to_feature_major_matrix

N_OFFERS, N_FEATURES, N_BINS = 600, 6, 9


def test_scoring_reads_only_features_used_in_splits():
    offer_features = pa.array([[1.0, None], [2.0, 3.0]])
    history_features = to_binary_array(np.array([[4.0, 5.0], [6.0, -1.0]]))
    matrix = to_feature_major_matrix(
        pa.StructArray.from_arrays(
            [offer_features, history_features], ["own", "history"]
        ),
        np.array([1, 3, 4]),
        1,
    )
    np.testing.assert_array_equal(
        matrix, [[0, 0], [np.nan, 3], [0, 0], [5, np.nan], [np.nan, np.nan]]
    )
