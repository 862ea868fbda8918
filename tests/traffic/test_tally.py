"""Tests for assigning points to their nearest cluster centres."""

import numpy as np

from matinee.kernels import centres
from matinee.kernels.sparse import SparseRows


def test_tie_breaking_runs_only_for_equidistant_centres(monkeypatch):
    tie_mask_widths = []
    original_first_only = centres._first_only
    monkeypatch.setattr(
        centres,
        "_first_only",
        lambda mask: tie_mask_widths.append(mask.shape[1]) or original_first_only(mask),
    )
    points = SparseRows(np.arange(4), np.zeros(3, int), np.array([1.0, 2.0, 3.0]))
    totals = np.zeros((5, 3))
    centres.tally(
        totals, points, [np.array([[1.0], [3.0]]), np.array([[1.0], [2.0], [3.5]])]
    )
    assert totals.tolist() == [[3, 2, 1], [3, 1, 0], [1, 1, 0.25], [2, 1, 0], [3, 1, 0]]
    assert tie_mask_widths == [2]
