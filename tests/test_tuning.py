"""Tests for hyperparameter tuning, which must not use the test set. The two user groups and their movies are synthetic."""

from hashlib import md5

import pytest
from matinee.plans.tuning import tune_cold_movie_model, tune_engagement_model
from matinee.sources.tables import Tables


def is_sampled(*key) -> bool:
    return int(md5(":".join(map(str, key)).encode()).hexdigest()[:8], 16) / 2**32 < 0.2


@pytest.mark.parametrize("ridges", [[], [0.1, 0.0]])
@pytest.mark.parametrize("job", [tune_engagement_model, tune_cold_movie_model])
def test_invalid_ridge_grid_fails_fast(spark, tmp_path, out, job, ridges):
    with pytest.raises(ValueError, match="must be positive"):
        job(Tables(spark, tmp_path), out, ridges)
