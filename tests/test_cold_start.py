"""Tests for cold start: content-based predictions for new movies and onboarding movie selection for new users."""

from hashlib import md5

import pytest
from matinee.operators.documents import movie_documents
from matinee.operators.onboarding import greedy_max_coverage
from matinee.plans.training import train_cold_movie_model
from matinee.queries.content import CLEAN_CATALOGUE_SQL
from tests.support import (
    create_dataframe,
    create_ratings_dataframe,
    collect_sorted_rows,
)


def test_greedy_selection_continues_at_zero_gain_until_candidates_are_exhausted(spark):
    ratings = create_ratings_dataframe(
        spark, [(1, 5, 3), (2, 5, 3), (1, 4, 3), (2, 3, 3), (3, 6, 3), (4, 99, 3)]
    )
    selected_movies = greedy_max_coverage(
        ratings,
        create_dataframe(
            spark, "movies", [(movie_id, "Title", "Drama") for movie_id in range(2, 7)]
        ),
    )
    expected = [(1, 5, 2, 50.0), (2, 6, 1, 75.0), (3, 3, 0, 75.0), (4, 4, 0, 75.0)]
    assert (
        collect_sorted_rows(
            selected_movies, "rank", "movie_id", "n_added", "reached_pct"
        )
        == expected
    )
