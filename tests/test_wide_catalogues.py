"""End-to-end query tests on a synthetic catalogue with over 1,000 modelled movies and over 2,000 genres."""

import numpy as np
import pytest

from matinee.queries import segments
from tests.support import to_pandas, write_tables

N_GENRES = 2_101


@pytest.fixture(scope="module")
def many_movies(tmp_path_factory) -> str:
    rng = np.random.default_rng(0)
    rating_matrix = (
        3
        + rng.normal(size=(900, 5)) @ rng.normal(size=(5, 1200)) / 3
        + rng.normal(size=(900, 1200)) / 2
    )
    user_ids, movie_ids = np.nonzero(
        rng.random(rating_matrix.shape) < 0.02 + 3 / np.arange(4, 1204)
    )
    return write_tables(
        tmp_path_factory.mktemp("movies"),
        ratings=zip(
            user_ids,
            movie_ids,
            np.clip(np.round(2 * rating_matrix[user_ids, movie_ids]) / 2, 0.5, 5),
            user_ids,
        ),
        movies=[
            (movie, f"Title ({1900 + movie % 97})", f"Kind{movie % 7}|Mood{movie % 11}")
            for movie in range(1200)
        ],
        user_tags=[],
        genome_scores=[],
        genome_tags=[],
    )


@pytest.fixture(scope="module")
def many_genres(tmp_path_factory) -> str:
    """Thirty movies, each with 70 unique genres and one shared genre. User U rates movie U as 2 and the next as 4."""
    genres = [
        "|".join(["All", *(f"Tag {movie}.{i}" for i in range(70))])
        for movie in range(30)
    ]
    ratings = [
        (user, (user + offset) % 30, 2.0 + 2 * offset, 0)
        for user in range(30)
        for offset in (0, 1)
    ]
    ratings += [(30, movie, 5.0, 0) for movie in (1, 2, 4)] + [
        (31, movie, 1.0, 0) for movie in range(9, 14)
    ]
    return write_tables(
        tmp_path_factory.mktemp("genres"),
        ratings=ratings,
        movies=[
            (movie, "Title", movie_genres) for movie, movie_genres in enumerate(genres)
        ],
        rating_feed=[],
        audience=[(user,) for user in range(33)],
    )


def test_profiles_cover_every_genre(spark, many_genres):
    profile = (
        to_pandas(segments.user_genre_profile(spark, many_genres))
        .set_index(["genre", "user_id"])
        .sort_index()
    )
    scaled = (
        to_pandas(segments.standardised_profile(spark, many_genres))
        .set_index(["genre", "user_id"])
        .sort_index()
    )
    assert len(profile) == len(scaled) == 32 * N_GENRES
    # Movie 0 is rated 2 by user 0 and 4 by user 29, so its genres have mean 3 and standard deviation sqrt(2 / 32).
    assert profile.loc["Tag 0.69"].loc[[0, 29, 5]].to_numpy().tolist() == [
        [1, 2],
        [1, 4],
        [0, 3],
    ]
    assert scaled.loc["Tag 0.69"].loc[[0, 29, 5]].to_numpy().tolist() == [
        [3, 0.25, -4],
        [3, 0.25, 4],
        [3, 0.25, 0],
    ]
