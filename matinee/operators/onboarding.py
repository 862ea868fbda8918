"""Select movies for a new user to rate during onboarding."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

from matinee.operators.interactions import USER_MOVIE_KEYS
from matinee.operators.joins import skew_join
from matinee.sources.literals import create_small_dataframe
from matinee.sources.scratch import materialise

N_PICKS = 5
PICKS_SCHEMA = "rank int, movie_id bigint, title string, genres string, n_ratings bigint, n_added bigint, reached_pct double"


def greedy_max_coverage(
    ratings: DataFrame, catalogue: DataFrame, n_picks: int = N_PICKS
) -> DataFrame:
    """Greedily select rated catalogue movies to maximise user coverage. A movie covers every user who rated it.

    Each iteration selects the movie with the largest marginal gain, breaking ties by lowest id. The result achieves at
    least 63% of the optimal coverage. Each iteration scans only the ratings of uncovered users.
    """
    uncovered_ratings = ratings.select(*USER_MOVIE_KEYS)
    selected_rows = []
    n_covered = 0
    n_users = uncovered_ratings.select("user_id").distinct().count()
    counts = uncovered_ratings.groupBy("movie_id").agg(count("*").alias("n_ratings"))
    candidates = materialise(
        catalogue.select("movie_id", "title", "genres").join(counts, "movie_id")
    )
    gains = candidates.selectExpr("movie_id", "n_ratings AS n_added")
    for rank in range(1, n_picks + 1):
        scored_candidates = candidates.join(gains, "movie_id", "left").fillna(
            {"n_added": 0}
        )
        best_movie = scored_candidates.orderBy(desc("n_added"), "movie_id").first()
        if best_movie is None:
            break
        n_covered += best_movie.n_added
        selected_rows.append((rank, *best_movie, 100 * n_covered / n_users))
        if rank < n_picks:
            is_selected = col("movie_id") == best_movie.movie_id
            uncovered_ratings = materialise(
                skew_join(
                    uncovered_ratings,
                    uncovered_ratings.filter(is_selected),
                    "user_id",
                    "left_anti",
                )
            )
            candidates = candidates.filter(~is_selected)
            gains = uncovered_ratings.groupBy("movie_id").count().toDF(*gains.columns)
    return create_small_dataframe(ratings.sparkSession, PICKS_SCHEMA, selected_rows)
