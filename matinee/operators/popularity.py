"""Popularity-based recommendations for cold-start users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from matinee.functions.columns import ranking_order, parse_exprs
from matinee.operators.joins import with_group_totals
from matinee.operators.profiling import movie_totals
from matinee.operators.ranking import top_overall, top_per_group, with_row_number

PRIOR_QUANTILE = 0.5
MIN_PAGE_SIZE = 64


def weighted_scores(
    totals: DataFrame,
    movies: DataFrame,
    by: Sequence[str] = (),
    prior_quantile: float = PRIOR_QUANTILE,
) -> DataFrame:
    """Compute the Bayesian weighted rating of each catalogue movie in `movie_totals`, overall or per group.

    Ratings are shrunk towards the mean, using the vote count at `prior_quantile` as the prior weight, so a few high
    ratings cannot put a movie at the top. Movies missing from the catalogue affect the prior but are not returned.
    """
    prior = totals.groupBy(*by).agg(
        *parse_exprs(
            f"percentile(vote_count, {prior_quantile}) AS prior_votes",
            "sum(rating_sum) / sum(vote_count) AS prior_mean",
        )
    )
    return (
        with_group_totals(totals, prior, by)
        .join(movies, "movie_id")
        .selectExpr(
            *by,
            "movie_id",
            "title",
            "genres",
            "vote_count",
            "rating_sum / vote_count AS avg_rating",
            "(rating_sum + prior_votes * prior_mean) / (vote_count + prior_votes) AS weighted_score",
        )
    )


def popularity_ranking(
    ratings: DataFrame, movies: DataFrame, prior_quantile: float = PRIOR_QUANTILE
) -> DataFrame:
    """Return every rated catalogue movie with its weighted score and 1-based `rank`."""
    scores = weighted_scores(
        movie_totals(ratings), movies, prior_quantile=prior_quantile
    )
    ranked = with_row_number(scores, ranking_order("weighted_score"), "rank", first=1)
    return ranked.select(
        "movie_id",
        "rank",
        "title",
        "genres",
        "vote_count",
        "avg_rating",
        "weighted_score",
    )


def most_popular(
    ratings: DataFrame, movies: DataFrame, n: int = 10, exclude: DataFrame | None = None
) -> DataFrame:
    """Return the top `n` movies by weighted score, ranked from 1, omitting the movie ids in `exclude`."""
    scores = weighted_scores(movie_totals(ratings), movies)
    if exclude is not None:
        scores = scores.join(exclude, "movie_id", "left_anti")
    return top_overall(scores, ranking_order("weighted_score"), n).select(
        "rank", *scores.columns
    )


def most_popular_within(
    ratings: DataFrame, movies: DataFrame, group_col: str, n: int = 10
) -> DataFrame:
    """Return the `n` most popular movies for each value of `group_col` in the ratings, using a prior per group."""
    scores = weighted_scores(movie_totals(ratings, [group_col]), movies, [group_col])
    return top_per_group(scores, [group_col], ranking_order("weighted_score"), n)


def most_popular_unrated(
    users: DataFrame, ratings: DataFrame, ranking: DataFrame, n: int = 10
) -> DataFrame:
    """Return each user's top `n` unrated movies from a (movie_id, rank) `ranking`, joined to its movie details.

    The ranking is split into pages of at least `n` positions. A page with no rated movies is enough to fill a user's
    list, so only the first page, pages with a rated movie and the page after each are checked. Cost scales with the
    number of ratings rather than users times movies, and no group is larger than a page.
    """
    page_size = max(n, MIN_PAGE_SIZE)
    positions = ranking.selectExpr("* EXCEPT (rank)", "rank - 1 AS place").drop(
        "vote_count", "avg_rating"
    )
    rated = ratings.join(users, "user_id", "left_semi").join(positions, "movie_id")
    current_and_next_page_expr = f"stack(2, place div {page_size}, place, place div {page_size} + 1, NULL) AS (page, place)"
    page_entries = rated.selectExpr("user_id", current_and_next_page_expr)
    candidate_pages = (
        page_entries.unionByName(
            users.selectExpr("user_id", "0L AS page"), allowMissingColumns=True
        )
        .groupBy("user_id", "page")
        .agg(collect_list("place").alias("taken"))
        .filter(f"size(taken) < {page_size}")
    )
    top_positions_expr = f"sequence(page * {page_size}, page * {page_size} + least({page_size}, size(taken) + {n}) - 1)"
    unrated = candidate_pages.selectExpr(
        "user_id",
        f"explode(slice(array_except({top_positions_expr}, taken), 1, {n})) AS place",
    )
    return (
        top_per_group(unrated, ["user_id"], ["place"], n)
        .join(positions, "place")
        .select("user_id", "rank", *positions.drop("place").columns)
    )
