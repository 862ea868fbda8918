"""User-to-recommender routing and request validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

HYBRID_MIN_RATINGS = 5

LIST_LENGTH = 10
MAX_LIST_LENGTH = 100
SEARCH_LENGTH = 5
MAX_SEARCH_LENGTH = 20

OK, NOT_FOUND, UNPROCESSABLE = 200, 404, 422


def route(count_col: str) -> Column:
    """Return 'popularity' for no ratings, 'content' for a few, and 'hybrid' for enough to find similar users."""
    return expr(f"""CASE WHEN {count_col} >= {HYBRID_MIN_RATINGS} THEN 'hybrid'
                 WHEN {count_col} > 0 THEN 'content'
                 ELSE 'popularity' END""")


def rater_routes(ratings: DataFrame) -> DataFrame:
    """Return (user_id, n_ratings, route) for every user with at least one rating."""
    return (
        ratings.groupBy("user_id")
        .agg(count("*").alias("n_ratings"))
        .withColumn("route", route("n_ratings"))
    )


def user_routes(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return (user_id, n_ratings, route) for the given users. Unknown users are treated as having no ratings."""
    counts = users.select("user_id").join(
        ratings.groupBy("user_id").count(), "user_id", "left"
    )
    return counts.selectExpr("user_id", "coalesce(count, 0) AS n_ratings").withColumn(
        "route", route("n_ratings")
    )


def require_list_length(n: int) -> None:
    """Raise `ValueError` if the list length is outside the supported range."""
    if not 1 <= n <= MAX_LIST_LENGTH:
        raise ValueError(f"A list must have 1 to {MAX_LIST_LENGTH} movies, not {n}.")


def check_requests(requests: DataFrame) -> DataFrame:
    """Fill in the default `n`, deduplicate requests, and add a rejection `reason` (null for valid requests)."""
    return (
        requests.selectExpr(
            "request_id",
            "endpoint",
            "user_id",
            "query_text",
            f"coalesce(n, IF(endpoint = 'search', {SEARCH_LENGTH}, {LIST_LENGTH})) AS n",
        )
        .distinct()
        .selectExpr(
            "*",
            f"""CASE WHEN endpoint NOT IN ('popular', 'user', 'movie', 'search') THEN 'unknown_endpoint'
                     WHEN n NOT BETWEEN 1 AND IF(endpoint = 'search', {MAX_SEARCH_LENGTH}, {MAX_LIST_LENGTH})
                         THEN 'n_out_of_range'
                     WHEN endpoint = 'user' AND user_id IS NULL THEN 'no_user'
                     WHEN endpoint IN ('movie', 'search') AND coalesce(query_text, '') = '' THEN 'no_query'
                END AS reason""",
        )
    )


def status_code(reason_col: str = "reason") -> Column:
    """Map a rejection reason to an HTTP status code. A null reason maps to 200."""
    return expr(f"""CASE WHEN {reason_col} IS NULL THEN {OK}
                 WHEN {reason_col} IN ('unknown_endpoint', 'no_match') THEN {NOT_FOUND}
                 ELSE {UNPROCESSABLE} END""")
