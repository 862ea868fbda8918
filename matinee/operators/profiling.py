"""Exploratory statistics of ratings and the catalogue.

Every operator first aggregates the ratings to one row per value, movie, user or month, so skewed movies and users are
partially aggregated before any shuffle. Exact percentiles are computed only over these counts: n rows yield at most
sqrt(2n) distinct counts, which bounds the aggregation state of `percentile`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from matinee.functions.columns import RANKING_DECIMALS, ranking_order, parse_exprs
from matinee.functions.ratings import LIKED_RATING, is_valid_rating
from matinee.functions.text import NO_GENRES, split_genres, strip_white_space
from matinee.functions.time import month_label, month_start, utc_date
from matinee.operators.histograms import histogram
from matinee.operators.joins import union_by_name, with_totals
from matinee.operators.ranking import top_overall, with_row_number, with_running_count

SIDES = ("user", "movie")
# 2**14 registers give a standard error of 0.8% in at most 16 kB per sketch.
SKETCH_PRECISION = 14


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Return (rating, n_ratings, n_up_to, cumulative_share) for each distinct rating value."""
    counts = ratings.groupBy("rating").agg(count("*").alias("n_ratings"))
    cumulative = with_running_count(counts, ["rating"], "n_ratings", "n_up_to")
    return cumulative.withColumn(
        "cumulative_share", col("n_up_to") / cumulative.agg(F.max("n_up_to")).scalar()
    )


def rating_summary(distribution: DataFrame) -> DataFrame:
    """Compute one row of exact summary statistics from the rating distribution."""
    totals = distribution.selectExpr(
        "sum(n_ratings) AS total", "sum(rating * n_ratings) / sum(n_ratings) AS mean"
    )
    return with_totals(distribution, totals).agg(
        *parse_exprs(
            "coalesce(max(total), 0) AS n_ratings",
            "max(mean) AS mean_rating",
            """(min(rating) FILTER (WHERE 2 * n_up_to >= total) + min(rating) FILTER (WHERE 2 * n_up_to > total)) / 2
               AS median_rating""",
            "sqrt(try_divide(sum(n_ratings * pow(rating - mean, 2)), max(total) - 1)) AS std_rating",
            "min_by(rating, struct(-n_ratings, rating)) AS mode_rating",
            f"100 * sum(IF(rating >= {LIKED_RATING}, n_ratings, 0)) / max(total) AS liked_pct",
        ),
        (count_if(~is_valid_rating()) == 0).alias("in_range"),
    )


def movie_totals(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate to (by..., movie_id, vote_count, rating_sum). Totals are additive, so they can be merged and updated."""
    return ratings.groupBy(*by, "movie_id").agg(
        *parse_exprs("count(*) AS vote_count", "sum(rating) AS rating_sum")
    )


def title_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate to (title, n_ratings, avg_rating), combining movies that share a title."""
    return (
        movie_totals(ratings)
        .join(movies, "movie_id")
        .groupBy("title")
        .agg(
            *parse_exprs(
                "sum(vote_count) AS n_ratings",
                "sum(rating_sum) / sum(vote_count) AS avg_rating",
            )
        )
    )


def most_rated_titles(titles: DataFrame, n: int = 20) -> DataFrame:
    """Return the top `n` rows of `title_totals` by rating count."""
    return top_overall(titles, [desc("n_ratings"), "title"], n).select(
        "rank", *titles.columns
    )


def highest_rated_titles(
    titles: DataFrame, n: int = 20, vote_quantile: float = 0.7
) -> DataFrame:
    """Return the top `n` rows of `title_totals` by average rating, among those whose count reaches `vote_quantile`."""
    threshold = titles.selectExpr(
        f"round(percentile(n_ratings, {vote_quantile}), {RANKING_DECIMALS}) AS min_votes"
    )
    eligible = with_totals(titles, threshold).filter("n_ratings >= min_votes")
    return top_overall(eligible, ranking_order("avg_rating", "title"), n).select(
        "rank", *eligible.columns
    )


def genre_frequency(movies: DataFrame) -> DataFrame:
    """(genre, n_movies, rank), most frequent first."""
    counts = (
        movies.select(explode(split_genres("genres")).alias("piece"))
        .groupBy(strip_white_space("piece").alias("genre"))
        .agg(count("*").alias("n_movies"))
        .filter(col("genre") != NO_GENRES)
    )
    ranked = with_row_number(counts, [desc("n_movies"), "genre"], "rank", first=1)
    return ranked.selectExpr("genre", "n_movies", "int(rank) AS rank")


def activity_counts(ratings: DataFrame) -> DataFrame:
    """Return (side, id, n_ratings) for each user and movie with at least one rating."""
    return union_by_name(
        ratings.groupBy(f"{side}_id")
        .count()
        .selectExpr(f"'{side}' AS side", f"{side}_id AS id", "count AS n_ratings")
        for side in SIDES
    )


def activity_summary(counts: DataFrame) -> DataFrame:
    """Compute cold-start and long-tail statistics from `activity_counts`, grouped by `side`."""
    return counts.groupBy("side").agg(
        *parse_exprs(
            "count(*) AS n_ids",
            "min(n_ratings) AS min_ratings",
            "percentile(n_ratings, array(0.5, 0.75))[0] AS median_ratings",
            "avg(n_ratings) AS mean_ratings",
            "percentile(n_ratings, array(0.5, 0.75))[1] AS p75_ratings",
            "max(n_ratings) AS max_ratings",
            "count_if(n_ratings = 1) AS n_single",
            "100 * count_if(n_ratings = 1) / count(*) AS single_pct",
            "100 * count_if(n_ratings < 20) / count(*) AS under_20_pct",
        )
    )


def activity_histogram(counts: DataFrame, bins: int = 50) -> DataFrame:
    """Build a histogram of ratings per id from `activity_counts`, grouped by `side`."""
    return histogram(counts, "n_ratings", bins, count="n_ids", by=["side"])


def approx_activity_quantiles(
    counts: DataFrame,
    percentiles: Sequence[int] = (50, 70, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles as (side, pct, n_ratings), using a mergeable sketch with rank error at most 1/`accuracy`."""
    estimates = percentile_approx(
        "n_ratings", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        counts.groupBy("side")
        .agg(lit(list(percentiles)).alias("pct"), estimates.alias("n_ratings"))
        .selectExpr("side", "inline(arrays_zip(pct, n_ratings))")
    )


def matrix_sparsity(counts: DataFrame) -> DataFrame:
    """Return one row with the shape, density and sparsity of the user-movie matrix, from `activity_counts`."""
    return (
        counts.selectExpr(
            "coalesce(sum(n_ratings) FILTER (WHERE side = 'user'), 0) AS n_ratings",
            "count_if(side = 'user') AS n_users",
            "count_if(side = 'movie') AS n_movies",
        )
        .selectExpr("*", "try_divide(n_ratings, double(n_users) * n_movies) AS density")
        .selectExpr("*", "1 - density AS sparsity")
    )


def monthly_activity(ratings: DataFrame) -> DataFrame:
    """Return (year_month, n_ratings, is_busiest) for each UTC month with ratings. Ties for busiest go to the earliest."""
    months = ratings.groupBy(month_start(utc_date("ts")).alias("month")).agg(
        count("*").alias("n_ratings")
    )
    busiest = months.selectExpr("min_by(month, struct(-n_ratings, month)) AS busiest")
    return with_totals(months, busiest).select(
        month_label("month").alias("year_month"),
        "n_ratings",
        expr("month <=> busiest AS is_busiest"),
    )


def activity_span(months: DataFrame) -> DataFrame:
    """Return one row with the first, last and busiest month of `monthly_activity`."""
    return months.selectExpr(
        "min(year_month) AS first_month",
        "max(year_month) AS last_month",
        "max(year_month) FILTER (WHERE is_busiest) AS busiest_month",
        "max(n_ratings) AS busiest_month_ratings",
    )


def approx_sparsity_by_month(ratings: DataFrame) -> DataFrame:
    """Estimate the matrix shape and density at each month end by merging monthly HyperLogLog sketches built in one pass."""
    months = ratings.groupBy(month_start(utc_date("ts")).alias("month")).agg(
        count("*").alias("added"),
        hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users"),
        hll_sketch_agg("movie_id", SKETCH_PRECISION).alias("movies"),
    )
    cumulative_window = Window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return months.select(
        month_label("month").alias("year_month"),
        F.sum("added").over(cumulative_window).alias("n_ratings"),
        hll_sketch_estimate(hll_union_agg("users").over(cumulative_window)).alias(
            "n_users"
        ),
        hll_sketch_estimate(hll_union_agg("movies").over(cumulative_window)).alias(
            "n_movies"
        ),
    ).selectExpr("*", "n_ratings / (double(n_users) * n_movies) AS density")
