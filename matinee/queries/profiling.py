"""Data profiling and quality queries for the source tables."""

from pyspark.sql import DataFrame, SparkSession

from matinee.functions.text import WHITE_SPACE_CODES
from matinee.operators import profiling, quality
from matinee.plans.exploration import PROFILED_TABLES, explore
from matinee.queries.runs import run_job
from matinee.sources.tables import Tables

WHITE_SPACE_SQL = " || ".join(f"chr({code})" for code in WHITE_SPACE_CODES)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source table's size, duplicate rows, column types and nulls."""
    tables = Tables(spark, data_dir)
    return quality.table_profile({name: tables[name] for name in PROFILED_TABLES})


def domain_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range ratings, movies without genres, and rows whose movie ID is not in the catalogue."""
    tables = Tables(spark, data_dir)
    return quality.domain_checks(**{name: tables[name] for name in PROFILED_TABLES})


DOMAIN_CHECKS_SQL = """
SELECT check_name, count(*) AS n_checked, count(*) FILTER (failed) AS n_failed,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM (
    SELECT 'ratings_range' AS check_name, (rating BETWEEN 0.5 AND 5) IS NOT TRUE AS failed, rating FROM ratings
    UNION ALL SELECT 'feed_range', (rating BETWEEN 0.5 AND 5) IS NOT TRUE, rating FROM rating_feed
    UNION ALL SELECT 'no_genre', genres = '(no genres listed)', NULL FROM movies
    UNION ALL SELECT 'ratings_unlisted', movie_id NOT IN (SELECT movie_id FROM movies), NULL FROM ratings
    UNION ALL SELECT 'tags_unlisted', movie_id NOT IN (SELECT movie_id FROM movies), NULL FROM user_tags
    UNION ALL SELECT 'links_unlisted', movie_id NOT IN (SELECT movie_id FROM movies), NULL FROM movie_links)
GROUP BY check_name"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and cumulative distribution of rating values."""
    return profiling.rating_distribution(Tables(spark, data_dir)["ratings"]).drop(
        "n_up_to"
    )


RATING_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS n_ratings, sum(count(*)) OVER (ORDER BY rating) / sum(count(*)) OVER () AS cumulative_share
FROM ratings GROUP BY rating"""


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, median, standard deviation and mode of the ratings, and the percentage of likes."""
    return profiling.rating_summary(
        profiling.rating_distribution(Tables(spark, data_dir)["ratings"])
    )


RATING_SUMMARY_SQL = """
SELECT count(*) AS n_ratings, avg(rating) AS mean_rating, median(rating) AS median_rating,
       stddev_samp(rating) AS std_rating,
       (SELECT rating FROM ratings GROUP BY rating ORDER BY count(*) DESC, rating LIMIT 1) AS mode_rating,
       100 * avg((rating >= 4)::INT) AS liked_pct, bool_and(rating BETWEEN 0.5 AND 5) AS in_range
FROM ratings"""

TITLE_TOTALS_SQL = """
SELECT title, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM ratings JOIN movies USING (movie_id) GROUP BY title"""


def most_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 titles with the most ratings."""
    tables = Tables(spark, data_dir)
    return profiling.most_rated_titles(
        profiling.title_totals(tables["ratings"], tables["movies"])
    )


MOST_RATED_TITLES_SQL = f"""
SELECT row_number() OVER (ORDER BY n_ratings DESC, title)::INT AS rank, *
FROM ({TITLE_TOTALS_SQL}) QUALIFY rank <= 20"""


def highest_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-rated titles among the top 30% by rating count."""
    tables = Tables(spark, data_dir)
    return profiling.highest_rated_titles(
        profiling.title_totals(tables["ratings"], tables["movies"])
    )


HIGHEST_RATED_TITLES_SQL = f"""
SELECT row_number() OVER (ORDER BY round(avg_rating, 9) DESC, title)::INT AS rank, *
FROM (SELECT *, round(quantile_cont(n_ratings, 0.7) OVER (), 9) AS min_votes FROM ({TITLE_TOTALS_SQL}))
WHERE n_ratings >= min_votes QUALIFY rank <= 20"""


def genre_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each genre in the catalogue."""
    return profiling.genre_frequency(Tables(spark, data_dir)["movies"])


GENRE_FREQUENCY_SQL = f"""
SELECT genre, count(*) AS n_movies, row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS rank
FROM (SELECT trim(unnest(string_split(genres, '|')), {WHITE_SPACE_SQL}) AS genre FROM movies)
WHERE genre != '(no genres listed)' GROUP BY genre"""

ACTIVITY_COUNTS_SQL = """
SELECT 'user' AS side, count(*) AS n FROM ratings GROUP BY user_id
UNION ALL SELECT 'movie', count(*) FROM ratings GROUP BY movie_id"""


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rating counts per user and per movie to quantify cold start and the long tail."""
    return profiling.activity_summary(_activity_counts(spark, data_dir))


ACTIVITY_SUMMARY_SQL = f"""
SELECT side, count(*) AS n_ids, min(n) AS min_ratings, median(n) AS median_ratings, avg(n) AS mean_ratings,
       quantile_cont(n, 0.75) AS p75_ratings, max(n) AS max_ratings, count(*) FILTER (n = 1) AS n_single,
       100 * avg((n = 1)::INT) AS single_pct, 100 * avg((n < 20)::INT) AS under_20_pct
FROM ({ACTIVITY_COUNTS_SQL}) GROUP BY side"""


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 50-bin histograms of rating counts per user and per movie."""
    return profiling.activity_histogram(_activity_counts(spark, data_dir))


ACTIVITY_HISTOGRAM_SQL = f"""
WITH counts AS ({ACTIVITY_COUNTS_SQL}),
ranges AS (
    SELECT side, min(n) - (min(n) = max(n))::INT / 2 AS lo, max(n) + (min(n) = max(n))::INT / 2 AS hi
    FROM counts GROUP BY side),
binned AS (SELECT side, n, least(floor(50 * (n - lo) / (hi - lo)), 49) AS bin FROM counts JOIN ranges USING (side))
SELECT side, bin::INT AS bin, lo + bin * (hi - lo) / 50 AS bin_start, lo + (bin + 1) * (hi - lo) / 50 AS bin_end,
       count(n) AS n_ids
FROM (SELECT *, unnest(range(50)) AS bin FROM ranges) LEFT JOIN binned USING (side, bin) GROUP BY ALL"""


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of rating counts per user and per movie, for setting vote and support thresholds."""
    return profiling.approx_activity_quantiles(_activity_counts(spark, data_dir))


def matrix_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shape, density and sparsity of the user-movie matrix."""
    return profiling.matrix_sparsity(_activity_counts(spark, data_dir))


MATRIX_SPARSITY_SQL = """
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       n_ratings / (n_users * n_movies) AS density, 1 - density AS sparsity
FROM ratings"""


def approx_sparsity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative size and sparsity of the user-movie matrix by month."""
    return profiling.approx_sparsity_by_month(Tables(spark, data_dir)["ratings"])


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per calendar month."""
    return profiling.monthly_activity(Tables(spark, data_dir)["ratings"])


MONTHLY_ACTIVITY_SQL = """
SELECT *, row_number() OVER (ORDER BY n_ratings DESC, year_month) = 1 AS is_busiest
FROM (SELECT strftime(epoch_ms(ts * 1000), '%Y-%m') AS year_month, count(*) AS n_ratings FROM ratings GROUP BY 1)"""


def activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first, last and busiest months of rating activity."""
    return profiling.activity_span(monthly_activity(spark, data_dir))


ACTIVITY_SPAN_SQL = f"""
SELECT min(year_month) AS first_month, max(year_month) AS last_month,
       max(year_month) FILTER (is_busiest) AS busiest_month, max(n_ratings) AS busiest_month_ratings
FROM ({MONTHLY_ACTIVITY_SQL})"""


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full exploratory data analysis report and return its summary metrics."""
    return run_job(explore, Tables(spark, data_dir)).read("headline")


EDA_REPORT_SQL = f"""
SELECT summary.*, shape.* EXCLUDE (n_ratings),
       (SELECT n_single FROM ({ACTIVITY_SUMMARY_SQL}) WHERE side = 'user') AS single_rating_users, span.*,
       (SELECT count(*) FROM movies WHERE genres = '(no genres listed)') AS no_genre_movies,
       (SELECT string_agg(genre, '|' ORDER BY rank) FROM ({GENRE_FREQUENCY_SQL}) WHERE rank <= 3) AS top_genres
FROM ({RATING_SUMMARY_SQL}) summary, ({MATRIX_SPARSITY_SQL}) shape, ({ACTIVITY_SPAN_SQL}) span"""


def _activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.activity_counts(Tables(spark, data_dir)["ratings"])
