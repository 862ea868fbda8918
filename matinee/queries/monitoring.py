"""Queries that monitor model performance in production, using the log of served recommendation cards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from matinee.operators import display_log, exposure
from matinee.operators.experiments import arm_histograms, compare_arms
from matinee.operators.metrics import (
    errors_against_baseline,
    overall_mean,
    precision_recall,
)
from matinee.queries.content import CLEAN_CATALOGUE_SQL, TRAIN_CONTENT_MODEL_SQL
from matinee.queries.presentation import CARDS_SQL
from matinee.queries.runs import build_content_model
from matinee.sources.scratch import materialise
from matinee.sources.tables import Tables


def served_rating_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and MAE of each model's logged predictions, and its improvement over a global-mean baseline."""
    tables = Tables(spark, data_dir)
    predictions = display_log.logged_predictions(
        tables["served_cards"], tables["ratings"]
    )
    errors = errors_against_baseline(
        predictions, overall_mean(tables["ratings"]), ["model_used"]
    )
    return errors.withColumnRenamed("n_ratings", "n_cards")


SERVED_RATING_ERROR_SQL = f"""
SELECT model_used, count(*) AS n_cards,
       sqrt(avg(pow(rating - predicted_rating, 2))) AS rmse, avg(abs(rating - predicted_rating)) AS mae,
       sqrt(avg(pow(rating - mean, 2))) AS baseline_rmse, avg(abs(rating - mean)) AS baseline_mae,
       100 * (baseline_rmse - rmse) / nullif(baseline_rmse, 0) AS improvement_pct
FROM ({CARDS_SQL}) JOIN (SELECT *, avg(rating) OVER () AS mean FROM ratings) USING (user_id, movie_id)
WHERE predicted_rating IS NOT NULL GROUP BY model_used"""


def served_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@10 and recall@10 per user, ranking their rated movies by the latest logged prediction."""
    tables = Tables(spark, data_dir)
    predictions = materialise(
        display_log.latest_predictions(tables["served_cards"], tables["ratings"])
    )
    return precision_recall(predictions, order=[desc("predicted"), "movie_id"])


SERVED_PRECISION_RECALL_SQL = """
WITH pairs AS (
    SELECT user_id, movie_id, rating,
           first(predicted_rating ORDER BY served_at DESC, list_id DESC, slot DESC) AS predicted
    FROM served_cards JOIN ratings USING (user_id, movie_id) WHERE predicted_rating IS NOT NULL GROUP BY ALL)
SELECT user_id, count(*) AS n_predicted, count(*) FILTER (rating >= 4) AS n_liked,
       count(*) FILTER (rating >= 4 AND rank <= 10)::INT AS hits, hits / 10 AS precision_at_10,
       IF(n_liked = 0, 0, hits / n_liked) AS recall_at_10
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY predicted DESC, movie_id) AS rank FROM pairs)
GROUP BY user_id"""


def served_list_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@10 for each served list, counting movies the user liked as hits."""
    tables = Tables(spark, data_dir)
    return display_log.list_hits(
        tables["served_cards"], tables["ratings"], "model_used"
    )


SERVED_LIST_PRECISION_SQL = f"""
SELECT list_id, user_id, model_used, count(*) AS n_cards, count(*) FILTER (rating >= 4) AS hits,
       hits / 10 AS precision_at_10
FROM ({CARDS_SQL}) LEFT JOIN ratings USING (user_id, movie_id)
WHERE user_id IS NOT NULL AND slot <= 10 GROUP BY list_id, user_id, model_used"""

EXPERIMENT_SCORES_SQL = f"""
SELECT experiment, arm, user_id, count(*) FILTER (rating >= 4) / (10 * count(DISTINCT list_id)) AS score
FROM ({CARDS_SQL}) LEFT JOIN ratings USING (user_id, movie_id)
WHERE user_id IS NOT NULL AND experiment IS NOT NULL AND arm IN ('A', 'B') AND slot <= 10 GROUP BY ALL"""


def experiment_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the arms of each logged A/B experiment with a t-test on per-user precision."""
    return compare_arms(_experiment_scores(spark, data_dir), "score", ["experiment"])


def experiment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of per-user precision for each arm of each logged experiment."""
    return arm_histograms(_experiment_scores(spark, data_dir), "score", ["experiment"])


EXPERIMENT_HISTOGRAM_SQL = f"""
WITH scores AS ({EXPERIMENT_SCORES_SQL}),
ranges AS (
    SELECT experiment, arm, min(score) - (min(score) = max(score))::INT / 2 AS lo,
           max(score) + (min(score) = max(score))::INT / 2 AS hi
    FROM scores GROUP BY ALL),
binned AS (
    SELECT experiment, arm, user_id, least(floor(round(20 * (score - lo) / (hi - lo), 9)), 19) AS bin
    FROM scores JOIN ranges USING (experiment, arm))
SELECT experiment, arm, bin::INT AS bin, round(lo + bin * (hi - lo) / 20, 9) AS bin_start,
       round(lo + (bin + 1) * (hi - lo) / 20, 9) AS bin_end, count(user_id) AS n_users
FROM (SELECT *, unnest(range(20)) AS bin FROM ranges) LEFT JOIN binned USING (experiment, arm, bin) GROUP BY ALL"""

MODEL_EXPOSURES_SQL = f"SELECT model_used, movie_id, count(*) AS rec_count FROM ({CARDS_SQL}) GROUP BY ALL"


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalogue coverage and exposure concentration (Gini coefficient and top 1% share) per model."""
    tables = Tables(spark, data_dir)
    metrics = exposure.concentration(_exposures(tables, "model_used"), ["model_used"])
    return exposure.with_coverage(metrics, tables["movies"]).select(
        "model_used",
        "n_cards",
        "unique_recommended",
        "coverage_pct",
        "gini",
        "top1pct_share_pct",
    )


EXPOSURE_CONCENTRATION_SQL = f"""
SELECT model_used, sum(f)::BIGINT AS n_cards, n AS unique_recommended,
       100 * n / (SELECT count(*) FROM movies) AS coverage_pct, 2 * sum(i * f) / (n * sum(f)) - (n + 1) / n AS gini,
       100 * sum(f) FILTER (i > n - greatest(1, n // 100)) / sum(f) AS top1pct_share_pct
FROM (SELECT model_used, rec_count AS f, row_number() OVER (PARTITION BY model_used ORDER BY rec_count) AS i,
             count(*) OVER (PARTITION BY model_used) AS n
      FROM ({MODEL_EXPOSURES_SQL}))
GROUP BY model_used, n"""


def most_recommended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequently recommended movies."""
    tables = Tables(spark, data_dir)
    return exposure.most_recommended(_exposures(tables), tables["movies"])


MOST_RECOMMENDED_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, movie_id)::INT AS rank, movie_id,
       coalesce(left(title, 25), movie_id::VARCHAR) AS label, count(*) AS rec_count
FROM ({CARDS_SQL}) LEFT JOIN movies USING (movie_id) GROUP BY movie_id, title QUALIFY rank <= 20"""


def popularity_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exposure count and rating count of each recommended movie, per model."""
    tables = Tables(spark, data_dir)
    return exposure.popularity_bias(_exposures(tables, "model_used"), tables["ratings"])


POPULARITY_BIAS_SQL = f"""
SELECT *, (SELECT count(*) FROM ratings WHERE ratings.movie_id = shown.movie_id) AS rating_count
FROM ({MODEL_EXPOSURES_SQL}) shown"""


def intra_list_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean pairwise cosine distance between the movies in each served list."""
    tables = Tables(spark, data_dir)
    return exposure.intra_list_diversity(
        tables["served_cards"], build_content_model(tables).movies
    )


INTRA_LIST_DIVERSITY_SQL = f"""
WITH weights AS ({TRAIN_CONTENT_MODEL_SQL}),
members AS (SELECT DISTINCT list_id, movie_id FROM served_cards SEMI JOIN ({CLEAN_CATALOGUE_SQL}) USING (movie_id)),
cosines AS (
    SELECT a.movie_id AS one, b.movie_id AS other, sum(a.weight * b.weight) AS cosine
    FROM weights a JOIN weights b USING (term) GROUP BY ALL)
SELECT list_id, count(DISTINCT a.movie_id)::INT AS n_movies, greatest(1 - avg(coalesce(cosine, 0)), 0) AS diversity
FROM members a JOIN members b USING (list_id) LEFT JOIN cosines ON one = a.movie_id AND other = b.movie_id
WHERE a.movie_id != b.movie_id GROUP BY list_id"""


def _experiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return display_log.experiment_scores(tables["served_cards"], tables["ratings"])


def _exposures(tables: Tables, *group_cols: str) -> DataFrame:
    return exposure.exposure_counts(
        display_log.distinct_cards(tables["served_cards"], "movie_id", *group_cols),
        group_cols,
    )
