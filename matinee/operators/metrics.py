"""Evaluation metrics for rating predictions and ranked recommendations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from matinee.functions.columns import ranking_order, parse_exprs
from matinee.functions.ratings import LIKED_RATING, is_liked
from matinee.operators.histograms import histogram
from matinee.operators.interactions import USER_MOVIE_KEYS
from matinee.operators.joins import with_totals
from matinee.operators.ranking import Order, top_per_group
from matinee.sources.scratch import materialise


def overall_mean(ratings: DataFrame) -> DataFrame:
    """Return a single row with `global_mean`, the baseline prediction."""
    return ratings.selectExpr("avg(rating) AS global_mean")


def rating_errors(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Evaluate `predicted` against `actual`, returning (group_cols..., n_ratings, rmse, mae)."""
    return predictions.groupBy(*group_cols).agg(
        *parse_exprs("count(*) AS n_ratings", *_error_metric_exprs("predicted"))
    )


def errors_against_baseline(
    predictions: DataFrame, global_mean: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return `rating_errors` for the model and the `overall_mean` baseline, with the percentage RMSE improvement."""
    return (
        with_totals(predictions, global_mean)
        .groupBy(*group_cols)
        .agg(
            *parse_exprs(
                "count(*) AS n_ratings",
                *_error_metric_exprs("predicted"),
                *_error_metric_exprs("global_mean", "baseline_"),
            )
        )
        .selectExpr(
            "*",
            "100 * try_divide(baseline_rmse - rmse, baseline_rmse) AS improvement_pct",
        )
    )


def baseline_error(split_ratings: DataFrame) -> DataFrame:
    """Evaluate the global-mean baseline on 'all' rows and on the 'test' rows of `train_test_split` output.

    The mean is computed over all rows, including the test set.
    """
    baseline = with_totals(
        split_ratings.withColumnRenamed("rating", "actual"), overall_mean(split_ratings)
    )
    return baseline.selectExpr(
        "count(*) AS n_all",
        "count_if(split = 'test') AS n_test",
        "max(global_mean) AS global_mean",
        *_error_metric_exprs("global_mean"),
        *_error_metric_exprs("IF(split = 'test', global_mean, NULL)", "test_"),
    ).selectExpr(
        """stack(2, 'all', n_all, global_mean, rmse, mae, 'test', n_test, global_mean, test_rmse, test_mae)
           AS (scope, n_ratings, global_mean, rmse, mae)"""
    )


def error_histogram(predictions: DataFrame, bins: int = 50) -> DataFrame:
    """Build a histogram of absolute errors, with the total count and mean error on every row."""
    errors = materialise(predictions.selectExpr("abs(actual - predicted) AS error"))
    summary = errors.selectExpr("count(*) AS n_test", "avg(error) AS mean_error")
    return with_totals(histogram(errors, "error", bins, count="n_ratings"), summary)


def precision_recall(
    predictions: DataFrame,
    k: int = 10,
    threshold: float = LIKED_RATING,
    order: Order | None = None,
) -> DataFrame:
    """Compute per-user precision@k and recall@k over movies with both a prediction and a rating.

    Liked movies count as relevant. Only rated movies are ranked, so scores are much higher than those from
    `list_precision` and the two must not be compared.
    """
    n_likes = count_if(is_liked("actual", threshold))
    totals = predictions.groupBy("user_id").agg(
        count("*").alias("n_predicted"), n_likes.alias("n_liked")
    )
    top_k = top_per_group(
        predictions, ["user_id"], order or ranking_order("predicted"), k
    )
    hits = top_k.groupBy("user_id").agg(n_likes.cast("int").alias("hits"))
    return totals.join(hits, "user_id").selectExpr(
        "*",
        f"hits / {k} AS precision_at_{k}",
        f"coalesce(try_divide(hits, n_liked), 0) AS recall_at_{k}",
    )


def list_precision(
    queries: DataFrame,
    recommendations: DataFrame,
    ground_truth: DataFrame,
    k: int = 10,
    keys: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Add `hits` and precision@k to `queries` by matching their top `k` recommendations against `ground_truth`.

    The denominator is always `k`, even for shorter lists. A query without recommendations has zero hits.
    """
    hits = (
        recommendations.filter(f"rank <= {k}")
        .join(ground_truth, USER_MOVIE_KEYS, "left_semi")
        .groupBy(*keys)
        .count()
    )
    return queries.join(hits, list(keys), "left").selectExpr(
        *queries.columns,
        "int(coalesce(count, 0)) AS hits",
        f"coalesce(count, 0) / {k} AS precision_at_{k}",
    )


def _error_metric_exprs(prediction_expr: str, prefix: str = "") -> list[str]:
    residual = f"(actual - {prediction_expr})"
    return [
        f"sqrt(avg({residual} * {residual})) AS {prefix}rmse",
        f"avg(abs({residual})) AS {prefix}mae",
    ]
