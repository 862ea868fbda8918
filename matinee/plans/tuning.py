"""Hyperparameter tuning jobs. The validation set is split from the training set to avoid test set leakage.

Each job publishes its `trials` and records the best `settings` as release metadata, for use as training job options.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession

from matinee.functions.hashing import DEFAULT_SEED
from matinee.models.cold_movies import ColdMovieModel, ColdSettings
from matinee.models.engagement import EngagementModel, EngagementSettings, common_lists
from matinee.models.factors import Split
from matinee.models.observed import ObservedModel
from matinee.operators.interactions import (
    MIN_USER_RATINGS,
    USER_MOVIE_KEYS,
    split_by_movie,
    train_test_split,
)
from matinee.operators.routing import LIST_LENGTH, require_list_length
from matinee.plans.training import (
    catalogue_documents,
    cold_movie_split,
    engagement_split,
)
from matinee.session import run_concurrently
from matinee.sources.literals import create_small_dataframe
from matinee.sources.releases import Release, publish, create_scratch_release
from matinee.sources.scratch import frees_scratch, materialise, temporary_tables
from matinee.sources.tables import Tables

REGULARISATIONS = (0.013, 0.026, 0.052)
GAP_RATIOS = (4.0, 16.0)
MIN_PERSONAL_SHARE = 0.1
FACTOR_RIDGES = (0.3, 3.0)
USER_RIDGES = (0.3, 1.0, 3.0)
# Limit concurrency because each running trial holds the scratch tables for one model fit.
TRIALS_AT_ONCE = 3


@frees_scratch
def tune_engagement_model(
    tables: Tables,
    folder: str,
    regularisations: Sequence[float] = REGULARISATIONS,
    gap_ratios: Sequence[float] = GAP_RATIOS,
    n: int = LIST_LENGTH,
    min_personal_share: float = MIN_PERSONAL_SHARE,
    base: EngagementSettings = EngagementSettings(),
) -> Release:
    """Grid search the engagement model's regularisation and gap ratio to maximise validation hits for active users.

    Strong regularisation recommends the most popular movies to everyone, giving many hits but no personalisation.
    Trials with at least `min_personal_share` of their recommendations outside the popularity baseline therefore rank
    above all others. Ties go to the earlier trial.
    """
    require_list_length(n)
    spark = tables.spark
    grid = _build_param_grid(regularisation=regularisations, gap_ratio=gap_ratios)
    split = Split(
        materialise(
            train_test_split(engagement_split(tables).train, seed=DEFAULT_SEED + 1)
        )
    )
    active_users = _active_users(split)
    held_out = split.rows.filter("split = 'test'").selectExpr(
        *USER_MOVIE_KEYS, "true AS hit"
    )
    baseline = materialise(common_lists(active_users, split.train, n)).selectExpr(
        *USER_MOVIE_KEYS, "true AS is_common"
    )

    def evaluate(**params: float) -> Row:
        model = EngagementModel.fit_into(
            create_scratch_release(spark, "trial"), split.train, replace(base, **params)
        )
        recs = replace(model, users=model.users.join(active_users, "user_id")).lists(
            split.train, n
        )
        labelled = recs.join(held_out, USER_MOVIE_KEYS, "left").join(
            baseline, USER_MOVIE_KEYS, "left"
        )
        return labelled.selectExpr(
            "count(hit) AS hits",
            "nvl(avg(int(is_common IS NULL)), 0) AS personal_share",
        ).first()

    trials = _run_trials(spark, evaluate, grid)
    best = max(
        trials,
        key=lambda trial: (
            trial["personal_share"] >= min_personal_share,
            trial["hits"],
        ),
    )
    schema = (
        "regularisation double, gap_ratio double, hits bigint, personal_share double"
    )
    settings = _merge_trial_params(base, best)
    baseline_hits = baseline.join(held_out, USER_MOVIE_KEYS).count()
    return publish(
        folder,
        {"trials": _trials_to_frame(spark, schema, trials)},
        settings=settings,
        baseline_hits=baseline_hits,
    )


@frees_scratch
def tune_cold_movie_model(
    tables: Tables,
    folder: str,
    factor_ridges: Sequence[float] = FACTOR_RIDGES,
    user_ridges: Sequence[float] = USER_RIDGES,
    base: ColdSettings = ColdSettings(),
) -> Release:
    """Grid search the cold-start model's ridge penalties to minimise active users' RMSE on validation movies.

    The rating model is expensive to fit, so all trials share it. If there are no validation ratings, `rmse` is null
    and the first trial is selected.
    """
    spark = tables.spark
    grid = _build_param_grid(factor_ridge=factor_ridges, user_ridge=user_ridges)
    documents = materialise(catalogue_documents(tables))
    split = Split(
        materialise(
            split_by_movie(
                cold_movie_split(tables, documents, base.seed).train, seed=base.seed + 1
            )
        )
    )
    warm_model = ObservedModel.fit(split.train, base)
    held_out = materialise(split.test.join(_active_users(split), "user_id"))

    def evaluate(**params: float) -> Row:
        model = ColdMovieModel.from_warm(
            warm_model, split.train, documents, replace(base, **params)
        )
        errors = model.predict(held_out, documents).selectExpr(
            "actual - predicted AS error"
        )
        return errors.selectExpr(
            "count(*) AS n_ratings", "sqrt(avg(error * error)) AS rmse"
        ).first()

    trials = _run_trials(spark, evaluate, grid)
    best = min(trials, key=lambda trial: trial["rmse"] or 0.0)
    schema = "factor_ridge double, user_ridge double, n_ratings bigint, rmse double"
    return publish(
        folder,
        {"trials": _trials_to_frame(spark, schema, trials)},
        settings=_merge_trial_params(base, best),
    )


def _active_users(split: Split) -> DataFrame:
    """Return the users with enough training rows for a model to learn their preferences."""
    return materialise(
        split.train.groupBy("user_id")
        .count()
        .filter(f"count >= {MIN_USER_RATINGS}")
        .drop("count")
    )


def _build_param_grid(**search_space: Sequence[float]) -> list[dict[str, float]]:
    for name, values in search_space.items():
        if min(values, default=0) <= 0:
            raise ValueError(
                f"There must be at least one {name}, and each must be positive; got {list(values)}."
            )
    return [
        dict(zip(search_space, map(float, values)))
        for values in product(*search_space.values())
    ]


def _run_trials(
    spark: SparkSession, evaluate: Callable[..., Row], grid: list[dict[str, float]]
) -> list[dict]:
    """Run the trials in concurrent batches and return the parameters and metrics of each.

    A trial's scratch space is freed as soon as it finishes.
    """

    def run_trial(params: dict[str, float]) -> dict:
        with temporary_tables(spark):
            return params | evaluate(**params).asDict()

    batches = (
        grid[start : start + TRIALS_AT_ONCE]
        for start in range(0, len(grid), TRIALS_AT_ONCE)
    )
    return [
        trial
        for batch in batches
        for trial in run_concurrently(
            spark, *(partial(run_trial, params) for params in batch)
        )
    ]


def _merge_trial_params(base: EngagementSettings | ColdSettings, trial: dict) -> dict:
    return {name: trial.get(name, value) for name, value in asdict(base).items()}


def _trials_to_frame(spark: SparkSession, schema: str, trials: list[dict]) -> DataFrame:
    return create_small_dataframe(
        spark, schema, (tuple(trial.values()) for trial in trials)
    )
