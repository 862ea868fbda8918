"""Helpers that run the jobs a query needs, each in its own scratch directory."""

from collections.abc import Callable
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from matinee.models.content import ContentModel
from matinee.models.factors import FactorModel
from matinee.plans.serving import CONTENT, FACTORS, SEGMENTS, load_factors
from matinee.plans.training import (
    train_content_model,
    train_factor_model,
    train_segment_model,
)
from matinee.session import run_concurrently
from matinee.sources.releases import Release
from matinee.sources.scratch import make_scratch_path
from matinee.sources.tables import Tables

# Above this threshold, models are trained sequentially so that only one uses scratch space at a time.
MAX_RATINGS_FOR_CONCURRENT_RUNS = 20_000_000


def run_job(job: Callable[[Tables, str], Release], tables: Tables) -> Release:
    return job(tables, make_scratch_path(tables.spark, job.__name__))


def run_serving_job(
    job: Callable[[Tables, str, str], Release], tables: Tables, *model_names: str
) -> Release:
    """Train and save the named models, then run a serving job against them."""
    return job(
        tables,
        publish_models(tables, *model_names),
        make_scratch_path(tables.spark, job.__name__),
    )


def publish_models(
    tables: Tables, *model_names: str, index_titles: bool = False
) -> str:
    """Train and publish the named models and return their directory. A one-off search needs no title index."""
    trainers = {
        FACTORS: partial(train_factor_model, audit=False),
        CONTENT: partial(train_content_model, index_titles=index_titles),
        SEGMENTS: train_segment_model,
    }
    models_dir = make_scratch_path(tables.spark, "models")
    steps = [
        partial(train, tables, f"{models_dir}/{name}")
        for name, train in trainers.items()
        if name in model_names
    ]
    if len(steps) > 1 and tables["ratings"].count() > MAX_RATINGS_FOR_CONCURRENT_RUNS:
        for step in steps:
            step()
    else:
        run_concurrently(tables.spark, *steps)
    return models_dir


def build_content_model(tables: Tables, n_neighbours: int = 0) -> ContentModel:
    """Train and load a content model, precomputing the `n_neighbours` neighbours per movie that the query needs."""
    model_dir = make_scratch_path(tables.spark, CONTENT)
    train_content_model(
        tables, model_dir, n_neighbours=n_neighbours, index_titles=False
    )
    return ContentModel.load(tables.spark, model_dir)


def build_factor_model(tables: Tables) -> FactorModel:
    return load_factors(tables, publish_models(tables, FACTORS))


def run_streaming_job(
    job: Callable[..., StreamingQuery], tables: Tables, *job_args: str
) -> str:
    """Run a streaming job over all available data and return its output directory."""
    output_dir = make_scratch_path(tables.spark, job.__name__)
    job(tables, *job_args, output_dir).awaitTermination()
    return output_dir
