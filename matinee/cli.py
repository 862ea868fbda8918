"""Command-line interface: `python -m matinee JOB --data FOLDER --out FOLDER [options]`."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql.streaming import StreamingQuery

from matinee.functions.hashing import DEFAULT_SEED
from matinee.models.cold_movies import ColdSettings
from matinee.models.content import SAVED_NEIGHBOURS
from matinee.models.engagement import EngagementSettings
from matinee.models.factors import EVALUATION, RANK, SERVING
from matinee.models.observed import ObservedSettings
from matinee.models.recommenders import RecommendationSettings
from matinee.models.segments import ELBOW_RANGE, N_SEGMENTS
from matinee.operators.explanations import PROMPT_TEMPLATE
from matinee.operators.hybrid import CONTENT_WEIGHT
from matinee.operators.onboarding import N_PICKS
from matinee.operators.popularity import PRIOR_QUANTILE
from matinee.operators.routing import LIST_LENGTH
from matinee.operators.tfidf import VOCABULARY_SIZE
from matinee.plans import (
    dashboard,
    evaluation,
    exploration,
    ingest,
    presentation,
    refresh,
    serving,
    training,
    tuning,
)
from matinee.queries import all_queries
from matinee.session import build_session
from matinee.sources.releases import Release, publish
from matinee.sources.tables import Tables
from matinee.streaming import documents, factors, ratings, service

# Each option is named after the job parameter it sets.
OPTIONS = {
    "models": {
        "required": True,
        "help": "folder that holds the saved content and factor models",
    },
    "titles_from": {
        "metavar": "MODELS",
        "help": "search the saved content model's title index, not the catalogue",
    },
    "n": {"type": int, "default": LIST_LENGTH, "help": "movies per list, 1 to 100"},
    "alpha": {
        "type": float,
        "default": CONTENT_WEIGHT,
        "help": "weight of the content side of the hybrid",
    },
    "approximate": {
        "action": "store_true",
        "help": "score fewer pairs, and miss a few of the best movies",
    },
    "name": {
        "required": True,
        "choices": sorted(all_queries()),
        "metavar": "QUERY",
        "help": "one of %(choices)s",
    },
    "strict": {"action": "store_true", "help": "stop if a rating is off the scale"},
    "vocabulary_size": {"type": int, "default": VOCABULARY_SIZE},
    "n_neighbours": {
        "type": int,
        "default": SAVED_NEIGHBOURS,
        "help": "neighbours to save per movie",
    },
    "n_movies": {"type": int, "default": training.PIVOT_MOVIES},
    "n_picks": {"type": int, "default": N_PICKS},
    "prior_quantile": {"type": float, "default": PRIOR_QUANTILE},
    "n_segments": {"type": int, "default": N_SEGMENTS},
    "segment_counts": {
        "type": int,
        "nargs": "+",
        "default": ELBOW_RANGE,
        "metavar": "K",
    },
    "regularisations": {
        "type": float,
        "nargs": "+",
        "default": tuning.REGULARISATIONS,
        "metavar": "X",
    },
    "gap_ratios": {
        "type": float,
        "nargs": "+",
        "default": tuning.GAP_RATIOS,
        "metavar": "X",
    },
    "factor_ridges": {
        "type": float,
        "nargs": "+",
        "default": tuning.FACTOR_RIDGES,
        "metavar": "X",
    },
    "user_ridges": {
        "type": float,
        "nargs": "+",
        "default": tuning.USER_RIDGES,
        "metavar": "X",
    },
    "rank": {"type": int, "default": RANK},
    "seed": {"type": int, "default": DEFAULT_SEED},
    "template": {"type": Path, "help": "text file with a prompt template"},
    "interval": {
        "help": "time between batches, such as '1 minute'; without it, catch up and stop"
    },
}


def publish_query(tables: Tables, folder: str, name: str) -> Release:
    """Run a built-in query and publish its output as the `result` table."""
    return publish(
        folder, {"result": all_queries()[name](tables.spark, tables.folder)}, query=name
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="matinee", description="Movie recommendation analytics as Spark jobs."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)

    def add_job(
        name: str,
        job: Callable,
        *options: str,
        settings=None,
        reads_tables: bool = True
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument("--data", required=True, help="folder with the input")
        subparser.add_argument("--out", required=True, help="folder to publish under")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for option in options:
            subparser.add_argument(_to_flag(option), **OPTIONS[option])
        for setting in fields(settings) if settings else ():
            kwargs = (
                {"action": "store_true"}
                if setting.type is bool
                else {"type": setting.type}
            )
            subparser.add_argument(
                _to_flag(setting.name),
                default=getattr(settings, setting.name),
                **kwargs
            )
        subparser.set_defaults(
            job=job, options=options, settings=settings, reads_tables=reads_tables
        )

    add_job("load-csv", ingest.load_delivery, reads_tables=False)
    add_job("merge-ratings", ingest.merge_ratings)
    add_job("merge-catalogue", ingest.merge_catalogue)
    add_job("check", exploration.check_tables, "strict")
    add_job("explore", exploration.explore, "strict")
    add_job("encode-ratings", training.encode_ratings)
    add_job("pivot-ratings", training.write_rating_pivot, "n_movies")
    add_job("score-popularity", training.score_popularity, "prior_quantile")
    add_job("choose-onboarding", training.choose_onboarding_movies, "n_picks")
    add_job(
        "train-content", training.train_content_model, "vocabulary_size", "n_neighbours"
    )
    add_job("train-factors", training.train_factor_model, settings=SERVING)
    add_job(
        "train-observed", training.train_observed_model, settings=ObservedSettings()
    )
    add_job(
        "train-cold-movies", training.train_cold_movie_model, settings=ColdSettings()
    )
    add_job(
        "train-engagement",
        training.train_engagement_model,
        "n",
        settings=EngagementSettings(),
    )
    add_job(
        "tune-cold-movies", tuning.tune_cold_movie_model, "factor_ridges", "user_ridges"
    )
    add_job(
        "tune-engagement",
        tuning.tune_engagement_model,
        "regularisations",
        "gap_ratios",
        "n",
    )
    add_job("train-segments", training.train_segment_model, "n_segments", "seed")
    add_job("trace-elbow", training.trace_elbow, "segment_counts", "seed")
    add_job(
        "recommend",
        serving.recommend_for_audience,
        "models",
        "n",
        "alpha",
        settings=RecommendationSettings(),
    )
    add_job(
        "recommend-hybrid",
        serving.recommend_hybrid,
        "models",
        "n",
        "alpha",
        settings=RecommendationSettings(),
    )
    add_job(
        "recommend-collaborative",
        serving.recommend_collaborative,
        "models",
        "n",
        "approximate",
    )
    add_job("recommend-newcomers", serving.recommend_to_newcomers, "models", "n")
    add_job("recommend-popular", serving.recommend_popular, "n")
    add_job("similar-movies", serving.list_similar_movies, "models", "n", "approximate")
    add_job("place-new-movies", serving.place_new_movies, "models", "n")
    add_job("segment-audience", serving.segment_audience, "models")
    add_job("answer-titles", serving.answer_title_requests, "models")
    add_job("answer-searches", serving.answer_searches, "titles_from")
    add_job("export-responses", presentation.export_responses)
    add_job("export-answers", presentation.export_answers, "models")
    add_job("write-prompts", presentation.write_prompts, "template")
    add_job("write-explanations", presentation.write_explanations, "template")
    add_job("compose-pages", presentation.compose_pages, "models", "n")
    add_job("compare-models", evaluation.compare_models, settings=EVALUATION)
    add_job("offline-experiment", evaluation.run_offline_experiment, "rank", "seed")
    add_job("measure-diversity", evaluation.measure_diversity, settings=EVALUATION)
    add_job("build-dashboard", dashboard.build_dashboard, reads_tables=False)
    add_job("refresh", refresh.refresh)
    add_job("query", publish_query, "name")

    add_job("stream-ingest", ratings.ingest_ratings, "interval")
    add_job("stream-months", ratings.track_monthly_activity, "interval")
    add_job("stream-popularity", ratings.track_popularity, "interval")
    add_job("stream-routes", ratings.track_route_changes, "interval")
    add_job("stream-factors", factors.track_factor_model, "models", "interval")
    add_job("stream-documents", documents.track_documents, "interval")
    add_job("stream-requests", service.serve_requests, "models", "interval")
    add_job("stream-exposure", service.track_exposure, "interval")
    return parser


def get_job_parameters(args: argparse.Namespace) -> dict:
    """Build the job's keyword arguments from the parsed CLI options."""
    arg_values = vars(args)
    parameters = {option: arg_values[option] for option in args.options}
    if "template" in parameters:
        parameters["template"] = (
            args.template.read_text("utf-8") if args.template else PROMPT_TEMPLATE
        )
    if args.settings:
        parameters["settings"] = type(args.settings)(
            *(arg_values[field.name] for field in fields(args.settings))
        )
    return parameters


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Batch jobs print their output folder, table names and metadata as JSON."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("matinee").setLevel(logging.INFO)

    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    inputs = [Tables(spark, args.data)] if args.reads_tables else [spark, args.data]
    result = args.job(*inputs, folder=args.out, **get_job_parameters(args))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        print(
            json.dumps(
                {
                    "folder": result.folder,
                    "tables": sorted(result.tables),
                    **result.facts,
                },
                indent=2,
            )
        )


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
