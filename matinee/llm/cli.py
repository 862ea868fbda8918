"""Command-line interface: `python -m matinee.llm JOB --docs PARQUET --out FOLDER [options]`.

Each job's options are derived from its function signature. DataFrame parameters take a Parquet path, so one job's
output can be passed as the next job's `--docs`.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import Column, DataFrame, SparkSession

from matinee.llm import jobs
from matinee.llm.decontamination import cut_contamination
from matinee.llm.documents import read_parquet
from matinee.llm.hard_negatives import mine_hard_negatives
from matinee.llm.jaccard_join import (
    drop_near_duplicates,
    link_similar,
    similar_components,
)
from matinee.llm.line_dedup import dedup_lines
from matinee.llm.nearest_neighbours import nearest_neighbours
from matinee.llm.passage_dedup import dedup_passages
from matinee.llm.sharding import ordered_by, shard_by_bytes, write_shards
from matinee.session import build_session
from matinee.sources.files import HadoopFileSystem
from matinee.sources.scratch import temporary_tables

JOBS = {
    "filter-quality": jobs.filter_by_quality,
    "filter-toxic": jobs.filter_by_toxicity,
    "dedup-lines": dedup_lines,
    "dedup-passages": dedup_passages,
    "link-similar": link_similar,
    "group-similar": similar_components,
    "drop-near-duplicates": drop_near_duplicates,
    "cut-contamination": cut_contamination,
    "score-texts": jobs.score_against,
    "encode": jobs.encode_texts,
    "decode": jobs.decode_texts,
    "count-tokens": jobs.count_text_tokens,
    "shard": shard_by_bytes,
    "nearest-neighbours": nearest_neighbours,
    "hard-negatives": mine_hard_negatives,
    "group-spellings": jobs.find_spellings,
}
PLACEHOLDERS = {DataFrame: "PARQUET", Column: "COLUMN"}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="matinee.llm", description="Prepare a training corpus with Spark jobs."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        for parameter, param_type in _get_typed_parameters(job):
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=str if param_type in PLACEHOLDERS else param_type,
                metavar=PLACEHOLDERS.get(param_type),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                help=(
                    None
                    if parameter.default in (parameter.empty, None)
                    else f"default: {parameter.default}"
                ),
            )
        add_run_options(subparser)
        subparser.set_defaults(job=job)
    return parser


def add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--out", required=True, help="new folder for the result")
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )


def start_run(
    parser: argparse.ArgumentParser, argv: Sequence[str] | None
) -> tuple[SparkSession, argparse.Namespace]:
    """Parse the arguments and build the Spark session. Fail fast if the output directory already exists."""
    args = parser.parse_args(argv)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    if HadoopFileSystem(spark).exists(args.out):
        parser.error(f"{args.out} exists already")
    return spark, args


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, write its result as Parquet and clean up its temporary tables."""
    spark, args = start_run(build_parser(), argv)
    options = vars(args)
    converters = {DataFrame: lambda path: read_parquet(spark, path), Column: ordered_by}
    job_kwargs = {
        parameter.name: converters.get(param_type, param_type)(options[parameter.name])
        for parameter, param_type in _get_typed_parameters(args.job)
        if parameter.name in options
    }
    with temporary_tables(spark):
        result = args.job(**job_kwargs)
        if args.job is shard_by_bytes:
            write_shards(result, args.out)
        else:
            result.write.parquet(args.out)


def _get_typed_parameters(job: Callable) -> list[tuple[inspect.Parameter, type]]:
    """Return the job's (parameter, type) pairs, unwrapping optional types."""
    parameters = inspect.signature(job).parameters.values()
    return [
        (parameter, next(iter(get_args(parameter.annotation)), parameter.annotation))
        for parameter in parameters
    ]
