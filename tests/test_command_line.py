"""Tests that the CLI dispatches to each job and passes its options through."""

import inspect
import json
import re

import pytest

from matinee import cli
from matinee.sources.releases import get_latest_release
from matinee.sources.tables import Tables
from matinee.streaming.ratings import read_months

COMMANDS = re.findall(
    r"^    ([a-z-]+)\s", cli.build_parser().format_help(), re.MULTILINE
)


@pytest.fixture
def run(spark, small_dir, capsys):
    def run_command(*args: str) -> dict:
        cli.main([*args, "--data", small_dir])
        return json.loads(capsys.readouterr().out or "{}")

    return run_command


def test_train_then_serve(spark, small_dir, tmp_path, out, run):
    model_args = "--models", str(tmp_path)
    run("train-content", "--out", f"{tmp_path}/content")
    assert (
        run("train-factors", "--out", f"{tmp_path}/factors", "--rank", "5")["settings"][
            "rank"
        ]
        == 5
    )

    summary = run("recommend", *model_args, "--out", out, "--n", "3")
    assert [name for name, model_dir in summary["models"].items() if model_dir] == [
        "content",
        "factors",
    ]
    n_users = Tables(spark, small_dir)["audience"].count()
    assert get_latest_release(spark, out).read("recommendations").count() == 3 * n_users

    run("similar-movies", *model_args, "--out", out, "--n", "2")
    assert (
        get_latest_release(spark, out)
        .read("neighbours")
        .selectExpr("max(rank)")
        .first()[0]
        == 2
    )


@pytest.mark.parametrize(
    ("words", "tables"),
    [
        (["check", "--strict"], ["checks", "profile"]),
        (["recommend-popular"], ["recommendations"]),
        (["trace-elbow", "--segment-counts", "3", "12"], ["elbow"]),
        (["query", "--name", "monthly_activity"], ["result"]),
    ],
)
def test_batch_job_prints_published_tables(out, run, words, tables):
    assert run(*words, "--out", out)["tables"] == tables


def test_streaming_job_processes_available_data_and_stops(spark, out, run):
    run("stream-months", "--out", out)
    assert not read_months(spark, out).isEmpty()
