import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from matinee.llm import cli
from matinee.llm.piece_model import DEFAULT_FILE
from matinee.sources.scratch import get_checkpoint_folder
from tests.llm.support import prose
from tests.support import to_arrow_table

TEXTS = ["a\nb\nc\nfirst", "a\nb\nc\nsecond é", "a\nb\nthird"]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI job with table paths relative to `tmp_path` and returns its output rows."""
    pq.write_table(
        to_arrow_table("doc_id bigint, text string", enumerate(TEXTS)), tmp_path / "raw"
    )
    (tmp_path / "pieces").symlink_to(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))

    def run_job(job: str, *options: str, **paths: str) -> list[dict]:
        cli.main(
            [
                job,
                *options,
                *(f"--{option}={tmp_path / name}" for option, name in paths.items()),
            ]
        )
        return pq.read_table(tmp_path / paths["out"]).sort_by("doc_id").to_pylist()

    return run_job


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "PARQUET" in capsys.readouterr().out


def test_pipeline_shards_raw_text_and_cleans_up_scratch_files(spark, run):
    files_before = set(os.listdir(get_checkpoint_folder(spark)))
    run("dedup-lines", "--window-lines=2", docs="raw", out="clean")
    encoded = run("encode", docs="clean", tokenizer="pieces", out="ids")
    assert all(row.keys() >= {"token_ids"} and "text" not in row for row in encoded)
    run("decode", docs="ids", tokenizer="pieces", out="texts")
    rows = run("shard", "--n-shards=3", "--key=text", docs="texts", out="shards")
    assert [(row["shard"], row["text"]) for row in rows] == [
        (0, TEXTS[0]),
        (1, "second é"),
        (2, "third"),
    ]
    assert set(os.listdir(get_checkpoint_folder(spark))) <= files_before


def test_count_tokens_and_score_texts(run):
    token_counts = run("count-tokens", docs="raw", tokenizer="pieces", out="counts")
    assert [row["n_pretokens"] for row in token_counts] == [1, 2, 1]
    scores = run(
        "score-texts",
        "--steps=1",
        "--table-bits=6",
        docs="raw",
        training="raw",
        out="scores",
    )
    assert [row["n_known"] for row in scores] == [5, 6, 4]


def test_filter_quality_drops_low_quality_documents(run, tmp_path):
    # Even-numbered documents are synthetic spam.
    texts = [
        f"{prose(40, doc_id)}." if doc_id % 2 else "WIN$$$ " * (doc_id + 1)
        for doc_id in range(80)
    ]
    pq.write_table(
        to_arrow_table("doc_id bigint, text string", enumerate(texts)),
        tmp_path / "mixed",
    )
    pq.write_table(
        to_arrow_table("doc_id bigint, quality int", [(n, n % 2) for n in range(70)]),
        tmp_path / "labels",
    )
    filtered_rows = run("filter-quality", docs="mixed", labels="labels", out="good")
    assert [row["doc_id"] for row in filtered_rows] == list(range(1, 80, 2))


def test_group_spellings_and_hard_negatives(spark, tmp_path):
    pq.write_table(
        to_arrow_table("doc_id bigint, text string", [(1, "Colour colour color")]),
        tmp_path / "docs",
    )
    options = ["--min-length=5", "--min-count=1", "--min-ratio=2"]
    cli.main(
        [
            "group-spellings",
            f"--docs={tmp_path}/docs",
            *options,
            f"--out={tmp_path}/words",
        ]
    )
    assert pq.read_table(tmp_path / "words")["root"].to_pylist() == ["colour", "colour"]

    rows = [(1, [1.0], 0), (2, [1.0], 0), (3, [0.75], 1)]
    pq.write_table(
        to_arrow_table("vec_id bigint, embedding array<double>, label int", rows),
        tmp_path / "vectors",
    )
    input_args = [
        f"--{option}={tmp_path}/vectors" for option in ("anchors", "embeddings")
    ]
    cli.main(["hard-negatives", *input_args, f"--out={tmp_path}/mined"])
    assert pq.read_table(tmp_path / "mined")["negative_id"].to_pylist() == [3, 3]


def test_fails_fast_if_output_path_exists(run, capsys):
    with pytest.raises(SystemExit):
        run("dedup-lines", docs="absent", out="raw")
    assert "exists already" in capsys.readouterr().err
