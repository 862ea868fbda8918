"""Tests for toxicity scoring by compression distance. All texts, including the insults, are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matinee.llm import queries, toxicity
from matinee.llm.kernels.compression import (
    THRESHOLDS,
    CompressionComparator,
    Dictionaries,
    Windows,
    train_dictionary,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_by_doc_id,
    documents,
    generate_words,
    extract_words,
    prose,
    with_clashing_columns,
)
from tests.support import to_pandas, create_dataframe

INSULTS = ["gnarfwit", "blorp", "squidgeface", "dunderplug"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def insulting(n_words: int, seed: int, insults=INSULTS) -> str:
    words = generate_words(n_words, seed)
    rng = random.Random(seed)
    for position in rng.sample(range(n_words), 2 + n_words // 50):
        words[position] = rng.choice(insults)
    return " ".join(words)


def train_model(spark, texts, labels, **options):
    return toxicity.train_toxicity_model(
        documents(spark, texts),
        create_dataframe(spark, LABELS_SCHEMA, labels),
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (prose if doc_id % 5 else insulting)(20 + doc_id, doc_id)
        for doc_id in range(300)
    ]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (0, 0), (9999, 1), (300, 0)]
    return train_model(
        spark,
        [*texts, None],
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + edge_case_labels,
    )


def test_predicts_held_out_labels(spark, large_dir):
    scores = to_pandas(queries.toxicity_scores(spark, large_dir))
    assert len(scores) == pq.read_metadata(f"{large_dir}/documents.parquet").num_rows
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    held_out = scores[scores.held_out].merge(
        pq.read_table(f"{large_dir}/labels.parquet").to_pandas()
    )
    assert held_out[held_out.toxic == 1].predicted.mean() >= 0.85
    assert held_out[held_out.toxic == 0].predicted.mean() <= 0.01


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    before = (
        to_pandas(queries.toxicity_scores(spark, sample_dir))
        .set_index("doc_id")
        .sort_index()
    )
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    labels.loc[before.held_out[labels.doc_id].to_numpy(), "toxic"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    after = (
        to_pandas(queries.toxicity_scores(spark, str(tmp_path)))
        .set_index("doc_id")
        .sort_index()
    )
    assert np.allclose(before.score, after.score)


def test_scores_match_per_window_reference(spark, model):
    texts = [insulting(80, 1000), prose(80, 1001), "Blorp, BLORP! blorp", "a"]
    comparator = CompressionComparator(model.dictionaries)
    rows = collect_by_doc_id(toxicity.score_toxicity(documents(spark, texts), model))
    for doc_id, text in enumerate(texts):
        similarities = [
            comparator.closeness(pa.array([word.encode()]))[0]
            for word in extract_words(text)
        ]
        n_hits = sum(
            similarity >= THRESHOLDS[model.level] for similarity in similarities
        )
        log_odds = model.weights @ [1, np.log1p(len(similarities)), np.log1p(n_hits)]
        assert (rows[doc_id].n_windows, rows[doc_id].n_hits) == (
            len(similarities),
            n_hits,
        )
        assert rows[doc_id].score == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_closeness_reflects_partial_matches_and_both_dictionaries():
    vocabularies = [b"squidgeface", b"weather"], [b"marmalade", b"weather"]
    comparator = CompressionComparator(
        Dictionaries(*map(train_dictionary, vocabularies))
    )
    words = pa.array(
        [b"squidgeface", b"squidgefaces", b"weather", b"unheard", b"marmalade"]
    )
    toxic, inflected, shared, unknown, non_toxic = comparator.closeness(words)
    assert 1 > toxic > inflected > 0 == shared == unknown > non_toxic > -1


def test_windows_slide_over_words():
    windows = Windows.of([b"One, two; THREE", b"", b"one two", b"four"], 2)
    ngrams = [
        window.split() for window in windows.spellings.take(windows.numbers).to_pylist()
    ]
    assert ngrams == [[b"one", b"two"], [b"two", b"three"], [b"one", b"two"], [b"four"]]
    assert list(windows.offsets) == [0, 2, 2, 3, 4]


def test_bigram_windows_detect_toxic_phrase_of_non_toxic_words(spark):
    phrases = [["soggy trumpet"], ["trumpet soggy"], ["trumpet soggy"]]
    texts = [insulting(40, doc_id, phrases[doc_id % 3]) for doc_id in range(180)]
    model = train_model(
        spark,
        texts,
        [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(150)],
        window_words=2,
    )
    non_toxic_docs = toxicity.drop_toxic(
        documents(spark, texts).where("doc_id >= 150"), model
    )
    assert sorted(collect_by_doc_id(non_toxic_docs)) == [
        doc_id for doc_id in range(150, 180) if doc_id % 3
    ]


def test_duplicate_toxic_documents_do_not_cause_false_positives(spark):
    texts = [(prose if doc_id % 5 else insulting)(60, doc_id) for doc_id in range(150)]
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 150)) for doc_id in range(450)]
    model = train_model(spark, texts + [texts[0]] * 300, labels)
    assert (
        toxicity.score_toxicity(documents(spark, [prose(60, 0)]), model).first().score
        < 0.5
    )


def test_calibration_is_robust_to_one_mislabelled_example():
    bins = {
        "log_windows": [2.125, 8.875, 1.5, 5.125, 7.625],
        "log_hits": [2.0, 5.0, 0.125, 2.125, 0.0],
        "toxic": [1, 1, 0, 1, 1],
        "count": [34, 32745, 32380, 664, 1],
    }
    loss, weights = toxicity._calibrate(pa.table(bins))
    features = np.column_stack([np.ones(5), bins["log_windows"], bins["log_hits"]])
    errors = 1 / (1 + np.exp(-features @ weights)) - bins["toxic"]
    assert loss < 10 and np.abs(errors).max() < 0.5
    assert features.T @ (
        errors * bins["count"]
    ) + toxicity.RIDGE * weights == pytest.approx([0, 0, 0], abs=1e-5)


def test_scores_edge_case_rows(spark, model):
    long_texts = [
        (5, prose(200_000, 1)),
        (6, prose(100_000, 1) + " " + insulting(100_000, 2)),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, " ?! "),
        (None, "é" * 300_000),
        *long_texts,
        *[(7, insulting(50, 3))] * 2,
    ]
    scored = toxicity.score_toxicity(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    assert_extra_columns_preserved(scored)
    assert sorted(row.doc_id for row in scored if row.score >= 0.5) == [
        6,
        7,
        7,
    ] and len(scored) == len(rows)
    assert (
        len({(row.score, row.n_windows) for row in scored if row.doc_id in (1, 2, 3)})
        == 1
    )


def test_conflicting_column_is_overwritten_by_scoring_but_preserved_by_filtering(
    spark, model
):
    docs = documents(spark, [prose(50, 1), insulting(50, 2)]).selectExpr(
        "*", "'own' AS score", "'own' AS toxicity"
    )
    assert (
        toxicity.score_toxicity(docs, model).schema["score"].dataType.typeName()
        == "double"
    )
    assert [tuple(row) for row in toxicity.drop_toxic(docs, model).collect()] == [
        (0, prose(50, 1), "own", "own")
    ]


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert toxicity.score_toxicity(documents(spark, []), model).count() == 0
    assert (
        toxicity.score_toxicity(documents(spark, ["text"]), train_model(spark, [], []))
        .first()
        .score
        == 0.5
    )


def test_save_and_load_preserves_scores(spark, model, out):
    toxicity.save_toxicity_model(spark, model, out)
    docs = documents(spark, [insulting(50, 4)])
    loaded_model = toxicity.load_toxicity_model(spark, out)
    assert (
        toxicity.score_toxicity(docs, loaded_model).collect()
        == toxicity.score_toxicity(docs, model).collect()
    )
