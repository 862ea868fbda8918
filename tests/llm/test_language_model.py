import math
import zlib
from collections import Counter

import numpy as np
import pytest

from matinee.kernels.arrays import MIX_MULTIPLIERS
from matinee.llm import queries
from matinee.llm.kernels.maxent import (
    START_OF_TEXT_HASH,
    END_OUTPUT,
    TEMPLATES,
    Contexts,
    unigram_biases,
)
from matinee.llm.kernels.words import Words
from matinee.llm.language_model import LanguageModel, score_texts, train_language_model
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    split_on_whitespace,
    load_texts,
    with_clashing_columns,
)

PATTERNS = [
    "red apple falls",
    "green pear hangs",
    "red pear falls",
    "green apple hangs",
] * 200


def tokens(text: str | None) -> list[str]:
    return [*split_on_whitespace(text), ""]


def assert_counts_match(row, text, counts: Counter) -> None:
    total = counts.total() + 0.1 * (len(counts) + 1)
    assert (row.n_tokens, row.n_known) == (
        len(tokens(text)),
        sum(token in counts for token in tokens(text)),
    )
    base_score = sum(
        math.log10((counts[token] + 0.1) / total) for token in tokens(text)
    )
    assert row.base_score == pytest.approx(base_score, rel=1e-9)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, PATTERNS), steps=4, table_bits=10)


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    rows = collect_by_doc_id(queries.language_model_scores(spark, sample_dir))
    texts = load_texts(sample_dir)
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokens(texts[doc_id])
    )
    assert (
        rows.keys() == texts.keys()
        and {doc_id for doc_id, row in rows.items() if row.held_out} == held_out
    )
    assert {row.train_tokens for row in rows.values()} == {counts.total()}
    for doc_id, row in rows.items():
        assert_counts_match(row, texts[doc_id], counts)
    gain = sum(rows[doc_id].score - rows[doc_id].base_score for doc_id in held_out)
    assert gain / sum(rows[doc_id].n_tokens for doc_id in held_out) > 0.15


def test_model_size_is_configurable_and_independent_of_corpus_size(spark):
    for n_texts in (1, 1200):
        docs = spark.range(n_texts).selectExpr(
            "id AS doc_id", "repeat('red pear ', 500) AS text"
        )
        assert train_language_model(docs, steps=0).weights.shape[1:] == (2**16, 32)
    assert train_language_model(docs, steps=1, table_bits=7, width=4).weights.shape[
        1:
    ] == (2**7, 4)


def test_context_distinguishes_tokens_with_common_prefix(spark):
    texts = [
        "red international",
        "blue internationale",
        "red internationale",
        "blue international",
    ]
    trained = train_language_model(
        documents(spark, texts[:2] * 500), steps=4, table_bits=10
    )
    scores = [
        row.score
        for _, row in sorted(
            collect_by_doc_id(score_texts(documents(spark, texts), trained)).items()
        )
    ]
    assert min(scores[:2]) > max(scores[2:]) + 1


def test_training_counts_null_texts_and_duplicate_rows(spark):
    trained = train_language_model(
        documents(spark, [(1, None), (None, ""), (2, "a b"), (2, "a b")]),
        1,
        table_bits=6,
    )
    assert (trained.n_texts, trained.n_tokens, trained.n_distinct) == (4, 8, 3)


def test_scores_match_reference_hierarchical_softmax(spark, model):
    text, counts = "green plum hangs red apple zebra", Counter(
        token for text in PATTERNS for token in tokens(text)
    )
    words, biases, (_, n_rows, width) = (
        Words([text.encode()]),
        unigram_biases(model.output_masses),
        model.weights.shape,
    )
    history = {
        "word": words.hashes().tolist(),
        "output": model.outputs.of(words, words.hashes()).tolist(),
    }
    expected = 0
    for pos, (token, output) in enumerate(
        zip(tokens(text), [*history["output"], END_OUTPUT])
    ):
        rows = []
        for kind, lags in TEMPLATES:
            feature_hash = 0
            for lag in lags:
                context_value = (
                    history[kind][pos - lag] if lag <= pos else START_OF_TEXT_HASH
                )
                feature_hash = (
                    (feature_hash + context_value) * MIX_MULTIPLIERS[0] % 2**64
                )
            rows.append(feature_hash * n_rows // 2**64)
        for softmax_idx, target in (
            (0, output // width),
            (1 + output // width, output % width),
        ):
            weights = [
                table[(row + softmax_idx) % n_rows]
                for table, row in zip(model.weights, rows)
            ]
            exp_logits = np.exp(biases[softmax_idx] + sum(weights))
            expected += math.log10(exp_logits[target] / exp_logits.sum())
        expected += math.log10((counts[token] + 0.1) / model.output_masses[output])
    assert score_texts(documents(spark, [text]), model).first().score == pytest.approx(
        expected, rel=1e-5
    )


def test_skip_gram_features_capture_nonadjacent_context(spark, model):
    rows = collect_by_doc_id(
        score_texts(documents(spark, ["red plum falls", "red plum hangs"]), model)
    )
    assert (
        rows[0].base_score == pytest.approx(rows[1].base_score)
        and rows[0].score > rows[1].score + 0.3
    )


def test_text_probabilities_sum_to_at_most_one(spark, model):
    words = [
        "red",
        "green",
        "apple",
        "pear",
        "falls",
        "hangs",
        "a",
        "b",
        "g",
        "h",
        "i",
        "q",
        "z",
    ]
    texts = [""]
    for _ in range(3):
        texts = ["", *(f"{word} {suffix}" for word in words for suffix in texts)]
    total = (
        score_texts(documents(spark, texts), model)
        .selectExpr("sum(pow(10, score))")
        .first()[0]
    )
    assert 0.8 < total <= 1


def test_zero_weights_yield_unigram_probabilities(model):
    words = Words([b"red plum"])
    contexts = Contexts(
        words,
        model.outputs,
        unigram_biases(model.output_masses),
        np.zeros_like(model.weights),
    )
    outputs = [*model.outputs.of(words, words.hashes()), END_OUTPUT]
    unigram_probs = model.output_masses[outputs] / model.output_masses.sum()
    assert contexts.log_probabilities() == pytest.approx(
        [np.log(unigram_probs).sum()], 1e-5
    )


def test_save_load_round_trip_preserves_scores(spark, model, out):
    model.save(out)
    docs = documents(spark, ["red apple hangs", "plum"])
    assert collect_by_doc_id(
        score_texts(docs, LanguageModel.load(spark, out))
    ) == collect_by_doc_id(score_texts(docs, model))


def test_training_does_not_depend_on_partitioning(spark, model):
    retrained = train_language_model(
        documents(spark, PATTERNS).repartition(5), steps=4, table_bits=10
    )
    assert np.array_equal(retrained.weights, model.weights)


def test_edge_case_scores_match_for_broadcast_and_join(spark, model):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "RED \x00é red"),
        (3, "RED \x00é red"),
        (None, "pear"),
        (4, "red pear " * 150_000),
    ]
    docs = with_clashing_columns(documents(spark, edge_cases))
    counts = Counter(t for text in PATTERNS for t in tokens(text))
    broadcast, joined = (
        score_texts(docs, model, limit).orderBy("doc_id").collect()
        for limit in (1 << 20, 0)
    )
    assert len(joined) == len(edge_cases) and [
        row.score for row in joined
    ] == pytest.approx([row.score for row in broadcast])
    for row in broadcast + joined:
        assert_counts_match(row, dict(edge_cases)[row.doc_id], counts)


def test_empty_tables(spark):
    untrained = train_language_model(documents(spark, []), steps=1, table_bits=6)
    row = score_texts(documents(spark, ["some text"]), untrained).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and math.isfinite(
        row.score
    )
    assert score_texts(documents(spark, []), untrained).collect() == []
