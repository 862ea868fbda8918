import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from matinee.llm import queries
from matinee.llm.kernels.bpe import Encoder
from matinee.llm.kernels.unigram import UNKNOWN_PENALTY
from matinee.llm.piece_codec import decode, encode, encode_and_decode
from matinee.llm.piece_model import (
    DEFAULT_FILE,
    TOKENIZER_DIR_ENV_VAR,
    load_piece_model,
)
from matinee.llm.token_counts import count_tokens, log_probabilities, token_totals
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_by_doc_id,
    documents,
    prose,
    load_texts,
    with_clashing_columns,
)
from tests.support import create_dataframe, collect_sorted_rows

MODEL_FILE = Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)


def generate_malformed_texts() -> list[str | None]:
    """Generate synthetic, deliberately malformed texts."""
    rng = random.Random(0)
    texts = [
        None,
        "",
        " ",
        "▁",
        "  a  b ",
        "a▁▁b",
        "\x00\t\n\r �",
        "<s><unk><0x41>",
        "𝔘😀é́梦",
        "twice",
        "twice",
    ]
    texts += ["a" * 3001, " " * 2003 + "x", "=" * 1500, "ab" * 900 + "a"]
    texts += [
        "".join(rng.choices(alphabet, k=1500))
        for alphabet in ("etaoin", "ACGT", "- ", "lo")
    ]
    return texts + [
        "".join(rng.choices("the ing  é梦😀\n.1", k=rng.randint(1, 60)))
        for _ in range(300)
    ]


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def best_segmentation(text: str | None, scores: dict[str, float]) -> tuple[float, int]:
    """Return (log probability, token count) from Viterbi over the full text, without word splitting or a trie."""
    normalised = f" {text}".replace(" ", "▁") if text else ""
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY
    best = [(0.0, 0)]
    for end in range(1, len(normalised) + 1):
        starts = (
            start
            for start in range(max(end - 16, 0), end)
            if normalised[start:end] in scores
        )
        candidates = [
            (best[start][0] + scores[normalised[start:end]], best[start][1] + 1)
            for start in starts
        ]
        candidates.append(
            (
                best[-1][0] + unknown_score,
                best[-1][1] + len(normalised[end - 1].encode()),
            )
        )
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1]


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(MODEL_FILE))


def test_round_trip_query_matches_sentencepiece(spark, sample_dir, library):
    encoded = {
        doc_id: library.encode(text) for doc_id, text in load_texts(sample_dir).items()
    }
    assert collect_sorted_rows(queries.piece_round_trips(spark, sample_dir)) == [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )
        for doc_id, ids in sorted(encoded.items())
    ]


def test_encode_and_decode_match_sentencepiece_on_malformed_texts(
    spark, model, library
):
    texts = [*generate_malformed_texts(), prose(100_000, 0)]
    docs = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    rows = decode(encode(docs, model), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == library.encode(row.text or "")
        assert (
            row.decoded_text
            == library.decode(row.token_ids)
            == (row.text or "").replace("▁", " ")
        )
    assert_extra_columns_preserved(rows)


@pytest.mark.parametrize("unit", ["a", " ", "the"])
def test_encodes_very_long_word(model, library, unit):
    assert Encoder(model).encode([unit.encode() * 200_001]).to_pylist() == [
        library.encode(unit * 200_001)
    ]


def test_decode_matches_sentencepiece_on_arbitrary_ids(spark, model, library):
    rng = random.Random(1)
    id_pool = [
        0,
        1,
        2,
        259,
        264,
        28705,
        28708,
        *(3 + byte for byte in "é▁😀 ".encode()),
    ]
    sequences = [rng.choices(id_pool, k=rng.randint(0, 8)) for _ in range(2000)]
    encoded = create_dataframe(
        spark,
        "doc_id bigint, token_ids array<int>",
        enumerate([*sequences, None, [None, -1, 10**6]]),
    )
    rows = collect_by_doc_id(decode(encoded, model))
    assert [rows[doc_id].decoded_text for doc_id in sorted(rows)] == [
        *map(library.decode, sequences),
        "",
        " ⁇ " * 3,
    ]


def test_count_query_matches_brute_force(spark, small_dir, model):
    rows = collect_by_doc_id(queries.unigram_token_counts(spark, small_dir))
    scores = log_probabilities(model)
    for doc_id, text in load_texts(small_dir).items():
        assert (rows[doc_id].log_probability, rows[doc_id].n_tokens) == pytest.approx(
            best_segmentation(text, scores)
        )


def test_token_counts_match_brute_force_on_malformed_texts(spark, model):
    texts = [*generate_malformed_texts(), "na" * 20_000]
    scores = log_probabilities(model)
    rows = count_tokens(
        with_clashing_columns(documents(spark, [(None, text) for text in texts])), model
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.log_probability, row.n_tokens) == pytest.approx(
            best_segmentation(row.text, scores)
        )
    assert_extra_columns_preserved(rows)


def test_totals_by_source(spark, model):
    docs = documents(spark, ["the the", "the", None]).selectExpr(
        "*", "IF(doc_id < 2, 'books', 'web') AS source"
    )
    assert collect_sorted_rows(token_totals(count_tokens(docs, model), "source")) == [
        ("books", 2, 3, 10 / 3),
        ("web", 1, 0, None),
    ]


def test_token_counts_match_sentencepiece_with_unigram_model_file(
    spark, small_dir, model, tmp_path
):
    scores = log_probabilities(model)
    path = tmp_path / "unigram.model"

    def serialise_piece(piece: str, piece_type: int) -> bytes:
        text = piece.encode()
        score = struct.pack("<f", scores.get(piece, 0))
        fields = b"\x0a%c%s\x15%s\x18%c" % (len(text), text, score, piece_type)
        return b"\x0a%c%s" % (len(fields), fields)

    # Serialise the same vocabulary as a unigram model with byte fallback and no whitespace removal.
    path.write_bytes(
        b"".join(map(serialise_piece, model.pieces, model.kinds))
        + b"\x12\x05\x18\x01\x98\x02\x01\x1a\x02\x20\x00"
    )
    lines = [
        line
        for text in load_texts(small_dir).values()
        for line in text.splitlines(keepends=True)
    ]
    rows = collect_by_doc_id(
        count_tokens(documents(spark, lines), load_piece_model(str(path)))
    )
    expected_ids = SentencePieceProcessor(model_file=str(path)).encode(lines)
    assert [rows[doc_id].n_tokens for doc_id in range(len(lines))] == list(
        map(len, expected_ids)
    )
    with pytest.raises(ValueError, match="BPE"):
        Encoder(load_piece_model(str(path)))


def test_rejects_model_that_normalises_text(tmp_path):
    (tmp_path / "squeezing.model").write_bytes(
        MODEL_FILE.read_bytes() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(ValueError, match="removes spaces"):
        load_piece_model(str(tmp_path / "squeezing.model"))


@pytest.mark.parametrize("operator", [encode_and_decode, count_tokens])
def test_empty_table(spark, model, operator):
    assert operator(documents(spark, []), model).collect() == []
