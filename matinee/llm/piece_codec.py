"""SentencePiece encoding and decoding of documents, matching the output of the SentencePiece library.

All three operations map over row batches without a shuffle, and executors need no tokenizer file or library.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from matinee.llm.documents import map_text_batches, with_struct_fields
from matinee.llm.kernels.bpe import Decoder, Encoder
from matinee.llm.kernels.segments import struct_column
from matinee.llm.piece_model import PieceModel

# Each distinct word is encoded once per batch, so larger batches save work.
BATCH_BYTES = 4 << 20


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add `token_ids`, the BPE encoding of the full text without BOS or EOS ids.

    A null or empty text produces no ids, and invalid UTF-8 bytes are read as replacement characters. Rows are encoded
    independently. See `matinee.llm.documents` for other edge cases.
    """
    ids = map_text_batches(
        Encoder(model).encode, "array<int>", BATCH_BYTES, make_valid_utf8("text")
    )
    return docs.withColumn("token_ids", ids)


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add `decoded_text` by decoding `token_ids`.

    A null array decodes to an empty string, control ids are skipped, and a null or out-of-vocabulary id decodes to the
    unknown piece's text.
    """
    decoder = Decoder(model)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return decoder.decode(ids)

    return encoded.withColumn("decoded_text", decode_ids("token_ids"))


def encode_and_decode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Compute `decode(encode(docs))` in a single Python UDF."""
    encoder, decoder = Encoder(model), Decoder(model)

    def round_trip(texts: list[bytes]) -> pa.Array:
        ids = encoder.encode(texts)
        return struct_column(token_ids=ids, decoded_text=decoder.decode(ids))

    schema = "struct<token_ids: array<int>, decoded_text: string>"
    return with_struct_fields(
        docs, map_text_batches(round_trip, schema, BATCH_BYTES, make_valid_utf8("text"))
    )
