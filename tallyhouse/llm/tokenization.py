"""SentencePiece encoding and decoding for DataFrames. Neither requires a shuffle."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import map_texts, with_fields
from tallyhouse.llm.kernels.arrays import struct_array
from tallyhouse.llm.kernels.pieces import PieceCodec, Vocabulary
from tallyhouse.llm.kernels.text import chunk_by_size

DEFAULT_MODEL = "piece_bpe_32k.model"

# Each distinct word is tokenized once per chunk, so larger chunks are faster but use more memory.
_CHUNK_BYTES = 1 << 22


def load_codec(model_path: str | Path | None = None) -> PieceCodec:
    """Load a SentencePiece model, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    if model_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a SentencePiece model, or set TOKENIZER_DIR")
    path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    return PieceCodec(Vocabulary.parse(path.read_bytes()))


def encode_texts(
    docs: DataFrame, codec: PieceCodec, *, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text).

    The ids match the SentencePiece library with one exception: a literal U+2581, which the library
    would convert to a space, is encoded as byte tokens to preserve it. Control strings such as
    ``<s>`` are treated as plain text.

    Null and empty texts produce no ids, and long texts are not truncated. Ties between equally
    scored segmentations go to the longer final piece. Duplicate rows are preserved, and existing
    columns with the same names as the output columns are overwritten. Empty input returns an empty
    result.
    """

    def encode(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        is_lossless = pc.equal(codec.decode(ids), texts)
        return struct_array(
            token_ids=ids, n_tokens=ids.value_lengths(), round_trip=is_lossless
        )

    text_bytes = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    schema = "token_ids array<int>, n_tokens int, round_trip boolean"
    return with_fields(docs, map_texts(encode, text_bytes, schema, _CHUNK_BYTES))


def decode_ids(
    df: DataFrame,
    codec: PieceCodec,
    *,
    ids_col: str = "token_ids",
    text_col: str = "text",
) -> DataFrame:
    """Decode each row's token ids into ``text_col``, overwriting the column if it exists.

    A null array decodes to null and an empty array to an empty string. Control ids are skipped,
    null and unknown ids decode to U+2047 surrounded by spaces, and invalid UTF-8 bytes become the
    replacement character.
    """

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        chunks = chunk_by_size(
            ids.value_lengths().fill_null(0).to_numpy(), _CHUNK_BYTES // 4
        )
        return pa.concat_arrays([codec.decode(ids[chunk]) for chunk in chunks])

    text = F.make_valid_utf8(decode(ids_col).cast("string"))
    return df.withColumn(text_col, F.when(F.isnotnull(ids_col), text))
