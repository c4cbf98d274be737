"""Document tokenization and decoding. Rows are processed independently, so there is no shuffle."""

import os

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    least,
    left,
    length,
    lit,
    substr,
)
from pyspark.sql.types import BinaryType

from opstally.llm.bpe import BytePairCodec
from opstally.llm.columns import text_or_empty
from opstally.llm.texts import map_shards, map_values

_PACKED_ID = np.dtype("<u4")
_ENCODING_SCHEMA = "struct<token_ids array<int>, prefix_table array<int>>"


def load_codec(
    name: str = "byte_bpe_50k", tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load BPE ranks from ``<name>.tiktoken`` in ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairCodec.from_file(os.path.join(tokenizer_dir, f"{name}.tiktoken"))


def _pack(ids: np.ndarray) -> bytes:
    return ids.astype(_PACKED_ID).tobytes()


def with_token_ids(
    docs_df: DataFrame, codec: BytePairCodec, packed: bool = False
) -> DataFrame:
    """Add ``token_ids`` as an array or, if ``packed``, as little-endian uint32 bytes for training.

    Null or empty text produces no ids. Special token strings are encoded as ordinary text.
    """

    def encode(texts: list[str]) -> list[np.ndarray | bytes]:
        return [_pack(ids) if packed else ids for ids in codec.encode_all(texts)]

    result_type = "binary" if packed else "array<int>"
    return docs_df.withColumn(
        "token_ids", map_shards(encode, result_type, text_or_empty())
    )


def count_packed(token_ids: Column) -> Column:
    return (length(token_ids) / _PACKED_ID.itemsize).cast("bigint")


def with_decoded(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode packed or unpacked ``token_ids`` into a binary ``decoded`` column.

    The result is null if ``token_ids`` is null or any id is null, unknown or truncated.
    """
    packed = isinstance(encoded_df.schema["token_ids"].dataType, BinaryType)

    def decode(ids: list[int] | bytes | None) -> bytes | None:
        if ids is None or (packed and len(ids) % _PACKED_ID.itemsize):
            return None
        return codec.decode(np.frombuffer(ids, _PACKED_ID) if packed else ids)

    return encoded_df.withColumn(
        "decoded", map_values(decode, "binary", col("token_ids"))
    )


def with_round_trip(docs_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a ``round_trip`` struct with the packed ``token_ids`` and their ``decoded`` bytes.

    Encoding and decoding in one pass uses one Python worker per task instead of two.
    """

    def encode_and_decode(texts: list[str]) -> list[tuple[bytes, bytes | None]]:
        return [(_pack(ids), codec.decode(ids)) for ids in codec.encode_all(texts)]

    result_type = "struct<token_ids binary, decoded binary>"
    return docs_df.withColumn(
        "round_trip", map_shards(encode_and_decode, result_type, text_or_empty())
    )


def with_editable_encoding(docs_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add an ``encoding`` struct with ``token_ids`` and a ``prefix_table`` for ``edit_encoded``."""

    def encode(text: str) -> tuple[list[int], list[int]]:
        prefix_table = codec.prefix_table(text)
        return codec.read(prefix_table), prefix_table

    return docs_df.withColumn(
        "encoding", map_values(encode, _ENCODING_SCHEMA, text_or_empty())
    )


def edit_encoded(
    encoded_df: DataFrame,
    codec: BytePairCodec,
    start: Column,
    end: Column,
    replacement: Column,
) -> DataFrame:
    """Replace code points ``start`` to ``end`` of ``text``, and re-encode only near that edit.

    The new ``encoding`` is identical to a full re-encode. Null positions and positions past the end
    resolve to the end of the text, so such a ``start`` appends. A null replacement deletes the
    range. Rows with a null ``encoding`` are encoded first.
    """
    text = text_or_empty()
    start = greatest(least(start, length(text)), lit(0))
    end = greatest(least(end, length(text)), start)
    replacement = coalesce(replacement, lit(""))

    def apply_edit(
        old_text: str, old_table: list[int] | None, *edit_args
    ) -> tuple[list[int], list[int]]:
        new_table = codec.edit_table(
            old_text, old_table or codec.prefix_table(old_text), *edit_args
        )
        return codec.read(new_table), new_table

    prefix_table = col("encoding.prefix_table")
    return encoded_df.withColumns(
        {
            "text": concat(left(text, start), replacement, substr(text, end + 1)),
            "encoding": map_values(
                apply_edit,
                _ENCODING_SCHEMA,
                text,
                prefix_table,
                start,
                end,
                replacement,
            ),
        }
    )
