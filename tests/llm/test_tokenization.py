import hashlib
import random
import struct
from unittest import mock

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql.functions import col

from opstally.llm import queries
from opstally.llm.bpe import BytePairCodec
from opstally.llm.pieces import SPLIT_PATTERN, split, pretokenize
from opstally.llm.tokenization import (
    edit_encoded,
    load_codec,
    with_decoded,
    with_editable_encoding,
    with_token_ids,
)
from tests.llm.support import (
    BLANK_TEXTS,
    DOCUMENT_SCHEMA,
    read_column_by_id,
    generate_text,
    generate_fragment_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

FRAGMENTS = [
    *"aaest'' \n\t\xa0\x1c7.=é😀語я",
    "  ",
    "the",
    "ll",
    "ing",
    "2024",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def codec():
    return load_codec()


def make_reference_encoder(codec):
    encoding = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def shuffled_codec():
    """Build a codec with arbitrary ranks, so some tokens are unreachable through BPE merges."""
    tokens = [bytes([byte]) for byte in range(256)]
    tokens += dict.fromkeys(
        text.encode()
        for text in generate_fragment_texts(5, "aest ", 300, 4)
        if text[1:]
    )
    return BytePairCodec({token: rank for rank, token in enumerate(tokens)})


CODECS = [load_codec, lambda: load_codec("byte_bpe_multi_50k"), shuffled_codec]


@pytest.mark.parametrize("make_codec", CODECS)
def test_prefix_table_ids_match_reference_encoder(make_codec):
    codec = make_codec()
    reference_encode = make_reference_encoder(codec)
    repetitive_texts = ["a" * 20_000, "=" * 999, generate_text(1, 999, "a s")]
    texts = [*generate_fragment_texts(1, FRAGMENTS, 3_000, 30), *repetitive_texts]
    for text, ids in zip(texts, codec.encode_all(texts), strict=True):
        assert (
            ids.tolist()
            == codec.read(codec.prefix_table(text))
            == reference_encode(text)
        )
        assert codec.decode(ids) == text.encode()
    assert all(
        codec.encode(text).tolist() == reference_encode(text) for text in texts[::10]
    )


def test_pretokenize_matches_regex_and_respects_text_boundaries():
    texts = [
        "",
        *generate_fragment_texts(
            4, [*FRAGMENTS, *"'rv'mld", "re", "ve", "\r\n", ""], 20_000, 8
        ),
        "",
    ]
    matches = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert pretokenize(texts).to_pylist() == [
        list(map(str.encode, pieces)) for pieces in matches
    ]
    assert list(map(split, texts[:500])) == matches[:500]


@pytest.mark.parametrize("make_codec", CODECS)
def test_batch_encoding_matches_reference_encoder(make_codec):
    codec = make_codec()
    long_words = [
        generate_text(seed, 80, "a e s t").replace(" ", "")[:seed]
        for seed in range(120, 140)
    ]
    texts = [
        "",
        *generate_fragment_texts(6, [*FRAGMENTS, ""], 5_000, 12),
        *long_words,
        "-" * 129,
        "",
    ]
    expected = list(map(make_reference_encoder(codec), texts))
    assert [ids.tolist() for ids in codec.encode_all(texts)] == expected
    assert codec.encode_all([]) == [] and not len(codec.encode(""))


def test_character_classes_match_reference_encoder():
    tokens = [bytes([byte]) for byte in range(256)]
    # These prefixes merge with any byte in the same piece, so the IDs reveal piece boundaries.
    tokens += [prefix + token for prefix in (b"a", b"7", b"!") for token in tokens]
    codec = BytePairCodec({token: rank for rank, token in enumerate(tokens)})
    chars = map(chr, [*range(0xD800), *range(0xE000, 0x40000)])
    text = "".join(f"a{char}\n7{char}\n!{char}\n" for char in chars)
    assert np.array_equal(codec.encode(text), make_reference_encoder(codec)(text))


@pytest.mark.parametrize("make_codec", CODECS)
def test_edited_prefix_table_matches_full_rebuild(make_codec):
    codec, rng = make_codec(), random.Random(1)
    replacements = generate_fragment_texts(3, [*FRAGMENTS, ""], 4_000, 2)
    for text, replacement in zip(
        generate_fragment_texts(2, FRAGMENTS, 4_000, 25), replacements
    ):
        start, end = sorted(rng.choices(range(len(text) + 1), k=2))
        table = codec.edit_table(
            text, codec.prefix_table(text), start, end, replacement
        )
        assert table == codec.prefix_table(text[:start] + replacement + text[end:])


@pytest.mark.parametrize(
    ("text", "at"), [(generate_text(1, 2_000), 5_000), ("ab" * 5_000, 10_000)]
)
def test_edit_recomputes_only_nearby_entries(codec, text, at):
    table = codec.prefix_table(text)
    with mock.patch.object(
        codec, "_last_token", wraps=codec._last_token
    ) as last_token_spy:
        codec.edit_table(text, table, at, at, "new")
    assert 3 <= last_token_spy.call_count <= 15


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        BytePairCodec({b"a": 0})


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, codec, packed):
    rows = [
        (1, "é😀"),
        (1, "é😀"),
        (None, generate_text(1, 900_000)),
        *((2, text) for text in BLANK_TEXTS),
    ]
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    decoded_df = with_decoded(with_token_ids(docs_df, codec, packed), codec)
    assert_rows_equal(
        decoded_df.select("doc_id", "decoded"),
        [(doc_id, (text or "").encode()) for doc_id, text in rows],
    )
    assert with_token_ids(docs_df.limit(0), codec, packed).collect() == []


def test_invalid_token_ids_decode_to_null(spark, codec):
    encoded_df = make_df(
        spark, "token_ids array<int>", [(None,), ([None],), ([-1],), ([10**6],)]
    )
    assert_rows_equal(with_decoded(encoded_df, codec).select("decoded"), [(None,)] * 4)
    packed_df = make_df(spark, "token_ids binary", [(None,), (b"cut",), (b"\xff" * 4,)])
    assert_rows_equal(with_decoded(packed_df, codec).select("decoded"), [(None,)] * 3)


def test_stored_encodings_reflect_edits_and_appends(spark, codec):
    cases = [
        ("é token here", 7, 7, "izer", "é tokenizer here"),
        ("we'l", None, None, "l go", "we'll go"),
        ("one two", 3, 99, None, "one"),
        ("one", -4, -9, "n", "none"),
        (None, 2, 3, "new", "new"),
    ]
    docs_df = make_df(
        spark,
        "text string, start int, end int, new string",
        [case[:4] for case in cases],
    )
    encoded_df = with_editable_encoding(docs_df, codec).unionByName(
        docs_df, allowMissingColumns=True
    )
    edited_df = edit_encoded(encoded_df, codec, col("start"), col("end"), col("new"))
    assert_rows_equal(
        edited_df.select("text", "encoding.token_ids"),
        [(case[-1], make_reference_encoder(codec)(case[-1])) for case in cases] * 2,
    )


def test_round_trip_report_hashes_match_reference_encoder(spark, data_dir, codec):
    reference_encode = make_reference_encoder(codec)
    expected = []
    for doc_id, text in read_column_by_id(data_dir, "documents", "text").items():
        ids = reference_encode(text or "")
        hash_inputs = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        digests = [hashlib.sha256(data).hexdigest() for data in hash_inputs]
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(queries.token_round_trip(spark, data_dir), expected)
