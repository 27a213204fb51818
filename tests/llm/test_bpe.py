"""Tests that the backtracking encoder matches rank-based BPE merging exactly and that decoding is lossless."""

import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gangway.llm.bpe import BacktrackingEncoder, decode_ids, encode_texts
from gangway.llm.vocabularies import (
    MULTILINGUAL_RANKS_FILE,
    SPLIT_PATTERN,
    parse_ranks,
    read_vocabulary,
    vocabulary_path,
)
from tests.support import column


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(MULTILINGUAL_RANKS_FILE)


def make_tiktoken_encoding(
    ranks: dict[bytes, int], pattern: str = "(?s).+"
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("ab", max_size=40),
)
def test_encoder_matches_tiktoken_for_arbitrary_ranks_with_unreachable_tokens(
    tokens, text
):
    ranks = {token.encode(): rank for rank, token in enumerate(["a", "b", *tokens])}
    assert BacktrackingEncoder(ranks).encode(text.encode()) == make_tiktoken_encoding(
        ranks
    ).encode_ordinary(text)


def test_encoding_matches_tiktoken_and_round_trips(documents, odd_rows, path):
    rng = random.Random(0)
    texts = [
        "It's <|endoftext|> they'll\r\n\r\n  say\x00\x1c\x85\xa0 12345.678   ",
        "Grüße, 世界! Привет مرحبا 👩‍👩‍👧 e\u0301",
        "a" * 5000 + " " * 3001 + "=" * 999,
        "".join(rng.choices("etaoinshr", k=20_000)),
        "".join(
            f"{chr(code_point)}'s"
            for code_point in range(0x32000)
            if not 0xD800 <= code_point < 0xE000
        ),
    ]
    reference = make_tiktoken_encoding(
        parse_ranks(read_vocabulary(path)), SPLIT_PATTERN
    )
    rows = decode_ids(
        encode_texts(documents([*enumerate(texts), *odd_rows]), path), path
    ).collect()
    assert len(rows) == len(texts) + len(odd_rows)
    assert [
        row.doc_id
        for row in rows
        if row.token_ids != reference.encode_ordinary(row.text or "")
    ] == []
    assert [
        row.doc_id
        for row in rows
        if (row.decoded, row.id) != ((row.text or "").encode(), "mine")
    ] == []


def test_unknown_and_null_ids_decode_to_null(frame, path):
    token_ids_df = frame(
        "token_ids array<int>", [[0, 1], [0, 10**6], [-1], [None], None, []]
    )
    assert column(decode_ids(token_ids_df, path), "decoded") == [
        b'!"',
        None,
        None,
        None,
        None,
        b"",
    ]


def test_rejects_vocabulary_with_missing_byte_token(documents, tmp_path):
    (tmp_path / "ranks").write_text("AA== 0\n")
    with pytest.raises(ValueError, match="no token for the byte 1"):
        encode_texts(documents([]), tmp_path / "ranks")


def test_handles_empty_input(documents, path):
    assert decode_ids(encode_texts(documents([]), path), path).collect() == []
