"""Compare token counts and packing against the SentencePiece library's encoding of each full text."""

from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from salescast.llm.encoding import vocabulary_path
from salescast.llm.packing import split_into_pieces
from salescast.llm.piece_encoding import SentencePieceEncoder
from salescast.llm.token_counts import count_tokens
from tests.llm import corpus
from tests.support.compare import assert_same_rows

MODEL = "piece_bpe_32k.model"
TEXT_FRAGMENTS = [
    *" \n\t,.=-aZé1漢𠮷😀▁ﬁ",
    " " * 19,
    "the",
    "ing",
    "<s>",
    "<0x0A>",
    "a" * 60,
    "=" * 37,
]
ROWS = corpus.with_ids([*corpus.EDGE_CASE_TEXTS, corpus.generate_text(3, 40_000)])


@cache
def library():
    return SentencePieceProcessor(model_file=vocabulary_path(MODEL))


@cache
def encoder():
    return SentencePieceEncoder(Path(vocabulary_path(MODEL)).read_bytes())


@settings(max_examples=300, deadline=None)
@given(
    draw=st.randoms(use_true_random=True),
    chunk=st.integers(20, 150),
    overlap=st.integers(1, 20),
)
def test_chunked_encoding_matches_full_text_encoding(draw, chunk, overlap):
    text = "".join(
        draw.choices(draw.sample(TEXT_FRAGMENTS, draw.randint(1, 12)), k=300)
    )
    assert list(
        chain(*encoder().encode_in_chunks(text, chunk, overlap))
    ) == library().encode(text)


def test_text_without_spaces_is_split_into_chunks():
    text = "漢字だけの文です。" * 1_000
    token_chunks = list(encoder().encode_in_chunks(text, 1_000, 64))
    assert len(token_chunks) == 9 and list(chain(*token_chunks)) == library().encode(
        text
    )


def test_token_counts_match_sentencepiece_on_edge_cases(spark):
    counts_df = count_tokens(
        corpus.create_documents_df(spark, ROWS), vocabulary_path(MODEL)
    )
    expected = [
        (doc_id, len(library().encode(text or "")), doc_id == len(ROWS) - 1)
        for doc_id, text in ROWS
    ]
    assert_same_rows(
        counts_df.selectExpr("doc_id", "n_tokens", "n_chunks > 1 AS spliced"), expected
    )


def test_pieces_contain_all_token_ids_in_order(spark):
    pieces_df = split_into_pieces(
        corpus.create_documents_df(spark, ROWS), vocabulary_path(MODEL), end_id=2
    )
    token_ids = np.frombuffer(
        b"".join(piece.ids for piece in sorted(pieces_df.collect())), "<u4"
    )
    assert token_ids.tolist() == [
        token_id for _, text in ROWS for token_id in [*library().encode(text or ""), 2]
    ]
