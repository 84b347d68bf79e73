"""Tests for token counting and sequence packing, using unchunked tokenization as the reference."""

import json
import zlib
from collections import Counter
from functools import cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salescast.llm import jobs, packing
from salescast.llm.encoding import Encoder, vocabulary_path
from salescast.llm.splicing import spliced_ids
from salescast.llm.token_counts import count_tokens
from tests.llm import corpus
from tests.support.compare import assert_same_rows

VOCABULARIES = [jobs.COUNTING_VOCABULARY, jobs.PACKING_VOCABULARY]
TEXT_FRAGMENTS = [
    *" \n\t,.'<|>aZé×ß1Σİ漢😀́  \u0085",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
    "a" * 60,
]
TRICKY_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=150).map("".join)


@cache
def library(name):
    return Tokenizer.from_file(vocabulary_path(name))


@cache
def encoder(name):
    return Encoder(Path(vocabulary_path(name)).read_text())


def encode_unchunked(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TRICKY_TEXTS | st.text(), max_size=4))
def test_per_word_encoding_matches_unchunked_encoding(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encode_unchunked(name, text) for text in texts
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_splitting_after_one_or_two_byte_characters_preserves_ids(name):
    texts = [
        f"a b{chr(code_point)}{delimiter} c"
        for code_point in range(0x800)
        for delimiter in " \n,."
    ]
    ids, _ = encoder(name).encode(pa.array(texts))
    assert ids.tolist() == [
        token_id for text in texts for token_id in encode_unchunked(name, text)
    ]


def test_unsupported_tokenizer_config_falls_back_to_unchunked_encoding():
    config = json.loads(Path(vocabulary_path(jobs.COUNTING_VOCABULARY)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "one, two.\nthree"
    ids, _ = Encoder(json.dumps(config)).encode(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_str(json.dumps(config)).encode(text).ids


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=300, deadline=None)
@given(
    parts=st.lists(TRICKY_TEXTS, min_size=8, max_size=8),
    chunk=st.integers(20, 90),
    overlap=st.integers(1, 20),
)
def test_spliced_chunks_match_unchunked_encoding(name, parts, chunk, overlap):
    text = "".join(parts)
    assert list(
        chain(*spliced_ids(library(name), text, chunk, overlap))
    ) == encode_unchunked(name, text)


def test_overlap_expands_past_long_unbroken_word():
    name = jobs.COUNTING_VOCABULARY
    text = corpus.generate_text(1, 150) + "ab" * 1_500 + corpus.generate_text(2, 2_000)
    id_chunks = list(spliced_ids(library(name), text, 1_000, 64))
    assert list(chain(*id_chunks)) == encode_unchunked(name, text)
    assert len(id_chunks) > 5 and len(library(name).decode(id_chunks[0])) > 3_000


def test_token_counts_match_reference_on_edge_cases(spark):
    rows = [
        *corpus.with_ids(corpus.EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
    ]
    rows.append((51, corpus.generate_text(3, 40_000)))
    counts_df = count_tokens(
        corpus.create_documents_df(spark, rows),
        vocabulary_path(jobs.COUNTING_VOCABULARY),
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(encode_unchunked(jobs.COUNTING_VOCABULARY, text)),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)
    assert [row.doc_id for row in counts_df.filter("n_chunks > 1").collect()] == [51]


def test_token_count_report_matches_reference_on_sample_data(spark, small_dir):
    rows = corpus.read_rows(small_dir)
    sizes = [
        (
            doc_id,
            len(text.encode()),
            len(encode_unchunked(jobs.COUNTING_VOCABULARY, text)),
        )
        for doc_id, text in rows
    ]
    report_df = jobs.token_count_report(spark, small_dir)
    assert_same_rows(
        report_df.drop("n_chunks"), [(*row, row[2] > 1024) for row in sizes]
    )


def test_pack_splits_document_into_power_of_two_lengths(spark):
    docs_df = corpus.create_documents_df(spark, [(1, "a " * 20)])
    pieces_df = packing.pack(
        docs_df, vocabulary_path(jobs.PACKING_VOCABULARY), end_id=2, max_length=8
    )
    expected = [(0, 8, 3, 21), (8, 8, 3, 21), (16, 4, 2, 21), (20, 1, 0, 21)]
    assert_same_rows(
        pieces_df.select("start", "length", "bucket", "doc_tokens"), expected
    )


def test_sequences_contain_each_token_once_and_are_numbered_by_bucket(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "_PIECES_PER_LANE", 16)
    rows = corpus.with_ids(
        [
            *corpus.EDGE_CASE_TEXTS,
            "b" * 40_000,
            *(corpus.generate_text(n, 2**n) for n in range(1, 15)),
        ]
    )
    rows += [(None, "no id"), (90, "twice over"), (90, "twice over")]
    vocab_path = vocabulary_path(jobs.PACKING_VOCABULARY)
    sequences = (
        packing.pack(corpus.create_documents_df(spark, rows), vocab_path, 2)
        .orderBy("sequence_id")
        .collect()
    )

    actual, expected = Counter(), Counter()
    for s in sequences:
        actual.update(
            (s.doc_id, *token)
            for token in enumerate(np.frombuffer(s.ids, "<u4").tolist(), s.start)
        )
    for doc_id, text in rows:
        expected.update(
            (doc_id, *token)
            for token in enumerate(
                [*encode_unchunked(jobs.PACKING_VOCABULARY, text), 2]
            )
        )
    assert actual == expected
    assert [s.sequence_id for s in sequences] == list(range(len(sequences)))
    assert all(
        len(s.ids) == 4 * s.length == 4 << s.bucket and s.offset == 0 for s in sequences
    )
    assert sequences[0].length == 4096 and all(
        a.length >= b.length for a, b in pairwise(sequences)
    )
    assert_same_rows(
        packing.pack(
            corpus.create_documents_df(spark, rows[::-1]).repartition(7), vocab_path, 2
        ),
        sequences,
    )


def test_packing_report_checksums_match_token_ids(spark, tiny_dir):
    ids_by_doc = {
        doc_id: [*encode_unchunked(jobs.PACKING_VOCABULARY, text), 2]
        for doc_id, text in corpus.read_rows(tiny_dir)
    }
    pieces = jobs.pack_documents(spark, tiny_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start : piece.start + piece.length], "<u4")
        )


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        packing.split_into_pieces(
            corpus.create_documents_df(spark, []),
            vocabulary_path(jobs.PACKING_VOCABULARY),
            2,
            1000,
        )
