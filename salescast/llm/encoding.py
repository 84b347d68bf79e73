"""Encode batches of texts into token ids using a ``tokenizers`` or ``sentencepiece`` vocabulary file."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from salescast.errors import MissingInputError
from salescast.llm.batches import (
    to_byte_buffer,
    from_byte_buffer,
    gather_ranges,
    lengths_to_offsets,
)
from salescast.llm.piece_encoding import SentencePieceEncoder
from salescast.llm.splicing import CHUNK_CHARS, spliced_ids

# A full word cache uses about 150 MB per Python worker.
_WORD_CACHE_SIZE = 1_000_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 256

# Latin, Greek and Cyrillic letters that remain alphabetic when lowercased.
_LETTERS = "".join(
    c
    for c in map(chr, [*range(0x250), *range(0x386, 0x500)])
    if (c + c.lower()).isalpha()
)
_PLAIN_WORD = re.compile(f" [{_LETTERS}]{{1,{_MAX_CACHED_WORD_LENGTH}}}")

# Tokenizer steps known to encode each word independently of its neighbours.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_PRE_TOKENIZERS = (
    [{**_BYTE_LEVEL, "use_regex": True}],
    [_WORD_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR."
        )
    return os.path.join(directory, name)


def distribute_encoder(
    spark: SparkSession, path: str
) -> Callable[[], Encoder | SentencePieceEncoder]:
    """Broadcast a vocabulary file and return a function that tasks call to get the encoder.

    ``.model`` files are loaded with ``sentencepiece`` and all others with ``tokenizers``.
    """
    encoder_cls = (
        SentencePieceEncoder if os.fspath(path).endswith(".model") else Encoder
    )
    with open(path, "rb") as file:
        broadcast_state = spark.sparkContext.broadcast({"definition": file.read()})

    def get_encoder() -> Encoder | SentencePieceEncoder:
        # Python workers reuse broadcast values across tasks, so the encoder's word cache persists too.
        state = broadcast_state.value
        if "encoder" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = encoder_cls(state["definition"])
        return state["encoder"]

    return get_encoder


class Encoder:
    """Produces the same ids as ``tokenizers``, without added special tokens, truncation or padding.

    Most words repeat, so texts are split at guaranteed token boundaries and each distinct word is encoded
    once and cached. Texts are not split if the tokenizer's configuration is not known to be safe for this.
    """

    def __init__(self, definition: str | bytes):
        config = json.loads(definition) | {
            "truncation": None,
            "padding": None,
            "post_processor": None,
        }
        self.tokenizer = Tokenizer.from_str(json.dumps(config))
        self._cuts_words = _words_are_independent(config)
        self._is_letter = _build_letter_suffix_table()
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids of all texts and the offsets that delimit each text."""
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._cuts_words:
            is_boundary[self._word_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_byte_buffer(data, boundaries).dictionary_encode()
        encoded = self._encode_distinct(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        indices = words.indices.to_numpy()
        ids, token_offsets = gather_ranges(
            np.frombuffer(b"".join(encoded), np.uint32),
            lengths_to_offsets(sizes)[indices],
            sizes[indices],
        )
        return ids, token_offsets[np.searchsorted(boundaries, offsets)]

    def encode_in_chunks(
        self, text: str, chunk_chars: int, overlap_chars: int
    ) -> Iterator[list[int]]:
        """Yield the token ids of a very large text in consecutive chunks."""
        return spliced_ids(self.tokenizer, text, chunk_chars, overlap_chars)

    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        """Locate spaces and newlines after a letter or visible ASCII, and commas and periods after a letter."""
        is_whitespace = (data == ord(" ")) | (data == ord("\n"))
        positions = (
            np.flatnonzero(
                (is_whitespace | (data == ord(",")) | (data == ord(".")))[2:]
            )
            + 2
        )
        prev_bytes = data[positions - 1]
        is_visible = (prev_bytes > ord(" ")) & (prev_bytes <= ord("~"))
        return positions[
            self._is_letter[data[positions - 2], prev_bytes]
            | (is_visible & is_whitespace[positions])
        ]

    def _encode_distinct(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        uncached = {
            i: words[i].decode() for i, ids in enumerate(encoded) if ids is None
        }
        plain_indices = [
            i
            for i, word in uncached.items()
            if self._cuts_words and _PLAIN_WORD.fullmatch(word)
        ]
        for indices, encode in (
            (plain_indices, self._encode_as_one_text),
            (list(uncached.keys() - plain_indices), self._encode_apart),
        ):
            for start in range(0, len(indices), _WORDS_PER_CALL):
                batch_indices = indices[start : start + _WORDS_PER_CALL]
                for i, ids in zip(
                    batch_indices,
                    encode([uncached[i] for i in batch_indices]),
                    strict=True,
                ):
                    encoded[i] = ids
        if len(self._known) + len(uncached) > _WORD_CACHE_SIZE:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._known = dict(islice(self._known.items(), _WORD_CACHE_SIZE // 2))
        self._known.update(
            (words[i], encoded[i])
            for i in uncached
            if len(words[i]) <= _MAX_CACHED_WORD_LENGTH
        )
        return encoded

    def _encode_as_one_text(self, words: list[str]) -> list[bytes]:
        """Encode words that are exactly one pre-token each in a single call, at half the cost of a call per word."""
        encoding = self.tokenizer.encode("".join(words), add_special_tokens=False)
        ids = array("I", encoding.ids).tobytes()
        byte_offsets = 4 * lengths_to_offsets(np.bincount(encoding.word_ids))
        return [ids[start:end] for start, end in pairwise(byte_offsets.tolist())]

    def _encode_apart(self, words: list[str]) -> list[bytes]:
        short_words = [word if len(word) <= CHUNK_CHARS else "" for word in words]
        results = self.tokenizer.encode_batch_fast(
            short_words, add_special_tokens=False
        )
        return [
            array(
                "I",
                (
                    result.ids
                    if len(word) <= CHUNK_CHARS
                    else chain(*spliced_ids(self.tokenizer, word))
                ),
            ).tobytes()
            for word, result in zip(words, results)
        ]


def _words_are_independent(config: dict) -> bool:
    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return (
            config[stage].get(steps_key, [config[stage]]) if config.get(stage) else []
        )

    def is_context_independent(token: dict) -> bool:
        depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not (
            depends_on_context
            or token["content"].isalpha()
            or set(token["content"]) & set(" \n,.")
        )

    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and get_steps("pre_tokenizer", "pretokenizers") in _LOCAL_PRE_TOKENIZERS
        and all(map(is_context_independent, config["added_tokens"]))
    )


def _build_letter_suffix_table() -> np.ndarray:
    """Build a lookup table from the last two bytes of UTF-8 text to whether it ends in one of ``_LETTERS``."""
    table = np.zeros((256, 256), bool)
    for letter in _LETTERS:
        *lead_bytes, last_byte = letter.encode()
        table[lead_bytes or slice(None), last_byte] = True
    return table
