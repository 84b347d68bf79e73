"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "Two words",
    " \t padded\x0b text\x0c with\r\nall blanks \n",
    "ÄÖÜ İstanbul K ẞ Σίσυφος é, naïve × 3.",
    "漢字だけの文です。全角　空白 と 😀 𠮷 !",
    "nul\x00byte \\ back\\slash \x7f",
    "it's  <|endoftext|>they'll   go<|endoftext|> ,. 'd\n\n\nEnd",
    "a" * 3000,
    "la " * 1500,
]


def generate_text(seed, n_words=80, vocabulary=2000):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = [first + second for first in "bdklmnrstö" for second in "aeiou"]

    def random_word():
        word_id = rng.randrange(vocabulary)
        return syllables[word_id % 50] + syllables[word_id // 50 % 50]

    return (
        "".join(
            random_word() + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
            for _ in range(n_words - 1)
        )
        + random_word()
        + "."
    )


def replace_random_words(text, seed, n_replacements):
    """Return the text with ``n_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def with_ids(texts):
    return list(enumerate(texts))


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame from (doc_id, text) rows."""
    return spark.createDataFrame(_to_arrow_table(rows, DOCUMENTS_SCHEMA)).repartition(3)


def write_table(data_dir, name, rows, schema=DOCUMENTS_SCHEMA):
    pq.write_table(_to_arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir, name="documents", columns=("doc_id", "text")):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
