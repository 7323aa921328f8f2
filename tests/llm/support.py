"""Helpers for building small test corpora. All text defined here is synthetic."""

import random

import pyarrow.parquet as pq

from reelrank.llm.corpus import SCHEMAS
from tests.support import arrow_table, create_df

SYLLABLES = "an be co di el fa go hi in jo ka le mi no or pa qui re st ti un ve".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "One  TWO\tthree",
    "one two three",
    "naïve É 日本語 😀  x y",
    "nul\0inside \0",
    "a" * 3000,
    "echo " * 700,
    "line\nline\n \n \nline\r\nline\r\n",
]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "key doc text_hash component set_id spans count label rate epoch _record_0 _id_0 _value_0 _doc_0".split()


def prose(seed, n_words=120) -> str:
    """Generate sentences of synthetic words from the given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def replace_random_words(text: str, seed, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with tokens unique to the seed."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def create_documents_df(spark, texts, n_partitions=3):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts)).repartition(
        n_partitions
    )


def with_conflicting_columns(docs):
    """Add columns that collide with the operators' own, plus one with a dot in its name."""
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def write_corpus(directory, **tables) -> str:
    """Write the corpus tables as Parquet and return their directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, ())), directory / f"{name}.parquet"
        )
    return str(directory)


def read_sample_rows(samples_dir, table_name, scale_factor="sf0.01"):
    return pq.read_table(
        samples_dir / scale_factor / f"{table_name}.parquet"
    ).to_pylist()
