"""Small test corpora. All texts are synthetic, either generated from random syllables or written by hand."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "north": "ka ri ko ti lu mak nen sa vi jo".split(),
    "south": "be do ga ção ão pe che dos ul fi".split(),
    "east": "ра ко ми ло ну ще да ви ст ой".split(),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = "score lang_pred token_ids size shard slot key row count kept start bucket tile family Personal_Data".split()


def words(num_words, seed, language="north"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(num_words, seed, language="north"):
    return " ".join(words(num_words, seed, language))


def replace_random_words(text, num_replacements, seed):
    """Return the text with ``num_replacements`` randomly chosen words replaced by new ones."""
    tokens = text.split(" ")
    for index in random.Random(seed).sample(range(len(tokens)), num_replacements):
        tokens[index] = f"x{seed}y{index}"
    return " ".join(tokens)


def documents(spark, texts, ids=None, partitions=3, **columns):
    """Build a documents DataFrame with extra columns that test for name collisions. IDs start at 0 by default."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **columns}.items()
    }
    conflicting_columns = {
        name: pa.array(["extra"] * len(texts), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, **columns, **conflicting_columns})
    ).coalesce(partitions)


def read_sample_table(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def read_sample_texts(data_dir):
    return {
        row["doc_id"]: row["text"] for row in read_sample_table(data_dir, "documents")
    }


def collect_by_id(df, *columns):
    """Collect a dict keyed by the unique first column. Values are scalars for one column and tuples otherwise."""
    rows = df.select(df.columns[0], *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
