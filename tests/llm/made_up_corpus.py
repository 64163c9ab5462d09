"""Small synthetic test corpora. All texts, addresses and toxic words are fictional."""

from __future__ import annotations

import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SYLLABLES = ("ka", "lo", "mi", "nü", "ré", "sa", "tho", "vi", "wen", "語")
WORDS = ["".join(parts) for n in (1, 2, 3) for parts in product(SYLLABLES, repeat=n)]
TOXIC_WORDS = ("grobnik", "zuzzak", "pfuibold", "dorquez")

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key row version start end size block group position chunk ticket origin threshold passes "
    "node signature component vertex kept score length ids offset serial shard salt range"
).split()


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(WORDS)
    return " ".join(words)


def add_toxic_words(rng: random.Random, text: str) -> str:
    words = text.split(" ")
    words.insert(rng.randrange(len(words) + 1), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def make_edge_case_texts(seed: int) -> list[tuple[int | None, str | None]]:
    """Generate exact duplicates, near duplicates, shared passages, and edge-case IDs and texts."""
    rng = random.Random(seed)
    originals = [generate_text(rng, rng.randint(60, 200)) for _ in range(12)]
    passage = generate_text(rng, 70)
    line = generate_text(rng, 14)
    texts = [
        *originals,
        *rng.choices(originals, k=12),
        *(
            apply_random_edits(rng, rng.choice(originals), rng.randint(1, 6))
            for _ in range(30)
        ),
        *(
            f"{generate_text(rng, 30)}\n{passage}\t{generate_text(rng, n)}"
            for n in range(15)
        ),
        *(
            f"{generate_text(rng, 45)} {line} {generate_text(rng, 45)}"
            for _ in range(15)
        ),
        *(
            None,
            None,
            "",
            "",
            " \t\r\n",
            "one",
            "ONE",
            "one two",
            "a\0b\x1fc\u00a0d",
            "É",
            "é",
        ),
        originals[0].upper(),
        originals[1].replace(" ", " \n"),
        f"{originals[2]} {originals[2]}",
        *("ha " * n for n in (49, 50, 400)),
        *("-" * n for n in (49, 50, 51, 3000)),
        *("😀" * n + "." for n in (300, 301)),
        f"{generate_text(rng, 20_000)} {passage}",
    ]
    ids = rng.sample(range(-50, 1000), len(texts) - 2) + [2**63 - 1, -(2**63)]
    rng.shuffle(ids)
    rows = list(zip(ids, texts))
    unrelated_text = generate_text(rng, 80)
    null_id_rows = [
        (None, originals[3]),
        (None, originals[3]),
        (None, generate_text(rng, 60)),
    ]
    duplicate_rows = [rows[4], rows[4], (2000, unrelated_text), (2000, unrelated_text)]
    conflicting_rows = [(2001, originals[5]), (2001, originals[6])]
    return rows + null_id_rows + duplicate_rows + conflicting_rows


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CLASHING_COLUMNS if name not in df.columns}
    )


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` tuples and add ``CLASHING_COLUMNS``."""
    df = create_df(spark, rows, "doc_id long, text string, source string")
    return with_clashing_columns(df.repartition(3))


def write(folder: Path, **tables: tuple[list[tuple], dict[str, pa.DataType]]) -> str:
    """Write each table, given as ``(rows, column_types)``, to a Parquet file in ``folder``."""
    for name, (rows, column_types) in tables.items():
        records = [dict(zip(column_types, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(column_types)),
            folder / f"{name}.parquet",
        )
    return str(folder)
