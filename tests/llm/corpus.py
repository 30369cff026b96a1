"""Helpers for building small test corpora. All text in these tests is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession

from resow.sources.tables import create_local_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ñe çà".split()
# Inputs that tokenizers and case-mapping rules often handle inconsistently.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "  two  spaces \t tab\r\nand a break \n ",
    "It's we'll THEY'RE 'quoted' don't 's",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße ǅ é ́alone",
    "日本語のテキスト 한국어 😀👩‍👩‍👧 \U00031350 \U0001e4d0x",
    "no break    em 　wide \u0085next  line\x1c \x1f\x00end\x01",
    "<|endoftext|> a<|endoftext|>b  <|endoftext|> <|ENDOFTEXT|> <|startoftext|>",
    "3.14 1,000 ٣٤ ½ — “quotes” … !!! ?!",
    "x" * 3000,
]
SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}

Row = tuple[int | None, str | None]


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random words replaced, inserted or deleted."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return " ".join(words)


def with_edge_case_rows(texts: Sequence[str]) -> list[Row]:
    """Enumerate texts, adding edge-case texts, duplicate rows and duplicate/null/negative IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        rows[0],
        (1, texts[2]),
        (None, texts[3]),
        (None, None),
        (-5, texts[4]),
    ]


def table(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").coalesce(3)


def sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)


def spark_hash(*values: bytes | None) -> int:
    """Compute Spark's ``xxhash64`` over byte-encoded values."""
    state = 42
    for value in values:
        state = state if value is None else xxhash.xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def pack_int(value: int | None, num_bytes: int) -> bytes | None:
    return None if value is None else value.to_bytes(num_bytes, "little", signed=True)


def write_corpus(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all corpus tables as Parquet, leaving omitted tables empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_corpus_table(data_dir: str, name: str = "documents") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(SCHEMAS[name])
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]
