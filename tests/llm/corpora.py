"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plumecast.llm.corpus import SCHEMAS

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "version",
    "hash",
    "count",
    "row",
    "document",
    "score",
    "stream",
    "ids",
    "fingerprint",
    "key",
    "is_first",
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ren tu sa bel on dri pe wa nis".split()


def generate_text(seed: int, length: int) -> str:
    """Generate `length` random words of one to three syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(length)
    )


EDGE_CASE_ROWS = [
    (7, None),
    (3, ""),
    (12, " \t\n\v\f\r"),
    (1, "One two  three.\nFour five six"),
    (1, "One two  three.\nFour five six"),
    (2, "One two three. Four five six"),
    (9, "One two\tthree. Four five six "),
    (-4, "ÉCOLE Straße İ ΟΔΟΣ é ́x 東京 🙂   \x1c\x00 it's 2024 <|endoftext|> <s> ▁"),
    (2**40, "word"),
    (5, generate_text(0, 12_000)),
    (6, "x" * 3_000),
    (8, generate_text(1, 40)),
    (8, generate_text(2, 40)),
    (None, generate_text(3, 40)),
]
# Exceeds the chunk size that tasks use to read text.
LONG_TEXT = ". ".join([generate_text(4, 400)] * 1000)


def make_corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    table = _table(rows, doc_id=pa.int64(), text=pa.string())
    return spark.createDataFrame(table).withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS}
    )


def write_corpus(
    data_dir: Path,
    documents: list[tuple],
    labels=(),
    benchmark=(),
    pages=(),
    embeddings=(),
) -> str:
    tables = {
        "documents": _table(
            documents, doc_id=pa.int64(), text=pa.string(), source=pa.string()
        ),
        "labels": _table(
            labels, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()
        ),
        "embeddings": _table(
            embeddings, vec_id=pa.int64(), embedding=pa.list_(pa.float32())
        ),
        "benchmark": _table(benchmark, item_id=pa.int64(), text=pa.string()),
        "pages": _table(pages, page_id=pa.int64(), url=pa.string(), html=pa.string()),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def _table(rows: list[tuple], **columns: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def sort_rows(rows) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
