"""Helpers for building small synthetic corpora and querying stored ones with SQL."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score Spans label key _key size count copies row start kept removed draw hit_words n_words "
    "contaminated votes target shard lot content _bytes _starts _range _shift _text weight a.b "
    "_stops _words _items digest part fails block slot token_ids decoded"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate seeded random text from a vocabulary of about 4,000 short synthetic words."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu na pé ri so tu wö".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def make_documents(
    spark: SparkSession, rows: Sequence[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding ``CONFLICTING_COLUMNS``."""
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
            "source": pa.array(
                [row[2] if len(row) > 2 else None for row in rows], pa.string()
            ),
        }
    )
    docs = spark.createDataFrame(table).repartition(n_partitions, "doc_id")
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def edge_case_rows(first_id: int = 10**12) -> list[tuple]:
    """Return rows covering nulls, blank and very long texts, duplicates, and int64 boundary ids."""
    duplicate_text = generate_text(901, 40)
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\n "),
        (first_id + 3, "!!! ... \x00 <|endoftext|> 🙂"),
        (first_id + 4, generate_text(900, 30_000)),
        (first_id + 5, "z" * 20_000),
        (first_id + 6, duplicate_text),
        (first_id + 6, duplicate_text),
        (first_id + 7, generate_text(902, 30)),
        (first_id + 7, generate_text(903, 30)),
        (-(2**63), generate_text(904, 30)),
        (2**63 - 1, generate_text(905, 30)),
        (None, generate_text(906, 30)),
        (None, None),
    ]


def run_sql(data_dir: str | Path, statement: str, *tables: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the given tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()
