"""Helpers for building small test corpora. All texts are synthetic, with words made of random syllables."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelake.llm.texts import Texts
from farelake.session import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "north": "sk jo rd ve lt un by gr ha mm".split(),
    "south": "la mi ción ño re ta bu ló za pe".split(),
    "east": "ко ра ми ны то ве ду жи ло са".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "no\u00a0break\u2003space \x1c x\x00y",
    "ΟΔΟΣ İstanbul e\u0301 \u0301 😀 日本語の文。",
    "a <|endoftext|> b<|startoftext|>.",
    "x" * 5000,
    "line\nline\n\n \nline \nline",
    "a b c d e f " * 50,
]


def generate_text(seed: int, n_words: int = 120, language: str = "north") -> str:
    """Generate random text from the syllables of a synthetic language."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(word + ("." if rng.random() < 0.1 else "") for word in words)


def generate_noisy_text(seed: int, n_words: int = 120) -> str:
    """Generate text with symbols inserted between words as noise."""
    return (
        random.Random(seed)
        .choice(["### ", " | ", "$$$ "])
        .join(generate_text(seed, n_words).split())
    )


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from `rows` with at most three partitions."""
    return create_local_df(spark, rows, StructType.fromDDL(schema)).coalesce(3)


def batch(texts: list[str | None]) -> Texts:
    """Build a `Texts` batch as a Spark task would receive it, with nulls replaced by empty strings."""
    return Texts.of(pa.array([text or "" for text in texts], pa.string()))


def run_duckdb(data_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB against the tables in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(statement)
