"""Small test corpora. All words, insults and conversations are synthetic."""

from __future__ import annotations

import os
from pathlib import Path
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INSULTS = ("grumph", "snarkle", "blorg")
LONG_TEXT = " ".join(f"w{n * n % 9973}" for n in range(120_000))

# Covers nulls, blanks, special characters, very long text, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (4, "one"),
    (5, "Zoë's 薄型 \U0001f4e6 box ▁ <s> <|endoftext|>\x00 \r\n  end "),
    (5, "the same id with another text"),
    (None, "a text without an id"),
    (None, "one"),
    (-6, LONG_TEXT),
]
# Column names that operators add or use internally.
CONFLICTING_COLUMNS = (
    "row",
    "locator",
    "_salt",
    "_slice",
    "row_no",
    "Shard",
    "digest",
    "fingerprint",
    "ids",
    "toxicity",
    "tail_probability",
    "kept",
    "part",
    "a.b",
)

_SYLLABLES = ("ka", "lo", "mi", "né", "tu", "ra", "shi", "ven", "do", "pe")


def vocabulary_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def prose(seed: int, n_words: int = 80) -> str:
    rng = Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", ",", "."]) for word in words)


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = [row[1] for row in rows]
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    )


def make_numbered_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
