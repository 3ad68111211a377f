"""Small test corpora and reference implementations of shared operator logic. All texts here are synthetic."""

import random
import re
from collections.abc import Iterable
from itertools import product
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellsift.functions.sql import create_local_df
from wellsift.llm.corpus import SCHEMAS

SYLLABLES = ("ba", "de", "ki", "lo", "mu", "na", "pe", "ri", "so", "tu", "va", "zo")
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]
WORD_WEIGHTS = [1 / (rank + 5) for rank in range(len(VOCABULARY))]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, WORD_WEIGHTS, k=n_words))


EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    " \t\x0b\x0c\r ",
    "x",
    "12 34 !?",
    "two words",
    "TWO\twords ",
    "it's they'll  we've\n\n  said  so  　x \x1c\x85 y \n",
    "İstanbul ΟΔΟΣ Straße É ́e 漢字かな 🙂🙂 \x00 \x00 nul",
    "a<|endoftext|>b \n <|endoftext|> <|startoftext|><|endoftext|",
    "z" * 30_000,
    "again and again and " * 500,
    "\n".join(generate_text(line, 12) for line in range(4000)),
)

# Intermediate and output column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    "document n_words kept rule counts keep text_hash own_hash n_lines node component_id count row best score word "
    "start length ids offset _pool _salt label found sketch item_id messages speaker part"
).split()


def frame(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return frame(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("own")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples so comparisons do not depend on Spark's row order."""
    return sort_rows(map(tuple, df.select(*columns or ["*"]).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def ascii_lower(text: str) -> str:
    return text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
