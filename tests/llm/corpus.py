"""Small corpora for tests. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.sources.scratch import create_small_dataframe

SYLLABLES = {
    "en": "th in er an ble st wh ing",
    "de": "sch ung keit ü ß ach tz ein",
    "fr": "eau é oi que aux è ment ou",
}
COMMON_WORDS = {
    "en": "the of and to a in",
    "de": "der die und von zu den",
    "fr": "de la le et les des",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "fingerprint",
    "words",
    "kept",
    "key",
    "node",
    "first",
    "rows",
    "spans",
    "group",
    "_salt",
    "_key_0",
)


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    rng = random.Random(str(seed))
    syllables = SYLLABLES[lang].split()
    common = COMMON_WORDS[lang].split()
    words = []
    for _ in range(num_words):
        word = (
            rng.choice(common)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        words.append(word + rng.choices(["", ",", ".", ".\n"], [40, 3, 3, 1])[0])
    return " ".join(words)


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, Unicode, a very long text and word, duplicates, and one id with two texts."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\v\f "),
        (-4, "😀 İSTANBUL ΟΔΟΣ é   梦 \x00 <|endoftext|>"),
        (-5, generate_text("long", 30_000)),
        (-6, "x" * 3_000),
        (-7, generate_text("repeated", 70)),
        (-7, generate_text("repeated", 70)),
        (-8, generate_text("one", 70)),
        (-8, generate_text("other", 70)),
        (None, generate_text("no id", 70)),
        (None, None),
        (2**62, "word"),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to test for column name collisions."""
    return (
        create_small_dataframe(spark, list(rows), schema)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("x")))
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    assert sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )


def run_corpus_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "pages", "embeddings"):
            conn.sql(f"CREATE VIEW {name} AS FROM '{Path(folder) / name}.parquet'")
        return conn.sql(sql).to_arrow_table()
