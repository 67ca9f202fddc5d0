"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

# Property tests generate the same examples on every run, regardless of machine load.
deterministic_settings = settings(
    derandomize=True,
    deadline=None,
    max_examples=200,
    suppress_health_check=[*HealthCheck],
)

# Output and intermediate column names used by the operators.
_CONFLICTING_COLUMNS = """kept n_words failures found row _row text_hash _text_hash chunks _doc_id unwanted_id count
    component_id digest group start end token_ids features words family paragraph item_id host path
    rule verdict key value""".split()


def random_text(seed: object, num_words: int, words_per_line: int = 12) -> str:
    """Generate words of random letters, so that texts from different seeds do not overlap."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, num_words, words_per_line)
    )


def mutate_text(text: str, num_edits: int, seed: object) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for edit_index in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            random_text((seed, edit_index), 1)
        ] * rng.randint(0, 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


_LONG_TEXT = random_text("long", 60_000)

EDGE_CASE_ROWS: Rows = [
    (1, None),
    (2, ""),
    (3, " \n\t\r\n \x0b\x0c"),
    (4, "one"),
    (5, "ONE"),
    (
        6,
        "Über café 日本語のテキスト \U0001f600\U0001f9ec é \x00\x01 <|endoftext|> it's 100",
    ),
    (-(2**63), random_text("tie", 150)),
    (2**63 - 1, random_text("tie", 150)),
    (7, random_text("twice", 90)),
    (7, random_text("twice", 90)),
    (8, random_text("first of two", 80)),
    (8, random_text("second of two", 70)),
    (9, random_text("second of two", 70)),
    (None, random_text("nameless", 60)),
    (None, None),
    (10, _LONG_TEXT),
    (11, "start\n" + _LONG_TEXT[len(_LONG_TEXT) // 50 :]),
    (12, "x" * 30_000),
    (13, "again and " * 500),
    (14, "\n" * 50 + "again and " * 20 + "\n"),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], names: tuple = ("doc_id", "text")
) -> DataFrame:
    schema = pa.schema(zip(names, [pa.int64(), pa.string()]))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(names, row)) for row in rows], schema)
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: F.lit("theirs") for name in _CONFLICTING_COLUMNS}
    ).withColumn("a.b", F.lit(1))


def counted(rows: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.selectExpr(*columns or ["*"]).collect()))
