"""Small document datasets for the corpus tests. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from finishline.runtime import create_small_dataframe

SYLLABLES = "ba be di do fu ga ke la li mo ne nu pa ri sa so te ti vo za".split()

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "row size draw digest node text_hash positions score count label toxic copies budget target "
    "offset length item is_keeper _salt _right_doc_id"
).split()


def generate_text(seed, num_words: int, syllables=SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_dataframe(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_small_dataframe(spark, rows, schema).coalesce(3)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, and duplicate rows and ids."""
    shared_text = generate_text("shared", 60)
    return [
        (1, shared_text, "aa", "web", None),
        (1, shared_text, "aa", "web", None),
        (2, shared_text, None, None, 5),
        (2, generate_text("other", 30), "aa", "web", 5),
        (None, generate_text("no id", 20), "bb", "web", 5),
        (None, None, None, None, None),
        (3, "", "aa", "", 0),
        (4, " \n\t\n", "aa", "books", 4),
        (5, "12 345 !?", "bb", "books", 9),
        (-6, "\x00 ünï \N{SNOWMAN} \U0001f600 İ", "bb", "books", 11),
        (2**62, generate_text("long", 400_000), "aa", "books", 1),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return make_dataframe(spark, make_edge_case_rows(), schema).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first."""
    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, collected_rows),
        key=lambda row: [(value is not None, value) for value in row],
    )
