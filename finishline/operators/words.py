"""Word counts per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, split

_SEPARATORS = r"[ \t\n\r]+"


def count_words(df: DataFrame, text_col: str, by: Sequence[str]) -> DataFrame:
    """Count each word per group, without normalising case, punctuation or Unicode form."""
    words = df.select(*by, explode(split(text_col, _SEPARATORS)).alias("word"))
    return (
        words.filter(col("word") != "")
        .groupBy(*by, "word")
        .agg(count("*").alias("n_occurrences"))
    )
