"""Deduplication of redelivered stream rows. Rows with the same key are assumed to be identical."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key. There is no watermark, so keys stay in state indefinitely."""
    return drop_local_duplicates(df, keys).dropDuplicates(list(keys))


def drop_local_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch before the shuffle.

    Streaming ``dropDuplicates`` has no map-side deduplication, so a producer stuck in a retry
    loop would send every duplicate of its message to a single task. Only the key columns are
    passed to Python, regardless of row width.
    """

    @arrow_udf("boolean")
    def is_first(*columns: pa.Array) -> pa.Array:
        key_names = [str(i) for i in range(len(columns))]
        row_indices = np.arange(len(columns[0]))
        indexed_keys = pa.table([*columns, row_indices], [*key_names, "place"])
        first_rows = indexed_keys.group_by(key_names, use_threads=False).aggregate(
            [("place", "min")]
        )
        return pa.array(np.isin(row_indices, first_rows["place_min"]))

    return df.filter(is_first.asNondeterministic()(*keys))
