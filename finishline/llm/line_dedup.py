"""Remove spans of lines that occur earlier in the corpus, using winnowing over line hashes.

A *window* is the shortest span starting or ending at a given line that is long enough to be
removed. The line with the smallest hash in a window is its fingerprint (Schleimer, Wilkerson and
Aiken, 2003). Identical spans have identical windows and so share a fingerprint, which guarantees
that every duplicate span is found. An isolated short line does not fill a window, so each line's
document frequency is counted as well. Only hashes and positions are shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from finishline.errors import FinishlineError
from finishline.llm.batches import slice_batches
from finishline.llm.frames import (
    DOCUMENT_KEY,
    adaptive_join,
    document_key,
    materialize,
    text_column,
    row_struct,
)
from finishline.operators.joins import with_group_aggregates
from finishline.runtime import require_columns

_FINGERPRINT_SCHEMA = (
    "doc_id long, text_hash long, position int, fingerprint binary, before array<long>, "
    "after array<long>, windows array<struct<back: int, forth: int>>"
)


@dataclass(frozen=True)
class LineDedupRule:
    """Thresholds for removing a duplicate span: ``min_lines`` lines or ``min_words`` words.

    If ``min_documents`` is set, any single line found in at least that many documents qualifies.
    """

    min_lines: int = 2
    min_words: int = 50
    min_documents: int | None = None

    def windows(self, word_counts: Sequence[int]) -> set[tuple[int, int]]:
        """Return the first and last line index of every window, given each line's word count."""
        offsets = list(accumulate(word_counts, initial=0))
        n_lines, bounds = len(word_counts), set()
        for line in range(n_lines):
            for last in range(line, n_lines):
                if self._is_enough(last - line + 1, offsets[last + 1] - offsets[line]):
                    bounds.add((line, last))
                    break
            for first in range(line, -1, -1):
                if self._is_enough(
                    line - first + 1, offsets[line + 1] - offsets[first]
                ):
                    bounds.add((first, line))
                    break
        return bounds

    def _is_enough(self, n_lines: int, n_words: int) -> bool:
        return n_lines >= self.min_lines or n_words >= self.min_words


DEFAULT_RULE = LineDedupRule(min_documents=2)


def deduplicate_lines(docs: DataFrame, rule: LineDedupRule = DEFAULT_RULE) -> DataFrame:
    """Return each row's ``doc_id``, its ``text`` without duplicate spans, and ``lines_removed``.

    A line is removed if and only if it is in a qualifying span that also starts earlier, in the
    same document or in one with a smaller id, so the first occurrence of every line is kept.
    By default, all other copies of a line shared between documents are removed, however short.
    Lines are split on line feeds and trimmed before comparison. Blank lines neither count towards
    nor interrupt a span; they are removed along with the preceding line.

    Null and empty texts are returned unchanged, and texts are searched in full at any length. Null
    ids sort first. Rows that share only an id are ordered by text hash; rows that share both id
    and text are treated as one document and get the same result. Empty input returns an
    empty result. Other columns are not read.
    """
    lines_removed = coalesce(array_size("positions"), lit(0)).cast("long")
    return _apply_line_removals(docs, rule).select(
        "row.doc_id", "text", lines_removed.alias("lines_removed")
    )


def drop_repeated_lines(
    docs: DataFrame, rule: LineDedupRule = DEFAULT_RULE
) -> DataFrame:
    """Deduplicate lines, preserving all columns and dropping documents that lose every line."""
    all_lines_removed = col("positions").isNotNull() & (col("text") == "")
    deduped = _apply_line_removals(docs, rule).filter(~all_lines_removed)
    return deduped.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def find_repeated_lines(
    docs: DataFrame, rule: LineDedupRule = DEFAULT_RULE
) -> DataFrame:
    """Return the ``positions`` to remove per affected document, indexed over non-blank lines.

    Each occurrence of a fingerprint is joined only to the first one, never pairwise, and the
    match is extended in both directions. Windows covered by the extended match are duplicates.
    The rest differ from the first occurrence's windows and are matched against each other.
    """
    require_columns(docs, ["doc_id", "text"], "Line deduplication")
    if min(rule.min_lines, rule.min_words) < 1:
        raise FinishlineError("a run needs at least one line and one word")
    if rule.min_documents is not None and rule.min_documents < 1:
        raise FinishlineError("a shared line needs at least one document")
    fingerprints = docs.select(*document_key(), text_column()).mapInArrow(
        lambda batches: _winnow_batches(batches, rule), _FINGERPRINT_SCHEMA
    )
    location = struct(*DOCUMENT_KEY, "position").alias("place")
    fingerprints = materialize(fingerprints, "fingerprints").select(
        location, "fingerprint", "before", "after", "windows"
    )
    selected = fingerprints.filter(array_size("windows") > 0)
    matches = _later_occurrences(selected, ["fingerprint"], "before", "after").select(
        "place",
        "fingerprint",
        "before",
        "after",
        _common_prefix_length("before", "first.before").alias("extends_back"),
        _common_prefix_length("after", "first.after").alias("extends_forth"),
        inline("windows"),
    )
    n_before, n_after = col("back"), col("forth")
    is_covered = (n_before <= col("extends_back")) & (n_after <= col("extends_forth"))
    context = xxhash64(
        n_before, F.slice("before", 1, n_before), F.slice("after", 1, n_after)
    )
    lines = sequence(col("place.position") - n_before, col("place.position") + n_after)
    windows = matches.select(
        "place",
        "fingerprint",
        context.alias("context"),
        lines.alias("lines"),
        is_covered.alias("is_covered"),
    )
    windows = materialize(windows, "windows")
    context_matches = _later_occurrences(
        windows.filter(~col("is_covered")), ["fingerprint", "context"]
    )
    duplicates = windows.filter("is_covered").unionByName(
        context_matches.select(*windows.columns)
    )
    positions = duplicates.select(
        "place.doc_id", "place.text_hash", explode("lines").alias("line")
    )
    if rule.min_documents is not None:
        positions = positions.unionByName(
            _find_shared_lines(fingerprints, rule.min_documents)
        )
    return positions.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set("line")).alias("positions")
    )


def winnow(lines: Sequence[str], rule: LineDedupRule) -> Iterator[tuple]:
    """Yield each selected line's position, hash, neighbouring hashes (nearest first) and windows.

    If ``rule.min_documents`` is set, also yield the remaining lines, with no neighbours or windows.
    """
    digests = [xxhash.xxh3_128_digest(line.encode()) for line in lines]
    hashes = [int.from_bytes(digest[:8], signed=True) for digest in digests]
    selected: dict[int, list[tuple[int, int]]] = {}
    for first, last in rule.windows(
        [len(line.split(None, rule.min_words)) for line in lines]
    ):
        position = min(range(first, last + 1), key=digests.__getitem__)
        selected.setdefault(position, []).append((position - first, last - position))
    for position, windows in selected.items():
        n_before, n_after = map(max, zip(*windows))
        before = hashes[position - n_before : position][::-1]
        after = hashes[position + 1 : position + 1 + n_after]
        yield position, digests[position], before, after, windows
    if rule.min_documents is not None:
        for position, digest in enumerate(digests):
            if position not in selected:
                yield position, digest, [], [], []


def _winnow_batches(
    batches: Iterator[pa.RecordBatch], rule: LineDedupRule
) -> Iterator[pa.RecordBatch]:
    hashes_type = pa.list_(pa.int64())
    windows_type = pa.list_(pa.struct({"back": pa.int32(), "forth": pa.int32()}))
    fields = {"position": pa.int32(), "fingerprint": pa.binary(), "before": hashes_type}
    fingerprint_type = pa.struct(
        {**fields, "after": hashes_type, "windows": windows_type}
    )
    for batch in slice_batches(batches):
        fingerprints = [
            list(
                winnow(
                    [trimmed for line in text.split("\n") if (trimmed := line.strip())],
                    rule,
                )
            )
            for text in batch["text"].to_pylist()
        ]
        fingerprints = pa.array(fingerprints, pa.list_(fingerprint_type))
        keys = batch.select(DOCUMENT_KEY).take(fingerprints.value_parent_indices())
        columns = [*keys.columns, *fingerprints.flatten().flatten()]
        yield pa.record_batch(columns, [*DOCUMENT_KEY, *fingerprint_type.names])


def _later_occurrences(
    df: DataFrame, keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Return all but the first row per key, ordered by ``place``, with the ``first`` attached."""
    joined = with_group_aggregates(
        df,
        keys,
        "place",
        [
            F.min(struct("place", *extra_cols)).alias("first"),
            count("*").alias("occurrences"),
        ],
        refine=lambda groups: groups.filter(col("occurrences") > 1),
    )
    return joined.filter(col("place") > col("first.place"))


def _find_shared_lines(fingerprints: DataFrame, min_documents: int) -> DataFrame:
    """Return all but the first occurrence of lines in at least ``min_documents`` documents."""
    doc_count = count_distinct(struct("place.doc_id", "place.text_hash"))
    joined = with_group_aggregates(
        fingerprints.select("place", "fingerprint"),
        ["fingerprint"],
        "place",
        [F.min("place").alias("first"), doc_count.alias("documents")],
        refine=lambda groups: groups.filter(col("documents") >= min_documents),
    )
    duplicates = joined.filter(col("place") > col("first"))
    return duplicates.select(
        "place.doc_id", "place.text_hash", col("place.position").alias("line")
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    matches = zip_with(left_col, right_col, lambda left, right: left.eqNullSafe(right))
    return array_position(array_append(matches, False), False) - 1


def _apply_line_removals(docs: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Remove duplicate lines, sending only the affected texts to the Python UDF."""

    @arrow_udf("string")
    def remove_lines_udf(texts: pa.Array, positions: pa.Array) -> pa.Array:
        edited = (
            (
                _remove_lines(text.as_py(), set(to_remove.as_py()))
                if to_remove.is_valid
                else None
            )
            for text, to_remove in zip(texts, positions)
        )
        return pa.array(edited, pa.string())

    edits = materialize(find_repeated_lines(docs, rule), "edits")
    joined = adaptive_join(
        docs.select(row_struct(), *document_key()), edits, DOCUMENT_KEY, "left"
    )
    text_to_edit = when(col("positions").isNotNull(), text_column("row.text"))
    # Mark the UDF nondeterministic so that a downstream filter on the text does not re-evaluate it.
    text = coalesce(
        remove_lines_udf.asNondeterministic()(text_to_edit, "positions"), "row.text"
    )
    return joined.withColumn("text", text)


def _remove_lines(text: str, positions: set[int]) -> str:
    retained_lines, position = [], -1
    for line in text.split("\n"):
        position += bool(line.strip())
        if max(position, 0) not in positions:
            retained_lines.append(line)
    return "\n".join(retained_lines)
