"""Pack documents into fixed-length training sequences using hierarchical best-fit bin packing.

Each partition packs its own pieces with best-fit decreasing as it tokenizes them. Nearly full bins
are final, so most tokens are never shuffled. The remaining pieces from all partitions are
hash-partitioned into the leaves of a merge tree and repacked. Bins that are still underfull are
promoted to the parent as single items, and each internal node packs its children's bins in the
same way. No node holds much more than a leaf's row count.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from finishline.errors import FinishlineError
from finishline.llm.batches import segments_to_binary, concat_ranges
from finishline.llm.frames import id_column, materialize, text_column, row_struct
from finishline.llm.tokenizing import Encoding
from finishline.runtime import require_columns

MIN_FILL_RATIO = 0.995

_FIRST_MERGED_ID = 2**62
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
_PLACEMENT_SCHEMA = (
    "node long, item long, bin long, offset long, fill long, moves_up boolean"
)


def pack_documents(
    docs: DataFrame,
    encoding: Encoding,
    capacity: int,
    payload: Sequence[Column | str] = ("ids",),
    full_share: float = MIN_FILL_RATIO,
) -> DataFrame:
    """Tokenize the documents, split those longer than ``capacity``, and pack the pieces.

    Returns one row per piece: ``doc_id``, zero-based ``piece``, its ``start`` in the document,
    ``length``, the ``payload``, ``sequence_id`` and its ``offset`` in the sequence, with no gaps.
    ``payload`` selects what to keep from the piece's binary ``ids``. A bin is considered full once
    its fill ratio reaches ``full_share``.

    A null or empty text yields one piece holding the end token, and long texts are never
    truncated. Each row is a separate document, even if its id is null or duplicated. Pieces of
    equal length are placed in input order. Empty input gives no rows. Other columns are not read.
    """
    require_columns(docs, ["doc_id", "text"], "Packing")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << 32
        for batch, token_ids, doc_offsets in encoding.encode_batches(batches):
            pieces = _split_documents(
                batch["doc_id"], token_ids, doc_offsets, capacity
            ).sort_by([("length", "descending")])
            lengths = pieces["length"].to_pylist()
            bins, bin_offsets = map(np.array, best_fit(lengths, capacity))
            is_underfull = np.bincount(bins, lengths)[bins] < full_share * capacity
            pieces = pieces.append_column(
                "sequence_id", pa.array(base_id + bins, mask=is_underfull)
            )
            yield pieces.append_column("offset", pa.array(bin_offsets))
            base_id += len(pieces)

    pieces = docs.select(id_column(), text_column()).mapInArrow(
        pack_partition, _PIECE_SCHEMA
    )
    columns = "doc_id", "piece", "start", "length", *payload, "sequence_id", "offset"
    pieces, sequence_id = materialize(pieces.select(*columns), "pieces"), col(
        "sequence_id"
    )
    repacked = pack_pieces(
        pieces.filter(sequence_id.isNull()), capacity, full_share=full_share
    )
    repacked = repacked.withColumn("sequence_id", _FIRST_MERGED_ID + sequence_id)
    return pieces.filter(sequence_id.isNotNull()).unionByName(repacked)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    leaf_rows: int = 32_768,
    fan_in: int = 8,
    full_share: float = MIN_FILL_RATIO,
) -> DataFrame:
    """Bin-pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` in that sequence.

    Offsets start at 0 and leave no gaps. A bin is considered full once its fill ratio reaches
    ``full_share``. Only lengths go through the merge tree; the other columns are joined back once,
    and existing ``sequence_id`` or ``offset`` columns are replaced. Ties and duplicate rows are
    packed as separate items. A null or negative length counts as zero, and a length above
    ``capacity`` raises an error.
    """
    require_columns(pieces, ["length"], "Packing")
    if fan_in < 2 or min(capacity, leaf_rows) < 1:
        raise FinishlineError(
            "capacity and leaf_rows must be positive, and fan_in at least 2"
        )
    # Materialize to keep the generated ids stable; recomputing a partition could change them.
    items = pieces.drop("sequence_id", "offset").select(
        row_struct(),
        monotonically_increasing_id().alias("item"),
        greatest(col("length").cast("long"), lit(0)).alias("size"),
    )
    items = materialize(items, "items")
    n_items, max_size = items.agg(count("*"), F.max("size")).first()
    if n_items and max_size > capacity:
        raise FinishlineError(
            f"a piece of {max_size} tokens does not fit into {capacity}"
        )

    def pack_node(node_items: pa.Table) -> pa.Table:
        return _pack_node(
            node_items, capacity, full_share, max(leaf_rows // fan_in, fan_in)
        )

    n_nodes = max(math.ceil(n_items / leaf_rows), 1)
    pending = items.select(
        pmod(xxhash64("item"), lit(n_nodes)).alias("node"), "item", "size"
    )
    levels = []
    while True:
        levels.append(
            materialize(
                pending.groupBy("node").applyInArrow(pack_node, _PLACEMENT_SCHEMA),
                "bins",
            )
        )
        if n_nodes == 1:
            break
        n_nodes = math.ceil(n_nodes / fan_in)
        parent = (col("node") % n_nodes).alias("node")
        pending = (
            levels[-1]
            .filter("moves_up")
            .select(parent, "item", col("fill").alias("size"))
        )

    placements = _resolve_placements(levels).withColumnRenamed("bin", "sequence_id")
    return items.join(placements, "item").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with binary ``ids`` and per-piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def best_fit(sizes: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in, opening a new bin if needed.

    Returns each item's bin id (the index of the bin's first item) and its offset in that bin.
    """
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    bins, offsets = [], []
    for item_idx, size in enumerate(sizes):
        best_fit_idx = bisect_left(free_sizes, size)
        if best_fit_idx == len(free_sizes):
            free_size, bin_id = capacity, item_idx
        else:
            free_size = free_sizes[best_fit_idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit_idx]
        bins.append(bin_id)
        offsets.append(capacity - free_size)
        if not bins_by_free_size[free_size - size]:
            insort(free_sizes, free_size - size)
        bins_by_free_size[free_size - size].append(bin_id)
    return bins, offsets


def _split_documents(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-np.diff(offsets) // capacity)
    doc_indices = np.repeat(np.arange(len(doc_ids)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_offsets = np.append(
        offsets[doc_indices] + piece_indices * capacity, len(token_ids)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(piece_offsets),
            "ids": segments_to_binary(token_ids, piece_offsets),
        }
    )


def _pack_node(
    items: pa.Table, capacity: int, full_share: float, max_promoted: int
) -> pa.Table:
    """Pack one node's items, largest first, and flag the first item of each bin to promote.

    Best fit leaves at most one bin half empty, and two bins over half full can never merge. The
    parent therefore only needs the ``max_promoted`` emptiest bins, and the rest are final.
    """
    items = items.sort_by([("size", "descending"), ("item", "ascending")])
    sizes = items["size"].to_numpy()
    bins, offsets = best_fit(sizes.tolist(), capacity)
    bin_loads = np.bincount(bins, sizes, len(sizes)).astype(np.int64)
    unique_bins = np.unique(bins)
    underfull = unique_bins[bin_loads[unique_bins] < full_share * capacity]
    is_promoted = np.zeros(len(sizes), bool)
    is_promoted[
        underfull[np.argsort(bin_loads[underfull], kind="stable")[:max_promoted]]
    ] = True
    return pa.table(
        {
            "node": items["node"],
            "item": items["item"],
            "bin": items["item"].take(bins),
            "offset": pa.array(offsets, pa.int64()),
            "fill": bin_loads,
            "moves_up": is_promoted,
        }
    )


def _resolve_placements(levels: Sequence[DataFrame]) -> DataFrame:
    """Traverse the merge tree top-down to resolve each leaf item's final bin and offset."""
    placements = levels[-1].select("item", "bin", "offset")
    for level in reversed(levels[:-1]):
        parent_placements = placements.toDF("bin", "final_bin", "shift")
        placements = level.join(parent_placements, "bin", "left").select(
            "item",
            coalesce("final_bin", "bin").alias("bin"),
            (col("offset") + coalesce("shift", lit(0))).alias("offset"),
        )
    return placements
