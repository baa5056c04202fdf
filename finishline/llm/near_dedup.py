"""Near-duplicate clustering using ProbMinHash signatures, LSH banding and exact verification.

Texts with identical shingles map to one graph *node*, and a cluster is a connected component of
the similarity graph. Buckets are never expanded into all candidate pairs:

1. Each member of an LSH bucket is verified against the bucket's shortest text.
2. This resolves buckets of size two and buckets whose members end up in one cluster. Members of
   the remaining buckets go through an exact prefix filter, which groups texts only if they share
   one of their rarest shingles. Boilerplate common to many texts thus triggers no comparisons.
3. Each member of a group is verified against the group's most central text, which merges large
   sets of near duplicates in linear time.
4. Groups that still span clusters are searched exactly within tasks, in bounded-size tiles that
   return only edges that merge clusters. No match within a bucket is missed, whatever its size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from finishline.errors import FinishlineError
from finishline.llm.batches import slice_batches
from finishline.llm.components import connected_components, join_component_roots
from finishline.llm.frames import (
    DOCUMENT_KEY,
    adaptive_join,
    document_key,
    materialize,
    text_column,
    row_struct,
    drop_duplicate_rows,
)
from finishline.llm.probminhash import ShingleBags, band_buckets, probability_jaccard
from finishline.operators.joins import with_group_aggregates
from finishline.operators.ordering import cumulative_frame
from finishline.runtime import require_columns

# Prevents floating-point error from dropping a pair that is exactly at the threshold.
_TOLERANCE = 1e-9
# Texts verified per pivot replica, and the maximum number of replicas. Past that cap, parts grow.
_PART_ROWS, _MOST_PARTS = 128, 65_536
# A tile holds two chunks of up to about twice this size. Each text adds a fixed overhead.
_CHUNK_BYTES = 2**19
_TEXT_OVERHEAD_BYTES = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s**band_rows)**bands``.
    With the defaults, that is 5 in 100,000 at the threshold and 4 in 10 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5


def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each input row.

    Each near-duplicate cluster is identified by its smallest ``doc_id``, and exactly one row with
    that id is kept. Null, empty and blank texts form one cluster. A text shorter than a shingle
    only matches texts with the same words, and long texts are never truncated. Null ids sort
    first, and repeated rows are treated as ordinary duplicates. Empty input gives an empty
    result. Other columns are not read.
    """
    document_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("doc_id")
    is_kept = col("is_keeper") & (row_number().over(document_window) == 1)
    return _cluster_documents(docs, similarity).select(
        "doc_id", "class_id", "class_size", is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`near_duplicates` keeps, with all their columns."""
    duplicates = _cluster_documents(docs, similarity).filter(col("class_size") > 1)
    return drop_duplicate_rows(
        docs.select(row_struct(), *document_key()), duplicates, DOCUMENT_KEY
    )


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    require_columns(docs, ["doc_id", "text"], "Near deduplication")
    if not 0 < similarity.threshold <= 1:
        raise FinishlineError("the similarity threshold must be above 0 and at most 1")
    texts = docs.select(*document_key(), text_column())
    doc_buckets = materialize(_compute_lsh_buckets(texts, similarity), "profiles")
    doc_key = struct(*DOCUMENT_KEY)
    nodes = doc_buckets.groupBy("node").agg(
        F.min(doc_key).alias("first"),
        count("*").alias("copies"),
        any_value("buckets").alias("buckets"),
    )
    nodes = materialize(nodes, "nodes")

    clusters = with_group_aggregates(
        join_component_roots(
            nodes.drop("buckets"), _find_components(texts, nodes, similarity)
        ),
        ["root"],
        "node",
        [F.min("first").alias("keeper"), F.sum("copies").alias("class_size")],
        refine=lambda groups: groups.filter(col("class_size") > 1),
    )
    clusters = materialize(clusters.select("node", "keeper", "class_size"), "classes")
    canonical_key = coalesce("keeper", doc_key)
    return adaptive_join(
        doc_buckets.drop("buckets"), clusters, ["node"], "left", spread_by="doc_id"
    ).select(
        *DOCUMENT_KEY,
        canonical_key["doc_id"].alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (canonical_key == doc_key).alias("is_keeper"),
    )


def _compute_lsh_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            bags = ShingleBags.of(batch["text"], similarity.shingle_words)
            signatures = bags.signatures(similarity.bands * similarity.band_rows)
            node_ids = pa.array(map(bags.name, range(len(bags))), pa.binary())
            buckets = pa.array(list(band_buckets(signatures, similarity.bands)))
            keys = batch.select(DOCUMENT_KEY)
            yield keys.append_column("node", node_ids).append_column("buckets", buckets)

    return texts.mapInArrow(
        hash_batches, "doc_id long, text_hash long, node binary, buckets array<long>"
    )


def _find_components(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    members = with_group_aggregates(
        nodes.select("node", explode("buckets").alias("bucket")),
        ["bucket"],
        "node",
        [F.min("node").alias("pivot"), count("*").alias("size")],
        refine=lambda buckets: buckets.filter(col("size") > 1),
    )
    members = materialize(members, "members")
    candidate_keys = materialize(
        nodes.join(members, "node", "left_semi").select("node", "first.*"), "wanted"
    )
    texts = (
        adaptive_join(texts, candidate_keys, DOCUMENT_KEY)
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    texts = materialize(texts, "candidates")

    components = connected_components(_verify_candidates(members, texts, similarity))
    unresolved_members = with_group_aggregates(
        join_component_roots(
            members.filter(col("size") > 2).select("bucket", "node"), components
        ),
        ["bucket"],
        "node",
        [(F.min("root") != F.max("root")).alias("is_mixed")],
        refine=lambda buckets: buckets.filter("is_mixed"),
    )
    texts = materialize(
        texts.join(unresolved_members, "node", "left_semi"), "unsettled"
    )
    return (
        components
        if texts.isEmpty()
        else _merge_components_exactly(texts, components, similarity)
    )


def _verify_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (``node``, ``pivot``) pairs whose exact similarity meets the threshold.

    Each group of ``size`` texts is split into parts. The pivot's text is replicated once per part
    and sorted before that part's other texts.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            bags = ShingleBags.of(batch["text"], similarity.shingle_words)
            scores = np.zeros(len(batch))
            for row_idx, is_pivot in enumerate(batch["is_pivot"].to_pylist()):
                if is_pivot:
                    pivot_bag = bags.bag(row_idx)
                else:
                    scores[row_idx] = probability_jaccard(pivot_bag, bags.bag(row_idx))
            yield batch.select(["node", "pivot"]).filter(
                scores >= similarity.threshold - _TOLERANCE
            )

    n_parts = least(ceil(F.max("size") / _PART_ROWS), lit(_MOST_PARTS))
    salt = pmod(xxhash64("node"), n_parts).alias("part")
    pairs = (
        members.filter(col("node") != col("pivot")).groupBy("node", "pivot").agg(salt)
    )
    endpoints = pairs.select(
        "pivot", "part", explode(array("node", "pivot")).alias("node")
    )
    return (
        endpoints.distinct()
        .join(texts, "node")
        .withColumn("is_pivot", col("node") == col("pivot"))
        .repartition("pivot", "part")
        .sortWithinPartitions("pivot", "part", desc("is_pivot"))
        .mapInArrow(verify_batches, "node binary, pivot binary")
    )


def _merge_components_exactly(
    texts: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Merge all components connected by a near-duplicate pair in ``texts``."""
    groups = _prefix_shingles(texts, similarity)
    for find_edges in (_verify_candidates, _find_edges_in_tiles):
        groups = materialize(
            _unresolved_groups(groups, components, similarity), "groups"
        )
        if groups.isEmpty():
            break
        components = connected_components(
            components.union(find_edges(groups, texts, similarity))
        )
    return components


def _unresolved_groups(
    groups: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the groups that span components, keeping only members that could still match.

    The ``pivot`` has the minimum slack, so a candidate for any member is also one for the pivot.
    """
    members = with_group_aggregates(
        join_component_roots(groups.select("shingle", "node", "slack"), components),
        ["shingle"],
        "node",
        [
            (F.min("root") != F.max("root")).alias("is_mixed"),
            count("*").alias("size"),
            F.min(struct("slack", "node")).alias("best"),
        ],
        refine=lambda shingles: shingles.filter("is_mixed"),
    )
    max_slack = 1 / similarity.threshold - 1 + _TOLERANCE
    members = members.filter(col("slack") + col("best.slack") <= max_slack)
    return members.withColumn("pivot", col("best.node")).drop("is_mixed", "best")


def _find_edges_in_tiles(
    groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough edges to merge all clusters that have a matching pair within the groups.

    Overlapping groups form a *region*, which is split into chunks. Texts outside its largest
    cluster go in the first chunks, and a tile pairs one of those with any chunk. The cost is thus
    proportional to the number of such texts times the region size, and a region that fits in one
    chunk is not replicated.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        bags = ShingleBags.of(tile["text"].combine_chunks(), similarity.shingle_words)
        labels = tile["root"].combine_chunks().dictionary_encode().indices.to_numpy()
        edges = bags.spanning_links(labels, similarity.threshold - _TOLERANCE)
        endpoints = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table(
            [tile["node"].take(indices) for indices in endpoints], ["node", "other"]
        )

    regions = connected_components(groups.select("node", "pivot").distinct())
    members = join_component_roots(
        groups.select("node", col("root").alias("own")).distinct(), regions
    )
    members = materialize(
        members.toDF("node", "root", "region").join(texts, "node"), "regions"
    )

    size_in_chunks = (
        F.sum(octet_length("text") + _TEXT_OVERHEAD_BYTES) / _CHUNK_BYTES
    ).alias("chunks")
    region_sizes = (
        members.groupBy("region", "root").agg(size_in_chunks).groupBy("region")
    )
    region_sizes = region_sizes.agg(
        max_by("root", "chunks").alias("largest"),
        ceil(F.sum("chunks")).alias("n_chunks"),
        greatest(ceil(F.sum("chunks") - F.max("chunks")), lit(1)).alias("n_outer"),
    )
    chunk = col("chunk")
    paired_chunk = col("partner")
    n_chunks = col("n_chunks")
    n_outer = col("n_outer")
    n_eligible_chunks = when(col("root") == col("largest"), n_chunks).otherwise(n_outer)
    paired_chunks = sequence(
        lit(0), when(chunk < n_outer, n_chunks).otherwise(n_outer) - 1
    )
    return (
        adaptive_join(
            members, materialize(region_sizes, "sizes"), ["region"], spread_by="node"
        )
        .withColumn("chunk", pmod(xxhash64("node"), n_eligible_chunks))
        .withColumn("partner", explode(paired_chunks))
        .withColumns(
            {
                "first": least(chunk, paired_chunk),
                "second": greatest(chunk, paired_chunk),
            }
        )
        .groupBy("region", "first", "second")
        .applyInArrow(search_tile, "node binary, other binary")
    )


def _prefix_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the shingles that could be the rarest one a text shares with a near duplicate.

    If a shingle and all more frequent ones make up a fraction ``m`` of a text's weight, the text's
    *slack* at that shingle is ``1 / m - 1``. Two texts with slacks ``a`` and ``b`` at their rarest
    shared shingle have a similarity of at most ``1 / (1 + a + b)``.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            bags = ShingleBags.of(batch["text"], similarity.shingle_words)
            text_indices, norm_weights = bags.shares()
            columns = [
                batch["node"].take(text_indices),
                bags.hashes.view(np.int64),
                norm_weights,
            ]
            yield pa.record_batch(columns, ["node", "shingle", "share"])

    shared_shingles = with_group_aggregates(
        texts.mapInArrow(explode_shingles, "node binary, shingle long, share double"),
        ["shingle"],
        "node",
        [count("*").alias("size")],
        refine=lambda shingles: shingles.filter(col("size") > 1),
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("size"), "shingle")
    prefixes = shared_shingles.withColumn(
        "share", F.sum("share").over(cumulative_frame(frequency_window))
    )
    prefixes = prefixes.filter(col("share") >= similarity.threshold - _TOLERANCE)
    return prefixes.select("shingle", "node", (1 / col("share") - 1).alias("slack"))
