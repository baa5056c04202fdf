"""Write a corpus as binary token files that support random access to any token.

The output folder contains the files under ``shards`` and a ``manifest`` table with each file's
``start`` offset in the global token stream. Each file has the following layout.

* Header, big-endian: ``TOKDAC01``, then four 64-bit integers: the range partition id, the file's
  token offset within that partition, the document count and the token count.
* Sections, little-endian, each prefixed with a 64-bit byte length and padded to a multiple of 8:
  document ids, their null mask (one byte per document), document token offsets, the file's
  vocabulary of token ids by descending frequency, and the levels of :mod:`finishline.llm.dac`.
  The encoded values are indices into that vocabulary, so frequent tokens need only one chunk.
* A trailing line feed. Files are written through Spark's text sink, whose commit protocol makes
  task retries safe on every file system that Spark can write to.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, conv, substring, substring_index

from finishline.llm.batches import segments_to_binary, lengths_to_offsets
from finishline.llm.dac import AddressableCodes
from finishline.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    materialize,
    text_column,
    exclusive_running_sum,
)
from finishline.llm.tokenizing import ID_TYPE, Encoding
from finishline.runtime import require_columns
from finishline.sources.folders import join_path
from finishline.sources.tables import read_table, table_path

MAGIC = b"TOKDAC01"
_HEADER_FIELDS = ("part", "start_in_part", "n_docs", "n_tokens")
_HEADER_FORMAT = ">8s4q"
_LENGTH_FORMAT = "<q"


class TokenFile:
    """A zero-copy view of a token file. With a ``numpy.memmap``, data is read on demand."""

    def __init__(self, content):
        data = np.frombuffer(content, np.uint8)
        if data[: len(MAGIC)].tobytes() != MAGIC:
            raise ValueError("this is not a token file")
        header = struct.unpack_from(_HEADER_FORMAT, data)
        _, self.part, self.start_in_part, self.n_docs, self.n_tokens = header
        sections = []
        offset = struct.calcsize(_HEADER_FORMAT)
        while offset + 8 < len(data):
            (length,) = struct.unpack_from(_LENGTH_FORMAT, data, offset)
            offset += 8
            sections.append(data[offset : offset + length])
            offset += length + -length % 8
        if offset != len(data) - 1:
            raise ValueError("the token file is incomplete")
        self._doc_ids = sections[0].view("<i8")
        self._null_ids = sections[1].view(bool)
        self.offsets = sections[2].view("<i8")
        self._ids = sections[3].view(ID_TYPE)
        self._codes = AddressableCodes.from_sections(self.n_tokens, sections[4:])

    def doc_ids(self) -> pa.Array:
        return pa.array(self._doc_ids, mask=self._null_ids)

    def tokens_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions in this file."""
        return self._ids[self._codes.take(positions)]

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the given zero-based index in this file."""
        return self.tokens_at(np.arange(self.offsets[index], self.offsets[index + 1]))

    def tokens(self) -> np.ndarray:
        return self._ids[self._codes.decode()]


def write_token_files(
    docs: DataFrame, encoding: Encoding, folder: str, file_tokens: int = 4 * 2**20
) -> DataFrame:
    """Tokenize all texts, write the ids in ascending ``doc_id`` order, and return the manifest.

    Files roll over at a document boundary shortly after ``file_tokens`` tokens. The manifest is
    written last, so it marks the output as complete. The write fails if output already exists.

    Null or empty texts produce only the end id, and documents are never split across files. Null
    ids sort first. Rows with duplicate ids are all written, ordered by a hash of their text.
    Empty input produces an empty manifest. Other columns are not read.
    """
    require_columns(docs, ["doc_id", "text"], "Writing token files")
    spark = docs.sparkSession

    def encode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for doc_ids, ids, lengths in _batch_into_files(
            encoding.encode_batches(batches), file_tokens
        ):
            content = _serialize_file(partition_id, token_offset, doc_ids, ids, lengths)
            yield pa.record_batch([pa.array([content], pa.binary())], ["content"])
            token_offset += len(ids)

    partitioned_df = docs.select(*document_key(), text_column()).repartitionByRange(
        *DOCUMENT_KEY
    )
    files_df = partitioned_df.sortWithinPartitions(*DOCUMENT_KEY).mapInArrow(
        encode_files, "content binary"
    )
    writer = files_df.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(join_path(folder, "shards"), compression="none", lineSep="\n")

    header_cols = [
        conv(F.hex(substring("content", 8 * index + 1, 8)), 16, 10)
        .cast("long")
        .alias(name)
        for index, name in enumerate(_HEADER_FIELDS, start=1)
    ]
    file_name = substring_index("path", "/", -1).alias("file")
    headers_df = materialize(
        _read_shard_files(spark, folder).select(file_name, *header_cols), "headers"
    )
    partitions_df = headers_df.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    partitions_df = partitions_df.select(
        "part", exclusive_running_sum(col("tokens"), "part").alias("part_start")
    )
    _with_start_offset(headers_df, partitions_df).write.parquet(
        table_path(folder, "manifest")
    )
    return read_table(spark, folder, "manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is binary. Decode it with ``numpy.frombuffer(ids, ID_TYPE)``.
    """

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (content for batch in batches for content in batch["content"]):
            token_file = TokenFile(content.as_py())
            yield pa.record_batch(
                {
                    "doc_id": token_file.doc_ids(),
                    "part": np.full(token_file.n_docs, token_file.part),
                    "start_in_part": token_file.start_in_part + token_file.offsets[:-1],
                    "n_tokens": np.diff(token_file.offsets),
                    "ids": segments_to_binary(token_file.tokens(), token_file.offsets),
                }
            )

    schema = "doc_id long, part long, start_in_part long, n_tokens long, ids binary"
    documents_df = (
        _read_shard_files(spark, folder)
        .select("content")
        .mapInArrow(decode_files, schema)
    )
    manifest_df = read_table(spark, folder, "manifest")
    partitions_df = manifest_df.groupBy("part").agg(F.min("start").alias("part_start"))
    return _with_start_offset(documents_df, partitions_df).select(
        "doc_id", "start", "n_tokens", "ids"
    )


def _read_shard_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(join_path(folder, "shards"))
        .filter(col("length") > 0)
    )


def _with_start_offset(df: DataFrame, partitions_df: DataFrame) -> DataFrame:
    """Add the global ``start`` offset. ``partitions_df`` has one row per written partition."""
    start = col("part_start") + col("start_in_part")
    df = df.join(broadcast(partitions_df), "part").withColumn("start", start)
    return df.drop("part_start", "start_in_part")


def _batch_into_files(
    encoded_batches: Iterator[tuple], file_tokens: int
) -> Iterator[tuple]:
    """Buffer encoded batches and yield the document ids, token ids and lengths for each file."""
    doc_ids, ids, lengths = [], [], []
    for batch, batch_ids, offsets in encoded_batches:
        doc_ids.append(batch["doc_id"])
        ids.append(batch_ids)
        lengths.append(np.diff(offsets))
        if sum(map(len, ids)) >= file_tokens:
            yield pa.concat_arrays(doc_ids), np.concatenate(ids), np.concatenate(
                lengths
            )
            doc_ids, ids, lengths = [], [], []
    if ids:
        yield pa.concat_arrays(doc_ids), np.concatenate(ids), np.concatenate(lengths)


def _serialize_file(
    partition_id: int,
    token_offset: int,
    doc_ids: pa.Array,
    ids: np.ndarray,
    lengths: np.ndarray,
) -> bytes:
    counts = np.zeros(int(ids.max()) + 1, np.int64)
    np.add.at(counts, ids, 1)
    ids_by_frequency = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    ranks = np.zeros(len(counts), np.min_scalar_type(len(ids_by_frequency)))
    ranks[ids_by_frequency] = np.arange(len(ids_by_frequency))
    sections = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        lengths_to_offsets(lengths).astype("<i8"),
        ids_by_frequency.astype(ID_TYPE),
        *AddressableCodes.encode(ranks[ids]).sections(),
    ]
    buffers = [
        struct.pack(
            _HEADER_FORMAT, MAGIC, partition_id, token_offset, len(doc_ids), len(ids)
        )
    ]
    for section in sections:
        length = section.nbytes
        buffers += [
            struct.pack(_LENGTH_FORMAT, length),
            section.tobytes(),
            bytes(-length % 8),
        ]
    return b"".join(buffers)
