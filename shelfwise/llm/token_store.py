"""Storage for a corpus as a single Simple-8b encoded stream of token ids.

A store is a directory with two tables. Parquet is the container format so that Spark handles the
file commits, on any file system and even if executors fail during the write.

``segments``
    One row per run of complete documents (about a million ids), in stream order: ``words``
    (little-endian 64-bit), ``block_offsets``, the ``doc_ids`` and their ``lengths``, the ``part``
    (file) that contains the row and the ``offset`` of its first id within that part.
``parts``
    The start offset of each part in the stream. It is written last and marks the store as complete.
"""

from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import simple8b
from shelfwise.llm.batches import (
    BATCH_BYTES,
    MAX_CACHE_ENTRIES,
    BoundedCache,
    split_batches,
    lists,
    offsets,
)
from shelfwise.llm.documents import doc_id, text, text_hash
from shelfwise.llm.ordering import partition_offsets
from shelfwise.llm.pre_tokens import Piece, PreTokenizer
from shelfwise.llm.vocabularies import broadcast_factory, read_vocabulary
from shelfwise.sources import files

SEGMENT_SCHEMA = (
    "offset long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "block_offsets array<long>, words binary"
)
ID_TYPE = np.dtype("<i4")


class _Encoder:
    """Encodes text with the tokenizers library, caching the ids of each distinct pre-token."""

    def __init__(self, tokenizer_json: str, eos_id: int) -> None:
        self._pre_tokenizer = PreTokenizer(tokenizer_json)
        self._end_id = eos_id
        self._merged = BoundedCache(self._merge, 2 * MAX_CACHE_ENTRIES)

    def _merge(self, piece: Piece) -> bytes:
        if isinstance(piece, str):
            piece = [token.id for token in self._pre_tokenizer.model.tokenize(piece)]
        return array("i", piece).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's token count, including EOS."""
        split = self._pre_tokenizer.split(texts)
        encoded_pieces = list(map(self._merged.__getitem__, split.pieces))
        ids = np.frombuffer(b"".join(encoded_pieces), np.int32)
        piece_lengths = np.fromiter(map(len, encoded_pieces), np.int64) // ids.itemsize
        lengths = split.totals(piece_lengths)
        ids_with_eos = np.insert(
            split.joined(ids, piece_lengths), np.cumsum(lengths), self._end_id
        )
        return ids_with_eos, lengths + 1


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    segment_bytes: int = BATCH_BYTES,
) -> None:
    """Encode the documents, each followed by ``eos_id``, into a new store at ``path``.

    The stream is sorted by ``doc_id`` ascending, nulls last, with ties broken by text hash. An
    empty or null text is stored as just the EOS token. A segment holds about ``segment_bytes`` of
    text, or one longer document. An existing store is never overwritten.
    """
    spark = documents.sparkSession
    get_encoder = broadcast_factory(
        spark, _Encoder, read_vocabulary(tokenizer_path), eos_id
    )

    def pack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in split_batches(batches, "text", segment_bytes):
            ids, lengths = get_encoder().encode(batch["text"])
            words, block_offsets = simple8b.encode(ids)
            yield pa.record_batch(
                {
                    "offset": [offset],
                    "n_ids": [len(ids)],
                    "doc_ids": lists(batch["doc_id"], [len(batch)]),
                    "lengths": [lengths],
                    "block_offsets": [block_offsets],
                    "words": [words.tobytes()],
                }
            )
            offset += len(ids)

    sort_keys = F.asc_nulls_last("doc_id"), "text_hash"
    (
        documents.select(doc_id(), text_hash(), text())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(pack_segments, SEGMENT_SCHEMA)
        .withColumn("part", F.spark_partition_id())
        .withColumns(
            {"first_id": F.array_min("doc_ids"), "last_id": F.array_max("doc_ids")}
        )
        # Readers split and buffer by row group, so each row group must be flushed after a few rows.
        .write.option("parquet.block.size", 16 * 2**20)
        .option("parquet.page.size.row.check.min", 1)
        .parquet(files.join(path, "segments"), compression="none")
    )
    segments = spark.read.parquet(files.join(path, "segments"))
    parts = partition_offsets(segments, "n_ids").select("part", "part_start")
    parts.coalesce(1).write.parquet(files.join(path, "parts"))


def read_tokens(
    spark: SparkSession,
    path: str,
    doc_id_range: tuple[int, int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` offset in the stream and token ``ids``.

    ``doc_id_range`` filters to an inclusive range of ``doc_id``. Other segments are then skipped by
    predicate pushdown, and other blocks by their offsets. With ``as_bytes``, the ids are returned
    as a buffer of little-endian 32-bit integers instead of a list, for direct use by a data loader.
    """
    segments = spark.read.parquet(files.join(path, "segments"))
    if doc_id_range:
        segments = segments.filter(F.col("last_id") >= doc_id_range[0])
        segments = segments.filter(F.col("first_id") <= doc_id_range[1])

    def unpack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_struct_array():
                yield _unpack_segment(segment, doc_id_range, as_bytes)

    # The parts table has one row per write task, so it is small enough to broadcast.
    parts = F.broadcast(spark.read.parquet(files.join(path, "parts")))
    schema = f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}"
    return segments.join(parts, "part").mapInArrow(unpack_segments, schema)


def _unpack_segment(
    segment: pa.StructScalar, doc_id_range: tuple[int, int] | None, as_bytes: bool
) -> pa.RecordBatch:
    doc_ids = segment["doc_ids"].values
    first, stop = 0, len(doc_ids)
    if doc_id_range:
        first = pc.less(doc_ids, doc_id_range[0]).true_count
        stop = max(first, pc.less_equal(doc_ids, doc_id_range[1]).true_count)
    bounds = offsets(segment["lengths"].values.to_numpy())[first : stop + 1]
    words = np.frombuffer(segment["words"].as_buffer(), simple8b.WORD_TYPE)
    block_offsets = segment["block_offsets"].values.to_numpy()
    ids = simple8b.decode_range(words, block_offsets, bounds[0], bounds[-1]).astype(
        ID_TYPE
    )
    if as_bytes:
        buffers = [
            ids[start:end].tobytes() for start, end in pairwise(bounds - bounds[0])
        ]
        ids_by_doc = pa.array(buffers, pa.binary())
    else:
        ids_by_doc = lists(ids, np.diff(bounds))
    return pa.record_batch(
        {
            "doc_id": doc_ids[first:stop],
            "start": segment["part_start"].as_py()
            + segment["offset"].as_py()
            + bounds[:-1],
            "ids": ids_by_doc,
        }
    )
