"""Word shingling, and selection of each document's rarest shingles by document frequency.

Counting with one row per shingle would shuffle several times the corpus size. Instead, documents
are packed into chunks of a few megabytes, and each chunk sends one message per aggregation bucket:
a four-byte tag and a count for each of its distinct shingles in that bucket. The bucket responds
with one byte per shingle. A passage repeated throughout the corpus costs one entry per chunk.

There are as many buckets as chunks, so both stay small. To avoid tiny messages, a sender addresses
at most ``FAN_OUT`` buckets. If more are needed, the buckets merge their input and forward it to
sub-buckets in the same way, and the responses return along the same path.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwise.llm.batches import split_batches, offsets, to_utf8_bytes
from shelfwise.llm.documents import doc_id, text, text_hash
from shelfwise.scratch import create_scratch_dir, scratch_scope, staged

FAN_OUT = 4096

# A prefix is extended by one extra shingle per this many shingles in the set.
SHINGLES_PER_EXTRA = 16

# An odd multiplier that combines the hashes of a shingle's words.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_MESSAGE_SCHEMA = pa.schema(
    dict.fromkeys(["group", "bucket", "sender", "sender_bucket"], pa.int64())
    | dict.fromkeys(["tags", "counts"], pa.binary())
)
_RESPONSE_SCHEMA = "sender long, sender_bucket long, bucket long, levels binary"
_DESCRIPTION_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "n_shingles": pa.int64(),
        "set_key": pa.binary(),
        "home": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "text": pa.binary(),
    }
)


def shingle_set(content: bytes, width: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of the distinct ``width``-word shingles in a UTF-8 text.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, and a
    text with no words yields none.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, content.lower().split()), np.uint64
    )
    if not len(word_hashes):
        return word_hashes
    num_shingles = max(len(word_hashes) - width + 1, 1)
    hashes = word_hashes[:num_shingles].copy()
    for i in range(1, min(width, len(word_hashes))):
        hashes *= _MULTIPLIER
        hashes += word_hashes[i : i + num_shingles]
    hashes.sort()
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


def describe_sets(documents: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``n_shingles`` and prefix filtering columns.

    Two sets that meet the threshold share one of the rarest ``n - ceil(threshold * n) + 1``
    shingles of each, plus one more for each extra shingle added to both prefixes (Wang, Li and
    Feng, 2012). If none of the rarest occurs elsewhere, the document has no candidate matches and
    the remaining columns are null: the ``text``, the extended ``prefix`` without shingles unique to
    the document, the ``set_key`` shared by identical sets, and ``home``, a locality-sensitive key
    that similar sets usually share.
    """
    spark = documents.sparkSession

    def emit_shingle_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, packed in zip(batch["chunk"].to_pylist(), batch["packed"]):
                shingle_sets = [
                    shingle_set(content, width)
                    for content in to_utf8_bytes(_deserialize_table(packed)["text"])
                ]
                hashes_and_counts = np.unique(
                    np.concatenate(shingle_sets), return_counts=True
                )
                yield _build_messages(
                    *hashes_and_counts, sender=chunk_id, bucket=0, senders=num_chunks
                )

    def describe(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        return _describe_chunk(
            _deserialize_table(chunk["packed"][0]),
            _decode_levels(responses),
            width,
            threshold,
        )

    path = create_scratch_dir(spark, "shingles")
    schema = from_arrow_schema(_DESCRIPTION_SCHEMA)
    with scratch_scope():
        chunks = documents.select(doc_id(), text_hash(), text()).mapInArrow(
            _serialize_batches, "packed binary"
        )
        chunks = staged(chunks.withColumn("chunk", F.monotonically_increasing_id()))
        num_chunks = max(chunks.count(), 1)
        responses = _compute_frequency_levels(
            chunks.mapInArrow(emit_shingle_counts, from_arrow_schema(_MESSAGE_SCHEMA)),
            num_chunks,
        )
        cogrouped = chunks.groupBy("chunk").cogroup(responses.groupBy("sender"))
        cogrouped.applyInArrow(describe, schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in split_batches(batches, "text"):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"packed": [sink.getvalue().to_pybytes()]})


def _deserialize_table(packed: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(packed.as_py(), options=options).read_all()


def _concat_buffers(cells: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(cells.to_pylist()), dtype)


def _build_messages(
    hashes: np.ndarray, counts: np.ndarray, sender: int, bucket: int, senders: int
) -> pa.RecordBatch:
    """Partition one sender's sorted hashes across the sub-buckets of ``bucket``.

    The high 32 bits of a hash select the buckets, and the low 32 bits are its tag in the final
    bucket. Tag collisions only overestimate a shingle's frequency, so no matches are missed.
    """
    fan_out = min(senders, FAN_OUT)
    num_groups = ceil(senders / FAN_OUT)
    scaled = (hashes >> 32) * fan_out
    tags = hashes.astype(np.uint32)
    payloads = tags if num_groups == 1 else scaled << 32 | tags, counts.clip(
        max=255
    ).astype(np.uint8)
    sub_buckets, starts = np.unique(scaled >> 32, return_index=True)
    group = xxhash.xxh3_64_intdigest(sender.to_bytes(8)) % num_groups
    routing_fields = np.broadcast_arrays(
        group, bucket * fan_out + sub_buckets.astype(np.int64), sender, bucket
    )
    buffers = (
        [part.tobytes() for part in np.split(values, starts)[1:]] for values in payloads
    )
    return pa.record_batch(
        [*(field.tolist() for field in routing_fields), *buffers],
        schema=_MESSAGE_SCHEMA,
    )


def _compute_frequency_levels(messages: DataFrame, senders: int) -> DataFrame:
    """Compute the level of each tag in each message, as ``ceil(log2(document frequency))``."""

    def compute_levels(received: pa.Table) -> pa.Table:
        _, inverse, totals = _merge(received, np.uint32)
        return _build_response(
            received, np.ceil(np.log2(totals)).astype(np.uint8)[inverse]
        )

    def forward_counts(key: tuple[pa.Scalar, ...], received: pa.Table) -> pa.Table:
        hashes, _, totals = _merge(received, np.uint64)
        return pa.table(
            _build_messages(hashes, totals, key[0].as_py(), key[1].as_py(), num_groups)
        )

    def relay_responses(received: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_response(
            received, _decode_levels(responses)[_merge(received, np.uint64)[1]]
        )

    by_receiver = messages.groupBy("group", "bucket")
    num_groups = ceil(senders / FAN_OUT)
    if num_groups == 1:
        return by_receiver.applyInArrow(compute_levels, _RESPONSE_SCHEMA)
    child_responses = _compute_frequency_levels(
        by_receiver.applyInArrow(forward_counts, messages.schema), num_groups
    )
    cogrouped = by_receiver.cogroup(child_responses.groupBy("sender", "sender_bucket"))
    return cogrouped.applyInArrow(relay_responses, _RESPONSE_SCHEMA)


def _merge(
    messages: pa.Table, tag_type: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct tags, the inverse index of each received tag, and the total counts."""
    tags, inverse = np.unique(
        _concat_buffers(messages["tags"], tag_type), return_inverse=True
    )
    return (
        tags,
        inverse,
        np.bincount(inverse, _concat_buffers(messages["counts"], np.uint8)),
    )


def _build_response(messages: pa.Table, levels: np.ndarray) -> pa.Table:
    bounds = offsets([len(counts) for counts in messages["counts"].to_pylist()])
    buffers = pa.array(
        [levels[start:stop].tobytes() for start, stop in pairwise(bounds)]
    )
    return messages.select(["sender", "sender_bucket", "bucket"]).append_column(
        "levels", buffers
    )


def _decode_levels(responses: pa.Table) -> np.ndarray:
    """Return the frequency levels of a sender's hashes, in the ascending order they were sent."""
    return _concat_buffers(responses.sort_by("bucket")["levels"], np.uint8)


def _describe_chunk(
    chunk: pa.Table, levels: np.ndarray, width: int, threshold: Fraction
) -> pa.Table:
    texts = to_utf8_bytes(chunk["text"])
    rows = chunk.drop_columns("text").to_pylist()
    shingle_sets = [shingle_set(content, width) for content in texts]
    levels = levels[np.unique(np.concatenate(shingle_sets), return_inverse=True)[1]]
    levels_by_doc = np.split(
        levels, offsets([len(hashes) for hashes in shingle_sets])[1:-1]
    )
    for row, content, hashes, doc_levels in zip(
        rows, texts, shingle_sets, levels_by_doc
    ):
        row["n_shingles"] = size = len(hashes)
        prefix_length = size - ceil(threshold * size) + 1
        num_singletons = size - np.count_nonzero(doc_levels)
        if size and num_singletons < prefix_length:
            rarest_first = hashes[np.argsort(doc_levels, kind="stable")]
            extended_length = prefix_length + size // SHINGLES_PER_EXTRA
            row["prefix"] = rarest_first[num_singletons:extended_length].view(np.int64)
            row["home"] = int(rarest_first[prefix_length - 1 :].max() >> 1)
            row["set_key"], row["text"] = xxhash.xxh3_128_digest(hashes), content
    return pa.Table.from_pylist(rows, _DESCRIPTION_SCHEMA)
