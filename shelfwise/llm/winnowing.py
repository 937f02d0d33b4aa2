"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Whitespace is removed and ASCII letters are lowercased. Each k-gram of the remaining characters gets
a rolling hash, and the minimum is selected from each window of ``window`` consecutive hashes,
taking the rightmost on ties. This gives two guarantees: texts with a common normalised substring of
``k + window - 1`` characters share a hash, whose positions locate the match in each text, and
matches shorter than ``k`` characters are ignored.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import ColumnOrName, as_column
from shelfwise.llm.batches import lists, offsets, slice_by_size, to_utf8_bytes
from shelfwise.llm.documents import doc_id

GRAM_CHARS = 20
WINDOW_GRAMS = 45

FINGERPRINT_SCHEMA = "struct<hashes: array<long>, positions: array<int>>"

# The odd base of the rolling hash, and an odd multiplier that mixes its bits.
HASH_BASE = 0x9E3779B97F4A7C15
HASH_MIX_MULTIPLIER = 0xD6E8FEB86659FD93

# Texts are hashed this many bytes at a time so that the arrays fit in the CPU cache.
_SLICE_BYTES = 2**16
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def fingerprint(
    text: ColumnOrName, k: int = GRAM_CHARS, window: int = WINDOW_GRAMS
) -> Column:
    """Return the selected ``hashes`` of a text and the start ``positions`` of their k-grams.

    Positions are zero-based code point offsets into the original text. A text shorter than ``k`` is
    treated as one k-gram, and a text shorter than a window as one window. A null, empty or blank
    text has no hashes.
    """
    if k < 1 or window < 1:
        raise ValueError("Grams and windows must have a length of at least one.")

    @F.arrow_udf(FINGERPRINT_SCHEMA)
    def winnow(texts: pa.Array) -> pa.Array:
        slices = slice_by_size(texts, _SLICE_BYTES)
        return pa.concat_arrays(
            [_winnow(to_utf8_bytes(texts[part]), k, window) for part in slices]
        )

    return winnow(F.coalesce(as_column(text).cast("string"), F.lit("")))


def fingerprint_documents(
    documents: DataFrame, k: int = GRAM_CHARS, window: int = WINDOW_GRAMS
) -> DataFrame:
    """Return each document's ``doc_id`` and ``fingerprint``, without a shuffle."""
    return documents.select(
        doc_id(), fingerprint("text", k, window).alias("fingerprint")
    )


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    hashes = as_column(left)["hashes"], as_column(right)["hashes"]
    intersection_size = F.size(F.array_intersect(*hashes))
    union_size = F.size(F.array_union(*hashes))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def matching_positions(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the positions where two fingerprints match, as two parallel arrays.

    ``left`` has every position in the first fingerprint whose hash also occurs in the second, and
    ``right`` has the first position of that hash in the second.
    """

    @F.arrow_udf("struct<left: array<int>, right: array<int>>")
    def match(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        matches = []
        for left_fp, right_fp in zip(left_batch, right_batch):
            left_fp, right_fp = left_fp.as_py(), right_fp.as_py()
            first_position_by_hash = dict(
                zip(reversed(right_fp["hashes"]), reversed(right_fp["positions"]))
            )
            matched_indices = [
                i
                for i, value in enumerate(left_fp["hashes"])
                if value in first_position_by_hash
            ]
            left_positions = [left_fp["positions"][i] for i in matched_indices]
            matches.append(
                (
                    left_positions,
                    [
                        first_position_by_hash[left_fp["hashes"][i]]
                        for i in matched_indices
                    ],
                )
            )
        return pa.array(
            matches, pa.struct(dict.fromkeys(("left", "right"), pa.list_(pa.int32())))
        )

    return match(left, right)


def _winnow(contents: list[bytes], k: int, window: int) -> pa.StructArray:
    """Winnow several texts as one array, with enough padding that no window spans two of them."""
    texts = [content.decode(errors="replace") for content in contents]
    padding = "\0" * (k + window)
    code_points = np.frombuffer(
        padding.join([*texts, ""]).encode("utf-32-le"), np.uint32
    )
    text_offsets = offsets([len(text) + len(padding) for text in texts])

    non_space_indices = np.flatnonzero(
        (code_points != 32) & ((code_points < 9) | (code_points > 13))
    )
    code_points = code_points[non_space_indices]
    code_points[(code_points >= ord("A")) & (code_points <= ord("Z"))] += 32
    starts = np.searchsorted(non_space_indices, text_offsets)
    strides = np.diff(starts)
    lengths = strides - len(padding)
    gram_counts = np.maximum(lengths - k + 1, lengths > 0)
    window_counts = np.maximum(gram_counts - window + 1, gram_counts > 0)

    # Keys pack a hash's high 32 bits above its inverted index, so ties resolve to the rightmost.
    hashes = _rolling_hashes(code_points, k)
    keys = (hashes | _LOW_32_BITS_MASK) - np.arange(len(hashes), dtype=np.uint64)
    keys[~_prefix_mask(gram_counts, strides)[: len(keys)]] = np.iinfo(np.uint64).max
    minima = _window_minima(keys, window)
    minima = minima[_prefix_mask(window_counts, strides)[: len(minima)]]
    minima = np.concatenate([minima[:1], minima[1:][minima[1:] != minima[:-1]]])
    selected_indices = (~minima & _LOW_32_BITS_MASK).astype(np.int64)

    counts = np.diff(np.searchsorted(selected_indices, starts))
    positions = (
        non_space_indices[selected_indices] - np.repeat(text_offsets[:-1], counts)
    ).astype(np.int32)
    fields = lists(hashes[selected_indices].view(np.int64), counts), lists(
        positions, counts
    )
    return pa.StructArray.from_arrays(fields, ["hashes", "positions"])


def _prefix_mask(counts: np.ndarray, strides: np.ndarray) -> np.ndarray:
    """Return a mask of the first ``counts[i]`` elements in each segment of size ``strides[i]``."""
    run_lengths = np.column_stack([counts, strides - counts]).ravel()
    return np.repeat(np.tile([True, False], len(counts)), run_lengths)


def _rolling_hashes(code_points: np.ndarray, k: int) -> np.ndarray:
    """Compute polynomial k-gram hashes modulo 2**64 from differences of prefix sums."""
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(
        code_points * np.cumprod(np.full(len(code_points), HASH_BASE, np.uint64)),
        out=prefix_sums[1:],
    )
    hashes = prefix_sums[k:] - prefix_sums[:-k]
    hashes *= np.cumprod(np.full(len(hashes), pow(HASH_BASE, -1, 2**64), np.uint64))
    hashes ^= hashes >> 32
    hashes *= np.uint64(HASH_MIX_MULTIPLIER)
    return hashes


def _window_minima(keys: np.ndarray, window: int) -> np.ndarray:
    span = 1
    while step := min(span, window - span):
        keys = np.minimum(keys[:-step], keys[step:])
        span = span + step
    return keys
