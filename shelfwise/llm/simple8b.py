"""Vectorised Simple-8b word-aligned integer encoding (Anh and Moffat, 2010).

The top four bits of each 64-bit word select how many ids are packed into its 60-bit payload. An id
that needs more than 60 bits, such as a negative label, is escaped: a word with the escape selector
holds its top four bits, and the next word holds the rest. Every word is therefore self-describing,
and all words with the same selector are unpacked together.

Each block of ``BLOCK_IDS`` ids starts on a new word. The blocks' word offsets allow random access:
any range of ids can be decoded without decoding the preceding blocks.
"""

from collections.abc import Iterator

import numpy as np

# (ids per word, bits per id) for each selector. The first entry is the escape selector.
LAYOUTS = (
    (0, 0),
    (1, 60),
    (2, 30),
    (3, 20),
    (4, 15),
    (5, 12),
    (6, 10),
    (7, 8),
    (8, 7),
    (10, 6),
    (12, 5),
    (15, 4),
    (20, 3),
    (30, 2),
    (60, 1),
    (120, 0),
)
ESCAPE, SINGLE = 0, 1
PAYLOAD_BITS = 60
BLOCK_IDS = 512

WORD_TYPE = np.dtype("<u8")
_COUNTS = np.array([count for count, _ in LAYOUTS])


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``ids``, returning the packed words and the offset of each block's first word."""
    values = np.asarray(ids, np.int64).view(np.uint64)
    densest = _densest_selectors(values)
    starts = _word_starts(np.maximum(densest, SINGLE))
    selectors = np.maximum(densest[starts], SINGLE)

    words = selectors.astype(WORD_TYPE) << PAYLOAD_BITS
    for word_indices, count, bit_width in _group_by_layout(selectors):
        value_offsets = starts[word_indices]
        packed = words[word_indices]
        for slot in range(count):
            packed |= (values[slot:][value_offsets] & (2**bit_width - 1)) << (
                slot * bit_width
            )
        words[word_indices] = packed

    escape_indices = np.flatnonzero(densest[starts] == ESCAPE)
    words = np.insert(
        words, escape_indices, values[starts[escape_indices]] >> PAYLOAD_BITS
    )
    starts = np.insert(starts, escape_indices, starts[escape_indices])
    return words, np.searchsorted(starts, np.arange(0, len(values), BLOCK_IDS))


def decode(words: np.ndarray) -> np.ndarray:
    """Decode the ids from a sequence of complete blocks."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    counts = _COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    values = np.empty(counts.sum(), np.uint64)
    for word_indices, count, bit_width in _group_by_layout(selectors):
        value_offsets = starts[word_indices]
        packed = words[word_indices]
        for slot in range(count):
            values[slot:][value_offsets] = (packed >> (slot * bit_width)) & (
                2**bit_width - 1
            )
    escape_indices = np.flatnonzero(selectors == ESCAPE)
    values[starts[escape_indices]] |= words[escape_indices] << PAYLOAD_BITS
    return values.view(np.int64)


def decode_range(
    words: np.ndarray, block_offsets: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Return the ids at positions ``[start, stop)``, decoding only the blocks that contain them."""
    bounds = np.append(block_offsets, len(words))
    first_block, offset_in_block = divmod(start, BLOCK_IDS)
    ids = decode(words[bounds[first_block] : bounds[-(-stop // BLOCK_IDS)]])
    return ids[offset_in_block : offset_in_block + stop - start]


def _group_by_layout(selectors: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
    for selector in np.flatnonzero(np.bincount(selectors)):
        yield np.flatnonzero(selectors == selector), *LAYOUTS[selector]


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most ids starting at each position, within its block."""
    bit_widths = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    blocks = np.pad(bit_widths, (0, -len(values) % BLOCK_IDS), constant_values=255)
    blocks = blocks.reshape(-1, BLOCK_IDS)
    # A layout fits only if all sparser ones do, so the selector is the number of layouts that fit.
    selectors = np.zeros_like(blocks)
    max_widths = blocks
    window_size = 1
    for count, bit_width in LAYOUTS[SINGLE:]:
        if step := count - window_size:
            max_widths = np.maximum(max_widths[:, :-step], max_widths[:, step:])
            window_size = count
        selectors[:, : max_widths.shape[1]] += max_widths <= bit_width
    return selectors.ravel()[: len(values)]


def _word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the positions where greedy packing starts a word, vectorised across blocks."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_IDS)
    while len(positions):
        is_start[positions] = True
        positions = positions + _COUNTS[selectors[positions]]
        positions = positions[
            (positions % BLOCK_IDS > 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)
