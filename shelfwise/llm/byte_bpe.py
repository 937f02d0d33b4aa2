"""Linear-time byte-level BPE using longest matches with backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: the pair's bytes on their own encode to those two tokens. The encoder therefore never
runs merges over a text. It picks the longest token that is compatible with the previous one, and
backtracks if there is none. Only one such sequence ends at any position, so no position is visited
twice.

Matches come from an Aho-Corasick automaton. It operates on strings, so bytes are represented as
the Latin-1 characters with the same values.
"""

import base64
import sys
from array import array
from collections.abc import Callable
from functools import cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.batches import (
    MAX_CACHE_ENTRIES,
    Batches,
    BoundedCache,
    split_batches,
    lists,
    to_utf8_bytes,
)
from shelfwise.llm.documents import doc_id, text
from shelfwise.llm.vocabularies import broadcast_factory, read_vocabulary

# Pre-tokenization: contractions, letters, digits, symbols and whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ENCODED_SCHEMA = "doc_id long, ids array<int>"
DECODED_SCHEMA = f"{ENCODED_SCHEMA}, decoded binary"

# Measured in bytes of text when encoding, and in token ids when decoding.
_BATCH_SIZE = 2**19

# Sentinel for the start of a piece, and for the missing prefix of a single-byte token.
NO_TOKEN = -1

# A code point that no version of Unicode will assign.
_NONCHARACTER = "\uffff"


@cache
def unassigned_in_tiktoken() -> str:
    """Return the characters assigned in the Unicode tables of ``regex`` but not yet in tiktoken."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    assigned = "".join(regex.findall(r"[^\p{Cn}\p{Co}]+", all_chars))
    ranks = {bytes([byte]): byte for byte in range(256)}
    unassigned_filter = tiktoken.Encoding(
        "sieve", pat_str=r"\p{Cn}", mergeable_ranks=ranks, special_tokens={}
    )
    return unassigned_filter.decode(unassigned_filter.encode_ordinary(assigned))


class Codec:
    """A BPE encoder and decoder built from a rank file, with a base64 token and its rank per line.

    When matching ``pattern``, characters in ``unassigned`` count as neither letters nor digits.
    """

    def __init__(
        self, rank_file: str, pattern: str = SPLIT_PATTERN, unassigned: str = ""
    ) -> None:
        lines = (line.split() for line in rank_file.splitlines() if line)
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        self.size = max(tokens) + 1
        self._bytes = pa.array(map(tokens.get, range(self.size)), pa.binary())
        self._ranks = {
            token.decode("latin-1"): rank for rank, token in tokens.items() if token
        }
        if not all(chr(byte) in self._ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

        self._spellings = {rank: token for token, rank in self._ranks.items()} | {
            NO_TOKEN: ""
        }
        self._shorter = {
            rank: self._longest_prefix(token) for token, rank in self._ranks.items()
        }
        self._automaton = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._automaton.add_word(token, (len(token) - 1, rank))
        self._automaton.make_automaton()
        self._pattern = regex.compile(pattern)
        self._unassigned = frozenset(unassigned)
        self._pieces = BoundedCache(self._encode_piece)
        self._compatible: dict[int, bool] = {}

    def encode(self, content: str) -> np.ndarray:
        """Encode a text as token ids, treating special tokens as ordinary text."""
        pieces = self._split(content)
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, pieces)), np.int32)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if any id is null or out of vocabulary."""
        flat_ids = ids.flatten()
        is_known = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self.size))
        tokens = self._bytes.take(pc.if_else(is_known, flat_ids, None))
        return pc.binary_join(
            lists(tokens, ids.value_lengths().fill_null(0).to_numpy()), b""
        )

    def _split(self, content: str) -> list[str]:
        if content.isascii() or self._unassigned.isdisjoint(content):
            return self._pattern.findall(content, concurrent=False)
        masked = "".join(
            _NONCHARACTER if char in self._unassigned else char for char in content
        )
        return [
            content[slice(*match.span())] for match in self._pattern.finditer(masked)
        ]

    def _longest_prefix(self, token: str) -> int:
        prefixes = (token[:length] for length in reversed(range(len(token))))
        return next(
            (self._ranks[prefix] for prefix in prefixes if prefix in self._ranks),
            NO_TOKEN,
        )

    def _encode_piece(self, piece: str) -> bytes:
        latin1_piece = piece.encode().decode("latin-1")
        token_id = self._ranks.get(latin1_piece)
        return array(
            "i", self._backtrack(latin1_piece) if token_id is None else [token_id]
        ).tobytes()

    def _backtrack(self, piece: str) -> list[int]:
        longest_matches = [NO_TOKEN] * len(piece)
        for end, (span, token) in self._automaton.iter(piece):
            longest_matches[end - span] = token

        token_strings = self._spellings
        prefix_tokens = self._shorter
        pair_cache = self._compatible
        tokens = [NO_TOKEN]
        position = 0
        token = longest_matches[0]
        while True:
            pair_key = tokens[-1] * self.size + token
            if (is_compatible := pair_cache.get(pair_key)) is None:
                if len(pair_cache) >= MAX_CACHE_ENTRIES:
                    pair_cache.clear()
                is_compatible = pair_cache[pair_key] = self._survive_merging(
                    tokens[-1], token
                )
            if is_compatible:
                tokens.append(token)
                position += len(token_strings[token])
                if position == len(piece):
                    return tokens[1:]
                token = longest_matches[position]
            else:
                while (token := prefix_tokens[token]) == NO_TOKEN:
                    token = tokens.pop()
                    position -= len(token_strings[token])

    def _survive_merging(self, *pair: int) -> bool:
        """Return whether BPE reproduces a token pair, or a lone first token, from its bytes."""
        tokens = [self._spellings[token] for token in pair if token != NO_TOKEN]
        parts = list("".join(tokens))
        get_rank = self._ranks.get
        while len(parts) > 1:
            ranks = [
                get_rank(left + right, self.size) for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == self.size:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == tokens


def load_codec(
    spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> Callable[[], Codec]:
    """Broadcast a rank file and return a factory that tasks call to get their worker's codec.

    The codec splits texts using the installed tiktoken's Unicode version, so that their ids match.
    """
    return broadcast_factory(
        spark, Codec, read_vocabulary(ranks_path), pattern, unassigned_in_tiktoken()
    )


def encode_documents(documents: DataFrame, get_codec: Callable[[], Codec]) -> DataFrame:
    """Return each document's ``doc_id`` and token ``ids``. An empty or null text has no tokens."""
    texts = documents.select(doc_id(), text())
    return texts.mapInArrow(lambda batches: _encode(batches, get_codec), ENCODED_SCHEMA)


def decode_documents(encoded: DataFrame, get_codec: Callable[[], Codec]) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids`` and ``decoded`` bytes.

    A null list decodes to empty bytes, and a list with a null or unknown id decodes to null.
    """
    token_ids = encoded.select(doc_id(), F.col("ids").cast("array<int>"))
    return token_ids.mapInArrow(
        lambda batches: _decode(batches, get_codec), DECODED_SCHEMA
    )


def round_trip(documents: DataFrame, get_codec: Callable[[], Codec]) -> DataFrame:
    """Fuse ``encode_documents`` and ``decode_documents`` into a single pass on the same worker."""
    texts = documents.select(doc_id(), text())
    return texts.mapInArrow(
        lambda batches: _decode(_encode(batches, get_codec), get_codec), DECODED_SCHEMA
    )


def _encode(batches: Batches, get_codec: Callable[[], Codec]) -> Batches:
    for batch in split_batches(batches, "text", _BATCH_SIZE):
        encoded = [
            get_codec().encode(raw.decode(errors="replace"))
            for raw in to_utf8_bytes(batch["text"])
        ]
        ids = lists(np.concatenate(encoded), [len(ids) for ids in encoded])
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def _decode(batches: Batches, get_codec: Callable[[], Codec]) -> Batches:
    for batch in split_batches(batches, "ids", _BATCH_SIZE):
        yield batch.append_column("decoded", get_codec().decode(batch["ids"]))
