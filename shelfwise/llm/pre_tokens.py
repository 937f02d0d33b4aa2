"""Batch pre-tokenization for tokenizers in the JSON format of the tokenizers library.

The library tracks the offset of every character, which makes normalisation and pre-tokenization far
more expensive than BPE merging. A tokenizer that drops whitespace handles words independently, so
only the distinct words in a batch are split. Plain Latin words need no Unicode normalisation and
are split in a single pass with the tokenizer's regex. Everything else falls back to the library.
"""

import codecs
import json
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, pre_tokenizers

from shelfwise.llm.batches import lists, offsets, to_utf8_bytes

# Pipeline of the lowercasing tokenizers with end-of-word markers, as stored in their JSON files.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# UTF-8 bytes for printable ASCII and U+00A1 to U+023F, which contain no combining characters.
_PLAIN_WORD = r"^(?:[\x21-\x7E]|\xC2[\xA1-\xBF]|[\xC3-\xC8][\x80-\xBF])*$"

# A pre-token in the model's alphabet, or a special token id wrapped in a 1-tuple.
Piece = str | tuple[int]


class PreTokens(NamedTuple):
    """Pre-tokenized texts. ``spans`` lists each text's span ids; a span is a ``pieces`` slice."""

    pieces: list[Piece]
    span_bounds: np.ndarray
    spans: pa.ListArray

    def totals(self, piece_counts: np.ndarray) -> np.ndarray:
        """Sum the per-piece counts for each text."""
        span_counts = np.diff(offsets(piece_counts)[self.span_bounds])
        return np.diff(offsets(span_counts[self.spans.values])[self.spans.offsets])

    def joined(self, values: np.ndarray, piece_counts: np.ndarray) -> np.ndarray:
        """Concatenate ``values`` in text order, given the number of values for each piece."""
        span_values = lists(values, np.diff(offsets(piece_counts)[self.span_bounds]))
        return span_values.take(self.spans.values).flatten().to_numpy()


class PreTokenizer:
    """Runs every tokenizer step that precedes the merging of pre-tokens by its ``model``."""

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        self.model = tokenizer.model
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._special_ids = _literal_added_tokens(tokenizer)
        special_regex = "|".join(
            map(re.escape, sorted(self._special_ids, key=len, reverse=True))
        )
        self._specials = re.compile(f"({special_regex or '(?!)'})")
        self._is_wordwise = (
            (config["normalizer"] or {}).get("normalizers") == WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == WORD_PRE_TOKENIZERS
            and all(token.split() == [token] for token in self._special_ids)
        )
        self._pieces_and_spaces = regex.compile(f" |{WORD_PATTERN}")
        self._spelling = _byte_level_alphabet()

    def split(self, texts: pa.Array) -> PreTokens:
        """Pre-tokenize a batch of non-null texts."""
        if not self._is_wordwise:
            spans = lists(np.arange(len(texts)), np.ones(len(texts), np.int64))
            return self._split_spans([], to_utf8_bytes(texts), spans)

        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().cast(pa.binary()).dictionary_encode()
        unique_words = dict_encoded.dictionary
        is_plain = pc.match_substring_regex(unique_words, _PLAIN_WORD)
        for special_token in self._special_ids:
            is_plain = pc.and_not(
                is_plain, pc.match_substring(unique_words, special_token)
            )
        plain = unique_words.filter(is_plain)
        fallback = unique_words.filter(pc.invert(is_plain))
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        span_ids = (
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )
        spans = lists(span_ids[dict_encoded.indices], words.value_lengths().to_numpy())
        return self._split_spans(to_utf8_bytes(plain), to_utf8_bytes(fallback), spans)

    def _split_spans(
        self, plain: list[bytes], fallback: list[bytes], spans: pa.Array
    ) -> PreTokens:
        """Split the ``plain`` words in one regex pass and the ``fallback`` spans with the library.

        The regex also matches the space after each plain word, which marks the word boundary.
        """
        matches = self._pieces_and_spaces.findall(
            b" ".join([*plain, b""]).decode().lower(), concurrent=False
        )
        lines = "\n".join([*matches, ""]).encode()
        byte_array = np.frombuffer(lines, np.uint8)
        ends = np.flatnonzero(
            byte_array[np.flatnonzero(byte_array == ord("\n")) - 1] == ord(" ")
        )
        span_lengths = (np.diff(ends, prepend=-1) - 1).tolist()
        mapped_text, _ = codecs.charmap_decode(
            lines.replace(b" \n", b""), "strict", self._spelling
        )
        pieces = mapped_text.split(self._spelling[ord("\n")])[:-1]
        for span in fallback:
            span_pieces = self._split_by_library(span.decode(errors="replace"))
            pieces += span_pieces
            span_lengths.append(len(span_pieces))
        return PreTokens(pieces, offsets(span_lengths), spans)

    def _split_by_library(self, span: str) -> list[Piece]:
        pieces: list[Piece] = []
        for segment in filter(None, self._specials.split(span)):
            if segment in self._special_ids:
                pieces.append((self._special_ids[segment],))
                continue
            if self._normalizer is not None:
                segment = self._normalizer.normalize_str(segment)
            if self._pre_tokenizer is None:
                pieces.append(segment)
            else:
                pieces += [
                    piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(segment)
                ]
        return pieces


def _literal_added_tokens(tokenizer: Tokenizer) -> dict[str, int]:
    """Return the ids of the added tokens, which the library extracts before normalisation."""
    added_tokens = tokenizer.get_added_tokens_decoder()
    for token in added_tokens.values():
        is_normalized = token.normalized and tokenizer.normalizer is not None
        if is_normalized or token.single_word or token.lstrip or token.rstrip:
            raise ValueError(
                f"The added token {token.content!r} is not matched literally."
            )
    return {token.content: token_id for token_id, token in added_tokens.items()}


def _byte_level_alphabet() -> str:
    """Map each byte to its own character if printable, else to the next unused one from U+0100."""
    printable = set(pre_tokenizers.ByteLevel.alphabet())
    unused = iter(range(256, 512))
    return "".join(
        chr(byte if chr(byte) in printable else next(unused)) for byte in range(256)
    )
