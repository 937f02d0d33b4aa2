"""Token counting that skips BPE merges for pre-tokens known to encode to a single token."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.batches import MAX_CACHE_ENTRIES, BoundedCache, split_batches
from shelfwise.llm.documents import doc_id, text
from shelfwise.llm.pre_tokens import Piece, PreTokenizer
from shelfwise.llm.vocabularies import broadcast_factory, read_vocabulary


def find_verified_single_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode to exactly one token when used as a pre-token.

    Vocabulary membership is not enough: merges may produce different tokens, and a word-internal
    subword may have no end-of-word form. Each string is therefore tokenized once, up front.
    """
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    candidates = {entry.removesuffix(suffix) for entry in tokenizer.get_vocab(False)}
    return frozenset(
        piece for piece in candidates if len(tokenizer.model.tokenize(piece)) == 1
    )


class TokenCounter:
    """Counts tokens, running BPE merges only for pre-tokens that are not verified single tokens."""

    def __init__(self, tokenizer_json: str, single_tokens: frozenset[str]) -> None:
        self._pre_tokenizer = PreTokenizer(tokenizer_json)
        self._whole_tokens = single_tokens
        self.merged = BoundedCache(self._merge, 2 * MAX_CACHE_ENTRIES)

    def _merge(self, piece: Piece) -> int:
        return len(
            self._pre_tokenizer.model.tokenize(piece)
            if isinstance(piece, str)
            else piece
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text. Texts must be non-null."""
        split = self._pre_tokenizer.split(texts)
        single_tokens = self._whole_tokens
        cache = self.merged
        return split.totals(
            [1 if piece in single_tokens else cache[piece] for piece in split.pieces]
        )


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each document's ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens``, without a shuffle.

    Counts match the tokenizers library without BOS or EOS tokens; a special token inside a text
    counts as one token. An empty or null text has zero tokens.
    """
    tokenizer_json = read_vocabulary(tokenizer_path)
    single_tokens = find_verified_single_tokens(Tokenizer.from_str(tokenizer_json))
    get_counter = broadcast_factory(
        documents.sparkSession, TokenCounter, tokenizer_json, single_tokens
    )

    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            counts = pa.array(get_counter().count(batch["text"]))
            yield batch.drop_columns("text").append_column("n_tokens", counts)

    n_bytes = F.octet_length(text()).cast("long").alias("n_bytes")
    texts = documents.select(doc_id(), n_bytes, text())
    return texts.mapInArrow(
        add_token_counts, "doc_id long, n_bytes long, n_tokens long"
    )
