"""Third-party reference tokenizers whose output the operators must match."""

import base64
from functools import cache

import tiktoken
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwise.llm.byte_bpe import SPLIT_PATTERN
from shelfwise.llm.queries import BYTE_RANKS, WORD_TOKENIZER
from shelfwise.llm.vocabularies import read_vocabulary, vocabulary_path

_FRAGMENTS = [
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "the",
    "Ing",
    "ß",
    "İ",
    "̌",
    "<|endoftext|>",
    "12",
]
TEXTS = st.lists(
    st.sampled_from(_FRAGMENTS)
    | st.text(st.characters(max_codepoint=0x37F), max_size=6)
    | st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=3),
    max_size=20,
).map("".join)


@cache
def load_tokenizer(name=WORD_TOKENIZER):
    return Tokenizer.from_file(vocabulary_path(name))


def reference_token_ids(text, name=WORD_TOKENIZER):
    return load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def build_tiktoken_encoding(ranks_text):
    lines = map(str.split, ranks_text.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def load_tiktoken_encoding(name=BYTE_RANKS):
    return build_tiktoken_encoding(read_vocabulary(vocabulary_path(name)))
