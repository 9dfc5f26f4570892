"""Byte-level BPE token ids from a tokenizer's JSON file."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How a byte-level tokenizer splits a text before it merges bytes inside each piece.
PIECES = r""" ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Bytes that vocabulary files write as themselves; the others are written as characters from 256 on.
VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class TextTokenizer:
    """Gives the ids that ``tokenizers`` gives, several times faster.

    The vocabulary and merges are those of the file.  A text that spells out a special token, which
    is rare, goes to ``tokenizers`` itself.
    """

    def __init__(self, path: str) -> None:
        self.exact = Tokenizer.from_file(path)
        self.special = [t.content for t in self.exact.get_added_tokens_decoder().values()]
        hidden = [b for b in range(256) if b not in VISIBLE]
        byte = {chr(b): b for b in VISIBLE} | {chr(256 + i): b for i, b in enumerate(hidden)}
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        ranks = {bytes(byte[c] for c in word): i for word, i in model["vocab"].items() if word not in self.special}
        merged = [ranks[bytes(byte[c] for c in ("".join(m) if isinstance(m, list) else m.replace(" ", "", 1)))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids do not follow the order of merges")
        self.fast = tiktoken.Encoding("text", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if any(t in text for t in self.special):
            ids = self.exact.encode(text, add_special_tokens=False).ids
        else:
            ids = self.fast.encode_ordinary(text)
        return np.array(ids, "<u4")


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> TextTokenizer:
    """One tokenizer per file and Python process."""
    return TextTokenizer(path)
