"""Token ids of byte-level BPE vocabularies given as public rank files."""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import tiktoken

#: How these vocabularies' tokenisers cut a text before merging.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteVocabulary:
    """Encodes whole texts; special tokens' strings are ordinary text.

    ``fragments`` marks the tokens that hold only a part of a character.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding(path, pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.fragments = np.zeros(max(ranks.values()) + 1, bool)
        self.fragments[[rank for token, rank in ranks.items() if "�" in token.decode(errors="replace")]] = True

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._encode(text), np.uint32)


@lru_cache(maxsize=4)
def byte_vocabulary(path: str) -> ByteVocabulary:
    """The vocabulary of ``path``, loaded once per Python worker."""
    return ByteVocabulary(path)
