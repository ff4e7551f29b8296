"""Fast encoding with a byte-level BPE vocabulary file.

The JSON file of the ``tokenizers`` library holds the vocabulary; the text is encoded by
``tiktoken``, which gives the same ids several times faster.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken

from ledgerline.llm.word_bpe import byte_alphabet

# How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteEncoder:
    """Encodes texts; special strings inside them become their ids."""

    def __init__(self, text: str):
        spec = json.loads(text)
        byte = {letter: i for i, letter in enumerate(byte_alphabet())}
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        ranks = {
            bytes(map(byte.__getitem__, token)): i
            for token, i in spec["model"]["vocab"].items()
            if token not in special
        }
        self.encoding = tiktoken.Encoding(
            "file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special
        )

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text; none for a null or empty one."""
        if not text:
            return np.zeros(0, "<u4")
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)


@lru_cache(maxsize=2)
def load(text: str) -> ByteEncoder:
    """The encoder for a file's text, built once per Python worker."""
    return ByteEncoder(text)
