"""Reading a word-level BPE tokenizer file: its vocabulary, merges and word splitting.

The file is the JSON format of the ``tokenizers`` library with a lower-casing normaliser, a
split pattern and an end-of-word suffix. Words are strings over the printable alphabet that
stands for the 256 byte values.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import regex

# Characters that str.split() takes for white space although Unicode does not.
SEPARATORS = regex.compile("[\x1c-\x1f]")
NOT_SPACE = regex.compile(r"[^\t-\r \x85\xa0  -     　]+")


def byte_alphabet() -> list[str]:
    """The printable character for each byte: itself where it prints, else the next from 256."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters, spare = [], 256
    for byte in range(256):
        letters.append(chr(byte if byte in shown else spare))
        spare += byte not in shown
    return letters


class WordVocabulary:
    """Vocabulary and merges of one tokenizer file, with its way of splitting text."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.tokens = {i: token for token, i in self.ids.items()}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.tokens |= {i: token for token, i in self.special.items()}
        self.size = max(self.tokens) + 1
        # left * size + right -> (rank, merged id)
        self.merges: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[self.ids[left] * self.size + self.ids[right]] = (rank, self.ids[left + right])
        pattern = next(
            x["pattern"]["Regex"] for x in spec["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split"
        )
        self.words_in = regex.compile(pattern).findall
        self.special_in = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")
        self.alphabet = byte_alphabet()

    def parts(self, text: str) -> tuple[list[str], list[int]]:
        """The ordinary text around special strings, and the ids of those strings in order."""
        found = [self.special[x] for x in self.special_in.findall(text)]
        return (self.special_in.split(text) if found else [text]), found

    def chunks(self, text: str) -> list[str]:
        """Runs without white space; no word crosses them."""
        return NOT_SPACE.findall(text) if SEPARATORS.search(text) else text.split()

    def words(self, chunk: str) -> list[str]:
        """The normalised words of a chunk, spelt in the byte alphabet."""
        # Lower-casing is per character, so a final sigma is no exception.
        chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        return ["".join(map(self.alphabet.__getitem__, w.encode())) for w in self.words_in(chunk)]

    def symbols(self, word: str) -> list[int]:
        """The ids a word starts from: one per byte, the last one marked as the word's end."""
        return [*map(self.ids.__getitem__, word[:-1]), self.ids[word[-1] + self.suffix]]


@lru_cache(maxsize=2)
def load(text: str) -> WordVocabulary:
    """The vocabulary in a file's text, built once per Python worker."""
    return WordVocabulary(text)
