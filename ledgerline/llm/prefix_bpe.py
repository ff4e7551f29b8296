"""Exact BPE encoding by dynamic programming over prefixes, and decoding.

Every prefix of a word has one BPE encoding, so it has one last token. For each prefix an
automaton lists the tokens that end there; the right one is the token that forms by itself and
is compatible with the last token of the prefix before it. Following the stored tokens back
from the end of the word gives its ids, without running the merges.
"""

from __future__ import annotations

from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm import word_bpe
from ledgerline.llm.batches import map_slices, read_model_text

# Distinct chunks remembered per Python worker before its memory is freed.
REMEMBERED = 400_000
# Moves the last character of a word to code points that no other symbol has.
WORD_END = 0xE000
NEVER = 1 << 60


class PrefixEncoder(dict):
    """Encodes texts with one vocabulary; as a dict it maps chunks to their packed ids."""

    def __init__(self, vocabulary: word_bpe.WordVocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton()
        suffix = vocabulary.suffix
        for token, i in vocabulary.ids.items():
            if token.endswith(suffix) and len(token) > len(suffix):
                token = self.marked(token.removesuffix(suffix))
            self.automaton.add_word(token, (len(token), i))
        self.automaton.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.origins: dict[int, tuple[int, int, int] | None] = {}
        for i in vocabulary.ids.values():
            self.origins[i] = None
        for key, (rank, merged) in vocabulary.merges.items():
            if self.origins[merged] is None:
                self.origins[merged] = (*divmod(key, vocabulary.size), rank)
        self.formed: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}  # chunks with other punctuation or case share their words

    @staticmethod
    def marked(word: str) -> str:
        return word[:-1] + chr(WORD_END + ord(word[-1]))

    def forms(self, token: int) -> bool:
        """Whether the token's own text is encoded as this one token."""
        if token not in self.formed:
            origin = self.origins[token]
            self.formed[token] = origin is None or (
                self.forms(origin[0]) and self.forms(origin[1]) and self.compatible(*origin[:2], origin[2])
            )
        return self.formed[token]

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one side of a token while it forms, each with the rank of
        the merge that takes it up; side 1 is the right, 0 the left."""
        if (token, side) not in self.edges:
            found, taken, at = [], NEVER, token
            while True:
                found.append((at, taken))
                if self.origins[at] is None:
                    break
                taken, at = self.origins[at][2], self.origins[at][side]
            self.edges[token, side] = found
        return self.edges[token, side]

    def compatible(self, left: int, right: int, before: int = NEVER) -> bool:
        """Whether two adjacent tokens stay apart, at least until the merge of rank ``before``.

        They do not if a merge across their border comes first: before its left part is taken
        up from the left, and no later than its right part is taken up from the right (of two
        equal pairs the left one merges first).
        """
        merges, size = self.vocabulary.merges, self.vocabulary.size
        for a, a_taken in self.edge(left, 1):
            for b, b_taken in self.edge(right, 0):
                merge = merges.get(a * size + b)
                if merge and merge[0] < min(a_taken, before) and merge[0] <= b_taken:
                    return False
        return True

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word, spelt in the byte alphabet."""
        # For each prefix, its last token and where that token starts; -1 stands for none.
        last, starts = [-1] * (len(word) + 1), [0] * (len(word) + 1)
        pairs, size = self.pairs, self.vocabulary.size
        for end, (length, token) in self.automaton.iter(self.marked(word)):
            end += 1
            start = end - length
            if last[end] >= 0 or (start and last[start] < 0):
                continue
            key = last[start] * size + token  # negative at the start of the word
            fits = pairs.get(key)
            if fits is None:
                fits = pairs[key] = self.forms(token) and (not start or self.compatible(last[start], token))
            if fits:
                last[end], starts[end] = token, start
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at = starts[at]
        return ids[::-1]

    def __missing__(self, chunk: str) -> bytes:
        short = len(chunk) < 100
        packed = b""
        for word in self.vocabulary.words(chunk):
            ids = self.known.get(word)
            if ids is None:
                found = self.encode_word(word)
                ids = pack(f"<{len(found)}I", *found)
                if short:
                    self.known[word] = ids
            packed += ids
        if short:
            self[chunk] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if len(self) > REMEMBERED:
            self.clear()
            self.known.clear()
        if len(self.pairs) > 4 * REMEMBERED:
            self.pairs.clear()
        parts, special = self.vocabulary.parts(text)
        out = []
        for i, part in enumerate(parts):
            out += map(self.__getitem__, self.vocabulary.chunks(part))
            if i < len(special):
                out.append(special[i].to_bytes(4, "little"))
        return b"".join(out)

    def decode(self, packed: bytes) -> str:
        """The text of packed ids. The format has no decoder, so tokens are joined by spaces."""
        tokens = self.vocabulary.tokens
        return " ".join(map(tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(text: str) -> PrefixEncoder:
    """The encoder for a tokenizer file's text, kept between the tasks of a worker."""
    return PrefixEncoder(word_bpe.load(text))


def encode_and_decode(df: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each whole text and decode its ids again.

    Returns the columns ``key``, ``ids`` (binary, little-endian unsigned 32-bit) and
    ``decoded``. Null and empty texts have no ids and decode to the empty string; repeated
    rows stay repeated, and other columns of ``df`` are not read.
    """
    spark = df.sparkSession
    model = spark.sparkContext.broadcast(read_model_text(spark, tokenizer))
    rows = df.select(df[key].alias("key"), df[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def make():
        bpe = encoder(model.value)

        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = [bpe.encode(x.as_py()) for x in batch.column(1)]
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())],
                ["key", "ids", "decoded"],
            )

        return run

    return map_slices(rows, make, f"key {kind}, ids binary, decoded string").withColumnRenamed("key", key)
