"""Token counts of whole texts by byte-pair merging, without building the token ids.

Each word is a linked list of symbols with a heap of its adjacent pairs. Merging always takes
the pair of lowest rank, leftmost first; every merge shortens the word by one, so the count is
the number of symbols minus the number of merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import word_bpe
from ledgerline.llm.batches import read_model_text

# Distinct chunks remembered per Python worker before its memory is freed.
REMEMBERED = 600_000


def merged_length(symbols: list[int], merges: dict[int, tuple[int, int]], size: int) -> int:
    """How many tokens the symbols form when no adjacent pair can be merged any more."""
    end = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    heap = [
        (merges[key][0], i, symbols[i], symbols[i + 1])
        for i in range(end - 1)
        if (key := symbols[i] * size + symbols[i + 1]) in merges
    ]
    heapify(heap)
    count = end
    while heap:
        _, i, left, right = heappop(heap)
        j = after[i]
        if symbols[i] != left or j >= end or symbols[j] != right:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = merges[left * size + right][1], -1
        count -= 1
        k = after[i] = after[j]
        if k < end:
            before[k] = i
            if (key := symbols[i] * size + symbols[k]) in merges:
                heappush(heap, (merges[key][0], i, symbols[i], symbols[k]))
        h = before[i]
        if h >= 0 and (key := symbols[h] * size + symbols[i]) in merges:
            heappush(heap, (merges[key][0], h, symbols[h], symbols[i]))
    return count


class ChunkCounts(dict):
    """Token counts by chunk, worked out when first asked for."""

    def __init__(self, vocabulary: word_bpe.WordVocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, chunk: str) -> int:
        v = self.vocabulary
        count = sum(merged_length(v.symbols(w), v.merges, v.size) for w in v.words(chunk))
        if len(chunk) < 100:
            self[chunk] = count
        return count

    def of(self, text: str | None) -> int:
        if not text:
            return 0
        if len(self) > REMEMBERED:
            self.clear()
        parts, special = self.vocabulary.parts(text)
        return len(special) + sum(
            sum(map(self.__getitem__, self.vocabulary.chunks(part))) for part in parts
        )


@lru_cache(maxsize=2)
def counter(text: str) -> ChunkCounts:
    """The counts for a tokenizer file's text, kept between the tasks of a worker."""
    return ChunkCounts(word_bpe.load(text))


def token_count(df: DataFrame, tokenizer: str, text: str = "text") -> Column:
    """A column with the number of tokens of each whole text of ``df``.

    ``tokenizer`` is the path of a word-level BPE file. Special strings inside a text count
    as one token each. Null and empty texts have 0 tokens.
    """
    spark = df.sparkSession
    model = spark.sparkContext.broadcast(read_model_text(spark, tokenizer))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = counter(model.value)
        for texts in batches:
            yield pd.Series([counts.of(x) for x in texts], dtype="int64")

    return count(df[text])
