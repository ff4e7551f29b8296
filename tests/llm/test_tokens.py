"""Token counts, encoding, decoding and packing, against the tokenizers library and invariants."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from ledgerline.llm import byte_bpe, pattern_packing, prefix_bpe, sequence_matrices, token_counts
from tokenizers import Tokenizer

# Texts made up for the tests: odd spacing, scripts, special strings, long runs.
TEXTS = [
    None, "", " \n", "Hello, it's THE 2nd test!!", "a<|endoftext|>b <|startoftext|>", "ΑΣ Σ ΟΔΟΣ ΣΑΣ İstanbul ǅ",
    "a" * 3000, "\x1c\x1da\x1eb\x1f \x85 x y", "²³Ⅷ½ ① é 한국어", "💩👩‍👩‍👧 ...---", "hahahahahahaha lololol " * 300,
    " " * 5000 + "x", "same text", "same text",
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, i) for i, t in enumerate(TEXTS)] + [(None, "no key", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids long")


def test_counts_and_ids_match_the_library(docs):
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    expected = {t or "": library.encode(t or "", add_special_tokens=False).ids for t in [*TEXTS, "no key"]}
    counted = docs.select("text", token_counts.token_count(docs, path("word_bpe_49k.json")).alias("n")).collect()
    assert all(r.n == len(expected[r.text or ""]) for r in counted)
    rows = prefix_bpe.encode_and_decode(docs, path("word_bpe_49k.json")).collect()
    texts = {i: t for i, t in enumerate(TEXTS)} | {None: "no key"}
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        ids = expected[texts[r.doc_id] or ""]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def byte_ids(end):
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    return {i: [*library.encode(t or "", add_special_tokens=False).ids, end] for i, t in enumerate(TEXTS)}


def test_byte_encoder_matches_the_library():
    with open(path("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = byte_bpe.load(file.read())
    assert {i: [*encoder.encode(t).tolist(), 2] for i, t in enumerate(TEXTS)} == byte_ids(2)


def test_pieces_are_packed_without_gaps(docs):
    rows = pattern_packing.pack_documents(docs.where("doc_id is not null"), path("byte_bpe_50k.json"), capacity=64).collect()
    ids, sequences = byte_ids(2), {}
    for r in rows:
        piece = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert len(piece) == r.length and zlib.crc32(piece.tobytes()) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= 1.05 * sum(map(len, ids.values())) / 64 + 1
    assert pattern_packing.pack_documents(docs.limit(0), path("byte_bpe_50k.json")).count() == 0


def test_patterns_use_every_piece_once():
    rng = np.random.default_rng(3)
    histogram = Counter(rng.integers(1, 101, 5000).tolist())
    patterns = pattern_packing.whole_patterns(histogram, 100)
    used = Counter()
    for pattern, times in patterns:
        assert sum(x * n for x, n in pattern.items()) <= 100
        used.update({x: n * times for x, n in pattern.items()})
    assert used == histogram
    total = sum(x * n for x, n in histogram.items())
    assert sum(times for _, times in patterns) <= 1.03 * total / 100


def test_matrices_restore_every_document(docs):
    rows = sequence_matrices.packed_matrices(docs.where("doc_id is not null"), path("byte_bpe_50k.json"), capacity=128).collect()
    found = {}
    for r in rows:
        ids, positions = (np.frombuffer(x, "<u4") for x in (r.input_ids, r.position_ids))
        assert len(ids) == 128
        for key, start, a, b in zip(r.segment_keys, r.segment_starts, r.cu_seqlens, r.cu_seqlens[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            found.setdefault(key, {})[start] = ids[a:b].tolist()
    assert {k: [i for s in sorted(v) for i in v[s]] for k, v in found.items()} == byte_ids(50256)


def test_best_fit_takes_the_fullest_sequence():
    assert sequence_matrices.best_fit(np.array([6, 5, 4, 3, 2]), 10) == [[0, 2], [1, 3, 4]]
