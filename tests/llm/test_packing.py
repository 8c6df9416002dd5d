"""Packed pieces put together again equal the tokenizer's own ids."""

import os
import random

import numpy as np

from ampgrid.llm import packing


def texts():
    rng = random.Random(2)
    odd = [None, "", " ", "a  b\n\n c", "<|endoftext|> x", "é𝄞ß’s it's", "x" * 5000, "\n" * 300]
    return odd + [" ".join(rng.choices(["the", "tion", "Ébé", "12", "!!"], k=rng.randrange(1, 3000))) for _ in range(150)]


def test_round_trip(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, length int").repartition(4)
    got = packing.packed_documents(docs, f"{folder}/byte_bpe_50k.tiktoken").collect()
    for i, text in rows:
        pieces = sorted((r for r in got if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.token_ids, "<u4") for r in pieces]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
    sequences = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 1024
    assert sum(sequences.values()) > 0.95 * 1024 * len(sequences)


def test_very_long_gaps(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    gap = " " * 120_000
    cases = [gap, gap + "x", f"a{gap}b", f"a{gap}\n!", f"a{gap}<|endoftext|>{gap}", f"\n{gap}\u3000é"]
    docs = spark.createDataFrame([*enumerate(cases), (99, "\n" * 3_000_000 + "x")], "doc_id long, text string")
    got = packing.tokenized_pieces(docs, f"{folder}/byte_bpe_50k.tiktoken").orderBy("doc_id", "start").collect()
    for i, text in enumerate(cases):
        ids = np.concatenate([np.frombuffer(r.token_ids, "<u4") for r in got if r.doc_id == i]).tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
    assert any(r.doc_id == 99 for r in got)


def test_patterns_place_all_pieces():
    rng = random.Random(4)
    for _ in range(5):
        counts = {s: rng.randrange(0, 5000) for s in range(1, 129)}
        found = packing.patterns_for(counts, 128)
        for size, n in counts.items():
            assert sum(p.get(size, 0) * uses for p, uses in found) >= n
        assert all(sum(s * k for s, k in p.items()) <= 128 for p, _ in found)
        # Pieces that leave less than k free share their sequence with none of k or more.
        least = max(
            sum(n if s > 128 - k else s * n / 128 for s, n in counts.items() if s >= k) for k in range(65)
        )
        assert sum(uses for _, uses in found) < 1.01 * least + 64


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed_documents(empty, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken").count() == 0
