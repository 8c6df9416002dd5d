"""Pack tokenized documents into training sequences by cutting stock.

Documents are cut into full sequences and a rest. Pieces are counted by length
class, and a linear program over packing patterns (how many pieces of each
class share a sequence) covers these counts with as few sequences as possible.
Its columns are generated: a knapsack over the classes' prices finds the
pattern that would help most, until none does. Rounded patterns are then dealt
to the pieces, ranked within their class.
"""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampgrid.llm.common import stored

LENGTH = 1024
#: Lengths are rounded up to multiples of this for the linear program.
GRAIN = 8
#: How the tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: The tokenizer's splitting gives up on longer runs of white space.
_LONG_GAP = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
_RANK_BUCKETS = 256
_BATCH_TEXTS = 64

PIECE = "doc_id long, start long, length long, doc_tokens long, token_ids binary"


def _parts(text: str) -> Iterator[tuple[str, bool]]:
    """Cut a text around very long gaps, each of which is one unsplit part.

    As in any gap, the last character belongs to the word that follows.
    """
    at = 0
    for gap in _LONG_GAP.finditer(text):
        end = gap.end()
        if end < len(text) and not text.startswith(END_OF_TEXT, end):
            end -= 1
        yield text[at : gap.start()], False
        yield text[gap.start() : end], True
        at = end
    yield text[at:], False


def text_encoder(ranks_file: str) -> Callable[[str | None], Iterator[int]]:
    """What turns a text into the token ids of a byte-level BPE (null: none)."""
    import tiktoken

    with open(ranks_file, "rb") as f:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    encoding, unsplit = (
        tiktoken.Encoding(os.path.basename(ranks_file), pat_str=split, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        for split in (SPLIT, r"(?s:.+)")
    )
    return lambda text: chain.from_iterable(
        (unsplit if gap else encoding).encode(part, allowed_special="all") for part, gap in _parts(text or "")
    )


def tokenized_pieces(docs: DataFrame, ranks_file: str, length: int = LENGTH) -> DataFrame:
    """Each document's token ids, closed by id 0, in pieces of at most ``length``.

    ``ranks_file`` lists the byte strings of a byte-level BPE by id; it is sent
    to the executors. ``token_ids`` holds little-endian unsigned 32-bit ids.
    Null and empty texts give the closing id alone; repeated rows repeat.
    """
    docs.sparkSession.sparkContext.addFile(ranks_file)
    name = os.path.basename(ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(SparkFiles.get(name))
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH_TEXTS):
                part = batch.slice(at, _BATCH_TEXTS)
                rows = []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                    ids = np.array([*encode(text), 0], dtype="<u4")
                    for start in range(0, len(ids), length):
                        piece = ids[start : start + length]
                        rows.append((doc_id, start, len(piece), len(ids), piece.tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["doc_id", "start", "length", "doc_tokens", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE)


def patterns_for(counts: dict[int, int], room: int) -> list[tuple[dict[int, int], int]]:
    """Packing patterns and how often to use each, so that every piece has a place.

    ``counts`` has the pieces of each size from 1 to ``room``. The work depends
    on ``room`` alone, not on the number of pieces.
    """
    sizes = np.array(sorted(s for s, n in counts.items() if n))
    if not len(sizes):
        return []
    demand = np.array([counts[s] for s in sizes], float)
    basis = np.diag((room // sizes).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    amount = inverse @ demand
    for _ in range(40 * len(sizes)):
        prices = inverse.sum(axis=0)
        column = _best_pattern(sizes, prices, room)
        if prices @ column <= 1 + 1e-7:
            break
        change = inverse @ column
        ratio = np.where(change > 1e-9, amount / np.maximum(change, 1e-9), np.inf)
        out = int(ratio.argmin())
        basis[:, out] = column
        row = inverse[out] / change[out]
        inverse = inverse - np.outer(change, row)
        inverse[out] = row
        amount = np.maximum(inverse @ demand, 0)
    whole = np.floor(amount + 1e-6).astype(int)
    found = [(dict(zip(sizes.tolist(), c, strict=True)), n) for c, n in zip(basis.T.astype(int).tolist(), whole.tolist(), strict=True) if n]
    left = demand.astype(int) - basis.astype(int) @ whole
    # Rounding leaves less than one use of each pattern: place these one by one.
    # Where it gave a size more places than pieces, these stay free at no cost.
    bins: list[list[int]] = []
    for size, n in sorted(zip(sizes.tolist(), left.tolist(), strict=True), reverse=True):
        for _ in range(n):
            fitting = [b for b in bins if sum(b) + size <= room]
            if fitting:
                max(fitting, key=sum).append(size)
            else:
                bins.append([size])
    found += [(dict(b), n) for b, n in Counter(tuple(sorted(Counter(b).items())) for b in bins).items()]
    return [({s: k for s, k in p.items() if k}, n) for p, n in found]


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, room: int) -> np.ndarray:
    """The most valuable set of sizes that fits into ``room``."""
    value, last = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        n = int(np.searchsorted(sizes, space, side="right"))
        worth = value[space - sizes[:n]] + prices[:n]
        value[space] = value[space - 1]
        if n and worth.max() > value[space]:
            last[space] = worth.argmax()
            value[space] = worth.max()
    column, space = np.zeros(len(sizes)), room
    while space > 0:
        if last[space] < 0:
            space -= 1
        else:
            column[last[space]] += 1
            space -= sizes[last[space]]
    return column


def pack(pieces: DataFrame, length: int = LENGTH, grain: int = GRAIN) -> DataFrame:
    """Place every piece in a sequence of at most ``length`` tokens.

    ``pieces`` needs ``length``; its columns stay, and ``sequence_id`` and
    ``offset`` (gapless from 0 in each sequence) are added. Pieces are stored
    with a number first, and only numbers and lengths take part in the planning.
    Repeated rows are pieces of their own.
    """
    pieces = stored(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    ranked = pieces.select(
        "_piece", "length", F.ceil(F.col("length") / grain).cast("int").alias("_size"),
        F.pmod(F.xxhash64("_piece"), F.lit(_RANK_BUCKETS)).alias("_bucket"),
    )
    counts = ranked.groupBy("_size", "_bucket").count()
    totals = {r[0]: r[1] for r in counts.groupBy("_size").sum("count").collect()}
    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    sequence = 0
    for pattern, uses in patterns_for(totals, length // grain):
        for size, n in pattern.items():
            own = slots.setdefault(size, [])
            begin = own[-1][1] if own else 0
            own.append((begin, begin + n * uses, sequence, uses))
        sequence += uses
    plan = pieces.sparkSession.createDataFrame(
        list(slots.items()), "_size int, _slots array<struct<begin:long,end:long,sequence:long,uses:long>>"
    )
    before = counts.selectExpr("_size", "_bucket", "sum(count) over (partition by _size order by _bucket) - count as _before")
    placed = (
        ranked.join(before.join(plan, "_size"), ["_size", "_bucket"])
        .withColumn("_rank", F.expr("_before + row_number() over (partition by _size, _bucket order by _piece) - 1"))
        .withColumn("_slot", F.filter("_slots", lambda s: (s.begin <= F.col("_rank")) & (F.col("_rank") < s.end))[0])
        .selectExpr("_piece", "length", "_slot.sequence + (_rank - _slot.begin) % _slot.uses as sequence_id")
    )
    running = "sum(length) over (partition by sequence_id order by length desc, _piece rows unbounded preceding)"
    places = placed.selectExpr("_piece", "sequence_id", f"{running} - length as offset")
    return pieces.join(places.hint("merge"), "_piece").drop("_piece")


def packed_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Tokenize and pack documents; ``token_ids`` stay with their pieces."""
    return pack(tokenized_pieces(docs, ranks_file))


def corpus_packing(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    pieces = tokenized_pieces(docs, f"{folder}/byte_bpe_50k.tiktoken")
    digests = pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens")
    return pack(digests)
