"""Token ids of documents in ORC files.

Documents are dealt to files by ranges of their ids, so the files hold them in
ascending order. ORC stores the ids with its integer run-length encoding, in
stripes that are read in parallel. Row indexes and Bloom filters on ``doc_id`` let
a reader that wants a few documents skip most of a file.

A row is (``place``, ``doc_id``, ``token_ids``); ``place`` ascends over all files.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ampgrid.llm.common import stored
from ampgrid.llm.packing import text_encoder
from ampgrid.session import new_run_folder

END_ID = 2
ROW = "place long, doc_id long, token_ids array<int>"
#: Stripes are the unit of parallel reading, index strides that of skipping.
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
_BATCH_TEXTS = 64
#: Bits of a place that number the rows of one file.
_FILE_BITS = 33


def _encoded(docs: DataFrame, ranks_file: str, end_id: int) -> DataFrame:
    docs.sparkSession.sparkContext.addFile(ranks_file)
    name = os.path.basename(ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(SparkFiles.get(name))
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH_TEXTS):
                part = batch.slice(at, _BATCH_TEXTS)
                ids = [np.array([*encode(text), end_id], dtype=np.int32) for text in part["text"].to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists], ["doc_id", "token_ids"])

    return docs.mapInArrow(run, "doc_id long, token_ids array<int>")


def write_token_files(docs: DataFrame, path: str, ranks_file: str, end_id: int = END_ID) -> None:
    """Tokenize documents and write their ids, each closed by ``end_id``, to a new folder.

    ``ranks_file`` lists the byte strings of a byte-level BPE by id. Null and empty
    texts give the closing id alone. Documents without an id come first; rows that
    repeat an id stand side by side, by text. A document is one row however long it
    is, so a task needs memory for its longest text and that text's ids.
    """
    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    rows = _encoded(ordered, ranks_file, end_id).select(F.monotonically_increasing_id().alias("place"), "doc_id", "token_ids")
    rows.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a folder of token files. Conditions on ``doc_id`` reach the
    files' indexes and Bloom filters."""
    return spark.read.schema(ROW).orc(path)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["token_ids"]
        ends = lists.offsets.to_numpy()
        ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        sums = [crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        columns = [batch["place"], batch["doc_id"], pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["place", "doc_id", "n_tokens", "ids_crc32"])


def token_index(files: DataFrame) -> DataFrame:
    """Where each document's ids lie in the sequence of all ids of token files.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32``, the checksum of the ids as little-endian unsigned 32-bit numbers.
    Positions add up within each file, after the totals of the files before it.
    """
    rows = stored(files.mapInArrow(_measured, "place long, doc_id long, n_tokens long, ids_crc32 long"), "token-counts")
    rows = rows.withColumn("file", F.shiftright("place", _FILE_BITS))
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("file", (F.sum("total").over(Window.orderBy("file")) - F.col("total")).alias("before"))
    running = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("place"))
    return rows.join(before, "file").select(
        "doc_id", (F.col("before") + running - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32"
    )


def corpus_token_files(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents and index them from the files."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    path = new_run_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), path, f"{folder}/byte_bpe_50k.tiktoken")
    return token_index(read_token_files(spark, path))
