"""Token files read back equal the tokenizer's own ids."""

import os
import random
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from ampgrid.llm import token_files

RANKS = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"


def documents():
    rng = random.Random(3)
    odd = [None, "", " ", "a  b\n\n c", "<|endoftext|> x", "é𝄞ß’s it's", "x" * 5000]
    texts = odd + [" ".join(rng.choices(["the", "tion", "Ébé", "12", "!!"], k=rng.randrange(1, 900))) for _ in range(300)]
    rows = [(7 * i - 20, text) for i, text in enumerate(texts)]
    return [*rows, rows[50], (rows[50][0], "other"), (None, "no id")]


def test_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    rows = documents()
    docs = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, text string").repartition(6)
    token_files.write_token_files(docs, str(tmp_path / "ids"), RANKS)
    files = token_files.read_token_files(spark, str(tmp_path / "ids"))
    start, expected = 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), crc32(np.array(ids, "<u4")), ids))
        start += len(ids)
    assert [(r.doc_id, r.token_ids) for r in files.orderBy("place").collect()] == [(e[0], e[4]) for e in expected]
    assert [tuple(r) for r in token_files.token_index(files).orderBy("start").collect()] == [e[:4] for e in expected]


def test_conditions_on_ids_reach_the_files(spark, tmp_path):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    token_files.write_token_files(docs, str(tmp_path / "ids"), RANKS)
    some = token_files.read_token_files(spark, str(tmp_path / "ids")).where("doc_id in (17, 4000)")
    assert sorted(r.doc_id for r in some.collect()) == [17, 4000]
    assert "In(doc_id, [17,4000])" in some._jdf.queryExecution().executedPlan().toString()
    from pyarrow import orc

    parts = sorted((tmp_path / "ids").glob("*.orc"))
    assert sum(orc.ORCFile(p).nrows for p in parts) == 5000
    assert all(orc.ORCFile(p).row_index_stride == 1000 for p in parts)


def test_no_documents(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(empty, str(tmp_path / "ids"), RANKS)
    assert token_files.token_index(token_files.read_token_files(spark, str(tmp_path / "ids"))).count() == 0
