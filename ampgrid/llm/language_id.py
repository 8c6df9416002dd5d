"""Language of documents by Bayesian fusion of text, markup and origin.

The text's likelihood comes from counts of letter trigrams. What a page
declares, its address suffix and its host are further evidence: how far each of
them tells the language is learned by grouped aggregation over all documents,
and hosts with few documents are shrunk towards the languages of their suffix,
these towards those of the whole corpus.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ampgrid.llm.common import stored, whole_rows
from ampgrid.llm.shingles import text_slices

#: Documents of each declared language that its trigram counts are taken from.
TRAINING_ROWS = 5_000
_LETTER = r"[A-Za-z]|[^\x00-\x7F]"
_BUCKETS = 1 << 14
#: Trigrams of a text overlap and repeat: more than this many count as this many.
_MOST_EVIDENCE = 200
_PRIOR = 20.0
#: Parts of a page that are not its text. What is never closed lasts to the end.
_MARKUP = re.compile(r"<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[a-z/!?][^<>]*>", re.I | re.S)
_DECLARED = r"(?i)<html(?=\s)[^>]*?(?:\s|xml:)lang\s*=\s*[\"']?\s*([a-z]{2,8})"
_HOST = r"(?i)^\s*[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]+?)\.?(?:[:/?#]|\s*$)"


def _letters() -> np.ndarray:
    """Byte values in which letters count without case and all else is a gap."""
    values = np.zeros(256, np.int64)
    values[97:123] = values[65:91] = np.arange(1, 27)
    values[128:] = np.arange(128, 256)
    return values


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Bucket of the trigram that starts at each byte; 0 where it has no letter."""
    letters = np.append(_letters()[data], [0, 0])
    first, second, third = letters[:-2], letters[1:-1], letters[2:]
    buckets = ((first * 0x9E3779B1 + second * 0x85EBCA77 + third * 0xC2B2AE3D) >> 7) % (_BUCKETS - 1) + 1
    return np.where(second > 0, buckets, 0)


def _counter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        declared = batch["declared"].dictionary_encode()
        codes = declared.indices.to_numpy().astype(np.int64)
        for row, data, offsets in text_slices(batch["text"]):
            owner = np.repeat(codes[row : row + len(offsets) - 1], np.diff(offsets))
            seen, counts = np.unique(owner * _BUCKETS + _trigrams(data), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [declared.dictionary.take(pa.array(seen // _BUCKETS)), pa.array(seen % _BUCKETS), pa.array(counts)], ["declared", "bucket", "n"]
            )


def _training_texts(docs: DataFrame, training_rows: int) -> DataFrame:
    """About ``training_rows`` texts with letters of each declared language, all
    if it has fewer: those whose ids have the lowest hashes."""
    known = docs.where(F.col("declared").isNotNull() & F.col("text").rlike(_LETTER)).select("declared", "text", F.xxhash64("doc_id").alias("place"))
    languages = known.groupBy("declared").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    # The lowest hash is always taken, so that no language is left without a text.
    taken = ((F.col("place") / 2.0**64 + 0.5) * F.col("n") <= training_rows) | (F.col("place") == F.col("first"))
    return known.join(F.broadcast(languages), "declared").where(taken).select("declared", "text")


def trigram_model(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """All declared languages and the log probability of each trigram bucket in
    them, from a bounded sample of the documents of each."""
    counts = _training_texts(docs, training_rows).mapInArrow(_counter, "declared string, bucket long, n long")
    rows = stored(counts.where("bucket > 0").groupBy("declared", "bucket").agg(F.sum("n").alias("n")), "trigrams").toArrow().combine_chunks()
    names = sorted(rows["declared"].unique().to_pylist())
    table = np.full((len(names), _BUCKETS), 0.5)
    table[pc.index_in(rows["declared"], pa.array(names, pa.string())).to_numpy(), rows["bucket"].to_numpy()] += rows["n"].to_numpy()
    table = np.log(table / table.sum(axis=1, keepdims=True))
    table[:, 0] = 0
    return names, table.astype(np.float32)


def _scorer(table: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, letters = [np.zeros((0, len(table)))], [np.zeros(0, np.int64)]
            for _, data, offsets in text_slices(batch["text"]):
                grams = _trigrams(data)
                # A gap after the last text lets every text's sum end at the next.
                sums = lambda values: np.diff(np.append(0, np.cumsum(values, dtype=np.float64))[offsets])
                n = sums(grams > 0)
                scores.append(np.stack([sums(row[grams]) for row in table], axis=1) * np.minimum(1, _MOST_EVIDENCE / np.maximum(n, 1))[:, None])
                letters.append(n.astype(np.int64))
            scores = np.concatenate(scores)
            scores -= scores.max(axis=1, keepdims=True)
            columns = {name: batch[name] for name in batch.schema.names if name != "text"}
            columns |= {"letters": pa.array(np.concatenate(letters)), "likelihood": pa.array(list(scores), pa.list_(pa.float64()))}
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _normal(weights: Column) -> Column:
    return F.transform(weights, lambda w: w / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))


def _counts(grouped: DataFrame, *by: str) -> DataFrame:
    """Documents of each language in a group, as ``counts`` in the languages' order."""
    sums = grouped.groupBy(*by, "place").agg(F.sum("n").alias("n")).groupBy(*by)
    return sums.agg(F.sort_array(F.collect_list(F.struct("place", "n"))).getField("n").alias("counts"))


def identify_languages(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """The language of each document and how sure it is.

    ``docs`` has ``doc_id``, ``text``, ``declared`` (the markup's language) and
    ``host``; all but the id may be null, which is no evidence. Returns
    ``doc_id``, ``language``, ``probability`` and ``accepted``: texts without
    letters are never accepted, others if one language is likelier than all
    others together; of equally likely ones the first by name is taken. Without any
    declared language nothing is identified.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.translate("declared", "\x1f", " ").alias("declared"), "host")
    names, table = trigram_model(docs, training_rows)
    if not names:
        return docs.select("doc_id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("accepted"))
    scored = stored(docs.mapInArrow(_scorer(table), "doc_id long, declared string, host string, letters long, likelihood array<double>"), "languages")
    scored = scored.withColumn("suffix", F.regexp_extract(F.coalesce("host", F.lit("")), r"\.([A-Za-z]+)$", 1))
    # Sums are taken by rows of one language each, so the plan has one size for any number of them.
    shares = _normal(F.transform("likelihood", F.exp))
    weighed = scored.where("letters > 0").select("host", "suffix", "declared", F.posexplode(shares).alias("place", "n"))
    grouped = stored(weighed.groupBy("host", "suffix", "declared", "place").agg(F.sum("n").alias("n")), "languages")
    whole = np.zeros(len(names))
    for place, n in grouped.groupBy("place").agg(F.sum("n")).collect():  # one row a language
        whole[place] = n
    if not whole.any():
        whole += 1
    overall = F.lit((whole + 1) / (whole + 1).sum())
    shrunk = lambda n, prior: _normal(F.zip_with(n, prior, lambda a, p: a + _PRIOR * p))
    by_suffix = _counts(grouped, "suffix").select("suffix", shrunk(F.col("counts"), overall).alias("suffix_prior"))
    by_host = _counts(grouped, "host", "suffix").join(by_suffix, "suffix").select(F.col("host").alias("_host"), shrunk(F.col("counts"), F.col("suffix_prior")).alias("prior"))
    # How often documents of each language declare this one, smoothed.
    by_declared = _counts(grouped.where("declared is not null"), "declared").select(
        F.col("declared").alias("_declared"), F.zip_with("counts", F.lit(whole + _PRIOR), lambda a, n: (a + 0.5) / n).alias("declares")
    )
    fused = (
        scored.join(by_host, F.col("host").eqNullSafe(F.col("_host")), "left")
        .join(by_declared, F.col("declared") == F.col("_declared"), "left")
        .withColumn("weight", F.zip_with(F.coalesce("prior", overall), F.coalesce("declares", F.lit(np.ones(len(names)))), lambda a, b: a * b))
        .withColumn("weight", F.zip_with("weight", "likelihood", lambda w, x: F.log(w) + x))
        .withColumn("weight", F.transform("weight", lambda w: F.exp(w - F.array_max("weight"))))
        .withColumn("weight", _normal(F.col("weight")))
    )
    best = F.array_max("weight")
    named = F.split(F.lit("\x1f".join(names)), "\x1f")
    return fused.select(
        "doc_id", F.get(named, F.array_position("weight", best).cast("int") - 1).alias("language"), best.alias("probability"),
        ((F.col("letters") > 0) & (best > 0.5)).alias("accepted"),
    )


def _of_corpus(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host"))


def identified_documents(docs: DataFrame) -> DataFrame:
    """Documents whose language could be told, with it in ``lang``.

    Texts without letters, null ones included, go. Repeated rows stay repeated.
    """
    rows = whole_rows(docs)
    found = identify_languages(_of_corpus(rows.select("doc_id", "doc.text", "doc.lang", "doc.source")))
    found = found.where("accepted").select("doc_id", "language").dropDuplicates(["doc_id"])
    named = rows.join(found.hint("merge"), "doc_id").select(F.col("doc").withField("lang", F.col("language")).alias("doc"))
    return named.select("doc.*")


def _page_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [page and html.unescape(_MARKUP.sub(" ", page)) for page in batch["text"].to_pylist()]
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))


def page_evidence(pages: DataFrame) -> DataFrame:
    """What tells the language of web pages: their text without markup, the
    language their ``html`` tag declares, without its region, and their host."""
    found = lambda column, pattern: F.nullif(F.lower(F.regexp_extract(column, pattern, 1)), F.lit(""))
    columns = pages.select(F.col("page_id").cast("long").alias("doc_id"), F.col("html").alias("text"), found("html", _DECLARED).alias("declared"), found("url", _HOST).alias("host"))
    return columns.mapInArrow(_page_texts, columns.schema)


def corpus_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Languages of all documents, whose source stands for the host, and of all
    web pages. Documents have a ``doc_id`` and pages a ``page_id``; the other is null."""
    documents = identify_languages(_of_corpus(spark.read.parquet(f"{tables}/documents.parquet")))
    pages = identify_languages(stored(page_evidence(spark.read.parquet(f"{tables}/pages.parquet")), "page-texts"))
    return documents.unionByName(pages.withColumnRenamed("doc_id", "page_id"), allowMissingColumns=True)
