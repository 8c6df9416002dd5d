"""Dictionary-compressed web archives (WARC in Zstandard).

Each archive file starts with a skippable frame that holds a dictionary built
from the archive's own records; every record then is a frame of its own. Equal
payloads are stored once: the other pages get revisit records.
"""

from __future__ import annotations

import hashlib
import io
import struct
from base64 import b32decode, b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampgrid.llm.common import stored
from ampgrid.session import checkpoint_dir, new_run_folder

#: Marks the frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
_ARCHIVE_BYTES = 16 << 20
_DICTIONARY_BYTES = 64 << 10
#: Bytes of evenly spread records from which a dictionary is built.
_SAMPLE_BYTES = 2 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LEAST_REVISIT = 1000


def planned_records(pages: DataFrame, least: int = _LEAST_REVISIT) -> DataFrame:
    """Add each page's payload digest and size, and the page it revisits.

    Of pages with equal payloads of at least ``least`` bytes, that with the
    largest id stays; ``refers_to`` names it on the others, whose ``html`` is
    dropped. A null payload is an empty one.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"), F.octet_length(html).cast("long").alias("bytes"))
    last = pages.where(F.col("bytes") >= least).groupBy("digest").agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("n"))
    planned = pages.join(last.where("n > 1").drop("n"), "digest", "left").withColumn("refers_to", F.expr("nullif(last, page_id)")).drop("last")
    return planned.withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html")))


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'page:{page_id}')}>"


def record(page: dict, date: str) -> bytes:
    """One archive record of a page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['bytes']}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + page["html"].encode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or f"urn:page:{page['page_id']}", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": "sha1:" + b32encode(bytes.fromhex(page["digest"])).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "X-Page-ID": page["page_id"],
    }
    if revisit:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _record_id(page["refers_to"]), "X-Refers-To-Page-ID": page["refers_to"]}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def compressed(records: list[bytes]) -> bytes:
    """An archive of the records; without a dictionary if they are too few."""
    import zstandard

    step = max(1, sum(map(len, records)) // _SAMPLE_BYTES)
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, records[::step], k=1024, d=8)
    except zstandard.ZstdError:
        compressor, parts = zstandard.ZstdCompressor(), []
    else:
        compressor, content = zstandard.ZstdCompressor(dict_data=dictionary), dictionary.as_bytes()
        parts = [struct.pack("<II", DICTIONARY_FRAME, len(content)), content]
    return b"".join([*parts, *map(compressor.compress, records)])


def records_in(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an archive."""
    import zstandard

    start = archive.read(8)
    dictionary = None
    if len(start) == 8 and struct.unpack("<I", start[:4])[0] == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(archive.read(struct.unpack("<I", start[4:])[0]))
    else:
        archive.seek(0)
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(archive, read_across_frames=True))
    while stream.readline():
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield fields, stream.read(int(fields["Content-Length"]))
        stream.read(4)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages as archives below ``folder``, which all executors share.

    Returns the files written: ``path`` and ``records``. A repeated task writes
    files of other names, and only those of the task that counts are listed.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)

        def written(records: list[bytes]) -> pa.RecordBatch:
            name = f"{uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{root}/{name}", compression=None) as f:
                f.write(compressed(records))
            return pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "records": len(records)}])

        held, size = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                held.append(record(batch.slice(i, 1).to_pylist()[0], date))
                size += len(held[-1])
                if size >= _ARCHIVE_BYTES:
                    yield written(held)
                    held, size = [], 0
        if held:
            yield written(held)

    return stored(planned_records(pages).mapInArrow(run, "path string, records long"), "archives")


def read_archives(files: DataFrame) -> DataFrame:
    """One row per record of the archives: page, type, digest, size and payload.

    Sizes and digests of responses are taken from the payload itself, those of
    revisits from the record's fields.
    """
    schema = "page_id long, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"

    def row(fields: dict[str, str], block: bytes) -> dict:
        http, _, payload = block.partition(b"\r\n\r\n")
        refers_to = fields.get("X-Refers-To-Page-ID")
        if refers_to is None:
            known = {"payload_digest": hashlib.sha1(payload).hexdigest(), "payload_bytes": len(payload), "refers_to": None, "payload": payload}
        else:
            size = int(http.rpartition(b": ")[2])
            digest = b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
            known = {"payload_digest": digest, "payload_bytes": size, "refers_to": int(refers_to), "payload": None}
        return {"page_id": int(fields["X-Page-ID"]), "record_type": fields["WARC-Type"], **known}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            rows = []
            with store.open_input_file(name) as f:
                for fields, block in records_in(f):
                    rows.append(row(fields, block))
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, types)
                        rows = []
            yield pa.RecordBatch.from_pylist(rows, types)

    spread = files.select("path").repartition(max(1, files.sparkSession.sparkContext.defaultParallelism * 4))
    return spread.mapInArrow(run, schema)


def corpus_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, read the archives back, and list their records."""
    checkpoint_dir(spark)
    files = write_archives(spark.read.parquet(f"{tables}/pages.parquet"), new_run_folder(spark, "warc"))
    return read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
