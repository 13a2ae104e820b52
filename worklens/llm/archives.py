"""Web pages to WARC archives with an offset index, and back.

Spark's text writer makes each archive as one gzip stream over all of its records.
``normalise_archives`` inflates such streams once, writes every record as a gzip
member of its own and an index of members beside each archive, so that one record
can be read without the rest. Spark's text reader does the inflating, cut at blank
lines: memory is bounded by the largest record, and any store that Spark reads will do.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = "\r\n\r\n"
_BLANK = BREAK.encode()
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
INDEX = "record_id string, record_type string, refers_to string, archive string, offset bigint, length bigint"


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of ``payload`` in upper-case base32."""
    sha = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(sha, k, 10), 16, 32), 8, "0") for k in range(1, 41, 10)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def write_archives(pages: DataFrame, path: str, saved, captured: str = "2025-01-01T00:00:00Z", least: int = 0) -> None:
    """One WARC record per row of ``pages`` (page_id, url, html) in gzip streams under ``path``.

    The payload is the html in UTF-8, empty where null. Of equal payloads of at least
    ``least`` bytes, the one with the largest ``page_id`` is a response and the others
    revisit it; rows repeated with that id are all responses. A missing url becomes
    ``urn:page:<id>``. ``saved`` writes a table once and reads it back.
    """
    page = pages.select(
        F.col("page_id").cast("string").alias("page"), "page_id", F.coalesce("html", F.lit("")).alias("html"),
        F.regexp_replace(F.coalesce("url", F.concat(F.lit("urn:page:"), F.col("page_id").cast("string")), F.lit("urn:page:")), r"[\x00-\x20\x7F]", "_").alias("url"),
    ).withColumns({"digest": payload_digest(F.col("html").cast("binary")), "size": F.octet_length("html")})
    first = page.where(F.col("size") >= least).groupBy("digest").agg(F.max("page_id").alias("source"), F.count("*").alias("pages"))
    first = saved(first.where("pages > 1").drop("pages"))
    page = page.join(first, "digest", "left").withColumn("revisit", F.coalesce(F.col("page_id") != F.col("source"), F.lit(False)))
    page = page.withColumn("revisit", F.col("revisit") & (F.col("size") >= least))

    def named(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"\r\n{name}: "), F.lit(value) if isinstance(value, str) else value)

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"), named("Content-Length", F.col("size").cast("string")), F.lit(BREAK)
    )
    block = F.when(F.col("revisit"), F.lit("")).otherwise(F.concat(http, F.col("html")))
    about = F.when(
        F.col("revisit"),
        F.concat(
            named("WARC-Type", "revisit"), named("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("source").cast("string"), F.lit(">"))),
            named("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ),
    ).otherwise(named("WARC-Type", "response"))
    record = F.concat(
        F.lit("WARC/1.1"), about, named("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce("page", F.lit("")), F.lit(">"))),
        named("WARC-Date", captured), named("WARC-Target-URI", F.col("url")), named("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        named("WARC-Payload-Length", F.col("size").cast("string")), named("Content-Type", "application/http; msgtype=response"),
        named("Content-Length", F.octet_length("block").cast("string")), F.lit(BREAK), F.col("block"),
    )
    page.withColumn("block", block).select(record.alias("value")).write.option("lineSep", BREAK).option("compression", "gzip").text(path)


def records_of(parts: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Fields, header and block of each record, from a stream cut at every blank line.

    Blocks are measured by their length, so blank lines inside them do no harm.
    """
    parts = iter(parts)
    for head in parts:
        head = head.lstrip(b"\r\n")
        if not head:
            continue
        lines = head.decode("utf-8", "replace").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"not a WARC record: {lines[0][:80]!r}")
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        need = int(fields["content-length"])
        block = io.BytesIO()
        while block.tell() < need:
            part = next(parts, None)
            if part is None:
                raise ValueError(f"record {fields.get('warc-record-id')} ends early")
            block.write(part)
            block.write(_BLANK)
        yield fields, head, block.getvalue()[:need]


def _streams(spark: SparkSession, path: str, names: str = "*") -> DataFrame:
    lines = spark.read.option("lineSep", BREAK).option("pathGlobFilter", names).text(path)
    return lines.select(F.col("_metadata.file_name").alias("file"), F.col("value").cast("binary").alias("value"))


def _by_file(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Each archive of a task with its parts; an archive is read to its end before the next."""
    rows = ((f, v) for b in batches for f, v in zip(b.column(0).to_pylist(), b.column(1), strict=True))
    ahead = next(rows, None)

    def parts(name: str) -> Iterator[bytes]:
        nonlocal ahead
        while ahead is not None and ahead[0] == name:
            value = ahead[1].as_py()
            ahead = next(rows, None)
            yield value

    while ahead is not None:
        yield ahead[0], parts(ahead[0])


def _id(field: str | None) -> str | None:
    return field.strip("<>").removeprefix("urn:page:") if field else None


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the store in which Spark looks for it, as Arrow writes it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    whole = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(found).toUri()
    scheme = {"s3a": "s3", "s3n": "s3"}.get(whole.getScheme(), whole.getScheme())
    return f"{scheme}://{whole.getRawAuthority() or ''}{whole.getPath()}"


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the archives under ``source`` to ``target`` with a gzip member per record.

    Beside each archive lies ``<name>.index.parquet`` with the place of every member;
    the same rows are returned. Files appear under their name only when complete, and
    a repeated task writes the same bytes again.
    """
    target = _qualified(spark, target)
    store, folder = fs.FileSystem.from_uri(target)
    store.create_dir(folder, recursive=True)  # readers find it even if there is no archive

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(target)
        store.create_dir(folder, recursive=True)
        for name, parts in _by_file(batches):
            archive = f"{folder}/{name.removesuffix('.gz').removesuffix('.txt')}.warc.gz"
            attempt, offset, rows = f"{archive}.{uuid.uuid4().hex}", 0, []
            with store.open_output_stream(attempt, compression=None) as out:
                for fields, head, block in records_of(parts):
                    member = gzip.compress(b"".join([head, _BLANK, block, _BLANK]), 6, mtime=0)
                    out.write(member)
                    rows.append((_id(fields.get("warc-record-id")), fields.get("warc-type"), _id(fields.get("warc-refers-to")), archive, offset, len(member)))
                    offset += len(member)
            kinds = [pa.string()] * 4 + [pa.int64()] * 2
            index = pa.table([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], [c.split()[0] for c in INDEX.split(", ")])
            pq.write_table(index, f"{attempt}.index", filesystem=store)
            store.move(f"{attempt}.index", f"{archive}.index.parquet")
            store.move(attempt, archive)
            yield from index.to_batches()

    return _streams(spark, source).mapInArrow(rewrite, INDEX)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ids, type, url, the payload (null for revisits), its digest and its full length.

    Digest and length of a response are those of the payload read; revisits carry them in their header.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in _by_file(batches):
            rows = []
            for fields, _, block in records_of(parts):
                payload = block.partition(_BLANK)[2] if fields.get("warc-type") == "response" else None
                rows.append((
                    _id(fields.get("warc-record-id")), fields.get("warc-type"), _id(fields.get("warc-refers-to")), fields.get("warc-target-uri"),
                    payload, fields.get("warc-payload-digest", "").removeprefix("sha1:"), int(fields.get("warc-payload-length", 0)),
                ))
                if len(rows) == 256:
                    yield batch_of(rows)
                    rows = []
            yield batch_of(rows)

    names = ["record_id", "record_type", "refers_to", "url", "payload", "stated_digest", "stated_bytes"]
    kinds = [pa.string()] * 4 + [pa.binary(), pa.string(), pa.int64()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)

    schema = "record_id string, record_type string, refers_to string, url string, payload binary, stated_digest string, stated_bytes bigint"
    return _streams(spark, path, "*.gz").mapInArrow(read, schema).select(
        "record_id", "record_type", "refers_to", "url", "payload",
        F.coalesce(payload_digest(F.col("payload")), "stated_digest").alias("payload_digest"),
        F.coalesce(F.octet_length("payload").cast("bigint"), "stated_bytes").alias("payload_bytes"),
    )
