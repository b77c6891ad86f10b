"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC archive opens with a version block that says which fields its header lines have;
each record is one such line, the declared number of bytes (an HTTP response) and a line
feed.  The converter gives every record a WARC identifier, date, type and digests.  Of
records with equal payloads one keeps its payload, and the others become revisits that
refer to it.
"""

from __future__ import annotations

import base64
import gzip
import io
from collections.abc import Callable, Iterator
from datetime import datetime
from hashlib import blake2b, sha1
from uuid import UUID

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from daily_events.llm.work import arrow_schema
from daily_events.session import fresh_dir

#: Field names of ARC header lines by version, as their version blocks spell them.
ARC_FIELDS = {
    "1": "URL IP-address Archive-date Content-type Archive-length",
    "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
#: The HTTP header that carries a record's number, by which records are told apart.
NUMBER = "X-Record-Number"
#: A WARC record ends with two empty lines.
END = "\r\n\r\n"
#: Bytes of records, before compression, from which an archive is closed.
ARCHIVE_BYTES = 32 << 20

ARC_RECORD = "number long, digest string, url string, date string, ip string, head binary, payload binary"
WARC_RECORD = (
    "number long, record_id string, record_type string, refers_to_id string, "
    "payload_bytes long, payload_digest string"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(sha1(payload).digest()).decode()


def record_id(number: int | str) -> str:
    """The same identifier for the same record in every run."""
    return UUID(bytes=blake2b(f"record {number}".encode(), digest_size=16).digest(), version=4).urn


def _number(head: bytes) -> int | None:
    number = http_field(head, NUMBER)
    return int(number) if number else None


def http_field(head: bytes, name: str) -> str:
    """A field of an HTTP header; empty if it is missing."""
    wanted = name.lower().encode() + b":"
    return next((x[len(wanted) :].strip().decode() for x in head.split(b"\r\n") if x.lower().startswith(wanted)), "")


def arc_records(content: bytes) -> Iterator[dict[str, str | bytes]]:
    """The records of one ARC archive, by the fields that its version block declares."""
    source = io.BytesIO(content)
    length = int(source.readline().split(b" ")[-1])
    version, fields = source.read(length).split(b"\n")[:2]
    names = fields.decode().split(" ")
    if names != ARC_FIELDS.get(version.decode().split(" ")[0], "").split(" "):
        raise ValueError(f"unknown ARC version block: {version!r}, {fields!r}")
    while line := source.readline():
        if line == b"\n":  # the separator after a record
            continue
        record: dict[str, str | bytes] = dict(zip(names, line.rstrip(b"\n").decode().split(" "), strict=True))
        record["content"] = source.read(int(record["Archive-length"]))
        yield record


def _each(df: DataFrame, rows: Callable[[bytes], Iterator[tuple]], schema: str) -> DataFrame:
    """Several rows for each archive in the single column of ``df``, in batches of bounded number."""
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                held: list[tuple] = []
                for row in rows(content.as_py()):
                    held.append(row)
                    if len(held) == 256:
                        yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, r, strict=True)) for r in held], arrow)
                        held = []
                if held:
                    yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, r, strict=True)) for r in held], arrow)

    return df.mapInArrow(run, schema)


def _parsed(with_payload: bool) -> Callable[[bytes], Iterator[tuple]]:
    def rows(content: bytes) -> Iterator[tuple]:
        for r in arc_records(content):
            head, _, payload = r["content"].partition(b"\r\n\r\n")
            kept = (head, payload) if with_payload else (None, None)
            yield _number(head), payload_digest(payload), r["URL"], r["Archive-date"], r["IP-address"], *kept

    return rows


def _warc_text(
    number: int | None, digest: str, url: str, date: str, ip: str, head: bytes, payload: bytes, keeper: int | None
) -> bytes:
    """A WARC record but for its end; ``keeper`` is the record that holds an equal payload."""
    revisit = keeper is not None and keeper != number
    block = head + b"\r\n\r\n" + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{record_id(f'{url} {date} {digest}' if number is None else number)}>",
        "WARC-Date": datetime.strptime(date, "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": url,
        "WARC-IP-Address": ip,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields["WARC-Refers-To"] = f"<{record_id(keeper)}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    header = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{header}\r\n".encode() + block


def _packed(archive_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """WARC archives, each in one value and but for its end, of the records in batches."""

    def archive(records: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"archive": pa.array([END.encode().join(records)], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        size = 0
        for batch in batches:
            for at in range(batch.num_rows):
                held.append(_warc_text(*(c[at].as_py() for c in batch.columns)))
                size += len(held[-1])
                if size >= archive_bytes:
                    yield archive(held)
                    held, size = [], 0
        if held:
            yield archive(held)

    return run


def convert(archives: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write the records of ARC ``archives`` (one column: their bytes) as WARC archives under ``path``.

    Every record's HTTP header has its number in the field ``NUMBER``, which may be empty.
    Of records with equal payloads, empty ones too, the one with the largest number keeps
    it; so do its exact repeats, and all if none has a number.  Only payloads that repeat
    are looked up, by digest.  Archives are closed once they hold ``archive_bytes``.
    """
    equal = (
        _each(archives, _parsed(with_payload=False), ARC_RECORD)
        .groupBy("digest")
        .agg(F.max("number").alias("keeper"), F.count("*").alias("records"))
        .filter("records > 1")
        .select("digest", "keeper")
    )
    records = _each(archives, _parsed(with_payload=True), ARC_RECORD).join(equal, "digest", "left")
    ordered = records.select("number", "digest", "url", "date", "ip", "head", "payload", "keeper")
    packed = ordered.mapInArrow(_packed(archive_bytes), "archive binary")
    # The text writer ends each value with the separator, which is a WARC record's end.
    packed.select(F.col("archive").cast("string")).write.option("lineSep", END).option("compression", "gzip").option(
        "maxRecordsPerFile", 1
    ).text(path)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a gzipped WARC archive."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as source:
        while line := source.readline():
            if line == b"\r\n":
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {line[:40]!r}")
            fields: dict[str, str] = {}
            while (line := source.readline()) != b"\r\n":
                name, _, value = line.decode().partition(":")
                fields[name] = value.strip()
            yield fields, source.read(int(fields["Content-Length"]))


def _described(content: bytes) -> Iterator[tuple]:
    for fields, block in warc_records(content):
        head, _, payload = block.partition(b"\r\n\r\n")
        revisit = fields["WARC-Type"] == "revisit"
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if not revisit and payload_digest(payload) != digest:
            raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
        size = int(http_field(head, "Content-Length")) if revisit else len(payload)
        refers_to = fields.get("WARC-Refers-To", "").strip("<>") or None
        yield _number(head), fields["WARC-Record-ID"].strip("<>"), fields["WARC-Type"], refers_to, size, digest


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC archives under ``path``, their payloads checked.

    Returns number, record_id, record_type, payload_bytes, payload_digest and refers_to,
    the number of the record that a revisit refers to.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    records = _each(files, _described, WARC_RECORD)
    # A record that was archived twice is still one record to refer to.
    kept = records.filter("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to_id")).agg(
        F.max("number").alias("refers_to")
    )
    alone = records.filter("refers_to_id IS NULL").withColumn("refers_to", F.lit(None).cast("long"))
    revisits = records.filter("refers_to_id IS NOT NULL").join(kept, "refers_to_id", "left")
    return alone.unionByName(revisits).drop("refers_to_id")


def converted(archives: DataFrame) -> DataFrame:
    """Convert ARC ``archives`` into a new folder and describe what the WARC archives there hold."""
    spark = archives.sparkSession
    path = fresh_dir(spark, "warc")
    convert(archives, path)
    return read_archives(spark, path)
