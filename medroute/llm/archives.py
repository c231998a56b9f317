"""Converting legacy web archives (ARC) to WARC.

An ARC file is a row of records, each with one header line and then as many
bytes as the line declares.  The file's first record tells its version, which
decides the fields of a header line.  Each record becomes a WARC record with
an identifier, a timestamp, a type and digests made from what the old format
has.  Payloads that occur again become revisits of the first.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medroute.llm.storage import saved

RECORD = ("record_id string, type string, url string, ip string, date string, content_type string, "
          "head binary, payload binary, payload_bytes long, payload_digest string, cut boolean")
#: Fields of a header line between the content type and the length, by version of the format.
_FIELDS = {b"1": 0, b"2": 5}
_LINE = re.compile(rb"^(?P<url>\S[^\n]*) (?P<ip>[0-9A-Fa-f.:]+) (?P<date>[0-9]{8,14}) (?P<rest>\S.*) (?P<length>[0-9]+)$")
#: A content type, with a space only next to the parameters behind it.
_TYPE = re.compile(rb"\S+|[^\s;]+ ?;.*")


def _opened(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def _content_type(rest: bytes, fields: int | None) -> bytes | None:
    """The content type of a header line with ``fields`` more behind it; None if the line has others."""
    if fields is None:
        return rest.split(b" ")[0]
    parts = rest.rsplit(b" ", fields) if fields else [rest]
    return parts[0] if len(parts) == fields + 1 and _TYPE.fullmatch(parts[0]) else None


def arc_records(content: bytes):
    """``(place, url, ip, date, content type, block, whether it is cut off)`` of each record of an ARC file.

    Lines that are no header of the file's version are passed over until the next one that is.
    """
    content, at, fields = _opened(content), 0, None
    while at < len(content):
        stop = content.find(b"\n", at)
        stop = len(content) if stop < 0 else stop
        found = _LINE.match(content[at:stop].rstrip(b"\r"))
        kind = found and _content_type(found["rest"], fields)
        if not kind:
            at = stop + 1
            continue
        block = content[stop + 1:stop + 1 + int(found["length"])]
        yield (at, *(x.decode("utf-8", "replace") for x in (found["url"], found["ip"], found["date"], kind)), block,
               len(block) < int(found["length"]))
        if found["url"].startswith(b"filedesc:"):
            fields = _FIELDS.get(block[:1])
        at = stop + 1 + len(block)


def warc_date(date: str) -> str:
    """An ISO timestamp from the 8 to 14 digits of the old format."""
    d = date + "00000000000000"[len(date):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """A response's head, its closing empty line included, and its payload."""
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[:end.end()], block[end.end():]) if end else (block, b"")


_SCHEMA = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("url", pa.string()), ("ip", pa.string()),
                     ("date", pa.string()), ("content_type", pa.string()), ("head", pa.binary()), ("payload", pa.binary()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("cut", pa.bool_())])


def _convert(batches):
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            name = path.as_py() or ""
            yield from _in_parts((_converted(name, r) for r in arc_records(content.as_py() or b"")), _SCHEMA)


def _converted(name: str, record: tuple) -> dict:
    at, url, ip, date, kind, block, cut = record
    answer = url.startswith("http") and block.startswith(b"HTTP/")
    head, payload = _split_http(block) if answer else (b"", block)
    return {"record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}",
            "type": "warcinfo" if url.startswith("filedesc:") else "response" if answer else "resource",
            "url": url, "ip": ip, "date": warc_date(date), "content_type": kind, "head": head, "payload": payload,
            "payload_bytes": len(payload), "payload_digest": digest(payload), "cut": cut}


def _in_parts(rows, schema: pa.Schema, most_bytes: int = 4 << 20):
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += 500 + len(row["payload"] or b"")
        if size >= most_bytes:
            yield pa.RecordBatch.from_pylist(part, schema)
            part, size = [], 0
    if part:
        yield pa.RecordBatch.from_pylist(part, schema)


def convert_arc(archives: DataFrame) -> DataFrame:
    """The records of ARC files given as ``(path, content)``, as Spark's binary file source reads them.

    Files may be gzipped.  Null and empty contents have no records.  A record
    whose declared length goes beyond the file is kept and marked ``cut``.
    """
    return archives.select("path", "content").mapInArrow(_convert, RECORD)


def mark_revisits(records: DataFrame, order: Column, least_bytes: int = 0) -> DataFrame:
    """``records`` with ``refers_to``: responses whose payload came before, by ``order``, become revisits of the first.

    Ties in ``order`` go by the record's identifier.  Payloads under ``least_bytes`` bytes stay responses.
    """
    rank = F.struct(order.alias("order"), F.col("record_id"))
    answers = records.filter((F.col("type") == "response") & (F.col("payload_bytes") >= least_bytes))
    first = saved(answers.groupBy("payload_digest").agg(F.min(rank).alias("first"), F.count("*").alias("n"))
                  .filter("n > 1").select("payload_digest", F.col("first.record_id").alias("of")))
    again = ((F.col("type") == "response") & (F.col("payload_bytes") >= least_bytes) & (F.col("of") != F.col("record_id")))
    marked = records.join(first, "payload_digest", "left").withColumn("refers_to", F.when(again, F.col("of")))
    return marked.withColumn("type", F.when(again, "revisit").otherwise(F.col("type"))).drop("of")


def _warc(batches):
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            revisit = r["type"] == "revisit"
            block = r["head"] if revisit else r["head"] + r["payload"]
            kind = {"response": "application/http; msgtype=response", "revisit": "application/http; msgtype=response",
                    "warcinfo": "application/warc-fields"}.get(r["type"], r["content_type"])
            fields = [("WARC-Type", r["type"]), ("WARC-Record-ID", f"<{r['record_id']}>"), ("WARC-Date", r["date"]),
                      ("WARC-Target-URI", None if r["type"] == "warcinfo" else r["url"]), ("WARC-IP-Address", r["ip"]),
                      ("WARC-Payload-Digest", f"sha1:{r['payload_digest']}"), ("WARC-Block-Digest", f"sha1:{digest(block)}"),
                      ("WARC-Refers-To", f"<{r['refers_to']}>" if revisit else None),
                      ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
                      ("WARC-Truncated", "disconnect" if r["cut"] else None), ("Content-Type", kind),
                      ("Content-Length", len(block))]
            head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None) + "\r\n"
            out.append(head.encode() + block)
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])


def write_warc(records: DataFrame, path: str, records_per_file: int = 20_000) -> None:
    """Write WARC files, gzipped, to a new folder on any storage that Spark can write.

    Spark's text writer puts out the bytes as they are, and its line separator is the end of a WARC record.
    """
    lines = records.mapInArrow(_warc, "value binary").select(F.col("value").cast("string"))
    lines.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records_per_file).text(path, compression="gzip")


def warc_records(content: bytes):
    """``(fields in lower case, block)`` of each record of a WARC file."""
    content, at = _opened(content), 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        fields = dict(x.split(": ", 1) for x in content[at:end].decode().split("\r\n")[1:])
        fields = {k.lower(): v for k, v in fields.items()}
        start = end + 4
        yield fields, content[start:start + int(fields["content-length"])]
        at = start + int(fields["content-length"]) + 4


def _read(batches):
    for batch in batches:
        for content in batch.column(0):
            yield from _in_parts(map(_restored, warc_records(content.as_py())), _SCHEMA.append(pa.field("refers_to", pa.string())))


def _restored(record: tuple[dict, bytes]) -> dict:
    fields, block = record
    answer = fields["warc-type"] in ("response", "revisit")
    head, payload = _split_http(block) if answer else (b"", block)
    revisit = fields["warc-type"] == "revisit"
    return {"record_id": fields["warc-record-id"].strip("<>"), "type": fields["warc-type"],
            "url": fields.get("warc-target-uri"), "ip": fields.get("warc-ip-address"), "date": fields["warc-date"],
            "content_type": fields.get("content-type"), "head": head, "payload": None if revisit else payload,
            "payload_bytes": None if revisit else len(payload), "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
            "cut": "warc-truncated" in fields, "refers_to": fields.get("warc-refers-to", "").strip("<>") or None}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in ``path``; revisits have no payload of their own."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_read, RECORD + ", refers_to string")
