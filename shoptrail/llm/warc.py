"""Web archives: writing captures as WARC records and assembling them again.

A capture is one HTTP exchange.  Its response (or revisit) record carries the
payload; request and metadata records name it in ``WARC-Concurrent-To``.  Reading
joins the records of each exchange through those identifiers, wherever in the
archives they lie, and gives one nested row per capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.batches import map_batches, text_slices
from shoptrail.llm.files import resolve, written
from shoptrail.session import cut_lineage

#: Records that stand for a capture; all others belong to one of them.
PRIMARY = ("response", "revisit", "resource")
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, type string, concurrent_to array<string>, refers_to string, target_uri string, "
          "payload_digest string, payload_bytes long, http_head string, payload binary")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC payload digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(capture: str, kind: str) -> str:
    return f"urn:capture:{capture}:{kind}"


def capture_of(column):
    """The capture id inside a record id that ``record_id`` made."""
    return F.regexp_extract(column, r"^urn:capture:(.*):[a-z]+$", 1)


def _record(kind: str, name: str, fields: list[tuple[str, str]], block: bytes) -> bytes:
    head = [("WARC-Type", kind), ("WARC-Record-ID", f"<{name}>"), *fields, ("Content-Length", str(len(block)))]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in head) + "\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


def _capture_records(capture, url, payload, original, request, metadata):
    """The WARC records of one capture; ``original`` is the capture whose equal payload is kept."""
    kind = "response" if original is None else "revisit"
    name, uri = record_id(capture, kind), [("WARC-Target-URI", url or "")]
    fields = uri + [("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}")]
    if original is not None:
        fields += [("WARC-Profile", IDENTICAL), ("WARC-Refers-To", f"<{record_id(original, 'response')}>")]
    head = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    yield _record(kind, name, fields + [("Content-Type", "application/http; msgtype=response")],
                  head + (payload if original is None else b""))
    link = [("WARC-Concurrent-To", f"<{name}>")]
    if request is not None:
        yield _record("request", record_id(capture, "request"),
                      uri + link + [("Content-Type", "application/http; msgtype=request")], request.encode())
    if metadata is not None:
        yield _record("metadata", record_id(capture, "metadata"),
                      uri + link + [("Content-Type", "application/warc-fields")], metadata.encode())


def write_captures(captures: DataFrame, folder: str, revisit_from: int = 0) -> DataFrame:
    """Write captures as gzipped WARC files below ``folder``; returns (path, captures) per file.

    ``captures`` has capture_id, url, payload (string), request and metadata (strings or
    null); a null payload is empty.  Among captures with equal payloads of at least
    ``revisit_from`` bytes the one with the largest capture_id keeps the payload and the
    others become revisits of it.  Capture ids must be unique and not null.
    """
    columns = captures.select("capture_id", "url", F.coalesce("payload", F.lit("")).alias("payload"), "request", "metadata") \
        .withColumn("digest", F.sha1(F.encode("payload", "UTF-8")))
    kept = columns.groupBy("digest").agg(F.max("capture_id").alias("kept"))
    # Equal payloads are matched by digest alone; a payload moves once, to meet its capture's fate.
    originals = (columns.select("capture_id", "digest", F.octet_length("payload").alias("size")).join(kept, "digest")
                 .where((F.col("capture_id") != F.col("kept")) & (F.col("size") >= revisit_from))
                 .select("capture_id", F.col("kept").alias("original")))
    rows = columns.drop("digest").join(originals, "capture_id", "left")

    def run(batches):
        task, n = TaskContext.get().partitionId(), 0
        path = f"{folder}/captures-{task:06d}.warc.gz"
        with written(path) as out:
            for part in text_slices(batches, "payload"):
                for row in part.to_pylist():
                    for record in _capture_records(str(row["capture_id"]), row["url"], row["payload"].encode(),
                                                   None if row["original"] is None else str(row["original"]),
                                                   row["request"], row["metadata"]):
                        out.write(record)
                    n += 1
        yield pa.RecordBatch.from_pydict({"path": [path], "captures": [n]})

    return cut_lineage(map_batches(rows, run, "path string, captures long"))


def _fields(head: bytes) -> list[tuple[str, str]]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return [(k.strip().lower(), v.strip()) for k, _, v in (x.partition(":") for x in lines) if v]


def parse_records(stream):
    """Every record of a WARC stream as a dict with the fields of ``RECORD``."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = [line]
        while (line := stream.readline()).strip():
            head.append(line)
        fields = _fields(b"".join(head))
        first = dict(reversed(fields))
        block = stream.read(int(first.get("content-length", 0)))
        http, payload = None, block
        if first.get("content-type", "").startswith("application/http"):
            start, _, payload = block.partition(b"\r\n\r\n")
            http = start.decode("utf-8", "replace")
        size = len(payload)
        if first.get("warc-type") == "revisit" and http:
            size = int(dict(_fields(start)).get("content-length", size))
        # A revisit lacks the payload, so it keeps the digest it names.
        digest = first.get("warc-payload-digest", "") if first.get("warc-type") == "revisit" else payload_digest(payload)
        yield {"record_id": first.get("warc-record-id", "").strip("<>"), "type": first.get("warc-type"),
               "concurrent_to": [v.strip("<>") for k, v in fields if k == "warc-concurrent-to"],
               "refers_to": first["warc-refers-to"].strip("<>") if "warc-refers-to" in first else None,
               "target_uri": first.get("warc-target-uri"), "payload_digest": digest.rpartition(":")[2] or None,
               "payload_bytes": size, "http_head": http, "payload": payload}


def read_records(files: DataFrame, payloads: bool = True) -> DataFrame:
    """All WARC records of the files named in column ``path``, streamed file by file.

    Without ``payloads`` the payload column is null, which keeps later joins narrow.
    """
    schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.list_(pa.string())),
                        ("refers_to", pa.string()), ("target_uri", pa.string()), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("http_head", pa.string()), ("payload", pa.binary())])

    def run(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, inner = resolve(path)
                with system.open_input_stream(inner, compression=None) as raw:
                    rows, held = [], 0
                    stream = io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 16) if inner.endswith(".gz") else raw
                    for record in parse_records(stream):
                        held += len(record["payload"]) + 500
                        rows.append(record if payloads else record | {"payload": None})
                        if held > 8_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    spread = files.select("path").repartition(max(1, files.count()), "path")
    return map_batches(spread, run, RECORD)


def _owners(records: DataFrame) -> DataFrame:
    """Which capture each request and metadata record belongs to: record_id, capture.

    Captures claim the records they are linked with, those claim the ones that name them,
    and so on until nothing new is claimed.  Records that only name each other stay out.
    """
    names = cut_lineage(records.select("record_id", "type", "concurrent_to"))
    main = F.col("type").isin(*PRIMARY)
    captures = names.where(main).select(F.col("record_id").alias("capture")).distinct()
    links = names.where(~main).select("record_id", F.explode("concurrent_to").alias("via"))
    from_captures = names.where(main).select(F.explode("concurrent_to").alias("record_id"), F.col("record_id").alias("capture"))
    claimed = (links.join(captures, F.col("via") == F.col("capture")).select("record_id", "capture").union(from_captures).distinct()
               .join(captures.withColumnRenamed("capture", "record_id"), "record_id", "left_anti"))
    found = new = cut_lineage(claimed)
    while not new.isEmpty():
        further = links.join(new.withColumnRenamed("record_id", "via"), "via").select("record_id", "capture").distinct()
        new = cut_lineage(further.join(found, ["record_id", "capture"], "left_anti"))
        found = found.union(new)
    return found


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: its main record, and the request and metadata records joined to it.

    A record may name its capture through another one (metadata of a request), or the
    capture may name the record.  Records that no capture reaches are left out, and so are
    repeated record ids.  Columns: the main record's fields, ``request`` (struct or null)
    and ``metadata`` (array of structs, ordered by record id).  ``records`` is read three
    times; save it first where that is dear.
    """
    main, record = F.col("type").isin(*PRIMARY), F.col("record")
    rest = records.where(~main).select("record_id", "type", F.struct("record_id", "target_uri", "http_head", "payload").alias("record"))
    parts = rest.join(_owners(records), "record_id").groupBy("capture").agg(
        F.min(F.when(F.col("type") == "request", record)).alias("request"),
        F.array_sort(F.collect_set(F.when(F.col("type") == "metadata", record))).alias("metadata"))
    return (records.where(main).drop("concurrent_to").dropDuplicates(["record_id"])
            .join(parts, F.col("record_id") == F.col("capture"), "left").drop("capture")
            .withColumn("metadata", F.coalesce("metadata", F.array())))
