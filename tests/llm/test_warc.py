"""Captures survive the way through WARC files."""

from shoptrail.llm import warc
from shoptrail.session import new_work_dir

SCHEMA = "capture_id long, url string, payload string, request string, metadata string"


def test_round_trip(spark):
    pages = [(i, f"http://x.example/{i}", p, None if i == 3 else "GET / HTTP/1.1\r\n\r\n", "fetchTimeMs: 5\r\n")
             for i, p in enumerate(["<p>é</p>", "", None, "same", "same", "WARC/1.1\r\n\r\n", "x" * 300_000, "same"])]
    folder = new_work_dir(spark, "warc-test")
    files = warc.write_captures(spark.createDataFrame(pages, SCHEMA).repartition(3), folder, 1)
    rows = {int(r["record_id"].split(":")[2]): r for r in warc.assemble_captures(warc.read_records(files)).collect()}
    assert sorted(rows) == list(range(len(pages)))
    for i, (_, url, payload, request, metadata) in enumerate(pages):
        r, payload = rows[i], (payload or "").encode()
        original = 7 if i in (3, 4) else None
        assert (r["target_uri"], r["payload_bytes"]) == (url, len(payload))
        assert r["payload_digest"] == warc.payload_digest(payload)
        assert r["type"] == ("revisit" if original else "response")
        assert r["refers_to"] == (f"urn:capture:{original}:response" if original else None)
        assert r["payload"] == (b"" if original else payload)
        assert (r["request"] and r["request"]["payload"]) == (None if request is None else b"")
        assert [bytes(m["payload"]).decode() for m in r["metadata"]] == [metadata]


def test_records_named_through_others_and_lost_ones(spark):
    def record(name, kind, *to):
        return (name, kind, list(to), None, "u", None, 0, None, None)

    records = spark.createDataFrame(
        [record("a", "response"), record("q", "request", "a"), record("m", "metadata", "q"), record("n", "metadata", "m"),
         record("x", "metadata", "y"), record("y", "metadata", "x"), record("z", "metadata", "gone"), record("b", "resource"),
         record("b", "resource")], warc.RECORD)
    # A ring with a tail, and a capture that names its request itself.
    records = records.union(spark.createDataFrame([record("t", "metadata", "x"), record("c", "response", "r"), record("r", "request"),
                                                   record("s", "metadata", "r")], warc.RECORD))
    rows = {r["record_id"]: r for r in warc.assemble_captures(records).collect()}
    linked = rows.pop("c")
    assert linked["request"]["record_id"] == "r" and [m["record_id"] for m in linked["metadata"]] == ["s"]
    assert rows["a"]["request"]["record_id"] == "q" and [m["record_id"] for m in rows["a"]["metadata"]] == ["m", "n"]
    assert sorted(rows) == ["a", "b"] and rows["b"]["request"] is None and rows["b"]["metadata"] == []


def test_no_captures(spark):
    files = warc.write_captures(spark.createDataFrame([], SCHEMA), new_work_dir(spark, "warc-test"))
    assert warc.assemble_captures(warc.read_records(files)).count() == 0
