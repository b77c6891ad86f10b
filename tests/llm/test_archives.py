import pytest

from daily_events.llm import archives


def arc(version: str, rows: list[tuple[int | str, bytes]]) -> bytes:
    """A small ARC archive; its pages are made up for the tests."""
    block = f"{version} 0 Test\n{archives.ARC_FIELDS[version]}\n".encode()
    out = f"filedesc://t.arc 0.0.0.0 20260101000000 text/plain {len(block)}\n".encode() + block + b"\n"
    for number, payload in rows:
        head = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n{archives.NUMBER}: {number}\r\n\r\n".encode()
        middle = "" if version == "1" else "200 - - 0 t.arc "
        out += f"http://example.com/{number} 192.0.2.1 20260102030405 text/html {middle}{len(head + payload)}\n".encode()
        out += head + payload + b"\n"
    return out


PAYLOADS = {
    1: b"same", 2: b"", 3: b"other\r\n\r\nWARC/1.1\r\n\r\n", 4: b"same", 5: b"", 6: "é\U0001f600".encode(), 7: b"same",
    8: b"\n\n1 2 3 4 5\n", 9: b"x" * 300_000,
}


def test_records_survive_the_conversion(spark):
    rows = list(PAYLOADS.items())
    contents = [(bytearray(arc("1", rows[:4])),), (bytearray(arc("2", rows[4:])),), (bytearray(arc("2", [])),)]
    got = {r.number: r for r in archives.converted(spark.createDataFrame(contents, "content binary")).collect()}
    assert set(got) == set(PAYLOADS)
    for number, payload in PAYLOADS.items():
        keeper = max(n for n, p in PAYLOADS.items() if p == payload)
        r = got[number]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), archives.payload_digest(payload))
        assert (r.record_type, r.refers_to) == (("response", None) if keeper == number else ("revisit", keeper))


def test_repeated_and_unnumbered_records(spark):
    rows = [(1, b"same"), (3, b"same"), (3, b"same"), (1, b"same"), ("", b"same"), ("", b"other"), ("", b"other")]
    found = archives.converted(spark.createDataFrame([(bytearray(arc("1", rows)),)], "content binary")).collect()
    got = sorted(((r.number or 0, r.record_type, r.refers_to, r.payload_bytes) for r in found), key=str)
    assert got == [
        (0, "response", None, 5), (0, "response", None, 5), (0, "revisit", 3, 4),
        (1, "revisit", 3, 4), (1, "revisit", 3, 4), (3, "response", None, 4), (3, "response", None, 4),
    ]


def test_archives_are_closed_by_size(spark, tmp_path):
    rows = [(n, f"{n} ".encode() * 5_000) for n in range(10, 30)]
    path = str(tmp_path / "warc")
    contents = spark.createDataFrame([(bytearray(arc("2", rows)),)], "content binary").coalesce(1)
    archives.convert(contents, path, archive_bytes=50_000)
    sizes = [sum(len(b) for _, b in archives.warc_records(f.read_bytes())) for f in (tmp_path / "warc").glob("*.gz")]
    assert len(sizes) >= 5 and max(sizes) < 70_000
    assert archives.read_archives(spark, path).count() == 20


def test_no_archives(spark):
    assert archives.converted(spark.createDataFrame([], "content binary")).count() == 0


def test_unknown_version_is_an_error():
    with pytest.raises(ValueError, match="version"):
        list(archives.arc_records(arc("1", []).replace(b"1 0 Test", b"7 0 Test")))
