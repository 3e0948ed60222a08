"""Round-trip and file format tests for WARC archives, with synthetic pages and corruption."""

from __future__ import annotations

import gzip
import re
import zlib
from base64 import b32encode
from hashlib import sha1, sha256
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from marginpost.llm.warc import WarcSettings, read_warc, read_warc_files, write_warc
from tests.builders import values
from tests.llm.corpus import LONG_TEXT, prose, with_conflicting_columns

SMALL_FILE_SETTINGS = WarcSettings(
    date="2025-03-09T00:00:00Z", file_bytes=6000, min_shards=4
)
DUPLICATE_HTML = "é" * 500
PAGES = [
    (n, f"https://example.com/{n}", DUPLICATE_HTML if n % 3 == 0 else prose(n))
    for n in range(90)
]


def make_pages_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def files_in(folder) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(folder.path).glob("*.warc.gz"))
    }


def members(content: bytes) -> list[tuple[dict[str, str], bytes]]:
    """Return the headers and block of each gzip member, which must hold exactly one record."""
    records = []
    while content:
        decompressor = zlib.decompressobj(31)
        header_bytes, _, body = decompressor.decompress(content).partition(b"\r\n\r\n")
        version, *header_lines = header_bytes.decode().split("\r\n")
        assert version == "WARC/1.1" and body.endswith(b"\r\n\r\n")
        records.append((dict(line.split(": ", 1) for line in header_lines), body[:-4]))
        content = decompressor.unused_data
    return records


def test_writes_valid_sorted_size_limited_files_with_manifest(strained_spark, output):
    manifest_df = write_warc(
        make_pages_df(strained_spark, PAGES), output, SMALL_FILE_SETTINGS
    )
    files = files_in(output)
    assert values(manifest_df, "file_name", "n_bytes", "sha256") == [
        (name, len(content), sha256(content).hexdigest())
        for name, content in files.items()
    ]
    assert len(files) > len(set(values(manifest_df, "shard"))) == 4
    assert max(map(len, files.values())) <= 6000 and not list(
        Path(output.path).glob(".*.open")
    )

    captures = []
    for content in files.values():
        (warcinfo, _), *page_records = members(content)
        assert warcinfo["WARC-Type"] == "warcinfo"
        captures += page_records
    assert [int(headers["Page-ID"]) for headers, _ in captures] == list(range(90))
    for (headers, block), (page_id, _, html) in zip(captures, PAGES):
        assert int(headers["Content-Length"]) == len(block)
        for name, data in (("Block", block), ("Payload", html.encode())):
            digest = b32encode(sha1(data).digest()).decode()
            assert headers[f"WARC-{name}-Digest"] == f"sha1:{digest}"
        is_revisit = html == DUPLICATE_HTML and page_id != 87
        assert block.partition(b"\r\n\r\n")[2] == (b"" if is_revisit else html.encode())
        assert (
            headers.get("WARC-Refers-To") == captures[87][0]["WARC-Record-ID"]
        ) == is_revisit


def test_write_is_deterministic_and_rejects_overwrite(spark, strained_spark, output):
    write_warc(make_pages_df(spark, PAGES), output / "one", SMALL_FILE_SETTINGS)
    shuffled_df = make_pages_df(strained_spark, PAGES[::-1]).repartition(7)
    write_warc(shuffled_df, output / "two", SMALL_FILE_SETTINGS)
    assert files_in(output / "one") == files_in(output / "two")
    with pytest.raises(FileExistsError):
        write_warc(shuffled_df, output / "two")


def test_edge_case_pages_round_trip(spark, output):
    injected_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    short_html = "x" * 999
    rows = [
        (1, None, None),
        (2, "http://a/ü b\r\nX: y", injected_record),
        (3, "", short_html),
        (4, "u", short_html),
    ]
    rows += [(None, "u", LONG_TEXT), (-5, "u", LONG_TEXT), (-5, "u", LONG_TEXT)]
    write_warc(with_conflicting_columns(make_pages_df(spark, rows)), output / "odd")
    records_df = read_warc(output / "odd")
    assert values(
        records_df, "page_id", "url", "refers_to", "payload_bytes", "payload"
    ) == [
        (None, "u", -5, len(LONG_TEXT), None),
        *[(-5, "u", None, len(LONG_TEXT), LONG_TEXT.encode())] * 2,
        (1, "urn:page:1", None, 0, b""),
        (
            2,
            "http://a/%C3%BC%20b%0D%0AX:%20y",
            None,
            len(injected_record),
            injected_record.encode(),
        ),
        (3, "urn:page:3", None, 999, short_html.encode()),
        (4, "u", None, 999, short_html.encode()),
    ]
    assert len(set(values(records_df, "record_id"))) == len(rows)
    assert write_warc(make_pages_df(spark, []), output / "none").isEmpty()
    assert read_warc(output / "none").isEmpty()


def test_reads_only_manifest_files_and_reports_corrupt_file_name(spark, output):
    Path(output.path).mkdir()
    Path(output.path, "999999-00000.warc.gz").write_bytes(b"left by a job that failed")
    write_warc(make_pages_df(spark, PAGES), output, WarcSettings(min_shards=1))
    assert read_warc(output).count() == len(PAGES)
    path = Path(output.path, "000000-00000.warc.gz")
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"ka", b"ko"))
    )
    with pytest.raises(PythonException, match=re.escape(f"{path.name} is damaged")):
        read_warc(output).count()


def test_reads_third_party_warc_file(spark, tmp_path):
    def make_record(record_type: str, block: str) -> str:
        headers = f"warc-type: {record_type}\r\nWARC-Target-URI: http://a/\r\nContent-Length: {len(block)}"
        return f"WARC/1.0\r\n{headers}\r\n\r\n{block}\r\n\r\n"

    text = make_record("request", "GET / HTTP/1.1") + make_record(
        "response", "HTTP/1.0 200 OK\r\n\r\n<p>"
    )
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(text.encode()))
    files_df = spark.createDataFrame(
        [((tmp_path / "crawl.warc.gz").as_uri(),)], "uri string"
    )
    records_df = read_warc_files(files_df)
    assert values(records_df, "page_id", "url", "payload") == [
        (None, "http://a/", b"<p>")
    ]
