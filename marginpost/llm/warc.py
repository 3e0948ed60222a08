"""Read and write sharded WARC archives of web pages.

The same pages always produce byte-identical files, regardless of input order and partitioning.
Shards are ``page_id`` ranges balanced by byte size. Each is written in order, one gzip member per
record, and rolls over to a new file at a compressed size limit. A file is renamed into place only
when complete, and the archive is committed only when its manifest is published, so duplicate task
attempts and reruns of a failed job are safe. Payloads are shuffled once.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marginpost.folders import Folder
from marginpost.llm import warc_format
from marginpost.llm.columns import text_or_empty
from marginpost.scale.joins import LookupTable
from marginpost.scale.ranking import running_sums
from marginpost.scale.staging import stage_measured
from marginpost.scale.tuning import get_shuffle_partitions
from marginpost.sinks.files import resolve_file_system

_MANIFEST_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "shard": pa.int64(),
        "n_records": pa.int64(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
# The profile that the standard prescribes for revisits of an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_MAX_SHARDS = 200_000
_GZIP_WBITS = 31
_BATCH_ROWS = 256
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class WarcSettings:
    """Writer settings that, together with the pages, determine an archive's files.

    Attributes:
        date: The capture time of every record. It is configured rather than read from a clock.
        file_bytes: The maximum compressed file size, unless a single record exceeds it.
        shard_bytes: The target payload size of a shard. A small archive has ``min_shards``
            smaller shards.
        revisit_bytes: The minimum size at which repeated payloads are deduplicated.
        compression_level: The gzip compression level, from 0 to 9.
    """

    date: str = "1970-01-01T00:00:00Z"
    file_bytes: int = 128 << 20
    shard_bytes: int = 512 << 20
    min_shards: int = 32
    revisit_bytes: int = 1000
    compression_level: int = 4


def write_warc(
    pages: DataFrame, folder: Folder, settings: WarcSettings = WarcSettings()
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``; return the manifest.

    Among pages with the same large payload, the one with the highest id gets a response record and
    the others get revisit records. Null html is treated as empty. URL characters outside printable
    ASCII are percent-encoded, and a missing URL becomes ``urn:page:<id>``. A null id sorts first
    and omits the ``Page-ID`` field. Duplicate rows get records of the same type, with different
    record ids. Empty input produces no WARC files.

    Raises:
        FileExistsError: If the folder already contains an archive.
    """
    if (folder / "manifest").exists():
        raise FileExistsError(f"{folder.path} already holds an archive")
    root_uri = folder.uri()

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_iter_rows(batches), itemgetter("shard")):
            entries = list(_write_shard(root_uri, shard, rows, settings))
            yield pa.RecordBatch.from_pylist(entries, _MANIFEST_SCHEMA)

    temp_folder = folder.temporary("_manifest")
    manifest = _shard_and_sort_pages(pages, settings).mapInArrow(
        write_shards, from_arrow_schema(_MANIFEST_SCHEMA)
    )
    manifest.write.mode("append").parquet(temp_folder.path)
    temp_folder.publish_as(folder / "manifest")
    return read_manifest(folder)


def read_manifest(folder: Folder) -> DataFrame:
    """Read an archive's manifest, which lists each file's shard, page range, size and SHA-256."""
    reader = folder.spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA))
    return reader.parquet((folder / "manifest").path)


def read_warc(folder: Folder) -> DataFrame:
    """Read the records of all files in an archive's manifest. See ``read_warc_files``."""
    uri = F.concat(F.lit(f"{folder.uri()}/"), "file_name")
    return read_warc_files(read_manifest(folder).select(uri.alias("uri"), "n_records"))


def read_warc_files(files: DataFrame) -> DataFrame:
    """Stream response and revisit records from gzipped WARC files produced by any writer.

    Args:
        files: Each file's ``uri`` and, optionally, the expected count of these records in
            ``n_records``. A corrupt file or count mismatch fails the job with an error naming
            the file.

    Returns:
        ``record_type``, ``record_id``, ``page_id``, ``url``, ``refers_to`` (a page id), the
        ``payload_digest`` and ``payload_bytes`` of the full payload, and a response's ``payload``.
    """
    expected_count = (
        F.col("n_records") if "n_records" in files.columns else F.lit(None).cast("long")
    )
    entries = files.select("uri", expected_count.alias("n_records"))
    repartitioned = entries.repartition(
        get_shuffle_partitions(files.sparkSession), "uri"
    )
    return repartitioned.mapInArrow(_read_files, from_arrow_schema(_RECORD_SCHEMA))


def _shard_and_sort_pages(pages: DataFrame, settings: WarcSettings) -> DataFrame:
    """Partition pages by shard, sort by id, and add the ``original`` that each revisits, if any.

    Revisits are identified from digests alone, then merged with the payloads in the one sort that
    the writer already requires.
    """
    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.unhex(F.sha1(payload)).alias("digest"),
        "url",
        payload.alias("payload"),
    )
    with_sizes = captures.withColumn("size", F.octet_length("payload")).drop("payload")
    page_metadata, metrics = stage_measured(with_sizes, total=F.sum(F.col("size") + 1))
    revisits = _find_revisits(
        page_metadata.where(F.col("size") >= settings.revisit_bytes)
    )
    boundaries = _compute_shard_boundaries(
        page_metadata, metrics["total"] or 0, settings
    )
    combined = captures.unionByName(revisits, allowMissingColumns=True)
    page_keys = ["shard", "page_id", "digest"]
    with_originals = (
        combined.withColumn("shard", _shard_for_page(boundaries))
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions(*page_keys, "url")
        .withColumn("original", F.max("original").over(Window.partitionBy(*page_keys)))
    )
    return with_originals.where(F.isnotnull("payload")).sortWithinPartitions(
        *page_keys, "url"
    )


def _find_revisits(page_metadata: DataFrame) -> DataFrame:
    digest_groups = page_metadata.groupBy("digest").agg(
        F.max(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("n_pages"),
    )
    originals = LookupTable(
        digest_groups.where(F.col("n_pages") > 1).drop("n_pages"), ["digest"]
    )
    joined = originals.join(page_metadata.select("page_id", "digest"), "page_id")
    return joined.where(~F.col("page_id").eqNullSafe(F.col("original.page_id")))


def _compute_shard_boundaries(
    page_metadata: DataFrame, total_bytes: int, settings: WarcSettings
) -> np.ndarray:
    """Return the minimum page id of each shard except the first; at most ``_MAX_SHARDS`` ids."""
    n_shards = min(
        _MAX_SHARDS, max(settings.min_shards, total_bytes // settings.shard_bytes + 1)
    )
    sizes = (
        page_metadata.groupBy("page_id")
        .agg(F.sum(F.col("size") + 1).alias("size"))
        .dropna()
    )
    cumulative_sizes = running_sums(sizes, [], ["page_id"], {"through": F.col("size")})
    bucket = F.floor((F.col("through") - F.col("size")) / (total_bytes // n_shards + 1))
    starts = (
        cumulative_sizes.groupBy(bucket).agg(F.min("page_id").alias("start")).collect()
    )
    return np.sort(np.array([row.start for row in starts], np.int64))[1:]


def _shard_for_page(boundaries: np.ndarray) -> Column:
    def find_shard(page_ids: pa.Array) -> pa.Array:
        ids = page_ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        return pa.array(np.searchsorted(boundaries, ids, side="right"), pa.int32())

    return F.arrow_udf(find_shard, "int")("page_id")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(offset, _BATCH_ROWS).to_pylist()


def _write_shard(
    root_uri: str, shard: int, pages: Iterable[dict], settings: WarcSettings
) -> Iterator[dict]:
    """Write a shard's files and yield a manifest entry for each."""

    def compress(record: bytes) -> bytes:
        return zlib.compress(record, settings.compression_level, _GZIP_WBITS)

    members = (
        (page["page_id"], compress(_build_page_record(page, duplicate_index, settings)))
        for _, duplicates in groupby(pages, itemgetter("page_id", "digest"))
        for duplicate_index, page in enumerate(duplicates)
    )
    fs, base_path = resolve_file_system(root_uri)
    (page_id, member), file_index = next(members), 0
    while member:
        file_name = f"{shard:06d}-{file_index:05d}.warc.gz"
        temp_path = f"{base_path}/.{file_name}.{uuid4().hex}.open"
        warcinfo = compress(_build_warcinfo_record(file_name, settings))
        entry = {
            "file_name": file_name,
            "shard": shard,
            "first_page_id": page_id,
            "n_records": 0,
        }
        digest = sha256(warcinfo)
        with fs.open_output_stream(temp_path, None, _BATCH_BYTES) as stream:
            size = stream.write(warcinfo)
            while member and (
                not entry["n_records"] or size + len(member) <= settings.file_bytes
            ):
                size += stream.write(member)
                digest.update(member)
                entry |= {"last_page_id": page_id, "n_records": entry["n_records"] + 1}
                page_id, member = next(members, (None, None))
        fs.move(temp_path, f"{base_path}/{file_name}")
        yield entry | {"n_bytes": size, "sha256": digest.hexdigest()}
        file_index += 1


def _build_warcinfo_record(file_name: str, settings: WarcSettings) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(settings.date, file_name),
        "WARC-Date": settings.date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return warc_format.serialize_record(
        fields, b"software: marginpost\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(
    page: dict, duplicate_index: int, settings: WarcSettings
) -> bytes:
    original = page["original"]
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            settings.date, page["page_id"], page["digest"].hex(), duplicate_index
        ),
        "WARC-Date": settings.date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": warc_format.format_digest(page["digest"]),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return warc_format.serialize_record(fields, http_header + page["payload"])
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            settings.date, original["page_id"], page["digest"].hex(), 0
        ),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": settings.date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return warc_format.serialize_record(fields, http_header)


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, '/'.join(map(str, parts)))}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or f"urn:page:{page['page_id']}", safe=punctuation)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for file in _iter_rows(batches):
        for row in _read_file(**file):
            buffer.append(row)
            buffered_bytes += len(row["payload"] or b"") + _BATCH_BYTES // 4096
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _read_file(uri: str, n_records: int | None) -> Iterator[dict]:
    fs, path = resolve_file_system(uri)
    records_read = 0
    try:
        with fs.open_input_stream(path, None) as raw, gzip.open(raw) as stream:
            for fields, block in warc_format.read_records(stream):
                if fields.get("warc-type") in ("response", "revisit"):
                    records_read += 1
                    yield _record_to_row(fields, block)
        if n_records not in (None, records_read):
            raise ValueError(f"it has {records_read} records instead of {n_records}")
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"{uri} is damaged: {error}") from error


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    message = io.BytesIO(block)
    http_headers = (
        warc_format.read_fields(message) if block.startswith(b"HTTP/") else {}
    )
    payload = message.read() if fields["warc-type"] == "response" else None
    return {
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "page_id": _parse_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload_digest": warc_format.parse_digest(fields.get("warc-payload-digest")),
        "payload_bytes": (
            _parse_int(http_headers.get("content-length"))
            if payload is None
            else len(payload)
        ),
        "payload": payload,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
