"""ZIP archives whose members are compressed by many tasks.

Deflate streams that end in a full flush can be laid end to end. So the text of a member is
compressed where it already lies, and only the compressed pieces travel to the task that writes the
archive around them. Their checksums are combined there, so nothing is inflated again.
"""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginpost.scale.parallel import register_module_by_value

register_module_by_value(__name__)

_RAW_DEFLATE = -zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_FINAL_BLOCK = b"\x03\x00"
# No flags, deflate, midnight of 1980-01-01: equal content gives equal dates.
_MEMBER_SETTINGS = struct.pack("<4H", 0, 8, 0, 0x21)
_PLAIN_VERSION, _ZIP64_VERSION = 20, 45
_UINT32_MAX = 0xFFFFFFFF
# CRC-32 works with polynomials whose highest bit is the constant term: its modulus, and 1.
_CRC_MODULUS, _CRC_ONE = 0xEDB88320, 0x80000000
_CHUNK_SCHEMA = (
    "member string, position long, data binary, size long, checksum long, shift long"
)


def with_archives(
    owners: DataFrame, fragments: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a ZIP archive to each row of ``owners``.

    Args:
        owners: One row per ``key``, with a flag ``too_large``. A flagged row gets null.
        fragments: Rows of ``key``, ``member``, ``position`` and ``text``. A member is its texts in
            order of position. They compress best when consecutive positions are adjacent.
        key: A string column.
        name: The column to add.
    """

    def pack(owner: pa.Table, pieces: pa.Table) -> pa.Table:
        content = None if owner["too_large"][0].as_py() else _assemble_zip(pieces)
        return owner.append_column(name, pa.array([content], pieces["data"].type))

    compressed = fragments.select(
        key, "member", F.col("position").cast("long"), F.col("text").cast("binary")
    ).mapInArrow(_deflate_runs, f"{key} string, {_CHUNK_SCHEMA}")
    schema = owners.withColumn(name, F.lit(None).cast("binary")).schema
    return (
        owners.groupBy(key).cogroup(compressed.groupBy(key)).applyInArrow(pack, schema)
    )


def _deflate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each run of consecutive positions in a member into one piece."""
    for batch in filter(len, batches):
        archive, member, position, text = batch.columns
        continues = pc.and_(
            pc.and_(
                pc.equal(archive[1:], archive[:-1]), pc.equal(member[1:], member[:-1])
            ),
            pc.equal(pc.subtract(position[1:], position[:-1]), 1),
        )
        starts = np.flatnonzero(
            np.append(True, ~continues.to_numpy(zero_copy_only=False))
        )
        texts = text.to_numpy(zero_copy_only=False)
        data, *numbers = zip(
            *(_deflate(b"".join(run)) for run in np.split(texts, starts[1:]))
        )
        pieces = batch.select([0, 1, 2]).take(starts)
        pieces = pieces.append_column("data", pa.array(data, text.type))
        for name, column in zip(("size", "checksum", "shift"), numbers):
            pieces = pieces.append_column(name, pa.array(column, pa.int64()))
        yield pieces


def _deflate(text: bytes) -> tuple[bytes, int, int, int]:
    """A piece: its data, size and checksum, and the factor that moves a checksum past it."""
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_RAW_DEFLATE)
    data = compressor.compress(text) + compressor.flush(zlib.Z_FULL_FLUSH)
    shift = zlib.crc32(bytes(len(text)), _CRC_ONE ^ _UINT32_MAX) ^ _UINT32_MAX
    return data, len(text), zlib.crc32(text), shift


def _crc_multiply(left: int, right: int) -> int:
    product = 0
    while left:
        product ^= right if left & _CRC_ONE else 0
        left = (left << 1) & _UINT32_MAX
        right = (right >> 1) ^ (_CRC_MODULUS if right & 1 else 0)
    return product


def _assemble_zip(pieces: pa.Table) -> bytearray:
    body = bytearray()
    index = bytearray()
    members = defaultdict(list)
    for piece, data in zip(pieces.drop_columns("data").to_pylist(), pieces["data"]):
        members[piece["member"]].append(piece | {"data": data.as_buffer()})
    for member, run in sorted(members.items()):
        run.sort(key=itemgetter("position"))
        checksum, stored, size = 0, len(_FINAL_BLOCK), 0
        for piece in run:
            checksum = _crc_multiply(checksum, piece["shift"]) ^ piece["checksum"]
            stored = stored + len(piece["data"])
            size = size + piece["size"]
        header, name = _build_member_header(member, checksum, stored, size)
        index += (
            b"PK\x01\x02" + header[:2] + header + struct.pack("<10xI", len(body)) + name
        )
        body += b"PK\x03\x04" + header + name
        for piece in run:
            body += piece["data"]
        body += _FINAL_BLOCK
    counts = struct.pack("<4x2H2I2x", len(members), len(members), len(index), len(body))
    body += index + b"PK\x05\x06" + counts
    return body


def _build_member_header(
    member: str, checksum: int, stored: int, size: int
) -> tuple[bytes, bytes]:
    """A member's fixed fields, and its name followed by the ZIP64 sizes that 4 GiB or more need."""
    name = member.encode("ascii")
    extra = b""
    version = _PLAIN_VERSION
    if size >= _UINT32_MAX:
        extra = struct.pack("<2H2Q", 1, 16, size, stored)
        version = _ZIP64_VERSION
        stored = size = _UINT32_MAX
    sizes = struct.pack("<3I2H", checksum, stored, size, len(name), len(extra))
    return struct.pack("<H", version) + _MEMBER_SETTINGS + sizes, name + extra
