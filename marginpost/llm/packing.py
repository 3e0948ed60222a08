"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity.

Documents are tokenized once into a staged table of pieces. A full-length piece is its own sequence.
Shorter pieces are hash-partitioned into pools of bounded size, each a representative sample of the
length distribution. Each pool is bin-packed using only the lengths: first by best fit, then by
swapping pieces between underfilled sequences.

Token ids are stored as little-endian uint32 bytes, which a data loader can map without conversion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginpost.llm import bins
from marginpost.llm.arrays import as_list, split_bytes
from marginpost.llm.byte_bpe import ByteBpe
from marginpost.llm.columns import text_or_empty, iter_text_slices
from marginpost.scale.staging import stage

CAPACITY = 1024
POOL_SIZE = 32_768

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    eos_id: int,
    capacity: int = CAPACITY,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Tokenize, split and pack documents into sequences of at most ``capacity`` tokens.

    Every row is packed, even if its ``doc_id`` is duplicated or null. An empty text is encoded as
    just ``eos_id``. Pieces of equal length are processed in input order.

    Args:
        docs: Input documents.
        tokenizer: Tokenizer used to encode the texts.
        eos_id: Token id appended to each document.
        capacity: Maximum number of tokens per sequence.
        pool_size: Approximate number of pieces packed together by one task.

    Returns:
        One row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (within the document),
        ``length``, ``ids``, ``sequence_id`` (unique but not consecutive) and ``offset`` (within
        the sequence).
    """
    return pack_pieces(
        split_documents(docs, tokenizer, eos_id, capacity), capacity, pool_size
    )


def split_documents(
    docs: DataFrame, tokenizer: ByteBpe, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document into pieces of ``capacity`` tokens. Only the first may be shorter."""

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or tokenizer.encoder()
            for row_slice in iter_text_slices(batch["text"]):
                encoded = [encode(text) for text in as_list(batch["text"][row_slice])]
                lengths = np.fromiter(map(len, encoded), np.int64)
                ids = np.insert(
                    np.concatenate(encoded, dtype="<u4"), np.cumsum(lengths), eos_id
                )
                yield _build_piece_batch(
                    batch["doc_id"][row_slice], ids, lengths + 1, capacity
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int, pool_size: int = POOL_SIZE
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the result of ``split_documents``."""

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("piece_id")
        piece_ids = pool["piece_id"].to_numpy()
        lengths = pool["length"].to_numpy()
        return _compute_placements(piece_ids, lengths, bins.pack(lengths, capacity))

    # Materialize the nondeterministic piece ids before use, so task retries cannot change them.
    with_ids = pieces.withColumn("piece_id", F.monotonically_increasing_id())
    staged = stage(with_ids, compression="zstd")
    is_full = F.col("length") == capacity
    short_pieces = staged.filter(~is_full)
    pool = F.pmod(
        F.xxhash64("piece_id"), F.lit(short_pieces.count() // pool_size + 1)
    ).alias("pool")
    placements = (
        short_pieces.select(pool, "piece_id", "length")
        .groupBy("pool")
        .applyInArrow(pack_pool, "piece_id long, sequence_id long, offset long")
    )
    full_piece_cols = {
        "sequence_id": F.col("piece_id"),
        "offset": F.lit(0).cast("long"),
    }
    full_pieces = staged.filter(is_full).withColumns(full_piece_cols)
    return full_pieces.unionByName(short_pieces.join(placements, "piece_id")).drop(
        "piece_id"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = (doc_lengths + capacity - 1) // capacity
    doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_idx = (
        np.arange(len(doc_idx)) - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
    )
    ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": split_bytes(ids, np.append(0, np.cumsum(lengths))).cast(pa.binary()),
        }
    )


def _compute_placements(
    piece_ids: np.ndarray, lengths: np.ndarray, bin_ids: np.ndarray
) -> pa.Table:
    """Compute each piece's offset in its sequence, using the first piece id as the sequence id."""
    order = np.argsort(bin_ids, kind="stable")
    piece_ids = piece_ids[order]
    lengths = lengths[order]
    bin_ids = bin_ids[order]
    first_idx = np.searchsorted(bin_ids, bin_ids)
    starts = np.cumsum(lengths) - lengths
    return pa.table(
        {
            "piece_id": piece_ids,
            "sequence_id": piece_ids[first_idx],
            "offset": starts - starts[first_idx],
        }
    )
