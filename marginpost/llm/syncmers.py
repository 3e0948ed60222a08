"""Document fingerprints from closed syncmers (Edgar, 2021), using only native Spark expressions.

A k-mer is a sequence of k words, and an s-mer is a shorter sequence within it. A k-mer is an anchor
if its first or last s-mer has the minimum hash. This depends only on the k-mer itself, so a passage
has the same anchors wherever it appears, and any k - s consecutive k-mers include one. Two texts
that share 2k - s - 1 consecutive words therefore share an anchor.

In text that is not space-delimited, such as Chinese or minified markup, each code point is a word.

Rows are processed independently, in time roughly linear in their length, so duplicate and null ids
are allowed. A hash that ties for the minimum counts as the minimum.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginpost.llm.columns import indices, let, text_or_empty, with_struct_fields

KMER_WORDS = 8
SMER_WORDS = 2

_MAX_WORD_LENGTH = 32
# Thai, Lao, Tibetan and Burmese; Khmer; Chinese and Japanese.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{109F}\x{1780}-\x{17FF}"
    r"\x{2E80}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)
_WORD_PATTERN = (
    rf"(?<!\S)[^\s{_UNSPACED_SCRIPT_RANGES}]{{1,{_MAX_WORD_LENGTH}}}+(?!\S)|\S"
)

# An anchor is packed into a long: k-mer hash in the high 32 bits, position in the low 32 bits.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def fingerprint_documents(
    docs: DataFrame, kmer_words: int = KMER_WORDS, smer_words: int = SMER_WORDS
) -> DataFrame:
    """Add ``anchors`` and ``fingerprint`` columns, without a shuffle."""

    def build_struct(anchors: Column) -> Column:
        return F.struct(
            anchors.alias("anchors"), fingerprint("text", anchors).alias("fingerprint")
        )

    return with_struct_fields(
        docs, let(extract_anchors("text", kmer_words, smer_words), build_struct)
    )


def extract_anchors(
    text: Column | str, kmer_words: int = KMER_WORDS, smer_words: int = SMER_WORDS
) -> Column:
    """Extract a text's anchors in order, splitting on ASCII whitespace. Positions are word offsets.

    A token that exceeds the maximum word length or contains an unspaced script is split into code
    points, regardless of context. If the words yield no anchor, the whole text is split into code
    points and retried with the default sizes. A text that is still too short, or is empty, gets a
    single anchor.
    """
    if not 0 < smer_words < kmer_words:
        raise ValueError("An s-mer must have at least one word, and fewer than a k-mer")

    def extract_from_words(words: Column) -> Column:
        code_points = F.regexp_extract_all(F.array_join(words, ""), F.lit(r"\S"), 0)
        return F.coalesce(
            _syncmers(words, kmer_words, smer_words),
            let(code_points, lambda chars: _syncmers(chars, KMER_WORDS, SMER_WORDS)),
            F.array(F.shiftleft(F.xxhash64(words), _POSITION_BITS)),
        )

    return let(
        F.regexp_extract_all(text_or_empty(text), F.lit(_WORD_PATTERN), 0),
        extract_from_words,
    )


def fingerprint(text: Column | str, anchors: Column | str) -> Column:
    """Serialize the full-text hash followed by the anchors as space-separated base-36 values."""
    # Moving the position to the high bits shortens the output, since leading zeros are dropped.
    values = F.concat(
        F.array(F.xxhash64(text_or_empty(text))), F.transform(anchors, _swap_halves)
    )
    return F.array_join(F.transform(values, lambda value: F.conv(value, 10, 36)), " ")


def parse_anchors(serialized: Column | str) -> Column:
    """Parse the anchors from a serialized ``fingerprint``."""
    encoded_anchors = F.filter(F.split(serialized, " "), lambda _, i: i > 0)
    return F.transform(
        encoded_anchors,
        lambda digits: _swap_halves(F.conv(digits, 36, 10).cast("long")),
    )


def match_anchors(left: Column | str, right: Column | str) -> Column:
    """Return the first ``left`` and ``right`` word offsets of each k-mer in both anchor arrays."""

    def unpack_pair(pair: Column) -> Column:
        return F.struct(_high_bits(pair).alias("left"), _low_bits(pair).alias("right"))

    return _compare_anchors(
        left, right, lambda pairs, _: F.transform(pairs, unpack_pair)
    )


def aligned_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction (0 to 1) of distinct k-mers in two anchor arrays with an aligned match.

    A match is aligned if its word shift between the texts is zero or equals that of the previous or
    next match. Identical texts therefore score 1, and a moved passage counts while an isolated
    common phrase does not.
    """

    def compute_aligned_fraction(pairs: Column, n_kmers: Column) -> Column:
        def filter_aligned(shifts: Column) -> Column:
            return F.filter(
                shifts,
                lambda shift, i: shift.isin(
                    0, _array_element(shifts, i, -1), _array_element(shifts, i, 1)
                ),
            )

        shifts = F.transform(pairs, lambda pair: _low_bits(pair) - _high_bits(pair))
        return F.size(let(shifts, filter_aligned)) / n_kmers

    return _compare_anchors(left, right, compute_aligned_fraction)


def _syncmers(words: Column, kmer_words: int, smer_words: int) -> Column:
    """Return the anchors of an array of words, or null if there are none."""
    last_offset = kmer_words - smer_words
    smer_hashes = F.transform(
        indices(F.size(words) - (smer_words - 1)),
        lambda i: F.xxhash64(
            *(_array_element(words, i, offset) for offset in range(smer_words))
        ),
    )

    def select_closed_syncmers(hashes: Column) -> Column:
        def is_closed(i: Column) -> Column:
            edge_min = F.least(
                _array_element(hashes, i, 0), _array_element(hashes, i, last_offset)
            )
            inner_hashes = [
                _array_element(hashes, i, offset) for offset in range(1, last_offset)
            ] or [edge_min]
            return edge_min <= (
                F.least(*inner_hashes) if len(inner_hashes) > 1 else inner_hashes[0]
            )

        def pack_anchor(i: Column) -> Column:
            covering_hashes = (
                _array_element(hashes, i, offset)
                for offset in [*range(0, last_offset, smer_words), last_offset]
            )
            return F.shiftleft(F.xxhash64(*covering_hashes), _POSITION_BITS).bitwiseOR(
                i
            )

        return F.transform(
            F.filter(indices(F.size(hashes) - last_offset), is_closed), pack_anchor
        )

    return let(
        let(smer_hashes, select_closed_syncmers),
        lambda anchors: F.when(F.size(anchors) > 0, anchors),
    )


def _compare_anchors(
    left: Column | str,
    right: Column | str,
    result_fn: Callable[[Column, Column], Column],
) -> Column:
    """Call ``result_fn`` with the matches (position pairs packed in longs) and distinct k-mer count.

    The anchors are merged by sorting. The right text's positions are bit-inverted, so each k-mer's
    run starts with its first occurrence on the left and ends with its first occurrence on the right.
    """

    def compare_merged(merged: Column) -> Column:
        def find_run_boundaries(offset: int) -> Column:
            return F.filter(
                merged,
                lambda anchor, i: ~_high_bits(anchor).eqNullSafe(
                    _high_bits(_array_element(merged, i, offset))
                ),
            )

        def pack_pair(first: Column, last: Column) -> Column:
            in_both = (_low_bits(first) <= _POSITION_MASK // 2) & (
                _low_bits(last) > _POSITION_MASK // 2
            )
            return F.when(
                in_both,
                F.shiftleft(first, _POSITION_BITS) + _low_bits(F.bitwise_not(last)),
            )

        return let(
            F.zip_with(find_run_boundaries(-1), find_run_boundaries(1), pack_pair),
            lambda runs: result_fn(F.sort_array(F.array_compact(runs)), F.size(runs)),
        )

    inverted_right = F.transform(
        right, lambda anchor: anchor.bitwiseXOR(_POSITION_MASK)
    )
    return let(F.sort_array(F.concat(left, inverted_right)), compare_merged)


def _array_element(array: Column, index: Column, offset: int) -> Column:
    # Avoid slice(): inside a lambda, it would copy the whole array on every call.
    return F.get(array, index + offset if offset else index)


def _high_bits(packed: Column) -> Column:
    return F.shiftright(packed, _POSITION_BITS)


def _low_bits(packed: Column) -> Column:
    return packed.bitwiseAND(_POSITION_MASK)


def _swap_halves(packed: Column) -> Column:
    return F.shiftleft(packed, _POSITION_BITS) + F.shiftrightunsigned(
        packed, _POSITION_BITS
    )
