"""Tests for closed syncmers against a reference implementation, and for positional matching."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marginpost.llm.syncmers import (
    extract_anchors,
    parse_anchors,
    fingerprint_documents,
    aligned_similarity,
    match_anchors,
)
from tests.builders import collect_records, values
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    get_executed_plan,
    prose,
)


def reference_syncmer_positions(text: str, k: int = 8, s: int = 2) -> list[int]:
    def chained_hash(words: list[str]) -> int:
        value = 42
        for word in words:
            value = xxh64_intdigest(word.encode(), value)
        return (value + 2**63) % 2**64

    words = text.split()
    smers = [chained_hash(words[i : i + s]) for i in range(len(words) - s + 1)]
    windows = (smers[i : i + k - s + 1] for i in range(len(words) - k + 1))
    return [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]


def compare_pairs(spark, pairs: list[tuple]) -> list[dict]:
    anchors_df = spark.createDataFrame(pairs, "a string, b string").select(
        extract_anchors("a").alias("a"), extract_anchors("b").alias("b")
    )
    return collect_records(
        anchors_df.select(
            aligned_similarity("a", "b").alias("like"),
            match_anchors("a", "b").alias("found"),
        )
    )


@pytest.mark.parametrize(("k", "s"), [(8, 2), (5, 3), (3, 1), (2, 1)])
def test_anchors_are_closed_syncmers_with_bounded_gaps(spark, k, s):
    texts = [
        prose(1, 300),
        "\n " + prose(2, 40).replace(" ", "\t "),
        "same " * 20,
        "short",
    ]
    rows = values(
        make_numbered_documents(spark, texts), "text", extract_anchors("text", k, s)
    )
    for text, packed_anchors in rows:
        positions = [anchor % 2**32 for anchor in packed_anchors]
        assert positions == (reference_syncmer_positions(text, k, s) or [0])
        assert all(
            current - previous <= k - s
            for previous, current in zip(positions, positions[1:])
        )


def test_shared_passage_matches_at_correct_offsets_regardless_of_context(spark):
    passage = prose(1, 60)
    (row,) = compare_pairs(
        spark, [(f"{prose(2, 10)} {passage}", f"{prose(3, 45)} {passage} {passage}")]
    )
    expected = [
        {"left": position + 10, "right": position + 45}
        for position in reference_syncmer_positions(passage)
    ]
    assert row["found"] == expected


def test_similarity_reflects_fraction_of_aligned_text(spark):
    head = prose(1, 400)
    tail = prose(2, 200)
    unrelated = prose(3, 200)
    position = reference_syncmer_positions(head)[5]
    phrase = " ".join(head.split()[position : position + 8])
    pairs = [
        (LONG_TEXT, LONG_TEXT),
        (None, ""),
        (f"{head} {tail}", f"{tail} {head}"),
        (f"{head} {tail}", f"{head} {unrelated}"),
        (head, f"{unrelated} {phrase}"),
        ("one", "two"),
    ]
    rows = compare_pairs(spark, pairs)
    assert [row["like"] for row in rows] == pytest.approx(
        [1, 1, 0.97, 0.5, 0, 0], abs=0.05
    )
    assert rows[0]["like"] == 1 and rows[4]["like"] == 0 and len(rows[4]["found"]) == 1


def generate_cjk_text(seed: int, length: int) -> str:
    """Generate synthetic CJK text without spaces, including code points above U+FFFF."""
    code_points = [*range(0x4E00, 0x5600), *range(0x20000, 0x20100)]
    return "".join(map(chr, Random(seed).choices(code_points, k=length)))


def test_text_without_word_anchors_uses_code_point_syncmers(spark):
    texts = [
        generate_cjk_text(1, 300),
        prose(1).replace(" ", "\U0001f4e6"),
        prose(2, 7),
    ]
    for text, packed_anchors in values(
        make_numbered_documents(spark, texts), "text", extract_anchors("text")
    ):
        assert [
            anchor % 2**32 for anchor in packed_anchors
        ] == reference_syncmer_positions(" ".join(text))


def test_edited_text_without_spaces_remains_similar_to_original(spark):
    def make_markup(seed: int) -> str:
        return "".join(
            f"<b>{number}</b>" for number in Random(seed).sample(range(10**9), 60)
        )

    def make_cjk_lines(seed: int) -> str:
        return "".join(generate_cjk_text(10 * seed + n, 30) + "\n" for n in range(3))

    def make_cjk_paragraph(seed: int) -> str:
        return generate_cjk_text(seed, 600)

    pairs = []
    for make_text in (make_cjk_paragraph, make_markup, make_cjk_lines):
        a, b, c, d = map(make_text, range(4))
        pairs += [(a + b + c, a + b + d), (a + b + c, d)]
    # A prefix long enough to produce word anchors must not suppress anchors for the remaining text.
    pairs.append((make_cjk_paragraph(0), f"{prose(1, 20)} {make_cjk_paragraph(0)}"))
    similarities = [row["like"] for row in compare_pairs(spark, pairs)]
    assert similarities == pytest.approx([0.5, 0] * 3 + [0.97], abs=0.1)


def test_fingerprints_encode_anchors_for_edge_case_rows(spark):
    fingerprinted_df = fingerprint_documents(make_edge_case_documents(spark))
    rows = values(fingerprinted_df, F.coalesce("text", F.lit("")), "fingerprint")
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert (
        len(set(rows))
        == len(dict(rows))
        == len({fingerprint for _, fingerprint in rows})
    )
    assert fingerprinted_df.filter(
        parse_anchors("fingerprint") != F.col("anchors")
    ).isEmpty()
    assert fingerprint_documents(documents(spark, [])).isEmpty()


def test_plan_has_no_python_udfs_or_shuffle(spark):
    plan = get_executed_plan(
        fingerprint_documents(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert "Python" not in plan and "Exchange" not in plan
