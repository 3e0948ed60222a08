"""Tests for sketches, sampling and the similarity join against exact results from pandas."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pytest

from marginpost.analytics import sketches
from marginpost.analytics.audits import sample_lines_for_review
from marginpost.analytics.similarity import find_similar_customers
from marginpost.queries.history import approx_rolling_reach
from marginpost.sources.tables import read_table
from tests.builders import make_df, make_line, collect_records, values


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    """Generate data with nulls and too many distinct customers and items for exact sketch counts."""
    rng, num_rows = np.random.default_rng(7), 80_000
    items = np.where(
        rng.random(num_rows) < 0.5, rng.zipf(1.3, num_rows), np.arange(num_rows)
    )
    return pd.DataFrame(
        {
            "row_id": np.arange(num_rows),
            "category": rng.choice(["Basement", "Attic"], num_rows, p=[0.9, 0.1]),
            "manager_email": rng.choice(
                ["pat", "sam", "tiny"], num_rows, p=[0.7, 0.2998, 0.0002]
            ),
            "rvp_email": rng.choice(["lee", "ari", None], num_rows),
            "bill_to": rng.choice([None, "", *map(str, range(50_000))], num_rows),
            "item_no": items.astype(str),
            "cat1": rng.choice(["Tapes", None], num_rows),
            "channel": "Direct",
            "comm_margin": rng.choice(
                ["n/a"] * 99 + [*map(str, rng.random(999))], num_rows
            ),
        }
    )


@pytest.fixture(scope="module")
def lines(spark, table, tmp_path_factory):
    path = tmp_path_factory.mktemp("estimates") / "lines.parquet"
    table.to_parquet(path)
    return spark.read.parquet(str(path)).repartition(4)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_reach_is_within_five_percent(lines, table):
    expected = {}
    scoped_pdf = table.assign(company_email="")
    for scope in ("manager", "rvp", "company"):
        for key, group in scoped_pdf.groupby([f"{scope}_email", "category"]):
            counts = approx_count(group.bill_to.nunique()), approx_count(
                group.item_no.nunique()
            )
            expected[scope, *key] = (len(group), *counts)
    assert {
        row[:3]: row[3:] for row in values(sketches.estimate_distinct_reach(lines), "*")
    } == expected


def test_quantiles_are_observed_values_within_rank_tolerance(lines, table):
    rows = collect_records(sketches.estimate_margin_quantiles(lines))
    assert len(rows) == 2
    for row in rows:
        raw_margins = table[table.cat1.isna() == (row["cat1"] is None)].comm_margin
        margins = raw_margins[raw_margins != "n/a"].map(float)
        assert row["n_lines"] == len(margins)
        for column, quantile in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            assert row[column] in set(margins)
            assert (margins < row[column]).mean() <= quantile + 0.01
            assert (margins <= row[column]).mean() >= quantile - 0.01


def test_frequent_items_include_all_heavy_hitters_and_exclude_rare_items(lines, table):
    counts = table[table.category == "Basement"].item_no.value_counts()
    rows = values(sketches.find_frequent_basement_items(lines), "*")
    shares = counts / counts.sum()
    frequent_items = {item for item, _, _ in rows}
    assert (
        set(shares[shares >= 0.002].index)
        <= frequent_items
        <= set(shares[shares >= 0.001].index)
    )
    for item, estimate, total in rows:
        assert total == counts.sum() and abs(estimate - counts[item]) <= 0.001 * total


def test_rolling_reach_counts_distinct_customers_over_twelve_months(
    strained_spark, awkward_dir
):
    sales = (
        read_table(strained_spark, awkward_dir, "invoice_lines").toArrow().to_pandas()
    )
    sales = (
        sales[sales.quantity > 0]
        .drop_duplicates()
        .dropna(subset=["bill_to", "item_no"])
    )
    sales["item"] = sales.item_no.str.strip().replace(
        {"007": "7", "7.9": "7", "000": "0"}
    )
    sales["month"] = sales.invoiced_at.dt.year * 12 + sales.invoiced_at.dt.month

    rows = values(approx_rolling_reach(strained_spark, awkward_dir), "*")
    assert len(rows) == sales.groupby(["item", "month"]).ngroups
    for item, month_start, line_count, customer_count in rows:
        months_ago = month_start.year * 12 + month_start.month - sales.month
        assert line_count == ((sales["item"] == item) & (months_ago == 0)).sum()
        window_sales = sales[(sales["item"] == item) & months_ago.between(0, 11)]
        assert customer_count == window_sales.bill_to.nunique()


def test_review_sample_is_uniform_deterministic_and_includes_small_groups_in_full(
    lines, table
):
    sample = values(sample_lines_for_review(lines), "*")
    assert sample == values(sample_lines_for_review(lines.repartition(7)), "*")
    assert sample != values(sample_lines_for_review(lines, seed=1), "*")

    percentile_ranks = []
    for key, group in table.groupby(["manager_email", "category"]):
        sampled_ids = [row[0] for row in sample if row[1:] == (*key, len(group))]
        assert len(set(sampled_ids)) == min(10, len(group))
        percentile_ranks.extend((group.row_id.rank()[sampled_ids] - 0.5) / len(group))
    assert abs(np.mean(percentile_ranks) - 0.5) <= 1.5 / len(percentile_ranks) ** 0.5


@pytest.mark.parametrize("threshold", [0.5, 0.3])
def test_similar_customers_match_brute_force_jaccard(spark, threshold):
    rng = Random(11)
    baskets = {}
    for size in [4, 5, 5, 6, 6, 7, 8, 9, 12, 30, 400] * 3:
        base_items = rng.sample(range(1, 3 * size), size - 1)
        for num_dropped in (0, 0, 1, size // 3, size // 2):
            added_items = rng.sample(range(1, 900), rng.choice([0, num_dropped]))
            baskets[f"c{len(baskets):03}"] = {
                0,
                *base_items[num_dropped:],
                *added_items,
            }
    rows = [
        make_line(item, bill_to=customer)
        for customer, items in baskets.items()
        for item in items
    ]

    expected = [
        (a, b, len(baskets[a] & baskets[b]))
        for a, b in combinations(
            [customer for customer in baskets if len(baskets[customer]) >= 5], 2
        )
        if len(baskets[a] & baskets[b]) / len(baskets[a] | baskets[b]) >= threshold
    ]
    pairs_df = find_similar_customers(make_df(spark, rows), threshold)
    assert values(pairs_df, "bill_to_a", "bill_to_b", "shared_items") == expected
