"""Test models against exact solutions, hand-built cases and holdout accuracy thresholds."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginpost.models.categories import suggest_categories
from marginpost.models.effects import fit_effects, estimate_margin_effects
from marginpost.models.expected_margin import predict_expected_margins
from marginpost.models.labelling import rebuild_extract
from marginpost.models.price_increases import PricingPolicy, recommend_prices
from marginpost.models.product_groups import suggest_product_groups
from marginpost.models.recovery import predict_recovery
from marginpost.models.segments import segment_customers
from marginpost.plans.monthly_run import record_manifest
from marginpost.queries import predictions
from marginpost.scale.staging import stage
from marginpost.sources.tables import read_table
from tests.builders import (
    SETTINGS,
    timestamp_at,
    make_df,
    make_line,
    collect_records,
    values,
)

DAY = 24 * 60


@pytest.fixture(scope="module")
def sample_lines(spark, sample_dir):
    return read_table(spark, sample_dir, "pricing_lines")


def with_holdout_replaced(lines, column: str, value: str):
    return lines.withColumn(
        column, F.when(F.col("row_id") % 5 == 0, value).otherwise(F.col(column))
    )


def make_invoice_line(
    line_id: int,
    customer: str,
    item: str,
    amount_cents: int,
    cost_cents: int,
    quantity: int = 1,
) -> dict:
    return {
        "invoice_line_id": line_id,
        "invoiced_at": timestamp_at(line_id - 60 * DAY),
        "bill_to": customer,
        "item_no": item,
        "quantity": quantity,
        "amount_cents": amount_cents,
        "cost_cents": cost_cents,
    }


def test_margin_effects_solve_the_normal_equations(spark):
    rng = np.random.default_rng(2)
    customers = np.minimum(rng.zipf(1.5, 400), 12) - 1
    items = rng.integers(0, 9, 400)
    margins = (0.2 + 0.01 * customers - 0.02 * items + rng.normal(0, 0.05, 400)).round(
        4
    )
    valid_rows = [
        make_line(
            n, bill_to=f"c{customer:02}", item_no=f"0{item}", comm_margin=str(margin)
        )
        for n, (customer, item, margin) in enumerate(zip(customers, items, margins))
    ]
    invalid_rows = [
        make_line(-1, comm_margin="1.5"),
        make_line(-2),
        make_line(-3, bill_to=None, comm_margin="0.1"),
    ]

    design_matrix = np.hstack([np.eye(12)[customers], np.eye(9)[items]])
    effects = np.linalg.solve(
        design_matrix.T @ design_matrix + 5 * np.eye(21),
        design_matrix.T @ (margins - margins.mean()),
    )
    _, _, n_lines, adjusted_margins = zip(
        *values(estimate_margin_effects(make_df(spark, valid_rows + invalid_rows)), "*")
    )
    assert list(n_lines) == list(design_matrix.sum(axis=0))
    assert adjusted_margins == pytest.approx(margins.mean() + effects, abs=1e-8)


def test_effects_solver_uses_no_broadcast_joins(spark, monkeypatch, capsys):
    def explain_and_stage(df, *args):
        df.explain()
        return stage(df, *args)

    for module in ("models.effects", "scale.staging"):
        monkeypatch.setattr(f"marginpost.{module}.stage", explain_and_stage)
    columns = (
        "string(id % 7) AS bill_to",
        "string(id % 3) AS item_id",
        "id / 100 AS value",
    )
    fit_effects(spark.range(40).selectExpr(*columns), penalty=5)
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans


def test_category_classifier_beats_baseline_without_holdout_leakage(
    sample_lines, output
):
    predictions_df = suggest_categories(sample_lines).report(output)
    predictions_pdf = predictions_df.toPandas()
    holdout = predictions_pdf[predictions_pdf.split == "holdout"]
    accuracy = (holdout.predicted == holdout.category).mean()
    assert accuracy >= holdout.category.value_counts(normalize=True).max() + 0.25
    assert (
        len(predictions_pdf) == sample_lines.count()
        and predictions_pdf.confidence.between(0, 1).all()
    )
    reported_metrics = json.loads(output.read_note("holdout_quality.json"))
    assert reported_metrics == {
        "holdout_rows": len(holdout),
        "accuracy": pytest.approx(accuracy),
    }

    masked_predictions_df = suggest_categories(
        with_holdout_replaced(sample_lines, "category", "Attic")
    ).rows
    columns = ("row_id", "predicted", "confidence")
    assert values(masked_predictions_df, *columns) == values(predictions_df, *columns)


def test_expected_margin_model_beats_baseline_without_holdout_leakage(sample_lines):
    predictions_pdf = (
        predict_expected_margins(sample_lines).rows.orderBy("row_id").toPandas()
    )
    holdout = predictions_pdf[predictions_pdf.split == "holdout"]
    train_mean = predictions_pdf[predictions_pdf.split == "train"].actual_margin.mean()
    mae = (holdout.expected_margin - holdout.actual_margin).abs().mean()
    assert mae <= 0.8 * (holdout.actual_margin - train_mean).abs().mean()
    assert (
        len(predictions_pdf) == sample_lines.count()
        and predictions_pdf.expected_margin.between(-1, 1).all()
    )

    masked_predictions_df = predict_expected_margins(
        with_holdout_replaced(sample_lines, "comm_margin", "0.9")
    ).rows
    assert np.allclose(
        masked_predictions_df.orderBy("row_id").toPandas().expected_margin,
        predictions_pdf.expected_margin,
    )


def test_product_group_classifier_is_accurate_and_case_insensitive(sample_lines):
    predictions_df = suggest_product_groups(sample_lines).rows
    holdout = predictions_df.where("split = 'holdout'").toPandas()
    assert len(holdout) >= 40 and (holdout.predicted_cat1 == holdout.cat1).mean() >= 0.4
    uppercase_lines = sample_lines.withColumn("item_desc", F.upper("item_desc"))
    uppercase_predictions_df = suggest_product_groups(uppercase_lines).rows
    columns = ("item_id", "predicted_cat1")
    assert values(uppercase_predictions_df, *columns) == values(
        predictions_df, *columns
    )


def test_product_group_classifier_is_accurate_on_small_dataset(spark, sample_dir):
    smallest_dir = str(Path(sample_dir).with_name("sf0.001"))
    metrics = suggest_product_groups(
        read_table(spark, smallest_dir, "pricing_lines")
    ).quality
    assert metrics["holdout_rows"] >= 40 and metrics["accuracy"] >= 0.4


def test_recovery_model_meets_holdout_auc_without_temporal_leakage(spark, sample_dir):
    extracts = read_table(spark, sample_dir, "monthly_extracts")
    holdout_start = date(2024, 11, 1)
    result = predict_recovery(extracts, holdout_start)
    predictions_pdf = result.rows.toPandas()
    holdout = predictions_pdf[predictions_pdf.split == "holdout"]
    is_recovered = holdout.recovered.astype(bool)
    score_diffs = np.subtract.outer(
        holdout.score[is_recovered].values, holdout.score[~is_recovered].values
    )
    roc_auc = (np.sign(score_diffs).mean() + 1) / 2
    assert roc_auc >= 0.67 and result.quality["roc_area"] == pytest.approx(
        roc_auc, abs=0.005
    )
    assert predictions_pdf.score.between(0, 1).all()

    truncated_extracts = extracts.where(F.col("report_month") < date(2024, 12, 1))
    truncated_predictions_pdf = predict_recovery(
        truncated_extracts, holdout_start
    ).rows.toPandas()
    merged_pdf = truncated_predictions_pdf.merge(
        predictions_pdf, on=["report_month", "bill_to", "item_id"]
    )
    assert len(merged_pdf) == len(truncated_predictions_pdf) and np.allclose(
        merged_pdf.score_x, merged_pdf.score_y
    )


def test_segments_have_low_inertia_and_correct_centroid_distances(sample_lines):
    lines_pdf = sample_lines.select("bill_to", "cat1").dropna().toPandas()
    product_shares = (
        lines_pdf.groupby("bill_to")
        .cat1.value_counts(normalize=True)
        .unstack(fill_value=0)
    )
    segments_pdf = (
        segment_customers(sample_lines).toPandas().set_index("bill_to").sort_index()
    )
    squared_distances = (
        (
            product_shares
            - product_shares.groupby(segments_pdf.segment).transform("mean")
        )
        ** 2
    ).sum(axis=1)
    assert (
        np.allclose(segments_pdf.squared_distance, squared_distances)
        and segments_pdf.segment.between(0, 7).all()
    )
    assert (
        squared_distances.sum()
        <= 0.6 * ((product_shares - product_shares.mean()) ** 2).values.sum()
    )


@pytest.mark.parametrize(
    "query",
    [
        predictions.category_classifier,
        predictions.expected_margin_model,
        predictions.product_group_classifier,
        predictions.basement_recovery_model,
        predictions.customer_segments,
    ],
)
def test_predictions_are_non_null_for_edge_case_rows(
    strained_spark, awkward_dir, query
):
    predicted = query(strained_spark, awkward_dir).toArrow().to_pandas().iloc[:, -1]
    assert len(predicted) and predicted.notna().all()


def test_models_can_be_fitted_to_a_single_line(spark):
    lines = make_df(spark, [make_line(1, cat1="Tapes", item_desc="12")])
    assert values(suggest_categories(lines).rows, "predicted") == [("Basement",)]
    assert values(suggest_product_groups(lines).rows, "predicted_cat1") == [("Tapes",)]
    assert values(segment_customers(lines), "*") == [("c1", 1, 0, 0.0)]


def test_rebuild_extract_categorizes_lines_by_peer_margins(spark, output):
    costs = {"c1": 90_000, "c2": 80_000, "c3": 70_000, "c4": 60_000, "c5": 50_000}
    invoice_lines = [
        make_invoice_line(n, customer, "007", 100_000, cost)
        for n, (customer, cost) in enumerate(costs.items())
    ]
    invoice_lines += [
        invoice_lines[0],
        make_invoice_line(6, "stranger", "rare", 500, 490),
        make_invoice_line(7, "c1", "back", -100, -50),
    ]
    pricing_lines = [
        make_line(n, bill_to=customer, item_no="7", channel="Direct")
        for n, customer in enumerate(costs)
    ]

    extract = rebuild_extract(
        make_df(spark, invoice_lines, "invoice_lines"),
        make_df(spark, pricing_lines),
        SETTINGS.run_date,
    )
    columns = (
        "row_id",
        "bill_to",
        "category",
        "floor_margin",
        "opp_to_floor",
        "opp_to_target",
    )
    assert values(extract, *columns) == [
        (1, "c1", "Basement", 0.2, 125, 286),
        (2, "c1", "Others", None, 0, 0),
        (3, "c2", "Others", 0.2, 0, 143),
        (4, "c3", "Others", 0.2, 0, 0),
        (5, "c4", "Others", 0.2, 0, 0),
        (6, "c5", "Attic", 0.2, 0, 0),
        (7, "stranger", "Others", None, 0, 0),
    ]
    manifest = record_manifest(extract, output, SETTINGS)
    assert values(manifest, "recipient_email", "report_lines") == [
        ("pat@example.com", 2)
    ]


def test_recommended_increases_respect_target_volume_loss_and_attic_risk(spark):
    base_fields = {
        "gross_sales": "1000",
        "last_comm_margin": "0.1",
        "target_margin": "0.5",
    }
    attic_fields = base_fields | {
        "category": "Attic",
        "gross_sales": "9000",
        "comm_margin": "1",
    }
    pricing_lines = [
        make_line(1, **base_fields, bill_to="a", item_no="steady"),
        make_line(2, **base_fields, bill_to="b", item_no="touchy"),
        make_line(
            3, **base_fields | {"target_margin": "0.143"}, bill_to="c", item_no="steady"
        ),
        make_line(4, **base_fields, bill_to="d", item_no="steady"),
        make_line(5, **attic_fields, bill_to="d"),
        make_line(6, bill_to=None, item_no=None),
    ]
    # Doubling the price leaves one item's quantity unchanged and divides the other's by 2**6.
    invoice_lines = [
        make_invoice_line(1, "a", "steady", 100, 0),
        make_invoice_line(2, "a", "steady", 200, 0),
    ]
    invoice_lines += [
        make_invoice_line(3, "x", "touchy", 6400, 0, quantity=64),
        make_invoice_line(4, "x", "touchy", 200, 0),
    ]
    tables = make_df(spark, pricing_lines), make_df(
        spark, invoice_lines, "invoice_lines"
    )
    tables += (make_df(spark, [], "monthly_extracts"),)
    recommendations = recommend_prices(
        *tables, PricingPolicy(max_increase=0.15, elasticity_prior=1e-9)
    )
    # At a constant elasticity of -6 the optimal price is the cost times 6/5: 0.9 * 1.2 = 1.08.
    assert values(
        recommendations, "row_id", "action", "increase", "limited_by", "price_source"
    ) == [
        (1, "raise", 0.15, "max_increase", "last_sale"),
        (2, "raise", 0.08, "falling_gain", "item_mean"),
        (3, "raise", 0.05, "target_margin", "item_mean"),
        (4, "hold", 0.0, "falling_gain", "item_mean"),
        (6, "no_data", None, None, "never_invoiced"),
    ]
    (first_row,) = collect_records(recommendations.where("row_id = 1"))
    assert (first_row["new_price_cents"], first_row["annual_gain"]) == pytest.approx(
        (230, 150)
    )

    uncapped = recommend_prices(*tables, PricingPolicy(elasticity_prior=1e-9))
    assert values(uncapped, "row_id", "increase", "limited_by")[0] == (
        1,
        0.8,
        "target_margin",
    )
