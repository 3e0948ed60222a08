"""Build summary metrics and HTML summaries, one row per recipient.

Only aggregates are rendered as HTML (one table row per rep, category or item), never detail lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginpost.functions import html
from marginpost.functions.display import money_text
from marginpost.functions.numbers import total
from marginpost.functions.text import escape_markup
from marginpost.operators.audience import Audience
from marginpost.operators.cleaning import is_category
from marginpost.operators.summaries import (
    TOTAL_LABEL,
    importance_sort_key,
    aggregate_by_item,
)
from marginpost.schema import ATTIC, BASEMENT, MONEY_COLUMNS, header_of

_DISPLAYED_SUM_COLUMNS = {BASEMENT: MONEY_COLUMNS, ATTIC: ("gross_sales",)}
_ROWS_COLUMN = {BASEMENT: "basement_rows", ATTIC: "attic_rows"}

SUMMARY_METRICS = (
    "basement_lines",
    "attic_lines",
    "basement_opp",
    "attic_sales",
    "summary_basement_opp",
    "summary_attic_sales",
)


def build_briefings(aggregates: DataFrame, audience: Audience) -> DataFrame:
    """Build ``SUMMARY_METRICS`` and an ``html`` summary per recipient, including those without lines.

    ``aggregates`` comes from ``aggregate_by_recipient``. The ``summary_`` metrics are the summary's
    totals, which for managers exclude lines without a rep name. The HTML table rows are also returned
    separately: ``basement_rows`` and ``attic_rows`` for managers, ``summary_rows`` for reps.
    """
    by_recipient = audience.members.join(
        aggregates.drop("recipient_name"), audience.keys, "left"
    ).groupBy(*audience.keys, "recipient_name")
    if audience.role.leads_team:
        has_rep_name = F.col("rep_name").isNotNull()
        return by_recipient.agg(
            *_metric_aggregates(summarised=has_rep_name),
            F.count_if(has_rep_name & is_category(BASEMENT)).alias("basement_reps"),
            F.count_if(has_rep_name & is_category(ATTIC)).alias("attic_reps"),
            *(
                _render_ranked_rows("rep_name", category).alias(name)
                for category, name in _ROWS_COLUMN.items()
            ),
        ).withColumn("html", _render_summary_tables("rep_name"))

    row_html = html.table_row(
        [escape_markup("category"), *map(money_text, MONEY_COLUMNS)]
    )
    rows_html = html.concat_sorted_rows(
        row_html, ["category"], F.col("category").isNotNull()
    )
    headers = [header_of(name) for name in ("category", *MONEY_COLUMNS)]
    return by_recipient.agg(
        *_metric_aggregates(summarised=F.lit(True)), rows_html.alias("summary_rows")
    ).withColumn("html", html.table("Summary by Category", headers, "summary_rows"))


def build_item_briefings(lines: DataFrame, item_column: str = "item_desc") -> DataFrame:
    """Render Basement and Attic item summaries as HTML per rep name, each ending in a bold total row."""
    tables = []
    for category, name in _ROWS_COLUMN.items():
        totals = [
            money_text(total(column, is_category(category)))
            for column in _DISPLAYED_SUM_COLUMNS[category]
        ]
        total_row = html.table_row([F.lit(TOTAL_LABEL), *totals], bold=True)
        tables.append(
            F.concat(_render_ranked_rows("item", category), total_row).alias(name)
        )
    per_rep = aggregate_by_item(lines, item_column).groupBy("rep_name").agg(*tables)
    return per_rep.withColumn("html", _render_summary_tables(item_column))


def _metric_aggregates(summarised: Column) -> list[Column]:
    is_basement = is_category(BASEMENT)
    is_attic = is_category(ATTIC)
    return [
        total("n_lines", is_basement).alias("basement_lines"),
        total("n_lines", is_attic).alias("attic_lines"),
        total("opp_to_floor", is_basement).alias("basement_opp"),
        total("gross_sales", is_attic).alias("attic_sales"),
        total("opp_to_floor", is_basement & summarised).alias("summary_basement_opp"),
        total("gross_sales", is_attic & summarised).alias("summary_attic_sales"),
    ]


def _render_ranked_rows(label_column: str, category: str) -> Column:
    row_html = html.table_row(
        [
            escape_markup(label_column),
            *map(money_text, _DISPLAYED_SUM_COLUMNS[category]),
        ]
    )
    is_included = is_category(category) & F.col(label_column).isNotNull()
    return html.concat_sorted_rows(
        row_html, [importance_sort_key(), label_column], is_included
    )


def _render_summary_tables(label_column: str) -> Column:
    tables = []
    for category, rows_column in _ROWS_COLUMN.items():
        headers = [
            header_of(name)
            for name in (label_column, *_DISPLAYED_SUM_COLUMNS[category])
        ]
        tables.append(html.table(f"{category} Summary", headers, rows_column))
    return F.concat(*tables)
