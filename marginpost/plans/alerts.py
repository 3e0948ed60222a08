"""Alert an operator about months with undelivered reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginpost.folders import Folder
from marginpost.functions import html
from marginpost.functions.display import period_label
from marginpost.functions.text import escape_markup, concat_text
from marginpost.operators.delivery import summarize_failures
from marginpost.scale.staging import stage
from marginpost.sinks.tables import Table

_COUNT_LABELS = {
    "failures": "Failures",
    "recipients": "Recipients",
    "unreached": "Still unreached",
}


def alert_outbox_table(output: Folder) -> Table:
    """Return the table of open alerts, with one message per month."""
    return Table(output / "alert_outbox")


def queue_failure_alerts(
    send_log: DataFrame, output: Folder, sender: str, operator_address: str
) -> DataFrame:
    """Rebuild the open alerts from the full send log and return the failure summary."""
    failure_summary = stage(summarize_failures(send_log))
    row_html = html.table_row(
        [
            escape_markup("error_class"),
            *(F.format_number(name, 0) for name in _COUNT_LABELS),
        ]
    )
    rows_html = html.concat_sorted_rows(
        row_html, [-F.col("unreached"), "error_class"], where=F.lit(True)
    )
    table_html = html.table(
        "Delivery failures by cause", ["Cause", *_COUNT_LABELS.values()], "rows"
    )
    alert_outbox_table(output).replace(
        failure_summary.groupBy("report_month")
        .agg(F.max("unreached").alias("most_unreached"), rows_html.alias("rows"))
        .filter(F.col("most_unreached") > 0)
        .select(
            "report_month",
            F.lit(sender).alias("from_email"),
            F.lit(operator_address).alias("to_email"),
            concat_text(
                "Undelivered pricing reports, ", period_label("report_month")
            ).alias("subject"),
            html.html_document(table_html).alias("body_html"),
        )
    )
    return failure_summary
