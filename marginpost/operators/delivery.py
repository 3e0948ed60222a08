"""Derive delivery status and failure summaries from the send log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginpost.functions.dates import month_start

# Composite key that identifies the message an event belongs to.
MESSAGE_KEY = ("report_month", "recipient_type", "recipient_email")


def is_event(*kinds: str) -> Column:
    """Return whether ``event_kind`` exactly matches one of the given kinds."""
    return F.col("event_kind").isin(*kinds)


def normalize_events(send_log: DataFrame) -> DataFrame:
    """Truncate report months to their first day and lowercase emails. Duplicates are kept."""
    return send_log.withColumns(
        {
            "report_month": month_start("report_month"),
            "recipient_email": F.lower("recipient_email"),
        }
    )


def get_delivery_status(send_log: DataFrame) -> DataFrame:
    """Return one row per message with its status, send and failure counts, and last error."""
    is_sent = is_event("sent")
    is_failed = is_event("failed")
    logged_at = F.col("logged_at")
    send_count = F.count_if(is_sent)
    failure_count = F.count_if(is_failed)
    status = (
        F.when(send_count > 0, "sent")
        .when(failure_count > 0, "failed")
        .otherwise("pending")
    )
    return (
        normalize_events(
            send_log.filter(F.col("recipient_email").isNotNull()).distinct()
        )
        .groupBy(*MESSAGE_KEY)
        .agg(
            status.alias("status"),
            send_count.alias("sends"),
            failure_count.alias("failures"),
            F.min(F.when(is_event("queued"), logged_at)).alias("first_queued_at"),
            F.min(F.when(is_sent, logged_at)).alias("first_sent_at"),
            F.max_by(
                "error_text", F.when(is_failed, F.struct(logged_at, "log_id"))
            ).alias("last_error"),
        )
    )


def summarize_failures(send_log: DataFrame) -> DataFrame:
    """Count failures, affected recipients and unreached recipients by month and error class."""
    events = normalize_events(send_log)
    error_prefix = F.lower(F.trim(F.substring_index("error_text", ":", 1)))
    error_class = (
        F.when(error_prefix != "", error_prefix)
        .otherwise("unknown")
        .alias("error_class")
    )
    failures_by_message = (
        events.filter(is_event("failed"))
        .select("log_id", "logged_at", *MESSAGE_KEY, error_class)
        .distinct()
        .groupBy(*MESSAGE_KEY, "error_class")
        .agg(
            F.count("*").alias("failures"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
        )
    )
    sent_messages = events.filter(is_event("sent")).select(
        *MESSAGE_KEY, F.lit(True).alias("was_sent")
    )
    has_email = F.col("recipient_email").isNotNull()
    return (
        failures_by_message.join(sent_messages.distinct(), list(MESSAGE_KEY), "left")
        .groupBy("report_month", "error_class")
        .agg(
            F.sum("failures").alias("failures"),
            F.count_if(has_email).alias("recipients"),
            F.count_if(has_email & F.isnull("was_sent")).alias("unreached"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )
