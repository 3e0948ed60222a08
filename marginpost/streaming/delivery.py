"""Monitor the send log for failure bursts and unconfirmed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginpost.folders import Folder
from marginpost.functions.dates import MICROS_PER_MINUTE
from marginpost.operators.delivery import MESSAGE_KEY, normalize_events, is_event
from marginpost.scale.ranking import running_sums
from marginpost.scale.staging import stage
from marginpost.sinks.versions import VersionedTable
from marginpost.streaming.jobs import RunningJob, for_each_batch


def track_failure_bursts(
    send_log: DataFrame,
    output: Folder,
    interval: str | None = None,
    gap_minutes: int = 30,
) -> RunningJob:
    """Maintain a table of bursts: runs of a recipient's failures at most ``gap_minutes`` apart.

    Failures are pre-aggregated into tumbling windows (slots) of ``gap_minutes``. A slot cannot span
    two bursts, so bursts are rebuilt from slots, which are few even for high-volume recipients. A
    late failure may merge two bursts, so all rows for an affected recipient are replaced.
    """
    gap_us = gap_minutes * MICROS_PER_MINUTE
    slots = VersionedTable(output / "failure_slots", ("recipient_email", "slot"))
    bursts = VersionedTable(output / "failure_bursts", ("recipient_email",))

    def rebuild_bursts(updates: DataFrame, _: int) -> None:
        slots.upsert(updates)
        bursts.upsert(
            _sessionize_failures(
                slots.read_for(updates.select("recipient_email")), gap_us
            )
        )

    failure_counts = (
        _deduplicate_events(send_log, "failed")
        .groupBy(
            "recipient_email",
            F.floor(F.unix_micros("logged_at") / gap_us).alias("slot"),
        )
        .agg(
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
            F.count("*").alias("failures"),
        )
    )
    query = for_each_batch(
        failure_counts, rebuild_bursts, output, bursts.folder.name, interval
    )
    return RunningJob([query], bursts.read)


def track_unconfirmed(
    send_log: DataFrame,
    output: Folder,
    interval: str | None = None,
    wait_minutes: int = 60,
) -> RunningJob:
    """Maintain a table of queued messages not confirmed as sent within ``wait_minutes``.

    Each batch re-evaluates the messages it has events for, so a late-arriving confirmation deletes
    the message's row.
    """
    events = VersionedTable(output / "message_events", (*MESSAGE_KEY, "log_id"))
    unconfirmed = VersionedTable(output / "unconfirmed_messages", tuple(MESSAGE_KEY))

    def process_batch(new_events: DataFrame, _: int) -> None:
        events.upsert(new_events)
        keys = new_events.select(*MESSAGE_KEY).distinct()
        history = events.read_for(keys)
        unconfirmed.upsert(
            _find_unconfirmed(history, wait_minutes * MICROS_PER_MINUTE), keys
        )

    send_events = _deduplicate_events(send_log, "queued", "sent", "failed")
    query = for_each_batch(
        send_events, process_batch, output, unconfirmed.folder.name, interval
    )
    return RunningJob([query], unconfirmed.read)


def _deduplicate_events(send_log: DataFrame, *kinds: str) -> DataFrame:
    events = send_log.filter(is_event(*kinds) & F.col("recipient_email").isNotNull())
    return normalize_events(events).drop("error_text").dropDuplicates(["log_id"])


def _sessionize_failures(slots: DataFrame, gap_us: int) -> DataFrame:
    window = Window.partitionBy("recipient_email").orderBy("slot")
    elapsed_us = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(window)
    )
    return (
        slots.withColumn("starts_burst", elapsed_us > gap_us)
        .withColumn("burst", F.count_if("starts_burst").over(window))
        .groupBy("recipient_email", "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("failures").alias("failures"),
        )
        .drop("burst")
    )


def _find_unconfirmed(events: DataFrame, timeout_us: int) -> DataFrame:
    """Find queued events with no sent event within the timeout, avoiding a quadratic self-join.

    Each queued event is exploded into two markers, at the start and end of its timeout window. The
    message's event counts in that window are the difference of the running counts at the markers.
    """
    # Timestamp ties sort as start marker (-1), sent or failed events (0), then end marker (1).
    marker = F.col("mark")
    markers = F.when(is_event("queued"), F.lit([-1, 1])).otherwise(F.lit([0]))
    time_us = F.unix_micros("logged_at") + F.when(marker == 1, timeout_us).otherwise(0)
    indicators = {kind: is_event(kind).cast("int") for kind in ("sent", "failed")}
    exploded_events = stage(events.withColumn("mark", F.explode(markers)))
    return (
        running_sums(
            exploded_events, MESSAGE_KEY, [time_us, marker, "log_id"], indicators
        )
        .filter(marker != 0)
        .groupBy("log_id", *MESSAGE_KEY, F.col("logged_at").alias("queued_at"))
        .agg(
            F.sum(marker * F.col("sent")).alias("sends"),
            F.sum(marker * F.col("failed")).alias("failures"),
        )
        .filter(F.col("sends") == 0)
        .drop("sends")
    )
