"""Validate that each queued message's attachment exists and is intact before sending."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginpost.folders import Folder
from marginpost.scale.staging import stage
from marginpost.sinks.outbox import RUN_COLUMNS
from marginpost.sinks.tables import Table
from marginpost.sources.attachments import inspect_attachments

RELEASABLE_STATUSES = ("intact", "no_attachment")

# The key includes to_email so that a release to a test address does not block the real message.
_MESSAGE_KEY = [*RUN_COLUMNS, "recipient_email", "to_email"]


def released_table(output: Folder) -> Table:
    """Return the table of messages that a mail relay may send.

    Each release appends a ``release_no`` partition and never modifies earlier ones.
    """
    return Table(output / "released", ("release_no",))


def held_table(output: Folder) -> Table:
    """Return the table of messages held by the latest validation, with ``status`` and ``error``."""
    return Table(output / "held")


def release_outbox(outbox: DataFrame, output: Folder) -> DataFrame:
    """Release the valid messages in any stored outbox and hold the rest. No email is sent.

    A rerun releases messages that have since been fixed and never releases a message twice.

    Returns:
        Every message with its ``attached_lines`` and its ``status``: 'intact', 'no_attachment'
        (``attachment_name`` is null), 'no_path', 'file_absent' or 'file_damaged'.
    """
    status = F.when(F.isnull("attachment_name"), "no_attachment").otherwise(
        F.coalesce("status", F.lit("no_path"))
    )
    attachment_checks = inspect_attachments(
        outbox.filter(F.isnotnull("attachment_name"))
    )
    checked = stage(
        outbox.join(attachment_checks, "attachment_path", "left").withColumn(
            "status", status
        )
    )

    released = released_table(output)
    pending = checked
    last_release_no = 0
    if released.exists():
        pending = stage(checked.join(released.read(), _MESSAGE_KEY, "left_anti"))
        last_release_no = released.read().agg(F.max("release_no")).first()[0] or 0
    is_releasable = F.col("status").isin(*RELEASABLE_STATUSES)
    held_table(output).replace(pending.filter(~is_releasable))
    releasable = pending.filter(is_releasable).drop("error")
    released.replace_partitions(
        releasable.withColumn("release_no", F.lit(last_release_no + 1))
    )
    return checked
