"""Queue messages for all regions in a single job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginpost.folders import Folder
from marginpost.functions.text import folder_name
from marginpost.operators.audience import Audience
from marginpost.operators.briefings import build_briefings
from marginpost.operators.directory import MANAGER, SALES_REP, Role
from marginpost.operators.messages import compose_messages
from marginpost.operators.summaries import aggregate_by_recipient
from marginpost.plans.monthly_run import prepare_lines
from marginpost.scale.parallel import run_concurrently
from marginpost.scale.staging import scratch_scope, stage
from marginpost.settings import RunSettings
from marginpost.sinks.outbox import RUN_COLUMNS, to_outbox_rows, outbox_table, run_scope

_MESSAGE_KEY = [*RUN_COLUMNS, "recipient_email"]


def queue_regions(
    extract: DataFrame,
    output: Folder,
    settings: RunSettings,
    exclusions: DataFrame | None = None,
) -> DataFrame:
    """Write each RVP's manager and rep messages to the outbox and return the full outbox.

    Each RVP is a scope with its own partitions. If the settings specify an RVP, only that scope's
    messages are replaced. Exclusions apply to managers. No workbook is built, so a message has an
    ``attachment_path`` only if ``run_reports`` has stored one for it.

    Raises:
        ValueError: If the settings specify a wave, since waves apply only to a single run.
    """
    if settings.wave is not None:
        raise ValueError("Regions cannot be queued in waves; use run_reports")
    outbox = outbox_table(output)
    with scratch_scope(output.spark):
        messages, superseded_partitions = (
            _build_region_messages(extract, settings, exclusions),
            None,
        )
        if outbox.exists():
            existing = _get_superseded_messages(outbox.read(), settings)
            paths = stage(existing.select(*_MESSAGE_KEY, "attachment_path"))
            messages_with_paths = messages.drop("attachment_path").join(
                paths, _MESSAGE_KEY, "left"
            )
            messages = messages_with_paths.select(*messages.columns)
            superseded_partitions = paths.select(*RUN_COLUMNS).distinct()
        outbox.replace_partitions(messages, covering=superseded_partitions)
    return outbox.read()


def _build_region_messages(
    extract: DataFrame, settings: RunSettings, exclusions: DataFrame | None
) -> DataFrame:
    lines = (
        prepare_lines(extract, MANAGER, settings.rvp)
        .filter(F.col("rvp_name").isNotNull())
        .withColumn("scope", F.lower("rvp_name"))
    )
    partition_values = {
        "period": F.lit(settings.period),
        "scope_key": folder_name("scope"),
    }

    def build_role_messages(role: Role, role_exclusions: DataFrame | None) -> DataFrame:
        audience = Audience.of(lines, role, role_exclusions, within=["scope"])
        briefings = build_briefings(aggregate_by_recipient(lines, audience), audience)
        messages = compose_messages(briefings, role, settings)
        outbox_rows = to_outbox_rows(
            messages.withColumn("attachment_path", F.lit(None).cast("string"))
        )
        return outbox_rows.withColumns(
            partition_values | {"recipient_type": F.lit(role.recipient_type)}
        )

    manager_messages, rep_messages = run_concurrently(
        extract.sparkSession,
        [
            partial(build_role_messages, MANAGER, exclusions),
            partial(build_role_messages, SALES_REP, None),
        ],
    )
    return manager_messages.unionByName(rep_messages)


def _get_superseded_messages(outbox: DataFrame, settings: RunSettings) -> DataFrame:
    """Return the stored messages that this run supersedes."""
    messages = outbox.filter(F.col("period") == settings.period)
    if settings.rvp is not None:
        messages = messages.filter(F.col("scope") == run_scope(settings))
    return messages.filter(F.col("scope_key") == folder_name("scope"))
