"""The outbox table of queued messages and the audit tables for each run.

These tables are partitioned by period, scope and recipient type, so a rerun overwrites only its
own rows.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginpost.folders import Folder
from marginpost.functions.text import folder_name
from marginpost.operators.briefings import SUMMARY_METRICS
from marginpost.operators.directory import Role
from marginpost.settings import RunSettings
from marginpost.sinks.tables import Table

MESSAGE_COLUMNS = (
    "scope",
    "recipient_email",
    "recipient_name",
    "period_label",
    "from_email",
    "to_email",
    "subject",
    "body_html",
    "attachment_name",
    "attachment_path",
    *SUMMARY_METRICS,
)


@dataclass(frozen=True)
class RunKey:
    """The partition key that identifies a run's output."""

    period: str
    scope_key: str
    recipient_type: str

    @classmethod
    def of(cls, spark: SparkSession, settings: RunSettings, role: Role) -> RunKey:
        """Build the key from the role and the configured month, RVP and wave."""
        scope_key = "all"
        if settings.rvp is not None:
            scope_key = (
                spark.sql("VALUES (1)")
                .select(folder_name(run_scope(settings)))
                .first()[0]
            )
        if settings.wave is not None:
            stop = "end" if settings.wave.stop is None else settings.wave.stop
            scope_key += f"_from_{settings.wave.start or 0}_to_{stop}"
        return cls(settings.period, scope_key, role.recipient_type)

    def reports_folder(self, output: Folder) -> Folder:
        """Return the folder for this run's sheet tables and workbooks."""
        return output / "reports" / self.period / self.scope_key / self.recipient_type

    def store(
        self, table: Table, df: DataFrame, recipients_df: DataFrame | None = None
    ) -> DataFrame:
        """Overwrite this run's rows, or upsert only ``recipients_df``; return all rows of the run."""
        run_cols = {name: F.lit(value) for name, value in asdict(self).items()}
        if recipients_df is None:
            partition_df = df.sparkSession.range(1).withColumns(run_cols).drop("id")
            table.replace_partitions(df.withColumns(run_cols), covering=partition_df)
        else:
            table.upsert(df.withColumns(run_cols), recipients_df.withColumns(run_cols))
        return self.read(table)

    def read(self, table: Table) -> DataFrame:
        """Read this run's partition from one of the tables defined in this module."""
        df = table.read()
        for name, value in asdict(self).items():
            df = df.filter(F.col(name) == value)
        return df


RUN_COLUMNS = tuple(field.name for field in fields(RunKey))


def run_scope(settings: RunSettings) -> Column:
    """Return the run's scope: the lowercased RVP, or null for a company-wide run."""
    return F.lower(F.lit(settings.rvp))


def to_outbox_rows(messages_df: DataFrame) -> DataFrame:
    """Select the outbox columns, setting ``attachment_name`` to null for oversized reports."""
    attachment_name = F.when(~F.col("too_large"), F.col("attachment_name"))
    return messages_df.withColumn("attachment_name", attachment_name).select(
        *MESSAGE_COLUMNS
    )


def outbox_table(output: Folder) -> Table:
    """Return the table of messages that are ready to send."""
    return Table(output / "outbox", RUN_COLUMNS, sort_by=("recipient_email",))


def manifest_table(output: Folder) -> Table:
    """Return the table that records each recipient's outcome per run."""
    return Table(output / "manifest", RUN_COLUMNS, sort_by=("recipient_email",))


def dry_run_table(output: Folder) -> Table:
    """Return the dry-run manifest table, kept separate to avoid overwriting real run records."""
    return Table(output / "dry_run_manifest", RUN_COLUMNS, sort_by=("recipient_email",))


def cleaning_table(output: Folder) -> Table:
    """Return the table of per-run line and dollar totals, retained or dropped by cleaning rule."""
    return Table(output / "cleaning", RUN_COLUMNS, rebalance=False)
