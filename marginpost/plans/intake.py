"""Write the ingested lines and rejected records from uploaded files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from marginpost.folders import Folder
from marginpost.sinks.tables import Table
from marginpost.sources.grid import Intake

logger = logging.getLogger(__name__)


def store_intake(ingest_result: Intake, output: Folder) -> DataFrame:
    """Write the ``lines`` and ``rejected`` tables, and return the stored lines."""
    record_rejected(ingest_result.rejected, output)
    return Table(output / "lines").write(ingest_result.lines)


def record_rejected(rejected: DataFrame, output: Folder) -> None:
    """Write the ``rejected`` table, and log an error if it has rows."""
    table = Table(output / "rejected")
    if count := table.write(rejected).count():
        logger.error(
            "%d files or lines were set aside; %s says why", count, table.folder.path
        )
