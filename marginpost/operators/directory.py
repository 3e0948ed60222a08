"""Build recipient directories from an extract, with one name per email address."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginpost.scale.latest import get_latest_rows
from marginpost.scale.ranking import number_rows
from marginpost.scale.staging import stage, stage_measured
from marginpost.schema import require_columns


@dataclass(frozen=True)
class Role:
    """A recipient type and its routing configuration.

    Attributes:
        recipient_type: The label for this role in the outbox and the send log.
        email: The column with the recipient's email address.
        name: The column with the recipient's name.
        served_by: The join key (email or name column) used to route lines to the recipient.
        leads_team: Whether the report is broken down by rep.
    """

    recipient_type: str
    email: str
    name: str
    served_by: str
    leads_team: bool

    @property
    def recipient_key(self) -> str:
        """The directory join key that corresponds to ``served_by``."""
        return "recipient_name" if self.served_by == self.name else "recipient_email"


# When routing by name, managers who share a name see each other's lines, and a manager whose name
# has multiple spellings misses some lines.
MANAGER = Role(
    "manager", "manager_email", "manager_name", "manager_name", leads_team=True
)
MANAGER_BY_ADDRESS = replace(MANAGER, served_by="manager_email")
SALES_REP = Role("sales_rep", "rep_email", "rep_name", "rep_email", leads_team=False)


def build_directory(
    lines: DataFrame, role: Role, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per email, additionally grouped by any ``within`` columns.

    ``recipient_name`` is the name whose first occurrence with that email is latest, so the sequence
    X, Y, X resolves to Y. Null is treated as a regular value for both names and emails.
    """
    return (
        _distinct_name_pairs(lines, role, within)
        .groupBy(*within, "recipient_email")
        .agg(
            F.max_by("recipient_name", "first_row_id").alias("recipient_name"),
            F.count("*").alias("n_names"),
            F.min("first_row_id").alias("first_row_id"),
        )
    )


def build_numbered_directory(lines: DataFrame, role: Role) -> DataFrame:
    """Build the directory with an ``entry_no`` that numbers emails by first occurrence."""
    return number_rows(
        stage(build_directory(lines, role)), [], ["first_row_id"], "entry_no"
    )


def build_directory_slices(
    lines: DataFrame, role: Role, slices: Mapping[str | int, slice]
) -> DataFrame:
    """Build a directory for each labelled slice of the distinct (email, name) pairs.

    Pairs are indexed from 0 by first occurrence and sliced like a Python list. Each email takes the
    name and ``pair_index`` of its last pair within the slice.
    """
    if any(bounds.step not in (None, 1) for bounds in slices.values()):
        raise ValueError("A slice of the directory cannot have a step")
    pairs, metrics = stage_measured(
        _distinct_name_pairs(lines, role, ()), n_pairs=F.count("*")
    )
    index = F.col("row_no") - 1
    labels = []
    for label, bounds in slices.items():
        start, stop, _ = bounds.indices(metrics["n_pairs"])
        labels.append(F.when((index >= start) & (index < stop), label))
    sliced_pairs = number_rows(pairs, [], ["first_row_id"]).select(
        F.explode(F.array_compact(F.array(*labels))).alias("slice_label"),
        "recipient_email",
        "recipient_name",
        index.alias("pair_index"),
    )
    return get_latest_rows(
        sliced_pairs, ["slice_label", "recipient_email"], ["pair_index"]
    )


def parse_slice(text: str) -> slice:
    """Parse Python slice notation, such as '0:10' or '-5:'."""
    start, stop = text.split(":")
    return slice(int(start) if start else None, int(stop) if stop else None)


def limit_to_slice(limit: int | None) -> slice:
    """Convert a pilot run limit to a slice: 0 or None selects all pairs, -n all but the last n."""
    return slice(None, limit or None)


def _distinct_name_pairs(
    lines: DataFrame, role: Role, within: Sequence[str]
) -> DataFrame:
    require_columns(lines, role.email, role.name, "row_id")
    recipient_columns = F.col(role.email).alias("recipient_email"), F.col(
        role.name
    ).alias("recipient_name")
    return lines.groupBy(*within, *recipient_columns).agg(
        F.min("row_id").alias("first_row_id")
    )
