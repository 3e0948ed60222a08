"""Select report recipients and route rows to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginpost.operators.directory import Role, build_directory, build_directory_slices
from marginpost.scale.joins import LookupTable


def build_roster(
    lines: DataFrame,
    role: Role,
    exclusions: DataFrame | None = None,
    within: Sequence[str] = (),
    wave: slice | None = None,
) -> DataFrame:
    """Return all recipients with an email address, setting ``skip_reason`` for those to be skipped.

    Args:
        lines: Cleaned lines.
        role: The recipient role.
        exclusions: Rows of ``list_name`` ('name' or 'email') and ``entry_text``. Entries are matched
            case-insensitively but are not trimmed.
        within: Columns that partition the lines into separate runs, such as month or region.
        wave: Slice of the directory to include. Cannot be combined with ``within``.
    """
    if wave is None:
        recipients = build_directory(lines, role, within)
    elif within:
        raise ValueError("A wave applies to a single run")
    else:
        recipients = build_directory_slices(lines, role, {"wave": wave})
    recipients = recipients.filter(F.col("recipient_email").isNotNull())

    skip_reason = F.when(F.coalesce("recipient_name", F.lit("")) == "", "no_name")
    if exclusions is not None:
        for list_name in ("name", "email"):
            entry = F.col(f"excluded_{list_name}")
            entries = (
                exclusions.filter(F.col("list_name") == list_name)
                .select(F.lower("entry_text").alias(f"excluded_{list_name}"))
                .distinct()
            )
            recipients = recipients.join(
                entries, F.lower(f"recipient_{list_name}") == entry, "left"
            )
            skip_reason = skip_reason.when(entry.isNotNull(), "excluded")
    return recipients.select(
        *within, "recipient_email", "recipient_name", skip_reason.alias("skip_reason")
    )


class Audience:
    """The recipients of one report type.

    Recipients are identified by a column rather than looped over, so one query plan covers them all.

    Attributes:
        role: The recipient role.
        keys: The columns that identify a recipient.
        line_keys: The join keys that match lines to recipients.
        members: One row per recipient, with ``keys`` and ``recipient_name``.
    """

    def __init__(
        self, recipients: DataFrame, role: Role, within: Sequence[str] = ()
    ) -> None:
        self.role = role
        self.keys = [*within, "recipient_email"]
        self.line_keys = [*within, role.served_by]
        join_key = F.col(role.recipient_key).alias(role.served_by)
        members = recipients.select(*self.keys, "recipient_name", join_key)
        self._lookup = LookupTable(members, self.line_keys)
        self.members = self._lookup.rows.drop(role.served_by)

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        role: Role,
        exclusions: DataFrame | None = None,
        within: Sequence[str] = (),
        wave: slice | None = None,
    ) -> Audience:
        """Create an audience of the ``build_roster`` recipients who have a name and are not excluded."""
        recipients = build_roster(lines, role, exclusions, within, wave)
        return cls(recipients.filter(F.isnull("skip_reason")), role, within)

    @classmethod
    def everyone(cls, lines: DataFrame, role: Role) -> Audience:
        """Create an audience of everyone in the cleaned lines with an email address, even if unnamed."""
        return cls(build_roster(lines, role), role)

    def route(self, df: DataFrame, spread_by: str = "row_id") -> DataFrame:
        """Return one copy of each row per matching recipient, with their email address and name."""
        return self._lookup.join(df, spread_by)


def filter_recipient_lines(lines: DataFrame, role: Role, recipient: str) -> DataFrame:
    """Return lines whose ``role.served_by`` column exactly matches the given name or email address."""
    return lines.filter(F.col(role.served_by) == recipient)
