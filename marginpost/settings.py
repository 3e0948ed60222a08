"""User-configurable settings for a report run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from marginpost.schema import MAX_SHEET_ROWS


@dataclass(frozen=True)
class Wording:
    """Plain-text template for a report email.

    ``{first_name}`` and ``{period}`` are substituted per recipient in all fields except ``title``.
    Messages without a workbook also include ``not_attached``, followed by the sheet tables' path.
    """

    title: str = "Pricing Report"
    greeting: str = "Hello {first_name},"
    paragraphs: tuple[str, ...] = (
        "Your pricing review for {period} is ready.",
        "Basement lines earn less than comparable accounts yield on the same item. Start with the "
        "largest opportunity to floor when you plan price increases.",
        "Attic lines earn more than comparable accounts yield, on items whose price the customer "
        "watches. They need no action, but if one has to come down, a Basement increase at the "
        "same account can pay for it.",
    )
    link_text: str = "Open the dashboard to see the transactions behind each line"
    footer: tuple[str, ...] = (
        "Questions? Reply to this message to reach the pricing desk.",
        "TTM figures cover the last twelve months.",
    )
    not_attached: str = (
        "Nothing is attached, because your report is too long for a workbook. The pricing desk has "
        "every line behind the figures below in the sheet tables at"
    )


@dataclass(frozen=True)
class RunSettings:
    """Parameters for one monthly run.

    Attributes:
        run_date: Determines the period used in subjects, file names and output folders.
        sender: The From address of every message.
        dashboard_url: The link included at the end of every message.
        rvp: If set, report only on this regional vice president's lines (case-insensitive).
        test_address: If set, redirect every message to this address.
        wave: If set, process only this slice of the recipient directory, to send in batches.
        wording: The message template.
        max_sheet_rows: Row limit per category. No workbook is generated for a report over it.
    """

    run_date: date
    sender: str
    dashboard_url: str
    rvp: str | None = None
    test_address: str | None = None
    wave: slice | None = None
    wording: Wording = Wording()
    max_sheet_rows: int = MAX_SHEET_ROWS

    @property
    def period(self) -> str:
        """The run's month as it appears in output folders, such as ``2025-03``."""
        return f"{self.run_date:%Y-%m}"
