"""Random tables sampled from a few edge-case values, so ties and boundary cases are common.

All names, addresses and malformed records are synthetic test data.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from random import Random

from marginpost.schema import MARGIN_COLUMNS, MONEY_COLUMNS
from tests.builders import timestamp_at

_MONEY = [
    None,
    "",
    "0",
    "0.5",
    "1.5",
    "2.5",
    "-2.5",
    " 100 ",
    "100",
    "100",
    "1e3",
    "+7.",
]
_MONEY += [
    "1,234",
    "$5",
    "12d",
    "NaN",
    "inf",
    "1_000",
    "0x10",
    "1e15",
    "99999999999999",
    "5\n",
]
_MONEY += ["1234567"]
_MARGINS = [
    None,
    "",
    "12%",
    "0",
    "-0.0004",
    "0.5015",
    "0.0625",
    ".2",
    "0.2",
    "0.25",
    "0.3",
    "0.21",
]
_MARGINS += ["0.22", "0.23", "1", "-1", "1.0004", "25"]
_ITEMS = [
    None,
    "",
    " ",
    "7",
    "7",
    "7",
    "007",
    "7.9",
    " 7 ",
    "000",
    "8",
    "9",
    "10",
    "11",
    "SP-7.0",
]
_ITEMS += ["-7", "12345678901234567890"]
_CUSTOMERS = [None, "", "c1", "c1", "c1", "c1", "C1", "c2", "c3", "c4", "é5"]
_NAMES = [None, "", " ", "Kolvenmarsh, Ondrel", "Oak, Pat", "OAK, PAT", "Elm,", "Total"]
_NAMES += ["Ünal, Zoë", "A/B & <C>, D"]
_RVPS = [
    None,
    "",
    "Varnoquell, Ilsabet",
    "VARNOQUELL, ILSABET",
    "Varnoquell, Ilsabet ",
    "É/",
]
_DESCRIPTIONS = [None, "", "Tape", "tape", "Total", "<b> & \N{PACKAGE}", "ｗ" * 60]
_DESCRIPTIONS += ["a\r\nb\x0b_x0041_"]
_CATEGORIES = [None, "", "Others", "others", "Basement ", "<Watch>", "Attic", "Attic"]
_MAILBOXES = [
    "pat",
    "Pat",
    "sam",
    "kim",
    "jo",
    "max",
    "ola",
    "cy",
    "tessaro.brindlequay",
]
_ADDRESSES = [None, "", *(f"{mailbox}@example.com" for mailbox in _MAILBOXES)]
_SHEET_VALUES = {
    "category": _CATEGORIES + ["Basement"] * 8,
    "customer_name": [None, "Box & Lid", " padded "],
    "bill_to": _CUSTOMERS,
    "item_no": _ITEMS,
    "item_desc": _DESCRIPTIONS,
    "channel": [None, "Direct", "Online"],
    "last_trans_date": [None, date(2025, 2, 28), date(1900, 1, 1)],
    "item_visibility": [None, "Low", "Medium", "High", "high"],
    "vendor_name": [None, "Mill", "N/A"],
    "cat1": [None, "Tapes", "Bags", "Films"],
    "rvp_name": _RVPS,
    **dict.fromkeys(MONEY_COLUMNS, _MONEY),
    **dict.fromkeys(MARGIN_COLUMNS, _MARGINS),
    **dict.fromkeys(["rep_name", "manager_name", "vp_name"], _NAMES),
    **dict.fromkeys(
        ["rep_email", "manager_email", "rvp_email", "vp_email"], _ADDRESSES
    ),
}
_MONTHS = [
    date(2024, month, day) for month in (3, 4, 5, 6, 7, 10, 11, 12) for day in (1, 15)
]
_MONTHS += [date(2025, 1, 1), date(2025, 2, 28), date(2025, 3, 31)]
_TICK = timedelta(microseconds=1)

_CSV_FILES = [
    [
        "\N{BYTE ORDER MARK}"
        "Manager Email,Manager Name,Opp to Floor,$ Opp to Floor,Last Trans. Date",
        'a,"Oak, ""Pat""",1.5,9,2025-02-30',
        ',"N/A", 2 ,9,02/28/2025',
        'b,"",12%,9,2025-2-3',
        'c,"open,1,1,2025-01-01',
        'c,in"side,1,1,2025-01-01',
        'c,"after"wards,1,1,2025-01-01',
        "",
        "too,few",
        "t,o,o,m,a,ny",
        ",,,,",
    ],
    [
        'Shopper,"Sales, Margin",Repeat Sales,OPP MARGIN,',
        "2.5,0.5015,3,1.5,x",
        "NULL,,n/a,$5,",
    ],
    ['"Manager Email,Manager Name', "a,b"],
    ["", "below an empty header"],
    ["Export failed"],
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table except ``workbook_files``."""
    rng = Random(seed)
    pick = rng.choice

    def make_sheet_row() -> dict:
        return {name: pick(choices) for name, choices in _SHEET_VALUES.items()}

    def with_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = (
            rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
        )
        return rng.sample(all_rows, len(all_rows))

    def make_invoice_line(line_id: int) -> dict:
        month = datetime(
            pick([2022, 2024, 2024, 2025]), pick([1, 3, 4, 6]), 1, tzinfo=UTC
        )
        invoiced_at = month + pick(
            [-_TICK, timedelta(0), timedelta(days=90), timedelta(days=-90)]
        )
        delay = (
            pick([timedelta(days=days) for days in (-40, 0, 1, 45, 400)])
            + pick([0, 1]) * _TICK
        )
        return {
            "invoice_line_id": line_id,
            "invoice_no": line_id,
            "invoiced_at": invoiced_at,
            "posted_at": invoiced_at + delay,
            "bill_to": pick(_CUSTOMERS),
            "item_no": pick(_ITEMS),
            "quantity": pick([None, -1, 0, 1, 2, 3, 6]),
            "amount_cents": pick([None, -1000, 0, 1000, 1000, 2000, 3000]),
            "cost_cents": pick([None, -5, 0, 750, 800, 801, 2500]),
        }

    def make_log_event(log_id: int) -> dict:
        return {
            "log_id": log_id,
            "logged_at": timestamp_at(30 * rng.randrange(12)) + pick([0, 0, 1]) * _TICK,
            "report_month": pick(
                [date(2025, 2, 1), date(2025, 3, 1), date(2025, 3, 20)]
            ),
            "recipient_type": pick(["manager", "sales_rep"]),
            "recipient_email": pick(_ADDRESSES + ["pat@example.com"] * 8),
            "event_kind": pick(
                ["queued", "queued", "failed", "failed", "failed", "sent", "held"]
            ),
            "error_text": pick(
                [None, "", ": no class", " BUSY : 1", "busy", "Full <1>: a: b\nc"]
            ),
        }

    def make_correction(change_id: int) -> dict:
        op = pick(["upsert", "upsert", "delete", "review", None])
        metadata = {
            "change_id": change_id,
            "changed_at": timestamp_at(pick([0, 1, 2])),
            "op": op,
        }
        return metadata | {"row_id": 3 * rng.randrange(-30, 30)} | make_sheet_row()

    sheet_rows = [make_sheet_row() for _ in range(300)]
    lines = [
        {"row_id": 3 * n - 30} | row
        for n, row in enumerate(with_duplicates(sheet_rows))
    ]
    return {
        "pricing_lines": rng.sample(lines, len(lines)),
        "monthly_extracts": [
            {"extract_row_id": n, "report_month": pick(_MONTHS)} | make_sheet_row()
            for n in range(600)
        ],
        "line_updates": with_duplicates([make_correction(n) for n in range(120)]),
        "invoice_lines": with_duplicates([make_invoice_line(n) for n in range(800)]),
        "send_log": with_duplicates([make_log_event(n) for n in range(200)]),
        "csv_lines": [
            {"file_id": file_id, "line_no": line_no, "line_text": text}
            for file_id, file_lines in enumerate(_CSV_FILES)
            for line_no, text in enumerate(file_lines, 1)
        ]
        + [{"file_id": 99, "line_no": 2, "line_text": "no,header"}],
        "recipient_exclusions": [
            {"list_name": list_name, "entry_text": entry}
            for list_name, entry in [
                ("name", "ÜNAL, ZOË"),
                ("name", "ünal, zoë"),
                ("name", None),
                ("name", "kim@example.com"),
                ("email", "SAM@example.com"),
                ("email", "jo@example.com "),
                (None, "max@example.com"),
            ]
        ],
    }
