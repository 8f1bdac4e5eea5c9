"""A tiny dataset in which nearly every row is odd. All names, numbers and corrupted lines are made up for the tests."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loadbay import SALES
from loadbay.plans.feeds import AFFILIATES, BILLING, ROSTER
from loadbay.sources.dataset import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    columns = [
        definition.replace("`", "").split(" ")
        for definition in SCHEMAS[name].split(", ")
    ]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_dataset(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all tables of a dataset, with their rows reversed; tables that are not given are empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, [])[::-1])
    return str(folder)


def make_sale(day: str | None, member: str | None, fee: str | None, **others) -> tuple:
    usual = {
        "clubno": "004",
        "transtype": "NEW",
        "agentid": "A1",
        "officeno": "01",
        "arindicator": "Y",
    }
    given = {
        "transactiondate": day and date.fromisoformat(day),
        "memberno": member,
        "adminfee": fee and Decimal(fee),
    }
    return tuple((usual | given | others).get(name) for name in SALES.names)


def record(
    day: str, member: str, fee: str, headers: list[str] = SALES.headers, **others: str
) -> str:
    values = {
        "TRAN DATE": day,
        "MEMBER #": member,
        "ADMIN FEE": fee,
        "CLUB NO": "004",
        "TRANS": "NEW",
        **others,
    }
    return ",".join(values.get(header, "") for header in headers)


def make_fixed_width_line(names: tuple[str, ...] | list[str], **values: str) -> str:
    """A line in which every field is 12 characters wide."""
    return "".join(values.get(name, "").ljust(12) for name in names)


def make_uniform_layout(names: tuple[str, ...] | list[str]) -> list[tuple]:
    return [
        (f" {12 * place + 1:04d} ", str(12 * place + 12), name)
        for place, name in enumerate(names)
    ][::-1]


def member(number: str, prior: str = "", **values: str) -> str:
    return make_fixed_width_line(
        ROSTER.fields,
        **{"member_no": number, "club_no": "004", "prior_member_no": prior, **values},
    )


def make_account_line(number: str, balance: str, plan: str = "BASIC") -> str:
    return make_fixed_width_line(
        BILLING.fields, account_no=number, balance=balance, plan_code=plan
    )


def job(
    name: str,
    layout: str | None = None,
    root: str = "raw",
    database: str | None = "club",
) -> tuple:
    kind = "fixed_width" if layout else "monthly_extract"
    return (
        name,
        kind,
        "lake",
        database,
        root,
        layout and f"feeds/{name}",
        layout and f"layouts/{layout}.csv",
    )


JOBS = [
    job("member_roster", "roster", root="\t raw// "),
    job("member_billing", "billing"),
    job("affiliate_members", "affiliates"),
    job("club_sales", "sales"),
    job("co%de_s[1]", "codes"),
    job("Codes", "codes"),
    job("codes", "codes"),
    job("2026", "codes", root="raw/member_roster"),
    job("broken", "broken"),
    job("no_layout", "nowhere"),
    job("no_database", "codes", database=""),
    job("member_trans"),
    job("trans_backlog"),
    job("late", root="raw/trans_backlog"),
    job("blank_trans"),
    job("empty_trans"),
    job("twice_trans"),
    job("nothing_trans", database=None),
]

LAYOUTS = {
    "roster": make_uniform_layout(ROSTER.fields),
    "member_roster_slim": make_uniform_layout(
        (
            "issuing_club",
            "member_serial",
            "postal_area",
            "join_year",
            "status_code",
            "plan_name",
            "consent_code",
        )
    ),
    "billing": make_uniform_layout(BILLING.fields),
    "affiliates": make_uniform_layout(AFFILIATES.fields),
    "sales": make_uniform_layout(SALES.sourced_names),
    "codes": [
        ("2", "4", "value"),
        ("2", "3", " a.`b` "),
        ("7", "8", "line_text"),
        ("9", "10", "größe, {x}"),
    ],
    "broken": [
        ("1", "5", "Äb"),
        ("4", "9", "äB"),
        ("0", "3", "zero"),
        ("9", "8", "reversed"),
        ("\t12", "13", "tab"),
        ("14\n", "15", "line feed"),
        ("1234567890", "1", "long"),
        ("١", "2", "other digits"),
        ("20", "999999999", ""),
        (None, None, None),
    ],
}

HEADER = ",".join(SALES.headers)
REVERSED_HEADERS = SALES.headers[::-1]

EDGE_CASE_DATES = [
    *(
        "2026-1-5",
        "2026-01",
        "2026",
        '" 2026-01-05 "',
        "2026-01-05T10",
        "2026-01-05 any",
        "2026-02-30",
        "2026-01-",
    ),
    *(
        "2026-01 10",
        "01/31/2026",
        "31.1.2026",
        "20260131",
        "13/01/2026",
        "00000101",
        "٢٠٢٦",
        "\x7f2026",
    ),
    *("0987-6-5", ""),
]
EDGE_CASE_FEES = [
    *(
        "1.005",
        "-1.005",
        "+1e3",
        ".5",
        "7.",
        '" 7 "',
        "$5.00",
        '"1,234.505"',
        "(5.00)",
        "5-",
        '"12,34"',
        "-$5",
        "NaN",
    ),
    *("99999999999999999", "9999999999999999.995", "٥", "1e-9", ""),
]

# Each file with the day of January 2026 on which it arrived, and its lines.
FIXED_WIDTH_FILES = {
    "raw/member_roster/2026/.Roster.TxT": (
        1,
        [
            *(member(f"chain{place}", f"chain{place - 1}") for place in range(11)),
            *(
                member("fork", "chain3"),
                member("self", "self"),
                member("tail", "loop1"),
            ),
            *(
                member("loop1", "loop2"),
                member("loop2", "loop3"),
                member("loop3", "loop1"),
            ),
            *(
                member("m1", "chain1"),
                member("m1", club_no="017"),
                member("m2", club_no=""),
                member("m3"),
            ),
            member(
                "odd",
                last_name="\tTab\t",
                first_name="\xa0é😀",
                join_date="2026-2-30",
                annual_dues="$5",
            ),
            member(
                "fine", join_date="\t2026-1-5", expiry_date="2026", annual_dues="1.005"
            ),
            member("", expiry_date="soon"),
            *("", "", "   ", "\t", "cut", member("long") + "x" * 3000),
        ],
    ),
    "raw/member_roster/": (1, []),
    "raw/member_roster/roster.txt\n": (1, ["not a candidate"]),
    "RAW/member_roster/other.txt": (1, ["not a candidate"]),
    "raw/member_billing/z.txt": (
        1,
        [
            make_account_line("a", "1"),
            make_account_line("b", "1"),
            make_account_line("b", "2"),
            make_account_line("c", "1"),
            "",
        ],
    ),
    "raw/member_billing/b.txt": (
        2,
        [
            make_account_line("a", "1"),
            make_account_line("b", "", "PLUS"),
            make_account_line("", "9"),
            "d",
        ],
    ),
    "raw/member_billing/c.txt": (
        2,
        [
            make_account_line("a", "1"),
            make_account_line("b", "2"),
            make_account_line("c", "1"),
        ],
    ),
    "raw/member_billing/_empty.txt": (3, []),
    "raw/member_billing/a.txt": (
        4,
        [
            make_account_line("a", "1"),
            make_account_line("é", "5"),
            make_account_line("é", "5"),
            "",
        ],
    ),
    "raw/affiliate_members/é.txt": (
        1,
        ["12345678901é" + "x" * 40, "1" + "😀" * 14, "plain".ljust(30) + "end", ""],
    ),
    "raw/club_sales/sales.txt": (
        1,
        [
            *[
                make_fixed_width_line(
                    SALES.sourced_names,
                    clubname="Stüñ",
                    transactiondate="2025-12-1",
                    adminfee=" .5",
                )
            ]
            * 2,
            *(
                make_fixed_width_line(
                    SALES.sourced_names, transactiondate="1/9/2026", adminfee="free"
                ),
                "",
                "    ",
                "\t",
            ),
        ],
    ),
    "raw/co%de_s[1]/codes.txt": (
        1,
        [" abc  de", "xabc", " abc x", " ábc  defg", " abc  defg  ", " abc  defg h"],
    ),
    "raw/coXdeXs1/codes.txt": (1, ["not a candidate"]),
    "raw/Codes/codes.txt": (1, [" UPPER"]),
    "raw/codes/codes.txt": (1, []),
    "raw/broken/broken.txt": (1, ["anything"]),
    "raw/no_layout/a.txt": (1, ["anything"]),
    "raw/no_database/a.txt": (1, [" abc"]),
    "loose.txt": (1, ["not in any folder"]),
}

EXTRACT_FILES = {
    "raw/member_trans/sales.G0875V00": (
        9,
        [
            *[" \t"] * 120,
            " , ".join(SALES.headers) + " , ",
            " , ".join(SALES.headers) + " , ",
            *(
                record(day, "m1", fee) + ","
                for day, fee in zip(EDGE_CASE_DATES, EDGE_CASE_FEES, strict=True)
            ),
            *[
                record(
                    "2025-11-03", "m2", "", GROUP='" a, \\"b\\" "', ROLE='x"y', JOB='""'
                )
                + ",spare"
            ]
            * 2,
            *(
                record("2025-10-03", "short", "1"),
                record("2025-10-04", "long", "1") + ",,more",
            ),
            *(
                'a,"broken, off ',
                'rest",b',
                'a, "',
                '"a,"',
                '"',
                ",,,",
                "",
                "#x",
                "\xa0",
            ),
            *(record("2025-10-05", "split", "1", ROLE='"up, \\"\nstairs"') + ",").split(
                "\n"
            ),
            *(
                record("2025-10-06", "split twice", "1", ROLE='"up\n\nstairs"') + ","
            ).split("\n"),
        ],
    ),
    "raw/member_trans/old.g0875v00": (1, [HEADER, record("2025-10-01", "stray", "x")]),
    "raw/trans_backlog/z.G0875V00": (
        1,
        [
            HEADER,
            record("2025-12-20", "", "1"),
            record("2025-12-02", "m1", "1"),
            record("", "m1", "2"),
        ],
    ),
    "raw/trans_backlog/b.G0875V00": (
        2,
        [
            ",".join(f'"{name.title()}"' for name in REVERSED_HEADERS),
            *(
                record("2025-12-02", "m1", "3", REVERSED_HEADERS),
                record("2025-11-30", "m1", "$1", REVERSED_HEADERS),
            ),
            *[record("2025-12-03", "m2", "4", REVERSED_HEADERS)] * 2,
        ],
    ),
    "raw/trans_backlog/late/c.G0875V00": (
        2,
        [
            *(
                HEADER + ",extra",
                record("2025-12-03", "m2", "5"),
                record("2025-12-20", "m3", "5"),
            ),
            *(
                record("2025-12-04", "m2", "5", TRANS=""),
                record("2026-02-01", "m2", ""),
                record("", "m1", "2"),
            ),
        ],
    ),
    "raw/trans_backlog/narrow.G0875V00": (
        3,
        [",".join(SALES.headers[:-1]), record("2025-12-01", "m9", "1")],
    ),
    "raw/trans_backlog/renamed.G0875V00": (
        3,
        ["," + HEADER, record("2025-12-01", "m9", "1")],
    ),
    "raw/trans_backlog/header.G0875V00": (4, [HEADER, ""]),
    "raw/trans_backlog/empty.G0875V00": (5, []),
    "raw/blank_trans/a.G0875V00": (1, ["", "  "]),
    "raw/empty_trans/a.G0875V00": (1, []),
    "raw/twice_trans/a.G0875V00": (
        1,
        [HEADER + ",job", record("2025-12-01", "m9", "1")],
    ),
}

FILES = FIXED_WIDTH_FILES | EXTRACT_FILES
FILE_IDS = {key: 5_000_000_000 - 7 * place for place, key in enumerate(FILES)}
ALL_NULL_ROW = (None,) * len(SALES.names)

BASE = [
    *[make_sale("2025-12-02", "m1", "1.00")] * 3,
    make_sale("2025-12-02", "m1", "1.00", extract_t=datetime(2025, 3, 9, 2, 30)),
    *(
        make_sale("2025-12-03", "m1", None, clubno=None),
        make_sale("2025-12-04", "M1", "-0.50", transtype="nEw", clubno="017"),
    ),
    *(
        make_sale("2025-11-01", "m2", "9999999999999999.99", officeno=office)
        for office in ("02", "01", "02")
    ),
    *(
        make_sale("2025-10-01", "m3", "2.00", officeno="03"),
        make_sale("2025-10-01", "m3", "2.00", transtype=None),
    ),
    *(
        make_sale("2024-12-01", None, "3.00", agentid=name, arindicator="?")
        for name in ("b", "B", "é", "😀", "￿", "", "a")
    ),
    *(
        make_sale("1900-01-01", "", "1.00", officename=" pad "),
        make_sale("2099-12-31", "m4", "1.00", arindicator="n"),
    ),
    *(
        make_sale("0987-06-05", "m4", "1.00"),
        make_sale(None, "m5", "4.00"),
        make_sale(None, "m5", "4.00"),
        ALL_NULL_ROW,
        ALL_NULL_ROW,
    ),
]

STAGED = [
    *[make_sale("2025-12-02", "m1", "1.00")] * 2,
    *(
        make_sale("2025-12-03", "m1", "2.00", clubno=None),
        make_sale("2025-11-02", "m2", None),
    ),
    *(
        make_sale("2025-10-01", "m3", "2.00", officeno="03"),
        make_sale("2025-10-01", "m3", "2.00", transtype=None),
    ),
    *(
        make_sale("2026-01-01", None, "5.00"),
        make_sale(None, "m5", "4.00"),
        ALL_NULL_ROW,
    ),
    *(
        make_sale("2026-01-02", "m6", fee, transtype="nEw", officeno="1")
        for fee in ("10.00", "-10.01")
    ),
]

# The night in which clocks on the American west coast skip from two to three.
BASE_TIME = datetime(2025, 3, 9)
DONE = "Job completed successfully"
BROKE = "Job failed: no disk\nTraceback"

# Each table's runs as seconds from that midnight.
RUNS = {
    "a_b": {
        -90_000: BROKE,
        -30: BROKE,
        3569: BROKE,
        7169: BROKE,
        9000: BROKE,
        9001: "SKIPPED: ",
        300_000: DONE,
    },
    "A_b": {
        -60: DONE,
        5000: DONE,
        5001: BROKE,
        5002: DONE + "\n",
        5003: "Job failed: \r\nx",
        9000: DONE,
        9500: BROKE,
    },
    "never_20250101": {0: "", 1: "skipped: no", 2: "SKIPPED: a: b\nc"},
}
DELIVERIES = {
    "A-b": {
        60: "same",
        4879: "same",
        9120: "other",
        86_400: "",
        172_800: "",
        432_000: "same",
        864_000: "last",
    },
    "A.b": {9000: "same"},
    "a_b": {300_121: "same"},
}

MALFORMED_LOG_NAMES = (
    *(
        "",
        "a_20250230_000000.txt",
        "a_20250101_240000.txt",
        "a_20250101_000060.txt",
        "_20250101_000000.txt",
    ),
    *("a-b_20250101_000000.txt", "a_20250101_000000.txt\n", "x/a_20250101_000000.txt"),
)
MALFORMED_ARCHIVE_KEYS = (
    *(
        "a/b_2025-01-01_00-00-00_f",
        "a/a_2025-02-30_00-00-00_f",
        "a/a_2025-01-01_00-00-00_",
    ),
    *("a/a_2025-01-01_00-00-00_f/g", "a.c/abc_2025-01-01_00-00-00_f"),
)


def log(table: str, second: int, message: str) -> tuple:
    return (
        f"glue_logs/{table}_{BASE_TIME + timedelta(seconds=second):%Y%m%d_%H%M%S}.txt",
        BASE_TIME,
        message,
    )


def entry(table: str, second: int, tag: str) -> tuple:
    return (
        f"raw_archive/{table}/{table}_{BASE_TIME + timedelta(seconds=second):%Y-%m-%d_%H-%M-%S}_f.txt",
        1,
        BASE_TIME,
        tag,
    )


LOGS = [
    *(
        log(table, second, message)
        for table, runs in RUNS.items()
        for second, message in runs.items()
    ),
    *((f"glue_logs/{name}", BASE_TIME, BROKE) for name in MALFORMED_LOG_NAMES),
]

ARCHIVE = [
    *(
        entry(table, second, tag)
        for table, deliveries in DELIVERIES.items()
        for second, tag in deliveries.items()
    ),
    (
        "_archive/A-b/A-b_2025-03-09_00-01-00_2025-03-09_00-00-00_\n",
        0,
        BASE_TIME,
        "same",
    ),
    (
        "x/y_archive/codes/codes_2025-01-01_00-00-00_codes.txt",
        0,
        BASE_TIME,
        "raw/codes/codes.txt",
    ),
    ("raw_archive/Codes/Codes_2025-01-01_00-00-00_codes.txt", 0, BASE_TIME, "older"),
    (
        "raw_archive/Codes/Codes_2025-01-02_00-00-00_renamed.txt",
        0,
        BASE_TIME,
        "raw/Codes/codes.txt",
    ),
    *(
        (f"raw_archive/{name}", 0, BASE_TIME, "stray")
        for name in MALFORMED_ARCHIVE_KEYS
    ),
]


def make_line_rows(files: dict[str, tuple[int, list[str]]]) -> list[tuple]:
    """Line rows whose numbers start below zero and have gaps."""
    return [
        (FILE_IDS[key], 3 * at - 4, text)
        for key, (_, lines) in files.items()
        for at, text in enumerate(lines)
    ]


EDGE_TABLES = {
    "load_jobs": JOBS,
    "landing_files": [
        (FILE_IDS[key], key, datetime(2026, 1, day, 3), key)
        for key, (day, _) in FILES.items()
    ],
    "layout_fields": [
        (f"layouts/{name}.csv", place, *row)
        for name, rows in LAYOUTS.items()
        for place, row in enumerate(rows)
    ],
    "fixed_lines": make_line_rows(FIXED_WIDTH_FILES),
    "extract_lines": make_line_rows(EXTRACT_FILES),
    "member_trans": BASE,
    "staged_trans": STAGED,
    "run_logs": LOGS,
    "archive_files": ARCHIVE,
}
