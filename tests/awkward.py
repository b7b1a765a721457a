"""Small edge-case test tables. All data, including the corrupted text, is synthetic."""

import random

from ledgerhound.sources.tables import (
    ALERTS,
    EXPORTS,
    LEDGER,
    LEDGER_COLUMNS,
    RATES,
    WATCHLIST,
)
from tests.support import make_transfer

ACCOUNTS = [*"abcdefghijklmn", "A", "a ", "", "é", "～", "\U0001f600", 'q"uo,te', None]
TYPES = ["01"] * 6 + ["02", "02", "2", "1.9", "100", "UNK", "", None]
AMOUNTS = [
    *(
        "10",
        "10",
        "25.50",
        "0.1",
        "0.2",
        "-0.3",
        "0",
        "-0",
        "-40",
        "900",
        "1234.56",
        " 50 ",
        "+3.50",
        ".5",
        "5.",
    ),
    *(
        "2E-2",
        "007",
        "1e12",
        "1e999",
        "1,200",
        "12d",
        "0x1F",
        "NaN",
        "inf",
        "５０",
        "7\n",
        "\t7",
        ".",
        "",
        None,
    ),
]
DAYS = [
    *"1 5 6 7 29 30 31 60 61 90 91 120 220 223 224 229 230 -1 -2.5 17.75 ?".split(),
    None,
]
TIMES = [
    *(
        "0",
        "65959",
        "70000",
        "80000",
        "80001",
        "215959",
        "220000",
        "233000",
        "235959",
        "240000",
        "127500",
        "120060",
    ),
    *(
        "-1",
        "-0.5",
        "3000.9",
        "09:30:00",
        " 6:59:59 ",
        "24:00:00",
        "1:2:3",
        "--:--",
        None,
    ),
]

HEADER = ",".join(LEDGER_COLUMNS)
QUOTED_HEADER = ",".join(f'"{name}"' for name in LEDGER_COLUMNS)


def line(sender: str, receiver: str, amount: str = "10", day: str = "121") -> str:
    return ",".join(make_transfer(sender, receiver, amount, day))


def _random_ledger_rows(count: int) -> list[tuple]:
    random_choice = random.Random(7).choice
    values_by_column = (
        *(
            ACCOUNTS,
            TYPES,
            ACCOUNTS,
            TYPES,
            ["Y", "N", "y", "Y ", None],
            AMOUNTS,
            DAYS,
            TIMES,
        ),
        ["TWD", "TWD", "TWD", "USD", "JPY", "twd", "ZAR", None],
        ["01", "03", "3", "99", "UNK", "unk", "", 'a "long", remark' * 40, None],
    )
    return [tuple(map(random_choice, values_by_column)) for _ in range(count)]


TABLES = {
    LEDGER: [
        *_random_ledger_rows(400),
        *_random_ledger_rows(20),
        (None,) * 10,
        (None,) * 10,
        *(
            make_transfer("cancels", payee, amount)
            for payee, amount in zip("abcd", ("0.1", "0.2", "-0.3", "0"))
        ),
        *(
            make_transfer("refunds", payee, amount)
            for payee, amount in zip("abcd", ("100", "?", "-10", "-20"))
        ),
        make_transfer("a", "owes-one", "-1"),
        make_transfer("owes-one", "a"),
        *[make_transfer("steady", "only-receives", "0.1")] * 7,
        make_transfer("unreadable", "unreadable", "?"),
        make_transfer("no-peer", None),
        make_transfer(
            "untyped", "negative-type", from_acct_type=None, to_acct_type="-1"
        ),
        make_transfer("abroad", "a", from_acct_type="02"),
    ],
    ALERTS: [
        *(
            ("a", "30"),
            ("a", "30"),
            ("a", "75"),
            ("b", "31.5"),
            ("c", "61"),
            ("d", "?"),
            ("e", "100"),
            ("e", None),
        ),
        *(
            ("f", "-3"),
            ("g", "120"),
            ("h", "121"),
            ("abroad", "1"),
            ("only-alerted", "50"),
            (None, "5"),
            (None, None),
        ),
    ],
    WATCHLIST: [
        (2**40, "h"),
        (5, "i"),
        (3, "i"),
        (-1, None),
        (9, None),
        (7, "only-watched"),
        (8, "abroad"),
        (4, ""),
    ],
    RATES: [
        *(
            ("USD", 5, 30.0),
            ("USD", 5, 30.0),
            ("USD", 5, 33.0),
            ("USD", 30, 0.0),
            ("USD", 60, 29.5),
            ("USD", 90, None),
        ),
        *(
            ("JPY", -2, 0.2),
            ("JPY", 31, float("nan")),
            ("JPY", 61, float("inf")),
            ("JPY", None, 9.0),
        ),
        *((None, 1, 2.0), ("TWD", 1, 5.0)),
    ],
    EXPORTS: [
        (
            1,
            "resent.csv",
            121,
            f"{HEADER}\n{line('a', 'gone-again', '90000')}\n{line('only-alerted', 'b')}\n",
        ),
        (2, "spoiled.csv", 121, f"{HEADER}\n{line('c', 'gone-too')}"),
        (
            3,
            "marked.csv",
            122,
            f"\ufeff\r\n{HEADER}\r\n\r\n{line('new', 'a')}\r\n{line('new', 'a')}\r\n \r\nb,01\r\n",
        ),
        (
            4,
            "quoted.csv",
            None,
            f'memo,{QUOTED_HEADER}\n"x, ""y""","""",01,"NA",,"","5,0"\nm,a"b\n"m\n"m"x,a',
        ),
        (
            5,
            "long.csv",
            123,
            f"{HEADER}\n{line('a', 'b')},\n{line('d', 'None', 'n/a', '122.9')}\n,,,,,,,,,",
        ),
        (6, "null.csv", 123, None),
        (7, "blank.csv", 123, "\n\r\n"),
        (8, "header-only.csv", 123, HEADER),
        (9, "twice.csv", 123, f"{HEADER},txn_amt\n{line('a', 'b')},1"),
        (10, "spaced.csv", 123, f" {HEADER}\n{line('a', 'b')}"),
        (
            2**35,
            "resent.csv",
            124,
            "\n".join(
                ",".join(row[::-1])
                for row in (LEDGER_COLUMNS, make_transfer("b", "later"))
            ),
        ),
        (2**36, "spoiled.csv", 124, f'"{HEADER}\n{line("c", "never")}'),
    ],
}
