"""A small bank dataset of edge cases: skewed keys, large groups of ties, nulls, extreme amounts and boundary values.

All names and corrupted CSV lines are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse import schemas

INPUT_SCHEMAS = {
    **{f"bank_{table.name}": table.schema for table in schemas.BANK_TABLES},
    "landing_lines": schemas.LANDING_LINES,
    "txn_feed": schemas.FEED,
    "txn_corrections": schemas.CORRECTIONS,
    "customer_updates": schemas.CUSTOMER_UPDATES,
    "new_loans": schemas.NEW_LOANS,
    "fraud_reviews": schemas.FRAUD_REVIEWS,
}

MAX_AMOUNT = Decimal("9999999999.99")
NAMES = [
    "Ana",
    'Bo "Bee" Ray',
    "Cy, Jr.",
    " padded ",
    "back\\slash\\",
    "",
    "two\nlines",
    "cr\r\nlf",
    "名前",
    None,
]
REGIONS = ["Hill"] * 6 + [
    "V\u00e9ra",
    "Ve\u0301ra",
    "VERA",
    " Hill",
    "hill ",
    "Lake",
    "",
    "  ",
    None,
]
INCOMES = [
    "-5",
    "0",
    "0.99",
    "1",
    "39999.99",
    "40000",
    "80000",
    "80000.50",
    "80001",
    "120000",
    "120000.01",
]
CATEGORIES = ["food"] * 4 + ["fuel", "toys", "Food", "food ", "", 'a, "b"', None]
TYPES = ["purchase"] * 5 + [
    "transfer",
    "withdrawal",
    "payment",
    "deposit",
    "Purchase",
    None,
]
# Timestamps around the DST transitions in the test time zone, and around month and year boundaries.
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 1, 50),
    datetime(2024, 3, 10, 2, 45),
    datetime(2024, 11, 3, 0, 55),
    datetime(2024, 2, 29, 23, 44),
    datetime(2024, 12, 31, 23, 59, 59),
    datetime(2025, 6, 30, 23, 45),
    datetime(2025, 9, 1, 4, 44),
]
GAP_SECONDS = [
    0,
    0,
    0.000001,
    1,
    59,
    60,
    359,
    360,
    899,
    900,
    900.000001,
    901,
    959,
    959.999999,
    960,
    1859,
    1860,
]
EDGE_CASE_TEXTS = [
    "",
    '""',
    "\\N",
    '"\\N"',
    "\\n",
    " ",
    "abc",
    'a"b',
    '"open',
    '"a"b',
    '"a""',
    "1,2",
    '"1,2"',
]
LONG_TEXTS = ["é" * 51, "𝄞" * 101]
EDGE_CASE_NUMBERS = [
    "007",
    "+7",
    "-7",
    "7 ",
    "７",
    "1" * 19,
    "1e3",
    ".5",
    "5.",
    "1.234",
    "1" * 11,
    "1000.0",
    "-0.0",
]
EDGE_CASE_DATES = ["2023-02-29", "2024-02-29", "2024-2-9", "0000-01-01", "1582-10-10"]
EDGE_CASE_TIMES = [
    "2024-03-10 02:30:00",
    "2024-01-01T00:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 23:59:60",
]
EDGE_CASE_WORDS = ["CREDIT", "Paid", "paid\r", "DEPOSIT", "loan", "\ufeff1", "a\rb"]
EDGE_CASE_FIELDS = [
    *EDGE_CASE_TEXTS,
    *LONG_TEXTS,
    *EDGE_CASE_NUMBERS,
    '"12.5"',
    *EDGE_CASE_DATES,
    *EDGE_CASE_TIMES,
    *EDGE_CASE_WORDS,
]


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write every input table to `folder` as Parquet and return the path. Tables not provided are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


class EdgeCaseBank:
    """Seeded test data generator. Foreign keys are skewed so that about a third of the rows reference key 1."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        ledger = [
            self.transaction(2**33 + i) for i in range(2400)
        ] + self.sigma_boundaries()
        self.random.shuffle(ledger)
        feed = [
            self.posted(row)
            for row in ledger[:30] + [self.transaction(2**34 + i) for i in range(700)]
        ]
        return {
            "bank_customers": [self.customer(i) for i in range(1, 61)],
            "bank_accounts": [
                (1, 1, "credit", Decimal(500), None),
                *(self.account(i) for i in range(2, 91)),
            ],
            "bank_transactions": ledger,
            "bank_loans": [self.loan(i) for i in range(1, 151)],
            "txn_feed": self.with_copies(feed),
            "txn_corrections": self.with_copies(
                [self.correction(i) for i in range(300)]
            ),
            "customer_updates": self.with_copies(
                [(i, self.moment(), *self.customer(self.key(70))) for i in range(200)]
            ),
            "new_loans": self.with_copies(
                [
                    (
                        *self.loan(i)[:5],
                        self.pick([None, -1, 0, 1, 12, 600, 601, 2**31 - 1]),
                    )
                    for i in range(140, 190)
                ]
            ),
            "fraud_reviews": [self.review(i, ledger, feed) for i in range(900)],
            "landing_lines": self.landing_lines(),
        }

    def pick(self, options: list):
        return self.random.choice(options)

    def maybe(self, value, null_probability: float = 0.06):
        return None if self.random.random() < null_probability else value

    def key(self, max_key: int) -> int:
        return 1 if self.random.random() < 1 / 3 else self.random.randint(2, max_key)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = (
            rows
            + self.random.sample(rows, len(rows) // 5)
            + rows[-1:] * (len(rows) // 2)
        )
        return self.random.sample(rows, len(rows))

    def money(self, max_amount: int) -> Decimal:
        return Decimal(self.random.randint(1, 100 * max_amount)) / 100

    def day(self) -> date:
        return date(2024, 1, 1) + timedelta(self.random.randint(0, 640))

    def moment(self) -> datetime:
        draw = self.random.random()
        if draw < 0.15:
            return EDGE_CASE_TIMESTAMPS[1]
        if draw < 0.6:
            return (
                self.pick(EDGE_CASE_TIMESTAMPS)
                + timedelta(seconds=self.pick(GAP_SECONDS))
                + timedelta(seconds=self.pick(GAP_SECONDS))
            )
        return datetime(2024, 1, 1) + timedelta(
            seconds=self.random.randrange(640 * 86400)
        )

    def customer(self, customer_id: int) -> tuple:
        income = self.maybe(
            self.pick([Decimal(self.pick(INCOMES)), self.money(200_000)])
        )
        return (
            customer_id,
            self.pick(NAMES),
            self.pick(REGIONS),
            income,
            self.maybe(self.day()),
        )

    def account(self, account_id: int) -> tuple:
        credit_limit = self.pick(
            [
                None,
                Decimal(0),
                Decimal(-100),
                Decimal("0.01"),
                Decimal(1000),
                self.money(2000),
            ]
        )
        account_type = self.pick(["checking", "savings", "credit", "credit"])
        return (
            account_id,
            self.maybe(self.key(64)),
            account_type,
            credit_limit,
            self.maybe(self.day()),
        )

    def transaction(self, transaction_id: int) -> tuple:
        account_id = self.maybe(self.key(96))
        abs_amount = self.pick(
            [
                self.money(100),
                self.money(100),
                Decimal(100),
                self.money(10 ** self.random.randint(0, 3)),
            ]
        )
        if account_id in (7, 8) and self.random.random() < 0.6:
            abs_amount = MAX_AMOUNT - self.money(1)
        amount = self.maybe(
            abs_amount
            * self.pick([-1, 1] if account_id == 1 else [-1, -1, -1, -1, 0, 1])
        )
        return (
            transaction_id,
            account_id,
            self.maybe(self.moment()),
            amount,
            self.pick(CATEGORIES),
            self.pick(TYPES),
        )

    def sigma_boundaries(self) -> list[tuple]:
        """Generate debits at the three-sigma outlier threshold.

        With nine equal debits, a tenth is exactly three standard deviations from the mean. With ten, an eleventh
        is just beyond that.
        """
        rows = []
        for baseline, outlier in [
            ("-10.10", "-1000.07"),
            (-MAX_AMOUNT, -MAX_AMOUNT + Decimal("0.01")),
            (-MAX_AMOUNT, "-0.01"),
        ]:
            for baseline_count in (9, 10):
                account_id = 1000 + len(rows)
                for amount in [baseline] * baseline_count + [outlier]:
                    rows.append(
                        (
                            len(rows),
                            account_id,
                            self.moment(),
                            Decimal(amount),
                            "toys",
                            "purchase",
                        )
                    )
        return rows

    def loan(self, loan_id: int) -> tuple:
        issue_date = self.pick(
            [
                self.day(),
                self.pick(EDGE_CASE_TIMESTAMPS).date()
                + timedelta(self.pick([0, 1, 90, 91])),
            ]
        )
        due_date = issue_date + timedelta(
            self.pick([-30, 29, 30, 61, 360, 1800, 18029, 18030])
        )
        amount = self.pick(
            [
                Decimal(0),
                Decimal("0.07"),
                Decimal("100.50"),
                MAX_AMOUNT,
                self.money(50_000),
            ]
        )
        rate = self.pick(
            [Decimal(-1), Decimal(0), Decimal(12), Decimal("999.99"), self.money(25)]
        )
        values = (
            self.key(64),
            amount,
            rate,
            issue_date,
            due_date,
            self.pick(["current", "paid", "defaulted", "Defaulted"]),
        )
        return loan_id, *map(self.maybe, values)

    def posted(self, row: tuple) -> tuple:
        delay_seconds = self.pick(
            [0, 5, 5, 3600, 70_000, 86_400, 86_400.000001, -86_400, -86_401, 9_000_000]
        )
        return *row, (row[2] or self.moment()) + timedelta(seconds=delay_seconds)

    def correction(self, correction_id: int) -> tuple:
        corrected_row = self.transaction(2**33 + 2300 + self.key(150))
        return (
            correction_id,
            self.pick(EDGE_CASE_TIMESTAMPS),
            self.random.random() < 0.3,
            *corrected_row,
        )

    def review(self, review_id: int, ledger: list[tuple], feed: list[tuple]) -> tuple:
        feed_row = feed[self.key(len(feed) - 1)]
        delay = timedelta(
            seconds=self.pick(
                [-1, 0, 3599, 3600, 400_000, 604_800, 604_800.000001, 606_000]
            )
        )
        transaction_id = self.pick([feed_row[0], self.pick(ledger)[0]])
        return (
            review_id,
            transaction_id,
            feed_row[-1] + delay,
            self.random.random() < 0.4,
        )

    def landing_lines(self) -> list[tuple]:
        row_factories = dict(
            customers=self.customer,
            accounts=self.account,
            transactions=self.transaction,
            loans=self.loan,
        )
        files = {}
        for folder in ("north", "Süd+Ost/a b%20", "_north_2"):
            for table_name, make_row in row_factories.items():
                keys = [
                    self.key(400 if table_name == "transactions" else 90)
                    for _ in range(260)
                ]
                files[f"{folder}/{table_name}.csv"] = [
                    self.corrupted(make_row(key)) for key in keys
                ]
        files |= {
            "clean/customers.csv": [
                '901,"A ""B"", C",Hill,1.5,2020-01-01\r',
                "",
                "\r",
                "902,,,,",
            ],
            "clean/accounts.csv": ["901,0902,CREDIT,,", "902,,savings,\\N,"],
            "clean/transactions.csv": ["901,901,2024-03-10 02:30:00,-1,,"],
            "clean/loans.csv": [],
            "late_fault/customers.csv": ["903,,,,"],
            "late_fault/transactions.csv": ["903,,,,,", "904,,,,,", "0903,,,,,", "x"],
            "late_fault/loans.csv": ["903,903,,,,,"],
            "no_parents/loans.csv": ["904,,,,,,", "905,901,,,,,"],
            "north/notes.txt": ["1,,,,"],
            "north/old_customers.csv": ["1,,,,"],
            "customers.csv": ["1,,,,"],
        }
        numbered_lines = [
            (file_name, line_no, line)
            for file_name, lines in files.items()
            for line_no, line in enumerate(["\ufeffa,header\r", *lines], start=1)
        ]
        lines_with_gaps = [
            ("gaps/transactions.csv", 3, "\ufeff950,,,,,"),
            ("gaps/transactions.csv", 9, "951,,,2,,"),
        ]
        return self.random.sample(
            numbered_lines + lines_with_gaps, len(numbered_lines) + len(lines_with_gaps)
        )

    def corrupted(self, row: tuple) -> str:
        texts = [
            "" if value is None else str(value).replace("\n", " ") for value in row
        ]
        needs_quotes = [
            set(text) & set(',"') or self.random.random() < 0.1 for text in texts
        ]
        fields = [
            '"' + text.replace('"', '""') + '"' if quote else text
            for text, quote in zip(texts, needs_quotes)
        ]
        while self.random.random() < 0.4:
            fields[self.random.randrange(len(fields))] = self.pick(EDGE_CASE_FIELDS)
        return ",".join(fields) + self.pick(
            ["", "\r", "\r", "\r", "", "\r", "", "\r\r"]
        )
