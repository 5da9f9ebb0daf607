"""Schemas and constraints for the bank's tables. The library never infers input schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
MONEY = DecimalType(12, 2)
RATE = DecimalType(5, 2)
DATE = DateType()
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A core table definition. The first column is the primary key; a foreign key shares the parent key's name.

    `control_column` is summed to produce the control total used to reconcile the table with a copy.
    """

    name: str
    columns: dict[str, DataType]
    control_column: str
    parent: TableSpec | None = None
    not_null: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    listed_values: dict[str, tuple[str, ...]] = field(default_factory=dict)
    defaults: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return build_schema(**self.columns)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def required(self) -> tuple[str, ...]:
        return (self.key, *self.not_null)

    @property
    def lineage(self) -> tuple[TableSpec, ...]:
        """This table's dependencies in load order, followed by the table itself."""
        return (*self.parent.lineage, self) if self.parent else (self,)


# Transaction types, grouped by the expected sign of their amounts.
DEBIT_TYPES = ("purchase", "transfer", "withdrawal")
CREDIT_TYPES = ("payment", "deposit")

CUSTOMERS = TableSpec(
    "customers",
    dict(customer_id=ID, full_name=TEXT, region=TEXT, income=MONEY, signup_date=DATE),
    control_column="income",
    max_lengths={"full_name": 100, "region": 50},
)
ACCOUNTS = TableSpec(
    "accounts",
    dict(
        account_id=ID,
        customer_id=ID,
        account_type=TEXT,
        credit_limit=MONEY,
        opened_date=DATE,
    ),
    control_column="credit_limit",
    parent=CUSTOMERS,
    not_null=("account_type",),
    listed_values={"account_type": ("checking", "savings", "credit")},
)
TRANSACTIONS = TableSpec(
    "transactions",
    dict(
        transaction_id=ID,
        account_id=ID,
        transaction_date=TIME,
        amount=MONEY,
        merchant_category=TEXT,
        transaction_type=TEXT,
    ),
    control_column="amount",
    parent=ACCOUNTS,
    max_lengths={"merchant_category": 50},
    listed_values={"transaction_type": DEBIT_TYPES + CREDIT_TYPES},
)
LOANS = TableSpec(
    "loans",
    dict(
        loan_id=ID,
        customer_id=ID,
        loan_amount=MONEY,
        interest_rate=RATE,
        issue_date=DATE,
        due_date=DATE,
        status=TEXT,
    ),
    control_column="loan_amount",
    parent=CUSTOMERS,
    listed_values={"status": ("current", "paid", "defaulted")},
    defaults={"status": "current"},
)

# In load order: parents before children.
BANK_TABLES = (CUSTOMERS, ACCOUNTS, TRANSACTIONS, LOANS)

FEED = build_schema(**TRANSACTIONS.columns, posted_at=TIME)
CORRECTIONS = build_schema(
    correction_id=ID, corrected_at=TIME, is_void=BooleanType(), **TRANSACTIONS.columns
)
CUSTOMER_UPDATES = build_schema(update_id=ID, updated_at=TIME, **CUSTOMERS.columns)
NEW_LOANS = build_schema(
    loan_id=ID,
    customer_id=ID,
    loan_amount=MONEY,
    interest_rate=RATE,
    issue_date=DATE,
    term_months=IntegerType(),
)
FRAUD_REVIEWS = build_schema(
    review_id=ID, transaction_id=ID, reviewed_at=TIME, is_fraud=BooleanType()
)
LANDING_LINES = build_schema(file_name=TEXT, line_no=ID, raw_line=TEXT)
