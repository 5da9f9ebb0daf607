"""The five views that dashboards and analysts read.

A view created from a DataFrame is session-scoped and pinned to the files its tables had at creation time.
These views are defined in SQL instead, so they persist in the catalog and always reflect the current table
contents. They share their business rules with the operators, and the tests check that both return the same rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from tallyhouse.concurrency import map_concurrently
from tallyhouse.functions import bands, clock, fraud_rules, money, sigma
from tallyhouse.schemas import BANK_TABLES
from tallyhouse.sizing import estimate_partition_count
from tallyhouse.sources.bank import Bank, Warehouse


class View(NamedTuple):
    """A SQL view definition.

    `query` refers to the core tables by placeholders such as `{customers}`. `control_column` is summed for
    reconciliation.
    """

    name: str
    control_column: str
    query: str


# Hot accounts are salted to avoid skew: the aggregation that computes their baselines also sets each one's shard
# count. Within a shard the rules are plain window functions, which fully handles unsalted accounts. A time bucket
# (`slot`) is short enough that every debit in it after the first is rapid-fire. So across a hot account's shards,
# each shard's first debit in a bucket only needs to be compared with the other shards' first debits in that bucket
# and with each shard's last debit in the previous bucket.
_MAX_HOT_ACCOUNTS = 4096
_ROWS_PER_SHARD = 500
_MAX_SHARDS = 8192
_TIME_BUCKET_MICROS = fraud_rules.SESSION_GAP_MINUTES * clock.MINUTE
_FLAG_COLUMNS = "transaction_id, account_id, transaction_date, amount, transaction_type"


def _format_moments_sql(template: str) -> str:
    return ", ".join(
        template.format(name=name, value=value) for name, value in sigma.MOMENTS.items()
    )


FRAUD_FLAGS = View(
    "vw_fraud_flags",
    "amount",
    f"""
    WITH busiest AS (
        SELECT account_id, count(*) AS txn_count, least(ceil(count(*) / {_ROWS_PER_SHARD}), {_MAX_SHARDS}) AS shards,
            {_format_moments_sql("sum({value}) AS whole_{name}")}
        FROM {{transactions}}
        WHERE account_id IS NOT NULL
        GROUP BY account_id
        HAVING txn_count > {_ROWS_PER_SHARD}
        ORDER BY txn_count DESC, account_id
        LIMIT {_MAX_HOT_ACCOUNTS}
    ), scattered AS (
        SELECT /*+ BROADCAST(busiest) */ *, pmod(xxhash64(transaction_id), shards) AS shard
        FROM {{transactions}} LEFT JOIN busiest USING (account_id)
        WHERE account_id IS NOT NULL
    ), entries AS (
        SELECT *, if(amount < 0, transaction_date, NULL) AS debit_at,
            if(amount < 0 AND shard IS NOT NULL, {clock.slot_of.sql(_TIME_BUCKET_MICROS)}, NULL) AS slot
        FROM (SELECT /*+ REPARTITION(account_id, shard) */ * FROM scattered)
    ), history AS (
        SELECT {_FLAG_COLUMNS}, slot,
            {_format_moments_sql("coalesce(whole_{name}, sum({value}) OVER whole_shard) AS {name}")},
            (debit_at - lag(debit_at) OVER in_order) div INTERVAL 1 MINUTE AS minutes_since_last,
            slot IS DISTINCT FROM lag(slot) OVER in_order AS opens_slot,
            slot IS NOT NULL AND slot IS DISTINCT FROM lead(slot) OVER in_order AS closes_slot
        FROM entries
        WINDOW in_order AS (PARTITION BY account_id, shard ORDER BY debit_at, transaction_id),
            whole_shard AS (PARTITION BY account_id, shard)
    ), meetings AS (
        SELECT {_FLAG_COLUMNS}, label, is_witness,
            CASE WHEN is_witness THEN slot + {_TIME_BUCKET_MICROS} WHEN opens_slot THEN slot END AS meeting
        FROM (SELECT *, {fraud_rules.dashboard_label.sql()} AS label FROM history)
        LATERAL VIEW explode(if(closes_slot, array(false, true), array(false))) AS is_witness
        WHERE is_witness OR opens_slot OR label IS NOT NULL
    ), seated AS (
        SELECT /*+ REPARTITION(account_id, meeting, apart) */ *, if(meeting IS NULL, transaction_id, NULL) AS apart
        FROM meetings
    ), compared AS (
        SELECT *, (transaction_date - lag(transaction_date) OVER met) div INTERVAL 1 MINUTE AS minutes_since_last
        FROM seated
        WINDOW met AS (PARTITION BY account_id, meeting, apart ORDER BY transaction_date, transaction_id)
    )
    SELECT {_FLAG_COLUMNS}, coalesce(label, '{fraud_rules.RAPID_FIRE}') AS fraud_flag
    FROM compared
    WHERE NOT is_witness AND (label IS NOT NULL OR {fraud_rules.is_rapid_fire.sql()})
    """,
)

CUSTOMER_SEGMENTS = View(
    "vw_customer_segments",
    "total_spend",
    f"""
    WITH per_account AS (
        SELECT account_id, count(*) AS entries, {money.outflow.sql()} AS spent, max(transaction_date) AS latest
        FROM {{transactions}}
        GROUP BY account_id
    ), per_owner AS (
        SELECT customer_id, sum(entries) AS txn_count, {money.total.sql("spent")} AS total_spend,
            max(latest) AS latest
        FROM per_account JOIN {{accounts}} USING (account_id)
        GROUP BY customer_id
    )
    SELECT customer_id, full_name, region, income, {bands.income_tier.sql()} AS income_tier,
        txn_count, total_spend,
        datediff((SELECT max(transaction_date) FROM {{transactions}}), latest) AS days_since_last_txn,
        {bands.frequency_segment.sql()} AS frequency_segment
    FROM per_owner JOIN {{customers}} USING (customer_id)
    """,
)

LOAN_DEFAULT_RATES = View(
    "vw_loan_default_rates",
    "defaulted_loans",
    f"""
    WITH per_borrower AS (
        SELECT customer_id, count(*) AS granted, count_if(status = 'defaulted') AS lost
        FROM {{loans}}
        GROUP BY customer_id
    )
    SELECT region, {bands.income_tier.sql()} AS income_tier,
        sum(granted) AS total_loans, sum(lost) AS defaulted_loans,
        {money.percentage.sql("sum(lost)", "sum(granted)")} AS default_rate_pct
    FROM per_borrower JOIN {{customers}} USING (customer_id)
    GROUP BY ALL
    """,
)

CREDIT_UTILIZATION = View(
    "vw_credit_utilization",
    "amount_owed",
    f"""
    WITH debts AS (SELECT account_id, -sum(amount) AS amount_owed FROM {{transactions}} GROUP BY account_id)
    SELECT account_id, customer_id, credit_limit, amount_owed,
        {money.percentage.sql("amount_owed", "credit_limit", precision=26)} AS utilization_pct,
        {bands.risk_tier.sql("amount_owed")} AS risk_tier
    FROM debts JOIN {{accounts}} USING (account_id)
    WHERE account_type = 'credit' AND amount_owed > 0
    """,
)

MONTHLY_CASH_FLOW = View(
    "vw_monthly_cash_flow",
    "net_cash_flow",
    f"""
    SELECT {clock.month_label.sql(clock.month_of.sql())} AS month,
        {money.inflow.sql()} AS total_inflow, {money.outflow.sql()} AS total_outflow,
        sum(amount) AS net_cash_flow
    FROM {{transactions}}
    GROUP BY {clock.month_of.sql()}
    """,
)

ALL_VIEWS = (
    FRAUD_FLAGS,
    CUSTOMER_SEGMENTS,
    LOAN_DEFAULT_RATES,
    CREDIT_UTILIZATION,
    MONTHLY_CASH_FLOW,
)


def register_views(
    bank: Bank, warehouse: Warehouse, views: Iterable[View] = ALL_VIEWS
) -> None:
    """Create or replace views over a bank's tables in the warehouse's namespace.

    The current session can also query each view by its unqualified name. Later sessions restore the views with
    `Warehouse.attach`. For a large ledger, `REPARTITION` hints get a partition count based on its current size.
    """
    external_tables = (
        {}
        if bank is warehouse
        else {table.name: bank.sql_name(table) for table in BANK_TABLES}
    )
    n_partitions = estimate_partition_count(bank.transactions)

    def register_view(view: View) -> None:
        query = (
            view.query.replace("REPARTITION(", f"REPARTITION({n_partitions}, ")
            if n_partitions
            else view.query
        )
        warehouse.define_view(view.name, query, external_tables)
        warehouse.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {view.name} AS TABLE {warehouse.namespace}.{view.name}"
        )

    map_concurrently(warehouse.spark, views, register_view)
