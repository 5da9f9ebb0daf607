"""Forecast each region's daily outflow for liquidity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import clock, money
from tallyhouse.operators.activity import latest_transaction_date, join_account_owners
from tallyhouse.sources.scratch import materialize

# Seasonal components, strongest first, and the lookback window used to estimate each region's level.
_SEASONAL_COMPONENTS = ("dayofweek", "month", "dayofmonth")
_LEVEL_WINDOW_DAYS = 182


def regional_outflow_forecast(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    days: int = 28,
    backtest: bool = True,
) -> DataFrame:
    """Forecast the `days` days after the ledger ends or, if `backtest`, hold out and forecast its last `days` days.

    The forecast is the region's level times a seasonal index for weekday, month and day of month. The index is
    estimated across all regions to reduce noise. All estimates are medians, so they are robust to outlier debits.
    """
    forecast_origin = F.date_sub(
        latest_transaction_date(transactions), days if backtest else 0
    )
    debits = transactions.filter("amount < 0 AND transaction_date IS NOT NULL")
    daily_outflow = materialize(
        join_account_owners(debits, accounts, customers, "region")
        .groupBy("region", clock.day_of().alias("flow_date"))
        .agg(money.outflow().alias("outflow"))
        .withColumn("origin", forecast_origin),
        "daily_outflow",
    )
    date_range = f"sequence(greatest(first_date, date_sub(origin, {_LEVEL_WINDOW_DAYS - 1})), date_add(origin, {days}))"
    date_spine = (
        daily_outflow.filter("flow_date <= origin")
        .groupBy("region", "origin")
        .agg(F.expr("min(flow_date) AS first_date"))
        .selectExpr(
            "region",
            "origin",
            f"explode({date_range}) AS flow_date",
            "true AS is_modelled",
        )
    )
    gap_filled = (
        daily_outflow.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("region", "origin", "flow_date")
        .agg(
            money.total("outflow").alias("outflow"),
            F.expr("bool_or(is_modelled) AS is_modelled"),
        )
        .selectExpr("*", "if(flow_date <= origin, double(outflow), NULL) AS seen")
    )
    level = "median(seen / calendar_index) OVER (PARTITION BY region)"
    return (
        gap_filled.filter("is_modelled")
        .join(_compute_seasonal_index(gap_filled), "flow_date")
        .selectExpr("*", f"coalesce({level} * calendar_index, 0) AS forecast_outflow")
        .filter("flow_date > origin")
        .selectExpr(
            "region",
            "flow_date",
            f"if({backtest}, outflow, NULL) AS actual_outflow",
            "forecast_outflow",
        )
    )


def _compute_seasonal_index(gap_filled: DataFrame) -> DataFrame:
    """Return the expected bank-wide outflow per day. Each effect is the median residual after the earlier effects."""
    daily = gap_filled.groupBy("flow_date").agg(
        F.expr("ln(sum(seen)) AS observed"), F.lit(0.0).alias("explained")
    )
    for i, component in enumerate(_SEASONAL_COMPONENTS):
        effect = (
            f"median(observed - explained) OVER (PARTITION BY {component}(flow_date))"
        )
        # A weekday with no debit history gets a null index and so a forecast of 0. An unseen month has no effect.
        daily = daily.withColumn(
            "explained",
            F.expr(f"explained + coalesce({effect}, {'0' if i else 'NULL'})"),
        )
    return daily.selectExpr("flow_date", "exp(explained) AS calendar_index")
