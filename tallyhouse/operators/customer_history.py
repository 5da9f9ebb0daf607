"""Customer history as a type 2 slowly changing dimension (SCD)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import bands, clock
from tallyhouse.operators.hot_keys import SlicedGroups, earlier, later, so_far


def deduplicate_updates(updates: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from the update with the highest `update_id` for each customer and timestamp."""
    return (
        updates.groupBy("customer_id", "updated_at")
        .agg(F.max_by(F.struct(*columns), "update_id").alias("winner"))
        .select("customer_id", "updated_at", "winner.*")
    )


def customer_tier_history(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD type 2 history of each customer's region and income tier, without gaps or overlaps.

    An update that changes neither attribute creates no version. The initial version, from the customer table, has
    a null `valid_from`, and the latest version has a null `valid_to`.
    """
    states = (
        deduplicate_updates(updates, "region", "income")
        .unionByName(
            customers.select("customer_id", "region", "income"),
            allowMissingColumns=True,
        )
        .selectExpr(
            "customer_id",
            "updated_at AS valid_from",
            f"struct(region, {bands.income_tier.sql()} AS income_tier) AS segment",
        )
    )
    customer_groups = SlicedGroups(
        states, ["customer_id"], clock.micros.sql("valid_from"), "valid_from"
    )
    changes = customer_groups.measure(
        customer_groups.rows, previous=earlier("max", "struct(valid_from, segment)")
    ).filter("NOT (previous.segment <=> segment)")
    versions = customer_groups.measure(
        changes, version_no=so_far("sum", "1"), valid_to=later("min", "valid_from")
    )
    return versions.selectExpr(
        "customer_id",
        "int(version_no) AS version_no",
        "segment.*",
        "valid_from",
        "valid_to",
    )
