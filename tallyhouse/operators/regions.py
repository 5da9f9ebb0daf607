"""Region name normalization."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.functions import bands
from tallyhouse.operators.hot_keys import skew_join
from tallyhouse.sources.scratch import materialize


@F.arrow_udf(StringType())
def _normalize_spellings(spellings: pa.Array) -> pa.Array:
    """Trim spaces, strip accents and lowercase. Uses a UDF because Spark has no built-in Unicode decomposition."""
    decomposed = (
        unicodedata.normalize("NFD", text.strip(" ")) for text in spellings.to_pylist()
    )
    unaccented = (
        "".join(c for c in text if not unicodedata.category(c).startswith("M"))
        for text in decomposed
    )
    return pa.array([text.lower() for text in unaccented], pa.string())


def region_spellings(customers: DataFrame) -> DataFrame:
    """Map each raw `region` to a canonical `tidy_region`: its most frequent spelling, or null if blank.

    The Python UDF processes each distinct spelling once, rather than every customer row.
    """
    canonical_expr = (
        "first(region) OVER (PARTITION BY plain ORDER BY uses DESC, region)"
    )
    return (
        customers.filter("region IS NOT NULL")
        .groupBy("region")
        .agg(F.expr("count(*) AS uses"))
        .withColumn("plain", _normalize_spellings("region"))
        .selectExpr(
            "region", f"if(trim(region) = '', NULL, {canonical_expr}) AS tidy_region"
        )
    )


def tidy_customer_tiers(customers: DataFrame) -> DataFrame:
    """Return each customer's canonical region name and income tier, using contiguous tier ranges."""
    region_lookup = materialize(region_spellings(customers), "region_spellings")
    return skew_join(
        customers, region_lookup, ["region"], "customer_id", "left"
    ).select(
        "customer_id",
        "region",
        "tidy_region",
        bands.income_tier(contiguous=True).alias("income_tier"),
    )
