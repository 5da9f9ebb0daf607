"""Iterative sigma clipping, run to convergence to detect outliers that are masked by larger ones.

A large account can need dozens of iterations, and one Spark job per iteration would be slow. However, clipping only
removes an account's most extreme amounts. Each pass therefore aggregates every account's exact sums and a bounded
number of its lowest and highest distinct amounts, then iterates on those in memory. An account that exhausts them
before converging is processed in another pass, so the result is exact.
"""

from __future__ import annotations

import functools
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import money, sigma
from tallyhouse.functions.fraud_rules import OUTLIER_SIGMAS
from tallyhouse.operators.hot_keys import overall, with_window_measures, so_far, tied
from tallyhouse.shipping import ship_library
from tallyhouse.sources.scratch import materialize_lookup, materialize

_BOUNDS_RESULT_SCHEMA = "fences array<struct<low: bigint, high: bigint, mean: double, deviation: double>>, is_stable boolean"


def iterated_amount_outliers(
    transactions: DataFrame,
    sigmas: float = OUTLIER_SIGMAS,
    amounts_per_side: int = 50_000,
) -> DataFrame:
    """Return each debit removed by sigma clipping, with the number and baseline of the iteration that removed it.

    `amounts_per_side` bounds the memory used per account in each pass. It does not affect the result.
    """
    ship_library(transactions.sparkSession)
    remaining = transactions.filter("amount < 0 AND account_id IS NOT NULL").selectExpr(
        "transaction_id", "account_id", "amount", "0 AS done"
    )
    cents = money.cents.sql("amount")
    is_inlier = f"{cents} BETWEEN lowest_kept AND highest_kept"
    removal_step = f"int(array_position(transform(fences, fence -> {cents} BETWEEN fence.low AND fence.high), false))"
    outlier_dfs = []
    while True:
        bounds = materialize_lookup(
            _compute_outlier_bounds(remaining, sigmas, amounts_per_side),
            "outlier_fences",
        )
        debits_with_bounds = remaining.join(bounds, "account_id")
        outlier_dfs.append(
            debits_with_bounds.filter(f"NOT {is_inlier}")
            .withColumn("step", F.expr(removal_step))
            .selectExpr(
                "transaction_id",
                "account_id",
                "amount",
                "done + step AS removed_in_round",
                "fences[step - 1].mean AS avg_amount",
                "fences[step - 1].deviation AS stddev_amount",
            )
        )
        if bounds.filter("NOT is_stable").isEmpty():
            return functools.reduce(DataFrame.unionByName, outlier_dfs)
        unconverged_inliers = debits_with_bounds.filter(
            f"{is_inlier} AND NOT is_stable"
        ).selectExpr(
            "transaction_id", "account_id", "amount", "done + size(fences) AS done"
        )
        remaining = materialize(unconverged_inliers, "outlier_survivors")


def _compute_outlier_bounds(
    debits: DataFrame, sigmas: float, amounts_per_side: int
) -> DataFrame:
    """Compute the inclusive clipping bounds, in cents, of each iteration for every account with an outlier."""
    cents = money.cents.sql("amount")
    ranked = with_window_measures(
        debits,
        ["account_id"],
        cents,
        "transaction_id",
        place=so_far("sum", "1"),
        places=overall("sum", "1"),
        copies=tied("sum", "1"),
        first_copy=tied("min", "transaction_id"),
    )
    is_low = f"place - copies < {amounts_per_side}"
    is_high = f"places - place < {amounts_per_side}"
    extreme_sql = f"if(transaction_id = first_copy AND ({is_low} OR {is_high}), struct({cents} AS cents, copies), NULL)"
    account_stats = (
        ranked.groupBy("account_id")
        .agg(
            *sigma.baseline_aggregates(),
            F.expr(f"sort_array(collect_list({extreme_sql})) AS extremes"),
            F.expr(f"count_if(transaction_id = first_copy AND {is_low}) AS low_count"),
            F.expr(f"bool_and({is_low} OR {is_high}) AS is_complete"),
            F.expr("min(amount) AS lowest"),
            F.expr("max(amount) AS highest"),
        )
        .filter(sigma.is_beyond(sigmas, "lowest") | sigma.is_beyond(sigmas, "highest"))
    )

    @F.arrow_udf(_BOUNDS_RESULT_SCHEMA)
    def sigma_clip_udf(batch: pa.Array) -> pa.Array:
        return _iterate_sigma_clipping(batch, sigmas)

    clipping_result = sigma_clip_udf(
        F.struct(*sigma.MOMENTS, "extremes", "low_count", "is_complete")
    )
    return account_stats.select(
        "account_id", clipping_result.alias("outcome")
    ).selectExpr(
        "account_id",
        "outcome.*",
        "array_max(outcome.fences.low) AS lowest_kept",
        "array_min(outcome.fences.high) AS highest_kept",
    )


def _iterate_sigma_clipping(accounts: pa.StructArray, sigmas: float) -> pa.StructArray:
    """Run vectorized sigma clipping on a batch of accounts until each converges or exhausts its extreme amounts.

    The amounts stay in Arrow's flat buffers, where an account's remaining amounts span `[start, stop)`. Only each
    account's sums and the few removed amounts are converted to the arbitrary-precision integers that exact
    arithmetic requires.
    """
    numerator, denominator = (Fraction(str(sigmas)) ** 2).as_integer_ratio()
    count, total, sum_squares = (
        _to_unscaled_integers(accounts.field(name)) for name in sigma.MOMENTS
    )
    extremes = accounts.field("extremes")
    cents, frequencies = (
        extremes.values.field(name).to_numpy() for name in ("cents", "copies")
    )
    start = extremes.offsets.to_numpy()[:-1].astype(np.int64)
    stop = extremes.offsets.to_numpy()[1:].astype(np.int64)
    upper_tail_start = start + accounts.field("low_count").to_numpy()
    is_complete = accounts.field("is_complete").to_numpy(zero_copy_only=False)

    is_converged, active, iterations = is_complete.copy(), np.arange(len(accounts)), []
    while len(active) or not iterations:
        n = count[active]
        scaled_variance = count[active] * sum_squares[active] - total[active] ** 2
        scaled_margin = np.frompyfunc(math.isqrt, 1, 1)(
            numerator * scaled_variance // denominator
        )
        low, high = (-((scaled_margin - total[active]) // n)).astype(np.int64), (
            (total[active] + scaled_margin) // n
        ).astype(np.int64)
        iteration_stats = (
            active,
            low,
            high,
            total[active] / (100 * n),
            np.sqrt(scaled_variance.astype(float)) / (100 * n),
        )
        new_start, new_stop = (
            _search_sorted_segments(cents, start[active], stop[active], bound)
            for bound in (low, high + 1)
        )
        has_outliers = new_stop - new_start < stop[active] - start[active]
        iterations.append([column[has_outliers] for column in iteration_stats])
        is_converged[active[~has_outliers]] = True

        for clip_start, clip_stop in (
            (start[active], new_start),
            (new_stop, stop[active]),
        ):
            account_idx = np.repeat(active, clip_stop - clip_start)
            clipped_idx = np.repeat(
                clip_stop - np.cumsum(clip_stop - clip_start), clip_stop - clip_start
            ) + np.arange(len(account_idx))
            for power, moment in enumerate((count, total, sum_squares)):
                np.subtract.at(
                    moment,
                    account_idx,
                    frequencies[clipped_idx].astype(object)
                    * cents[clipped_idx].astype(object) ** power,
                )
        start[active], stop[active] = new_start, new_stop
        has_both_tails = (new_start < upper_tail_start[active]) & (
            upper_tail_start[active] < new_stop
        )
        has_extremes = np.where(
            is_complete[active], new_start < new_stop, has_both_tails
        )
        active = active[has_outliers & has_extremes]

    account_idx, *columns = (np.concatenate(column) for column in zip(*iterations))
    sort_order = np.argsort(account_idx, kind="stable")
    typed_columns = [
        column[sort_order].astype(dtype)
        for column, dtype in zip(columns, (np.int64, np.int64, float, float))
    ]
    offsets = np.searchsorted(
        account_idx[sort_order], np.arange(len(accounts) + 1)
    ).astype(np.int32)
    bounds = pa.ListArray.from_arrays(
        offsets,
        pa.StructArray.from_arrays(typed_columns, ["low", "high", "mean", "deviation"]),
    )
    return pa.StructArray.from_arrays([bounds, is_converged], ["fences", "is_stable"])


def _to_unscaled_integers(values: pa.Array) -> np.ndarray:
    """Convert an Arrow integer or decimal array to Python integers, using the unscaled value of each decimal."""
    if not pa.types.is_decimal(values.type):
        return values.to_numpy().astype(object)
    words = np.frombuffer(
        values.buffers()[1], "<u8, <i8", len(values), 16 * values.offset
    )
    return words["f0"].astype(object) + words["f1"].astype(object) * 2**64


def _search_sorted_segments(
    values: np.ndarray, start: np.ndarray, stop: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Binary search each sorted segment for the first index whose value is at least that segment's target."""
    while (is_active := start < stop).any():
        middle = (start + stop) // 2
        is_below = is_active & (values[np.minimum(middle, len(values) - 1)] < targets)
        start = np.where(is_below, middle + 1, start)
        stop = np.where(is_below, stop, middle)
    return start
