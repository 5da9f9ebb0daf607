"""Unsupervised anomaly detection that scores each transaction against its account's history.

Four components are modeled separately. Each yields a surprisal: the negative log-likelihood of the transaction given
the account's other transactions. The score is their sum, so a transaction that is mildly unusual in several
components scores high even if it triggers no single rule. Estimates for accounts with little history are shrunk
toward a global (bank-wide) prior.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import clock
from tallyhouse.operators.activity import get_account_owners
from tallyhouse.operators.hot_keys import SlicedGroups, earlier, later, overall, tied
from tallyhouse.sources.scratch import materialize_lookup, materialize

SCORE_COMPONENTS = ("amount", "hour", "category", "pace")

# Pseudo-count of the global prior: it has the weight of this many of an account's own transactions.
_PRIOR_WEIGHT = 8
# The day is split into six four-hour buckets (the `watch` column), starting at 01:00.
_TIME_OF_DAY_BUCKETS = 6
# Log amounts are modeled as a Student's t-distribution with these degrees of freedom and this variance floor.
_DEGREES_OF_FREEDOM = 8
_MIN_VARIANCE = 0.01
# Pad gaps between transactions by a minute and history spans by a month, so that neither is ever zero.
_GAP_FLOOR_SECONDS = 60
_SPAN_FLOOR_SECONDS = 30 * 24 * 3600


def unsupervised_anomaly_scores(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each transaction's surprisal per component, their sum (`anomaly_score`) and the top one (`main_reason`).

    A component that cannot be computed because of a null contributes zero.
    """
    features = materialize(
        _build_features(transactions, accounts, customers), "anomaly_entries"
    )
    account_groups = SlicedGroups(
        features, ["account_id"], clock.micros.sql(), "transaction_id"
    )
    history = account_groups.measure(
        _with_global_stats(account_groups.rows, account_groups.is_hot),
        own_count=overall("sum", "1"),
        own_sized=overall("sum", "int(excess IS NOT NULL)"),
        own_excess=overall("sum", "excess"),
        own_dated=overall("sum", "int(transaction_date IS NOT NULL)"),
        **{
            f"own_watch_{bucket}": overall("sum", f"int(watch = {bucket})")
            for bucket in range(_TIME_OF_DAY_BUCKETS)
        },
        first_at=overall("min", "transaction_date"),
        last_at=overall("max", "transaction_date"),
        previous_at=earlier("max", "transaction_date"),
        same_time=tied("sum", "1"),
        next_at=later("min", "transaction_date"),
    )
    kind_count = f"coalesce(hot_own_kind, count(*) OVER (PARTITION BY {', '.join(account_groups.pieces)}, kind))"
    history = history.withColumn("own_kind", F.expr(kind_count))
    surprisals = [
        f"coalesce({expr}, 0) AS {component}_surprise"
        for component, expr in _surprisal_expressions().items()
    ]
    component_structs = ", ".join(
        f"struct({component}_surprise AS surprise, '{component}' AS aspect)"
        for component in SCORE_COMPONENTS
    )
    return history.selectExpr("transaction_id", "account_id", *surprisals).selectExpr(
        "*",
        " + ".join(f"{component}_surprise" for component in SCORE_COMPONENTS)
        + " AS anomaly_score",
        f"greatest({component_structs}).aspect AS main_reason",
    )


def _build_features(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Derive `kind` (hash of amount sign and merchant category), `watch` (time-of-day bucket) and `size`.

    `size` is the log absolute amount minus the owner's log income, imputed with the mean log income when missing.
    """
    incomes = get_account_owners(
        accounts, customers, F.expr("ln(income) AS log_income")
    ).drop("customer_id")
    with_income = transactions.join(
        materialize_lookup(incomes, "account_incomes"), "account_id", "left"
    )
    mean_log_income = F.coalesce(
        customers.agg(F.expr("avg(ln(income))")).scalar(), F.lit(0.0)
    )
    return with_income.select(
        "transaction_id",
        "account_id",
        "transaction_date",
        F.expr("xxhash64(int(sign(amount)), merchant_category) AS kind"),
        F.expr(
            f"int(pmod(hour(transaction_date) - 1, 24) div {24 // _TIME_OF_DAY_BUCKETS}) AS watch"
        ),
        (F.expr("ln(abs(amount))") - F.coalesce("log_income", mean_log_income)).alias(
            "size"
        ),
    )


def _with_global_stats(features: DataFrame, is_hot: str) -> DataFrame:
    """Add the global frequency of each row's `kind` and time-of-day bucket, and its `size` residual from the kind's mean.

    The same aggregation counts kinds per hot account, because those accounts span multiple window partitions.
    """
    features = features.withColumn(
        "hot_account", F.expr(f"struct(if({is_hot}, account_id, NULL) AS id)")
    )
    group_stats = materialize(
        features.groupBy("hot_account", "kind", "watch").agg(
            F.expr("count(*) AS entries"),
            F.expr("count(size) AS sized"),
            F.expr("sum(size) AS total"),
            F.expr("sum(size * size) AS squares"),
        ),
        "bank_habits",
    )
    kind_stats = group_stats.groupBy("kind").agg(
        (F.sum("entries") / group_stats.agg(F.sum("entries")).scalar()).alias(
            "bank_kind_share"
        ),
        F.expr("try_divide(sum(total), sum(sized)) AS usual_size"),
        F.expr("try_divide(sum(squares), sum(sized)) AS mean_square"),
    )
    dated_stats = group_stats.filter("watch IS NOT NULL")
    bucket_shares = dated_stats.groupBy("watch").agg(
        (F.sum("entries") / dated_stats.agg(F.sum("entries")).scalar()).alias(
            "bank_watch_share"
        )
    )
    hot_kind_counts = group_stats.groupBy("hot_account", "kind").agg(
        F.expr("sum(if(hot_account.id IS NULL, NULL, entries)) AS hot_own_kind")
    )
    return (
        features.join(
            materialize_lookup(hot_kind_counts.join(kind_stats, "kind"), "kind_habits"),
            ["hot_account", "kind"],
        )
        .join(F.broadcast(bucket_shares), "watch", "left")
        .selectExpr(
            "*",
            "size - usual_size AS excess",
            f"greatest(mean_square - usual_size * usual_size, {_MIN_VARIANCE}D) AS size_variance",
        )
        .drop("hot_account", "size", "usual_size", "mean_square")
    )


def _surprisal_expressions() -> dict[str, str]:
    """Return the SQL surprisal expression for each component, using leave-one-out account statistics."""

    def leave_one_out(total: str, row_value: str = "1") -> str:
        return f"if(account_id IS NULL, 0, {total} - {row_value})"

    def smoothed_surprisal(matches: str, count: str, prior: str) -> str:
        return f"-ln(({leave_one_out(matches)} + {_PRIOR_WEIGHT} * {prior}) / ({leave_one_out(count)} + {_PRIOR_WEIGHT}))"

    mean_residual = f"{leave_one_out('own_excess', 'excess')} / ({leave_one_out('own_sized')} + {_PRIOR_WEIGHT})"
    bucket_count = f"array({', '.join(f'own_watch_{bucket}' for bucket in range(_TIME_OF_DAY_BUCKETS))})[watch]"
    gap = "if(same_time > 1, 0, bigint(least(transaction_date - previous_at, next_at - transaction_date)))"
    rate = f"{leave_one_out('own_dated')} / (bigint(last_at - first_at) + {_SPAN_FLOOR_SECONDS})"
    # Probability of another transaction this close, before or after, if the account follows a Poisson process.
    gap_probability = f"-expm1(-2 * {rate} * ({gap} + {_GAP_FLOOR_SECONDS}))"
    return {
        "amount": f"{(_DEGREES_OF_FREEDOM + 1) / 2}D * log1p(pow(excess - {mean_residual}, 2) / size_variance / {_DEGREES_OF_FREEDOM})",
        "hour": smoothed_surprisal(bucket_count, "own_dated", "bank_watch_share"),
        "category": smoothed_surprisal("own_kind", "own_count", "bank_kind_share"),
        "pace": f"if(transaction_date IS NULL, NULL, -ln({gap_probability}))",
    }
