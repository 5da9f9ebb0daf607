"""Skew-resistant window aggregates and joins.

A hot key, such as a pooled account or a large region, would send all its rows to a single task. A fixed-size sample
detects hot keys and only those are split, so other keys cost the same as in a plain window or join. The sample only
affects partitioning: results are exact whichever rows it contains. It is therefore cached per input, and skipped for
an input small enough to broadcast, where no key can overload a task.

Value arguments are column names or SQL expressions. `row_id` is any expression that is mostly unique within a key.
Unlike a random salt, its hash is deterministic, so a retried task sends its rows to the same partitions.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from tallyhouse.functions.search import constant_array, count_while
from tallyhouse.sizing import (
    repartitioned_join,
    fits_broadcast,
    repartition_by_hash,
    input_bytes,
    estimate_partition_count,
)

SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 16
# Caps the data this module collects or broadcasts, regardless of input size.
MAX_SLICES = 32_768
# Upper bound on stored row size, so a sampling fraction derived from it yields enough rows.
_WIDE_ROW_BYTES = 256
_SAMPLE_CACHE_SIZE = 64

# Null positions sort first. Using the bigint minimum plus one avoids underflow in frames ending at `1 PRECEDING`.
_MIN_POSITION = -(2**63) + 1
_NULL_GROUP = _MIN_POSITION

_EARLIER_FRAME = "ASC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_LATER_FRAME = "DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ASC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PEER_FRAME = "ASC RANGE BETWEEN CURRENT ROW AND CURRENT ROW"
_UNBOUNDED_FRAME = "ASC RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# SQL templates that merge two partial aggregates, either of which may be null.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class WindowMeasure:
    """A `sum`, `min` or `max` over a window frame.

    `other_slices` is the frame of slices whose partial aggregates are merged into each slice's local result.
    """

    aggregate: str
    value: str
    frame: str
    other_slices: str | None = None


def earlier(aggregate: str, value: str) -> WindowMeasure:
    """Aggregate the group's rows at strictly lower positions."""
    return WindowMeasure(aggregate, value, _EARLIER_FRAME, _EARLIER_FRAME)


def later(aggregate: str, value: str) -> WindowMeasure:
    """Aggregate the group's rows at strictly higher positions."""
    return WindowMeasure(aggregate, value, _LATER_FRAME, _LATER_FRAME)


def so_far(aggregate: str, value: str) -> WindowMeasure:
    """Aggregate the group's rows up to and including the current position. Ties get the same result."""
    return WindowMeasure(aggregate, value, _CUMULATIVE_FRAME, _EARLIER_FRAME)


def tied(aggregate: str, value: str) -> WindowMeasure:
    """Aggregate the group's rows at the current position."""
    return WindowMeasure(aggregate, value, _PEER_FRAME)


def overall(aggregate: str, value: str) -> WindowMeasure:
    """Aggregate all rows in the group."""
    return WindowMeasure(aggregate, value, _UNBOUNDED_FRAME)


class _SliceBoundaries:
    """Sampled range boundaries that split each hot group into slices of roughly equal size.

    A group is identified by its key if that is a single integer column, and by a hash of the key otherwise. A hash
    collision is harmless: it only causes a non-hot group to be split too.
    """

    _remembered: dict[tuple, list[Row]] = {}

    def __init__(self, df: DataFrame, keys: Sequence[str], position: str = "0L"):
        is_integer_key = len(keys) == 1 and isinstance(
            df.schema[keys[0]].dataType, IntegralType
        )
        self._plain_key = keys[0] if is_integer_key else None
        self.group = (
            f"coalesce({keys[0]}, {_NULL_GROUP}L)"
            if self._plain_key
            else f"xxhash64({', '.join(keys)})"
        )
        positions_df = df.selectExpr(f"{self.group} AS grp", f"{position} AS pos")
        bounds = [] if fits_broadcast(df) else self._drawn(positions_df)
        self.points = sorted({(bound.grp, bound.pos) for bound in bounds})
        self._cuts_per_group = Counter(bound.grp for bound in bounds)

    @classmethod
    def _drawn(cls, positions_df: DataFrame) -> list[Row]:
        sample_size, fraction = _estimate_sample_size(positions_df)
        cache_key = (positions_df.semanticHash(), sample_size, fraction)
        bounds = cls._remembered.get(cache_key)
        if bounds is None:
            # Scaling the fraction to the input size keeps sampling cheap; one row per bucket caps the sample size.
            bounds = (
                positions_df.sample(fraction, seed=0)
                .withColumn("draw", F.rand(1))
                .groupBy(F.expr(f"floor(draw * {sample_size})"))
                .agg(
                    F.expr("min_by(grp, draw) AS grp"),
                    F.expr("min_by(pos, draw) AS pos"),
                )
                .selectExpr(
                    "grp",
                    "pos",
                    "row_number() OVER (PARTITION BY grp ORDER BY pos) AS sample_no",
                )
                .filter(f"sample_no % {SAMPLES_PER_SLICE} = 0")
                .collect()
            )
            cls._remembered = dict(
                [*cls._remembered.items(), (cache_key, bounds)][-_SAMPLE_CACHE_SIZE:]
            )
        return bounds

    @property
    def is_hot(self) -> str:
        """SQL predicate matching hot groups. For a single integer key, it can be pushed down to the scan."""
        if not self.points:
            return "false"
        if not self._plain_key:
            return self._is_among(self._cuts_per_group)
        in_predicate = (
            f"{self._plain_key} IN ({_format_long_literals(self._cuts_per_group)})"
        )
        if _NULL_GROUP in self._cuts_per_group:
            return f"({self._plain_key} IS NULL OR {in_predicate})"
        return f"({self._plain_key} IS NOT NULL AND {in_predicate})"

    @property
    def ways(self) -> str:
        """SQL expression for a group's salt bucket count: the next power of two above its boundary count."""
        groups_by_buckets = defaultdict(list)
        for group, num_bounds in self._cuts_per_group.most_common():
            groups_by_buckets[2 ** num_bounds.bit_length()].append(group)
        when_clauses = " ".join(
            f"WHEN {self._is_among(groups)} THEN {n}"
            for n, groups in groups_by_buckets.items()
        )
        return f"CASE WHEN NOT {self.is_hot} THEN 1 {when_clauses} ELSE 1 END"

    def _is_among(self, groups: Iterable[int]) -> str:
        return f"{self.group} IN ({_format_long_literals(groups)})"

    def with_slices(self, df: DataFrame, row_id: str) -> DataFrame:
        """Add the `_slice` and `_shard` columns.

        `_slice` increases with `_position` and is odd only for rows on a boundary. `_shard` salts those rows.
        """
        if not self.points:
            return df.selectExpr("*", "0 AS _slice", "0 AS _shard")
        edges = [
            (group, bound + offset) for group, bound in self.points for offset in (0, 1)
        ]
        group, edge = (
            f"get({constant_array(values)}, {{i}})" for values in zip(*edges)
        )
        slice_index = count_while.sql(
            f"if(_group = {group}, _position >= {edge}, _group > {group})", len(edges)
        )
        return (
            df.selectExpr("*", f"{self.group} AS _group")
            .selectExpr(
                "* EXCEPT (_group)", f"if({self.is_hot}, {slice_index}, 0) AS _slice"
            )
            .selectExpr(
                "*",
                f"if(_slice % 2 = 1, hash({row_id}) & ({self.ways} - 1), 0) AS _shard",
            )
        )


class SlicedGroups:
    """Rows grouped by `keys` and ordered by a bigint `position`, with each hot group range-partitioned into slices.

    Windows are evaluated per slice, then merged with the partial aggregates of the group's other slices, held in a
    table with one row per slice. Rows on a boundary form their own slice. They share one result, computed from the
    partial aggregates alone, so that slice can be salted and even a large tie is spread across tasks.

    Null keys form a regular group, and null positions sort first. If `df` is expensive to compute, pass a `source`
    with the same keys and positions to sample instead.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        position: str,
        row_id: str,
        source: DataFrame | None = None,
    ):
        self._keys = list(keys)
        self._tasks = estimate_partition_count(df)
        projection = ["*", f"greatest({position}, {_MIN_POSITION}L) AS _position"]
        df = df.selectExpr(*projection)
        self._cuts = _SliceBoundaries(
            df if source is None else source.selectExpr(*projection), keys, "_position"
        )
        self.rows = self._cuts.with_slices(df, row_id)
        self.is_hot = self._cuts.is_hot
        # Later windows partitioned by these columns reuse the shuffle from `measure` and see non-hot groups in full.
        # Without boundaries the slice is constant, and including it would make Spark shuffle a second time.
        self.pieces = (
            [*self._keys, "_slice", "_shard"] if self._cuts.points else self._keys
        )

    def measure(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure to `df`, which is `self.rows` or derived from it. All calls share one shuffle."""
        window_spec = f"PARTITION BY {', '.join(self.pieces)} ORDER BY _position"
        # Repartition first so that the measures' inputs are computed after the shuffle instead of being shuffled.
        shuffled_df = (
            df.repartition(self._tasks, *self.pieces)
            if self._tasks
            else df.repartition(*self.pieces)
        )
        local_df = shuffled_df.selectExpr(
            "*",
            *(
                f"{m.aggregate}({m.value}) OVER ({window_spec} {m.frame}) AS {name}"
                for name, m in measures.items()
            ),
        )
        if not self._cuts.points:
            return local_df

        exprs = []
        for name, m in measures.items():
            expr = f"coalesce(_carried_{name}, {name})"
            if m.other_slices:
                merged_expr = _COMBINE_TEMPLATES[m.aggregate].format(
                    f"_carried_{name}", name
                )
                expr = f"if(_slice % 2 = 1, {expr}, {_cast_like(merged_expr, local_df.schema[name])})"
            exprs.append(f"{expr} AS {name}")
        carry_df = F.broadcast(self._carried(df, measures, local_df.schema))
        join_cond = " AND ".join(
            f"{key} <=> _of_{key}" for key in [*self._keys, "_slice"]
        )
        return local_df.join(carry_df, F.expr(join_cond), "left").selectExpr(
            *_quote_identifiers(df.columns), *exprs
        )

    def _carried(
        self, df: DataFrame, measures: dict[str, WindowMeasure], schema: StructType
    ) -> DataFrame:
        """Compute the cross-slice aggregates for each slice of a hot group. Returns at most three rows per boundary."""
        partials_df = (
            df.filter(self._cuts.is_hot)
            .groupBy(*self._keys, "_slice")
            .agg(
                *(
                    F.expr(f"{m.aggregate}({m.value}) AS {name}")
                    for name, m in measures.items()
                )
            )
        )
        window_spec = f"PARTITION BY {', '.join(self._keys)} ORDER BY _slice"
        carry_exprs = []
        for name, m in measures.items():
            expr = f"{m.aggregate}({name}) OVER ({window_spec} {m.frame})"
            if m.frame != _UNBOUNDED_FRAME:
                other_agg = (
                    f"{m.aggregate}({name}) OVER ({window_spec} {m.other_slices})"
                    if m.other_slices
                    else "NULL"
                )
                expr = f"if(_slice % 2 = 1, {expr}, {other_agg})"
            carry_exprs.append(f"{_cast_like(expr, schema[name])} AS _carried_{name}")
        return partials_df.selectExpr(
            *(f"{key} AS _of_{key}" for key in [*self._keys, "_slice"]), *carry_exprs
        )


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    row_id: str,
    source: DataFrame | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over a window partitioned by `keys` and ordered by `position`."""
    groups = SlicedGroups(df, keys, position, row_id, source)
    return groups.measure(groups.rows, **measures).drop("_position", "_slice", "_shard")


def with_previous_position(
    df: DataFrame, key: str, position: str, row_id: str, **totals: str
) -> DataFrame:
    """Add each row's `previous_position` within its group, and the group-level sum of each of `totals`.

    The key, position and row id are bigints, and ties are broken by row id. A row with a null position neither has nor
    serves as a predecessor. Unlike `with_window_measures`, this needs no extra pass for cross-slice aggregates: each
    boundary is an actual row and so precedes the next slice, and the pass that detects hot groups also sums them.
    """
    bounds = (
        []
        if fits_broadcast(df)
        else _compute_boundary_rows(df, key, position, row_id, totals)
    )
    partition_cols = [key, "_slice"] if bounds else [key]
    window_spec = (
        f"PARTITION BY {', '.join(partition_cols)} ORDER BY {position}, {row_id}"
    )
    window_exprs = [
        f"lag({position}) OVER ({window_spec}) AS previous_position",
        *(
            f"sum({expr}) OVER ({window_spec} {_UNBOUNDED_FRAME}) AS {name}"
            for name, expr in totals.items()
        ),
    ]
    if not bounds:
        return repartition_by_hash(df, key).selectExpr("*", *window_exprs)

    hot_keys = {b.grp: b for b in sorted(bounds, key=lambda b: (b.grp is None, b.grp))}
    key_to_index = {k: i for i, k in enumerate(hot_keys)}
    non_null_keys = [k for k in hot_keys if k is not None]
    # A trailing sentinel boundary, which belongs to no group, keeps the search from running off the arrays.
    points = sorted(
        [
            *((key_to_index[b.grp], b.pos, b.id) for b in bounds if b.pos is not None),
            (len(hot_keys), 0, 0),
        ]
    )
    bound_group, bound_pos, bound_id = (
        f"get({constant_array(column)}, {{i}})" for column in zip(*points)
    )
    is_after_bound = (
        f"if({position} = {bound_pos}, {row_id} > {bound_id}, {position} > {bound_pos})"
    )
    slice_index = count_while.sql(
        f"if(_hot = {bound_group}, {is_after_bound}, _hot > {bound_group})", len(points)
    )
    bound_counts = Counter(b.grp for b in bounds)
    null_salt = f"-1 - pmod(hash({row_id}), 1 + get({constant_array(map(bound_counts.get, hot_keys), 'int')}, _hot))"
    key_index = count_while.sql(
        f"{key} > get({constant_array(non_null_keys)}, {{i}})", len(hot_keys)
    )
    is_hot = f"{key} IN ({_format_long_literals(non_null_keys) or 'NULL'}) OR ({key} IS NULL AND {None in hot_keys})"
    indexed_df = df.selectExpr(
        "*",
        f"if({is_hot}, if({key} IS NULL, {len(non_null_keys)}, {key_index}), NULL) AS _hot",
    )
    slice_expr = f"if(_hot IS NULL, 0, if({position} IS NULL, {null_salt}, {slice_index})) AS _slice"
    local_df = repartition_by_hash(
        indexed_df.selectExpr("*", slice_expr), *partition_cols
    ).selectExpr("*", *window_exprs)

    prev_bound_pos = f"if({bound_group} = _hot, {bound_pos}, NULL)".format(
        i="_slice - 1"
    )
    final_exprs = {
        "previous_position": f"coalesce(previous_position, {prev_bound_pos})"
    }
    for name in totals:
        sums = constant_array(
            (b[name] for b in hot_keys.values()),
            local_df.schema[name].dataType.simpleString(),
        )
        final_exprs[name] = f"if(_hot IS NULL, {name}, get({sums}, _hot))"
    return local_df.withColumns(
        {name: F.expr(expr) for name, expr in final_exprs.items()}
    ).drop("_hot", "_slice")


def _compute_boundary_rows(
    df: DataFrame, key: str, position: str, row_id: str, totals: dict[str, str]
) -> list[Row]:
    """Return rows (`grp`, `pos`, `id`) that split the largest groups into roughly equal slices, with group `totals`."""
    sample_size, fraction = _estimate_sample_size(df)
    draw_expr = f"shiftrightunsigned(xxhash64({row_id}), 11) / {2.0**53 * fraction}D"
    draws_df = df.selectExpr("*", f"{key} AS grp", f"{draw_expr} AS draw")
    sum_exprs = {"group_rows": "1", **totals}
    window_spec = "PARTITION BY grp ORDER BY bucket NULLS LAST"
    return (
        (draws_df if totals else draws_df.filter("draw < 1"))
        .groupBy(
            "grp", F.expr(f"if(draw < 1, floor(draw * {sample_size}), NULL) AS bucket")
        )
        .agg(
            F.expr(f"min_by({position}, if(draw < 1, draw, NULL)) AS pos"),
            F.expr(f"min_by({row_id}, if(draw < 1, draw, NULL)) AS id"),
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()),
        )
        .withColumns(
            {name: F.expr(f"sum({name}) OVER (PARTITION BY grp)") for name in sum_exprs}
        )
        .withColumn("claim", F.expr(f"group_rows / row_number() OVER ({window_spec})"))
        .filter("bucket IS NOT NULL")
        # Allocate the sample across groups in proportion to their size.
        .orderBy(F.desc("claim"))
        .limit(sample_size)
        .withColumn(
            "sample_no", F.expr("row_number() OVER (PARTITION BY grp ORDER BY pos, id)")
        )
        .filter(f"sample_no % {SAMPLES_PER_SLICE} = 0")
        .collect()
    )


def skew_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Run a many-to-one inner, left, semi or anti join against a lookup with at most one row per join key.

    A lookup within the session's broadcast threshold is left for Spark to broadcast, so the facts are not shuffled.
    Otherwise, fact rows with hot keys are salted and only their lookup rows are replicated. Adaptive query execution
    is not enough: it does not split a skewed join whose lookup side is an aggregate or another join on the same key.
    """
    if fits_broadcast(lookup_df):
        return fact_df.join(lookup_df, list(keys), how)
    return salted_shuffle_join(fact_df, lookup_df, keys, row_id, how).drop("_salt")


def salted_shuffle_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join like `skew_join`, but shuffle a large fact table regardless of lookup size, to bound the keys per task.

    The added `_salt` column identifies a hot key's buckets. Grouping by it and the join keys needs no further shuffle.
    """
    bounds = _SliceBoundaries(fact_df, keys)
    if not bounds.points:
        return repartitioned_join(fact_df, lookup_df, list(keys), how).withColumn(
            "_salt", F.lit(0)
        )
    salted_df = fact_df.selectExpr(
        "*", f"hash({row_id}) & ({bounds.ways} - 1) AS _salt"
    )
    cast_lookup_df = lookup_df.withColumns(
        {key: F.col(key).cast(fact_df.schema[key].dataType) for key in keys}
    )
    replicated_df = cast_lookup_df.selectExpr(
        "*", f"explode(sequence(0, {bounds.ways} - 1)) AS _salt"
    )
    return repartitioned_join(salted_df, replicated_df, [*keys, "_salt"], how)


def _estimate_sample_size(df: DataFrame) -> tuple[int, float]:
    """Return the target sample size and a sampling fraction large enough to reach it."""
    sample_size = SAMPLES_PER_SLICE * _slice_count(df)
    return sample_size, min(
        1.0, sample_size * _WIDE_ROW_BYTES / max(1, input_bytes(df))
    )


def _slice_count(df: DataFrame) -> int:
    """Return the target slice count: several per shuffle partition, so that hash partitioning stays balanced."""
    spark = df.sparkSession
    num_partitions = max(
        estimate_partition_count(df) or 1,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(
            spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
            )
            or 1
        ),
    )
    return min(MAX_SLICES, SLICES_PER_PARTITION * num_partitions)


def _format_long_literals(numbers: Iterable[int]) -> str:
    return ", ".join(f"{number}L" for number in sorted(numbers))


def _cast_like(value: str, field: StructField) -> str:
    return f"cast({value} AS {field.dataType.simpleString()})"


def _quote_identifiers(names: Sequence[str]) -> list[str]:
    return [f"`{name}`" for name in names]
