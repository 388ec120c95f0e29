"""Row numbers and consecutive rows without routing a whole group through one task.

A window partitioned by a report or a defect sends every row of that key to a single
task; one hot key then becomes one straggler. Groups of more than GROUP_ROWS rows are
therefore sorted globally (range partitioning on the full sort key spreads any key over
many tasks), as are row numbers. The sorted rows are pinned with their partition and
position, so that every later read sees the same order even after an executor is lost.
What crosses partitions is a small table: one row per partition, or per partition and
group. Smaller groups take a plain window, which moves their rows once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from thermaudit.session import materialize
from thermaudit.sources.tables import counted_side

#: Rows of a group that one task puts in order.
GROUP_ROWS = 1 << 20


def _sort_col(c) -> Column:
    if isinstance(c, str):
        return F.col(c).asc_nulls_last()
    return c


def _sorted(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """The rows in `keys` order, pinned with their partition `_part` and place `_pos`."""
    return materialize(
        df.orderBy(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )


def _by_size(df: DataFrame, group: Sequence[str], small: Callable[[DataFrame], DataFrame],
             large: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`small` of the rows whose group one task can order, together with `large` of the others."""
    if not group:
        return large(df)
    rows = materialize(df)
    sizes = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > GROUP_ROWS)
    hot = materialize(sizes.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)]))
    if hot.isEmpty():
        return small(rows)
    same = reduce(Column.__and__, [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)])
    hot = F.broadcast(hot)  # at most one row per GROUP_ROWS rows
    return small(rows.join(hot, same, "left_anti")).unionByName(large(rows.join(hot, same, "left_semi")))


def _join_parts(rows: DataFrame, parts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Adds the columns of `parts`, which has one row per partition and group. It is counted, so
    that the rows themselves stay where they lie unless there are very many groups."""
    names = {c: f"_of{i}" for i, c in enumerate([*group, "_part"])}
    same = [F.col(c).eqNullSafe(F.col(name)) for c, name in names.items()]
    return rows.join(counted_side(parts.withColumnsRenamed(names)), same).drop(*names.values())


def _with_offsets(rows: DataFrame, group: Sequence[str], amount: Column, *firsts: Column) -> DataFrame:
    """Adds `_offset`, the total `amount` of the group's rows in earlier partitions, and
    the aggregates `firsts` of its rows in this one."""
    parts = rows.groupBy(*group, "_part").agg(amount.alias("_amount"), *firsts)
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("_offset", F.coalesce(F.sum("_amount").over(before), F.lit(0))).drop("_amount")
    return _join_parts(rows, offsets, group)


def sorted_rows(df: DataFrame, order_by: Sequence, partition_by: Sequence[str] = ()) -> DataFrame:
    """The rows pinned in the order of `partition_by` and `order_by`, for `number_sorted`."""
    return _sorted(df, [F.col(c).asc_nulls_last() for c in partition_by] + [_sort_col(c) for c in order_by])


def number_sorted(rows: DataFrame, partition_by: Sequence[str] = (), name: str = "row_no") -> DataFrame:
    """Adds 1-based `name` to `sorted_rows`, or to those of them that a filter kept, restarting for
    each `partition_by` key. Rows of one key must follow each other; they stay where they lie, so
    one sort serves several numberings."""
    rows = rows.withColumn("_pos", F.monotonically_increasing_id())
    rows = _with_offsets(rows, list(partition_by), F.count(F.lit(1)), F.min("_pos").alias("_first"))
    return rows.withColumn(name, F.col("_offset") + F.col("_pos") - F.col("_first") + 1).drop(
        "_part", "_pos", "_first", "_offset"
    )


def number_rows(df: DataFrame, order_by: Sequence, partition_by: Sequence[str] = (), name: str = "row_no") -> DataFrame:
    """Adds 1-based `name` in `order_by` order, restarting for each `partition_by` key.

    `order_by` must define a total order within a group (end it with a unique column)
    for the numbers to be repeatable. String keys sort in code-point order, NULLs last
    unless a Column with its own ordering is given.
    """
    return number_sorted(sorted_rows(df, order_by, partition_by), partition_by, name)


def with_previous(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence, columns: Sequence[str], prefix: str = "prev_"
) -> DataFrame:
    """Adds `prefix + c` for each of `columns`: the value on the previous row of the group,
    NULL on its first row."""
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return _by_size(
        df,
        group_by,
        lambda rows: rows.withColumns({prefix + c: F.lag(c).over(window) for c in columns}),
        lambda rows: _previous_across(rows, group_by, order_by, columns, prefix),
    )


def _previous_across(df: DataFrame, group_by: Sequence[str], order_by: Sequence, columns: Sequence[str], prefix: str) -> DataFrame:
    """The previous row is taken inside each sorted partition; the first row of a partition
    gets the last one of the partition before, from a table of one row per partition."""
    keys = [*[F.col(g).asc_nulls_last() for g in group_by], *order_by]
    rows = _sorted(df, keys)
    row = F.struct(*[F.col(g).alias(f"g{i}") for i, g in enumerate(group_by)], *[F.col(c).alias(f"c{i}") for i, c in enumerate(columns)])
    ends = rows.groupBy("_part").agg(F.max_by(row, "_pos").alias("_end"))
    ends = ends.select("_part", F.lag("_end").over(Window.orderBy("_part")).alias("_end"))
    inside = F.lag(row).over(Window.partitionBy("_part").orderBy("_pos"))
    out = rows.withColumn("_before", inside).join(F.broadcast(ends), "_part").withColumn("_before", F.coalesce("_before", "_end"))
    same = reduce(
        Column.__and__, [F.col(g).eqNullSafe(F.col(f"_before.g{i}")) for i, g in enumerate(group_by)], F.col("_before").isNotNull()
    )
    return out.withColumns({prefix + c: F.when(same, F.col(f"_before.c{i}")) for i, c in enumerate(columns)}).drop(
        "_part", "_pos", "_before", "_end"
    )


def running_sum(
    df: DataFrame, value: str, order_by: Sequence, partition_by: Sequence[str] = (), name: str = "running_sum"
) -> DataFrame:
    """Adds `name`: the sum of `value` over the rows of the group up to and including
    this one, in `order_by` order (a total order within the group)."""
    return _by_size(
        df,
        partition_by,
        lambda rows: rows.withColumn(name, F.sum(value).over(_so_far(partition_by, order_by))),
        lambda rows: _sum_across(rows, value, order_by, partition_by, name),
    )


def _so_far(partition_by: Sequence[str], order_by: Sequence) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(*[_sort_col(c) for c in order_by])
    return window.rowsBetween(Window.unboundedPreceding, 0)


def _sum_across(df: DataFrame, value: str, order_by: Sequence, partition_by: Sequence[str], name: str) -> DataFrame:
    keys = [F.col(c).asc_nulls_last() for c in partition_by] + [_sort_col(c) for c in order_by]
    rows = _with_offsets(_sorted(df, keys), list(partition_by), F.sum(value))
    within = Window.partitionBy(*partition_by, "_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn(name, F.col("_offset") + F.sum(value).over(within)).drop("_part", "_pos", "_offset")


def last_known(df: DataFrame, value: str, order_by: Sequence, partition_by: Sequence[str] = (), name: str = "last_known") -> DataFrame:
    """Adds `name`: the `value` of the latest row of the group, up to and including this one, that
    has one, in `order_by` order (a total order within the group)."""
    return _by_size(
        df,
        partition_by,
        lambda rows: rows.withColumn(name, F.last(value, ignorenulls=True).over(_so_far(partition_by, order_by))),
        lambda rows: _last_across(rows, value, order_by, partition_by, name),
    )


def _last_across(df: DataFrame, value: str, order_by: Sequence, partition_by: Sequence[str], name: str) -> DataFrame:
    keys = [F.col(c).asc_nulls_last() for c in partition_by] + [_sort_col(c) for c in order_by]
    rows = _sorted(df, keys)
    group = list(partition_by)
    parts = rows.groupBy(*group, "_part").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col("_pos"))).alias("_last"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.last("_last", ignorenulls=True).over(before))
    rows = _join_parts(rows, parts.drop("_last"), group)
    within = Window.partitionBy(*group, "_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn(name, F.coalesce(F.last(value, ignorenulls=True).over(within), F.col("_before"))).drop("_part", "_pos", "_before")
