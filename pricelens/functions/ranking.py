"""Global ordinals, exact quantiles and order statistics without one partition.

A window with no partitioning moves every row into one task.  Instead rows
are range-partitioned on the ordering columns, sorted within each partition
and numbered there; a small table of per-partition row counts (one row per
partition, so its size is bounded by the partition count) turns the local
numbers into global ones.  Range partitioning samples the ordering key, so a
group that holds a large share of the rows is spread over many partitions
rather than landing in one task.

Exact quantiles and order statistics come from value counts.  Values are first
counted by magnitude, which tells how large the value at a position is; only
values of that magnitude are then ordered, and the one whose running count
covers the position is taken.  So few rows move, and a value that most rows
share is a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.runtime import materialize, shuffle_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition in the upper bits


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def order_index(df: DataFrame, order_cols: Sequence, index_col: str = "seq",
                num_partitions: int | None = None, name: str = "ordered") -> DataFrame:
    """Add a 0-based global position ``index_col`` in the order of ``order_cols``.

    The ordering should be total (end it with a unique key) when the position
    itself matters; for quantiles equal values may come in any order.  The
    numbered table is written once, so every later use sees the same numbers.
    """
    n = num_partitions or shuffle_partitions(df.sparkSession)
    keys = _cols(order_cols)
    numbered = (df.repartitionByRange(n, *keys)
                .sortWithinPartitions(*keys)
                .withColumn("_row_tag", F.monotonically_increasing_id()))
    numbered = materialize(numbered, name)
    part = F.shiftright(F.col("_row_tag"), _LOCAL_BITS)
    local = F.col("_row_tag").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per range partition: a bounded table, safe to order in one task.
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    return (numbered.withColumn("_part", part).withColumn("_local", local)
            .join(F.broadcast(offsets), "_part")
            .withColumn(index_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset", "_row_tag"))


def group_ranks(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence,
                rank_col: str = "rank", name: str = "grouped") -> DataFrame:
    """Add a 0-based ``rank_col`` within each group, in ``order_cols`` order,
    plus ``_group_rows`` (the group's size).  Groups of any size are split
    across tasks."""
    indexed = order_index(df, list(group_cols) + list(order_cols), index_col="_pos", name=name)
    if group_cols:
        stats = indexed.groupBy(*group_cols).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_group_rows"))
        joined = join_null_safe(indexed, stats, group_cols)
    else:
        total = indexed.count()
        joined = indexed.withColumn("_group_rows", F.lit(total).cast("bigint")).withColumn("_start", F.lit(0).cast("bigint"))
    return joined.withColumn(rank_col, F.col("_pos") - F.col("_start")).drop("_pos", "_start")


def count_values(df: DataFrame, group_cols: Sequence[str], value_col: str, name: str) -> DataFrame:
    """Each group's distinct values ``_v`` and how often they occur, ``_times``.

    Nulls are left out.  Values lie in order over the range partitions ``_part``.
    A value that most rows share is counted in every task before the shuffle
    and is one row here, so it weighs no more than a rare one.
    """
    keys = [*group_cols, "_v"]
    counted = (df.select(*group_cols, F.col(value_col).alias("_v")).where(F.col("_v").isNotNull())
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("_times")))
    ranged = counted.repartitionByRange(shuffle_partitions(df.sparkSession), *keys)
    return materialize(ranged.withColumn("_part", F.spark_partition_id()), name)


def _magnitude(value: Column) -> Column:
    """A whole number that never falls as the value grows; values within about 2 percent mostly share one."""
    size = F.abs(value.cast("double"))
    # The smallest double is 2 to the power of -1074, so sizes are positive; infinity and NaN come last.
    step = F.when(size < F.lit(float("inf")), F.floor(F.log2(size) * 32) + 40_000).otherwise(F.lit(100_000))
    return F.when(size == 0, F.lit(0)).when(value < 0, -step).otherwise(step).cast("int")


def _values_at(df: DataFrame, group_cols: Sequence[str], value_col: str, targets_fn, name: str) -> DataFrame:
    """Values of ``df`` (nulls left out) at positions chosen per group.

    ``targets_fn(n)`` maps a group's row count column to a list of
    ``(label, position column)``; the result has ``group_cols``, ``label``,
    ``value`` and ``n``.
    """
    inner = [*group_cols, "_size"]
    rows = df.select(*group_cols, F.col(value_col).alias("_v")).where(F.col("_v").isNotNull()).withColumn("_size", _magnitude(F.col("_v")))
    group = Window.partitionBy(*group_cols)
    smaller = group.orderBy("_size").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*inner).agg(F.count(F.lit(1)).alias("_rows")).select(
        *inner, "_rows", F.sum("_rows").over(group).alias("n"), F.coalesce(F.sum("_rows").over(smaller), F.lit(0)).alias("_start"))
    # Written, so that its true size is known and a small one is broadcast.
    wanted = materialize(_targets(sizes, targets_fn(F.col("n")), [*inner, "n"]), f"{name}_wanted")

    near = join_null_safe(rows, wanted.select(*inner).distinct(), inner, "left_semi")
    values = count_values(near, inner, "_v", name)
    # Values of one magnitude lie in neighbouring partitions: at most magnitudes + partitions rows.
    earlier = Window.partitionBy(*inner).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shares = values.groupBy("_part", *inner).agg(F.sum("_times").alias("_rows")).withColumn(
        "_start", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    asked = join_null_safe(shares, wanted, inner).where("at >= _start and at < _start + _rows").select(
        "_part", *inner, "n", "label", (F.col("at") - F.col("_start")).alias("at"))
    inside = Window.partitionBy("_part", *inner).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    placed = values.withColumn("_upto", F.sum("_times").over(inside))
    picked = join_null_safe(placed, asked, ["_part", *inner]).where("at < _upto and at >= _upto - _times")
    return picked.select(*group_cols, "n", "label", F.col("_v").alias("value"))


def _targets(shares: DataFrame, targets: Sequence[tuple], keep: Sequence[str]) -> DataFrame:
    """The share of each group's rows that holds a position, as ``label`` and ``at``, counted from the share's start."""
    return shares.select(*keep, "_rows", F.explode(F.array(*[
        F.struct(F.lit(label).alias("label"), (position.cast("bigint") - F.col("_start")).alias("at"))
        for label, position in targets])).alias("_t")).where("_t.at >= 0 and _t.at < _rows").select(*keep, "_t.label", "_t.at")


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                    group_cols: Sequence[str] = (), name: str = "quantiles") -> DataFrame:
    """Linearly interpolated quantiles (position (n-1)p) per group, nulls ignored.

    Returns one row per group and probability: ``group_cols``, ``p``,
    ``quantile`` and ``n`` (non-null values in the group).
    """
    group_cols = list(group_cols)

    def targets(n):
        out = []
        for i, p in enumerate(probs):
            h = (n - 1).cast("double") * F.lit(float(p))
            out.append((f"lo{i}", F.floor(h)))
            out.append((f"hi{i}", F.ceil(h)))
        return out

    picked = _values_at(df, group_cols, value_col, targets, name)
    rows = []
    keyed = picked.groupBy(*group_cols, "n").pivot("label", [f"{s}{i}" for i in range(len(probs)) for s in ("lo", "hi")]).agg(F.first("value"))
    for i, p in enumerate(probs):
        h = (F.col("n") - 1).cast("double") * F.lit(float(p))
        frac = h - F.floor(h)
        q = F.col(f"lo{i}") + (F.col(f"hi{i}") - F.col(f"lo{i}")) * frac
        rows.append(F.struct(F.lit(float(p)).alias("p"), q.alias("quantile")))
    return (keyed.select(*group_cols, "n", F.explode(F.array(*rows)).alias("_q"))
            .select(*group_cols, "_q.p", "_q.quantile", "n"))


def exact_quantile_row(df: DataFrame, value_col: str, probs: Sequence[float], name: str = "quantiles") -> dict:
    """Global exact quantiles as a small dict {p: value} on the driver (None if empty)."""
    rows = exact_quantiles(df, value_col, probs, name=name).collect()
    found = {float(r["p"]): r["quantile"] for r in rows}
    return {float(p): found.get(float(p)) for p in probs}


def rows_at(df: DataFrame, value_col: str, tie_col: str, positions: Sequence[int]) -> list[tuple]:
    """(value, tie) of the rows at 0-based ``positions`` in the order of both columns, without sorting the rows.

    Neither column may hold nulls.  Ties are only looked up among the rows that share a found value.
    """
    if not positions:
        return []
    picked = _values_at(df, [], value_col, lambda n: [(str(i), F.lit(p)) for i, p in enumerate(positions)], "positions")
    values = {int(r["label"]): r["value"] for r in picked.collect()}
    distinct = sorted(set(values.values()))
    smaller = df.agg(*[F.count_if(F.col(value_col) < F.lit(v)) for v in distinct]).first()
    below = dict(zip(distinct, smaller))
    inside = [(str(i), F.when(F.col(value_col) == F.lit(values[i]), F.lit(p - below[values[i]])).otherwise(F.lit(-1)))
              for i, p in enumerate(positions)]
    tied = _values_at(df.where(F.col(value_col).isin(distinct)), [value_col], tie_col, lambda n: inside, "ties")
    ties = {int(r["label"]): r["value"] for r in tied.collect()}
    return [(values[i], ties[i]) for i in range(len(positions))]


def conformal_rank(n: Column, alpha: float) -> Column:
    """1-based rank of the conformal order statistic: min(n, ceil((n+1)(1-alpha)) + 1).

    The level ceil((n+1)(1-alpha))/n is taken as the 'higher' quantile of n
    values, which lands one rank above the textbook k; k is computed in doubles.
    """
    k = F.ceil((n + 1).cast("double") * F.lit(1.0 - alpha))
    return F.least(n, k + 1)


def conformal_k(n: Column, alpha: float) -> Column:
    return F.ceil((n + 1).cast("double") * F.lit(1.0 - alpha)).cast("bigint")


def order_statistics(df: DataFrame, value_col: str, rank_fn, group_cols: Sequence[str] = (),
                     name: str = "order_stat") -> DataFrame:
    """The ``rank_fn(n)``-th smallest non-null value (1-based) per group.

    Returns ``group_cols``, ``n`` and ``value``.
    """
    picked = _values_at(df, list(group_cols), value_col, lambda n: [("k", rank_fn(n) - 1)], name)
    return picked.drop("label")


def equal_count_band(rank0: Column, n: Column, q: Column) -> Column:
    """Band 1..q of a 0-based rank r among n rows: max(1, ceil(r*q/(n-1))), 1 if n = 1.

    Equal-count bands as interpolated quantile cuts give; unlike ``ntile`` the
    uneven remainders fall on the alternate bands.
    """
    return F.when(n <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil(rank0.cast("double") * q / (n - 1).cast("double")))).cast("int")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; keys appear once.

    The right side's keys are renamed first, so two frames derived from the
    same table join without ambiguity.
    """
    renamed = right
    for i, k in enumerate(keys):
        renamed = renamed.withColumnRenamed(k, f"_jk{i}")
    cond = [left[k].eqNullSafe(renamed[f"_jk{i}"]) for i, k in enumerate(keys)]
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_jk{i}" for i in range(len(keys))])
