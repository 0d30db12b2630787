"""Ranks, top-k with ties and stratified samples without a single hot task.

- :func:`count_beyond` counts, for each row, the rows with a strictly
  smaller (or larger) value over the whole table. A global ``rank()``
  window would run in one task; here distinct values are split into
  balanced ranges from approximate quantiles (a bounded list of boundaries),
  each range is ranked on its own and offset by the totals of the ranges
  before it (one small row per range).
- :func:`top_k_with_ties` ranks within groups after a salted pre-selection,
  so a group holding a third of the rows is first cut by many tasks.
- :func:`stratified_sample` keeps an exact share of each stratum, picked by
  a seeded hash, using bins so no stratum is ordered in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_bounds(df: DataFrame, columns: Sequence[str], ranges: int = 64,
                 negate: Sequence[bool] | None = None) -> list[list[float]]:
    """Approximate quantile boundaries splitting each column into ``ranges`` ranges.

    One pass over ``df`` for all columns; each list holds at most
    ``ranges - 1`` numbers, whatever the data size.
    """
    negate = list(negate) if negate is not None else [False] * len(columns)
    probe = df.select(*[(-F.col(c) if neg else F.col(c)).cast("double").alias(f"_q{i}")
                        for i, (c, neg) in enumerate(zip(columns, negate))])
    probabilities = [i / ranges for i in range(1, ranges)]
    found = probe.approxQuantile([f"_q{i}" for i in range(len(columns))], probabilities, 0.001)
    return [sorted(set(b)) for b in found]


def beyond_table(df: DataFrame, value: str, out: str, larger: bool = False,
                 bounds: Sequence[float] | None = None, total_col: str | None = None,
                 ranges: int = 64) -> DataFrame:
    """``(value, out)`` per distinct value: rows with a strictly smaller (or larger) value.

    ``value`` must be numeric and never NULL. ``bounds`` (from
    :func:`range_bounds`) split the values into ranges; ``total_col``, when
    given, also carries the total row count.
    """
    if bounds is None:
        bounds = range_bounds(df, [value], ranges, [larger])[0]
    signed = -F.col(value) if larger else F.col(value)
    counts = df.groupBy(F.col(value)).agg(F.count(F.lit(1)).alias("_c")) \
        .withColumn("_v", signed)
    bound_array = F.array(*[F.lit(float(b)) for b in bounds]) if bounds else \
        F.array().cast("array<double>")
    vd = F.col("_v").cast("double")
    counts = counts.withColumn("_r", F.size(F.filter(bound_array, lambda b: b <= vd)))
    totals = counts.groupBy("_r").agg(F.sum("_c").alias("_range_total"))
    # At most one row per range, so these windows and the broadcast stay small.
    offsets = totals.select(
        "_r",
        F.coalesce(F.sum("_range_total").over(
            Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"),
        F.sum("_range_total").over(Window.partitionBy(F.lit(0))).alias("_all"))
    within = counts.withColumn(
        "_inside",
        F.coalesce(F.sum("_c").over(
            Window.partitionBy("_r").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
    extra = [F.col("_all").cast("bigint").alias(total_col)] if total_col else []
    return within.join(F.broadcast(offsets), "_r").select(
        value, (F.col("_offset") + F.col("_inside")).cast("bigint").alias(out), *extra)


def count_beyond(df: DataFrame, value: str, out: str, larger: bool = False,
                 bounds: Sequence[float] | None = None, total_col: str | None = None,
                 ranges: int = 64) -> DataFrame:
    """Add ``out`` to every row: the rows whose ``value`` is strictly smaller (or larger)."""
    table = beyond_table(df, value, out, larger, bounds, total_col, ranges)
    return df.join(table, value, "inner")


def top_k_with_ties(df: DataFrame, group: Sequence[str], value: str, k: int,
                    salt_column: str, salts: int = 32, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank within ``group`` by ``value`` descending is at most ``k``.

    rank = 1 + rows in the group with a strictly larger value, so ties can
    give more than ``k`` rows. Each group is first split by a hash of
    ``salt_column`` into ``salts`` parts, and only rows ranked within ``k``
    inside their part go on; every row of the final answer survives that
    cut, and the final ranking sees at most ``k * salts`` rows per group
    plus ties.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_column)), F.lit(salts))
    salted = df.withColumn("_salt", salt)
    local = Window.partitionBy(*group, "_salt").orderBy(F.col(value).desc())
    candidates = salted.withColumn("_local_rank", F.rank().over(local)) \
        .where(F.col("_local_rank") <= k).drop("_salt", "_local_rank")
    final = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return candidates.withColumn(rank_col, F.rank().over(final).cast("int")) \
        .where(F.col(rank_col) <= k)


def seeded_uniform(col: str | Column, seed: int) -> Column:
    """A number in [0, 1) from a seeded hash of ``col``; the same for the same seed."""
    c = F.col(col) if isinstance(col, str) else col
    h = F.xxhash64(c, F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int,
                      id_col: str, bins: int = 1024) -> DataFrame:
    """``round(fraction * n)`` rows of each stratum of ``n`` rows, chosen by a seeded hash.

    Rows whose hash falls below a per-stratum threshold (set so that the
    stratum almost surely has more than enough) are binned by hash; whole
    bins are kept while they fit, and only the one bin that crosses the
    target is ordered, so no stratum is ever sorted in one task. The same
    input and seed always give the same sample; NULL strata are strata too.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    u = seeded_uniform(id_col, seed)
    rows = df.withColumn("_u", u).withColumn("_stratum_null", F.col(stratum).isNull())
    skey = [F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("_s"), "_stratum_null"]
    rows = rows.select("*", skey[0])
    sizes = rows.groupBy("_s", "_stratum_null").agg(F.count(F.lit(1)).alias("_n"))
    target = F.round(F.col("_n") * F.lit(fraction)).cast("bigint")
    margin = F.lit(5.0) * F.sqrt(target.cast("double")) + F.lit(5.0)
    sizes = sizes.select(
        "_s", "_stratum_null", target.alias("_k"),
        F.least(F.lit(1.0), (target.cast("double") + margin) / F.col("_n")).alias("_t"))
    cand = rows.join(sizes, ["_s", "_stratum_null"]).where(
        (F.col("_u") < F.col("_t")) & (F.col("_k") > 0))
    cand = cand.withColumn(
        "_bin", F.least(F.lit(bins - 1), F.floor(F.col("_u") / F.col("_t") * bins)).cast("int"))
    per_bin = cand.groupBy("_s", "_stratum_null", "_bin", "_k").agg(
        F.count(F.lit(1)).alias("_bin_rows"))
    before = Window.partitionBy("_s", "_stratum_null").orderBy("_bin") \
        .rowsBetween(Window.unboundedPreceding, -1)
    per_bin = per_bin.withColumn("_before", F.coalesce(F.sum("_bin_rows").over(before), F.lit(0)))
    per_bin = per_bin.where(F.col("_before") < F.col("_k")).select(
        "_s", "_stratum_null", "_bin", (F.col("_k") - F.col("_before")).alias("_need"),
        "_bin_rows")
    picked = cand.drop("_k").join(per_bin, ["_s", "_stratum_null", "_bin"])
    in_bin = Window.partitionBy("_s", "_stratum_null", "_bin").orderBy("_u", id_col)
    picked = picked.withColumn("_pos", F.row_number().over(in_bin)).where(
        (F.col("_bin_rows") <= F.col("_need")) | (F.col("_pos") <= F.col("_need")))
    return picked.select(*df.columns)


def sample_bounds(n: int, fraction: float) -> tuple[float, float]:
    """Accepted sample size range for a stratum of ``n`` rows (for checks)."""
    expected = fraction * n
    spread = 3 * math.sqrt(expected) + 1
    return math.floor(expected) - spread, math.ceil(expected) + spread
