"""Exact and approximate quantiles and box-plot statistics per group.

The kind of group decides how its values are ordered:

* A station's days, or its days of one month, are bounded by the calendar.
  ``series_quantiles``, ``series_quantile_levels`` and ``series_box`` sort
  them in one array per group, in a single pass over the days.
* Any other group (a state, a geology class, a whole column) may hold any
  share of the rows.  ``exact_quantiles`` and ``box_stats`` reduce it to
  distinct values with counts and rank those by range partitioning, which
  spreads a large group over many tasks.

``approx_quantiles`` uses Spark's mergeable quantile sketch where a bounded
rank error is enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.operators.ordering import cumulative_ranks
from hydrolake.session import shared_dir

BOX_COLUMNS = ["n", "min", "q1", "median", "q3", "max", "whisker_lo", "whisker_hi"]


def _position(n: Column, p: float | Column, method: str) -> Column:
    """1-based fractional position of quantile ``p`` among ``n`` sorted values."""
    if method == "hazen":
        return F.least(F.greatest(n * F.lit(p) + F.lit(0.5), F.lit(1.0)), n.cast("double"))
    if method == "linear":
        return (n - 1) * F.lit(p) + F.lit(1.0)
    raise ValueError(f"unknown quantile method {method!r}")


def count_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``keys, value, _c``: each group's distinct non-null values with their counts.

    Computed once by a partially aggregated group-by and checkpointed to the
    shared folder, so the ranking and the whisker pass both read this compact
    table instead of rescanning the source.
    """
    keys = list(keys)
    shared_dir(df.sparkSession)
    counted = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    return counted.checkpoint(eager=True)


def ranked_values(df: DataFrame, keys: Sequence[str], value: str, counted: DataFrame | None = None) -> DataFrame:
    """Distinct values per group with the rank range they occupy and the group size.

    Returns ``keys, value, lo, hi, n``: the value sits at ranks ``lo..hi``
    (1-based, ascending) among the group's ``n`` non-null values.  ``counted``
    may pass the output of ``count_values`` computed earlier.
    """
    return cumulative_ranks(count_values(df, keys, value) if counted is None else counted, keys, value)


def _value_at(rank: Column) -> Column:
    # Inside an aggregate over ranked_values: the value occupying ``rank``.
    return F.max(F.when((F.col("lo") <= rank) & (rank <= F.col("hi")), F.col("_v")))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: dict[str, float],
    method: str = "linear",
    extra: dict[str, Column] | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Exact interpolated quantiles per group.

    ``method="linear"``: position ``1 + (n - 1)p`` (NumPy's default).
    ``method="hazen"``: position ``clamp(np + 0.5, 1, n)`` (Plotly's boxes).
    Returns ``keys, n`` and one column per entry of ``probs``; ``extra`` adds
    aggregates over the ranked distinct values (column ``_v`` is the value).
    """
    keys = list(keys)
    r = ranked_values(df, keys, value, counted).withColumnRenamed(value, "_v")
    n = F.col("n")
    cols = {}
    for name, p in probs.items():
        pos = _position(n, p, method)
        cols[f"_{name}_f"] = F.floor(pos)
        cols[f"_{name}_c"] = F.least(F.ceil(pos), n)
        cols[f"_{name}_h"] = pos - F.floor(pos)
    r = r.withColumns(cols)
    aggs = [F.max("n").alias("n")]
    for name in probs:
        aggs += [
            _value_at(F.col(f"_{name}_f")).alias(f"_{name}_a"),
            _value_at(F.col(f"_{name}_c")).alias(f"_{name}_b"),
            F.max(f"_{name}_h").alias(f"_{name}_h"),
        ]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    g = r.groupBy(*keys).agg(*aggs)
    out = g.withColumns(
        {
            name: F.col(f"_{name}_a") + F.col(f"_{name}_h") * (F.col(f"_{name}_b") - F.col(f"_{name}_a"))
            for name in probs
        }
    )
    return out.select(*keys, "n", *probs.keys(), *(extra or {}).keys())


def box_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    method: str = "hazen",
    with_outlier_count: bool = False,
) -> DataFrame:
    """Box-plot statistics per group over the non-null values of ``value``.

    Columns ``keys, n, min, q1, median, q3, max, whisker_lo, whisker_hi``
    (and ``n_outliers`` on request).  Whiskers reach the furthest values
    within 1.5 IQR of the box and never inside it.  The quartiles are
    computed once per group, then joined back to the group's distinct values
    (co-partitioned by the group keys) to place the whiskers.
    """
    keys = list(keys)
    src = df.select(*keys, F.col(value).alias("_x")).filter(F.col("_x").isNotNull())
    counted = count_values(src, keys, "_x")
    q = exact_quantiles(
        src,
        keys,
        "_x",
        {"q1": 0.25, "median": 0.5, "q3": 0.75},
        method=method,
        extra={"min": F.min("_v"), "max": F.max("_v")},
        counted=counted,
    )
    q = q.withColumn("_iqr", F.col("q3") - F.col("q1"))
    q = q.withColumn("_lf", F.col("q1") - 1.5 * F.col("_iqr")).withColumn("_hf", F.col("q3") + 1.5 * F.col("_iqr"))
    j = counted.join(q.select(*keys, "_lf", "_hf"), keys, "inner") if keys else counted.crossJoin(
        q.select("_lf", "_hf")
    )
    wagg = [
        F.min(F.when(F.col("_x") >= F.col("_lf"), F.col("_x"))).alias("_wl"),
        F.max(F.when(F.col("_x") <= F.col("_hf"), F.col("_x"))).alias("_wh"),
    ]
    if with_outlier_count:
        wagg.append(
            F.sum(F.when((F.col("_x") < F.col("_lf")) | (F.col("_x") > F.col("_hf")), F.col("_c")).otherwise(0)).alias(
                "_out_raw"
            )
        )
    w = j.groupBy(*keys).agg(*wagg) if keys else j.agg(*wagg)
    # Without keys, q and w are single-row global aggregates.
    out = q.join(w, keys, "inner") if keys else q.crossJoin(w)
    out = out.withColumn("whisker_lo", F.least(F.col("q1"), F.col("_wl"))).withColumn(
        "whisker_hi", F.greatest(F.col("q3"), F.col("_wh"))
    )
    cols = [*keys, *BOX_COLUMNS]
    if with_outlier_count:
        # Outliers lie strictly beyond the whiskers; the whiskers already sit on
        # the furthest values inside the fences, so this is the fence count.
        out = out.withColumn("n_outliers", F.col("_out_raw").cast("bigint"))
        cols.append("n_outliers")
    return out.select(*cols)


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: dict[str, float],
    accuracy: int = 10000,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Approximate quantiles per group within a rank error of ``n / accuracy``.

    Each answer is one of the group's values.  The sketch is built partially
    on every map task and merged, so a group of any size is summarised in
    bounded memory.
    """
    keys = list(keys)
    names = list(probs)
    arr = F.percentile_approx(F.col(value), [float(probs[k]) for k in names], accuracy)
    aggs = [F.count(F.col(value)).alias("n"), arr.alias("_qs")]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    g = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(*aggs)
    return g.select(
        *keys,
        "n",
        *[F.col("_qs")[i].alias(name) for i, name in enumerate(names)],
        *(extra or {}).keys(),
    )


def box_outliers(df: DataFrame, keys: Sequence[str], value: str, method: str = "hazen") -> DataFrame:
    """Rows of ``df`` whose value lies strictly beyond their group's whiskers.

    Keeps every column of ``df`` and adds ``whisker_lo`` and ``whisker_hi``.
    """
    keys = list(keys)
    box = box_stats(df, keys, value, method=method).select(*keys, "whisker_lo", "whisker_hi")
    j = df.filter(F.col(value).isNotNull()).join(box, keys)
    return j.filter((F.col(value) < F.col("whisker_lo")) | (F.col(value) > F.col("whisker_hi")))


def axis_extent(df: DataFrame, cols: Sequence[str], headroom: float = 1.05) -> DataFrame:
    """One row: ``<col>_lo = 0`` and ``<col>_hi = headroom * max(col)`` per column."""
    aggs = []
    for c in cols:
        aggs += [F.lit(0.0).alias(f"{c}_lo"), (F.lit(float(headroom)) * F.max(c)).alias(f"{c}_hi")]
    return df.agg(*aggs)


def _sorted_series(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    # ``keys, n, _values``: the group's non-null values in ascending order.
    values = df.filter(F.col(value).isNotNull()).groupBy(*keys)
    return values.agg(F.count(value).alias("n"), F.sort_array(F.collect_list(value)).alias("_values"))


def _quantile_in_values(p: float | Column, method: str) -> Column:
    position = _position(F.col("n"), p, method)
    below = F.element_at("_values", F.floor(position).cast("int"))
    above = F.element_at("_values", F.least(F.ceil(position), F.col("n")).cast("int"))
    return below + (position - F.floor(position)) * (above - below)


def series_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float], method: str = "linear"
) -> DataFrame:
    """``exact_quantiles`` for groups that the calendar bounds, one value a day at most."""
    found = [_quantile_in_values(p, method).alias(name) for name, p in probs.items()]
    return _sorted_series(df, keys, value).select(*keys, "n", *found)


def series_quantile_levels(
    df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float], method: str = "linear"
) -> DataFrame:
    """``series_quantiles`` as one row per group and level: ``keys, level, quantile``."""
    levels = F.array(*[F.struct(F.lit(k).alias("level"), F.lit(float(p)).alias("p")) for k, p in probs.items()])
    found = F.transform(
        levels,
        lambda asked: F.struct(
            asked["level"].alias("level"), _quantile_in_values(asked["p"], method).alias("quantile")
        ),
    )
    return _sorted_series(df, keys, value).select(*keys, F.inline(found))


def series_box(df: DataFrame, keys: Sequence[str], value: str, method: str = "hazen") -> DataFrame:
    """``box_stats`` for groups that the calendar bounds, one value a day at most."""
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    box = _sorted_series(df, keys, value).withColumns(
        {name: _quantile_in_values(p, method) for name, p in quartiles.items()}
    )
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    lowest = F.array_min(F.filter("_values", lambda x: x >= F.col("q1") - reach))
    highest = F.array_max(F.filter("_values", lambda x: x <= F.col("q3") + reach))
    return box.select(
        *keys,
        "n",
        F.array_min("_values").alias("min"),
        *quartiles,
        F.array_max("_values").alias("max"),
        F.least("q1", lowest).alias("whisker_lo"),
        F.greatest("q3", highest).alias("whisker_hi"),
    )
