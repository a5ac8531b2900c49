"""Version selection over change logs.

Change logs hold several row versions per natural key. The jobs keep one
version per key by an ordered list of tie-breakers (newest update, then
newest load, ...). ``latest_per_key`` does this as an aggregation:
``max(struct(rank, row))`` per key. Unlike ``row_number`` over a window,
the aggregate combines map-side, so a key holding a third of all rows is
reduced inside every input task before the shuffle instead of landing
whole in one sort.

Rank components are oriented so that "greater wins": numbers and times are
negated for ascending order; text can only be negated by direction choice,
so when text tie-breakers point both ways the job falls back to a window.
NULL never wins, whatever the direction.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Order:
    """One tie-breaker: a column name or a builder of an expression, and a direction.

    Expressions are built when a job runs, so orders can be module
    constants without an active Spark session.
    """

    source: str | Callable[[], Column]
    descending: bool

    @property
    def expr(self) -> Column:
        return F.col(self.source) if isinstance(self.source, str) else self.source()


def desc(x: str | Callable[[], Column]) -> Order:
    return Order(x, True)


def asc(x: str | Callable[[], Column]) -> Order:
    return Order(x, False)


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _columns_and_kinds(df: DataFrame, orders: list[Order]) -> tuple[list[str], list[T.DataType]]:
    """The frame's columns and the data types of all order expressions, from one analysis of the plan."""
    schema = df.select("*", *[o.expr.alias(f"__kind{i}") for i, o in enumerate(orders)]).schema
    n = len(schema.fields) - len(orders)
    return [f.name for f in schema.fields[:n]], [f.dataType for f in schema.fields[n:]]


def _oriented(order: Order, dt: T.DataType, want_max: bool) -> Column | None:
    """Expression that sorts so that the preferred row is the greatest (or least)."""
    e = order.expr
    flip = order.descending != want_max
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        e = F.unix_micros(e.cast("timestamp"))
        dt = T.LongType()
    elif isinstance(dt, T.DateType):
        e = F.unix_date(e)
        dt = T.IntegerType()
    elif isinstance(dt, T.BooleanType):
        e = e.cast("int")
        dt = T.IntegerType()
    if isinstance(dt, _NUMERIC):
        if isinstance(dt, T.DecimalType):
            e = e.cast(T.DecimalType(38, max(dt.scale, 0)))
        return -e if flip else e
    # text and other orderable types cannot be negated
    return None if flip else e


def _null_guard(order: Order, want_max: bool) -> Column:
    """Leading component that makes a NULL value lose."""
    isnull = order.expr.isNull()
    return (~isnull) if want_max else isnull


def latest_per_key(
    df: DataFrame,
    keys: list[str | Column],
    orders: list[Order],
) -> DataFrame:
    """One row per key: the row that ranks first by ``orders``.

    ``keys`` may be column names or expressions (for example a numeric key
    cast from text). NULL key values form their own group. The output has
    the columns of ``df``, all of which travel through the aggregation as
    one struct that the optimizer cannot prune, so callers select the
    columns they need first (long text in particular). Rows still tied on
    every order component are resolved by the full row, so the result is
    deterministic.
    """
    key_cols = []
    for i, k in enumerate(keys):
        if isinstance(k, str):
            key_cols.append(F.col(k).alias(f"__k{i}"))
        else:
            key_cols.append(k.alias(f"__k{i}"))
    columns, kinds = _columns_and_kinds(df, orders)
    for want_max in (True, False):
        parts = []
        ok = True
        for j, o in enumerate(orders):
            e = _oriented(o, kinds[j], want_max)
            if e is None:
                ok = False
                break
            parts.append(_null_guard(o, want_max).alias(f"g{j}"))
            parts.append(e.alias(f"o{j}"))
        if not ok:
            continue
        rank = F.struct(*parts) if parts else F.lit(0)
        payload = F.struct(*[F.col(c) for c in columns])
        best = F.struct(rank.alias("r"), payload.alias("p"))
        agg = F.max(best) if want_max else F.min(best)
        return df.groupBy(*key_cols).agg(agg.alias("__best")).select("__best.p.*")
    return latest_per_key_window(df, keys, orders)


def latest_per_key_window(df: DataFrame, keys: list[str | Column], orders: list[Order]) -> DataFrame:
    """Window form of ``latest_per_key``, for mixed-direction text tie-breakers."""
    sort = []
    for o in orders:
        sort.append(o.expr.desc_nulls_last() if o.descending else o.expr.asc_nulls_last())
    sort += [F.col(c).asc_nulls_last() for c in df.columns]
    part = [F.col(k) if isinstance(k, str) else k for k in keys]
    w = Window.partitionBy(*part).orderBy(*sort)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def latest_as_of(
    df: DataFrame,
    keys: list[str | Column],
    orders: list[Order],
    cutoff_col: str,
    cutoff,
    keep: Column | None = None,
) -> DataFrame:
    """Versions before ``cutoff``, ranked first and only then tested by ``keep``.

    Filtering before ranking would let an older active row survive a later
    deactivation; ranking first hides it.
    """
    ranked = latest_per_key(df.filter(F.col(cutoff_col) < F.lit(cutoff)), keys, orders)
    return ranked.filter(keep) if keep is not None else ranked
