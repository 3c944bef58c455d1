"""Cleaning, typing and deduplication: bronze text to silver rows.

Silver applies, in order: drop rows without a key, trim every text field,
type the six measures, parse the date, validate the time, keep one row per
trimmed key, add the date parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions import rules
from ridelake.functions.schema import FIELD_NAMES, MEASURES

KEY = "Booking_ID"


def require_keys(df: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Drop rows whose key is NULL; an empty key survives."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def nan_to_null(df: DataFrame, cols: Sequence[str] = MEASURES) -> DataFrame:
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in cols})


def keep_non_negative(df: DataFrame, cols: Sequence[str] = ("Booking_Value", "Ride_Distance")) -> DataFrame:
    """Keep rows whose columns are each NULL, NaN or at least 0."""
    cond = None
    for c in cols:
        ok = F.col(c).isNull() | F.isnan(c) | (F.col(c) >= 0)
        cond = ok if cond is None else cond & ok
    return df.filter(cond)


def add_date_parts(df: DataFrame, col: str = "Date") -> DataFrame:
    return df.withColumns(
        {"year": F.year(col), "month": F.month(col), "day": F.dayofmonth(col)}
    )


def cleaned_columns(key: str = KEY) -> list[Column]:
    """Silver's cleaning of the 22 bronze text fields as one projection."""
    out = []
    for n in FIELD_NAMES:
        t = F.trim(F.col(n))
        if n in MEASURES:
            out.append(rules.unsigned_number(t).alias(n))
        elif n == "Date":
            out.append(rules.strict_date(t).alias(n))
        elif n == "Time":
            out.append(rules.strict_time(t).alias(n))
        else:
            out.append(t.alias(n))
    return out


def clean_bronze(bronze: DataFrame, key: str = KEY) -> DataFrame:
    """Every keyed bronze row, trimmed and typed; repeats stay repeated."""
    return require_keys(bronze, [key]).select(*cleaned_columns(key))


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """One whole row per key; NULL keys form one group.

    Without ``order_by`` the kept row is the least one in column order, so the
    pick is reproducible.  Picking whole rows needs them sorted by key.  They
    are shuffled first, so that a task sorts one shuffle partition and not all
    rows of an input split, and a later join on ``keys`` needs no new shuffle.
    """
    rest = [c for c in df.columns if c not in keys]
    if order_by is None:
        packed = F.min(F.struct(*[F.col(f"`{c}`") for c in rest])).alias("_row")
    else:
        packed = F.min_by(F.struct(*[F.col(f"`{c}`") for c in rest]), F.struct(*order_by)).alias("_row")
    out = df.repartition(*[F.col(f"`{k}`") for k in keys]).groupBy(*keys).agg(packed)
    return out.select(*[F.col(f"`{k}`") if k in keys else F.col(f"_row.`{k}`") for k in df.columns])


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def union_domain(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """The distinct values of several columns taken together, NULL included."""
    return df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias(name)).distinct()


def only_new(df: DataFrame, existing: DataFrame, keys: Sequence[str], null_keys: bool = True) -> DataFrame:
    """Rows whose key is not in ``existing``; NULL keys match each other.

    Say ``null_keys=False`` where ``df`` has none: rows that are already
    partitioned by their keys, as after ``dedup_by_key``, then stay in place
    and only the stored keys are shuffled.

    The stored keys are merged in, never broadcast: Spark judges their size by
    that of their compressed files, and every task would hold all of them.
    """
    stored = existing.select(*[F.col(k).alias(f"_stored_{k}") for k in keys]).hint("merge")
    same = Column.eqNullSafe if null_keys else Column.__eq__
    cond = [same(df[k], stored[f"_stored_{k}"]) for k in keys]
    return df.join(stored, on=cond, how="left_anti")


def silver_rows(bronze: DataFrame, key: str = KEY) -> DataFrame:
    """Bronze to silver content: clean, one row per trimmed key, date parts."""
    cleaned = clean_bronze(bronze, key)
    return add_date_parts(dedup_by_key(cleaned, [key]))


def timed_silver_rows(bronze: DataFrame, key: str = KEY, position: Sequence[str] = ("timestamp", "partition", "offset")) -> DataFrame:
    """As ``silver_rows``, but of each key the row that came first in the log, with its ``position``."""
    cleaned = require_keys(bronze, [key]).select(*cleaned_columns(key), *position)
    return add_date_parts(dedup_by_key(cleaned, [key], order_by=[F.col(c) for c in position]))
