"""Duplicate handling for the destination table.

Three designs for living with repeated inserts:

* :func:`drop_replays` keeps each delivery once (unique key);
* :func:`latest_per_key` keeps the newest row per key (replacing table);
* :func:`sum_per_key` adds counters per key (summing table).

Summing counts a redelivered row twice, so drop replays first when that
matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool import schemas


def drop_replays(messages: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """One row per delivery key, all columns unchanged; or one row per ``key``.

    Rows that share a delivery key are identical copies, so removing equal
    rows is the same as keeping one per key. Grouping on all columns plans a
    hash aggregate with map-side combining; keeping the first row per key
    would need a sort-based aggregate over binary payloads.
    """
    return messages.distinct() if key is None else messages.dropDuplicates(list(key))


def latest_per_key(rows: DataFrame, key: Sequence[str], order: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """For each key, the values of the row greatest in ``order``.

    With a single ordering column the values are picked with one
    ``max_by`` each, which keeps every buffer fixed-width (hash aggregate).
    A composite ordering compares structs (sort-based aggregate); both
    aggregate map-side first, so a hot key is reduced before the shuffle.
    """
    if len(order) == 1:
        o = F.col(order[0])
        aggs = [F.max_by(F.col(v), o).alias(v) for v in values]
    else:
        best = F.max_by(F.struct(*values), F.struct(*order)).alias("_best")
        aggs = [best]
    out = rows.groupBy(*key).agg(*aggs)
    if len(order) != 1:
        out = out.select(*key, *[F.col("_best")[v].alias(v) for v in values])
    return out


def exact_sum(c: str) -> Column:
    """Sum of a BIGINT column that raises an error instead of overflowing."""
    return F.try_sum(F.col(c))


def checked(total: Column, name: str) -> Column:
    return (F.when(total.isNull(), F.raise_error(F.lit(f"{name} sum exceeds a signed 64-bit integer"))
                   .cast("bigint"))
            .otherwise(total))


def sum_per_key(rows: DataFrame, key: Sequence[str] = tuple(schemas.TABLE_KEY),
                values: Sequence[str] = ("view_cnt", "gift_cnt")) -> DataFrame:
    """Exact sums of ``values`` per key; groups summing to zero are kept.

    A sum beyond a signed 64-bit integer fails the job rather than wrapping
    (``try_sum`` turns overflow into NULL, which is then raised).
    """
    sums = rows.groupBy(*key).agg(*[exact_sum(v).alias(v) for v in values])
    return sums.select(*key, *[checked(F.col(v), v).alias(v) for v in values])
