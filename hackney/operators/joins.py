"""Joins of the star schema.

Dimensions are small, so they are joined map-side by broadcasting them.  A
dimension is broadcast only when its size is bounded: either by construction
(a fixed label set, one year of days), or by counting it first.  Past the
bound the join falls back to Spark's shuffle join.
"""

from __future__ import annotations

import threading
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast after a count.  A few hundred thousand narrow
# rows is a few tens of megabytes on every executor.
MAX_BROADCAST_ROWS = 200_000

_counted: dict[tuple, int] = {}
_counted_lock = threading.Lock()


def plan_key(df: DataFrame) -> tuple:
    """Identity of a DataFrame's result: its canonical plan and input files.

    Equal keys mean the same computation over the same files, so a result
    derived from one (a row count) holds for the other; rewritten files
    change the key.
    """
    return (df.sparkSession.sparkContext.applicationId, df.semanticHash(), tuple(sorted(df.inputFiles())))


def bounded_count(df: DataFrame, limit: int) -> int:
    """min(row count, limit + 1), remembered per plan and input files."""
    key = (plan_key(df), limit)
    with _counted_lock:
        if key in _counted:
            return _counted[key]
    n = df.limit(limit + 1).count()
    with _counted_lock:
        _counted[key] = n
    return n


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so on a large input it
    stops early, and the caller's join is then left to the planner.
    """
    if bounded_count(df, max_rows) <= max_rows:
        return F.broadcast(df)
    return df


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a dimension whose row count is bounded by construction."""
    return F.broadcast(df)


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: Mapping[str, str],
    take: Mapping[str, str],
    how: str = "left",
    dim_bounded: bool = False,
) -> DataFrame:
    """Attach dimension columns by an equi-join.

    ``on`` maps columns of ``df`` to key columns of ``dim``; ``take`` maps
    dimension columns to the names they get in the result.  With the default
    left join unmatched rows stay, with NULL in the taken columns; NULL keys
    never match.
    """
    side = dim.select(
        *[F.col(k).alias(f"__key_{i}") for i, k in enumerate(on.values())],
        *[F.col(src).alias(dst) for src, dst in take.items()],
    )
    side = bounded_broadcast(side) if dim_bounded else broadcast_if_small(side)
    cond = None
    for i, left in enumerate(on.keys()):
        c = df[left] == side[f"__key_{i}"]
        cond = c if cond is None else cond & c
    out = df.join(side, cond, how)
    return out.drop(*[f"__key_{i}" for i in range(len(on))])


def join_roles(
    df: DataFrame,
    dim: DataFrame,
    roles: Mapping[str, str],
    dim_key: str,
    columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join one dimension once per role, prefixing its columns per role.

    ``roles`` maps a prefix (such as 'pu_') to the column of ``df`` holding
    that role's key.
    """
    small = broadcast_if_small(dim.select(dim_key, *columns))
    out = df
    for prefix, key in roles.items():
        side = small.select(
            F.col(dim_key).alias(f"__{prefix}key"),
            *[F.col(c).alias(f"{prefix}{c}") for c in columns],
        )
        out = out.join(side, out[key] == side[f"__{prefix}key"], how).drop(f"__{prefix}key")
    return out


def find_orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    parents = parent.select(F.col(pk).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
    return child.where(F.col(fk).isNotNull()).join(
        parents, child[fk] == parents["__pk"], "left_anti"
    )
