"""Join helpers that stay safe when one key is hot.

A price series' index feed is tiny (hundreds of months) but every series on
that index joins to it, so ``index_code`` is a heavily skewed join key: one
index may serve a third of all series.  A shuffle join on it would send all
those series to one task.  ``join_bounded`` broadcasts the small side only
after counting it against a row bound; beyond the bound it salts the join so
a hot key is spread over many tasks instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may have to be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000

# Salt buckets used when the "small" side turns out not to be small.
DEFAULT_SALT_BUCKETS = 64


def join_bounded(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Join ``big`` to ``small`` on equal ``on`` columns without a hot task.

    ``how`` is ``inner`` or ``left`` (``big`` preserved), the two joins in
    which the small side may be broadcast.  The row count is an action over
    the small side only; callers pass sides derived from small inputs, so
    computing it once for the count and once for the broadcast is cheap, and
    nothing stays cached in a long-running session.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"join_bounded supports inner and left joins, not {how!r}")
    if small.count() <= max_broadcast_rows:
        return big.join(F.broadcast(small), on, how)
    salt = "__salt"
    # A hash of the row gives the same salt when a task runs again.
    salted_big = big.withColumn(salt, F.pmod(F.xxhash64(*big.columns), F.lit(salt_buckets)).cast("int"))
    salted_small = small.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_big.join(salted_small, [*on, salt], how).drop(salt)


def join_listed(
    rows: DataFrame,
    keys: DataFrame,
    on: list[str],
    how: str = "left_semi",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The rows whose key is among ``keys``, or with ``left_anti`` those whose key is not.

    Only the keys travel while they fit the row bound.  Spark alone would
    shuffle all ``rows`` as soon as the keys take more than a few megabytes.
    """
    if how not in ("left_semi", "left_anti"):
        raise ValueError(f"join_listed supports left_semi and left_anti joins, not {how!r}")
    listed = keys.select(*on).distinct()
    return rows.join(F.broadcast(listed) if listed.count() <= max_broadcast_rows else listed, on, how)
