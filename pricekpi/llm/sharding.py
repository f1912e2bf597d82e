"""Assigns rows to shards by descending a tree of regions, racks and shards with weighted hash draws.

At each level every child draws a number from the row's key and its own name, and the child with the
smallest draw for its weight wins. A child's draws do not depend on its siblings, so a change of weight
moves rows only into or out of the subtrees whose weights change. A shard that is added as a region of
its own takes rows only into itself.

Rows with equal keys go to the same shard, and so do rows with a null key. Slots number a shard's rows
from 0 without gaps; rows with equal keys get different slots in any order.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of a shard that are numbered on their own: a task sorts one part, never a whole shard.
PARTS = 1024


class Shard(NamedTuple):
    """A shard's place in the tree, its number and its weight. A node weighs what its shards weigh."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 4, racks: int = 2) -> list[Shard]:
    """Equal shards, filled rack by rack and region by region."""
    return [Shard(f"region{i // (per_rack * racks)}", f"rack{i // per_rack}", i) for i in range(shards)]


def _drawn(key: Column, weights: dict[object, float]) -> Column:
    """The name that wins the draw: exponential numbers, each with its weight as rate."""
    draws = []
    for name, weight in weights.items():
        if weight > 0:
            uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(str(name))), 11) + 0.5) * 2.0**-53
            draws.append(F.struct((-F.log(uniform) / weight).alias("draw"), F.lit(name).alias("name")))
    return F.array_min(F.array(*draws))["name"] if draws else F.lit(None)


def _weights(shards: Sequence[Shard], level: str) -> dict[object, float]:
    total: dict[object, float] = {}
    for shard in shards:
        name = getattr(shard, level)
        total[name] = total.get(name, 0.0) + shard.weight
    return total


def _descend(key: Column, shards: Sequence[Shard], levels: Sequence[str]) -> Column:
    level, *below = levels
    weights = _weights(shards, level)
    if not below:
        return _drawn(key, weights)
    drawn, found = _drawn(key, weights), F.lit(None).cast("int")
    for name in weights:
        inside = _descend(key, [s for s in shards if getattr(s, level) == name], below)
        found = F.when(drawn == name, inside).otherwise(found)
    return found


def shard_of(key: Column, shards: Sequence[Shard]) -> Column:
    """The number of the shard that the key belongs to."""
    if not any(s.weight > 0 for s in shards):
        raise ValueError("no shard has a positive weight")
    return _descend(key, shards, ["region", "rack", "number"])


def with_slots(rows: DataFrame, key_col: str, shard_col: str = "shard", slot_col: str = "slot") -> DataFrame:
    """Adds each row's place in its shard, in an order given by the key's hash."""
    part = F.pmod(F.xxhash64(key_col), F.lit(PARTS))
    sizes = rows.groupBy(F.col(shard_col).alias("s"), part.alias("p")).agg(F.count("*").alias("n"))
    before = Window.partitionBy("s").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    # At most PARTS rows for each shard.
    starts = sizes.select("s", "p", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    placed = rows.select(F.struct("*").alias("row"), F.col(shard_col).alias("s"), part.alias("p"))
    within = Window.partitionBy("s", "p").orderBy(F.xxhash64(F.col("row")[key_col]), F.col("row")[key_col])
    numbered = placed.withColumn("k", F.row_number().over(within) - 1)
    slot = (F.col("start") + F.col("k")).cast("long").alias(slot_col)
    return numbered.join(F.broadcast(starts), ["s", "p"]).select("row.*", slot)
