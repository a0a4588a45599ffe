"""Per-group winners over per-vehicle averages: fastest, ties and top-k.

A group here is one (hour, expressway) and may hold a large share of all
vehicles (expressway 0 carries over a quarter of the traffic), so none of
these gathers a whole group in one task:

* the single fastest vehicle is a ``max`` over one packed long key, which
  Spark combines map-side before the shuffle;
* ties join each vehicle to its group's maximum (a small per-group table
  that adaptive execution broadcasts once it has seen its size, or splits
  with its skew-join handling when it is not small);
* top-k ranks within salted sub-groups first, so the final per-group ranking
  sees at most ``salt_buckets * k`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.aggregates import avg_from_rank_key, speed_rank_key, vid_from_rank_key


def fastest_per_group(averages: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group: the vehicle with the highest avg_speed, smaller vid on ties.

    Input columns: ``keys``, vid, avg_speed.  Output: ``keys``, vid, avg_speed,
    vehicles (vehicles in the group).
    """
    best = averages.groupBy(*keys).agg(
        F.max(speed_rank_key("avg_speed", "vid")).alias("_best"),
        F.count(F.lit(1)).alias("vehicles"),
    )
    return best.select(
        *keys,
        vid_from_rank_key("_best").alias("vid"),
        avg_from_rank_key("_best").alias("avg_speed"),
        "vehicles",
    )


def ties_per_group(averages: DataFrame, keys: list[str]) -> DataFrame:
    """Every vehicle sharing its group's highest avg_speed, with ``tied`` = their number.

    Vehicles are counted per (group, avg_speed) value first; the group's
    maximum and how many vehicles hold it then come from that small table,
    and one join picks the winners out of the averages.
    """
    per_value = averages.groupBy(*keys, "avg_speed").agg(F.count(F.lit(1)).alias("_n"))
    top = per_value.groupBy(*keys).agg(
        F.max("avg_speed").alias("_max"), F.max_by("_n", "avg_speed").alias("tied"))
    winners = averages.join(top, on=keys).where(F.col("avg_speed") == F.col("_max"))
    return winners.drop("_max")


def top_k_per_group(averages: DataFrame, keys: list[str], k: int, salt_buckets: int = 32) -> DataFrame:
    """The k fastest vehicles per group ranked 1..k (avg_speed desc, vid asc).

    Exact: every vehicle of the final top k is in the top k of its own salt
    bucket, so the first pass loses nothing.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order = [F.col("avg_speed").desc(), F.col("vid").asc()]
    salted = averages.withColumn("_salt", F.pmod(F.xxhash64("vid"), F.lit(salt_buckets)))
    local = (
        salted.withColumn("_r", F.row_number().over(Window.partitionBy(*keys, "_salt").orderBy(*order)))
        .where(F.col("_r") <= k)
        .drop("_r", "_salt")
    )
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))
