"""Ride quotes: join rider requests with recently seen taxis nearby, and keep a
current-location table of taxis.

A rider ping at time t may be served by any taxi ping from t minus the reach
window up to t, at a Manhattan distance of at most the radius. The join is an
equi-join on a grid cell two radiuses wide and an hour bucket: a rider probes the
four cells that its reach may touch in its hour and the hour before, then the
exact time and distance tests filter the candidates.

In a crowded city most riders have very many taxis within reach. The nearest is
looked for within a short distance first, and further out only for riders that have none
there, so that few taxis are compared with each rider however many there are.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir, read_table, stored
from ..sources.topics import publish

RADIUS_M = 3000
REACH_SECONDS = 3600
BASE_CENTS = 300
CENTS_PER_KM = 150
HOUR_MICROS = 3600 * 1000000
QUOTE_TOPIC = "rider-quotes"
QUOTE_COLUMNS = ["rider_ping_id", "rider_id", "taxi_id", "distance_m", "cents"]


def _located(df: DataFrame) -> DataFrame:
    return df.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def _cell(c: Column, size: int) -> Column:
    return F.floor(c / F.lit(size)).cast("long")


def _hour(ts: str):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(HOUR_MICROS)).cast("long")


def _taxi_cells(taxis: DataFrame, radius: int) -> DataFrame:
    return _located(taxis).select(
        "taxi_id", F.col("ts").alias("taxi_ts"), F.col("x").alias("tx"), F.col("y").alias("ty"),
        _cell(F.col("x"), 2 * radius).alias("cx"), _cell(F.col("y"), 2 * radius).alias("cy"), _hour("ts").alias("h"))


def _probes(riders: DataFrame, radius: int) -> DataFrame:
    """Each rider ping once for every cell and hour in which a taxi may be within reach."""
    near = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dh).alias("dh"))
                     for dx in (0, 1) for dy in (0, 1) for dh in (-1, 0)])
    return (_located(riders)
            .select("ping_id", "rider_id", "ts", "x", "y",
                    _cell(F.col("x") - radius, 2 * radius).alias("rcx"), _cell(F.col("y") - radius, 2 * radius).alias("rcy"),
                    _hour("ts").alias("rh"), F.explode(near).alias("o"))
            .select("ping_id", "rider_id", "ts", "x", "y",
                    (F.col("rcx") + F.col("o.dx")).alias("cx"),
                    (F.col("rcy") + F.col("o.dy")).alias("cy"),
                    (F.col("rh") + F.col("o.dh")).alias("h")))


def _distance() -> Column:
    return (F.abs(F.col("x") - F.col("tx")) + F.abs(F.col("y") - F.col("ty"))).cast("long")


def _seen_lately(reach_s: int) -> Column:
    if reach_s > 3600:
        raise ValueError("the hour bucket covers a reach of at most one hour")
    return ((F.col("taxi_ts") <= F.col("ts"))
            & (F.col("taxi_ts") >= F.col("ts") - F.expr(f"INTERVAL {reach_s} SECONDS")))


def candidates(riders: DataFrame, taxis: DataFrame, radius: int = RADIUS_M,
               reach_s: int = REACH_SECONDS) -> DataFrame:
    """Every (rider ping, taxi ping) within reach: distance <= radius, taxi ts in [t - reach, t]."""
    joined = _probes(riders, radius).join(_taxi_cells(taxis, radius), ["cx", "cy", "h"])
    return (joined.withColumn("distance_m", _distance())
            .where((F.col("distance_m") <= radius) & _seen_lately(reach_s)))


def nearest_quotes(pairs: DataFrame) -> DataFrame:
    """Nearest candidate per rider ping (ties to the lower taxi id) and its price."""
    best = (pairs.groupBy("ping_id", "rider_id")
            .agg(F.min(F.struct("distance_m", "taxi_id")).alias("_b")))
    return best.select(
        F.col("ping_id").alias("rider_ping_id"), "rider_id", "_b.taxi_id", "_b.distance_m",
        (F.lit(BASE_CENTS) + F.floor(F.col("_b.distance_m") * CENTS_PER_KM / 1000))
        .cast("long").alias("cents"))


def search_distances(taxis: DataFrame, radius: int = RADIUS_M) -> list[int]:
    """Distances within which to look for taxis, each four times the one before, up to ``radius``.

    The first holds a few taxis where a usual taxi is.
    """
    around = _taxi_cells(taxis, radius).groupBy("cx", "cy", "h").agg(F.count(F.lit(1)).cast("double").alias("n"))
    crowd = around.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0] or 1
    steps = round(log(max(crowd / 4, 1), 16))
    return [max(1, radius // 4 ** step) for step in range(steps, 0, -1)] + [radius]


def quotes(riders: DataFrame, taxis: DataFrame, radius: int = RADIUS_M, reach_s: int = REACH_SECONDS) -> DataFrame:
    """Each rider ping's quote from the nearest taxi within reach, looked for in widening circles."""
    found, waiting = None, riders
    for distance in search_distances(taxis, radius):
        near = stored(nearest_quotes(candidates(waiting, taxis, distance, reach_s)), "quotes")
        found = near if found is None else found.unionByName(near)
        waiting = riders.join(found.select(F.col("rider_ping_id").alias("ping_id")), "ping_id", "left_anti")
    return found


def estimate_cost(spark: SparkSession, folder: str) -> DataFrame:
    """A price for each rider request from the nearest taxi seen nearby in the hour before; published to riders."""
    found = quotes(read_table(spark, folder, "rider_pings"), read_table(spark, folder, "taxi_pings"))
    publish_quotes(found, new_run_dir(spark, QUOTE_TOPIC))
    return found


def served_requests(riders: DataFrame, taxis: DataFrame, radius: int = RADIUS_M,
                    reach_s: int = REACH_SECONDS) -> DataFrame:
    """Rider pings that get a quote, each up to 8 times.

    A semi-join stops at the first taxi in a cell, so crowded squares don't pair all
    their riders with all their taxis.
    """
    cells = _taxi_cells(taxis, radius).select("taxi_ts", "tx", "ty", *(F.col(c).alias(f"taxi_{c}") for c in ("cx", "cy", "h")))
    same_cell = (F.col("cx") == F.col("taxi_cx")) & (F.col("cy") == F.col("taxi_cy")) & (F.col("h") == F.col("taxi_h"))
    return _probes(riders, radius).join(
        cells, same_cell & (_distance() <= radius) & _seen_lately(reach_s), "left_semi")


def supply_gaps(riders: DataFrame, taxis: DataFrame, square: int = 3000) -> DataFrame:
    """Per UTC hour and square of ``square`` metres: requests, those without a quote, and free taxis.

    Squares with neither a request nor a free taxi have no row. Repeated pings count once;
    pings without a place are ignored.
    """
    place = [_hour("ts").alias("h"), _cell(F.col("x"), square).alias("square_x"), _cell(F.col("y"), square).alias("square_y")]
    names = ["h", "square_x", "square_y"]
    zero = F.lit(0).cast("long")
    asked = (_located(riders).select("ping_id", *place, F.lit(False).alias("served"))
             .unionByName(served_requests(riders, taxis).select("ping_id", *place, F.lit(True).alias("served")))
             .groupBy("ping_id", *names).agg(F.max("served").alias("served"))
             .groupBy(*names).agg(F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("served")).alias("unserved"))
             .withColumn("free_taxis", zero))
    free = (_located(taxis).where("status = 'free'").select("taxi_id", *place).distinct()
            .groupBy(*names).agg(F.count("taxi_id").alias("free_taxis"))
            .withColumns({"requests": zero, "unserved": zero}))
    counts = [F.sum(c).alias(c) for c in ("requests", "unserved", "free_taxis")]
    return (asked.unionByName(free).groupBy(*names).agg(*counts)
            .withColumn("hour", F.timestamp_micros(F.col("h") * HOUR_MICROS))
            .select("hour", "square_x", "square_y", "requests", "unserved", "free_taxis"))


def taxi_supply_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Where and when riders get no quote, and where free taxis wait."""
    return supply_gaps(read_table(spark, folder, "rider_pings"), read_table(spark, folder, "taxi_pings"))


def latest_taxi_positions(taxis: DataFrame) -> DataFrame:
    last = F.max(F.struct("ts", "ping_id", "x", "y", "status")).alias("_p")
    return (_located(taxis).groupBy("taxi_id").agg(last)
            .select("taxi_id", "_p.ts", "_p.x", "_p.y", "_p.status"))


def taxi_latest_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Where every taxi was last seen."""
    return latest_taxi_positions(read_table(spark, folder, "taxi_pings"))


def publish_quotes(quotes: DataFrame, path: str, partitions: int = 16) -> DataFrame:
    """Publish each quote to the rider app topic, keyed by rider; returns receipts."""
    return publish(quotes.withColumn("ts", F.current_timestamp()), path, QUOTE_TOPIC,
                   partitions, F.col("rider_id"), order=["ts", "rider_ping_id"],
                   columns=QUOTE_COLUMNS)
