"""Questions about a timetable: aircraft needed, and flights that connect.

Both take ``timed_flights``.  A busy airport's flights are cut by time, so they
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000


def fleet_needed(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """``(id, at_start, at_end)``: fewest aircraft at each airport that let every flight leave on time.

    An aircraft can leave at the moment it lands.
    """
    moves = flights.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.col("leaves").alias("at"), F.lit(1).alias("gone")),
        F.struct(F.col("dst").alias("id"), F.col("lands").alias("at"), F.lit(-1).alias("gone")))).alias("m")).select("m.*")
    net = moves.groupBy("id", "at").agg(F.sum("gone").alias("gone")).withColumn("day", F.floor(F.col("at") / DAY))
    within = F.sum("gone").over(Window.partitionBy("id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    days = net.withColumn("so_far", within).groupBy("id", "day").agg(F.max("so_far").alias("most"), F.sum("gone").alias("gone"))
    earlier = F.coalesce(F.sum("gone").over(Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    need = days.select("id", (earlier + F.col("most")).alias("most"), "gone").groupBy("id").agg(
        F.greatest(F.max("most"), F.lit(0)).alias("at_start"), F.sum("gone").alias("gone"))
    none = F.lit(0).cast("long")
    return airports.select("id").join(need, "id", "left").select(
        "id", F.coalesce("at_start", none).alias("at_start"), F.coalesce(F.col("at_start") - F.col("gone"), none).alias("at_end"))


def onward_flights(flights: DataFrame, wait: int) -> DataFrame:
    """Each of the distinct ``flights`` with ``next``, the first other flight from where it lands.

    ``next`` is ``(leaves, dst, flight_no, ...)``, or null if none leaves within ``wait``
    microseconds; of several at one moment it is the first by target and number.
    """
    # a landing looks for departures in its own span of ``wait`` and in the one after it
    span = F.floor(F.col("leaves") / wait)
    departures = flights.select(F.col("src").alias("at"), F.explode(F.array(span - 1, span)).alias("span"),
                                F.struct("leaves", "dst", "flight_no", "dep_ts", "minutes").alias("leaving"))
    after = F.lead("leaving").over(Window.partitionBy("at", "span").orderBy("leaving"))
    departures = departures.withColumn("after", after)
    landings = flights.select(F.col("dst").alias("at"), F.floor(F.col("lands") / wait).alias("span"), F.struct(*flights.columns).alias("flight"))
    events = departures.select("at", "span", F.col("leaving.leaves").alias("moment"), F.struct("leaving", "after").alias("departure")).unionByName(
        landings.select("at", "span", F.col("flight.lands").alias("moment"), "flight"), allowMissingColumns=True)
    # from the last moment back; departures of a moment come before its landings, the first one last
    back = Window.partitionBy("at", "span").orderBy(F.desc("moment"), F.desc_nulls_last("departure.leaving")).rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("first", F.last("departure", ignorenulls=True).over(back)).where("flight is not null")
    itself = F.expr("flight.src = flight.dst and first.leaving = struct(flight.leaves, flight.dst, flight.flight_no, flight.dep_ts, flight.minutes)")
    following = F.when(itself, F.col("first.after")).otherwise(F.col("first.leaving"))
    return found.select("flight.*", following.alias("next")).withColumn("next", F.when(F.col("next.leaves") <= F.col("lands") + wait, F.col("next")))
