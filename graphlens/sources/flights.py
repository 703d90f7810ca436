"""The flight network: airports as vertices, one directed edge per flight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlens.functions.time import ntz_micros
from graphlens.graph import Graph, one_row_per_id

FLIGHT_COLUMNS = ["src", "dst", "flight_no", "dep_ts", "minutes"]

# Microseconds: a minute, and from 1970 to the last moment of the year 9999.
MINUTE = 60_000_000
LAST_MOMENT = 253_402_300_799_999_999


def build_flight_graph(airport: DataFrame, flight: DataFrame) -> Graph:
    """One vertex ``(id, name)`` per airport id (smallest name, NULL lowest) plus
    one per flight end missing from ``airport`` (NULL name); every flight row is
    an edge ``(src, dst, flight_no, dep_ts, minutes)``, repeats included."""
    vertices = airport.select(F.col("airport_id").alias("id"), F.col("name"))
    return Graph.build(vertices, flight.select(*FLIGHT_COLUMNS))


def reduce_airport_info(airport_info: DataFrame) -> DataFrame:
    """One side record ``(id, city, code)`` per airport id: the smallest (city, code)."""
    return one_row_per_id(airport_info.select(F.col("airport_id").alias("id"), "city", "code"))


def timed_flights(flight: DataFrame) -> DataFrame:
    """Flights with ``leaves`` and ``lands`` in microseconds from 1970.

    Flights without a usable duration, or landing after the year 9999, are left out.
    """
    timed = flight.withColumn("leaves", ntz_micros("dep_ts"))
    usable = timed.where((F.col("minutes") >= 0) & (F.col("minutes") <= F.floor((F.lit(LAST_MOMENT) - F.col("leaves")) / MINUTE)))
    return usable.withColumn("lands", F.col("leaves") + F.col("minutes") * MINUTE)
