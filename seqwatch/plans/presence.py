"""Where people are over time: heads inside each site, and the hours that absences cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqwatch.functions.time import fractional_seconds_between, plus_seconds, utc_hour
from seqwatch.operators import access, sequence
from seqwatch.operators.access import KEY, TIME
from seqwatch.operators.lookup import with_doors
from seqwatch.operators.ordered import with_next
from seqwatch.sources import tables

HOUR_US = 3_600_000_000


def _hours(first: Column, end: Column, outcome: str) -> Column:
    """One struct per UTC clock hour that the absence from an exit to ``end`` touches."""
    start = first[TIME]
    last = utc_hour(F.timestamp_micros(F.unix_micros(end) - 1))

    def part(hour: Column) -> Column:
        inside = fractional_seconds_between(F.greatest(start, hour), F.least(end, plus_seconds(hour, 3600)))
        return F.struct(
            first["id"].alias("exit_id"),
            hour.alias("hour"),
            F.lit(outcome).alias("outcome"),
            first[KEY].alias(KEY),
            inside.alias("seconds"),
        )

    return F.when(end > start, F.transform(F.sequence(utc_hour(start), last, F.expr("interval 1 hour")), part))


def absence_hours(spark: SparkSession, base: str) -> DataFrame:
    """Seconds of each absence in each clock hour: up to the entry, or to the deadline of an alert."""
    outcomes = access.exit_outcomes(access.swipes_from_history(tables.swipe_history(spark, base)))
    return sequence.handle_outcomes(
        outcomes,
        on_match=lambda first, entry: _hours(first, entry[TIME], sequence.MATCHED),
        on_timeout=lambda first: _hours(first, first["deadline"], sequence.TIMED_OUT),
    )


def hourly_headcount(spark: SparkSession, base: str) -> DataFrame:
    """Persons inside each site at every full UTC hour, for evacuation planning and staffing.

    An entry puts a person inside the door's site until their next exit or
    entry. Arrivals and departures are counted per door and hour before
    anything is added up, so the work after the first aggregation depends on
    doors and hours only, however long people stay.
    """
    swipes = access.swipes_from_history(tables.swipe_history(spark, base))
    end = F.floor(F.unix_micros(sequence.horizon_of(swipes, TIME)) / HOUR_US) + 1

    def next_full_hour(t: Column) -> Column:
        return F.ceil(F.unix_micros(t) / HOUR_US)

    moves = swipes.filter(access.is_exit() | access.is_entry())
    stays = (
        with_next(moves, [KEY], [TIME, "id"], [])
        .filter(access.is_entry())
        .select(
            "door_id",
            next_full_hour(F.col(TIME)).alias("since"),
            F.coalesce(next_full_hour(F.col("next")[TIME]), end).alias("until"),
        )
        .filter("since < until")
    )
    steps = F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("step")),
    )
    per_door = stays.select("door_id", F.inline(steps)).groupBy("door_id", "at").agg(F.sum("step").alias("step"))
    per_site = (
        with_doors(per_door, tables.doors(spark, base), ["site_code"])
        .groupBy("site_code", "at")
        .agg(F.sum("step").alias("step"))
    )
    in_time = Window.partitionBy("site_code").orderBy("at")
    levels = per_site.select(
        "site_code", "at", F.sum("step").over(in_time).alias("persons"), F.lead("at").over(in_time).alias("until")
    ).filter("persons > 0")
    return levels.select(
        F.explode(F.sequence("at", F.col("until") - 1)).alias("at"), "site_code", "persons"
    ).select(F.timestamp_micros(F.col("at") * HOUR_US).alias("hour"), "site_code", "persons")
