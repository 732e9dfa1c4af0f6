"""Absence alerts and reports over the swipe-table snapshot.

All jobs read ``swipe_history`` (and ``doors`` where noted) from ``base``.
Swipes with no person or no swipe time take no part in matching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqwatch.functions.time import parse_utc_seconds, plus_seconds, seconds_between, utc_hour
from seqwatch.operators import access, ordered, sequence
from seqwatch.operators.access import KEY, REQUIRED_BOUND_SECONDS, TIME
from seqwatch.operators.lookup import with_doors
from seqwatch.sources import tables

DOOR_COLS = ["door_name", "site_code", "is_perimeter"]
#: Moment used by the as-of report.
AS_OF = "2025-03-10 00:00:00"
#: Bounds compared by the bound sweep, in seconds.
SWEEP_BOUNDS = [10, 300, 1800, 5400, 10800]
#: Bound of the entry-exit-entry chain, in seconds (four hours).
CHAIN_BOUND_SECONDS = 4 * 3600
TOP_ALERTED = 20


def _swipes(spark: SparkSession, base: str) -> DataFrame:
    return access.swipes_from_history(tables.swipe_history(spark, base))


def outcome_rows(outcomes: DataFrame) -> DataFrame:
    """Flat outcome report: the next swipe's id only when it decided the outcome."""
    decided = F.col("outcome").isin(sequence.MATCHED, sequence.INTERRUPTED)
    return outcomes.select(
        "id",
        KEY,
        TIME,
        "deadline",
        "outcome",
        F.when(decided, F.col("next.id")).alias("next_id"),
    )


def timeout_rows(outcomes: DataFrame) -> DataFrame:
    """The alerts: timed-out exits with the exit swipe's own fields."""
    return outcomes.filter(F.col("outcome") == sequence.TIMED_OUT).select(
        "id", "door_id", "door_status", "event_type", KEY, TIME, "deadline"
    )


def strict(spark: SparkSession, base: str, within=REQUIRED_BOUND_SECONDS) -> DataFrame:
    return access.exit_outcomes(_swipes(spark, base), within)


def exit_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Every exit with its strict outcome under the 90-minute bound."""
    return outcome_rows(strict(spark, base))


def exit_outcomes_10s(spark: SparkSession, base: str) -> DataFrame:
    """Strict outcomes with the short 10-second bound."""
    return outcome_rows(strict(spark, base, access.SHORT_BOUND_SECONDS))


def exit_outcomes_as_of(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Strict outcomes as they stood at ``as_of`` (UTC), ignoring later swipes."""
    h = parse_utc_seconds(F.lit(as_of))
    swipes = _swipes(spark, base).filter(F.col(TIME) <= h)
    return outcome_rows(access.exit_outcomes(swipes, REQUIRED_BOUND_SECONDS, horizon=h))


def exit_timeouts(spark: SparkSession, base: str) -> DataFrame:
    """Flagship alert: exits whose very next swipe is not an entry within 90 minutes."""
    return timeout_rows(strict(spark, base))


def match_rows(outcomes: DataFrame) -> DataFrame:
    """Completed matches: the exit and the entry that closed it."""
    n = F.col("next")
    return outcomes.filter(F.col("outcome") == sequence.MATCHED).select(
        KEY,
        F.col("id").alias("exit_id"),
        F.col("door_id").alias("exit_door_id"),
        F.col(TIME).alias("exit_time"),
        n["id"].alias("entry_id"),
        n["door_id"].alias("entry_door_id"),
        n[TIME].alias("entry_time"),
        seconds_between(F.col(TIME), n[TIME]).alias("gap_seconds"),
    )


def return_matches(spark: SparkSession, base: str) -> DataFrame:
    return match_rows(strict(spark, base))


def return_entries(spark: SparkSession, base: str) -> DataFrame:
    """The entry swipe of each completed match."""
    n = F.col("next")
    return (
        strict(spark, base)
        .filter(F.col("outcome") == sequence.MATCHED)
        .select(*[n[c].alias(c) for c in access.SWIPE_FIELDS[:4]], F.col(KEY), n[TIME].alias(TIME))
    )


def interrupted_exits(spark: SparkSession, base: str) -> DataFrame:
    """Exits cancelled because another non-entry swipe came next, in time."""
    n = F.col("next")
    return (
        strict(spark, base)
        .filter(F.col("outcome") == sequence.INTERRUPTED)
        .select(
            "id",
            KEY,
            TIME,
            n["id"].alias("next_id"),
            n["door_status"].alias("next_status"),
            n[TIME].alias("next_time"),
        )
    )


def pending_exits(spark: SparkSession, base: str) -> DataFrame:
    """Open absences: the deadline lies beyond the last swipe seen."""
    return (
        strict(spark, base)
        .filter(F.col("outcome") == sequence.PENDING)
        .select("id", KEY, TIME, "deadline")
    )


def overdue_returns(spark: SparkSession, base: str) -> DataFrame:
    """Required rule: no entry at all by the same person within 90 minutes."""
    return access.overdue_returns(_swipes(spark, base)).select("id", KEY, TIME, "deadline")


def late_returns(spark: SparkSession, base: str) -> DataFrame:
    """Each exit with the person's next entry, when the return took over 90 minutes."""
    fu = F.col("follow_up")
    return (
        access.next_entries(_swipes(spark, base))
        .filter(fu.isNotNull() & (fu[TIME] > plus_seconds(F.col(TIME), REQUIRED_BOUND_SECONDS)))
        .select(
            KEY,
            F.col("id").alias("exit_id"),
            F.col(TIME).alias("exit_time"),
            fu["id"].alias("entry_id"),
            fu[TIME].alias("entry_time"),
            seconds_between(F.col(TIME), fu[TIME]).alias("gap_seconds"),
        )
    )


def outcome_counts(spark: SparkSession, base: str) -> DataFrame:
    """Exits per strict outcome, plus the number of relaxed-rule alerts ('overdue')."""
    swipes = _swipes(spark, base)
    counts = access.exit_outcomes(swipes).groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))
    overdue = access.overdue_returns(swipes).agg(
        F.lit("overdue").alias("outcome"), F.count(F.lit(1)).alias("n")
    )
    return counts.unionByName(overdue)


def lost_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Exits the required rule alerts on but the strict pattern cancelled."""
    swipes = _swipes(spark, base)
    n = F.col("next")
    cancelled = (
        access.exit_outcomes(swipes)
        .filter(F.col("outcome") == sequence.INTERRUPTED)
        .select("id", KEY, TIME, n["id"].alias("next_id"), n["door_status"].alias("next_status"))
    )
    overdue_ids = access.overdue_returns(swipes).select("id")
    return cancelled.join(overdue_ids, "id", "left_semi")


def three_step_sequence(spark: SparkSession, base: str) -> DataFrame:
    """Entry, then exit as the very next swipe, then entry again, within four hours."""
    chain = sequence.strict_chain(
        _swipes(spark, base),
        [KEY],
        [TIME, "id"],
        [access.is_entry(), access.is_exit(), access.is_entry()],
        CHAIN_BOUND_SECONDS,
    )
    return chain.select(
        KEY,
        F.col("step0.id").alias("first_id"),
        F.col("step1.id").alias("exit_id"),
        F.col("step2.id").alias("return_id"),
        F.col(f"step0.{TIME}").alias("first_time"),
        F.col(f"step2.{TIME}").alias("return_time"),
    )


def perimeter_exit_timeouts(spark: SparkSession, base: str) -> DataFrame:
    """Strict alerts where only swipes at site-boundary doors leave or return."""
    swipes = with_doors(_swipes(spark, base), tables.doors(spark, base), ["is_perimeter"])
    boundary = F.coalesce(F.col("is_perimeter"), F.lit(False))
    out = access.exit_outcomes(
        swipes, first=access.is_exit() & boundary, then=access.is_entry() & boundary
    )
    return out.filter(F.col("outcome") == sequence.TIMED_OUT).select(
        "id", KEY, "door_id", TIME, "deadline"
    )


def routed_rows(outcomes: DataFrame) -> DataFrame:
    """Alert rows (timed out) and match rows, tagged with their route."""
    route = (
        F.when(F.col("outcome") == sequence.TIMED_OUT, F.lit("alert"))
        .when(F.col("outcome") == sequence.MATCHED, F.lit("match"))
    )
    return outcomes.select("id", KEY, TIME, "deadline", route.alias("route")).filter(
        F.col("route").isNotNull()
    )


def alerts_with_doors(spark: SparkSession, base: str) -> DataFrame:
    """Flagship alerts with the door the person left by."""
    alerts = timeout_rows(strict(spark, base))
    return with_doors(alerts, tables.doors(spark, base), DOOR_COLS).select(
        "id", KEY, TIME, "deadline", "door_id", *DOOR_COLS
    )


def match_step_rows(spark: SparkSession, base: str) -> DataFrame:
    """Each match and each timed-out candidate handed out as named step rows."""
    out = strict(spark, base).filter(
        F.col("outcome").isin(sequence.MATCHED, sequence.TIMED_OUT)
    )
    n = F.col("next")
    cols = ["id", "door_id", "door_status", "event_type", KEY, TIME]
    outdoor = F.struct(F.lit("outdoor").alias("step"), *[F.col(c).alias(c) for c in cols])
    indoor = F.struct(F.lit("indoor").alias("step"), *[n[c].alias(c) for c in cols])
    steps = F.when(F.col("outcome") == sequence.MATCHED, F.array(outdoor, indoor)).otherwise(
        F.array(outdoor)
    )
    return out.select(
        F.col("id").alias("match_id"), "outcome", F.inline(steps)
    ).select("match_id", "outcome", "step", *cols)


def swipe_validation(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the snapshot that cannot be keyed, timed or placed, with one reason."""
    history = tables.swipe_history(spark, base).select(
        "id", "door_id", "door_status", KEY, "event_date"
    )
    known = tables.doors(spark, base).select("door_id", F.lit(True).alias("_known"))
    checked = with_doors(history, known, ["_known"])
    reason = (
        F.when(F.col(KEY).isNull(), F.lit("null_key"))
        .when(F.col("event_date").isNull(), F.lit("null_time"))
        .when(~F.coalesce(F.col("door_status").isin("0", "1", "2"), F.lit(False)), F.lit("bad_status"))
        .when(F.col("_known").isNull(), F.lit("unknown_door"))
    )
    return checked.select("id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def daily_alert_summary(spark: SparkSession, base: str) -> DataFrame:
    """Alerts and distinct persons per UTC day and site."""
    from seqwatch.functions.time import utc_day

    alerts = alerts_with_doors(spark, base)
    return alerts.groupBy(utc_day(F.col(TIME)).alias("day"), "site_code").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct(KEY).alias("persons"),
        F.count(F.when(F.col("is_perimeter"), F.lit(1))).alias("perimeter_alerts"),
    )


def return_gap_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of the gap from each exit to the person's next entry."""
    fu = F.col("follow_up")
    gaps = (
        access.next_entries(_swipes(spark, base), fields=["id"])
        .filter(fu.isNotNull())
        .select(((F.unix_micros(fu[TIME]) - F.unix_micros(F.col(TIME))) / 1e6).alias("gap"))
    )
    return quantile_rows(gaps, "gap", [0.5, 0.9, 0.99], "gap_seconds", 10_000)


def quantile_rows(df: DataFrame, col: str, qs: list[float], name: str, accuracy: int) -> DataFrame:
    """One row per quantile ``q`` with the exact count ``n`` and the estimate.

    ``percentile_approx`` merges per-partition sketches, so no task sees all
    values; ``accuracy`` sets the rank error to about ``n / accuracy``.
    """
    agg = df.agg(
        F.count(F.col(col)).alias("n"),
        F.percentile_approx(F.col(col), F.array(*[F.lit(q) for q in qs]), accuracy).alias("_v"),
    )
    return agg.select(
        F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("_i", "q"), "n", "_v"
    ).select(
        F.col("q").cast("double"), "n", F.get(F.col("_v"), F.col("_i")).cast("double").alias(name)
    ).filter(F.col("n") > 0)


def bound_sweep_counts(spark: SparkSession, base: str) -> DataFrame:
    """Strict outcome counts for several bounds from one matching pass."""
    swipes = _swipes(spark, base)
    h = sequence.horizon_of(swipes, TIME)
    cands = sequence.strict_candidates(
        swipes, [KEY], [TIME, "id"], access.is_exit(), access.is_entry(), ["id"]
    )
    swept = cands.select(
        TIME, "next", F.explode(F.array(*[F.lit(w) for w in SWEEP_BOUNDS])).alias("w_seconds")
    )
    return (
        sequence.classify(swept, TIME, F.col("w_seconds"), h)
        .groupBy("w_seconds", "outcome")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def persons_outside(spark: SparkSession, base: str) -> DataFrame:
    """Persons whose last exit-or-entry swipe is an exit, and for how long."""
    swipes = _swipes(spark, base)
    h = sequence.horizon_of(swipes, TIME)
    moves = swipes.filter(access.is_exit() | access.is_entry())
    last = moves.groupBy(KEY).agg(
        F.max_by(
            F.struct("door_status", "id", "door_id", TIME), F.struct(TIME, "id")
        ).alias("last")
    )
    return last.filter(access.is_exit(F.col("last.door_status"))).select(
        KEY,
        F.col("last.id").alias("exit_id"),
        F.col(f"last.{TIME}").alias("exit_time"),
        F.col("last.door_id").alias("door_id"),
        seconds_between(F.col(f"last.{TIME}"), h).alias("outside_seconds"),
    )


def top_alerted_employees(spark: SparkSession, base: str, top: int = TOP_ALERTED) -> DataFrame:
    """The persons with the most strict alerts (top-k report)."""
    per_person = timeout_rows(strict(spark, base)).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min(TIME).alias("first_alert"),
        F.max(TIME).alias("last_alert"),
    )
    # The limit is the report itself; Spark keeps a top-k per partition.
    ranked = per_person.orderBy(F.col("alerts").desc(), F.col(KEY).asc()).limit(top)
    w = Window.orderBy(F.col("alerts").desc(), F.col(KEY).asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), KEY, "alerts", "first_alert", "last_alert"
    )


def door_daily_persons(spark: SparkSession, base: str) -> DataFrame:
    """Swipes and approximately distinct persons per door and UTC day."""
    from seqwatch.functions.time import utc_day

    history = tables.swipe_history(spark, base).filter(
        F.col("door_id").isNotNull() & F.col(KEY).isNotNull() & F.col("event_date").isNotNull()
    )
    per_day = history.groupBy("door_id", utc_day(F.col("event_date")).alias("day")).agg(
        F.count(F.lit(1)).alias("swipes"),
        F.approx_count_distinct(KEY, 0.01).alias("persons"),
    )
    return with_doors(per_day, tables.doors(spark, base), ["site_code"]).select(
        "door_id", "day", "site_code", "swipes", "persons"
    )


def door_alert_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per exit door and UTC day: exits, strict and relaxed alerts, and the strict alert rate.

    Doors where people often fail to badge back in stand out; the relaxed
    count shows how many of those the strict pattern would have missed.
    """
    from seqwatch.functions.time import utc_day

    swipes_df = _swipes(spark, base)
    outcomes = access.exit_outcomes(swipes_df).select("id", "door_id", TIME, "outcome")
    relaxed = access.overdue_returns(swipes_df).select("id", F.lit(True).alias("_relaxed"))
    # Both sides are keyed by the unique swipe id, so this join spreads evenly.
    tagged = outcomes.join(relaxed, "id", "left")
    per_door = tagged.groupBy("door_id", utc_day(F.col(TIME)).alias("day")).agg(
        F.count(F.lit(1)).alias("exits"),
        F.count(F.when(F.col("outcome") == sequence.TIMED_OUT, 1)).alias("strict_alerts"),
        F.count(F.when(F.col("_relaxed"), 1)).alias("relaxed_alerts"),
    )
    rated = per_door.withColumn("alert_rate", F.col("strict_alerts") / F.col("exits"))
    return with_doors(rated, tables.doors(spark, base), ["site_code"]).select(
        "door_id", "day", "site_code", "exits", "strict_alerts", "relaxed_alerts", "alert_rate"
    )


def time_outside_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per person and UTC day of the exit: trips out, total and longest time outside.

    A trip runs from the first exit after an entry to the person's next entry.
    Further exits in between belong to the same absence. Exits never followed
    by an entry are not counted.
    """
    from seqwatch.functions.time import utc_day

    fu = F.col("follow_up")
    trips = (
        access.next_entries(_swipes(spark, base), fields=["id"])
        .filter(fu.isNotNull())
        .groupBy(KEY, fu["id"].alias("entry_id"), fu[TIME].alias("back"))
        .agg(F.min(TIME).alias("left"))
        .select(KEY, utc_day(F.col("left")).alias("day"), seconds_between(F.col("left"), F.col("back")).alias("gap"))
    )
    return trips.groupBy(KEY, "day").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("gap").alias("outside_seconds"),
        F.max("gap").alias("longest_seconds"),
    )


#: Share of all keyed swipes from which a person key counts as shared. At most
#: 1 / share keys can reach it, so the table of shared keys is small by construction.
SHARED_KEY_SHARE = 0.005


def shared_card_activity(
    spark: SparkSession,
    base: str,
    min_share: float = SHARED_KEY_SHARE,
    slice_rows: int = ordered.SLICE_ROWS,
    max_slices: int = ordered.MAX_SLICES,
) -> DataFrame:
    """Per shared person key and UTC hour: swipes, cards, doors, readers and the busiest minute.

    A key is shared when it holds at least ``min_share`` of all keyed swipes
    (contractor cards, badges passed between people). Many doors or readers
    within one hour, or many swipes in one minute, point to a badge used by
    several people at once. ``key_swipes``, ``key_share`` and ``slices`` (the
    number of time slices the ordered operators cut the key into) show how
    much of the matching work the key carries.
    """
    # The rows matching uses (a person and a swipe time), with the badge fields.
    swipes_df = tables.swipe_history(spark, base).filter(
        F.col(KEY).isNotNull() & F.col("event_date").isNotNull()
    ).select(KEY, "door_id", "card_no", "reader_sn", F.col("event_date").alias(TIME))
    t_us = F.unix_micros(F.col(TIME))
    per_key = swipes_df.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("key_swipes"), F.min(t_us).alias("_t0"), F.max(t_us).alias("_t1")
    )
    total = per_key.agg(F.sum("key_swipes")).scalar()
    threshold = ordered.hot_threshold(total, slice_rows, max_slices)
    width = ordered.slice_width(F.col("key_swipes"), F.col("_t0"), F.col("_t1"), threshold)
    shared = per_key.filter(F.col("key_swipes") >= F.lit(min_share) * total).select(
        KEY,
        "key_swipes",
        (F.col("key_swipes") / total).alias("key_share"),
        F.when(
            F.col("key_swipes") > threshold,
            F.floor(F.col("_t1") / width) - F.floor(F.col("_t0") / width) + 1,
        ).otherwise(F.lit(1)).cast("long").alias("slices"),
    )
    # No more than 1 / min_share keys pass the filter, so this side is broadcast.
    hot = swipes_df.join(F.broadcast(shared.select(KEY)), KEY, "left_semi")
    hour = utc_hour(F.col(TIME)).alias("hour")
    # Exact distinct counts: Spark first groups by (key, hour, value), which
    # spreads a hot key over many groups and combines map-side.
    per_hour = hot.groupBy(KEY, hour).agg(
        F.count(F.lit(1)).alias("swipes"),
        F.count_distinct("card_no").alias("cards"),
        F.count_distinct("door_id").alias("doors"),
        F.count_distinct("reader_sn").alias("readers"),
    )
    peaks = (
        hot.groupBy(KEY, hour, F.floor(t_us / F.lit(60_000_000)).alias("_minute"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(KEY, "hour")
        .agg(F.max("_n").alias("peak_minute_swipes"))
    )
    per_hour = per_hour.join(peaks, [KEY, "hour"])
    return per_hour.join(F.broadcast(shared), KEY).select(
        KEY, "hour", "swipes", "cards", "doors", "readers", "peak_minute_swipes",
        "key_swipes", "key_share", "slices",
    )
