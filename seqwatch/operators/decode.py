"""Decoding the change log into typed swipe events, with every refusal kept.

The decode is narrow (per message, no shuffle) except for one deduplication
on the log position: redelivered messages repeat ``log_offset`` and are
identical, so each result is deduplicated on its key after it has been
narrowed to the decoded columns, which keeps the shuffled bytes small.

Message states, first that applies: ``malformed_json`` (null, empty, cut off
or not an object), ``missing_header`` (isDdl, table or type absent),
``filtered`` (parsed but not an insert into the swipe table; dropped without
complaint), ``no_rows`` (kept, but data null, absent, empty or all null),
otherwise ``kept``. Each non-null object image of a kept message is then
``accepted`` or refused with ``short_row``, ``bad_int``, ``null_key`` or
``bad_time``, first that applies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqwatch.functions import cdc
from seqwatch.functions.time import parse_utc_seconds
from seqwatch.storage import spread

#: Table and operation whose messages carry new swipes.
SWIPE_TABLE = "mj_event_report"
DOOR_TABLE = "mj_door"
INSERT = "INSERT"

#: Positions of the decoded fields within a row image (ten values long).
POSITIONS = {"id": 0, "door_id": 1, "door_status": 2, "event_type": 3, "employee_sys_no": 4, "datetime": 9}
#: Key names of the same fields when binding by name.
KEY_NAMES = {
    "id": "id",
    "door_id": "door_id",
    "door_status": "door_status",
    "event_type": "event_type",
    "employee_sys_no": "employee_sys_no",
    "datetime": "event_date",
}
IMAGE_WIDTH = 10
INT_FIELDS = ("id", "door_id", "event_type")

EVENT_COLUMNS = [
    "log_offset",
    "row_index",
    "id",
    "door_id",
    "door_status",
    "event_type",
    "employee_sys_no",
    "datetime",
    "event_time",
    "kafka_ts",
]


def header_filter(env: Column, table: str = SWIPE_TABLE, ops: Sequence[str] = (INSERT,)) -> Column:
    """The header test: not DDL, exact table name, exact operation."""
    return (
        (env["isDdl"] == F.lit("false"))
        & (env["table"] == F.lit(table))
        & env["type"].isin(*ops)
    )


def messages(
    change_log: DataFrame, table: str = SWIPE_TABLE, ops: Sequence[str] = (INSERT,)
) -> DataFrame:
    """One row per change-log row with its parsed header and message state.

    Columns: log_offset, kafka_partition, kafka_ts, env (header struct),
    parsed, state, images (array of struct(row_index, given, image)), n_images.
    """
    # Parse once: the generator keeps Catalyst from copying from_json into
    # every filter that is pushed below this projection.
    parsed = spread(change_log).select(
        "log_offset",
        "kafka_partition",
        "kafka_ts",
        F.inline(
            F.array(
                F.struct(
                    cdc.parse_envelope(F.col("value")).alias("env"), cdc.object_elements(F.col("value")).alias("objects")
                )
            )
        ),
    )
    env = F.col("env")
    ok = cdc.is_object(env)
    elements = env["data"]
    headers_present = env["isDdl"].isNotNull() & env["table"].isNotNull() & env["type"].isNotNull()
    state = (
        F.when(~ok, F.lit("malformed_json"))
        .when(~headers_present, F.lit("missing_header"))
        .when(~F.coalesce(header_filter(env, table, ops), F.lit(False)), F.lit("filtered"))
        .when(
            F.coalesce(F.size(F.array_compact(elements)), F.lit(0)) == 0, F.lit("no_rows")
        )
        .otherwise(F.lit("kept"))
    )
    return parsed.select(
        "log_offset",
        "kafka_partition",
        "kafka_ts",
        F.when(ok, env).alias("env"),
        ok.alias("parsed"),
        state.alias("state"),
        cdc.row_images(elements, F.col("objects")).alias("images"),
        F.coalesce(F.size(elements), F.lit(0)).cast("int").alias("n_images"),
    )


def images(msgs: DataFrame, first_only: bool = False) -> DataFrame:
    """Non-null object images of kept messages, one row each.

    Columns: log_offset, kafka_partition, kafka_ts, op, row_index, image (map), keys, values.
    With ``first_only`` only the first non-null element of each message counts, if it is an object.
    """
    kept = msgs.filter(F.col("state") == "kept")
    elements = F.col("images")
    if first_only:
        elements = F.slice(F.filter(elements, lambda x: x["given"]), 1, 1)
    objects = F.filter(elements, lambda x: x["image"].isNotNull())
    exploded = kept.select(
        "log_offset", "kafka_partition", "kafka_ts", F.col("env.type").alias("op"), F.inline(objects)
    )
    return exploded.select(
        "log_offset",
        "kafka_partition",
        "kafka_ts",
        "op",
        F.col("row_index").cast("int").alias("row_index"),
        "image",
        F.map_keys("image").alias("keys"),
        F.map_values("image").alias("values"),
    )


def _bind(by_name: bool) -> tuple[dict[str, Column], Column]:
    """Field texts and the "image is complete" test for one binding."""
    if by_name:
        image = F.col("image")
        texts = {f: image[k] for f, k in KEY_NAMES.items()}
        complete = F.lit(True)
        for k in KEY_NAMES.values():
            complete = complete & F.map_contains_key(image, F.lit(k))
    else:
        values = F.col("values")
        texts = {f: F.get(values, p) for f, p in POSITIONS.items()}
        complete = F.size(values) >= IMAGE_WIDTH
    return texts, complete


def typed(
    imgs: DataFrame, by_name: bool = False, clock: str = "swipe", keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Type every image and name the first failed check in ``reason``.

    ``clock="swipe"`` reads event_time from the image's datetime text (UTC,
    exactly ``YYYY-MM-DD HH:MM:SS``); ``clock="arrival"`` uses the message's
    arrival time instead and never checks the datetime. Columns named in
    ``keep`` are passed through unchanged.
    """
    texts, complete = _bind(by_name)
    ints = {f: cdc.parse_int(texts[f]) for f in INT_FIELDS}
    if clock == "arrival":
        event_time = F.col("kafka_ts")
        time_ok = F.lit(True)
    else:
        event_time = parse_utc_seconds(texts["datetime"])
        time_ok = event_time.isNotNull()
    ints_ok = F.lit(True)
    for f in INT_FIELDS:
        ints_ok = ints_ok & ints[f].isNotNull()
    reason = (
        F.when(~complete, F.lit("short_row"))
        .when(~ints_ok, F.lit("bad_int"))
        .when(texts["employee_sys_no"].isNull(), F.lit("null_key"))
        .when(~time_ok, F.lit("bad_time"))
    )
    return imgs.select(
        "log_offset",
        "row_index",
        ints["id"].alias("id"),
        ints["door_id"].alias("door_id"),
        texts["door_status"].alias("door_status"),
        ints["event_type"].alias("event_type"),
        texts["employee_sys_no"].alias("employee_sys_no"),
        texts["datetime"].alias("datetime"),
        event_time.alias("event_time"),
        "kafka_ts",
        reason.alias("reason"),
        *keep,
    )


def decode_events(
    change_log: DataFrame,
    by_name: bool = False,
    clock: str = "swipe",
    first_only: bool = False,
    dedupe: bool = True,
) -> DataFrame:
    """Accepted swipe events, one per image, each log position once."""
    return events_of(messages(change_log), by_name, clock, first_only, dedupe)


def events_of(
    msgs: DataFrame,
    by_name: bool = False,
    clock: str = "swipe",
    first_only: bool = False,
    dedupe: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Accepted events from already parsed messages (see :func:`messages`), with the columns in ``keep``."""
    out = (
        typed(images(msgs, first_only), by_name, clock, keep)
        .filter(F.col("reason").isNull())
        .select(*EVENT_COLUMNS, *keep)
    )
    return out.dropDuplicates(["log_offset", "row_index"]) if dedupe else out


MESSAGE_REJECTS = ("malformed_json", "missing_header", "no_rows")


def decode_outcomes(change_log: DataFrame, by_name: bool = False, clock: str = "swipe") -> DataFrame:
    """Every message state and image state of one decode run (not deduplicated).

    Columns: log_offset, kafka_ts, row_index (null for message states), state.
    Image states are ``accepted`` or a row reason; message states are
    ``filtered`` or a message reason. Kept messages themselves add no row.
    """
    return outcomes_of(messages(change_log), by_name, clock)


def outcomes_of(msgs: DataFrame, by_name: bool = False, clock: str = "swipe") -> DataFrame:
    """Message and image states from already parsed messages.

    One row per refused or filtered message (row_index null) and one per
    non-null image of a kept message. Built as a single pass over ``msgs``
    (no union of two branches), so a stream is read once per micro-batch.
    """
    kept = F.col("msg_state") == "kept"
    return typed(_images_and_messages(msgs), by_name, clock, keep=("msg_state",)).select(
        "log_offset",
        "kafka_ts",
        F.when(kept, F.col("row_index")).alias("row_index"),
        F.when(kept, F.coalesce(F.col("reason"), F.lit("accepted")))
        .otherwise(F.col("msg_state"))
        .alias("state"),
    )


def _images_and_messages(msgs: DataFrame) -> DataFrame:
    """Each image of a kept message, and each other message as a row without an image."""
    objects = F.filter(F.col("images"), lambda x: x["image"].isNotNull())
    rows = msgs.select(
        "log_offset",
        "kafka_ts",
        F.col("state").alias("msg_state"),
        F.explode_outer(F.when(F.col("state") == "kept", objects)).alias("img"),
    ).filter((F.col("msg_state") != "kept") | F.col("img").isNotNull())
    return rows.select(
        "log_offset",
        "kafka_ts",
        "msg_state",
        F.col("img.row_index").cast("int").alias("row_index"),
        F.col("img.image").alias("image"),
        F.map_values("img.image").alias("values"),
    )


def judged(msgs: DataFrame, by_name: bool = False) -> DataFrame:
    """Events and refusals in one pass: ``reason`` is null for events, ``image`` is kept for refused images."""
    rows = typed(_images_and_messages(msgs.filter(F.col("state") != "filtered")), by_name, keep=("msg_state", "image"))
    reason = F.when(F.col("msg_state") == "kept", F.col("reason")).otherwise(F.col("msg_state"))
    return rows.withColumn("reason", reason).select(
        *EVENT_COLUMNS, "reason", F.when(F.col("reason").isNotNull(), F.col("image")).alias("image")
    )


def decoded(change_log: DataFrame, by_name: bool = False) -> DataFrame:
    """Events and refusals of one parse, small enough to keep for several readers.

    ``reason`` is null for events. Parsed messages take many times the room of
    these rows, as they hold the text of every image and its fields.
    """
    return judged(messages(change_log), by_name).drop("image")


def accepted(found: DataFrame, dedupe: bool = True) -> DataFrame:
    """The events among :func:`decoded` rows, as in :func:`events_of`."""
    out = found.where("reason is null").select(*EVENT_COLUMNS)
    return out.dropDuplicates(["log_offset", "row_index"]) if dedupe else out


def refused(found: DataFrame) -> DataFrame:
    """The refusals among :func:`decoded` rows, as in :func:`rejects_of`."""
    return found.where("reason is not null").select("log_offset", "row_index", "reason").dropDuplicates(
        ["log_offset", "row_index"]
    )


def rejects(change_log: DataFrame, by_name: bool = False, clock: str = "swipe") -> DataFrame:
    """One row per refused message (row_index null) or image, with its reason."""
    return rejects_of(messages(change_log), by_name, clock)


def rejects_of(msgs: DataFrame, by_name: bool = False, clock: str = "swipe") -> DataFrame:
    """Refusals from already parsed messages."""
    out = outcomes_of(msgs, by_name, clock).filter(
        ~F.col("state").isin("accepted", "filtered")
    )
    return out.select("log_offset", "row_index", F.col("state").alias("reason")).dropDuplicates(
        ["log_offset", "row_index"]
    )
