"""Console text: the one-line record of an event, and the alert and match lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Record text of one event; a null field prints as ``null``.
EVENT_FORMAT = (
    "AccessEvent{id=%s, door_id=%s, door_status=%s, event_type=%s, "
    "employee_sys_no=%s, datetime='%s'}"
)
#: Lines printed around an alert and before a match.
TIMEOUT_PREFIX = "timeout outdoor:"
TIMEOUT_END = "timeout endnull"
MATCH_PREFIX = "flatSelect["
MATCH_SUFFIX = "]"


def event_line(id_: Column, door_id: Column, status: Column, event_type: Column,
               employee: Column, datetime: Column) -> Column:
    """One event rendered as its record text."""
    return F.format_string(EVENT_FORMAT, id_, door_id, status, event_type, employee, datetime)


def timeout_message(employee: Column) -> Column:
    """The alert line naming the person who did not come back."""
    return F.concat(F.lit(TIMEOUT_PREFIX), F.coalesce(employee, F.lit("null")))
