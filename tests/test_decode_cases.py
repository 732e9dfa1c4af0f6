"""Decoding single change-log messages, one rule per case.

Every message here is made up for the test.
"""

import json

import pytest

from seqwatch.operators import decode

BASE_ROW = {
    "id": "1", "door_id": "7", "door_status": "2", "event_type": "1", "employee_sys_no": "E01",
    "c5": "a", "c6": "b", "c7": "c", "c8": "d", "event_date": "2024-01-01 00:00:00",
}


def message(rows=None, **header):
    msg = {"isDdl": False, "table": "mj_event_report", "type": "INSERT",
           "data": [dict(BASE_ROW)] if rows is None else rows}
    msg.update(header)
    return json.dumps(msg)


def row(**changes):
    r = dict(BASE_ROW)
    r.update(changes)
    return r


CASES = [
    ("M01", message(), ("accepted",)),
    ("M02", message(isDdl="false"), ("accepted",)),
    ("M03", json.dumps({"isDdl": True, "table": "mj_event_report", "type": "INSERT", "data": None}), ("filtered",)),
    ("M04", message(table="mj_door"), ("filtered",)),
    ("M05a", message(type="UPDATE"), ("filtered",)),
    ("M05b", message(type="insert"), ("filtered",)),
    ("M06", message(rows=[row(), row(id="2")]), ("accepted", "accepted")),
    ("M07", message(rows=[None, row()]), ("accepted",)),
    ("M08a", message(rows=[]), ("no_rows",)),
    ("M08b", message(rows=[None]), ("no_rows",)),
    ("M09", json.dumps({"table": "mj_event_report", "type": "INSERT", "data": [BASE_ROW]}), ("missing_header",)),
    ("M10a", message()[:60], ("malformed_json",)),
    ("M10b", "", ("malformed_json",)),
    ("M10c", message() + " trailing", ("malformed_json",)),
    ("M10d", message() + "," + message(), ("malformed_json",)),
    ("M10e", "[" + message() + "]", ("malformed_json",)),
    ("M11", message(rows=[row(c5="a,b")]), ("accepted",)),
    ("M12", message(rows=[row(employee_sys_no=None)]), ("null_key",)),
    ("M13a", message(rows=[row(door_id=None)]), ("bad_int",)),
    ("M13b", message(rows=[row(door_id="x")]), ("bad_int",)),
    ("M13c", message(rows=[row(door_id="2147483648")]), ("bad_int",)),
    ("M14", message(rows=[{k: v for k, v in BASE_ROW.items() if k not in ("c5", "c6", "c7", "c8")}]), ("short_row",)),
    ("M16", message(rows=[row(event_date="garbage")]), ("bad_time",)),
    ("M17", message(rows=[row(event_date="")]), ("bad_time",)),
    ("M18", message(rows=[row(door_id=" 7")]), ("accepted",)),
    ("M18b", message(rows=[row(door_id="7\n")]), ("bad_int",)),
    ("M20", message(data=json.dumps([BASE_ROW])), ("no_rows",)),
    ("M21", message(rows=[json.dumps(BASE_ROW), row()]), ("accepted",)),
    ("M22", message(rows=[[BASE_ROW], 5, row()]), ("accepted",)),
    ("M23", message()[:-1] + ', "type": "INSERT"}', ("accepted",)),
    ("M19", message(rows=[row(door_status=None)]), ("accepted",)),
]


@pytest.fixture(scope="module")
def decoded(spark):
    log = spark.createDataFrame(
        [(i, 0, None, v) for i, (_, v, _) in enumerate(CASES)],
        "log_offset long, kafka_partition int, kafka_ts timestamp, value string",
    )
    states = decode.decode_outcomes(log).collect()
    events = decode.decode_events(log).collect()
    return states, events


def test_states(decoded):
    states, _ = decoded
    by_offset = {}
    for r in states:
        by_offset.setdefault(r.log_offset, []).append((r.row_index, r.state))
    for i, (case, _, expected) in enumerate(CASES):
        got = tuple(s for _, s in sorted(by_offset.get(i, []), key=lambda x: (x[0] is not None, x[0])))
        assert got == expected, case


def test_values(decoded):
    _, events = decoded
    ev = {(CASES[r.log_offset][0], r.row_index): r for r in events}
    m01 = ev[("M01", 0)]
    assert (m01.id, m01.door_id, m01.door_status, m01.event_type, m01.employee_sys_no, m01.datetime) == (
        1, 7, "2", 1, "E01", "2024-01-01 00:00:00")
    assert ev[("M06", 1)].id == 2
    assert ev[("M07", 1)].id == 1
    assert ev[("M11", 0)].datetime == "2024-01-01 00:00:00"
    assert ev[("M18", 0)].door_id == 7
    assert ev[("M19", 0)].door_status is None


def test_positional_and_by_name_binding(spark):
    swapped = '{"isDdl":false,"table":"mj_event_report","type":"INSERT","data":[{"door_id":"7","id":"1","door_status":"2","event_type":"1","employee_sys_no":"E01","c5":"a","c6":"b","c7":"c","c8":"d","event_date":"2024-01-01 00:00:00"}]}'
    log = spark.createDataFrame([(0, 0, None, swapped)], "log_offset long, kafka_partition int, kafka_ts timestamp, value string")
    by_pos = decode.decode_events(log).first()
    by_name = decode.decode_events(log, by_name=True).first()
    assert (by_pos.id, by_pos.door_id) == (7, 1)
    assert (by_name.id, by_name.door_id) == (1, 7)


def test_first_row_only(spark):
    log = spark.createDataFrame(
        [(0, 0, None, message(rows=[None, row(door_id="x"), row(id="3")]))],
        "log_offset long, kafka_partition int, kafka_ts timestamp, value string",
    )
    assert decode.decode_events(log, first_only=True).count() == 0
    assert [r.id for r in decode.decode_events(log).collect()] == [3]


def test_first_element_that_is_no_object(spark):
    log = spark.createDataFrame(
        [(0, 0, None, message(rows=[5, row()])), (1, 0, None, message(rows=[None, row(id="3")]))],
        "log_offset long, kafka_partition int, kafka_ts timestamp, value string",
    )
    assert [r.id for r in decode.decode_events(log, first_only=True).collect()] == [3]
