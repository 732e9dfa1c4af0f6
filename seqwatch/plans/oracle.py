"""DuckDB SQL stating what the core swipe jobs return.

Each statement runs over the tables registered as views under their own
names (``swipe_history``); the tests compare the Spark jobs with them.
"""

#: Swipes usable for matching, ordered per person by (event_time, id).
_SWIPES = """
WITH s AS (
  SELECT id, door_id, door_status, event_type, employee_sys_no, event_date AS event_time
  FROM swipe_history
  WHERE employee_sys_no IS NOT NULL AND event_date IS NOT NULL),
h AS (SELECT max(event_time) AS h FROM s)
"""

#: Strict exit-then-entry outcomes at 90 minutes.
EXIT_OUTCOMES_SQL = _SWIPES + """,
n AS (
  SELECT *, event_time + INTERVAL 90 MINUTE AS deadline,
         lead(id) OVER w AS nid, lead(event_time) OVER w AS nt, lead(door_status) OVER w AS ns
  FROM s WINDOW w AS (PARTITION BY employee_sys_no ORDER BY event_time, id))
SELECT id, employee_sys_no, event_time, deadline, outcome,
       CASE WHEN outcome IN ('matched', 'interrupted') THEN nid END AS next_id
FROM (
  SELECT n.*, CASE WHEN nt < deadline AND ns IS NOT DISTINCT FROM '1' THEN 'matched'
                   WHEN nt < deadline THEN 'interrupted'
                   WHEN deadline <= (SELECT h FROM h) THEN 'timed_out'
                   ELSE 'pending' END AS outcome
  FROM n WHERE door_status = '2')
"""

#: The flagship alerts: timed-out exits with the exit's own fields.
EXIT_TIMEOUTS_SQL = _SWIPES + """,
n AS (
  SELECT *, event_time + INTERVAL 90 MINUTE AS deadline,
         lead(event_time) OVER w AS nt
  FROM s WINDOW w AS (PARTITION BY employee_sys_no ORDER BY event_time, id))
SELECT id, door_id, door_status, event_type, employee_sys_no, event_time, deadline
FROM n
WHERE door_status = '2' AND (nt IS NULL OR nt >= deadline) AND deadline <= (SELECT h FROM h)
"""

#: The relaxed rule: no entry at all within 90 minutes.
OVERDUE_RETURNS_SQL = _SWIPES + """
SELECT o.id, o.employee_sys_no, o.event_time, o.event_time + INTERVAL 90 MINUTE AS deadline
FROM s o
WHERE o.door_status = '2'
  AND o.event_time + INTERVAL 90 MINUTE <= (SELECT h FROM h)
  AND NOT EXISTS (
    SELECT 1 FROM s i
    WHERE i.employee_sys_no = o.employee_sys_no AND i.door_status = '1'
      AND (i.event_time > o.event_time OR (i.event_time = o.event_time AND i.id > o.id))
      AND i.event_time < o.event_time + INTERVAL 90 MINUTE)
"""

#: Each exit with the person's first later entry, when the gap exceeds 90 minutes.
LATE_RETURNS_SQL = _SWIPES + """,
r AS (
  SELECT o.employee_sys_no, o.id AS exit_id, o.event_time AS exit_time,
         min((i.event_time, i.id)) AS nxt
  FROM s o JOIN s i
    ON i.employee_sys_no = o.employee_sys_no AND i.door_status = '1'
   AND (i.event_time > o.event_time OR (i.event_time = o.event_time AND i.id > o.id))
  WHERE o.door_status = '2'
  GROUP BY ALL)
SELECT employee_sys_no, exit_id, exit_time, nxt[2] AS entry_id, nxt[1] AS entry_time,
       CAST(date_diff('second', exit_time, nxt[1]) AS BIGINT) AS gap_seconds
FROM r WHERE nxt[1] > exit_time + INTERVAL 90 MINUTE
"""


def shared_card_activity_sql(
    min_share: float = 0.005, slice_rows: int = 2_000_000, max_slices: int = 100_000
) -> str:
    """Per shared person key and UTC hour: swipes, distinct badge fields, busiest minute."""
    return f"""
WITH s AS (
  SELECT employee_sys_no, door_id, card_no, reader_sn, event_date AS event_time,
         epoch_us(event_date) AS t_us
  FROM swipe_history
  WHERE employee_sys_no IS NOT NULL AND event_date IS NOT NULL),
k AS (
  SELECT employee_sys_no, count(*) AS key_swipes, min(t_us) AS t0, max(t_us) AS t1
  FROM s GROUP BY employee_sys_no),
tot AS (SELECT sum(key_swipes) AS total FROM k),
thr AS (SELECT total, greatest({float(slice_rows)}, total / {float(max_slices)}) AS threshold FROM tot),
shared AS (
  SELECT k.employee_sys_no, key_swipes, key_swipes / total AS key_share,
         CASE WHEN key_swipes > threshold THEN
           floor(t1 / greatest(1, floor((t1 - t0 + 1) * threshold / key_swipes)))
           - floor(t0 / greatest(1, floor((t1 - t0 + 1) * threshold / key_swipes))) + 1
         ELSE 1 END AS slices
  FROM k, thr WHERE key_swipes >= {float(min_share)} * total),
hs AS (
  SELECT s.*, time_bucket(INTERVAL 1 HOUR, event_time) AS hour, floor(t_us / 60000000) AS minute
  FROM s JOIN shared USING (employee_sys_no)),
peaks AS (
  SELECT employee_sys_no, hour, max(n) AS peak_minute_swipes
  FROM (SELECT employee_sys_no, hour, minute, count(*) AS n FROM hs GROUP BY ALL)
  GROUP BY ALL)
SELECT employee_sys_no, hour, count(*) AS swipes, count(DISTINCT card_no) AS cards,
       count(DISTINCT door_id) AS doors, count(DISTINCT reader_sn) AS readers,
       any_value(peak_minute_swipes) AS peak_minute_swipes,
       any_value(key_swipes) AS key_swipes, any_value(key_share) AS key_share,
       any_value(slices) AS slices
FROM hs JOIN peaks USING (employee_sys_no, hour) JOIN shared USING (employee_sys_no)
GROUP BY employee_sys_no, hour
"""


#: The shared-key activity report with its default share and slicing.
SHARED_CARD_ACTIVITY_SQL = shared_card_activity_sql()
