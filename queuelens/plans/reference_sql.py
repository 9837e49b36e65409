"""Reference SQL (DuckDB dialect) stating what the jobs return, used as an independent check.

Each constant is a complete query over the views ``queue_snapshots``,
``snapshot_lines`` and ``snapshot_feed``.  They are written the plain way
(row numbers, a self-join per queue-day for slot pairs) so that they check
the distributed formulations in the jobs rather than repeat them.
"""

from __future__ import annotations

#: The cleaning step: typed date, clock seconds, wall-clock and instant timestamps, people served, weekday.
ENRICHED_SNAPSHOTS = r"""
WITH parts AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN
      try(make_date(CAST(split_part(date, '-', 1) AS BIGINT), CAST(split_part(date, '-', 2) AS BIGINT),
                    CAST(split_part(date, '-', 3) AS BIGINT))) END AS d,
    CASE WHEN regexp_full_match(time, '[0-9]{1,2}:[0-9]{2}')
          AND CAST(split_part(time, ':', 1) AS INT) <= 23 AND CAST(split_part(time, ':', 2) AS INT) <= 59
         THEN CAST(split_part(time, ':', 1) AS INT) * 3600 + CAST(split_part(time, ':', 2) AS INT) * 60 END AS t,
    regexp_replace(current_ticket, '\p{L}', '', 'g') AS digits
  FROM queue_snapshots
)
SELECT office, queue_name, queue_id, queue_letter, d AS date, time, status, open_counters, queue_length,
  current_ticket, fetched_at,
  CAST(d AS TIMESTAMP) + to_seconds(t) AS local_ts,
  timezone('Europe/Warsaw', CAST(d AS TIMESTAMP) + to_seconds(t)) AS ts,
  CAST(t AS INT) AS time_s,
  coalesce(CASE WHEN regexp_full_match(digits, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
                THEN CAST(trim(digits) AS DOUBLE) END, 0.0) AS served,
  CASE WHEN isodow(d) <= 5 THEN ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday'][isodow(d)] END AS weekday,
  CAST(CASE WHEN isodow(d) <= 5 THEN isodow(d) END AS INT) AS weekday_no,
  parts.date AS date_text
FROM parts
"""

_E = f"enriched AS ({ENRICHED_SNAPSHOTS})"
_ACTIVE = "open_counters > 0 AND status = 1"
_STRICT_MEAN = "CASE WHEN count({c}) = count(*) THEN avg({c}) END"
_WINDOW = "local_ts > TIMESTAMP '2025-03-11 00:00:00' AND local_ts < TIMESTAMP '2025-03-24 00:00:00'"

ENRICH = f"WITH {_E} SELECT * EXCLUDE (date_text) FROM enriched"

SNAPSHOTS_PER_DATE = "SELECT date, count(*) AS n FROM queue_snapshots GROUP BY date"

OPEN_SNAPSHOTS = f"WITH {_E} SELECT * EXCLUDE (date_text) FROM enriched WHERE {_ACTIVE}"

SNAPSHOTS_BETWEEN = f"WITH {_E} SELECT * EXCLUDE (date_text) FROM enriched WHERE {_WINDOW}"

DEDUPE_SNAPSHOTS = """
SELECT office, queue_name, queue_id, queue_letter, date, time, status, open_counters, queue_length,
       current_ticket, fetched_at, copies
FROM (
  SELECT *, count(*) OVER k AS copies,
    row_number() OVER (k ORDER BY fetched_at DESC NULLS LAST, queue_length DESC NULLS LAST,
      open_counters DESC NULLS LAST, status DESC NULLS LAST, current_ticket DESC NULLS LAST,
      queue_name DESC NULLS LAST, queue_letter DESC NULLS LAST) AS rn
  FROM queue_snapshots
  WINDOW k AS (PARTITION BY office, queue_id, date, time)
) WHERE rn = 1
"""

OFFICE_DAILY_SERVED = f"""
WITH {_E},
daily AS (SELECT office, date, max(served) AS m FROM enriched WHERE {_ACTIVE} GROUP BY office, date),
per_office AS (SELECT office, avg(m) AS mean_daily_served FROM daily GROUP BY office)
SELECT office, mean_daily_served,
  CAST(row_number() OVER (ORDER BY mean_daily_served ASC NULLS LAST, office) AS INT) AS display_order
FROM per_office
"""

OFFICE_DAILY_QUEUE_LENGTH = f"""
WITH {_E},
daily AS (SELECT office, date, {_STRICT_MEAN.format(c='queue_length')} AS m
          FROM enriched WHERE {_ACTIVE} GROUP BY office, date),
per_office AS (SELECT office, {_STRICT_MEAN.format(c='m')} AS mean_queue_length FROM daily GROUP BY office)
SELECT office, mean_queue_length,
  CAST(row_number() OVER (ORDER BY mean_queue_length ASC NULLS LAST, office) AS INT) AS display_order
FROM per_office
"""

WEEKDAY_QUEUE_LENGTH = f"""
WITH {_E}
SELECT weekday_no, weekday, {_STRICT_MEAN.format(c='queue_length')} AS mean_queue_length
FROM enriched WHERE {_WINDOW} AND open_counters > 0 GROUP BY weekday_no, weekday
"""

QUEUE_DAILY_SERVED = f"""
WITH {_E},
daily AS (SELECT office, queue_name, date, max(served) AS m FROM enriched WHERE {_ACTIVE}
          GROUP BY office, queue_name, date),
per AS (SELECT office, queue_name, avg(m) AS mean_daily_served FROM daily GROUP BY office, queue_name)
SELECT *, CASE WHEN mean_daily_served > 250 THEN queue_name ELSE '' END AS label FROM per
"""

QUEUE_DAILY_LENGTH = f"""
WITH {_E},
daily AS (SELECT office, queue_name, date, {_STRICT_MEAN.format(c='queue_length')} AS m
          FROM enriched WHERE open_counters <> 0 GROUP BY office, queue_name, date),
per AS (SELECT office, queue_name, {_STRICT_MEAN.format(c='m')} AS mean_queue_length FROM daily
        GROUP BY office, queue_name)
SELECT *, CASE WHEN mean_queue_length > 7 THEN queue_name WHEN mean_queue_length <= 7 THEN '' END AS label FROM per
"""

_QUEUE_DAY_AGG = f"""SELECT office, queue_name, queue_id, date, count(*) AS n, max(served) AS served,
  {_STRICT_MEAN.format(c='queue_length')} AS mean_queue_length FROM enriched"""

QUEUE_DAY_SUMMARY = f"WITH {_E} {_QUEUE_DAY_AGG} WHERE {_ACTIVE} GROUP BY office, queue_name, queue_id, date"

WINDOW_QUEUE_DAY_SUMMARY = f"WITH {_E} {_QUEUE_DAY_AGG} WHERE {_WINDOW} GROUP BY office, queue_name, queue_id, date"

LOAD_VS_THROUGHPUT = f"""
WITH {_E}, s AS ({_QUEUE_DAY_AGG} WHERE {_ACTIVE} GROUP BY office, queue_name, queue_id, date)
SELECT *, CASE WHEN mean_queue_length > 50 THEN queue_name WHEN mean_queue_length <= 50 THEN '' END AS label FROM s
"""

OFFICE_WEEKDAY_SERVED = f"""
WITH {_E},
daily AS (SELECT office, date, weekday_no, weekday, max(served) AS m FROM enriched
          WHERE {_ACTIVE} AND weekday_no IS NOT NULL GROUP BY office, date, weekday_no, weekday)
SELECT office, weekday_no, weekday, count(*) AS days, avg(m) AS mean_daily_served
FROM daily GROUP BY office, weekday_no, weekday
"""

OFFICE_DAILY_TOTAL_SERVED = f"""
WITH {_E}, s AS ({_QUEUE_DAY_AGG} WHERE {_ACTIVE} GROUP BY office, queue_name, queue_id, date)
SELECT office, date, sum(served) AS total_served, count(*) AS queues FROM s GROUP BY office, date
"""

TOP_CONGESTED_QUEUE_DAYS = f"""
WITH {_E}, s AS ({_QUEUE_DAY_AGG} WHERE {_ACTIVE} GROUP BY office, queue_name, queue_id, date)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY mean_queue_length DESC, served DESC NULLS LAST, office NULLS LAST,
      queue_name NULLS LAST, queue_id NULLS LAST, date NULLS LAST) AS INT) AS rank, *
  FROM s WHERE mean_queue_length IS NOT NULL
) WHERE rank <= 10
"""

WEEKDAY_HOUR_QUEUE_LENGTH = f"""
WITH {_E}
SELECT office, weekday_no, CAST(floor(time_s / 3600) AS INT) AS hour, weekday,
  count(queue_length) AS n, avg(queue_length) AS mean_queue_length
FROM enriched WHERE open_counters > 0 AND weekday_no IS NOT NULL AND time_s IS NOT NULL
GROUP BY office, weekday_no, hour, weekday
"""

DAILY_ACTIVE_QUEUES = f"""
WITH {_E}
SELECT office, date,
  count(DISTINCT CASE WHEN {_ACTIVE} THEN queue_id END) AS active_queues,
  count(DISTINCT CASE WHEN open_counters > 0 THEN queue_id END) AS staffed_queues,
  count(DISTINCT queue_id) AS all_queues
FROM enriched WHERE queue_id IS NOT NULL GROUP BY office, date
"""

QUEUE_DAY_OPENING_HOURS = f"""
WITH {_E}
SELECT office, queue_id, date, min(time_s) AS first_time_s, max(time_s) AS last_time_s,
  count(*) AS active_rows, CAST(max(time_s) - min(time_s) AS INT) AS open_s
FROM enriched WHERE {_ACTIVE} AND time_s IS NOT NULL GROUP BY office, queue_id, date
"""

QUEUE_DAY_SERVICE_RATE = f"""
WITH {_E}
SELECT office, queue_id, date, min(time_s) AS first_time_s, max(time_s) AS last_time_s, max(served) AS served,
  (max(time_s) - min(time_s)) / 3600.0 AS open_hours,
  CASE WHEN max(time_s) > min(time_s) THEN max(served) / ((max(time_s) - min(time_s)) / 3600.0) END
    AS served_per_open_hour
FROM enriched WHERE {_ACTIVE} AND time_s IS NOT NULL GROUP BY office, queue_id, date
"""

QUEUE_DAY_ISSUED_VS_SERVED = f"""
WITH {_E}
SELECT office, queue_id, date, max(served + queue_length) AS max_issued, max(served) AS max_served,
  max(served + queue_length) - max(served) AS unserved
FROM enriched GROUP BY office, queue_id, date
"""

INTRADAY_PROFILE = f"""
WITH {_E}
SELECT office, queue_id, queue_name, date, time_s, served, queue_length
FROM enriched WHERE {_WINDOW} AND open_counters <> 0
"""

OFFICE_AT_TIME = f"WITH {_E} SELECT * EXCLUDE (date_text) FROM enriched WHERE time_s = 36000"

STAFFING_VS_DEMAND = f"""
WITH {_E}, s AS (SELECT * FROM enriched WHERE open_counters > 0 AND time_s = 43200)
SELECT office, queue_name, queue_id, queue_letter, date, time_s, 'open_counters' AS measure,
       -open_counters AS value FROM s
UNION ALL
SELECT office, queue_name, queue_id, queue_letter, date, time_s, 'queue_length' AS measure,
       queue_length AS value FROM s
"""

STAFFING_VS_DEMAND_TOTALS = f"""
WITH long AS ({STAFFING_VS_DEMAND})
SELECT office, queue_name, measure, CAST(sum(value) AS BIGINT) AS total FROM long GROUP BY office, queue_name, measure
"""

SNAPSHOTS_BY_LETTER = f"WITH {_E} SELECT * EXCLUDE (date_text) FROM enriched WHERE {_WINDOW} AND queue_letter = 'A'"

def _numbered(tie: str) -> str:
    return f"""{_E},
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY office, queue_id, date
      ORDER BY time_s NULLS LAST, served NULLS LAST, queue_length NULLS LAST, open_counters NULLS LAST,
               status NULLS LAST, queue_name NULLS LAST, {tie}) AS INT) AS slot,
    count(*) OVER (PARTITION BY office, queue_id, date) AS day_rows
  FROM enriched
)"""


_NUMBERED = _numbered("coalesce(current_ticket, '') = ''")

NUMBER_SNAPSHOTS = f"""
WITH {_NUMBERED}
SELECT office, queue_id, date, queue_name, time_s, served, queue_length, open_counters, status, slot,
  CAST(CASE WHEN slot < day_rows THEN slot + 1 END AS INT) AS next_slot
FROM numbered
"""

_VERDICT = """
  CASE WHEN count(*) FILTER (WHERE open_counters > 0 AND queue_length <> 0) = 0
             AND count(*) FILTER (WHERE open_counters > 0 AND queue_length IS NULL) > 0 THEN 'unknown'
       WHEN count(*) FILTER (WHERE open_counters > 0 AND queue_length <> 0) = 0 THEN 'no_queue'
       WHEN count(*) FILTER (WHERE open_counters > 0 AND served <> 0) = 0 THEN 'none_served'
       ELSE 'ok' END"""

QUEUE_DAY_ELIGIBILITY = f"WITH {_E} SELECT office, queue_id, date, {_VERDICT} AS verdict FROM enriched GROUP BY ALL"

VERDICT_COUNTS = f"""
WITH e AS ({QUEUE_DAY_ELIGIBILITY})
SELECT office, date, verdict, count(*) AS queue_days FROM e GROUP BY office, date, verdict
"""

# Slots join each numbered row to the next one of its queue-day by number, as the
# original analysis does, instead of using lead().
def _slots(numbered: str, successor: str) -> str:
    return f"""{numbered},
slots AS (
  SELECT x.office, x.queue_id, x.date, x.queue_name, x.slot, CAST(x.slot + 1 AS INT) AS next_slot,
    x.open_counters, x.time_s AS start_time_s, y.time_s AS end_time_s,
    x.served + x.queue_length AS start_issued, y.served + y.queue_length AS end_issued,
    x.served AS start_served, y.served AS end_served,
    x.queue_length AS start_queue_length, y.queue_length AS end_queue_length
  FROM numbered x JOIN numbered y
    ON x.office IS NOT DISTINCT FROM y.office AND x.date IS NOT DISTINCT FROM y.date
   AND {successor} AND y.slot = x.slot + 1
  WHERE x.open_counters > 0
),
verdicts AS (SELECT office, queue_id, date, {_VERDICT} AS verdict,
    arg_min_null(queue_name, slot) FILTER (WHERE open_counters > 0) AS day_queue_name
  FROM numbered GROUP BY office, queue_id, date),
ok_slots AS (
  SELECT s.*, v.day_queue_name FROM slots s JOIN verdicts v
    ON s.office IS NOT DISTINCT FROM v.office AND s.queue_id IS NOT DISTINCT FROM v.queue_id
   AND s.date IS NOT DISTINCT FROM v.date
  WHERE v.verdict = 'ok'
),
pairs AS (
  SELECT x.office, x.queue_id, x.date, x.day_queue_name AS queue_name, x.slot AS arrival_slot,
    y.slot AS service_slot, x.start_time_s, x.start_queue_length,
    (x.start_time_s + x.end_time_s) / 2.0 AS mid_s, CAST(x.end_time_s - x.start_time_s AS INT) AS width_s,
    CASE WHEN (y.start_time_s + y.end_time_s) / 2.0 - (x.start_time_s + x.end_time_s) / 2.0 < 0 THEN 0.0
         ELSE (y.start_time_s + y.end_time_s) / 2.0 - (x.start_time_s + x.end_time_s) / 2.0 END AS wait_s
  FROM ok_slots x JOIN ok_slots y
    ON x.office IS NOT DISTINCT FROM y.office AND x.queue_id IS NOT DISTINCT FROM y.queue_id
   AND x.date IS NOT DISTINCT FROM y.date
  WHERE x.start_issued < x.end_issued
    AND ((x.start_issued < y.start_served AND y.end_served < x.end_issued)
      OR (y.start_served <= x.end_issued AND x.end_issued < y.end_served)
      OR (y.start_served < x.start_issued AND x.start_issued <= y.end_served))
)"""


_SLOTS = _slots(_NUMBERED, "x.queue_id IS NOT DISTINCT FROM y.queue_id")

_LETTER_SLOTS = _slots(
    _numbered("queue_letter NULLS LAST"), "x.queue_letter IS NOT DISTINCT FROM y.queue_letter"
)

SERVICE_SLOTS = f"WITH {_SLOTS} SELECT * FROM slots"

MATCH_SLOTS = f"""
WITH {_SLOTS}
SELECT office, queue_id, date, arrival_slot, service_slot, start_time_s, mid_s, width_s, wait_s FROM pairs
"""

WAIT_TIME_BY_SLOT = f"""
WITH {_SLOTS}
SELECT office, queue_id, date, min(queue_name) AS queue_name, mid_s, width_s, CASE WHEN count(wait_s) = count(*) THEN avg(wait_s) END AS mean_wait_s
FROM pairs GROUP BY office, queue_id, date, mid_s, width_s
"""

WAIT_TIME_BY_SLOT_LETTER = f"""
WITH {_LETTER_SLOTS}
SELECT office, queue_id, date, min(queue_name) AS queue_name, mid_s, width_s, CASE WHEN count(wait_s) = count(*) THEN avg(wait_s) END AS mean_wait_s
FROM pairs GROUP BY office, queue_id, date, mid_s, width_s
"""

WAIT_BY_QUEUE_LENGTH = f"""
WITH {_SLOTS}
SELECT office, queue_id, start_queue_length, count(*) AS pairs, avg(wait_s) AS mean_wait_s
FROM pairs WHERE start_queue_length IS NOT NULL GROUP BY office, queue_id, start_queue_length
"""

QUEUE_DAY_WAIT_SUMMARY = f"""
WITH w AS ({WAIT_TIME_BY_SLOT})
SELECT office, queue_id, date, min(queue_name) AS queue_name, count(*) AS slots, avg(mean_wait_s) AS mean_wait_s,
  max(mean_wait_s) AS max_wait_s, min(mid_s) AS first_mid_s, max(mid_s) AS last_mid_s
FROM w GROUP BY office, queue_id, date
"""

WAIT_TIME_BY_HOUR = f"""
WITH w AS ({WAIT_TIME_BY_SLOT})
SELECT office, queue_id, CAST(floor(mid_s / 3600) AS INT) AS hour, count(*) AS slots, count(DISTINCT date) AS days,
  avg(mean_wait_s) AS mean_wait_s
FROM w GROUP BY office, queue_id, hour
"""

WAIT_TIME_BY_WEEKDAY = f"""
WITH w AS ({WAIT_TIME_BY_SLOT})
SELECT office, CAST(isodow(date) AS INT) AS day_no, dayname(date) AS day, count(*) AS slots,
  count(DISTINCT date) AS days, avg(mean_wait_s) AS mean_wait_s, max(mean_wait_s) AS max_wait_s
FROM w GROUP BY ALL
"""

HOURLY_STAFFING_GAP = f"""
WITH {_E}
SELECT office, CAST(isodow(date) AS INT) AS day_no, dayname(date) AS day, CAST(floor(time_s / 3600) AS INT) AS hour,
  count(*) AS snapshots, avg(open_counters) AS mean_open_counters, avg(queue_length) AS mean_queue_length,
  sum(queue_length) / sum(open_counters) FILTER (WHERE queue_length IS NOT NULL) AS waiting_per_counter
FROM enriched WHERE open_counters > 0 AND date IS NOT NULL AND time_s IS NOT NULL
GROUP BY ALL
"""

OFFICE_WAIT_RANKING = f"""
WITH w AS ({WAIT_TIME_BY_SLOT}),
o AS (SELECT office, avg(mean_wait_s) AS mean_wait_s, count(DISTINCT (queue_id, date)) AS queue_days
      FROM w GROUP BY office)
SELECT *, CAST(row_number() OVER (ORDER BY mean_wait_s DESC NULLS LAST, office) AS INT) AS rank_desc FROM o
"""

END_OF_DAY_BACKLOG = f"""
WITH {_NUMBERED}
SELECT office, queue_id, date, arg_max_null(time_s, slot) AS last_time_s,
  arg_max_null(queue_length, slot) AS backlog, arg_max_null(served, slot) AS served
FROM numbered WHERE open_counters > 0 GROUP BY office, queue_id, date
"""

ARRIVALS_BY_HOUR = f"""
WITH {_SLOTS},
kept AS (SELECT *, end_issued - start_issued AS arrivals FROM slots WHERE end_issued - start_issued >= 0)
SELECT office, queue_id, date, CAST(floor(start_time_s / 3600) AS INT) AS hour, sum(arrivals) AS arrivals,
  CAST(sum(end_time_s - start_time_s) AS BIGINT) AS covered_s,
  CASE WHEN sum(end_time_s - start_time_s) <> 0 THEN sum(arrivals) * 3600 / sum(end_time_s - start_time_s) END
    AS rate_per_hour
FROM kept GROUP BY office, queue_id, date, hour
"""

SERVED_PER_COUNTER_HOUR = f"""
WITH {_SLOTS},
kept AS (SELECT *, end_served - start_served AS s FROM slots WHERE end_served - start_served >= 0)
SELECT office, queue_id, date, sum(s) AS served, sum(open_counters * (end_time_s - start_time_s) / 3600.0)
  AS counter_hours,
  CASE WHEN sum(open_counters * (end_time_s - start_time_s) / 3600.0) <> 0
       THEN sum(s) / sum(open_counters * (end_time_s - start_time_s) / 3600.0) END AS served_per_counter_hour
FROM kept GROUP BY office, queue_id, date
"""

COUNTER_RESETS = f"""
WITH {_NUMBERED},
p AS (SELECT *, lag(served) OVER (PARTITION BY office, queue_id, date ORDER BY slot) AS prev_served FROM numbered)
SELECT office, queue_id, date, slot, time_s, prev_served, served,
  current_ticket IS NULL OR current_ticket = '' AS blank
FROM p WHERE served < prev_served
"""

SNAPSHOT_GAPS = f"""
WITH {_NUMBERED},
s AS (SELECT *, lead(time_s) OVER (PARTITION BY office, queue_id, date ORDER BY slot) AS end_time_s
      FROM numbered WHERE open_counters > 0 AND time_s IS NOT NULL)
SELECT office, queue_id, date, slot, time_s AS start_time_s, end_time_s, CAST(end_time_s - time_s AS INT) AS gap_s
FROM s WHERE end_time_s - time_s > 900
"""

POLL_CADENCE_BY_OFFICE = f"""
WITH {_NUMBERED},
s AS (SELECT office, lead(time_s) OVER (PARTITION BY office, queue_id, date ORDER BY slot) - time_s AS width
      FROM numbered WHERE time_s IS NOT NULL),
w AS (SELECT office, width, row_number() OVER (PARTITION BY office ORDER BY width) AS r,
             count(*) OVER (PARTITION BY office) AS pairs FROM s WHERE width IS NOT NULL)
SELECT office, max(pairs) AS pairs, count(*) FILTER (WHERE width = 0) AS zero_width,
  CAST(min(width) FILTER (WHERE r = ceil(pairs / 2.0)) AS INT) AS median_width_s, CAST(max(width) AS INT) AS max_width_s
FROM w GROUP BY office
"""

SNAPSHOT_QUALITY_REPORT = f"""
WITH {_E},
raw AS (SELECT office, queue_name, queue_id, queue_letter, date_text AS date, time, status, open_counters,
          queue_length, current_ticket, fetched_at, ts AS e_ts, date IS NULL AS bad_date, time_s IS NULL AS bad_time
        FROM enriched),
keys AS (SELECT office, date, queue_id, time, count(DISTINCT (queue_name, queue_letter, status, open_counters,
           queue_length, current_ticket, fetched_at)) AS versions, count(*) AS n
         FROM raw GROUP BY office, date, queue_id, time),
rows AS (SELECT office, date, count(*) AS rows,
    count(*) FILTER (WHERE queue_id IS NULL) AS null_queue_id,
    count(*) FILTER (WHERE queue_length IS NULL) AS null_queue_length,
    count(*) FILTER (WHERE open_counters IS NULL) AS null_open_counters,
    count(*) FILTER (WHERE status IS NULL) AS null_status,
    count(*) FILTER (WHERE current_ticket IS NULL) AS null_ticket,
    count(*) FILTER (WHERE open_counters < 0) AS negative_counters,
    count(*) FILTER (WHERE bad_date) AS bad_date,
    count(*) FILTER (WHERE bad_time) AS bad_time,
    count(*) FILTER (WHERE fetched_at - e_ts > INTERVAL 1 HOUR) AS late_rows
  FROM raw GROUP BY office, date),
dist AS (SELECT office, date, count(*) AS d FROM (SELECT DISTINCT office, queue_name, queue_id, queue_letter, date,
  time, status, open_counters, queue_length, current_ticket, fetched_at FROM queue_snapshots) GROUP BY office, date),
rk AS (SELECT office, date, count(*) FILTER (WHERE versions >= 2) AS repeated_keys FROM keys GROUP BY office, date)
SELECT r.office, r.date, r.rows, r.rows - dist.d AS repeated_rows, rk.repeated_keys, null_queue_id, null_queue_length,
  null_open_counters, null_status, null_ticket, negative_counters, bad_date, bad_time, late_rows
FROM rows r
JOIN dist ON r.office = dist.office AND r.date IS NOT DISTINCT FROM dist.date
JOIN rk ON r.office = rk.office AND r.date IS NOT DISTINCT FROM rk.date
"""

REPEATED_KEY_CONFLICTS = """
SELECT office, queue_id, date, time,
  count(DISTINCT (queue_name, queue_letter, status, open_counters, queue_length, current_ticket)) AS versions,
  count(*) AS copies, min(queue_length) AS min_queue_length, max(queue_length) AS max_queue_length,
  min(open_counters) AS min_open_counters, max(open_counters) AS max_open_counters
FROM queue_snapshots GROUP BY office, queue_id, date, time
HAVING count(DISTINCT (queue_name, queue_letter, status, open_counters, queue_length, current_ticket)) >= 2
"""

QUARANTINE_BAD_SNAPSHOTS = f"""
WITH {_E},
tagged AS (SELECT *,
    CASE WHEN date IS NULL THEN 'bad_date' WHEN time_s IS NULL THEN 'bad_time'
         WHEN queue_id IS NULL THEN 'no_queue_id'
         WHEN status IS NULL OR status NOT IN (0, 1) THEN 'bad_status'
         WHEN open_counters IS NULL OR open_counters < 0 THEN 'bad_counters'
         WHEN queue_length IS NULL OR queue_length < 0 THEN 'bad_length' END AS reason
  FROM enriched)
SELECT office, queue_name, queue_id, queue_letter, date_text AS date, time, status, open_counters, queue_length, current_ticket,
  fetched_at, reason FROM tagged WHERE reason IS NOT NULL
"""

LATE_SNAPSHOT_REPORT = f"""
WITH {_E},
d AS (SELECT office, date, CAST(trunc((epoch_us(fetched_at) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS delay_s
      FROM enriched WHERE ts IS NOT NULL)
SELECT office, date, count(*) AS rows, count(*) FILTER (WHERE delay_s > 3600) AS late_1h,
  count(*) FILTER (WHERE delay_s > 86400) AS late_1d, max(delay_s) AS max_delay_s
FROM d GROUP BY office, date
"""

DST_GAP_SNAPSHOTS = f"""
WITH {_E}
SELECT office, queue_id, date, time, local_ts, ts FROM enriched
WHERE local_ts IS NOT NULL AND date = DATE '2025-03-30' AND time_s >= 7200 AND time_s < 10800
"""

TICKET_LETTER_MISMATCH = r"""
WITH t AS (SELECT *, regexp_extract(current_ticket, '^(\p{L}*)', 1) AS prefix FROM queue_snapshots
           WHERE current_ticket IS NOT NULL AND current_ticket <> '')
SELECT office, queue_id, queue_letter, prefix, count(*) AS rows FROM t
WHERE queue_letter IS NULL OR prefix <> queue_letter GROUP BY office, queue_id, queue_letter, prefix
"""

SHARED_LETTER_CONFLICTS = f"""
WITH {_E}
SELECT office, date, queue_letter, CAST(count(DISTINCT queue_id) AS INT) AS n_queues,
  list_sort(list(DISTINCT queue_id)) AS queue_ids
FROM enriched WHERE queue_letter IS NOT NULL AND queue_id IS NOT NULL
GROUP BY office, date, queue_letter HAVING count(DISTINCT queue_id) >= 2
"""

QUEUE_CATALOG = f"""
WITH {_E},
r AS (SELECT * FROM enriched WHERE queue_id IS NOT NULL),
names AS (SELECT office, queue_id, queue_name, count(*) AS n FROM r WHERE queue_name IS NOT NULL
          GROUP BY office, queue_id, queue_name),
top AS (SELECT office, queue_id, arg_min(queue_name, (-n, queue_name)) AS top_name FROM names GROUP BY office, queue_id)
SELECT r.office, r.queue_id, count(*) AS rows,
  coalesce(list_sort(list(DISTINCT r.queue_letter) FILTER (WHERE r.queue_letter IS NOT NULL)), []) AS letters,
  coalesce(list_sort(list(DISTINCT r.queue_name) FILTER (WHERE r.queue_name IS NOT NULL)), []) AS names,
  any_value(top.top_name) AS top_name, min(r.date) AS first_date, max(r.date) AS last_date
FROM r LEFT JOIN top ON r.office = top.office AND r.queue_id = top.queue_id
GROUP BY r.office, r.queue_id
"""

QUEUE_NAME_VARIANTS = r"""
WITH n AS (SELECT office, queue_name, count(*) AS c,
             lower(regexp_replace(nfc_normalize(queue_name), '^\s+|\s+$', '', 'g')) AS canonical
           FROM queue_snapshots WHERE queue_name IS NOT NULL GROUP BY office, queue_name)
SELECT office, canonical, list_sort(list(queue_name)) AS variants, sum(c) AS rows
FROM n GROUP BY office, canonical HAVING count(*) >= 2
"""

COMPACT_SNAPSHOT_PARTITIONS = "SELECT * FROM queue_snapshots"

EXPORT_SNAPSHOT_CSV = """
SELECT office, queue_name, queue_id, queue_letter, date, time, status, open_counters, queue_length, current_ticket
FROM queue_snapshots
"""

FEED_PARSE_ERRORS = """
SELECT delivery_id, received_at, office,
  CASE WHEN NOT json_valid(payload) THEN 'invalid_json'
       WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
       ELSE 'missing_field' END AS reason,
  CAST(length(payload) AS INT) AS payload_chars
FROM snapshot_feed
WHERE NOT json_valid(payload) OR json_type(payload) <> 'OBJECT'
   OR json_extract_string(payload, '$.name') IS NULL OR json_extract_string(payload, '$.date') IS NULL
   OR json_extract_string(payload, '$.time') IS NULL OR coalesce(json_type(payload, '$.grupy'), '') <> 'ARRAY'
"""

_FEED_ITEMS = r"""
valid AS (SELECT * FROM snapshot_feed WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_extract_string(payload, '$.name') IS NOT NULL AND json_extract_string(payload, '$.date') IS NOT NULL
    AND json_extract_string(payload, '$.time') IS NOT NULL AND json_type(payload, '$.grupy') = 'ARRAY'),
items AS (SELECT delivery_id, received_at, json_extract_string(payload, '$.name') AS office,
    json_extract_string(payload, '$.date') AS date, json_extract_string(payload, '$.time') AS time,
    unnest(json_extract(payload, '$.grupy[*]')) AS item FROM valid),
typed AS (SELECT office,
    CASE WHEN regexp_full_match(json_extract_string(item, '$.idGrupy'), '[+-]?[0-9]+')
         THEN try_cast(json_extract_string(item, '$.idGrupy') AS BIGINT) END AS queue_id,
    date, time, json_extract_string(item, '$.nazwaGrupy') AS queue_name,
    json_extract_string(item, '$.literaGrupy') AS queue_letter,
    CASE WHEN regexp_full_match(json_extract_string(item, '$.status'), '[+-]?[0-9]+')
         THEN try_cast(json_extract_string(item, '$.status') AS INT) END AS status,
    CASE WHEN regexp_full_match(json_extract_string(item, '$.liczbaCzynnychStan'), '[+-]?[0-9]+')
         THEN try_cast(json_extract_string(item, '$.liczbaCzynnychStan') AS INT) END AS open_counters,
    CASE WHEN regexp_full_match(json_extract_string(item, '$.liczbaKlwKolejce'), '[+-]?[0-9]+')
         THEN try_cast(json_extract_string(item, '$.liczbaKlwKolejce') AS INT) END AS queue_length,
    json_extract_string(item, '$.aktualnyNumer') AS current_ticket, received_at, delivery_id FROM items)"""

INGEST_SNAPSHOT_FEED = f"""
WITH {_FEED_ITEMS}
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY office, queue_id, date, time
                               ORDER BY received_at DESC, delivery_id DESC) AS rn FROM typed
) WHERE rn = 1
"""

FEED_DELIVERY_LATENCY = r"""
WITH valid AS (SELECT * FROM snapshot_feed WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_extract_string(payload, '$.name') IS NOT NULL AND json_extract_string(payload, '$.date') IS NOT NULL
    AND json_extract_string(payload, '$.time') IS NOT NULL AND json_type(payload, '$.grupy') = 'ARRAY'),
p AS (SELECT *, json_extract_string(payload, '$.date') AS pdate, json_extract_string(payload, '$.time') AS ptime,
        row_number() OVER (PARTITION BY payload ORDER BY received_at, delivery_id) AS copy_no FROM valid),
t AS (SELECT *,
    CASE WHEN regexp_full_match(pdate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN
      try(make_date(CAST(split_part(pdate, '-', 1) AS BIGINT), CAST(split_part(pdate, '-', 2) AS BIGINT),
                    CAST(split_part(pdate, '-', 3) AS BIGINT))) END AS d,
    CASE WHEN regexp_full_match(ptime, '[0-9]{1,2}:[0-9]{2}')
          AND CAST(split_part(ptime, ':', 1) AS INT) <= 23 AND CAST(split_part(ptime, ':', 2) AS INT) <= 59
         THEN CAST(split_part(ptime, ':', 1) AS INT) * 3600 + CAST(split_part(ptime, ':', 2) AS INT) * 60 END AS s
  FROM p),
l AS (SELECT *, CAST(trunc((epoch_us(received_at)
        - epoch_us(timezone('Europe/Warsaw', CAST(d AS TIMESTAMP) + to_seconds(s)))) / 1000000.0) AS BIGINT) AS delay
      FROM t)
SELECT office, pdate AS date, count(*) AS deliveries, count(*) FILTER (WHERE copy_no > 1) AS redeliveries,
  count(*) FILTER (WHERE delay > 600) AS late, max(delay) AS max_delay_s
FROM l GROUP BY office, pdate
"""

LIVE_QUEUE_STATE = f"""
WITH {_E}
SELECT office, queue_id, queue_name, local_ts, status, open_counters, queue_length, served, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY office, queue_id ORDER BY local_ts DESC, fetched_at DESC NULLS LAST,
      queue_length DESC NULLS LAST, queue_name DESC NULLS LAST, status DESC NULLS LAST,
      open_counters DESC NULLS LAST, served DESC NULLS LAST) AS rn
  FROM enriched WHERE queue_id IS NOT NULL AND local_ts IS NOT NULL
) WHERE rn = 1
"""

def _csv_value(x: str) -> str:
    """A written CSV field as its value: quoted text unquoted, bare NA or empty as null."""
    return (
        f"""CASE WHEN length({x}) >= 2 AND starts_with({x}, '"') AND ends_with({x}, '"')
              THEN replace(substr({x}, 2, length({x}) - 2), '""', '"')
              WHEN {x} = 'NA' OR {x} = '' THEN NULL ELSE {x} END"""
    )


def _csv_column(source: str, name: str, integer: str | None) -> str:
    pos = f"list_position(names, '{source}')"
    raw = f"CASE WHEN {pos} > 0 AND {pos} <= len(f) THEN f[{pos}] END"
    value = _csv_value(f"({raw})")
    if integer is None:
        return f"{value} AS {name}"
    return f"CASE WHEN regexp_full_match({value}, '[+-]?[0-9]+') THEN try_cast({value} AS {integer}) END AS {name}"


#: Export lines split into written fields; copies of a (file, line number) are one line.
_CSV_FIELDS = r"""
lines AS (SELECT file_name, line_no, min(line) AS line FROM snapshot_lines GROUP BY file_name, line_no),
split AS (SELECT file_name, line_no,
    regexp_extract_all(regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', ''),
                       '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS f
  FROM lines),
heads AS (SELECT file_name, list_transform(f, lambda x: """ + _csv_value("x") + r""") AS names
  FROM split WHERE line_no = 1)"""

INGEST_SNAPSHOT_CSV = f"""
WITH {_CSV_FIELDS}
SELECT file_name, line_no,
  {_csv_column('name', 'office', None)},
  {_csv_column('nazwaGrupy', 'queue_name', None)},
  {_csv_column('idGrupy', 'queue_id', 'BIGINT')},
  {_csv_column('literaGrupy', 'queue_letter', None)},
  {_csv_column('date', 'date', None)},
  {_csv_column('time', 'time', None)},
  {_csv_column('status', 'status', 'INTEGER')},
  {_csv_column('liczbaCzynnychStan', 'open_counters', 'INTEGER')},
  {_csv_column('liczbaKlwKolejce', 'queue_length', 'INTEGER')},
  {_csv_column('aktualnyNumer', 'current_ticket', None)}
FROM split JOIN heads USING (file_name)
WHERE line_no > 1
"""

_MERGED = ("office, queue_id, date, time, queue_name, queue_letter, status, open_counters, queue_length, "
           "current_ticket")

BUILD_SNAPSHOT_TABLE = f"""
WITH candidates AS (
  SELECT {_MERGED}, fetched_at AS stored_at, 'snapshots' AS source, 3 AS source_rank,
         NULL AS file_name, NULL AS line_no FROM ({DEDUPE_SNAPSHOTS})
  UNION ALL
  SELECT {_MERGED}, received_at AS stored_at, 'feed' AS source, 2 AS source_rank,
         NULL AS file_name, NULL AS line_no FROM ({INGEST_SNAPSHOT_FEED})
  UNION ALL
  SELECT {_MERGED}, NULL AS stored_at, 'csv' AS source, 1 AS source_rank, file_name, line_no
  FROM ({INGEST_SNAPSHOT_CSV})
)
SELECT {_MERGED}, stored_at, source FROM (
  SELECT *, row_number() OVER (PARTITION BY office, queue_id, date, time
      ORDER BY stored_at DESC NULLS LAST, source_rank DESC, file_name, line_no) AS rn
  FROM candidates
) WHERE rn = 1
"""

#: The ten source header names of an export, in their usual order.
_KNOWN_NAMES = ("['name', 'nazwaGrupy', 'idGrupy', 'literaGrupy', 'date', 'time', 'status', "
                "'liczbaCzynnychStan', 'liczbaKlwKolejce', 'aktualnyNumer']")

CSV_FILE_MANIFEST = f"""
WITH {_CSV_FIELDS},
deliveries AS (SELECT file_name, count(*) FILTER (WHERE line_no = 1) AS deliveries
  FROM snapshot_lines GROUP BY file_name),
body AS (SELECT file_name, count(*) AS lines, bool_and(ends_with(line, chr(13))) AS crlf
  FROM lines GROUP BY file_name),
first_line AS (SELECT file_name,
    regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') AS header,
    starts_with(line, chr(65279)) AS has_bom
  FROM lines WHERE line_no = 1),
layout AS (SELECT file_name, len(names) AS header_fields,
    CAST(len(list_filter(names, lambda n: NOT list_contains({_KNOWN_NAMES}, n))) AS INT) AS extra_columns,
    list_filter(names, lambda n: list_contains({_KNOWN_NAMES}, n))
      <> list_filter({_KNOWN_NAMES}, lambda k: list_contains(names, k)) AS reordered
  FROM heads),
short AS (SELECT s.file_name, count(*) FILTER (WHERE len(s.f) < layout.header_fields) AS short_rows
  FROM split s JOIN layout USING (file_name) WHERE s.line_no > 1 GROUP BY s.file_name)
SELECT file_name, coalesce(deliveries, 0) AS deliveries, lines, lines - 1 AS data_rows, header, has_bom, crlf,
  extra_columns, reordered, coalesce(short_rows, 0) AS short_rows
FROM body LEFT JOIN deliveries USING (file_name) LEFT JOIN first_line USING (file_name)
  LEFT JOIN layout USING (file_name) LEFT JOIN short USING (file_name)
"""

#: Reference SQL per job name.
REFERENCE_SQL = {
    "enrich_snapshots": ENRICH,
    "snapshots_per_date": SNAPSHOTS_PER_DATE,
    "open_snapshots": OPEN_SNAPSHOTS,
    "snapshots_between": SNAPSHOTS_BETWEEN,
    "dedupe_snapshots": DEDUPE_SNAPSHOTS,
    "office_daily_served": OFFICE_DAILY_SERVED,
    "office_daily_queue_length": OFFICE_DAILY_QUEUE_LENGTH,
    "weekday_queue_length": WEEKDAY_QUEUE_LENGTH,
    "queue_daily_served": QUEUE_DAILY_SERVED,
    "queue_daily_length": QUEUE_DAILY_LENGTH,
    "queue_day_summary": QUEUE_DAY_SUMMARY,
    "window_queue_day_summary": WINDOW_QUEUE_DAY_SUMMARY,
    "load_vs_throughput": LOAD_VS_THROUGHPUT,
    "office_weekday_served": OFFICE_WEEKDAY_SERVED,
    "office_daily_total_served": OFFICE_DAILY_TOTAL_SERVED,
    "top_congested_queue_days": TOP_CONGESTED_QUEUE_DAYS,
    "weekday_hour_queue_length": WEEKDAY_HOUR_QUEUE_LENGTH,
    "daily_active_queues": DAILY_ACTIVE_QUEUES,
    "queue_day_opening_hours": QUEUE_DAY_OPENING_HOURS,
    "queue_day_issued_vs_served": QUEUE_DAY_ISSUED_VS_SERVED,
    "intraday_profile": INTRADAY_PROFILE,
    "office_at_time": OFFICE_AT_TIME,
    "staffing_vs_demand": STAFFING_VS_DEMAND,
    "staffing_vs_demand_totals": STAFFING_VS_DEMAND_TOTALS,
    "snapshots_by_letter": SNAPSHOTS_BY_LETTER,
    "number_snapshots": NUMBER_SNAPSHOTS,
    "queue_day_eligibility": QUEUE_DAY_ELIGIBILITY,
    "verdict_counts": VERDICT_COUNTS,
    "service_slots": SERVICE_SLOTS,
    "match_slots": MATCH_SLOTS,
    "wait_time_by_slot": WAIT_TIME_BY_SLOT,
    "wait_time_by_slot_letter": WAIT_TIME_BY_SLOT_LETTER,
    "wait_by_queue_length": WAIT_BY_QUEUE_LENGTH,
    "queue_day_wait_summary": QUEUE_DAY_WAIT_SUMMARY,
    "wait_time_by_hour": WAIT_TIME_BY_HOUR,
    "office_wait_ranking": OFFICE_WAIT_RANKING,
    "end_of_day_backlog": END_OF_DAY_BACKLOG,
    "arrivals_by_hour": ARRIVALS_BY_HOUR,
    "served_per_counter_hour": SERVED_PER_COUNTER_HOUR,
    "counter_resets": COUNTER_RESETS,
    "snapshot_gaps": SNAPSHOT_GAPS,
    "poll_cadence_by_office": POLL_CADENCE_BY_OFFICE,
    "snapshot_quality_report": SNAPSHOT_QUALITY_REPORT,
    "repeated_key_conflicts": REPEATED_KEY_CONFLICTS,
    "quarantine_bad_snapshots": QUARANTINE_BAD_SNAPSHOTS,
    "late_snapshot_report": LATE_SNAPSHOT_REPORT,
    "dst_gap_snapshots": DST_GAP_SNAPSHOTS,
    "ticket_letter_mismatch": TICKET_LETTER_MISMATCH,
    "shared_letter_conflicts": SHARED_LETTER_CONFLICTS,
    "queue_catalog": QUEUE_CATALOG,
    "queue_name_variants": QUEUE_NAME_VARIANTS,
    "compact_snapshot_partitions": COMPACT_SNAPSHOT_PARTITIONS,
    "export_snapshot_csv": EXPORT_SNAPSHOT_CSV,
    "feed_parse_errors": FEED_PARSE_ERRORS,
    "ingest_snapshot_csv": INGEST_SNAPSHOT_CSV,
    "wait_time_by_weekday": WAIT_TIME_BY_WEEKDAY,
    "queue_day_service_rate": QUEUE_DAY_SERVICE_RATE,
    "hourly_staffing_gap": HOURLY_STAFFING_GAP,
    "csv_file_manifest": CSV_FILE_MANIFEST,
    "build_snapshot_table": BUILD_SNAPSHOT_TABLE,
    "ingest_snapshot_feed": INGEST_SNAPSHOT_FEED,
    "feed_delivery_latency": FEED_DELIVERY_LATENCY,
    "live_queue_state": LIVE_QUEUE_STATE,
    "stream_snapshot_feed": INGEST_SNAPSHOT_FEED,
    "stream_queue_day_summary": QUEUE_DAY_SUMMARY,
    "stream_wait_time": WAIT_TIME_BY_SLOT,
}
