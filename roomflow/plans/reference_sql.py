"""Reference SQL (DuckDB dialect) for the message and count queries.

Each constant states, as one self-contained SQL query over the stored tables
(registered as views under their table names), what the Spark job of the same
name returns.  The tests run both and compare them row for row; the SQL is a
second, independent statement of the rules, not a way the jobs run.

Times are compared as microseconds since the epoch, and every timestamp
result is a plain TIMESTAMP holding UTC, so the results do not depend on a
session time zone.
"""

# Accepted events and the per-delivery parse, shared by the queries below.
_PARSED = r"""
msg AS (
    SELECT DISTINCT ON (delivery_id) * FROM room_messages
),
split AS (
    SELECT *, string_split(regexp_replace(try(decode(body)), '\n+$', ''), chr(10)) AS f FROM msg
),
parsed AS (
    SELECT
        delivery_id, body, redelivered,
        f[1] AS part_id, f[2] AS ts_date, f[3] AS ts_time, f[4] AS room,
        CAST(len(f) AS INTEGER) AS n_fields,
        CASE WHEN regexp_full_match(f[2], '[0-9]{8}')
              AND regexp_full_match(f[3], '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
             THEN try_strptime(f[2] || ' ' || f[3], '%Y%m%d %H:%M:%S') END AS event_ts,
        make_timestamp(epoch_us(ingest_ts)) AS ingest_ts
    FROM split
),
classified AS (
    SELECT *,
        CASE WHEN n_fields IS NULL THEN 'bad_encoding'
             WHEN n_fields < 4 THEN 'too_few_fields'
             WHEN event_ts IS NULL THEN 'bad_timestamp'
             WHEN n_fields > 4 THEN 'extra_fields' END AS issue
    FROM parsed
),
judged AS (
    SELECT *,
        CASE WHEN (issue IS NULL OR issue = 'extra_fields') AND ingest_ts IS NOT NULL THEN
            CASE WHEN epoch_us(event_ts) < epoch_us(ingest_ts) - 1000 * 86400000000 THEN 'past'
                 WHEN epoch_us(event_ts) > epoch_us(ingest_ts) + 86400000000 THEN 'future' END
        END AS skew
    FROM classified
),
accepted AS (
    SELECT delivery_id, part_id, event_ts, room, ingest_ts, redelivered
    FROM judged
    WHERE (issue IS NULL OR issue = 'extra_fields') AND skew IS NULL
),
counts AS (
    SELECT part_id, CAST(event_ts AS DATE) AS day, count(*) AS move_count
    FROM accepted GROUP BY part_id, CAST(event_ts AS DATE)
)
"""

PARSE_MESSAGES_SQL = (
    "WITH"
    + _PARSED
    + """SELECT delivery_id, part_id, ts_date, ts_time, room, n_fields, event_ts, ingest_ts FROM parsed"""
)

MALFORMED_MESSAGES_SQL = (
    "WITH" + _PARSED + """SELECT delivery_id, issue, body, ingest_ts FROM judged WHERE issue IS NOT NULL"""
)

TIMESTAMP_SKEW_SQL = "WITH" + _PARSED + """SELECT delivery_id, event_ts, ingest_ts, skew FROM judged WHERE skew IS NOT NULL"""

KEYED_EVENTS_SQL = "WITH" + _PARSED + """SELECT * FROM accepted"""

DROP_REDELIVERIES_SQL = "WITH" + _PARSED + """SELECT DISTINCT part_id, event_ts, room FROM accepted"""

DAILY_MOVEMENT_COUNTS_SQL = "WITH" + _PARSED + """SELECT * FROM counts"""

MOVEMENT_HISTORY_SQL = (
    "WITH"
    + _PARSED
    + """SELECT part_id, count(*) AS active_days, CAST(sum(move_count) AS BIGINT) AS total_moves,
       min(move_count) AS min_moves, max(move_count) AS max_moves,
       CAST(sum(move_count) AS DOUBLE) / count(*) AS avg_moves
FROM counts GROUP BY part_id"""
)

ENCODE_NOTIFICATIONS_SQL = (
    "WITH"
    + _PARSED
    + """SELECT part_id AS routing_key,
       encode(strftime(day, '%Y-%m-%d') || 'T23:59:59.999Z,' || CAST(move_count AS VARCHAR)) AS body
FROM counts"""
)

LOG_LINES_SQL = (
    "WITH"
    + _PARSED
    + """SELECT 'On ' || day(day) || '/' || month(day) || '/' || (year(day) - 2000)
       || ', person ' || part_id || ' moved ' || move_count || ' times' AS line
FROM counts"""
)

MESSAGE_ISSUE_SUMMARY_SQL = (
    "WITH"
    + _PARSED
    + """SELECT CAST(ingest_ts AS DATE) AS ingest_day,
       coalesce(issue, 'skew_' || skew, 'ok') AS outcome,
       count(DISTINCT delivery_id) AS messages
FROM judged GROUP BY ALL"""
)

REDELIVERY_REPORT_SQL = """
SELECT CAST(make_timestamp(epoch_us(ingest_ts)) AS DATE) AS ingest_day,
       count(*) AS n_rows,
       count(DISTINCT delivery_id) AS deliveries,
       count(*) - count(DISTINCT delivery_id) AS landing_copies,
       count(DISTINCT CASE WHEN redelivered THEN delivery_id END) AS redelivered
FROM room_messages GROUP BY ALL
"""

LAG_REPORT_SQL = (
    "WITH"
    + _PARSED
    + """, lagged AS (
    SELECT CAST(ingest_ts AS DATE) AS ingest_day,
           epoch(date_trunc('second', ingest_ts)) - epoch(date_trunc('second', event_ts)) AS lag_s
    FROM accepted WHERE ingest_ts IS NOT NULL
)
SELECT ingest_day, count(*) AS messages, avg(lag_s) AS avg_lag_s, CAST(max(lag_s) AS BIGINT) AS max_lag_s,
       count(*) FILTER (WHERE lag_s >= 900) AS breaches
FROM lagged GROUP BY ingest_day"""
)

ROOM_POPULARITY_SQL = (
    "WITH"
    + _PARSED
    + """SELECT room, CAST(event_ts AS DATE) AS day, count(*) AS entries, count(DISTINCT part_id) AS visitors
FROM accepted GROUP BY ALL"""
)

ROOM_OCCUPANCY_SQL = (
    "WITH"
    + _PARSED
    + """, latest AS (
    SELECT part_id, arg_max(room, (event_ts, room)) AS room
    FROM accepted WHERE event_ts <= TIMESTAMP '2023-07-01 00:00:00' GROUP BY part_id
)
SELECT room, count(*) AS people FROM latest GROUP BY room"""
)

# Per-person event order: the previous event's room (NULL for the first).
_ORDERED = r""", ordered AS (
    SELECT part_id, event_ts, room,
           lag(room) OVER (PARTITION BY part_id ORDER BY event_ts, room) AS prev_room
    FROM accepted
),
stay_rows AS (
    SELECT part_id, room, event_ts AS entered_at,
           lead(event_ts) OVER (PARTITION BY part_id ORDER BY event_ts, room) AS left_at
    FROM ordered WHERE prev_room IS NULL OR prev_room <> room
),
stays AS (
    SELECT part_id, room, entered_at, left_at,
           CAST(epoch(date_trunc('second', left_at)) - epoch(date_trunc('second', entered_at)) AS BIGINT) AS duration_s
    FROM stay_rows
)
"""

STAYS_SQL = "WITH" + _PARSED + _ORDERED + "SELECT part_id, room, entered_at, left_at, duration_s FROM stays"

ROOM_CHANGES_SQL = (
    "WITH"
    + _PARSED
    + _ORDERED
    + """SELECT part_id, CAST(event_ts AS DATE) AS day,
       count(*) FILTER (WHERE prev_room IS NOT NULL AND prev_room <> room) AS changes
FROM ordered GROUP BY ALL"""
)

ROOM_TRANSITIONS_SQL = (
    "WITH"
    + _PARSED
    + _ORDERED
    + """SELECT prev_room AS from_room, room AS to_room, count(*) AS moves
FROM ordered WHERE prev_room <> room GROUP BY ALL"""
)

TIME_IN_ROOMS_SQL = (
    "WITH"
    + _PARSED
    + _ORDERED
    + """SELECT part_id, room, count(*) AS n_stays, CAST(sum(duration_s) AS BIGINT) AS total_s, max(duration_s) AS max_s
FROM stays WHERE duration_s IS NOT NULL GROUP BY ALL"""
)

ACTIVITY_BOUTS_SQL = (
    "WITH"
    + _PARSED
    + """, gaps AS (
    SELECT *, coalesce(epoch(event_ts) - epoch(lag(event_ts) OVER w) >= 1800, true) AS starts
    FROM accepted WINDOW w AS (PARTITION BY part_id ORDER BY event_ts)
), numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY part_id ORDER BY event_ts) AS bout FROM gaps
)
SELECT part_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS entries, count(DISTINCT room) AS rooms
FROM numbered GROUP BY part_id, bout"""
)

STAY_LIMIT_REVIEW_SQL = (
    "WITH"
    + _PARSED
    + _ORDERED
    + """, limited AS (
    SELECT part_id, room, duration_s, coalesce(
        (SELECT min(max_stay_s) FROM stay_limits l WHERE l.part_id = s.part_id AND l.room = s.room),
        (SELECT min(max_stay_s) FROM stay_limits l WHERE l.part_id IS NULL AND l.room = s.room)) AS limit_s,
        row_number() OVER (PARTITION BY part_id, room ORDER BY duration_s) AS place,
        count(*) OVER (PARTITION BY part_id, room) AS n
    FROM stays s WHERE duration_s IS NOT NULL
), usual AS (
    SELECT part_id, room, min(duration_s) AS usual_max_s FROM limited WHERE 100 * place >= 99 * n GROUP BY ALL
)
SELECT part_id, room, count(*) AS n_stays, max(limit_s) AS limit_s, count(*) FILTER (duration_s > limit_s) AS over_limit,
       max(usual_max_s) AS usual_max_s, count(*) FILTER (duration_s > usual_max_s) AS over_usual
FROM limited JOIN usual USING (part_id, room) GROUP BY part_id, room"""
)

_DECODED = r"""
notices AS (
    SELECT DISTINCT ON (notice_id) notice_id, routing_key, body FROM movement_notices
),
parts AS (
    SELECT notice_id, routing_key, string_split(try(decode(body)), ',') AS p FROM notices
),
decoded AS (
    SELECT notice_id, routing_key AS part_id,
        CASE WHEN len(p) = 2 AND regexp_full_match(split_part(p[1], 'T', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(split_part(p[1], 'T', 1), '%Y-%m-%d') AS DATE) END AS day,
        CASE WHEN len(p) = 2 AND regexp_full_match(p[2], '[ \t\n\r]*[+-]?[0-9]+[ \t\n\r]*')
             THEN TRY_CAST(trim(p[2], ' ' || chr(9) || chr(10) || chr(13)) AS BIGINT) END AS move_count
    FROM parts
)
"""

DECODE_NOTIFICATIONS_SQL = "WITH" + _DECODED + "SELECT notice_id, part_id, day, move_count FROM decoded"

LATEST_NOTIFIED_COUNTS_SQL = (
    "WITH"
    + _DECODED
    + """SELECT part_id, day, max(move_count) AS move_count, count(DISTINCT notice_id) AS notices
FROM decoded WHERE day IS NOT NULL AND move_count IS NOT NULL GROUP BY ALL"""
)

NOTIFICATION_AUDIT_SQL = (
    "WITH"
    + _PARSED
    + ","
    + _DECODED
    + """, told AS (
    SELECT part_id, day, max(move_count) AS notified_count
    FROM decoded WHERE day IS NOT NULL AND move_count IS NOT NULL GROUP BY ALL
)
SELECT part_id, day, move_count, notified_count,
       CASE WHEN notified_count IS NULL THEN 'missing' WHEN move_count IS NULL THEN 'unfounded'
            WHEN notified_count < move_count THEN 'behind' ELSE 'ahead' END AS status
FROM counts FULL JOIN told USING (part_id, day) WHERE move_count IS DISTINCT FROM notified_count"""
)

# Query name -> reference SQL, for the queries stated above.
REFERENCE_SQL = {
    "parse_messages": PARSE_MESSAGES_SQL,
    "malformed_messages": MALFORMED_MESSAGES_SQL,
    "timestamp_skew": TIMESTAMP_SKEW_SQL,
    "keyed_events": KEYED_EVENTS_SQL,
    "drop_redeliveries": DROP_REDELIVERIES_SQL,
    "daily_movement_counts": DAILY_MOVEMENT_COUNTS_SQL,
    "movement_history": MOVEMENT_HISTORY_SQL,
    "encode_notifications": ENCODE_NOTIFICATIONS_SQL,
    "log_lines": LOG_LINES_SQL,
    "message_issue_summary": MESSAGE_ISSUE_SUMMARY_SQL,
    "redelivery_report": REDELIVERY_REPORT_SQL,
    "lag_report": LAG_REPORT_SQL,
    "room_popularity": ROOM_POPULARITY_SQL,
    "room_occupancy": ROOM_OCCUPANCY_SQL,
    "stays": STAYS_SQL,
    "history_update": STAYS_SQL,
    "activity_bouts": ACTIVITY_BOUTS_SQL,
    "stay_limit_review": STAY_LIMIT_REVIEW_SQL,
    "notification_audit": NOTIFICATION_AUDIT_SQL,
    "room_changes": ROOM_CHANGES_SQL,
    "room_transitions": ROOM_TRANSITIONS_SQL,
    "time_in_rooms": TIME_IN_ROOMS_SQL,
    "decode_notifications": DECODE_NOTIFICATIONS_SQL,
    "latest_notified_counts": LATEST_NOTIFIED_COUNTS_SQL,
}
