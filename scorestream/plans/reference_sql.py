"""Reference SQL for the named queries, in DuckDB's dialect.

Each constant states, over the stored tables registered as views under
their own names, what one query in ``queries.py`` returns. They start from
the raw text with DuckDB's own string and cast functions, so they check the
Spark parser independently. Timestamps are naive UTC values.
"""

from __future__ import annotations

# ASCII whitespace: space, tab, LF, CR, VT, FF.
_WS = "chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)"
_INT = r"^[ \t\n\r\x0B\f]*([+-]?[0-9]+)[lL]?[ \t\n\r\x0B\f]*$"
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999


def _parsed(source: str, keep: str) -> str:
    return f"""
  SELECT {keep},
         trim(p[1], {_WS}) AS "user",
         trim(p[2], {_WS}) AS team,
         TRY_CAST(NULLIF(regexp_extract(p[3], '{_INT}', 1), '') AS BIGINT) AS score,
         TRY_CAST(NULLIF(regexp_extract(p[4], '{_INT}', 1), '') AS BIGINT) AS "timestamp",
         p[5] AS timestamp_string,
         p[5] IS NOT NULL
           AND TRY_CAST(NULLIF(regexp_extract(p[3], '{_INT}', 1), '') AS BIGINT) IS NOT NULL
           AND TRY_CAST(NULLIF(regexp_extract(p[4], '{_INT}', 1), '') AS BIGINT) IS NOT NULL AS ok
  FROM (SELECT *, string_split(value, ',') AS p FROM {source})"""


# Parsed export lines, accepted lines and timed accepted lines.
LINES_CTE = f"""
parsed AS ({_parsed("score_lines", "source_file, line_no, value")}),
accepted AS (SELECT * FROM parsed WHERE ok),
timed AS (SELECT * FROM accepted WHERE "timestamp" BETWEEN {_MIN_MS} AND {_MAX_MS})"""

# Messages with parsed payloads and their attribute event time in ms.
MESSAGES_CTE = f"""
mparsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(attributes['timestamp'], '[+-]?[0-9]+')
              THEN TRY_CAST(attributes['timestamp'] AS BIGINT) END AS attr_ms
  FROM ({_parsed("score_messages", "message_id, publish_time, value, attributes")})),
mvalid AS (SELECT * FROM mparsed WHERE ok AND attr_ms BETWEEN {_MIN_MS} AND {_MAX_MS}),
mclose AS (SELECT max(attr_ms) - 600000 AS watermark FROM mvalid)"""


def _ts(ms: str) -> str:
    return f"make_timestamp(({ms}) * 1000)"


def _win(ms: str, width: int) -> str:
    return f"({ms} - ((({ms} % {width}) + {width}) % {width}))"


def with_ctes(*ctes: str) -> str:
    """A WITH clause of the given ``name AS (...)`` definitions."""
    return "WITH " + ",".join(ctes)


PARSED_EVENTS_SQL = with_ctes(LINES_CTE) + """
SELECT source_file, line_no, "user", team, score, "timestamp", timestamp_string FROM accepted"""

IMPORTED_EVENTS_SQL = with_ctes(LINES_CTE) + """
SELECT "user", team, score, "timestamp", timestamp_string FROM accepted"""

PARSE_COUNTERS_SQL = with_ctes(LINES_CTE) + """
SELECT count(*) FILTER (WHERE ok) AS "ParsedRecords", count(*) FILTER (WHERE NOT ok) AS "ParseErrors" FROM parsed"""

USER_TOTALS_SQL = with_ctes(LINES_CTE) + """
SELECT CAST(sum(score) AS BIGINT) AS total_score, "user" FROM accepted GROUP BY "user\""""


def _team_windows(width: int, source: str = "timed", floor_seconds: bool = False) -> str:
    start = _win('"timestamp"', width)
    if floor_seconds:
        emitted = _ts(f"{_win(start, 1000)}")
    else:
        emitted = _ts(start)
    return f"""
SELECT team, CAST(sum(score) AS BIGINT) AS total_score, {emitted} AS window_start
FROM {source} GROUP BY team, {start}"""


HOURLY_TEAM_TOTALS_SQL = with_ctes(LINES_CTE) + _team_windows(3_600_000)
THIRTY_SECOND_TEAM_TOTALS_SQL = with_ctes(LINES_CTE) + _team_windows(30_000)
THIRTY_MS_FLOORED_TEAM_TOTALS_SQL = with_ctes(LINES_CTE) + _team_windows(30, floor_seconds=True)
HOURLY_TEAM_TOTALS_TWICE_SQL = (
    with_ctes(LINES_CTE, f"h AS ({_team_windows(3_600_000)})") + "\nSELECT * FROM h UNION ALL SELECT * FROM h"
)

UPSERTED_TEAM_WINDOWS_SQL = with_ctes(LINES_CTE, f"fresh AS ({_team_windows(30_000)})") + """
SELECT s.team, s.total_score, CAST(s.window_start AS TIMESTAMP) AS window_start
FROM team_window_scores s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.team = s.team AND f.window_start = CAST(s.window_start AS TIMESTAMP))
UNION ALL SELECT team, total_score, window_start FROM fresh"""

DISTINCT_GAME_EVENTS_SQL = """
SELECT DISTINCT "user", team, score, "timestamp", timestamp_string FROM game_events"""

ROBOT_7_TOTAL_SQL = with_ctes(LINES_CTE) + """
SELECT CAST(sum(score) AS BIGINT) AS total_score FROM accepted WHERE "user" = 'Robot-7' HAVING count(*) > 0"""

COBALT_IBEX_WINDOW_TOTAL_SQL = """
SELECT total_score FROM team_window_scores
WHERE team = 'CobaltIbex' AND CAST(window_start AS TIMESTAMP) = TIMESTAMP '2026-03-04 12:00:00'"""

COBALT_IBEX_HISTORY_SQL = """
SELECT CAST(window_start AS TIMESTAMP) AS window_start, total_score FROM team_window_scores WHERE team = 'CobaltIbex'"""

DISTINCT_TEAMS_SQL = """
SELECT count(DISTINCT team) AS n_teams FROM game_events"""

TEAM_WINDOWS_NEWEST_FIRST_SQL = """
SELECT team, CAST(window_start AS TIMESTAMP) AS window_start, total_score FROM team_window_scores
ORDER BY window_start DESC"""

STORED_EVENTS_USER_TOTALS_SQL = """
SELECT CAST(sum(score) AS BIGINT) AS total_score, "user" FROM game_events GROUP BY "user\""""

STORED_EVENTS_HOURLY_TEAM_TOTALS_SQL = with_ctes(
    f"""timed AS (SELECT * FROM game_events WHERE "timestamp" BETWEEN {_MIN_MS} AND {_MAX_MS})"""
) + _team_windows(3_600_000)

USER_HOURLY_TOTALS_SQL = with_ctes(LINES_CTE) + f"""
SELECT "user", {_ts(_win('"timestamp"', 3_600_000))} AS window_start,
       CAST(sum(score) AS BIGINT) AS total_score, count(*) AS n_events
FROM timed GROUP BY "user", {_win('"timestamp"', 3_600_000)}"""

DAILY_TEAM_TOTALS_SQL = with_ctes(LINES_CTE) + f"""
SELECT team, CAST({_ts(_win('"timestamp"', 86_400_000))} AS DATE) AS day,
       CAST(sum(score) AS BIGINT) AS total_score, count(*) AS n_events
FROM timed GROUP BY team, {_win('"timestamp"', 86_400_000)}"""

TOP_TEN_USERS_SQL = with_ctes(
    LINES_CTE,
    """u AS (SELECT "user", CAST(sum(score) AS BIGINT) AS total_score FROM accepted GROUP BY "user")""",
) + """
SELECT * FROM (SELECT CAST(rank() OVER (ORDER BY total_score DESC) AS INTEGER) AS rank, "user", total_score FROM u)
WHERE rank <= 10"""

_HOURLY_CTE = f"h AS ({_team_windows(3_600_000)})"

HOURLY_LEADERS_SQL = with_ctes(LINES_CTE, _HOURLY_CTE) + """
SELECT window_start, team, total_score FROM h
WHERE total_score = (SELECT max(total_score) FROM h h2 WHERE h2.window_start = h.window_start)"""

RANK_IN_TEAM_SQL = with_ctes(
    LINES_CTE,
    """p AS (SELECT team, "user", CAST(sum(score) AS BIGINT) AS total_score FROM accepted GROUP BY team, "user")""",
) + """
SELECT team, "user", total_score, CAST(rank() OVER (PARTITION BY team ORDER BY total_score DESC) AS INTEGER) AS rank FROM p"""

RUNNING_TEAM_TOTALS_SQL = with_ctes(LINES_CTE, _HOURLY_CTE) + """
SELECT team, window_start, total_score,
       CAST(sum(total_score) OVER (PARTITION BY team ORDER BY window_start) AS BIGINT) AS running_total FROM h"""

HOURLY_DELTAS_SQL = with_ctes(LINES_CTE, _HOURLY_CTE) + """
SELECT team, window_start, total_score,
       lag(window_start) OVER (PARTITION BY team ORDER BY window_start) AS prev_window_start,
       total_score - lag(total_score) OVER (PARTITION BY team ORDER BY window_start) AS delta FROM h"""

HOURLY_OUTLIERS_SQL = with_ctes(
    LINES_CTE,
    _HOURLY_CTE,
    """s AS (SELECT *, avg(total_score) OVER (PARTITION BY team) AS m,
                stddev_pop(total_score) OVER (PARTITION BY team) AS sd FROM h)""",
) + """
SELECT team, window_start, total_score, (total_score - m) / sd AS z FROM s
WHERE sd > 0 AND (total_score - m) / sd > 3"""

WINDOW_SHARES_SQL = with_ctes(LINES_CTE, f"w AS ({_team_windows(30_000)})") + """
SELECT team, window_start, total_score,
       CAST(sum(total_score) OVER (PARTITION BY window_start) AS BIGINT) AS window_total,
       CASE WHEN sum(total_score) OVER (PARTITION BY window_start) <> 0
            THEN total_score / sum(total_score) OVER (PARTITION BY window_start) END AS share
FROM w"""

SCORE_COUNTS_SQL = with_ctes(LINES_CTE) + """
SELECT score, count(*) AS n_events FROM accepted GROUP BY score"""

FILE_PARSE_COUNTS_SQL = with_ctes(LINES_CTE) + """
SELECT source_file, count(*) AS n_lines, count(*) FILTER (WHERE ok) AS n_parsed,
       count(*) FILTER (WHERE NOT ok) AS n_errors
FROM parsed GROUP BY source_file"""

REPEATED_LINES_SQL = """
SELECT value, count(*) AS copies, arg_min(source_file, (source_file, line_no)) AS first_file,
       arg_min(line_no, (source_file, line_no)) AS first_line
FROM score_lines GROUP BY value HAVING count(*) >= 2"""

READABLE_OFFSETS_SQL = with_ctes(
    LINES_CTE,
    f"""r AS (SELECT trim(timestamp_string, {_WS}) AS t, "timestamp" FROM accepted)""",
) + """
SELECT CAST(CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}')
                 THEN epoch(TRY_CAST(substr(t, 1, 19) AS TIMESTAMP))
                      - ((CAST("timestamp" AS HUGEINT) - (((CAST("timestamp" AS HUGEINT) % 1000) + 1000) % 1000)) // 1000)
            END AS BIGINT) AS offset_seconds,
       count(*) AS n_lines
FROM r GROUP BY ALL"""

MULTI_TEAM_USERS_SQL = with_ctes(LINES_CTE) + """
SELECT "user", count(DISTINCT team) AS n_teams, CAST(sum(score) AS BIGINT) AS total_score
FROM accepted GROUP BY "user" HAVING count(DISTINCT team) >= 2"""

TEAM_SPANS_SQL = with_ctes(LINES_CTE) + f"""
SELECT team, {_ts('min("timestamp")')} AS first_event_time, {_ts('max("timestamp")')} AS last_event_time,
       count(*) AS n_events, CAST(sum(score) AS BIGINT) AS total_score
FROM timed GROUP BY team"""

USER_SESSIONS_SQL = with_ctes(
    LINES_CTE,
    """g AS (SELECT "user", "timestamp", score,
                CASE WHEN "timestamp" - lag("timestamp") OVER (PARTITION BY "user" ORDER BY "timestamp") < 600000
                     THEN 0 ELSE 1 END AS brk FROM timed)""",
    """s AS (SELECT *, sum(brk) OVER (PARTITION BY "user" ORDER BY "timestamp"
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)""",
) + f"""
SELECT "user", {_ts('min("timestamp")')} AS session_start, {_ts('max("timestamp") + 600000')} AS session_end,
       count(*) AS n_events, CAST(sum(score) AS BIGINT) AS total_score
FROM s GROUP BY "user", sid"""

SLIDING_HOUR_TEAM_TOTALS_SQL = with_ctes(LINES_CTE) + f"""
SELECT team, {_ts('w')} AS window_start, CAST(sum(score) AS BIGINT) AS total_score
FROM (SELECT team, score, {_win('"timestamp"', 600_000)} - k * 600000 AS w
      FROM timed, range(0, 6) t(k))
GROUP BY team, w"""

ROUND_TRIP_EVENTS_SQL = f"""
SELECT trim("user", {_WS}) AS "user", trim(team, {_WS}) AS team, score, "timestamp",
       ' ' || strftime({_ts(_win('"timestamp"', 1000))}, '%Y-%m-%d %H:%M:%S') || '.000' AS timestamp_string,
       {_ts('"timestamp"')} AS event_time
FROM game_events"""

MESSAGE_FIELDS_SQL = with_ctes(
    f"""m AS (SELECT *, CASE WHEN regexp_full_match(attributes['timestamp'], '[+-]?[0-9]+')
                        THEN TRY_CAST(attributes['timestamp'] AS BIGINT) END AS attr_ms FROM score_messages)"""
) + f"""
SELECT message_id, CAST(publish_time AS TIMESTAMP) AS publish_time, value,
       CASE WHEN attr_ms BETWEEN {_MIN_MS} AND {_MAX_MS} THEN {_ts('attr_ms')} END AS event_time,
       attributes['unique_id'] AS unique_id
FROM m"""

EVENTS_FROM_BOTH_SOURCES_SQL = with_ctes(LINES_CTE, MESSAGES_CTE) + f"""
SELECT 'files' AS source, "user", team, score, "timestamp", timestamp_string, {_ts('"timestamp"')} AS event_time
FROM timed
UNION ALL
SELECT 'messages', "user", team, score, "timestamp", timestamp_string, {_ts('attr_ms')} FROM mvalid"""

LATE_MESSAGES_SQL = f"""
WITH m AS (
  SELECT DISTINCT message_id, publish_time,
         CASE WHEN regexp_full_match(attributes['timestamp'], '[+-]?[0-9]+')
              THEN TRY_CAST(attributes['timestamp'] AS BIGINT) END AS attr_ms
  FROM score_messages)
SELECT message_id, CAST(publish_time AS TIMESTAMP) AS publish_time, {_ts('attr_ms')} AS event_time,
       epoch_ms(publish_time) - attr_ms AS lag_ms
FROM m WHERE attr_ms BETWEEN {_MIN_MS} AND {_MAX_MS} AND epoch_ms(publish_time) - attr_ms > 60000"""

FIRST_DELIVERIES_SQL = """
WITH m AS (SELECT *, attributes['unique_id'] AS unique_id,
                  CASE WHEN attributes['unique_id'] IS NOT NULL THEN 'u' || attributes['unique_id']
                       ELSE 'm' || message_id END AS ident
           FROM score_messages)
SELECT DISTINCT ON (ident) message_id, CAST(publish_time AS TIMESTAMP) AS publish_time, value, unique_id
FROM m ORDER BY ident, publish_time, message_id"""

EVENTS_BY_DATE_SQL = with_ctes(LINES_CTE) + f"""
SELECT "user", team, score, "timestamp", timestamp_string,
       CAST({_ts(_win('"timestamp"', 86_400_000))} AS DATE) AS event_date
FROM timed"""


def _closed_message_windows(width: int, source: str = "mvalid") -> str:
    start = _win("attr_ms", width)
    return f"""
SELECT team, CAST(sum(score) AS BIGINT) AS total_score, {_ts(start)} AS window_start
FROM {source} GROUP BY team, {start}
HAVING {start} + {width} <= (SELECT watermark FROM mclose)"""


STREAM_THIRTY_SECOND_TEAM_TOTALS_SQL = with_ctes(LINES_CTE, MESSAGES_CTE) + _closed_message_windows(30_000)
STREAM_HOURLY_TEAM_TOTALS_SQL = with_ctes(LINES_CTE, MESSAGES_CTE) + _closed_message_windows(3_600_000)

STREAM_ALL_THIRTY_SECOND_TEAM_TOTALS_SQL = with_ctes(LINES_CTE, MESSAGES_CTE) + f"""
SELECT team, CAST(sum(score) AS BIGINT) AS total_score, {_ts(_win('attr_ms', 30_000))} AS window_start
FROM mvalid GROUP BY team, {_win('attr_ms', 30_000)}"""

STREAM_DEDUPED_THIRTY_SECOND_TEAM_TOTALS_SQL = with_ctes(
    LINES_CTE,
    MESSAGES_CTE,
    """mfirst AS (SELECT DISTINCT ON (coalesce('u' || attributes['unique_id'], 'm' || message_id)) *
                 FROM mvalid ORDER BY coalesce('u' || attributes['unique_id'], 'm' || message_id), publish_time)""",
) + _closed_message_windows(30_000, "mfirst")

STREAM_USER_TOTALS_SQL = with_ctes(LINES_CTE, MESSAGES_CTE) + """
SELECT CAST(sum(score) AS BIGINT) AS total_score, "user" FROM mvalid GROUP BY "user\""""

STREAM_IMPORTED_EVENTS_SQL = with_ctes(LINES_CTE, MESSAGES_CTE) + f"""
SELECT "user", team, score, "timestamp", timestamp_string, {_ts('attr_ms')} AS event_time FROM mvalid"""

STREAM_PARSE_COUNTERS_SQL = with_ctes(LINES_CTE, MESSAGES_CTE) + """
SELECT count(*) FILTER (WHERE ok) AS "ParsedRecords", count(*) FILTER (WHERE NOT ok) AS "ParseErrors" FROM mparsed"""

USER_SPANS_SQL = with_ctes(LINES_CTE) + f"""
SELECT "user", {_ts('min("timestamp")')} AS first_event_time, {_ts('max("timestamp")')} AS last_event_time,
       count(*) AS n_events, count(DISTINCT team) AS n_teams, CAST(sum(score) AS BIGINT) AS total_score
FROM timed GROUP BY 1"""

LATE_LINES_SQL = with_ctes(
    LINES_CTE,
    """m AS (SELECT source_file, line_no, "timestamp",
                max("timestamp") OVER (PARTITION BY source_file ORDER BY line_no
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
         FROM timed)""",
) + f"""
SELECT source_file, line_no, {_ts('"timestamp"')} AS event_time, {_ts('newest')} AS newest_before,
       newest - "timestamp" AS lag_ms
FROM m WHERE newest - "timestamp" > 60000"""

EXPORT_LINES_SQL = "SELECT source_file, line_no, value FROM score_lines"

PLAYER_RETENTION_SQL = with_ctes(
    LINES_CTE,
    f"""active AS (SELECT DISTINCT "user", CAST({_ts(_win('"timestamp"', 86_400_000))} AS DATE) AS day FROM timed),
first_days AS (SELECT "user", min(day) AS cohort_day FROM active GROUP BY 1),
sizes AS (SELECT cohort_day, count(*) AS cohort_users FROM first_days GROUP BY 1)""",
) + """
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_later, cohort_users, count(*) AS active_users,
       count(*) / cohort_users AS retention
FROM active JOIN first_days USING ("user") JOIN sizes USING (cohort_day) GROUP BY 1, 2, 3"""

AUTOMATED_ACCOUNTS_SQL = f"""
WITH plays AS (SELECT DISTINCT ON (unique_id) trim("user", {_WS}) AS "user", score_timestamp - play_timestamp AS lead_ms
               FROM play_events)
SELECT "user", count(*) AS n_plays, count(*) FILTER (WHERE lead_ms < 200) AS n_fast,
       count(*) FILTER (WHERE lead_ms < 200) * 2 > count(*) AS automated
FROM plays WHERE lead_ms >= 0 GROUP BY 1"""

EVENTS_AFTER_CLOSE_SQL = with_ctes(
    """score_messages_placed AS (SELECT *, row_number() OVER () AS position FROM score_messages)""",
    f"""placed AS ({_parsed("score_messages_placed", "attributes, position")})""",
    f"""valid AS (SELECT *, CAST(attributes['timestamp'] AS BIGINT) AS ms FROM placed
           WHERE ok AND regexp_full_match(attributes['timestamp'], '[+-]?[0-9]+')
             AND TRY_CAST(attributes['timestamp'] AS BIGINT) BETWEEN {_MIN_MS} AND {_MAX_MS})""",
    """judged AS (SELECT *, max(ms) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
            FROM valid)""",
) + f"""
SELECT team, {_ts(_win('ms', 30_000))} AS window_start, count(*) AS n_dropped, CAST(sum(score) AS BIGINT) AS dropped_score
FROM judged WHERE {_win('ms', 30_000)} + 30000 <= newest GROUP BY 1, 2"""

SCORE_TABLE_REPORT_SQL = with_ctes(LINES_CTE) + """
SELECT 'events' AS table_name, count(*) AS n_rows, CAST(sum(score) AS BIGINT) AS total_score FROM accepted
UNION ALL SELECT 'rejects', count(*), NULL FROM parsed WHERE NOT ok
UNION ALL SELECT 'user_scores', count(DISTINCT "user"), CAST(sum(score) AS BIGINT) FROM accepted
UNION ALL SELECT 'hourly_team_scores', count(DISTINCT (team, "timestamp" // 3600000)), CAST(sum(score) AS BIGINT) FROM timed
UNION ALL SELECT 'team_scores', count(DISTINCT (team, "timestamp" // 30000)), CAST(sum(score) AS BIGINT) FROM timed"""


CUTOVER_TEAM_TOTALS_SQL = f"""
SELECT * FROM ({THIRTY_SECOND_TEAM_TOTALS_SQL}) WHERE window_start < TIMESTAMP '2026-03-06 00:00:00'
UNION ALL
SELECT * FROM ({STREAM_THIRTY_SECOND_TEAM_TOTALS_SQL}) WHERE window_start >= TIMESTAMP '2026-03-06 00:00:00'"""

LATE_CORRECTIONS_SQL = with_ctes(
    LINES_CTE,
    MESSAGES_CTE,
    f"""placed AS (SELECT team, score, {_win('attr_ms', 30_000)} AS start_ms, epoch_us(publish_time) AS clock FROM mvalid),
judged AS (SELECT *, clock >= (start_ms + 30000) * 1000 AS late FROM placed)""",
) + f"""
SELECT team, {_ts('start_ms')} AS window_start, CAST(coalesce(sum(score) FILTER (WHERE NOT late), 0) AS BIGINT) AS on_time_score,
       CAST(coalesce(sum(score) FILTER (WHERE late), 0) AS BIGINT) AS late_score, count(*) FILTER (WHERE late) AS n_late
FROM judged WHERE (start_ms + 30000) * 1000 <= (SELECT max(clock) FROM placed) GROUP BY team, start_ms"""

# Scores more than 20 minutes before the end of both streams, which the job has certainly given.
SCORES_WITH_PLAYS_SQL = with_ctes(
    LINES_CTE,
    MESSAGES_CTE,
    """scored AS (SELECT DISTINCT message_id, "user", attr_ms FROM mvalid)""",
    f"""played AS (SELECT DISTINCT unique_id AS play_id, trim("user", {_WS}) AS "user", play_timestamp FROM play_events)""",
    """ends AS (SELECT least((SELECT max(attr_ms) FROM scored), (SELECT max(play_timestamp) FROM played)) - 1200000 AS settled)""",
) + f"""
SELECT message_id, play_id, s."user", {_ts('attr_ms')} AS event_time, attr_ms - play_timestamp AS lead_ms
FROM scored s LEFT JOIN played p ON s."user" = p."user" AND attr_ms - play_timestamp BETWEEN 0 AND 10499
WHERE attr_ms <= (SELECT settled FROM ends)"""

TEAMS_SHARING_PLAYERS_SQL = with_ctes(
    LINES_CTE,
    """members AS (SELECT DISTINCT team, "user" FROM accepted)""",
    """sizes AS (SELECT team, count(*) AS size FROM members GROUP BY 1)""",
    """shared AS (SELECT a.team AS team_a, b.team AS team_b, count(*) AS n_shared
            FROM members a JOIN members b ON a."user" = b."user" AND a.team < b.team GROUP BY 1, 2)""",
) + """
SELECT team_a, team_b, n_shared, n_shared / (a.size + b.size - n_shared) AS likeness
FROM shared JOIN sizes a ON a.team = team_a JOIN sizes b ON b.team = team_b WHERE n_shared >= 3"""

# Exact counts, which the stored sketches estimate.
DISTINCT_USERS_BEFORE_EACH_HOUR_SQL = with_ctes(
    LINES_CTE, """active AS (SELECT DISTINCT "timestamp" // 3600000 AS hour, "user" FROM timed)"""
) + f"""
SELECT {_ts('h.hour * 3600000')} AS window_start,
       count(DISTINCT a."user") FILTER (WHERE a.hour > h.hour - 24) AS users_24h, count(DISTINCT a."user") AS users_7d
FROM (SELECT DISTINCT hour FROM active) h JOIN active a ON a.hour BETWEEN h.hour - 167 AND h.hour GROUP BY h.hour"""

FAIR_TEAM_TOTALS_SQL = f"""
WITH labels AS ({AUTOMATED_ACCOUNTS_SQL}),
""" + LINES_CTE.strip() + f"""
SELECT team, {_ts(_win('"timestamp"', 3_600_000))} AS window_start, CAST(sum(score) AS BIGINT) AS total_score,
       CAST(coalesce(sum(score) FILTER (WHERE automated IS NOT TRUE), 0) AS BIGINT) AS fair_score
FROM timed LEFT JOIN labels USING ("user") GROUP BY 1, 2"""

DIFFERING_TOTALS_SQL = with_ctes(
    LINES_CTE,
    MESSAGES_CTE,
    f"""once AS (SELECT DISTINCT ON (value) * FROM timed)""",
    """firsts AS (SELECT DISTINCT ON (coalesce('u' || attributes['unique_id'], 'm' || message_id)) *
            FROM mparsed ORDER BY coalesce('u' || attributes['unique_id'], 'm' || message_id), publish_time, message_id)""",
    f"""f AS (SELECT team, {_win('"timestamp"', 3_600_000)} AS ms, CAST(sum(score) AS BIGINT) AS file_score FROM once GROUP BY 1, 2)""",
    f"""m AS (SELECT team, {_win('attr_ms', 3_600_000)} AS ms, CAST(sum(score) AS BIGINT) AS message_score
       FROM firsts WHERE ok AND attr_ms BETWEEN {_MIN_MS} AND {_MAX_MS} GROUP BY 1, 2)""",
) + f"""
SELECT team, {_ts('ms')} AS window_start, file_score, message_score FROM f FULL JOIN m USING (team, ms)
WHERE file_score IS DISTINCT FROM message_score"""
