"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is one statement over views named after the source tables
(log_events, song_catalog, log_lines, song_files).  They restate the jobs'
rules in plain SQL so that tests can compare the Spark plans against an
independent engine.  Jobs whose output includes ids in an open order, or that
store tables, have no statement here; their tests check them directly.
"""

from __future__ import annotations

MAX_BYTES = 256


def _clean(c: str) -> str:
    """Blank text to NULL, then the longest whole-character prefix within the byte budget."""
    return (
        f"CASE WHEN {c} IS NULL OR regexp_matches({c}, '^[ \\t\\n\\r\\f\\v]*$') THEN NULL "
        f"WHEN strlen({c}) <= {MAX_BYTES} THEN {c} "
        f"ELSE left({c}, list_max(list_filter(range(0, {MAX_BYTES + 1}), "
        f"lambda n: strlen(left({c}, n)) <= {MAX_BYTES}))) END"
    )


_TEXT_LOG = ["artist", "auth", "firstName", "gender", "lastName", "level", "location",
             "method", "page", "song", "userAgent", "userId"]


def _staged_events(length: str = "round(length)") -> str:
    cols = []
    for c in ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
              "location", "method", "page", "registration", "sessionId", "song", "status", "ts",
              "userAgent", "userId"]:
        if c in _TEXT_LOG:
            cols.append(f"{_clean(c)} AS {c}")
        elif c == "itemInSession":
            cols.append("CAST(itemInSession AS INTEGER) AS itemInSession")
        elif c == "length":
            cols.append(f"CAST({length} AS DECIMAL(18,0)) AS length")
        elif c == "registration":
            cols.append(
                "CASE WHEN registration = floor(registration) "
                "THEN CAST(CAST(registration AS DECIMAL(38,0)) AS VARCHAR) || '.0' "
                "ELSE CAST(registration AS VARCHAR) END AS registration"
            )
        elif c in ("sessionId", "status"):
            cols.append(f"CAST({c} AS VARCHAR) AS {c}")
        elif c == "ts":
            cols.append("epoch_ms(ts) AS ts")
    return "SELECT " + ", ".join(cols) + " FROM log_events"


def _staged_songs() -> str:
    return (
        "SELECT CAST(num_songs AS VARCHAR) AS num_songs, "
        f"{_clean('artist_id')} AS artist_id, "
        "CAST(round(artist_latitude) AS DECIMAL(18,0)) AS artist_latitude, "
        "CAST(round(artist_longitude) AS DECIMAL(18,0)) AS artist_longitude, "
        f"{_clean('artist_location')} AS artist_location, "
        f"{_clean('artist_name')} AS artist_name, "
        f"{_clean('song_id')} AS song_id, "
        f"{_clean('title')} AS title, "
        "duration, CAST(year AS SMALLINT) AS year FROM song_catalog"
    )


STAGED = f"se AS ({_staged_events()}), ss AS ({_staged_songs()})"

# Song plays of the log: NextSong records, each distinct record once.
PLAYS = (
    "plays AS (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong'), "
    "p AS (SELECT *, epoch_ms(ts) AS t FROM plays)"
)

_CANDIDATES = (
    "cand AS (SELECT DISTINCT e.ts AS start_time, e.userId AS user_id, e.level, s.song_id, s.artist_id, "
    "e.sessionId AS session_id, s.artist_location AS location, e.userAgent AS user_agent "
    "FROM se e JOIN ss s ON e.song = s.title AND e.artist = s.artist_name "
    "AND e.length = CAST(round(s.duration) AS DECIMAL(18,0)))"
)
_USERS = (
    "users AS (SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level "
    "FROM se WHERE page = 'NextSong' AND userId IS NOT NULL)"
)
_TIME = (
    "time_dim AS (SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, "
    "CAST(day(start_time) AS INTEGER) AS day, CAST(week(start_time) AS INTEGER) AS week, "
    "CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year, "
    "CAST(week(start_time) AS INTEGER) AS weekday "
    "FROM (SELECT DISTINCT ts AS start_time FROM se WHERE page = 'NextSong'))"
)
_ARTISTS = (
    "artists AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location, "
    "CAST(artist_latitude AS VARCHAR) AS latitude, CAST(artist_longitude AS DOUBLE) AS longitude "
    "FROM ss WHERE artist_id IS NOT NULL)"
)
_SONGS = (
    "songs AS (SELECT DISTINCT song_id, title, artist_id, CAST(year AS VARCHAR) AS year, duration "
    "FROM ss WHERE song_id IS NOT NULL)"
)
_LATEST = (
    "latest AS (SELECT user_id, first_name, last_name, gender, level FROM ("
    "SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level, "
    "row_number() OVER (PARTITION BY userId ORDER BY ts DESC, level DESC NULLS LAST, firstName DESC NULLS LAST, "
    "lastName DESC NULLS LAST, gender DESC NULLS LAST) AS rn "
    "FROM se WHERE page = 'NextSong' AND userId IS NOT NULL) WHERE rn = 1)"
)

STAGE_EVENTS_SQL = f"WITH {STAGED} SELECT * FROM se"
STAGE_SONGS_SQL = f"WITH {STAGED} SELECT * FROM ss"
BUILD_USERS_SQL = f"WITH {STAGED}, {_USERS} SELECT * FROM users"
BUILD_SONGS_SQL = f"WITH {STAGED}, {_SONGS} SELECT * FROM songs"
BUILD_ARTISTS_SQL = f"WITH {STAGED}, {_ARTISTS} SELECT * FROM artists"
BUILD_TIME_SQL = f"WITH {STAGED}, {_TIME} SELECT * FROM time_dim"
TIME_TRUE_WEEKDAY_SQL = (
    f"WITH {STAGED}, {_TIME} SELECT start_time, hour, day, week, month, year, "
    "CAST(dayofweek(start_time) AS INTEGER) AS weekday FROM time_dim"
)
USERS_LATEST_SQL = f"WITH {STAGED}, {_LATEST} SELECT * FROM latest"

ARTISTS_ONE_PER_KEY_SQL = (
    f"WITH {STAGED}, {_ARTISTS} SELECT artist_id, name, location, latitude, longitude FROM ("
    "SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY name ASC NULLS LAST, location ASC NULLS LAST, "
    "latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn FROM artists) WHERE rn = 1"
)
SONGS_ONE_PER_KEY_SQL = (
    f"WITH {STAGED}, {_SONGS} SELECT song_id, title, artist_id, year, duration FROM ("
    "SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY title ASC NULLS LAST, artist_id ASC NULLS LAST, "
    "year ASC NULLS LAST, duration ASC NULLS LAST) AS rn FROM songs) WHERE rn = 1"
)
ARTISTS_PRECISE_SQL = (
    f"WITH {STAGED} SELECT DISTINCT s.artist_id, s.artist_name AS name, s.artist_location AS location, "
    "c.artist_latitude AS latitude, c.artist_longitude AS longitude FROM song_catalog c, "
    f"LATERAL (SELECT {_clean('c.artist_id')} AS artist_id, {_clean('c.artist_name')} AS artist_name, "
    f"{_clean('c.artist_location')} AS artist_location) s WHERE s.artist_id IS NOT NULL"
)

USER_SHARE_BY_LEVEL_SQL = (
    f"WITH {STAGED}, {_USERS} SELECT level, count(*) * 100.0::DOUBLE / sum(count(*)) OVER () AS pct "
    "FROM users GROUP BY level"
)
USER_SHARE_BY_GENDER_SQL = (
    f"WITH {STAGED}, {_USERS} SELECT gender, count(*) * 100.0::DOUBLE / sum(count(*)) OVER () AS pct "
    "FROM users GROUP BY gender"
)
PLAYS_BY_MONTH_SQL = (
    f"WITH {STAGED}, {_CANDIDATES}, {_TIME} SELECT t.year, t.month, count(*)::BIGINT AS plays "
    "FROM cand c JOIN time_dim t ON c.start_time = t.start_time GROUP BY t.year, t.month"
)
ARTIST_PLAYS_BY_LEVEL_SQL = (
    f"WITH {STAGED}, {_CANDIDATES}, {_USERS}, {_ARTISTS} SELECT u.level, count(u.level)::BIGINT AS plays "
    "FROM cand c JOIN users u ON c.user_id = u.user_id JOIN artists a ON a.artist_id = c.artist_id "
    "WHERE a.name = 'Vesna Ardalune' GROUP BY u.level"
)
ARTIST_LISTENERS_BY_LEVEL_SQL = (
    f"WITH {STAGED}, {_CANDIDATES}, {_ARTISTS}, {_LATEST}, "
    "ids AS (SELECT DISTINCT artist_id FROM artists WHERE name = 'Vesna Ardalune'), "
    "pu AS (SELECT c.user_id, count(*) AS n FROM cand c JOIN ids USING (artist_id) GROUP BY c.user_id) "
    "SELECT l.level, count(*)::BIGINT AS listeners, sum(pu.n)::BIGINT AS plays "
    "FROM pu LEFT JOIN latest l ON pu.user_id = l.user_id GROUP BY l.level"
)
ARTIST_DISTINCT_LISTENERS_SQL = (
    f"WITH {STAGED}, {_CANDIDATES} SELECT artist_id, count(*)::BIGINT AS plays, "
    "count(DISTINCT user_id)::BIGINT AS listeners FROM cand GROUP BY artist_id"
)
TOP_SONGS_SQL = (
    f"WITH {STAGED}, {_CANDIDATES} SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INTEGER) AS rank, "
    "song_id, plays FROM (SELECT song_id, count(*)::BIGINT AS plays FROM cand GROUP BY song_id) "
    "ORDER BY plays DESC, song_id LIMIT 10"
)
PLAYS_ROLLUP_CALENDAR_SQL = (
    f"WITH {STAGED}, {_CANDIDATES}, {_TIME} SELECT t.year, t.month, t.day, count(*)::BIGINT AS plays "
    "FROM cand c JOIN time_dim t ON c.start_time = t.start_time GROUP BY ROLLUP (t.year, t.month, t.day)"
)
PLAYS_CUBE_LEVEL_GENDER_SQL = (
    f"WITH {STAGED}, {_CANDIDATES}, {_LATEST} SELECT CASE grouping(c.level, l.gender) WHEN 0 THEN 'level,gender' "
    "WHEN 1 THEN 'level' WHEN 2 THEN 'gender' ELSE 'total' END AS grouping, c.level, l.gender, count(*)::BIGINT AS plays "
    "FROM cand c JOIN latest l ON c.user_id = l.user_id GROUP BY CUBE (c.level, l.gender)"
)
STAR_ORPHAN_KEYS_SQL = (
    f"WITH {STAGED}, {_CANDIDATES}, {_USERS}, {_SONGS}, {_ARTISTS}, {_TIME} "
    "SELECT 'users' AS dimension, count(*)::BIGINT AS orphan_rows FROM cand WHERE user_id NOT IN (SELECT user_id FROM users) "
    "UNION ALL SELECT 'songs', count(*)::BIGINT FROM cand WHERE song_id NOT IN (SELECT song_id FROM songs) "
    "UNION ALL SELECT 'artists', count(*)::BIGINT FROM cand WHERE artist_id NOT IN (SELECT artist_id FROM artists) "
    "UNION ALL SELECT 'time', count(*)::BIGINT FROM cand WHERE start_time NOT IN (SELECT start_time FROM time_dim)"
)

_FLAGGED = (
    "keys AS (SELECT DISTINCT title, artist_name, CAST(round(duration) AS DECIMAL(18,0)) AS sec FROM ss "
    "WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL), "
    "ev AS (SELECT e.*, (k.title IS NOT NULL) AS matched FROM se e LEFT JOIN keys k "
    "ON e.song = k.title AND e.artist = k.artist_name AND e.length = k.sec WHERE e.page = 'NextSong')"
)
UNMATCHED_SONG_EVENTS_SQL = (
    f"WITH {STAGED}, {_FLAGGED} SELECT song, artist, length AS seconds, count(*)::BIGINT AS events "
    "FROM ev WHERE NOT matched GROUP BY song, artist, length"
)
MATCH_RATE_BY_DAY_SQL = (
    f"WITH {STAGED}, {_FLAGGED} SELECT CAST(ts AS DATE) AS day, count(*)::BIGINT AS events, "
    "count(*) FILTER (WHERE matched)::BIGINT AS matched, "
    "(count(*) FILTER (WHERE matched))::DOUBLE / count(*) AS rate FROM ev GROUP BY CAST(ts AS DATE)"
)
CATALOG_MATCH_COLLISIONS_SQL = (
    f"WITH {STAGED} SELECT title, artist_name, CAST(round(duration) AS BIGINT) AS seconds, "
    "count(DISTINCT song_id)::BIGINT AS song_ids, count(*)::BIGINT AS records FROM ss "
    "WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL "
    "GROUP BY title, artist_name, CAST(round(duration) AS BIGINT) HAVING count(DISTINCT song_id) >= 2"
)
SONGS_BY_RELEASE_YEAR_SQL = (
    "SELECT year, count(DISTINCT song_id)::BIGINT AS songs, count(*)::BIGINT AS records, "
    "avg(duration) AS mean_duration FROM song_catalog WHERE song_id IS NOT NULL GROUP BY year"
)
ARTIST_CATALOG_STATS_SQL = (
    "SELECT artist_id, count(DISTINCT song_id)::BIGINT AS songs, count(*)::BIGINT AS records, "
    "count(DISTINCT artist_name)::BIGINT AS names, min(duration) AS min_duration, max(duration) AS max_duration, "
    "avg(duration) AS mean_duration, bool_or(artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL) AS located "
    "FROM song_catalog GROUP BY artist_id"
)
TRUNCATE_TEXT_BYTES_SQL = (
    "WITH texts AS (SELECT userAgent AS original FROM log_events UNION SELECT song FROM log_events "
    "UNION SELECT artist FROM log_events UNION SELECT title FROM song_catalog UNION SELECT artist_name FROM song_catalog), "
    f"cut AS (SELECT original, CASE WHEN strlen(original) <= {MAX_BYTES} THEN original ELSE left(original, "
    f"list_max(list_filter(range(0, {MAX_BYTES + 1}), lambda n: strlen(left(original, n)) <= {MAX_BYTES}))) END AS cut "
    "FROM texts WHERE original IS NOT NULL) SELECT original, cut, CAST(strlen(cut) AS INTEGER) AS cut_bytes FROM cut"
)

DAILY_ACTIVE_USERS_SQL = (
    "SELECT CAST(epoch_ms(ts) AS DATE) AS day, "
    "count(DISTINCT userId) FILTER (WHERE userId <> '')::BIGINT AS active, "
    "count(DISTINCT userId) FILTER (WHERE userId <> '' AND page = 'NextSong')::BIGINT AS players, "
    "count(DISTINCT userId) FILTER (WHERE userId <> '' AND level = 'paid')::BIGINT AS paid "
    "FROM log_events GROUP BY 1"
)
PLAYS_BY_HOUR_SQL = (
    f"WITH {PLAYS} SELECT CAST(hour(t) AS INTEGER) AS hour, count(*)::BIGINT AS plays, "
    "count(DISTINCT userId) FILTER (WHERE userId <> '')::BIGINT AS listeners FROM p GROUP BY 1"
)
PLAYS_BY_WEEKDAY_LEVEL_SQL = (
    f"WITH {PLAYS} SELECT CAST(dayofweek(t) AS INTEGER) AS weekday, level, count(*)::BIGINT AS plays "
    "FROM p GROUP BY 1, 2"
)
TOP_ARTISTS_BY_MONTH_SQL = (
    f"WITH {PLAYS}, c AS (SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, artist, "
    "count(*)::BIGINT AS plays FROM p WHERE artist IS NOT NULL GROUP BY 1, 2, 3) "
    "SELECT year, month, rank, artist, plays FROM (SELECT *, CAST(row_number() OVER (PARTITION BY year, month "
    "ORDER BY plays DESC, artist) AS INTEGER) AS rank FROM c) WHERE rank <= 5"
)
ARTIST_AUDIENCE_BY_GENDER_SQL = (
    f"WITH {PLAYS} SELECT artist, count(*) FILTER (WHERE gender = 'F')::BIGINT AS plays_f, "
    "count(*) FILTER (WHERE gender = 'M')::BIGINT AS plays_m, "
    "count(*) FILTER (WHERE gender IS NULL OR gender NOT IN ('F', 'M'))::BIGINT AS plays_other, "
    "(count(*) FILTER (WHERE gender = 'F'))::DOUBLE / count(*) AS share_f FROM p WHERE artist IS NOT NULL GROUP BY artist"
)
USER_LISTENING_SUMMARY_SQL = (
    f"WITH {PLAYS} SELECT userId, count(*)::BIGINT AS plays, count(DISTINCT (song, artist))::BIGINT AS songs, "
    "count(DISTINCT sessionId)::BIGINT AS sessions, sum(length) AS seconds, min(t) AS first_play, max(t) AS last_play "
    "FROM p WHERE userId <> '' GROUP BY userId"
)
USER_SONG_PLAY_COUNTS_SQL = (
    f"WITH {PLAYS} SELECT userId, song, artist, count(*)::BIGINT AS plays, max(t) AS last_play "
    "FROM p WHERE userId <> '' GROUP BY userId, song, artist"
)
PLAYS_BY_LISTENER_REGION_SQL = (
    f"WITH {PLAYS}, r AS (SELECT *, CASE WHEN location IS NOT NULL AND contains(location, ', ') "
    "AND NOT regexp_matches(location, '^\\s*$') THEN list_distinct(string_split(split_part(location, ', ', -1), '-')) END AS codes FROM p), "
    "x AS (SELECT unnest(CASE WHEN codes IS NULL THEN [NULL] ELSE codes END) AS region, userId FROM r) "
    "SELECT region, count(*)::BIGINT AS plays, count(DISTINCT userId) FILTER (WHERE userId <> '')::BIGINT AS listeners "
    "FROM x GROUP BY region"
)
CANCELLATION_RATE_SQL = (
    "WITH e AS (SELECT *, epoch_ms(ts) AS t FROM log_events WHERE userId <> '') "
    "SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, count(DISTINCT userId)::BIGINT AS active, "
    "count(DISTINCT userId) FILTER (WHERE page = 'Cancellation Confirmation')::BIGINT AS cancelled, "
    "(count(DISTINCT userId) FILTER (WHERE page = 'Cancellation Confirmation'))::DOUBLE / count(DISTINCT userId) AS rate "
    "FROM e GROUP BY 1, 2"
)
UPGRADE_FUNNEL_SQL = (
    "WITH e AS (SELECT *, epoch_ms(ts) AS t FROM log_events WHERE userId <> ''), "
    "f AS (SELECT userId, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, min(ts) AS first_ts "
    "FROM e WHERE page = 'Upgrade' GROUP BY 1, 2, 3), "
    "s AS (SELECT userId, max(ts) AS last_submit FROM e WHERE page = 'Submit Upgrade' GROUP BY 1) "
    "SELECT year, month, count(*)::BIGINT AS visitors, count(*) FILTER (WHERE last_submit >= first_ts)::BIGINT AS converted, "
    "(count(*) FILTER (WHERE last_submit >= first_ts))::DOUBLE / count(*) AS rate FROM f LEFT JOIN s USING (userId) GROUP BY 1, 2"
)
WEEKLY_RETENTION_COHORTS_SQL = (
    f"WITH {PLAYS}, w AS (SELECT DISTINCT userId, CAST(date_trunc('week', t) AS DATE) AS week FROM p WHERE userId <> ''), "
    "c AS (SELECT userId, min(week) AS cohort_week FROM w GROUP BY 1), "
    "a AS (SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, w.userId FROM w JOIN c USING (userId)), "
    "sz AS (SELECT cohort_week, count(*)::BIGINT AS cohort_size FROM c GROUP BY 1) "
    "SELECT a.cohort_week, a.week_offset, count(*)::BIGINT AS listeners, sz.cohort_size FROM a JOIN sz USING (cohort_week) "
    "GROUP BY a.cohort_week, a.week_offset, sz.cohort_size"
)
SESSION_SUMMARY_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM log_events) SELECT sessionId, userId, count(*)::BIGINT AS events, "
    "count(*) FILTER (WHERE page = 'NextSong')::BIGINT AS plays, epoch_ms(min(ts)) AS started, epoch_ms(max(ts)) AS ended, "
    "(max(ts) - min(ts)) / 1000.0::DOUBLE AS seconds, max(itemInSession) AS max_item FROM d GROUP BY sessionId, userId"
)
SESSIONS_BY_GAP_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM log_events WHERE userId <> ''), "
    "g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY userId ORDER BY ts) IS NULL "
    "OR ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) > 1800000 THEN 1 ELSE 0 END AS new_s FROM d), "
    "s AS (SELECT *, sum(new_s) OVER (PARTITION BY userId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g) "
    "SELECT userId, epoch_ms(min(ts)) AS started, epoch_ms(max(ts)) AS ended, count(*)::BIGINT AS events, "
    "count(*) FILTER (WHERE page = 'NextSong')::BIGINT AS plays FROM s GROUP BY userId, sid"
)
TIME_BETWEEN_PLAYS_SQL = (
    f"WITH {PLAYS}, g AS (SELECT userId, (ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts)) / 1000.0::DOUBLE AS gap "
    "FROM p WHERE userId <> '') SELECT userId, count(*)::BIGINT AS gaps, avg(gap) AS mean_gap, median(gap) AS median_gap, "
    "max(gap) AS max_gap FROM g WHERE gap IS NOT NULL GROUP BY userId"
)
LEVEL_CHANGES_SQL = (
    "WITH d AS (SELECT DISTINCT userId, ts, level FROM log_events WHERE userId <> '' AND level IS NOT NULL), "
    "l AS (SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS prev FROM d) "
    "SELECT userId, epoch_ms(ts) AS changed_at, prev AS from_level, level AS to_level FROM l "
    "WHERE prev IS NOT NULL AND prev <> level"
)
DUPLICATE_LOG_ROWS_SQL = (
    "SELECT *, count(*)::BIGINT AS copies FROM log_events GROUP BY ALL HAVING count(*) > 1"
)
LATE_LOG_ROWS_SQL = (
    "WITH d AS (SELECT CAST(regexp_extract(file_path, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_date, "
    "CAST(epoch_ms(ts) AS DATE) AS event_date FROM log_events) "
    "SELECT file_date, event_date, CAST(file_date - event_date AS INTEGER) AS days_late, count(*)::BIGINT AS rows "
    "FROM d WHERE file_date <> event_date GROUP BY 1, 2"
)

# Job name -> statement.
REFERENCE_SQL = {
    "stage_events": STAGE_EVENTS_SQL,
    "stage_songs": STAGE_SONGS_SQL,
    "build_users": BUILD_USERS_SQL,
    "build_songs": BUILD_SONGS_SQL,
    "build_artists": BUILD_ARTISTS_SQL,
    "build_time": BUILD_TIME_SQL,
    "time_true_weekday": TIME_TRUE_WEEKDAY_SQL,
    "users_latest": USERS_LATEST_SQL,
    "artists_one_per_key": ARTISTS_ONE_PER_KEY_SQL,
    "songs_one_per_key": SONGS_ONE_PER_KEY_SQL,
    "artists_precise": ARTISTS_PRECISE_SQL,
    "user_share_by_level": USER_SHARE_BY_LEVEL_SQL,
    "user_share_by_gender": USER_SHARE_BY_GENDER_SQL,
    "plays_by_month": PLAYS_BY_MONTH_SQL,
    "artist_plays_by_level": ARTIST_PLAYS_BY_LEVEL_SQL,
    "artist_listeners_by_level": ARTIST_LISTENERS_BY_LEVEL_SQL,
    "artist_distinct_listeners": ARTIST_DISTINCT_LISTENERS_SQL,
    "top_songs": TOP_SONGS_SQL,
    "plays_rollup_calendar": PLAYS_ROLLUP_CALENDAR_SQL,
    "plays_cube_level_gender": PLAYS_CUBE_LEVEL_GENDER_SQL,
    "star_orphan_keys": STAR_ORPHAN_KEYS_SQL,
    "unmatched_song_events": UNMATCHED_SONG_EVENTS_SQL,
    "match_rate_by_day": MATCH_RATE_BY_DAY_SQL,
    "catalog_match_collisions": CATALOG_MATCH_COLLISIONS_SQL,
    "songs_by_release_year": SONGS_BY_RELEASE_YEAR_SQL,
    "artist_catalog_stats": ARTIST_CATALOG_STATS_SQL,
    "truncate_text_bytes": TRUNCATE_TEXT_BYTES_SQL,
    "daily_active_users": DAILY_ACTIVE_USERS_SQL,
    "plays_by_hour": PLAYS_BY_HOUR_SQL,
    "plays_by_weekday_level": PLAYS_BY_WEEKDAY_LEVEL_SQL,
    "top_artists_by_month": TOP_ARTISTS_BY_MONTH_SQL,
    "artist_audience_by_gender": ARTIST_AUDIENCE_BY_GENDER_SQL,
    "user_listening_summary": USER_LISTENING_SUMMARY_SQL,
    "user_song_play_counts": USER_SONG_PLAY_COUNTS_SQL,
    "plays_by_listener_region": PLAYS_BY_LISTENER_REGION_SQL,
    "cancellation_rate": CANCELLATION_RATE_SQL,
    "upgrade_funnel": UPGRADE_FUNNEL_SQL,
    "weekly_retention_cohorts": WEEKLY_RETENTION_COHORTS_SQL,
    "session_summary": SESSION_SUMMARY_SQL,
    "sessions_by_gap": SESSIONS_BY_GAP_SQL,
    "time_between_plays": TIME_BETWEEN_PLAYS_SQL,
    "level_changes": LEVEL_CHANGES_SQL,
    "duplicate_log_rows": DUPLICATE_LOG_ROWS_SQL,
    "late_log_rows": LATE_LOG_ROWS_SQL,
}


def _songplay_rows(location: str = "s.artist_location", where: str = "", length: str = "round(length)") -> str:
    staged = f"se AS ({_staged_events(length)}), ss AS ({_staged_songs()})"
    return (
        f"WITH {staged} SELECT DISTINCT e.ts AS start_time, e.userId AS user_id, e.level, s.song_id, s.artist_id, "
        f"e.sessionId AS session_id, {location} AS location, e.userAgent AS user_agent "
        "FROM se e JOIN ss s ON e.song = s.title AND e.artist = s.artist_name "
        f"AND e.length = CAST(round(s.duration) AS DECIMAL(18,0)) {where}"
    )


# The song-play fact without its ids, whose order is left open: tests compare the other columns.
SONGPLAY_ROWS_SQL = _songplay_rows()
SONGPLAY_NEXT_SONG_ROWS_SQL = _songplay_rows(where="WHERE e.page = 'NextSong'")
SONGPLAY_EVENT_LOCATION_ROWS_SQL = _songplay_rows(location="e.location")
SONGPLAY_TRUNCATED_ROWS_SQL = _songplay_rows(length="trunc(length)")

_ORDER = "ts, level NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, gender NULLS FIRST"
USERS_HISTORY_SQL = (
    f"WITH {STAGED}, p AS (SELECT DISTINCT userId AS user_id, ts, firstName AS first_name, lastName AS last_name, "
    "gender, level FROM se WHERE page = 'NextSong' AND userId IS NOT NULL), "
    "o AS (SELECT *, struct_pack(f := first_name, l := last_name, g := gender, v := level) AS attrs, "
    f"lag(struct_pack(f := first_name, l := last_name, g := gender, v := level)) OVER (PARTITION BY user_id ORDER BY {_ORDER}) AS prev FROM p), "
    "v AS (SELECT * FROM o WHERE prev IS NULL OR prev IS DISTINCT FROM attrs) "
    "SELECT user_id, first_name, last_name, gender, level, ts AS valid_from, "
    f"lead(ts) OVER (PARTITION BY user_id ORDER BY {_ORDER}) AS valid_to, "
    f"lead(ts) OVER (PARTITION BY user_id ORDER BY {_ORDER}) IS NULL AS is_current FROM v"
)
REFERENCE_SQL["users_history_scd2"] = USERS_HISTORY_SQL

_REQUIRED = {
    "songplays": ["start_time", "user_id", "level", "song_id", "artist_id", "session_id"],
    "users": ["user_id", "first_name", "last_name", "gender", "level"],
    "songs": ["song_id", "title", "artist_id", "year", "duration"],
    "artists": ["artist_id", "name"],
    "time": ["start_time", "hour", "day", "week", "month", "year", "weekday"],
}
_STAR_SOURCE = {"songplays": "cand", "users": "users", "songs": "songs", "artists": "artists", "time": "time_dim"}


def _null_counts() -> str:
    parts = ["SELECT 'songplays' AS table_name, 'songplay_id' AS column_name, 0::BIGINT AS null_count"]
    for table, cols in _REQUIRED.items():
        for c in cols:
            parts.append(f"SELECT '{table}', '{c}', count(*) FILTER (WHERE {c} IS NULL)::BIGINT FROM {_STAR_SOURCE[table]}")
    return " UNION ALL ".join(parts)


NOT_NULL_REPORT_SQL = f"WITH {STAGED}, {_CANDIDATES}, {_USERS}, {_SONGS}, {_ARTISTS}, {_TIME} {_null_counts()}"
PRIMARY_KEY_AUDIT_SQL = (
    f"WITH {STAGED}, {_USERS}, {_SONGS}, {_ARTISTS}, {_TIME} "
    "SELECT 'users' AS table_name, user_id AS key_value, count(*)::BIGINT AS occurrences FROM users GROUP BY user_id HAVING count(*) > 1 "
    "UNION ALL SELECT 'songs', song_id, count(*)::BIGINT FROM songs GROUP BY song_id HAVING count(*) > 1 "
    "UNION ALL SELECT 'artists', artist_id, count(*)::BIGINT FROM artists GROUP BY artist_id HAVING count(*) > 1 "
    "UNION ALL SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S.%g'), count(*)::BIGINT FROM time_dim "
    "GROUP BY start_time HAVING count(*) > 1"
)
_TEXT_FIELDS = ["artist", "auth", "firstName", "gender", "lastName", "level", "location", "method", "page",
                "song", "userAgent", "userId"]
_ALL_FIELDS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
               "method", "page", "registration", "sessionId", "song", "status", "ts", "userAgent", "userId"]


def _quality_rows() -> str:
    parts = []
    for c in _ALL_FIELDS:
        if c in _TEXT_FIELDS:
            blank = f"count(*) FILTER (WHERE regexp_matches(l.{c}, '^[ \\t\\n\\r\\f\\v]*$'))"
            long = f"count(*) FILTER (WHERE strlen(l.{c}) > {MAX_BYTES})"
        else:
            blank = long = "0"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE l.{c} IS NULL)::BIGINT AS raw_nulls, "
            f"({blank})::BIGINT AS blank_values, ({long})::BIGINT AS long_values, "
            f"(SELECT count(*) FILTER (WHERE {c} IS NULL) FROM se)::BIGINT AS staged_nulls FROM log_events l"
        )
    return " UNION ALL ".join(parts)


STAGING_QUALITY_REPORT_SQL = f"WITH {STAGED} {_quality_rows()}"

REFERENCE_SQL["not_null_report"] = NOT_NULL_REPORT_SQL
REFERENCE_SQL["primary_key_audit"] = PRIMARY_KEY_AUDIT_SQL
REFERENCE_SQL["staging_quality_report"] = STAGING_QUALITY_REPORT_SQL

_FACT_ORPHANS = (
    "(SELECT count(*) FROM cand c WHERE c.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) "
    "OR c.user_id IS NULL OR c.song_id IS NULL OR c.artist_id IS NULL OR c.start_time IS NULL "
    "OR c.song_id NOT IN (SELECT song_id FROM songs WHERE song_id IS NOT NULL) "
    "OR c.artist_id NOT IN (SELECT artist_id FROM artists WHERE artist_id IS NOT NULL) "
    "OR c.start_time NOT IN (SELECT start_time FROM time_dim WHERE start_time IS NOT NULL))"
)


def _integrity_row(table: str, source: str, key: str, orphans: str) -> str:
    nulls = " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in _REQUIRED[table])
    return (
        f"SELECT '{table}' AS table_name, count(*)::BIGINT AS row_count, "
        f"(SELECT count(*) FROM (SELECT {key} FROM {source} GROUP BY {key}))::BIGINT AS distinct_keys, "
        f"(SELECT count(*) FROM (SELECT {key} FROM {source} GROUP BY {key} HAVING count(*) > 1))::BIGINT AS duplicated_keys, "
        f"coalesce(sum({nulls}), 0)::BIGINT AS required_nulls, {orphans}::BIGINT AS orphan_rows FROM {source}"
    )


_FACT_NULLS = " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in _REQUIRED["songplays"])
STAR_INTEGRITY_REPORT_SQL = (
    f"WITH {STAGED}, {_CANDIDATES}, {_USERS}, {_SONGS}, {_ARTISTS}, {_TIME} "
    # fact ids are unique by construction, so its distinct keys are its rows
    f"SELECT 'songplays' AS table_name, count(*)::BIGINT AS row_count, count(*)::BIGINT AS distinct_keys, "
    f"0::BIGINT AS duplicated_keys, coalesce(sum({_FACT_NULLS}), 0)::BIGINT AS required_nulls, "
    f"{_FACT_ORPHANS}::BIGINT AS orphan_rows FROM cand UNION ALL "
    + " UNION ALL ".join([
        _integrity_row("users", "users", "user_id", "0"),
        _integrity_row("songs", "songs", "song_id", "0"),
        _integrity_row("artists", "artists", "artist_id", "0"),
        _integrity_row("time", "time_dim", "start_time", "0"),
    ])
)
REFERENCE_SQL["star_integrity_report"] = STAR_INTEGRITY_REPORT_SQL
REFERENCE_SQL["peak_concurrent_plays"] = """
    WITH spans AS (
        SELECT ts * 1000 AS s, ts * 1000 + CAST(round(length * 1e6) AS BIGINT) AS e
        FROM (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong' AND length IS NOT NULL)
    ), moments AS (
        SELECT s AS moment, 1 AS change FROM spans
        UNION ALL SELECT e, -1 FROM spans
        UNION ALL SELECT e // 86400000000 * 86400000000, 0 FROM spans WHERE s // 86400000000 < e // 86400000000
    ), running AS (
        SELECT moment, sum(sum(change)) OVER (ORDER BY moment) AS n FROM moments GROUP BY moment
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY moment // 86400000000 ORDER BY n DESC, moment) AS place FROM running
    )
    SELECT CAST(make_timestamp(moment) AS DATE) AS day, CAST(n AS BIGINT) AS peak, make_timestamp(moment) AS peak_at
    FROM ranked WHERE place = 1 AND n > 0
"""
REFERENCE_SQL["artist_payout_shares"] = """
    WITH plays AS (
        SELECT year(make_timestamp(ts * 1000)) AS year, month(make_timestamp(ts * 1000)) AS month, userId, artist
        FROM (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong' AND level = 'paid' AND userId <> '')
    ), weighed AS (
        SELECT *, 1.0 / count(*) OVER (PARTITION BY year, month, userId) AS weight, count(*) OVER (PARTITION BY year, month) AS of_month
        FROM plays
    ), months AS (
        SELECT year, month, count(DISTINCT userId) AS listeners FROM plays GROUP BY ALL
    )
    SELECT year, month, artist, count(*) AS plays, count(*) / any_value(of_month) AS pool_share, sum(weight) / any_value(listeners) AS listener_share
    FROM weighed JOIN months USING (year, month) GROUP BY year, month, artist
"""
REFERENCE_SQL["subscriber_movement"] = """
    WITH seen AS (
        SELECT *, date_trunc('month', make_timestamp(ts * 1000)) AS m FROM log_events WHERE userId <> ''
    ), months AS (
        SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM seen
    ), edges AS (
        SELECT m FROM months UNION SELECT m + INTERVAL 1 MONTH FROM months
    ), states AS (
        SELECT e.m, userId, arg_max(level = 'paid' AND page <> 'Cancellation Confirmation', (ts, itemInSession, level, page)) AS subscribes,
            arg_max(page, (ts, itemInSession, level, page)) AS page
        FROM edges e JOIN seen s ON make_timestamp(s.ts * 1000) < e.m GROUP BY ALL
    ), moves AS (
        SELECT months.m, b.userId, a.subscribes AS before, b.subscribes AS now, b.page
        FROM months JOIN states b ON b.m = months.m + INTERVAL 1 MONTH LEFT JOIN states a ON a.m = months.m AND a.userId = b.userId
    )
    SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, count(*) FILTER (before) AS opening,
        count(*) FILTER (now AND before IS NULL) AS first_seen, count(*) FILTER (now AND NOT before) AS upgraded,
        count(*) FILTER (before AND NOT now AND page = 'Cancellation Confirmation') AS cancelled,
        count(*) FILTER (before AND NOT now AND page <> 'Cancellation Confirmation') AS downgraded, count(*) FILTER (now) AS closing
    FROM moves GROUP BY m
"""
REFERENCE_SQL["songs_played_next"] = """
    WITH pairs AS (
        SELECT artist, song, lead(artist) OVER session AS next_artist, lead(song) OVER session AS next_song
        FROM (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong' AND userId <> '')
        WINDOW session AS (PARTITION BY userId, sessionId ORDER BY ts, itemInSession, artist NULLS FIRST, song NULLS FIRST)
    ), counted AS (
        SELECT *, count(*) AS times FROM pairs
        WHERE artist IS NOT NULL AND song IS NOT NULL AND next_artist IS NOT NULL AND next_song IS NOT NULL GROUP BY ALL
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY artist, song ORDER BY times DESC, next_artist, next_song) AS rank,
            sum(times) OVER (PARTITION BY artist, song) AS total
        FROM counted
    )
    SELECT artist, song, CAST(rank AS INTEGER) AS rank, next_artist, next_song, times, times / total AS share FROM ranked WHERE rank <= 10
"""
