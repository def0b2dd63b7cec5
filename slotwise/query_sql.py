"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant is an independent statement of one query in ``slotwise.queries``
at its default parameters, over views named ``sites``, ``sheet_rows``,
``templates``, ``event_feeds`` and ``publication_log``. Tests run both and compare the results.
The SQL uses plain windows and joins; it is a specification, not a plan.
"""

from __future__ import annotations

AS_OF = "TIMESTAMPTZ '2025-01-08 17:00:00+00'"

# Same white-space set as slotwise.functions.text.WS_CLASS (RE2 syntax).
_WS = r"[\t\n\x0B\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
_ANY = r"[^\n\r\x{2028}\x{2029}]"
_CLOCK = r"^(\d{1,2}| \d):" + _WS + r"*(\d+)" + _ANY + r"*(AM|PM)\z"
_TWELVE = r"^(0?[1-9]|1[0-2])(:([0-5][0-9])(:[0-5][0-9])?)?(AM|PM)\p{L}*$"
_LATE = r"^(00?|1[3-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9])?$"
_EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


_STEPS = f"""
loaded AS (
  SELECT * FROM sheet_rows WHERE loaded_at <= {AS_OF}
),
heads AS (
  SELECT sheet_id, export_id, max(exported_at) AS exported_at, max(loaded_at) AS loaded_at
  FROM loaded GROUP BY sheet_id, export_id
),
cur AS (
  SELECT sheet_id, export_id FROM (
    SELECT *, row_number() OVER (PARTITION BY sheet_id ORDER BY exported_at DESC, export_id DESC) AS rn
    FROM heads) WHERE rn = 1
),
dist AS (
  SELECT sheet_id, export_id, row_idx, first(cells) AS cells FROM loaded GROUP BY sheet_id, export_id, row_idx
),
ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY export_id ORDER BY row_idx) - 1)::INTEGER AS rank,
         (count(*) OVER (PARTITION BY export_id))::INTEGER AS row_count
  FROM dist
),
trimmed AS (
  SELECT r.* FROM ranked r JOIN cur USING (export_id, sheet_id)
  WHERE r.rank >= 3 AND r.rank <= r.row_count - 3
),
named AS (
  SELECT sheet_id, row_idx,
    nullif(cells[1], '') AS day_text, nullif(cells[2], '') AS time_text,
    nullif(cells[3], '') AS name, nullif(cells[4], '') AS meeting_id,
    nullif(cells[5], '') AS password, nullif(cells[6], '') AS join_url,
    nullif(cells[7], '') AS contact_info, nullif(cells[8], '') AS notes
  FROM trimmed
),
parsed AS (
  SELECT *,
    CASE lower({_trim('day_text')})
      WHEN 'monday' THEN 1 WHEN 'tuesday' THEN 2 WHEN 'wednesday' THEN 3 WHEN 'thursday' THEN 4
      WHEN 'friday' THEN 5 WHEN 'saturday' THEN 6 WHEN 'satrday' THEN 6 WHEN 'sunday' THEN 7 END AS weekday,
    regexp_matches(upper(time_text), '{_CLOCK}') AS matched,
    TRY_CAST(trim(regexp_extract(upper(time_text), '{_CLOCK}', 1)) AS INTEGER) AS h,
    TRY_CAST(regexp_extract(upper(time_text), '{_CLOCK}', 2) AS BIGINT) AS m,
    regexp_extract(upper(time_text), '{_CLOCK}', 3) AS mer
  FROM named
),
clocked AS (
  SELECT *,
    CASE WHEN matched THEN
      CASE WHEN mer = 'AM' THEN (CASE WHEN h = 12 THEN 0 ELSE h END)
           ELSE (CASE WHEN h = 12 THEN 12 ELSE h + 12 END) END END AS hour,
    CASE WHEN matched THEN m::INTEGER END AS minute
  FROM parsed
),
zoned AS (
  SELECT *, coalesce(timezone, 'America/New_York') AS zone,
    coalesce(timezone, 'America/New_York') IN (SELECT name FROM pg_timezone_names()) AS zone_valid
  FROM sites
),
valid_sites AS (
  SELECT site_id, sheet_id, zone,
    date_trunc('week', timezone(zone, {AS_OF}))::DATE AS week_start
  FROM zoned WHERE zone_valid
),
assessed AS (
  SELECT s.site_id, c.*, s.zone, s.week_start,
    CASE WHEN c.time_text IS NULL THEN 'missing_time'
         WHEN NOT regexp_matches(c.time_text, '[0-9]') THEN 'time_no_digit'
         WHEN c.meeting_id IS NULL AND c.password IS NULL AND c.join_url IS NULL THEN 'no_connection'
         WHEN c.weekday IS NULL THEN 'bad_weekday'
         WHEN NOT c.matched THEN 'bad_time' END AS reject_reason,
    (c.hour <= 23 AND coalesce(c.m <= 59, false)) AS in_range
  FROM clocked c JOIN valid_sites s USING (sheet_id)
),
kept AS (
  SELECT *,
    CASE WHEN in_range THEN timezone(zone, (week_start + (weekday - 1) * INTERVAL 1 DAY
         + hour * INTERVAL 1 HOUR + minute * INTERVAL 1 MINUTE)::TIMESTAMP) END AS candidate
  FROM assessed WHERE reject_reason IS NULL
),
nexted AS (
  SELECT *,
    CASE WHEN candidate < {AS_OF} - INTERVAL 90 MINUTE THEN candidate + INTERVAL 168 HOUR
         ELSE candidate END AS next_occurrence,
    coalesce(name, '<Untitled Meeting>') AS name_out
  FROM kept
),
classified AS (
  SELECT *,
    CASE WHEN {_trim('join_url')} IS NULL OR {_trim('join_url')} = '' THEN 'unknown'
         WHEN contains({_trim('join_url')}, 'mailto:') THEN 'email'
         WHEN contains({_trim('join_url')}, '.zoom.us/') THEN 'zoom'
         WHEN regexp_matches({_trim('join_url')}, '(?i)http{_ANY}://join{_ANY}skype{_ANY}') THEN 'skype'
         WHEN contains({_trim('join_url')}, 'tel:') THEN 'phone-number'
         ELSE 'unknown' END AS platform,
    (join_url IS NULL OR join_url = '') AS must_contact,
    CASE WHEN regexp_matches(name, '(?i)women|woman|female') THEN 'WOMEN_ONLY'
         WHEN regexp_matches(name, '(?i)men|man|male') THEN 'MEN_ONLY' ELSE 'ALL' END AS gender,
    coalesce(regexp_matches(name, '(?i)(^|{_WS})open{_WS}'), false) AS open_meeting,
    lower(nullif(regexp_extract(contact_info, '{_EMAIL}', 0), '')) AS feedback_email
  FROM nexted
),
upcoming AS (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY next_occurrence ASC NULLS LAST, row_idx)::INTEGER AS position
  FROM classified
)
"""


def _with(select: str) -> str:
    return "WITH " + _STEPS + select


GRID_SCAN_SQL = _with(
    """SELECT r.sheet_id, r.export_id, r.row_idx, r.rank, r.row_count,
       (cur.export_id IS NOT NULL) AS current, r.cells
FROM ranked r LEFT JOIN cur USING (export_id)"""
)

TRIM_GRID_SQL = _with("SELECT sheet_id, export_id, row_idx, cells FROM trimmed")

NAME_COLUMNS_SQL = _with(
    "SELECT sheet_id, row_idx, day_text, time_text, name, meeting_id, password, join_url, contact_info, notes FROM named"
)

REQUIRE_TIME_SQL = _with("SELECT sheet_id, row_idx, time_text FROM named WHERE time_text IS NOT NULL")

REQUIRE_TIME_DIGIT_SQL = _with(
    "SELECT sheet_id, row_idx, time_text FROM named WHERE time_text IS NOT NULL AND regexp_matches(time_text, '[0-9]')"
)

REQUIRE_CONNECTION_SQL = _with(
    """SELECT sheet_id, row_idx, meeting_id, password, join_url FROM named
WHERE time_text IS NOT NULL AND regexp_matches(time_text, '[0-9]')
  AND (meeting_id IS NOT NULL OR password IS NOT NULL OR join_url IS NOT NULL)"""
)

NORMALIZE_WEEKDAYS_SQL = _with("SELECT sheet_id, row_idx, day_text, weekday FROM parsed")

NORMALIZE_TIMES_SQL = _with(
    """SELECT sheet_id, row_idx, time_text, matched, hour, minute,
  CASE WHEN matched THEN (hour <= 23 AND coalesce(m <= 59, false)) END AS in_range
FROM clocked WHERE time_text IS NOT NULL"""
)

PATTERN_FLAGS_SQL = _with(
    f"""SELECT sheet_id, row_idx,
  coalesce(regexp_matches(meeting_id, '[0-9]{{3}}'), false) AS id_digits,
  coalesce(regexp_matches(password, '[A-Za-z0-9]'), false) AS password_chars,
  coalesce(regexp_matches(name, '(?i)(^|{_WS})aa{_WS}'), false) AS aa_token,
  coalesce(regexp_matches(join_url, '(?i)http{_ANY}://{_ANY}*{_ANY}zoom{_ANY}us'), false) AS zoom_link,
  coalesce(regexp_matches(join_url, '(?i)tel:'), false) AS tel_link,
  coalesce(regexp_matches(join_url, '(?i)mailto:'), false) AS mailto_link
FROM named"""
)

ATTACH_SITE_SQL = _with(
    "SELECT z.site_id, t.sheet_id, t.row_idx, z.zone, z.zone_valid FROM trimmed t JOIN zoned z USING (sheet_id)"
)

QUARANTINE_ROWS_SQL = _with(
    "SELECT site_id, sheet_id, row_idx, reject_reason, day_text, time_text, name FROM assessed"
)

SLOT_TO_INSTANT_SQL = _with("SELECT site_id, row_idx, candidate FROM kept")

NEXT_OCCURRENCE_SQL = _with("SELECT site_id, row_idx, next_occurrence FROM nexted")

NEXT_OCCURRENCE_WALL_CLOCK_SQL = _with(
    f"""SELECT site_id, row_idx,
  CASE WHEN candidate < {AS_OF} - INTERVAL 90 MINUTE
       THEN timezone(zone, timezone(zone, candidate) + INTERVAL 7 DAY) ELSE candidate END AS next_occurrence
FROM kept"""
)

ISO_INSTANTS_SQL = _with(
    """SELECT site_id, row_idx,
  strftime(timezone('UTC', next_occurrence), '%Y-%m-%dT%H:%M:%S.%gZ') AS next_occurrence_iso,
  '2025-01-08T17:00:00.000Z' AS generated_at
FROM nexted"""
)

APPLY_DEFAULTS_SQL = _with(
    """SELECT site_id, row_idx, name_out AS name, coalesce(notes, '') AS notes, '' AS participant_count,
  60 AS duration_minutes, '' AS host_location, 'en' AS language FROM nexted"""
)

CLASSIFY_PLATFORM_SQL = _with("SELECT site_id, row_idx, join_url, platform FROM classified")

CLASSIFY_AUDIENCE_SQL = _with("SELECT site_id, row_idx, name, gender FROM classified")

CLASSIFY_AUDIENCE_WHOLE_WORDS_SQL = _with(
    r"""SELECT site_id, row_idx, name,
  CASE WHEN regexp_matches(name, '(?i)(^|[^\pL])(women|woman|female)([^\pL]|$)') THEN 'WOMEN_ONLY'
       WHEN regexp_matches(name, '(?i)(^|[^\pL])(men|man|male)([^\pL]|$)') THEN 'MEN_ONLY'
       ELSE 'ALL' END AS gender
FROM classified"""
)

FLAG_OPEN_SQL = _with("SELECT site_id, row_idx, name, open_meeting FROM classified")

FLAG_MUST_CONTACT_SQL = _with("SELECT site_id, row_idx, join_url, must_contact FROM classified")

EXTRACT_EMAILS_SQL = _with("SELECT site_id, row_idx, contact_info, feedback_email FROM classified")

FLAG_VALID_ID_SQL = _with(
    """SELECT site_id, row_idx, meeting_id,
  (meeting_id IS NOT NULL AND NOT regexp_matches(meeting_id, '[A-Za-z]')) AS valid_id FROM kept"""
)

UPCOMING_MEETINGS_SQL = _with("SELECT site_id, position, row_idx, name_out AS name, next_occurrence FROM upcoming")

SOONEST_MEETINGS_TOPK_SQL = _with(
    """SELECT site_id, rank, row_idx, name, next_occurrence FROM (
  SELECT site_id, row_idx, name_out AS name, next_occurrence,
    row_number() OVER (PARTITION BY site_id ORDER BY next_occurrence, row_idx)::INTEGER AS rank
  FROM upcoming WHERE next_occurrence IS NOT NULL) WHERE rank <= 3"""
)

MEETINGS_STARTING_SOON_SQL = _with(
    f"""SELECT site_id, row_idx, name_out AS name, next_occurrence, join_url, platform FROM classified
WHERE next_occurrence >= {AS_OF} AND next_occurrence < {AS_OF} + INTERVAL 60 MINUTE"""
)

MEETINGS_IN_PROGRESS_SQL = _with(
    f"""SELECT site_id, row_idx, name_out AS name, next_occurrence,
  floor((epoch_us({AS_OF}) - epoch_us(next_occurrence)) / 60000000)::INTEGER AS minutes_elapsed
FROM nexted WHERE next_occurrence <= {AS_OF} AND next_occurrence > {AS_OF} - INTERVAL 60 MINUTE"""
)

_STATUS = """
status AS (
  SELECT z.site_id,
    CASE WHEN NOT z.zone_valid THEN 'bad_timezone'
         WHEN z.sheet_id NOT IN (SELECT sheet_id FROM heads) THEN 'no_source'
         WHEN z.template_key NOT IN (SELECT template_key FROM templates) THEN 'no_template'
         ELSE 'ok' END AS status,
    CASE WHEN z.zone_valid THEN coalesce(c.kept, 0) END::INTEGER AS meeting_count,
    CASE WHEN z.zone_valid THEN coalesce(c.rejected, 0) END::INTEGER AS rejected_count
  FROM zoned z LEFT JOIN (
    SELECT site_id, count(*) FILTER (WHERE reject_reason IS NULL) AS kept,
           count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected
    FROM assessed GROUP BY site_id) c USING (site_id)
)
"""

PUBLISH_SCHEDULES_SQL = "WITH " + _STEPS + "," + _STATUS + "SELECT site_id, status, meeting_count, rejected_count FROM status"

ROW_COUNTS_SQL = _with(
    """SELECT s.site_id,
  (max(r.row_count) - 2)::BIGINT AS raw_rows,
  count(a.row_idx)::BIGINT AS trimmed_rows,
  count(a.row_idx) FILTER (WHERE a.reject_reason IS NULL)::BIGINT AS kept,
  count(a.row_idx) FILTER (WHERE a.reject_reason = 'missing_time')::BIGINT AS missing_time,
  count(a.row_idx) FILTER (WHERE a.reject_reason = 'time_no_digit')::BIGINT AS time_no_digit,
  count(a.row_idx) FILTER (WHERE a.reject_reason = 'no_connection')::BIGINT AS no_connection,
  count(a.row_idx) FILTER (WHERE a.reject_reason = 'bad_weekday')::BIGINT AS bad_weekday,
  count(a.row_idx) FILTER (WHERE a.reject_reason = 'bad_time')::BIGINT AS bad_time,
  count(a.row_idx) FILTER (WHERE a.reject_reason IS NULL AND n.next_occurrence IS NULL)::BIGINT AS null_instant
FROM (SELECT z.site_id, cur.export_id FROM zoned z JOIN cur USING (sheet_id) WHERE z.zone_valid) s
JOIN (SELECT export_id, max(row_count) AS row_count FROM ranked GROUP BY export_id) r USING (export_id)
LEFT JOIN assessed a ON a.site_id = s.site_id
LEFT JOIN nexted n ON n.site_id = a.site_id AND n.row_idx = a.row_idx
GROUP BY s.site_id"""
)

PLATFORM_MIX_SQL = _with(
    """SELECT site_id, platform, count(*)::BIGINT AS meetings, count(*) FILTER (WHERE must_contact)::BIGINT AS must_contact
FROM classified GROUP BY site_id, platform"""
)

MEETING_TOTALS_SQL = _with(
    """SELECT site_id, weekday, platform, count(*)::BIGINT AS meetings, count(*) FILTER (WHERE must_contact)::BIGINT AS must_contact
FROM classified GROUP BY CUBE (site_id, weekday, platform)"""
)

AUDIENCE_MIX_SQL = _with(
    "SELECT site_id, gender, open_meeting, count(*)::BIGINT AS meetings FROM classified GROUP BY site_id, gender, open_meeting"
)

SLOT_HISTOGRAM_SQL = _with(
    "SELECT site_id, weekday, hour, count(*)::BIGINT AS meetings FROM kept WHERE in_range GROUP BY site_id, weekday, hour"
)

FEEDBACK_EMAIL_INDEX_SQL = _with(
    """SELECT feedback_email, count(DISTINCT site_id)::BIGINT AS sites, count(*)::BIGINT AS meetings
FROM classified WHERE feedback_email IS NOT NULL GROUP BY feedback_email"""
)

SHARED_JOIN_LINKS_SQL = _with(
    f"""SELECT link, count(DISTINCT sheet_id)::BIGINT AS sheets, count(DISTINCT site_id)::BIGINT AS sites,
  count(*)::BIGINT AS meetings
FROM (SELECT *, {_trim('join_url')} AS link FROM kept) WHERE link IS NOT NULL AND link <> ''
GROUP BY link HAVING count(DISTINCT sheet_id) >= 2"""
)

DUPLICATE_LISTINGS_SQL = _with(
    f"""SELECT site_id, weekday, hour, minute, link, count(*)::BIGINT AS listings, min(row_idx)::INTEGER AS first_row_idx
FROM (SELECT *, {_trim('join_url')} AS link FROM kept) WHERE in_range AND link IS NOT NULL AND link <> ''
GROUP BY site_id, weekday, hour, minute, link HAVING count(*) >= 2"""
)

REJECT_SUMMARY_SQL = _with(
    """SELECT coalesce(reject_reason, 'kept') AS reason, count(*)::BIGINT AS rows, count(DISTINCT site_id)::BIGINT AS sites
FROM assessed GROUP BY 1"""
)

REJECT_DETAILS_SQL = _with(
    """SELECT site_id, reject_reason, day_text, time_text, count(*)::BIGINT AS rows
FROM assessed WHERE reject_reason IS NOT NULL GROUP BY ALL"""
)

MEETING_DIRECTORY_SQL = _with(
    f"""SELECT min_by(site_id, (site_id, row_idx)) AS site_id, min_by(row_idx, (site_id, row_idx)) AS row_idx,
  min_by(name_out, (site_id, row_idx)) AS name, next_occurrence,
  arg_min_null(join_url, (site_id, row_idx)) AS join_url,
  list_sort(list(DISTINCT site_id)) AS sites, count(*)::BIGINT AS listings
FROM (SELECT *, CASE WHEN contains(join_url, ':') AND platform <> 'email' THEN {_trim('join_url')}
        ELSE site_id || ' ' || row_idx END AS meeting
      FROM upcoming WHERE next_occurrence IS NOT NULL)
GROUP BY next_occurrence, meeting"""
)

DOUBLE_BOOKED_LINKS_SQL = f"""WITH starts AS (
  SELECT {_trim('join_url')} AS link, site_id, row_idx, epoch(next_occurrence)::BIGINT AS start
  FROM ({MEETING_DIRECTORY_SQL}) WHERE contains(join_url, ':') AND NOT contains(join_url, 'mailto:')
), pairs AS (
  SELECT a.link, a.site_id AS first_site_id, a.row_idx AS first_row_idx, b.site_id AS second_site_id,
    b.row_idx AS second_row_idx, ((b.start - a.start) % 604800 + 604800) % 604800 AS apart
  FROM starts a JOIN starts b USING (link)
)
SELECT * EXCLUDE (apart), (60 - apart // 60)::INTEGER AS overlap_minutes FROM pairs WHERE apart > 0 AND apart < 3600"""

COVERAGE_GAPS_SQL = _with(
    f"""SELECT site_id, {AS_OF} + to_seconds(start) AS gap_start, {AS_OF} + to_seconds(stop) AS gap_end,
  ((stop - start) // 60)::BIGINT AS minutes
FROM (
  WITH listed AS (SELECT site_id FROM valid_sites WHERE sheet_id IN (SELECT sheet_id FROM cur)),
  own AS (SELECT DISTINCT site_id, (epoch(next_occurrence - {AS_OF})::BIGINT + 604800) % 604800 AS began
          FROM nexted WHERE next_occurrence IS NOT NULL AND site_id IN (SELECT site_id FROM listed)),
  week AS (SELECT * FROM own UNION SELECT NULL, began FROM own),
  busy AS (SELECT coalesce(site_id, '') AS who, began FROM week UNION ALL SELECT coalesce(site_id, ''), began - 604800 FROM week),
  free AS (SELECT coalesce(site_id, '') AS who, 0 AS start FROM listed UNION SELECT '', 0
           UNION SELECT who, began + 3600 FROM busy WHERE began + 3600 BETWEEN 0 AND 604799)
  SELECT nullif(who, '') AS site_id, start,
    coalesce((SELECT min(began) FROM busy b WHERE b.who = f.who AND began > start), 604800) AS stop
  FROM free f
  WHERE NOT EXISTS (SELECT 1 FROM busy b WHERE b.who = f.who AND b.began <= start AND start < b.began + 3600)
)"""
)

PUBLICATION_OUTAGES_SQL = f"""WITH runs AS (
  SELECT site_id, published_at, lead(published_at) OVER (PARTITION BY site_id ORDER BY published_at) AS resumed_at
  FROM (SELECT DISTINCT site_id, published_at FROM publication_log WHERE published_at <= {AS_OF})
), outages AS (
  SELECT s.site_id, s.sheet_id, published_at AS last_published, resumed_at, coalesce(resumed_at, {AS_OF}) AS stop
  FROM runs JOIN sites s USING (site_id) WHERE coalesce(resumed_at, {AS_OF}) > published_at + INTERVAL 12 HOUR
)
SELECT site_id, last_published, resumed_at, ((epoch_us(stop) - epoch_us(last_published)) // 3600000000)::BIGINT AS hours,
  (SELECT max((exported_at, export_id)) FROM sheet_rows r WHERE r.sheet_id = o.sheet_id AND loaded_at <= last_published)
  IS DISTINCT FROM
  (SELECT max((exported_at, export_id)) FROM sheet_rows r WHERE r.sheet_id = o.sheet_id AND loaded_at <= stop) AS outdated
FROM outages o
UNION ALL
SELECT site_id, NULL, NULL, NULL, NULL FROM sites WHERE site_id NOT IN (SELECT site_id FROM runs)"""

SHEET_CORRECTIONS_SQL = _with(
    rf"""SELECT site_id, row_idx, day_text, time_text,
  CASE WHEN weekday IS NOT NULL THEN day_text WHEN len(days) = 1 THEN days[1] END AS suggested_day,
  CASE WHEN matched THEN time_text
       WHEN half <> '' THEN twelve::INTEGER || ':' || coalesce(nullif(twelve_minute, ''), '00') || ' ' || half
       WHEN late <> '' THEN (CASE WHEN late::INTEGER = 0 THEN 12 ELSE late::INTEGER - 12 END) || ':' || late_minute
         || (CASE WHEN late::INTEGER = 0 THEN ' AM' ELSE ' PM' END) END AS suggested_time
FROM (SELECT *,
    regexp_extract(t, '{_TWELVE}', 1) AS twelve, regexp_extract(t, '{_TWELVE}', 3) AS twelve_minute,
    regexp_extract(t, '{_TWELVE}', 5) AS half,
    regexp_extract(t, '{_LATE}', 1) AS late, regexp_extract(t, '{_LATE}', 2) AS late_minute,
    list_filter(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'],
      lambda x: damerau_levenshtein(d, lower(x)) <= 1 OR (length(d) >= 3 AND starts_with(lower(x), d))) AS days
  FROM (SELECT *, lower(regexp_replace(day_text, '\.|{_WS}', '', 'g')) AS d,
          upper(regexp_replace(time_text, '\.|{_WS}', '', 'g')) AS t
        FROM assessed WHERE reject_reason IN ('bad_weekday', 'bad_time')))"""
)

RESPELLED_MEETINGS_SQL = _with(
    r"""SELECT site_id, row_idx, name, twin_row_idx, twin_name, similarity
FROM (
  WITH named AS (
    SELECT site_id, next_occurrence, row_idx, name,
      list_distinct(regexp_extract_all(lower(name), '[\p{L}\p{M}\p{Nd}]+')) AS words
    FROM nexted WHERE name IS NOT NULL AND next_occurrence IS NOT NULL
  ), pairs AS (
    SELECT a.site_id, a.row_idx, a.name, b.row_idx AS twin_row_idx, b.name AS twin_name,
      len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS similarity
    FROM named a JOIN named b ON a.site_id = b.site_id AND a.next_occurrence = b.next_occurrence AND a.row_idx <> b.row_idx
    WHERE len(a.words) > 0 AND len(b.words) > 0
  )
  SELECT *, row_number() OVER (PARTITION BY site_id, row_idx ORDER BY similarity DESC, twin_row_idx) AS place
  FROM pairs WHERE similarity >= 0.75
) WHERE place = 1"""
)

ATTACH_TEMPLATE_SQL = """SELECT s.site_id, s.template_key, (t.template_key IS NOT NULL) AS has_template,
  CASE WHEN t.template_key IS NOT NULL THEN
    ((length(t.html) - length(replace(t.html, '/* INJECT_SCHEDULE_JSON */', ''))) // 26)::INTEGER END AS marker_count
FROM sites s LEFT JOIN templates t USING (template_key)"""

TEMPLATE_SCAN_SQL = """SELECT t.template_key, s.site_id,
  ((length(t.html) - length(replace(t.html, '/* INJECT_SCHEDULE_JSON */', ''))) // 26)::INTEGER AS marker_count,
  length(t.html)::INTEGER AS html_chars
FROM templates t LEFT JOIN sites s USING (template_key)"""

LATE_SNAPSHOTS_SQL = """WITH heads AS (
  SELECT sheet_id, export_id, max(exported_at) AS exported_at, max(loaded_at) AS loaded_at
  FROM sheet_rows GROUP BY sheet_id, export_id
), pairs AS (
  SELECT l.sheet_id, l.export_id, l.exported_at, l.loaded_at, n.export_id AS newer_export_id,
    n.loaded_at AS newer_loaded,
    row_number() OVER (PARTITION BY l.export_id ORDER BY n.exported_at DESC, n.export_id DESC) AS rn
  FROM heads l JOIN heads n ON l.sheet_id = n.sheet_id
   AND (n.exported_at > l.exported_at OR (n.exported_at = l.exported_at AND n.export_id > l.export_id))
   AND n.loaded_at < l.loaded_at
)
SELECT sheet_id, export_id, exported_at, loaded_at, newer_export_id,
  floor((epoch_us(loaded_at) - epoch_us(newer_loaded)) / 1000000)::BIGINT AS lag_seconds
FROM pairs WHERE rn = 1"""

UNLISTED_SHEETS_SQL = """SELECT sheet_id, count(DISTINCT export_id)::BIGINT AS exports,
  count(DISTINCT (export_id, row_idx))::BIGINT AS rows, max(loaded_at) AS last_loaded
FROM sheet_rows WHERE sheet_id NOT IN (SELECT sheet_id FROM sites WHERE sheet_id IS NOT NULL)
GROUP BY sheet_id"""

_FEED_STEPS = r"""
feeds AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY feed_id) AS rn FROM event_feeds) WHERE rn = 1
),
chans AS (
  SELECT feed_id, site_id, i - 1 AS channel_pos, channels[i] AS channel
  FROM (SELECT *, generate_subscripts(channels, 1) AS i FROM feeds)
),
sess AS (
  SELECT feed_id, site_id, channel_pos::INTEGER AS channel_pos, (j - 1)::INTEGER AS session_pos,
    channel.connectionDetails AS conn, channel.sessions[j] AS s
  FROM (SELECT *, generate_subscripts(channel.sessions, 1) AS j FROM chans)
),
sessions AS (
  SELECT feed_id, site_id, channel_pos, session_pos, s.title AS title, s.speaker AS speaker,
    CASE WHEN regexp_matches(s.startTimestamp,
      '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$')
      THEN TRY_CAST(s.startTimestamp AS TIMESTAMPTZ) END AS start,
    conn.zoomId AS meeting_id, conn.zoomPassword AS password, conn.joinUrl AS join_url
  FROM sess
),
flat AS (
  SELECT feed_id, channel_pos, session_pos, site_id,
    '\U0001f4fa ' || coalesce(title, '') || CASE WHEN speaker IS NOT NULL THEN ', with ' || speaker ELSE '' END AS name,
    start AS next_occurrence
  FROM sessions
)
"""
_FEED_STEPS = _FEED_STEPS.replace("\\U0001f4fa", "\U0001f4fa")

FEED_SCAN_SQL = "WITH " + _FEED_STEPS + r"""
SELECT feed_id, site_id, title,
  CASE WHEN regexp_matches(eventTimestamps.start, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$')
       THEN TRY_CAST(eventTimestamps.start AS TIMESTAMPTZ) END AS event_start,
  CASE WHEN regexp_matches(eventTimestamps."end", '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$')
       THEN TRY_CAST(eventTimestamps."end" AS TIMESTAMPTZ) END AS event_end,
  coalesce(len(channels), 0)::INTEGER AS channel_count,
  coalesce(list_sum(list_transform(channels, lambda c: coalesce(len(c.sessions), 0))), 0)::INTEGER AS session_count
FROM feeds"""

INGEST_EVENT_FEEDS_SQL = "WITH " + _FEED_STEPS + """
SELECT feed_id, site_id, channel_pos, session_pos, title, speaker, start, start IS NOT NULL AS valid FROM sessions"""

FLATTEN_SESSIONS_SQL = "WITH " + _FEED_STEPS + """
SELECT f.feed_id, f.channel_pos, f.session_pos, f.site_id, f.name, f.next_occurrence, 'zoom' AS platform,
  false AS must_contact, s.meeting_id, s.password, s.join_url, NULL::VARCHAR AS contact_info, 'sa' AS fellowship,
  false AS open_meeting, 'ALL' AS gender, 'en' AS language
FROM flat f JOIN sessions s USING (feed_id, channel_pos, session_pos)"""

UNION_SESSIONS_SQL = "WITH " + _STEPS + "," + _FEED_STEPS + """
SELECT site_id, 0 AS source, row_idx, NULL::BIGINT AS feed_id, NULL::INTEGER AS channel_pos,
  NULL::INTEGER AS session_pos, name_out AS name, next_occurrence FROM nexted
UNION ALL
SELECT site_id, 1, NULL, feed_id, channel_pos, session_pos, name, next_occurrence FROM flat
WHERE site_id IN (SELECT site_id FROM zoned WHERE zone_valid)"""

PUBLISH_WITH_FEEDS_SQL = "WITH " + _STEPS + "," + _STATUS + "," + _FEED_STEPS + """,
entries AS (
  SELECT site_id, 0 AS source, row_idx, NULL::BIGINT AS feed_id, NULL::INTEGER AS channel_pos,
    NULL::INTEGER AS session_pos, name_out AS name, next_occurrence FROM nexted
  UNION ALL
  SELECT site_id, 1, NULL, feed_id, channel_pos, session_pos, name, next_occurrence FROM flat
)
SELECT site_id,
  row_number() OVER (PARTITION BY site_id ORDER BY next_occurrence ASC NULLS LAST, source, row_idx,
                     feed_id, channel_pos, session_pos)::INTEGER AS position,
  source, name, next_occurrence
FROM entries WHERE site_id IN (SELECT site_id FROM status WHERE status = 'ok')"""

CURRENT_GRID_UPSERT_SQL = _with(
    """SELECT r.sheet_id, r.export_id, r.row_idx, r.row_count, r.cells, h.exported_at
FROM ranked r JOIN cur USING (export_id, sheet_id) JOIN heads h USING (export_id, sheet_id)"""
)

REFRESH_SCHEDULES_STREAM_SQL = PUBLISH_SCHEDULES_SQL

PUBLISH_ONE_SITE_SQL = (
    "WITH " + _STEPS + "," + _STATUS
    + "SELECT site_id, status, meeting_count, rejected_count FROM status"
    + " WHERE site_id = (SELECT min(site_id) FROM sites)"
)

# The meetings arrays of schedule_json as rows: one row per meeting of an ok
# site, with its 1-based place in the array and every published field
# (absent keys as NULL).
SCHEDULE_JSON_MEETINGS_SQL = "WITH " + _STEPS + "," + _STATUS + """
SELECT site_id, position, name_out AS name,
  strftime(timezone('UTC', next_occurrence), '%Y-%m-%dT%H:%M:%S.%gZ') AS next_occurrence,
  platform, must_contact, meeting_id, password, join_url, contact_info, feedback_email,
  coalesce(notes, '') AS notes, open_meeting, gender
FROM upcoming WHERE site_id IN (SELECT site_id FROM status WHERE status = 'ok')"""

# Site status needs no files written, so it equals the publishing run's result.
SITE_STATUS_SQL = PUBLISH_SCHEDULES_SQL
