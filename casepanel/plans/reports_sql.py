"""Reference SQL (DuckDB dialect) for the report queries, used as test oracles.

Each constant states, in plain SQL over the ``case_reports`` table, what
the Spark query of the same name in :mod:`casepanel.plans.reports`
returns.  The tests run both and compare the rows.  SQL keeps the
cleaning rules in one place, the ``PANEL`` common table expression.
"""

from __future__ import annotations

# Accepted report-date shapes and the plain decimal-number shape.
_DATE_OK = (
    r"(regexp_matches({c}, '^\d{{4}}-\d{{1,2}}-\d{{1,2}}( \d{{1,2}}:\d{{1,2}}:\d{{1,2}})?$') "
    r"OR regexp_matches({c}, '^\d{{4}}/\d{{1,2}}/\d{{1,2}}$'))"
)
_NUM_OK = r"regexp_matches({c}, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')"


def report_ts_sql(c: str) -> str:
    """SQL for the report instant of a date cell (null when invalid)."""
    ok = _DATE_OK.format(c=c)
    return (
        f"CASE WHEN {ok} THEN try_strptime(replace({c}, '/', '-'), "
        f"['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END"
    )


def count_sql(c: str) -> str:
    """SQL for a count cell: truncated BIGINT, null when not a usable number."""
    ok = _NUM_OK.format(c=c)
    return (
        f"CASE WHEN {ok} THEN try_cast(trunc(try_cast(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') "
        f"AS DOUBLE)) AS BIGINT) END"
    )


def measure_sql(c: str) -> str:
    """SQL for a measure cell read as DOUBLE, null when not a number."""
    ok = _NUM_OK.format(c=c)
    return f"CASE WHEN {ok} THEN try_cast(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"


CELLS = f"""
cells AS (
    SELECT *, {report_ts_sql('report_date')} AS _ts FROM case_reports
)"""

PANEL = f"""
panel_ts AS (
    SELECT CAST(_ts AS TIMESTAMP) AS report_ts,
           CAST(_ts AS DATE) AS report_date,
           nullif(district, '') AS district,
           coalesce({count_sql('new_cases')}, 0) AS daily_new,
           coalesce({count_sql('cumulative_cases')}, 0) AS cumulative,
           coalesce({count_sql('active_cases')}, 0) AS active,
           coalesce(nullif(risk_level, ''), 'nan') AS risk_level,
           source_file, sheet_row, loaded_at
    FROM cells WHERE _ts IS NOT NULL
),
panel AS (
    SELECT report_date, district, daily_new, cumulative, active, risk_level FROM panel_ts
)"""


def with_panel(body: str) -> str:
    """A query over the clean panel (CTEs ``cells``, ``panel_ts`` and ``panel``)."""
    return f"WITH {CELLS},{PANEL}\n{body}"


SNAPSHOT = """
snap AS (SELECT * FROM panel WHERE report_date = (SELECT max(report_date) FROM panel)),
figures AS (
    SELECT district, max(cumulative) AS cumulative, CAST(sum(daily_new) AS BIGINT) AS daily_new,
           max(active) AS active
    FROM snap WHERE district IS NOT NULL GROUP BY district
),
dist AS (
    SELECT risk_level AS level, count(*) AS count FROM snap WHERE risk_level <> '' GROUP BY risk_level
),
daily AS (
    SELECT report_date, CAST(sum(daily_new) AS BIGINT) AS daily_new,
           CAST(sum(cumulative) AS BIGINT) AS cumulative
    FROM panel GROUP BY report_date
),
monthly AS (
    SELECT strftime(report_date, '%Y-%m') AS month, CAST(sum(daily_new) AS BIGINT) AS new_cases
    FROM panel GROUP BY 1
)"""


def with_snapshot(body: str) -> str:
    """A query over the panel plus its latest-day tables (``snap``, ``figures``, ``dist``, ``daily``, ``monthly``)."""
    return f"WITH {CELLS},{PANEL},{SNAPSHOT}\n{body}"


CLEAN_PANEL_SQL = with_panel("SELECT * FROM panel")

REJECTED_REPORT_ROWS_SQL = with_panel("SELECT * EXCLUDE (_ts) FROM cells WHERE _ts IS NULL")

CLEANING_QUALITY_REPORT_SQL = with_panel(
    f"""
SELECT source_file,
       count(*) AS rows_read,
       count(*) FILTER (WHERE _ts IS NULL) AS dropped_bad_date,
       count(*) FILTER (WHERE _ts IS NOT NULL AND nullif(district, '') IS NULL) AS null_district,
       count(*) FILTER (WHERE _ts IS NOT NULL AND ({count_sql('new_cases')}) IS NULL) AS filled_new,
       count(*) FILTER (WHERE _ts IS NOT NULL AND ({count_sql('cumulative_cases')}) IS NULL) AS filled_cumulative,
       count(*) FILTER (WHERE _ts IS NOT NULL AND ({count_sql('active_cases')}) IS NULL) AS filled_active,
       count(*) FILTER (WHERE _ts IS NOT NULL AND coalesce({count_sql('new_cases')}, 0) < 0) AS negative_new,
       count(*) FILTER (WHERE _ts IS NOT NULL AND nullif(risk_level, '') IS NULL) AS blank_risk
FROM cells GROUP BY source_file"""
)

DAILY_TREND_SQL = with_snapshot("SELECT * FROM daily ORDER BY report_date")

DAILY_TREND_INSTANT_SQL = with_panel(
    """
SELECT report_ts, CAST(sum(daily_new) AS BIGINT) AS daily_new, CAST(sum(cumulative) AS BIGINT) AS cumulative
FROM panel_ts GROUP BY report_ts ORDER BY report_ts"""
)

MONTHLY_NEW_SQL = with_snapshot("SELECT * FROM monthly ORDER BY month")

RAW_DAILY_TREND_SQL = f"""
WITH g AS (
    SELECT report_date AS raw_date,
           coalesce(sum({measure_sql('new_cases')}), 0.0) AS daily_new,
           coalesce(sum({measure_sql('cumulative_cases')}), 0.0) AS cumulative
    FROM case_reports GROUP BY report_date
)
SELECT raw_date, CAST({report_ts_sql('raw_date')} AS TIMESTAMP) AS report_ts,
       CAST(daily_new AS DOUBLE) AS daily_new, CAST(cumulative AS DOUBLE) AS cumulative
FROM g WHERE {report_ts_sql('raw_date')} IS NOT NULL
ORDER BY report_ts, raw_date"""

DATE_RANGE_SQL = with_panel(
    "SELECT min(report_date) AS date_start, max(report_date) AS date_end FROM panel HAVING count(*) > 0"
)

LATEST_TOTALS_SQL = with_snapshot(
    """
SELECT daily_new AS latest_daily_new, cumulative AS latest_cumulative
FROM daily WHERE report_date = (SELECT max(report_date) FROM daily)"""
)

LATEST_MONTH_SQL = with_snapshot(
    """
SELECT coalesce(max(month), '') AS latest_month,
       coalesce(CAST(arg_max(new_cases, month) AS BIGINT), 0) AS latest_month_new
FROM monthly"""
)

LATEST_DATE_SQL = with_panel("SELECT max(report_date) AS latest_date FROM panel")

LATEST_SNAPSHOT_SQL = with_snapshot("SELECT * FROM snap")

LATEST_SNAPSHOT_INSTANT_SQL = with_panel(
    """
SELECT report_ts, district, daily_new, cumulative, active, risk_level
FROM panel_ts WHERE report_ts = (SELECT max(report_ts) FROM panel_ts)"""
)

DISTRICT_CUMULATIVE_SQL = with_snapshot(
    "SELECT district, cumulative FROM figures ORDER BY cumulative DESC, district"
)

DISTRICT_DAILY_SQL = with_snapshot("SELECT district, daily_new FROM figures ORDER BY daily_new DESC, district")

DISTRICT_ACTIVE_SQL = with_snapshot("SELECT district, active FROM figures ORDER BY active DESC, district")

DISTRICT_LATEST_SUMMARY_SQL = with_snapshot("SELECT district, cumulative, daily_new, active FROM figures")

TOP_CUMULATIVE_SQL = with_snapshot(
    """
SELECT CAST(row_number() OVER (ORDER BY cumulative DESC, district) AS INTEGER) AS rank, district, cumulative
FROM figures ORDER BY rank LIMIT 10"""
)

TOP_DAILY_SQL = with_snapshot(
    """
SELECT CAST(row_number() OVER (ORDER BY daily_new DESC, district) AS INTEGER) AS rank, district, daily_new
FROM figures ORDER BY rank LIMIT 12"""
)

ACTIVE_TOTAL_SQL = with_snapshot("SELECT CAST(coalesce(sum(active), 0) AS BIGINT) AS active_total FROM figures")

ACTIVE_LEADER_SQL = with_snapshot(
    """
SELECT coalesce(first(district ORDER BY active DESC, district), '') AS active_top_district,
       coalesce(max(active), 0) AS active_top_value
FROM figures"""
)

CUMULATIVE_LEADER_SQL = with_snapshot(
    """
SELECT coalesce(first(district ORDER BY cumulative DESC, district), '') AS cum_top_district,
       coalesce(max(cumulative), 0) AS cum_top_value
FROM figures"""
)

RISK_DISTRIBUTION_SQL = with_snapshot("SELECT level, count FROM dist ORDER BY level")

RISK_SHARES_SQL = with_snapshot(
    "SELECT level, count, 100.0 * count / (SELECT sum(count) FROM dist) AS pct FROM dist ORDER BY level"
)

_DOMINANT = """
dom AS (
    SELECT coalesce(first(level ORDER BY count DESC, level), '') AS risk_main_level,
           CASE WHEN sum(count) > 0
                THEN CAST(printf('%.1f', 100.0 * max(count) / sum(count)) AS DOUBLE) ELSE 0.0 END
               AS risk_main_pct
    FROM dist
)"""

_OVERVIEW_BODY = f""",{_DOMINANT},
ov AS (
    SELECT (SELECT min(report_date) FROM daily) AS date_start,
           (SELECT max(report_date) FROM daily) AS date_end,
           (SELECT max(report_date) FROM daily) AS latest_date,
           (SELECT daily_new FROM daily ORDER BY report_date DESC LIMIT 1) AS latest_daily_new,
           (SELECT cumulative FROM daily ORDER BY report_date DESC LIMIT 1) AS latest_cumulative,
           (SELECT CAST(coalesce(sum(active), 0) AS BIGINT) FROM figures) AS active_total,
           (SELECT coalesce(first(district ORDER BY active DESC, district), '') FROM figures)
               AS active_top_district,
           (SELECT coalesce(max(active), 0) FROM figures) AS active_top_value,
           (SELECT coalesce(first(district ORDER BY cumulative DESC, district), '') FROM figures)
               AS cum_top_district,
           (SELECT coalesce(max(cumulative), 0) FROM figures) AS cum_top_value,
           (SELECT coalesce(max(month), '') FROM monthly) AS latest_month,
           (SELECT coalesce(CAST(arg_max(new_cases, month) AS BIGINT), 0) FROM monthly) AS latest_month_new,
           (SELECT risk_main_level FROM dom) AS risk_main_level,
           (SELECT risk_main_pct FROM dom) AS risk_main_pct
)"""


def overview_sql(panel_source: str = "") -> str:
    """The KPI record; ``panel_source`` may replace the ``panel`` CTE body."""
    head = f"WITH {CELLS},{PANEL}"
    if panel_source:
        head = f"WITH panel AS (SELECT * FROM ({panel_source}))"
    return f"{head},{SNAPSHOT}{_OVERVIEW_BODY}\nSELECT * FROM ov WHERE latest_date IS NOT NULL"


OVERVIEW_SQL = overview_sql()

DOMINANT_RISK_SQL = f"WITH {CELLS},{PANEL},{SNAPSHOT},{_DOMINANT}\nSELECT * FROM dom"

OVERVIEW_PAYLOAD_SQL = f"""
WITH o AS ({OVERVIEW_SQL})
SELECT {{'start': strftime(date_start, '%Y-%m-%d'), 'end': strftime(date_end, '%Y-%m-%d')}} AS date_range,
       strftime(latest_date, '%Y-%m-%d') AS latest_date,
       * EXCLUDE (date_start, date_end, latest_date)
FROM o"""


def _fmt(c: str) -> str:
    return f"coalesce(format('{{:,}}', {c}), '—')"


def _label(c: str) -> str:
    return f"coalesce(nullif({c}, ''), '—')"


KPI_CAPTIONS_SQL = f"""
WITH o AS ({OVERVIEW_SQL})
SELECT {_fmt('latest_cumulative')} AS latest_cumulative,
       {_fmt('latest_daily_new')} AS latest_daily_new,
       {_fmt('active_total')} AS active_total,
       {_label('active_top_district')} AS active_top_district,
       {_fmt('active_top_value')} AS active_top_value,
       {_label('latest_month')} AS latest_month,
       {_fmt('latest_month_new')} AS latest_month_new,
       {_label('cum_top_district')} AS cum_top_district,
       {_fmt('cum_top_value')} AS cum_top_value,
       {_label("strftime(latest_date, '%Y-%m-%d')")} AS latest_date,
       strftime(date_start, '%Y-%m-%d') || ' ~ ' || strftime(date_end, '%Y-%m-%d') AS range_text,
       CASE WHEN coalesce(risk_main_level, '') = '' THEN '—'
            ELSE risk_main_level || '，' || regexp_replace(CAST(risk_main_pct AS VARCHAR), '\\.0$', '') || '%'
       END AS risk_text
FROM o"""

TREND_PAYLOAD_SQL = with_snapshot(
    """
SELECT coalesce(list(strftime(report_date, '%Y-%m-%d') ORDER BY report_date), []) AS dates,
       coalesce(list(daily_new ORDER BY report_date), []) AS daily_new,
       coalesce(list(cumulative ORDER BY report_date), []) AS cumulative
FROM daily"""
)

MONTHLY_PAYLOAD_SQL = with_snapshot(
    """
SELECT coalesce(list(month ORDER BY month), []) AS months, coalesce(list(new_cases ORDER BY month), []) AS values
FROM monthly"""
)

RISK_DISTRIBUTION_PAYLOAD_SQL = with_snapshot(
    """
SELECT coalesce(list(level ORDER BY level), []) AS levels, coalesce(list(count ORDER BY level), []) AS values
FROM dist"""
)

DISTRICT_ACTIVE_PAYLOAD_SQL = with_snapshot(
    """
SELECT strftime((SELECT max(report_date) FROM panel), '%Y-%m-%d') AS stat_date,
       coalesce(list(district ORDER BY active DESC, district), []) AS districts,
       coalesce(list(active ORDER BY active DESC, district), []) AS values
FROM figures
HAVING (SELECT count(*) FROM panel) > 0"""
)

DISTRICT_CUMULATIVE_TOP_PAYLOAD_SQL = f"""
WITH t AS ({TOP_CUMULATIVE_SQL})
SELECT coalesce(list(district ORDER BY rank), []) AS districts, coalesce(list(cumulative ORDER BY rank), []) AS values
FROM t"""

DISTRICT_DAILY_LATEST_PAYLOAD_SQL = f"""
WITH t AS ({TOP_DAILY_SQL})
SELECT coalesce(list(district ORDER BY rank), []) AS districts, coalesce(list(daily_new ORDER BY rank), []) AS values
FROM t"""

HEAT_SCALE_SQL = with_snapshot(
    """
SELECT district, active,
       CAST((SELECT CASE WHEN max(active) > 0 THEN max(active) ELSE 1 END FROM figures) AS BIGINT) AS scale_max,
       CAST(greatest(active, 0) AS DOUBLE)
           / (SELECT CASE WHEN max(active) > 0 THEN max(active) ELSE 1 END FROM figures) AS intensity
FROM figures"""
)

# Corrections, jobs and streams over the same panel.

VERSIONED = """
versioned AS (
    SELECT report_date, district, daily_new, cumulative, active, risk_level, source_file, sheet_row, loaded_at
    FROM panel_ts WHERE district IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY report_date, district
        ORDER BY loaded_at DESC, source_file DESC, sheet_row DESC,
                 daily_new DESC, cumulative DESC, active DESC, risk_level DESC) = 1
)"""

PANEL_UPSERT_LATEST_SQL = f"WITH {CELLS},{PANEL},{VERSIONED}\nSELECT * FROM versioned"

UPSERTED_OVERVIEW_SQL = overview_sql(
    f"WITH {CELLS},{PANEL},{VERSIONED}\n"
    "SELECT report_date, district, daily_new, cumulative, active, risk_level FROM versioned"
)

DUPLICATE_REPORT_KEYS_SQL = with_panel(
    """
SELECT report_date, district, count(*) AS rows,
       count(DISTINCT [CAST(daily_new AS VARCHAR), CAST(cumulative AS VARCHAR), CAST(active AS VARCHAR), risk_level])
           AS distinct_rows,
       min(cumulative) AS min_cumulative, max(cumulative) AS max_cumulative,
       CAST(sum(daily_new) AS BIGINT) AS sum_daily_new
FROM panel WHERE district IS NOT NULL
GROUP BY report_date, district HAVING count(*) >= 2"""
)

INCREMENTAL_PANEL_REFRESH_SQL = with_panel(
    "SELECT source_file, report_date, district, daily_new, cumulative, active, risk_level FROM panel_ts"
)

STREAM_CLEAN_PANEL_SINK_SQL = with_panel(
    "SELECT source_file, sheet_row, report_date, district, daily_new, cumulative, active, risk_level FROM panel_ts"
)

PANEL_ROLLUP_SQL = with_panel(
    """
SELECT report_date, district, risk_level, count(*) AS rows,
       CAST(sum(daily_new) AS BIGINT) AS daily_new, CAST(sum(cumulative) AS BIGINT) AS cumulative,
       max(cumulative) AS max_cumulative, max(active) AS max_active
FROM panel GROUP BY report_date, district, risk_level"""
)

DISTRICTS_MISSING_LATEST_SQL = with_panel(
    """
SELECT district, max(report_date) AS last_report_date,
       CAST(datediff('day', max(report_date), (SELECT max(report_date) FROM panel)) AS INTEGER) AS days_behind
FROM panel WHERE district IS NOT NULL
GROUP BY district HAVING max(report_date) < (SELECT max(report_date) FROM panel)
ORDER BY days_behind DESC, district"""
)

DISTRICT_WEEKLY_TREND_SQL = with_panel(
    """
, days AS (
    SELECT report_date, district, CAST(sum(daily_new) AS BIGINT) AS daily_new
    FROM panel WHERE district IS NOT NULL GROUP BY ALL
),
weeks AS (
    SELECT d.report_date, d.district, d.daily_new,
           CAST(sum(e.daily_new) FILTER (WHERE e.report_date > d.report_date - 7) AS BIGINT) AS new_7d,
           CAST(coalesce(sum(e.daily_new) FILTER (WHERE e.report_date <= d.report_date - 7), 0) AS BIGINT)
               AS previous_7d
    FROM days d JOIN days e
      ON d.district = e.district AND e.report_date BETWEEN d.report_date - 13 AND d.report_date
    GROUP BY ALL
)
SELECT *, CASE WHEN previous_7d > 0 THEN 100.0::DOUBLE * (new_7d - previous_7d) / previous_7d END AS change_pct
FROM weeks"""
)

TREND_REVISION_HISTORY_SQL = with_panel(
    """
, loads AS (
    SELECT DISTINCT report_date, CAST(loaded_at AS DATE) AS loaded_on FROM panel_ts WHERE district IS NOT NULL
),
known AS (
    SELECT l.loaded_on, p.* FROM loads l JOIN panel_ts p
      ON p.report_date = l.report_date AND CAST(p.loaded_at AS DATE) <= l.loaded_on
    WHERE p.district IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY l.report_date, l.loaded_on, p.district
        ORDER BY loaded_at DESC, source_file DESC, sheet_row DESC,
                 daily_new DESC, cumulative DESC, active DESC, risk_level DESC) = 1
)
SELECT report_date, loaded_on, count(*) AS districts, CAST(sum(daily_new) AS BIGINT) AS daily_new,
       CAST(sum(cumulative) AS BIGINT) AS cumulative
FROM known GROUP BY report_date, loaded_on"""
)
