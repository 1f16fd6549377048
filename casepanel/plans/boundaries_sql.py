"""Reference SQL (DuckDB dialect) for the map queries, used as test oracles.

Over the ``boundary_files`` and ``case_reports`` tables; the latest-day
district figures come from :mod:`casepanel.plans.reports_sql`.
"""

from __future__ import annotations

from casepanel.plans.reports_sql import CELLS, PANEL, SNAPSHOT

FEATURES = """
readable AS (
    SELECT file_id, path, modified_at, body FROM boundary_files
    WHERE json_valid(body) AND coalesce(json_type(body, '$.features') = 'ARRAY', false)
),
feats AS (
    SELECT r.file_id, r.path, r.modified_at, i AS pos,
           json_extract_string(body, '$.features[' || i || '].properties.name') AS district,
           json_extract(body, '$.features[' || i || '].geometry') AS geometry
    FROM readable r, range(CAST(json_array_length(body, '$.features') AS BIGINT)) t(i)
),
shapes AS (
    SELECT district,
           CASE WHEN geometry IS NULL OR json_type(geometry) = 'NULL' THEN NULL ELSE CAST(geometry AS VARCHAR) END
               AS geometry,
           path
    FROM feats WHERE district IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY district ORDER BY modified_at DESC, path DESC, pos DESC) = 1
)"""

SCALE = """
scale AS (
    SELECT district, active,
           CAST((SELECT CASE WHEN max(active) > 0 THEN max(active) ELSE 1 END FROM figures) AS BIGINT) AS scale_max,
           CAST(greatest(active, 0) AS DOUBLE)
               / (SELECT CASE WHEN max(active) > 0 THEN max(active) ELSE 1 END FROM figures) AS intensity
    FROM figures
)"""

READ_BOUNDARIES_SQL = f"WITH {FEATURES}\nSELECT district, geometry, path FROM shapes"

BOUNDARY_FILE_ERRORS_SQL = f"""
WITH {FEATURES},
unnamed AS (SELECT file_id, count(*) AS n FROM feats WHERE district IS NULL GROUP BY file_id)
SELECT file_id, path, CAST(NULL AS BIGINT) AS unnamed_features
FROM boundary_files WHERE file_id NOT IN (SELECT file_id FROM readable)
UNION ALL
SELECT r.file_id, r.path, u.n FROM readable r JOIN unnamed u USING (file_id)"""

BOUNDARY_MAP_SQL = f"""
WITH {CELLS},{PANEL},{SNAPSHOT},{SCALE},{FEATURES}
SELECT s.district, s.geometry, c.active, c.district IS NOT NULL AS has_data, c.scale_max, c.intensity
FROM shapes s LEFT JOIN scale c ON s.district = c.district"""

UNMATCHED_DISTRICTS_SQL = f"""
WITH {CELLS},{PANEL},{SNAPSHOT},{FEATURES}
SELECT district, 'no_shape' AS side FROM figures WHERE district NOT IN (SELECT district FROM shapes)
UNION ALL
SELECT district, 'no_data' AS side FROM shapes WHERE district NOT IN (SELECT district FROM figures)"""

CONFORM_DISTRICT_NAMES_SQL = f"""
WITH {CELLS},{PANEL},{FEATURES},
names AS (
    SELECT district, count(*) AS rows, trim(lower(nfc_normalize(district)), ' ') AS place
    FROM panel WHERE district IS NOT NULL GROUP BY district
),
drawn AS (SELECT trim(lower(nfc_normalize(district)), ' ') AS place, min(district) AS shape FROM shapes GROUP BY 1)
SELECT district,
       coalesce(shape, first_value(district) OVER (PARTITION BY place ORDER BY rows DESC, district)) AS canonical,
       shape IS NOT NULL AS has_shape, rows
FROM names LEFT JOIN drawn USING (place)"""
