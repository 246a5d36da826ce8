"""Brute-force SQL statements of what the queries return, for checking them with DuckDB.

They share no grid logic with the Spark plans: points are parsed by the same line rules in
DuckDB's own functions and joined by the bare distance test, with only a loose x-band prefilter
(|dx| <= 2 eps, implied by the distance test) so the engine can use a range join. Views named
rail_lines, landmark_lines, landmark_changes, run_requests and regions must exist.
"""

from __future__ import annotations


def _parse(table: str) -> str:
    return f"""
    SELECT src_file, line_no, region, line,
           f[1] AS id, f[2] AS xt, f[3] AS yt, len(f) AS nf
    FROM (SELECT *, list_transform(
                      string_split(regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), chr(9)),
                      lambda t: regexp_replace(t, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS f
          FROM {table})"""


def _classify(table: str) -> str:
    num = "(regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') " \
          "OR regexp_full_match({t}, '(?i)[+-]?(nan|inf|infinity)'))"
    val = "TRY_CAST(regexp_replace({t}, '[dDfF]$', '') AS DOUBLE)"
    return f"""
    SELECT src_file, line_no, region, line, id,
           {val.format(t='xt')} AS x, {val.format(t='yt')} AS y,
           CASE WHEN line IS NULL OR nf < 3 THEN 'missing_columns'
                WHEN id = '' OR xt = '' OR yt = '' THEN 'empty_field'
                WHEN NOT {num.format(t='xt')} OR NOT {num.format(t='yt')} THEN 'bad_number'
                WHEN regexp_full_match(xt, '(?i)[+-]?(nan|inf|infinity)')
                  OR regexp_full_match(yt, '(?i)[+-]?(nan|inf|infinity)')
                  OR {val.format(t='xt')} IS NULL OR {val.format(t='yt')} IS NULL
                  OR NOT isfinite({val.format(t='xt')}) OR NOT isfinite({val.format(t='yt')}) THEN 'non_finite'
           END AS reason
    FROM ({_parse(table)})"""


# Parsed lines of both tables with a reason (null when kept), and the kept points R and S.
PARSED = f"""
WITH r_parsed AS ({_classify('rail_lines')}),
     s_parsed AS ({_classify('landmark_lines')}),
     r AS (SELECT src_file, line_no, region, id, x, y FROM r_parsed WHERE reason IS NULL),
     s AS (SELECT src_file, line_no, region, id, x, y FROM s_parsed WHERE reason IS NULL)
"""


def matches(eps: str, left: str = "r", right: str = "s") -> str:
    """Row combinations within eps (eps given as a DOUBLE literal such as 3e-3)."""
    return f"""
    SELECT a.src_file AS r_src_file, a.line_no AS r_line_no, a.region AS r_region, a.id AS r_id,
           b.src_file AS s_src_file, b.line_no AS s_line_no, b.region AS s_region, b.id AS s_id,
           sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
    FROM {left} a JOIN {right} b
      ON b.x BETWEEN a.x - 2 * {eps} AND a.x + 2 * {eps}
     AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= {eps}"""


READ_RAIL_POINTS_SQL = PARSED + "SELECT * FROM r"
READ_LANDMARK_POINTS_SQL = PARSED + "SELECT * FROM s"
REJECTED_LINES_SQL = PARSED + """
SELECT 'R' AS side, src_file, line_no, line, reason FROM r_parsed WHERE reason IS NOT NULL
UNION ALL
SELECT 'S', src_file, line_no, line, reason FROM s_parsed WHERE reason IS NOT NULL"""

DISTANCE_JOIN_PAIRS_SQL = PARSED + f"SELECT DISTINCT r_id, s_id FROM ({matches('3e-3')})"
DISTANCE_JOIN_ROW_PAIRS_SQL = PARSED + f"""
SELECT r_src_file, r_line_no, s_src_file, s_line_no, r_id, s_id FROM ({matches('3e-3')})"""
PAIR_COUNT_SQL = PARSED + f"SELECT count(*) AS pair_count FROM (SELECT DISTINCT r_id, s_id FROM ({matches('3e-3')}))"
PAIR_COUNT_UNIQUE_IDS_SQL = """
SELECT count(*) AS pair_count FROM rail_nodes a JOIN landmark_sites b ON b.x BETWEEN a.x - 6e-3 AND a.x + 6e-3
AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 3e-3"""
GROUND_DISTANCE_PAIRS_SQL = PARSED + """
, turns AS (SELECT * FROM s CROSS JOIN (VALUES (0), (360), (-360), (720), (-720)) AS t(turn)),
  met AS (SELECT a.id AS r_id, b.id AS s_id, 2 * 6371008.8 * asin(sqrt(sin(radians(a.y - b.y) / 2) ** 2
                 + cos(radians(a.y)) * cos(radians(b.y)) * sin(radians(a.x - b.x) / 2) ** 2)) AS d
          FROM r a JOIN turns b ON b.y BETWEEN a.y - 0.003 AND a.y + 0.003
           AND (abs(a.y) > 80 OR abs(a.x - b.x - turn) < 0.02)
          WHERE abs(a.y) <= 90 AND abs(b.y) <= 90 AND abs(a.x) <= 540 AND abs(b.x) <= 540)
SELECT r_id, s_id, CASE WHEN min(d) < 0.001 THEN 0 ELSE min(d) END AS distance_m FROM met WHERE d <= 300 GROUP BY r_id, s_id"""
PAIR_COUNT_ROWS_SQL = PARSED + f"SELECT count(*) AS pair_count FROM ({matches('3e-3')})"
NEIGHBOR_COUNTS_SQL = PARSED + f"""
SELECT r_id, count(DISTINCT s_id) AS neighbor_count FROM ({matches('3e-3')}) GROUP BY r_id"""
DENSE_POINTS_SQL = PARSED + f"""
SELECT r_id, count(DISTINCT s_id) AS neighbor_count FROM ({matches('3e-3')}) GROUP BY r_id
HAVING count(DISTINCT s_id) > 100"""
DENSE_POINTS_ROWS_SQL = PARSED + f"""
SELECT r_id, count(*) AS neighbor_count FROM ({matches('3e-3')}) GROUP BY r_id HAVING count(*) > 100"""


def _pairs(eps: str, left: str = "r", right: str = "s") -> str:
    """Distinct id pairs with their smallest row-combination distance."""
    return f"SELECT r_id, s_id, min(distance) AS distance FROM ({matches(eps, left, right)}) GROUP BY r_id, s_id"


def _counts(eps: str) -> str:
    return f"SELECT r_id, count(*) AS neighbor_count FROM ({_pairs(eps)}) GROUP BY r_id"


READ_POINTS_MIXED_SEP_SQL = f"""
WITH parsed AS (
  SELECT src_file, line_no, region, line, f[1] AS id, f[2] AS xt, f[3] AS yt, len(f) AS nf
  FROM (SELECT *, list_transform(
                    string_split(st, CASE WHEN contains(st, chr(9)) THEN chr(9) ELSE ',' END),
                    lambda t: regexp_replace(t, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS f
        FROM (SELECT *, regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS st FROM rail_lines))
), typed AS (
  SELECT *, TRY_CAST(regexp_replace(xt, '[dDfF]$', '') AS DOUBLE) AS x,
            TRY_CAST(regexp_replace(yt, '[dDfF]$', '') AS DOUBLE) AS y
  FROM parsed
  WHERE nf >= 3 AND id <> '' AND xt <> '' AND yt <> ''
    AND regexp_full_match(xt, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?')
    AND regexp_full_match(yt, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?')
)
SELECT src_file, line_no, region, id, x, y FROM typed WHERE isfinite(x) AND isfinite(y)"""

PAIR_DISTANCES_SQL = PARSED + _pairs("12e-3")
REVERSE_NEIGHBOR_COUNTS_SQL = PARSED + f"""
SELECT s_id, count(*) AS neighbor_count FROM ({_pairs('6e-3')}) GROUP BY s_id"""
LANDMARKS_NEAR_RAIL_SQL = PARSED + f"SELECT DISTINCT s_id FROM ({_pairs('3e-3')})"
LANDMARKS_FAR_FROM_RAIL_SQL = PARSED + f"""
SELECT DISTINCT id AS s_id FROM s WHERE id NOT IN (SELECT s_id FROM ({_pairs('12e-3')}))"""
NEAREST_RAIL_WITHIN_EPS_SQL = PARSED + f"""
SELECT s_id, r_id, distance FROM (
  SELECT s_id, r_id, distance, row_number() OVER (PARTITION BY s_id ORDER BY distance, r_id) AS rn
  FROM ({_pairs('12e-3')})) WHERE rn = 1"""
PAIR_COUNT_BY_REGION_SQL = PARSED + f"""
SELECT r_region AS region, count(DISTINCT (r_id, s_id)) AS pair_count FROM ({matches('3e-3')}) GROUP BY r_region"""
CROSS_REGION_PAIRS_SQL = PARSED + f"""
SELECT r_region, s_region, count(DISTINCT (r_id, s_id)) AS pair_count FROM ({matches('12e-3')})
WHERE r_region <> s_region GROUP BY r_region, s_region"""
NEIGHBOR_COUNT_HISTOGRAM_SQL = PARSED + f"""
SELECT neighbor_count, count(*) AS ids FROM ({_counts('6e-3')}) GROUP BY neighbor_count"""
TOP_DENSE_POINTS_SQL = PARSED + f"""
SELECT CAST(row_number() OVER (ORDER BY neighbor_count DESC, r_id) AS INTEGER) AS rank, r_id, neighbor_count
FROM ({_counts('6e-3')}) ORDER BY neighbor_count DESC, r_id LIMIT 100"""
DENSE_POINTS_BY_REGION_SQL = PARSED + f"""
, dense AS (SELECT r_id FROM ({_counts('6e-3')}) WHERE neighbor_count > 100)
SELECT region, count(DISTINCT CASE WHEN id IN (SELECT r_id FROM dense) THEN id END) AS dense_ids,
       count(DISTINCT id) AS r_ids
FROM r GROUP BY region"""
LANDMARK_COVERAGE_BY_REGION_SQL = PARSED + f"""
, near AS (SELECT s_region AS region, count(DISTINCT s_id) AS near FROM ({matches('3e-3')}) GROUP BY s_region),
  total AS (SELECT region, count(DISTINCT id) AS landmarks FROM s GROUP BY region)
SELECT t.region, t.landmarks, coalesce(n.near, 0) AS near, coalesce(n.near, 0) / t.landmarks AS share
FROM total t LEFT JOIN near n USING (region)"""
RAIL_SELF_PAIR_COUNT_SQL = PARSED + f"""
SELECT count(*) AS pair_count FROM (SELECT DISTINCT r_id, s_id FROM ({matches('3e-3', 'r', 'r')}))"""
LANDMARK_SELF_NEIGHBOR_COUNTS_SQL = PARSED + f"""
SELECT r_id AS id, count(DISTINCT s_id) AS neighbor_count FROM ({matches('3e-3', 's', 's')}) GROUP BY r_id"""

PAIR_COUNT_SWEEP_SQL = PARSED + f"""
, pairs AS ({_pairs('12e-3')}),
  settings AS (SELECT i::DOUBLE / 1000::DOUBLE AS epsilon FROM range(1, 13) t(i))
SELECT epsilon, (SELECT count(*) FROM pairs WHERE distance <= epsilon) AS pair_count FROM settings"""
DENSE_POINT_COUNT_GRID_SQL = PARSED + f"""
, pairs AS ({_pairs('12e-3')}),
  settings AS (SELECT e AS epsilon, k FROM (VALUES (3e-3), (6e-3), (8e-3), (12e-3)) a(e),
                                            (VALUES (10), (100), (200)) b(k)),
  per_id AS (SELECT epsilon, k, r_id, count(*) AS n FROM settings JOIN pairs ON distance <= epsilon
             GROUP BY epsilon, k, r_id)
SELECT st.epsilon, st.k::BIGINT AS k, count(p.r_id) FILTER (WHERE p.n > st.k) AS record_count
FROM settings st LEFT JOIN per_id p ON p.epsilon = st.epsilon AND p.k = st.k
GROUP BY st.epsilon, st.k"""
PAIR_DISTANCE_HISTOGRAM_SQL = PARSED + f"""
, pairs AS ({_pairs('12e-3')}),
  bands AS (SELECT i::INTEGER AS band, i::DOUBLE / 1000::DOUBLE AS upper FROM range(1, 13) t(i)),
  placed AS (SELECT p.r_id, p.s_id, min(b.band) AS band FROM pairs p JOIN bands b ON p.distance <= b.upper
             GROUP BY p.r_id, p.s_id)
SELECT b.band, b.upper, count(pl.band) AS pairs FROM bands b LEFT JOIN placed pl USING (band)
GROUP BY b.band, b.upper"""
EPS_FOR_TARGET_PAIRS_SQL = PARSED + f"""
, pairs AS ({_pairs('12e-3')}),
  steps AS (SELECT i::DOUBLE / 10000::DOUBLE AS epsilon FROM range(1, 121) t(i)),
  counted AS (SELECT epsilon, (SELECT count(*) FROM pairs WHERE distance <= epsilon) AS pair_count FROM steps),
  goal AS (SELECT count(DISTINCT id) AS target FROM r),
  hit AS (SELECT min(epsilon) AS epsilon FROM counted, goal WHERE pair_count >= target)
SELECT hit.epsilon, coalesce((SELECT pair_count FROM counted c WHERE c.epsilon = hit.epsilon),
                             (SELECT max(pair_count) FROM counted)) AS pair_count
FROM hit"""
PAIR_COUNT_POWER_LAW_SQL = PAIR_COUNT_SWEEP_SQL.replace(
    "SELECT epsilon, (SELECT count(*) FROM pairs WHERE distance <= epsilon) AS pair_count FROM settings",
    """, sweep AS (SELECT epsilon, (SELECT count(*) FROM pairs WHERE distance <= epsilon) AS pair_count FROM settings),
  used AS (SELECT ln(epsilon) AS lx, ln(pair_count) AS ly FROM sweep WHERE pair_count > 0)
SELECT regr_slope(ly, lx) AS exponent, exp(regr_intercept(ly, lx)) AS coefficient, count(*) AS points FROM used""",
)

CELL_OCCUPANCY_SQL = PARSED + """
, cells AS (SELECT floor(x / (3e-3 / sqrt(2.0)))::BIGINT AS cx, floor(y / (3e-3 / sqrt(2.0)))::BIGINT AS cy, 1 AS is_r FROM r
            UNION ALL
            SELECT floor(x / (3e-3 / sqrt(2.0)))::BIGINT, floor(y / (3e-3 / sqrt(2.0)))::BIGINT, 0 FROM s)
SELECT cx, cy, sum(is_r)::BIGINT AS r_points, sum(1 - is_r)::BIGINT AS s_points FROM cells GROUP BY cx, cy"""
HOT_CELLS_SQL = PARSED + """
, rc AS (SELECT floor(x / 3e-3)::BIGINT AS cx, floor(y / 3e-3)::BIGINT AS cy, count(*) AS r_points FROM r GROUP BY ALL),
  sc AS (SELECT floor(x / 3e-3)::BIGINT AS cx, floor(y / 3e-3)::BIGINT AS cy, count(*) AS n FROM s GROUP BY ALL),
  scored AS (SELECT rc.cx, rc.cy, rc.r_points, coalesce(sum(sc.n), 0)::BIGINT AS s_points_near
             FROM rc LEFT JOIN sc ON sc.cx BETWEEN rc.cx - 1 AND rc.cx + 1 AND sc.cy BETWEEN rc.cy - 1 AND rc.cy + 1
             GROUP BY rc.cx, rc.cy, rc.r_points)
SELECT CAST(row_number() OVER (ORDER BY r_points * s_points_near DESC, cx, cy) AS INTEGER) AS rank,
       cx, cy, r_points, s_points_near, r_points * s_points_near AS work
FROM scored ORDER BY work DESC, cx, cy LIMIT 20"""
CELL_GROUPS_SQL = PARSED + """
, placed AS (
  SELECT floor(x / (3e-3 / sqrt(2.0)))::BIGINT + dx AS cx, floor(y / (3e-3 / sqrt(2.0)))::BIGINT + dy AS cy, id, is_r
  FROM (SELECT id, x, y, true AS is_r FROM r UNION ALL SELECT id, x, y, false FROM s),
       (VALUES (-1), (0), (1)) a(dx), (VALUES (-1), (0), (1)) b(dy))
SELECT cx, cy,
       list_sort(coalesce(list(id) FILTER (WHERE is_r), [])) AS r_ids,
       list_sort(coalesce(list(id) FILTER (WHERE NOT is_r), [])) AS s_ids
FROM placed GROUP BY cx, cy"""

OUT_OF_RANGE_POINTS_SQL = PARSED + """
SELECT 'R' AS side, src_file, line_no, id, x, y FROM r WHERE abs(x) > 180 OR abs(y) > 90
UNION ALL SELECT 'S', src_file, line_no, id, x, y FROM s WHERE abs(x) > 180 OR abs(y) > 90"""
POINT_LABELS_SQL = PARSED + """
SELECT src_file, line_no, 'Point(' || id || ', ' || printf('%.6f', x) || ', ' || printf('%.6f', y) || ')' AS label FROM r"""
_SIDED = """, pts AS (SELECT 'R' AS side, * FROM r UNION ALL SELECT 'S', * FROM s)"""
REPEATED_IDS_SQL = PARSED + _SIDED + """
SELECT side, id, count(*) AS rows, count(DISTINCT (x, y)) AS positions, count(DISTINCT src_file) AS files
FROM pts GROUP BY side, id HAVING count(*) > 1"""
EXACT_DUPLICATE_LINES_SQL = """
SELECT side, line, count(*) AS copies, count(DISTINCT src_file) AS files
FROM (SELECT 'R' AS side, * FROM rail_lines UNION ALL SELECT 'S', * FROM landmark_lines)
GROUP BY side, line HAVING count(*) > 1"""
DUPLICATE_FILES_SQL = """
WITH lines AS (SELECT 'R' AS side, * FROM rail_lines UNION ALL SELECT 'S', * FROM landmark_lines),
     files AS (SELECT side, src_file, count(*) AS lines, list_sort(list(DISTINCT {'n': line_no, 'l': line})) AS content
               FROM lines GROUP BY side, src_file)
SELECT side, src_file, lines, min(src_file) OVER (PARTITION BY side, content) AS same_as FROM files"""
POINTS_OUTSIDE_REGION_SQL = PARSED + _SIDED + """
SELECT p.side, p.src_file, p.line_no, p.region, p.id, p.x, p.y FROM pts p LEFT JOIN regions g USING (region)
WHERE NOT coalesce(p.x BETWEEN g.min_x AND g.max_x AND p.y BETWEEN g.min_y AND g.max_y, false)"""
SWAPPED_AXIS_POINTS_SQL = PARSED + _SIDED + """
SELECT p.side, p.src_file, p.line_no, p.region, p.id, p.x, p.y FROM pts p JOIN regions g USING (region)
WHERE NOT (p.x BETWEEN g.min_x AND g.max_x AND p.y BETWEEN g.min_y AND g.max_y)
  AND (p.y BETWEEN g.min_x AND g.max_x AND p.x BETWEEN g.min_y AND g.max_y)"""
POINT_REPAIR_JOB_SQL = PARSED + _SIDED + """
, boxed AS (SELECT pts.*, b.region AS box, min_x, min_y, max_x, max_y FROM pts LEFT JOIN regions b USING (region)),
  tried AS (SELECT *, CASE WHEN box IS NULL THEN 'no_box'
                   WHEN x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y THEN 'none'
                   WHEN x - 360 BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y THEN 'down'
                   WHEN x + 360 BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y THEN 'up'
                   WHEN y BETWEEN min_x AND max_x AND x BETWEEN min_y AND max_y THEN 'swapped' ELSE 'failed' END AS way FROM boxed)
SELECT side, src_file, line_no, region, id, CASE way WHEN 'down' THEN x - 360 WHEN 'up' THEN x + 360 WHEN 'swapped' THEN y ELSE x END AS x,
       CASE way WHEN 'swapped' THEN x ELSE y END AS y, CASE WHEN way IN ('up', 'down') THEN 'shifted' ELSE way END AS repair FROM tried"""
INPUT_QUALITY_REPORT_SQL = PARSED + """
, lines AS (SELECT 'R' AS side, * FROM r_parsed UNION ALL SELECT 'S', * FROM s_parsed),
  kept AS (SELECT * FROM lines WHERE reason IS NULL),
  multi AS (SELECT side, id FROM kept GROUP BY side, id HAVING count(*) > 1),
  rep AS (SELECT k.side, k.region, count(DISTINCT k.id) AS repeated_ids FROM kept k SEMI JOIN multi m USING (side, id)
          GROUP BY k.side, k.region)
SELECT l.side, l.region, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS kept,
       count(*) FILTER (WHERE reason = 'missing_columns') AS missing_columns,
       count(*) FILTER (WHERE reason = 'empty_field') AS empty_field,
       count(*) FILTER (WHERE reason = 'bad_number') AS bad_number,
       count(*) FILTER (WHERE reason = 'non_finite') AS non_finite,
       count(*) FILTER (WHERE reason IS NULL AND (abs(x) > 180 OR abs(y) > 90)) AS out_of_range,
       coalesce(any_value(rep.repeated_ids), 0) AS repeated_ids
FROM lines l LEFT JOIN rep USING (side, region) GROUP BY l.side, l.region"""

_CSV = "CASE WHEN regexp_matches({c}, '[,\"\\r\\n]') THEN '\"' || replace({c}, '\"', '\"\"') || '\"' ELSE {c} END"
FORMATTED_PAIRS_SQL = PARSED + f"""
SELECT {_CSV.format(c='r_id')} || ',' || {_CSV.format(c='s_id')} AS line FROM ({_pairs('3e-3')})"""
FORMATTED_NEIGHBOR_COUNTS_SQL = PARSED + f"""
SELECT '{{' || r_id || ', ' || neighbor_count || '}}' AS line FROM ({_counts('6e-3')}) WHERE neighbor_count > 200"""
COUNT_SUMMARY_LINE_SQL = PARSED + f"""
SELECT 'Total pairs: ' || count(*) AS line FROM ({_pairs('3e-3')})"""
QUERY_A_JOB_SQL = PAIR_COUNT_SQL
QUERY_B_JOB_SQL = PARSED + f"SELECT r_id, neighbor_count FROM ({_counts('6e-3')}) WHERE neighbor_count > 200"
PAIRS_ROUND_TRIP_SQL = DISTANCE_JOIN_PAIRS_SQL
NEIGHBOR_COUNTS_ROUND_TRIP_SQL = QUERY_B_JOB_SQL
STREAMING_PAIR_COUNT_SQL = PAIR_COUNT_SQL
STREAMING_NEIGHBOR_COUNTS_SQL = NEIGHBOR_COUNTS_SQL
STREAMING_DENSE_POINTS_SQL = QUERY_B_JOB_SQL
EPS_SWEEP_JOB_SQL = PARSED + f"""
, pairs AS ({_pairs('12e-3')})
SELECT e AS epsilon, (SELECT count(*) FROM pairs WHERE distance <= e) AS pair_count
FROM (VALUES (3e-3), (6e-3), (8e-3), (12e-3)) t(e)"""
_SETTINGS4 = "(VALUES (3e-3, 100), (3e-3, 200), (6e-3, 100), (6e-3, 200)) t(e, k)"
EPS_K_SWEEP_JOB_SQL = PARSED + f"""
, pairs AS ({_pairs('6e-3')})
SELECT e AS epsilon, k::BIGINT AS k,
       (SELECT count(*) FROM (SELECT r_id FROM pairs WHERE distance <= e GROUP BY r_id HAVING count(*) > k)) AS record_count
FROM {_SETTINGS4}"""
QUERY_B_RESULTS_BY_SETTING_SQL = PARSED + f"""
, pairs AS ({_pairs('6e-3')})
SELECT e AS epsilon, k::BIGINT AS k, r_id, count(*) AS neighbor_count
FROM {_SETTINGS4} JOIN pairs ON distance <= e GROUP BY e, k, r_id HAVING count(*) > k"""
QUERY_B_CSV_EXPORT_SQL = QUERY_B_RESULTS_BY_SETTING_SQL
LOAD_POINTS_JOB_SQL = PARSED + _SIDED + """
SELECT side, src_file, line_no, region, id, x, y, (abs(x) > 180 OR abs(y) > 90) AS out_of_range FROM pts"""

_DEDUP = """
WITH dedup AS (
  SELECT change_id, e.landmark_id, e.op, e.x, e.y, e.region, e.event_time, e.ingest_time FROM (
    SELECT change_id, min({'ingest_time': ingest_time, 'landmark_id': landmark_id, 'op': op, 'x': x, 'y': y,
                           'region': region, 'event_time': event_time}) AS e
    FROM landmark_changes GROUP BY change_id)),
checked AS (
  SELECT *, CASE WHEN nop IS NULL OR nop NOT IN ('upsert', 'delete') THEN 'bad_op'
                 WHEN nop = 'upsert' AND (x IS NULL OR y IS NULL) THEN 'missing_coordinates'
                 WHEN nop = 'upsert' AND (NOT isfinite(x) OR NOT isfinite(y)) THEN 'non_finite' END AS reason
  FROM (SELECT *, lower(regexp_replace(op, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS nop FROM dedup))
"""
LANDMARK_CHANGES_DEDUP_SQL = _DEDUP + "SELECT change_id, landmark_id, op, x, y, region, event_time, ingest_time FROM dedup"
CHANGE_VALIDATION_SQL = _DEDUP + "SELECT change_id, nop AS op, reason IS NULL AS valid, reason FROM checked"
_STATE = """,
valid AS (SELECT * FROM checked WHERE reason IS NULL),
deciding AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY landmark_id ORDER BY event_time DESC, change_id DESC) AS rn
                            FROM valid) WHERE rn = 1),
state AS (
  SELECT id, x, y, region, NULL::BIGINT AS change_id FROM s WHERE id NOT IN (SELECT landmark_id FROM deciding)
  UNION ALL
  SELECT landmark_id, x, y, region, change_id FROM deciding WHERE nop = 'upsert')
"""
LANDMARK_CURRENT_STATE_SQL = PARSED.replace("WITH ", _DEDUP.strip() + ",\n", 1).replace("\nWITH dedup", "WITH dedup") + _STATE + "SELECT * FROM state"
_HISTORY = _STATE + """,
counted AS (SELECT *, lead(event_time) OVER (PARTITION BY landmark_id ORDER BY event_time) AS following
            FROM (SELECT *, row_number() OVER (PARTITION BY landmark_id, event_time ORDER BY change_id DESC) AS rn FROM valid)
            WHERE rn = 1),
history AS (
  SELECT id, x, y, region, NULL::BIGINT AS change_id, NULL::TIMESTAMPTZ AS valid_from,
         (SELECT min(event_time) FROM counted WHERE landmark_id = id) AS valid_to FROM s
  UNION ALL
  SELECT landmark_id, x, y, region, change_id, event_time, following FROM counted WHERE nop = 'upsert')
"""
_WITH_HISTORY = PARSED.replace("WITH ", _DEDUP.strip() + ",\n", 1).replace("\nWITH dedup", "WITH dedup") + _HISTORY
LANDMARK_HISTORY_SQL = _WITH_HISTORY + "SELECT * FROM history"
PAIR_COUNT_BY_DAY_SQL = _WITH_HISTORY + """,
days AS (SELECT unnest(generate_series(min(event_time)::DATE, max(event_time)::DATE, INTERVAL 1 DAY))::DATE AS day FROM counted),
pairs AS (SELECT a.id AS r_id, b.id AS s_id, valid_from, valid_to FROM r a JOIN history b
          ON b.x BETWEEN a.x - 6e-3 AND a.x + 6e-3 AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 3e-3)
SELECT day, count(DISTINCT (r_id, s_id)) FROM days LEFT JOIN pairs
  ON (valid_from IS NULL OR valid_from < day + INTERVAL 1 DAY) AND (valid_to IS NULL OR valid_to >= day + INTERVAL 1 DAY)
GROUP BY day HAVING day IS NOT NULL"""
DENSE_SPANS_JOB_SQL = _WITH_HISTORY + """,
pairs AS (SELECT DISTINCT a.id AS r_id, b.id AS s_id, coalesce(valid_from, '-infinity') AS f, coalesce(valid_to, 'infinity') AS t
          FROM r a JOIN history b ON b.x BETWEEN a.x - 12e-3 AND a.x + 12e-3
           AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 6e-3),
crowded AS (SELECT * FROM pairs WHERE r_id IN (SELECT r_id FROM pairs GROUP BY r_id HAVING count(DISTINCT s_id) > 100)),
moments AS (SELECT r_id, f AS moment FROM crowded UNION SELECT r_id, t FROM crowded),
counts AS (SELECT m.r_id, moment, count(DISTINCT s_id) AS n FROM moments m LEFT JOIN crowded p
           ON p.r_id = m.r_id AND f <= moment AND moment < t GROUP BY m.r_id, moment),
spans AS (SELECT *, lead(moment) OVER (PARTITION BY r_id ORDER BY moment) AS following,
                 count(*) FILTER (WHERE n <= 100) OVER (PARTITION BY r_id ORDER BY moment) AS span FROM counts)
SELECT r_id, nullif(min(moment), '-infinity') AS dense_from, nullif(max(following), 'infinity') AS dense_to, max(n) AS peak_count
FROM spans WHERE n > 100 GROUP BY r_id, span"""
DENSE_POINTS_AFTER_CHANGES_SQL = (
    PARSED.replace("WITH ", _DEDUP.strip() + ",\n", 1) + _STATE + f"""
, state_rows AS (SELECT NULL::VARCHAR AS src_file, NULL::BIGINT AS line_no, region, id, x, y FROM state)
SELECT r_id, count(DISTINCT s_id) AS neighbor_count FROM ({matches('6e-3', 'r', 'state_rows')})
GROUP BY r_id HAVING count(DISTINCT s_id) > 100"""
)
PAIR_UPKEEP_JOB_SQL = (
    PARSED.replace("WITH ", _DEDUP.strip() + ",\n", 1) + _STATE + f"""
, state_rows AS (SELECT NULL::VARCHAR AS src_file, NULL::BIGINT AS line_no, region, id, x, y FROM state),
  before AS (SELECT DISTINCT r_id, s_id FROM ({matches('3e-3')})),
  after AS (SELECT DISTINCT r_id, s_id FROM ({matches('3e-3', 'r', 'state_rows')}))
SELECT *, 'added' AS change FROM (FROM after EXCEPT FROM before) UNION ALL SELECT *, 'removed' FROM (FROM before EXCEPT FROM after)"""
)
CHANGE_COUNTS_BY_HOUR_SQL = _DEDUP + """
SELECT region, date_trunc('hour', event_time) AS window_start,
       count(*) FILTER (WHERE nop = 'upsert') AS upserts, count(*) FILTER (WHERE nop = 'delete') AS deletes
FROM checked WHERE reason IS NULL GROUP BY region, date_trunc('hour', event_time)"""
STREAMING_CHANGE_COUNTS_BY_HOUR_SQL = CHANGE_COUNTS_BY_HOUR_SQL
LATE_CHANGES_SQL = _DEDUP + """
SELECT change_id, landmark_id, event_time, ingest_time,
       floor((epoch_us(ingest_time) - epoch_us(event_time)) / 1000000)::BIGINT AS delay_seconds
FROM dedup WHERE epoch_us(ingest_time) - epoch_us(event_time) > 3600000000"""

RUN_REQUEST_VALIDATION_SQL = """
WITH parsed AS (
  SELECT request_id, e AS entry,
         list_filter(string_split_regex(regexp_replace(coalesce(args, ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), ' +'),
                     lambda a: a <> '') AS a
  FROM (SELECT *, regexp_replace(entry, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS e FROM run_requests)),
fields AS (
  SELECT *, len(a) AS n,
         CASE WHEN entry = 'query-a' THEN a[4] WHEN entry = 'query-b' THEN a[1] END AS et,
         CASE WHEN entry = 'query-b' THEN a[2] END AS kt,
         CASE WHEN entry = 'query-a' THEN a[3] ELSE a[5] END AS op
  FROM parsed),
typed AS (
  SELECT *, TRY_CAST(regexp_replace(et, '[dDfF]$', '') AS DOUBLE) AS ev, TRY_CAST(kt AS INTEGER) AS kv FROM fields),
checked AS (
  SELECT *, CASE WHEN entry IS NULL OR entry NOT IN ('query-a', 'query-b') THEN 'unknown_entry'
                 WHEN (entry = 'query-a' AND n < 4) OR (entry = 'query-b' AND n < 5) THEN 'missing_arguments'
                 WHEN NOT coalesce(regexp_full_match(et, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?'), false)
                      OR ev IS NULL OR NOT isfinite(ev) OR ev <= 0 THEN 'bad_epsilon'
                 WHEN entry = 'query-b' AND (NOT coalesce(regexp_full_match(kt, '[+-]?[0-9]+'), false) OR kv IS NULL) THEN 'bad_k'
            END AS reason
  FROM typed)
SELECT request_id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN ev END AS epsilon,
       CASE WHEN reason IS NULL AND entry = 'query-b' THEN kv::BIGINT END AS k,
       CASE WHEN reason IS NULL THEN op END AS out_path
FROM checked"""

_REQUEST_CTES = (
    RUN_REQUEST_VALIDATION_SQL.split("SELECT request_id, reason IS NULL AS valid")[0]
    .replace("WITH parsed AS (", ", req_parsed AS (", 1)
    .replace("FROM parsed)", "FROM req_parsed)", 1)
)
RUN_REQUEST_EXECUTION_SQL = PARSED + _REQUEST_CTES + """
, valid AS (SELECT request_id, entry, ev AS epsilon, CASE WHEN entry = 'query-b' THEN kv::BIGINT END AS k
            FROM checked WHERE reason IS NULL),
  reach AS (SELECT max(epsilon) AS e FROM valid),
  pairs AS (SELECT a.id AS r_id, b.id AS s_id,
                   min(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))) AS distance
            FROM r a JOIN s b ON b.x BETWEEN a.x - 2 * (SELECT e FROM reach) AND a.x + 2 * (SELECT e FROM reach)
             AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= (SELECT e FROM reach)
            GROUP BY a.id, b.id)
SELECT request_id, entry, epsilon, k,
       CASE WHEN entry = 'query-a' THEN (SELECT count(*) FROM pairs p WHERE p.distance <= v.epsilon)
            ELSE (SELECT count(*) FROM (SELECT r_id FROM pairs p WHERE p.distance <= v.epsilon
                                        GROUP BY r_id HAVING count(*) > v.k)) END AS result
FROM valid v"""
RUN_RESULTS_UPSERT_SQL = f"""
SELECT entry, epsilon, k, result, request_id FROM (
  SELECT ex.*, row_number() OVER (PARTITION BY ex.entry, ex.epsilon, ex.k
                                  ORDER BY rq.submitted_at DESC, ex.request_id DESC) AS rn
  FROM ({RUN_REQUEST_EXECUTION_SQL}) ex JOIN run_requests rq USING (request_id))
WHERE rn = 1"""


PROTOTYPE_JOB_SQL = """
WITH lines AS (SELECT 'r' AS side, * FROM rail_header_lines UNION ALL SELECT 's', * FROM landmark_header_lines),
     fields AS (SELECT side, string_split(line, chr(9)) AS f FROM lines WHERE line_no > 1 AND regexp_matches(line, '[^\\x00-\\x20]')),
     points AS (SELECT side, f[1] AS id, f[2]::DOUBLE AS x, f[3]::DOUBLE AS y FROM fields),
     pairs AS (SELECT a.id FROM points a JOIN points b ON a.side = 'r' AND b.side = 's'
               AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 0.5)
SELECT 'A' AS query, NULL AS r_id, count(*) AS value FROM pairs
UNION ALL
SELECT 'B', id, count(*) FROM pairs GROUP BY id HAVING count(*) > 10"""
