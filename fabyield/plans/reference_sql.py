"""Reference SQL for the jobs: the same results stated as plain SQL over the
source tables (registered as views under their table names), used by the
tests to check the Spark jobs against an independent formulation.

Each constant is the shared clean-model prefix (sql/clean_model.sql) plus one
query over its CTEs. Rounding uses the same exact integer formulation as
functions.rounding: round(n / d, k) half away from zero is
sign(n) * ((2 |n| 10^k + d) div 2d) / 10^k.
"""

from __future__ import annotations

from pathlib import Path

CLEAN_MODEL = (Path(__file__).parent / "sql" / "clean_model.sql").read_text()


def _round_ratio(n: str, d: str, k: int = 2) -> str:
    return (
        f"(CASE WHEN ({d}) > 0 THEN CAST(sign({n}) * ((2 * abs(CAST({n} AS HUGEINT)) * {10**k} + ({d}))"
        f" // (2 * CAST({d} AS HUGEINT))) AS DOUBLE) / CAST({10**k} AS DOUBLE) END)"
    )


def _round_pct(p: str, t: str, k: int = 2) -> str:
    return _round_ratio(f"100 * CAST({p} AS HUGEINT)", t, k)


def _round_pct_change(p1: str, t1: str, p0: str, t0: str, k: int = 2) -> str:
    n = f"100 * (CAST({p1} AS HUGEINT) * ({t0}) - CAST({p0} AS HUGEINT) * ({t1}))"
    return _round_ratio(n, f"CAST({t1} AS HUGEINT) * ({t0})", k)


def _mean2(total: str, count: str) -> str:
    return _round_ratio(f"CAST({total} * 100 AS HUGEINT)", f"CAST({count} AS HUGEINT) * 100")


def _pct(p: str, t: str) -> str:
    return f"(CAST({p} AS DOUBLE) * 100.0::DOUBLE / CAST({t} AS DOUBLE))"


def _ratio(p: str, t: str) -> str:
    return f"(CAST({p} AS DOUBLE) / nullif(CAST({t} AS DOUBLE), 0))"


def _snap_round(x: str, k: int = 2, snap: int = 9) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(38,{snap})), {k}) AS DOUBLE)"


def _q(body: str) -> str:
    return CLEAN_MODEL + "\n" + body


STAGED_ROWS_SQL = _q("""SELECT raw_id, export_file, file_line, source_row_number, serial_number, lot_code,
  line_code, product_code, station_code, shift_name, tested_at_text, outcome_text, failure_code,
  cycle_time_seconds_text, measurement_value_text, lower_spec_limit_text, upper_spec_limit_text, operator_code
FROM staged""")

CLEAN_FACT_SQL = _q("SELECT * FROM fact")

QUARANTINE_SQL = _q("""SELECT raw_id, 'Row failed normalization, key resolution, or domain validation' AS rejection_reason
FROM gated WHERE NOT accepted""")

VALIDITY_GATE_SQL = _q("SELECT raw_id, accepted, failed_rules FROM gated")

UNIT_DETAIL_SQL = _q("SELECT * FROM detail")

DERIVED_COLUMNS_SQL = _q("""SELECT test_result_id, test_date, test_year, test_week,
  CAST(date_trunc('week', test_date) AS DATE) AS week_start, pass_count, fail_count, cycle_variance_seconds
FROM detail""")

NORMALIZED_CODES_SQL = _q("""SELECT raw_id, serial_key AS serial_number, lot_key AS lot_code, line_key AS line_code,
  product_key AS product_code, station_key AS station_code, operator_key AS operator_code
FROM typed""")

OUTCOMES_SQL = _q("SELECT raw_id, outcome FROM typed")

BLANKS_SQL = _q("""SELECT raw_id, failure_key AS failure_code,
  nullif(trim(measurement_value_text, ' '), '') AS measurement_value_text,
  nullif(trim(lower_spec_limit_text, ' '), '') AS lower_spec_limit_text,
  nullif(trim(upper_spec_limit_text, ' '), '') AS upper_spec_limit_text
FROM typed""")

CAST_FIELDS_SQL = _q("""SELECT raw_id, srn AS source_row_number, tested_at, cycle AS cycle_time_seconds,
  meas AS measurement_value, lo AS lower_spec_limit, hi AS upper_spec_limit, malformed
FROM resolved""")

FIRST_PER_SERIAL_SQL = _q("SELECT raw_id, serial_key, CAST(dup_rank AS INTEGER) AS dup_rank FROM resolved")

RESOLVED_KEYS_SQL = _q("""SELECT raw_id, lot_r AS lot_code, line_r AS line_code, product_r AS product_code,
  station_r AS station_code, failure_r AS failure_code
FROM resolved""")

CONFORMED_PLANTS_SQL = _q("SELECT * FROM plants")
CONFORMED_LINES_SQL = _q("SELECT * FROM lines")
CONFORMED_PRODUCTS_SQL = _q("SELECT * FROM prods")
CONFORMED_STATIONS_SQL = _q("SELECT * FROM stations")
CONFORMED_FAILURE_MODES_SQL = _q("SELECT * FROM modes")
CONFORMED_LOTS_SQL = _q("SELECT * FROM lots")

DIMENSION_LOAD_SQL = _q("""SELECT dimension, rows_read, rows_kept, rows_read - rows_kept AS rows_dropped FROM (
  SELECT 'plant' AS dimension, (SELECT count(*) FROM plant_sites) AS rows_read, (SELECT count(*) FROM plants) AS rows_kept
  UNION ALL SELECT 'line', (SELECT count(*) FROM production_lines), (SELECT count(*) FROM lines)
  UNION ALL SELECT 'product', (SELECT count(*) FROM products), (SELECT count(*) FROM prods)
  UNION ALL SELECT 'station', (SELECT count(*) FROM test_stations), (SELECT count(*) FROM stations)
  UNION ALL SELECT 'failure_mode', (SELECT count(*) FROM failure_modes), (SELECT count(*) FROM modes)
  UNION ALL SELECT 'lot', (SELECT count(*) FROM production_lots), (SELECT count(*) FROM lots)) counts""")

YIELD_DAILY_SQL = _q(f"""SELECT test_date, plant_code, line_code, product_code,
  count(*) AS tested_units, CAST(sum(pass_count) AS BIGINT) AS passed_units, CAST(sum(fail_count) AS BIGINT) AS failed_units,
  {_round_pct('sum(pass_count)', 'count(*)')} AS first_pass_yield_pct,
  {_mean2('sum(cycle_time_seconds)', 'count(cycle_time_seconds)')} AS avg_cycle_seconds
FROM detail GROUP BY test_date, plant_code, line_code, product_code""")

STATION_PERFORMANCE_SQL = _q(f"""SELECT station_code, station_name, test_type,
  count(*) AS tested_units, CAST(sum(fail_count) AS BIGINT) AS failed_units,
  {_round_pct('sum(pass_count)', 'count(*)')} AS yield_pct,
  {_mean2('sum(cycle_time_seconds)', 'count(cycle_time_seconds)')} AS avg_cycle_seconds,
  {_snap_round('quantile_cont(CAST(cycle_time_seconds AS DOUBLE), 0.95)')} AS p95_cycle_seconds
FROM detail GROUP BY station_code, station_name, test_type""")

_PARETO = """pareto AS (
  SELECT failure_code, failure_category, failure_description, count(*) AS failure_count,
    sum(count(*)) OVER () AS total,
    sum(count(*)) OVER (ORDER BY count(*) DESC, failure_code ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM detail WHERE outcome = 'FAIL' GROUP BY failure_code, failure_category, failure_description)"""

FAILURE_PARETO_SQL = _q(f""", {_PARETO}
SELECT failure_code, failure_category, failure_description, failure_count,
  {_round_pct('failure_count', 'total')} AS failure_pct, {_round_pct('cum', 'total')} AS cumulative_failure_pct
FROM pareto""")

PARETO_CLASS_SQL = _q(f""", {_PARETO}, classed AS (
SELECT failure_code, failure_description, failure_count,
  {_round_pct('failure_count', 'total')} AS failure_pct, {_round_pct('cum', 'total')} AS cumulative_failure_pct
FROM pareto)
SELECT *, CASE WHEN cumulative_failure_pct <= 80 THEN 'Vital few' ELSE 'Remaining' END AS pareto_class FROM classed""")

LINE_DAY_YIELD_SQL = _q(f"""SELECT line_code, test_date, count(*) AS tested_units, CAST(sum(pass_count) AS BIGINT) AS passed_units,
  {_pct('sum(pass_count)', 'count(*)')} AS yield_pct
FROM detail GROUP BY line_code, test_date""")

STATION_WEEK_YIELD_SQL = _q(f"""SELECT station_code, CAST(date_trunc('week', test_date) AS DATE) AS week_start,
  count(*) AS tested_units, CAST(sum(pass_count) AS BIGINT) AS passed_units, {_pct('sum(pass_count)', 'count(*)')} AS yield_pct
FROM detail GROUP BY station_code, CAST(date_trunc('week', test_date) AS DATE)""")

FAILURE_COUNTS_SQL = _q("""SELECT line_code, failure_description, count(*) AS failure_count
FROM detail WHERE outcome = 'FAIL' GROUP BY line_code, failure_description""")

PLANT_LINE_YIELD_SQL = _q(f"""SELECT plant_name, line_name, count(*) AS tested_units, CAST(sum(pass_count) AS BIGINT) AS passed_units,
  {_round_pct('sum(pass_count)', 'count(*)')} AS yield_pct
FROM detail GROUP BY plant_name, line_name ORDER BY yield_pct""")

BELOW_FLEET_SQL = _q(f"""SELECT line_code, {_pct('sum(pass_count)', 'count(*)')} AS line_yield_pct
FROM detail GROUP BY line_code
HAVING CAST(sum(pass_count) AS HUGEINT) * (SELECT count(*) FROM detail)
     < (SELECT sum(pass_count) FROM detail) * CAST(count(*) AS HUGEINT)
ORDER BY line_yield_pct""")

TOP_FAILURES_SQL = _q("""SELECT * FROM (
  SELECT line_code, failure_description, count(*) AS failure_count,
    CAST(rank() OVER (PARTITION BY line_code ORDER BY count(*) DESC) AS INTEGER) AS failure_rank
  FROM detail WHERE outcome = 'FAIL' GROUP BY line_code, failure_description) WHERE failure_rank <= 3""")

_LINE_DAY = """daily AS (SELECT line_code, test_date, count(*) AS t, sum(pass_count) AS p FROM detail GROUP BY line_code, test_date)"""

YIELD_CHANGE_SQL = _q(f""", {_LINE_DAY}, lagged AS (
  SELECT *, lag(p) OVER (PARTITION BY line_code ORDER BY test_date) AS pp,
            lag(t) OVER (PARTITION BY line_code ORDER BY test_date) AS pt FROM daily)
SELECT test_date, line_code, {_round_pct('p', 't')} AS yield_pct, {_round_pct_change('p', 't', 'pp', 'pt')} AS yield_change_pp
FROM lagged""")

ROLLING_YIELD_SQL = _q(f""", {_LINE_DAY}
SELECT test_date, line_code, {_round_pct('p', 't')} AS daily_yield_pct,
  {_snap_round('avg(CAST(p * 100 AS DECIMAL(20,0)) / CAST(t AS DECIMAL(20,0))) OVER (PARTITION BY line_code ORDER BY test_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)', 2, 12)} AS rolling_7_day_yield_pct
FROM daily""")

WORST_WEEK_SQL = _q(f""", weekly AS (
  SELECT station_code, CAST(date_trunc('week', test_date) AS DATE) AS week_start, count(*) AS t, sum(pass_count) AS p
  FROM detail GROUP BY 1, 2),
lagged AS (SELECT *, lag(p) OVER (PARTITION BY station_code ORDER BY week_start) AS pp,
                     lag(t) OVER (PARTITION BY station_code ORDER BY week_start) AS pt FROM weekly),
changes AS (SELECT *, {_round_pct_change('p', 't', 'pp', 'pt', 9)} AS c9 FROM lagged WHERE pt IS NOT NULL),
ranked AS (SELECT *, rank() OVER (PARTITION BY station_code ORDER BY c9) AS r FROM changes)
SELECT week_start, station_code, {_round_pct('p', 't')} AS yield_pct, {_round_pct_change('p', 't', 'pp', 'pt')} AS wow_change_pp
FROM ranked WHERE r = 1""")

_GAP_PARTS = " UNION ALL ".join(
    f"SELECT '{kind}' AS grouping, {col} AS group_value, count(*) AS t, sum(pass_count) AS p FROM detail GROUP BY {col}"
    for kind, col in (("line", "line_code"), ("station", "station_code"), ("product", "product_code"), ("shift", "shift_name"))
)

YIELD_GAP_SQL = _q(f""", grouped AS ({_GAP_PARTS}),
best AS (SELECT *, first_value(p) OVER (PARTITION BY grouping ORDER BY {_pct('p', 't')} DESC) AS bp,
                   first_value(t) OVER (PARTITION BY grouping ORDER BY {_pct('p', 't')} DESC) AS bt FROM grouped)
SELECT grouping, group_value, t AS tested_units, {_round_pct('p', 't')} AS yield_pct,
  {_round_pct_change('bp', 'bt', 'p', 't')} AS gap_to_best_pp
FROM best""")

BEFORE_AFTER_SQL = _q(f""", sides AS (
  SELECT station_code,
    count(*) FILTER (WHERE test_date < DATE '2025-12-10') AS tb,
    count(*) FILTER (WHERE test_date < DATE '2025-12-10' AND outcome = 'PASS') AS pb,
    count(*) FILTER (WHERE test_date >= DATE '2025-12-10') AS ta,
    count(*) FILTER (WHERE test_date >= DATE '2025-12-10' AND outcome = 'PASS') AS pa
  FROM detail GROUP BY station_code)
SELECT station_code, tb AS tested_before, {_round_pct('pb', 'tb')} AS yield_before_pct,
  ta AS tested_after, {_round_pct('pa', 'ta')} AS yield_after_pct, {_round_pct_change('pa', 'ta', 'pb', 'tb')} AS change_pp
FROM sides""")

OUT_OF_SPEC_SQL = _q(f""", spec AS (
  SELECT station_code, product_code,
    count(*) FILTER (WHERE measurement_value IS NOT NULL AND lower_spec_limit IS NOT NULL AND upper_spec_limit IS NOT NULL) AS m,
    count(*) FILTER (WHERE measurement_value IS NOT NULL AND lower_spec_limit IS NOT NULL AND upper_spec_limit IS NOT NULL
                     AND (measurement_value < lower_spec_limit OR measurement_value > upper_spec_limit)) AS o,
    count(*) FILTER (WHERE measurement_value IS NOT NULL AND lower_spec_limit IS NOT NULL AND upper_spec_limit IS NOT NULL
                     AND (measurement_value < lower_spec_limit OR measurement_value > upper_spec_limit) AND outcome = 'PASS') AS po
  FROM detail GROUP BY station_code, product_code)
SELECT station_code, product_code, m AS measured_units, o AS out_of_spec_units, po AS passed_out_of_spec,
  {_round_ratio('100 * CAST(o AS HUGEINT)', 'm')} AS out_of_spec_pct
FROM spec""")

CHANGE_POINT_SQL = _q(f""", daily AS (
  SELECT station_code, test_date, count(*) AS t, sum(pass_count) AS p FROM detail GROUP BY station_code, test_date),
cum AS (
  SELECT station_code, test_date,
    coalesce(sum(t) OVER (PARTITION BY station_code ORDER BY test_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS tb,
    coalesce(sum(p) OVER (PARTITION BY station_code ORDER BY test_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pb,
    sum(t) OVER (PARTITION BY station_code) AS tt, sum(p) OVER (PARTITION BY station_code) AS pt
  FROM daily),
cands AS (
  SELECT *, tt - tb AS ta, pt - pb AS pa FROM cum WHERE tb >= 100 AND tt - tb >= 100),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_code ORDER BY {_round_pct_change('pb', 'tb', 'pa', 'ta', 9)} DESC, test_date) AS r
  FROM cands)
SELECT station_code, test_date AS change_date, {_round_pct('pb', 'tb')} AS yield_before_pct,
  {_round_pct('pa', 'ta')} AS yield_after_pct, {_round_pct_change('pb', 'tb', 'pa', 'ta')} AS drop_pp
FROM ranked WHERE r = 1""")

_MEASURES = {
    "total_tests": "count(*)",
    "passed_units": "CAST(coalesce(sum(pass_count), 0) AS BIGINT)",
    "failed_units": "CAST(coalesce(sum(fail_count), 0) AS BIGINT)",
    "first_pass_yield": _ratio("sum(pass_count)", "count(*)"),
    "defect_rate": _ratio("sum(fail_count)", "count(*)"),
    "average_cycle_time": "(CAST(sum(cycle_time_seconds) AS DOUBLE) / nullif(CAST(count(cycle_time_seconds) AS DOUBLE), 0))",
    "cycle_target_attainment": _ratio("sum(CASE WHEN cycle_time_seconds <= target_cycle_seconds THEN 1 END)", "count(*)"),
}


def _measures(*names: str) -> str:
    return ", ".join(f"{_MEASURES[n]} AS {n}" for n in names)


KPI_CUBE_SQL = _q(f"""SELECT plant_code, product_code, shift_name, {_measures(
    'total_tests', 'passed_units', 'failed_units', 'first_pass_yield', 'defect_rate', 'average_cycle_time',
    'cycle_target_attainment')}
FROM detail GROUP BY CUBE (plant_code, product_code, shift_name)""")

PRODUCT_OPTIONS_SQL = _q("SELECT DISTINCT product_code FROM detail")
PLANT_OPTIONS_SQL = _q("SELECT DISTINCT plant_code FROM detail")
OVERVIEW_KPIS_SQL = _q(f"SELECT {_measures('total_tests', 'first_pass_yield', 'failed_units', 'average_cycle_time')} FROM detail")
FAILURE_KPIS_SQL = _q(f"SELECT {_measures('failed_units', 'defect_rate', 'cycle_target_attainment')} FROM detail")
DAILY_TREND_SQL = _q(f"SELECT test_date, {_measures('first_pass_yield')} FROM detail GROUP BY test_date")
LINE_YIELD_SQL = _q(f"SELECT line_code, {_measures('first_pass_yield')} FROM detail GROUP BY line_code")
STATION_FAILURES_SQL = _q(f"SELECT station_code, {_measures('failed_units')} FROM detail GROUP BY station_code ORDER BY failed_units DESC, station_code")
SHIFT_QUALITY_SQL = _q(f"SELECT shift_name, {_measures('defect_rate', 'cycle_target_attainment')} FROM detail GROUP BY shift_name")
FAILURE_MODE_COUNTS_SQL = _q(f"SELECT failure_description, {_measures('failed_units')} FROM detail GROUP BY failure_description ORDER BY failed_units DESC")
FAILURE_CATEGORY_COUNTS_SQL = _q(f"SELECT failure_category, {_measures('failed_units')} FROM detail GROUP BY failure_category")

FAILURE_HOTSPOTS_SQL = _q(f"""SELECT line_code, station_code, failure_description, {_measures('failed_units')},
  {_ratio('sum(fail_count)', 'count(*)')} AS defect_rate,
  {_ratio('sum(fail_count)', 'sum(count(*)) OVER (PARTITION BY line_code, station_code)')} AS line_station_defect_rate
FROM detail GROUP BY line_code, station_code, failure_description""")

_CAL = """CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter_no, 'Qtr ' || quarter(d) AS quarter_label,
  CAST(month(d) AS INTEGER) AS month_no, monthname(d) AS month_name, CAST(day(d) AS INTEGER) AS day"""

CALENDAR_SQL = _q(f""", bounds AS (SELECT min(year(test_date)) AS lo, max(year(test_date)) AS hi FROM detail),
days AS (SELECT CAST(unnest(generate_series(make_date(lo, 1, 1), make_date(hi, 12, 31), INTERVAL 1 DAY)) AS DATE) AS d FROM bounds WHERE lo IS NOT NULL)
SELECT d AS calendar_date, {_CAL} FROM days""")

DETAIL_CALENDAR_SQL = _q("""SELECT test_result_id, test_date, test_year, CAST(year(test_date) AS INTEGER) AS year,
  'Qtr ' || quarter(test_date) AS quarter_label, monthname(test_date) AS month_name, CAST(day(test_date) AS INTEGER) AS day
FROM detail""")

DATE_ROLLUP_SQL = _q("""SELECT CASE grouping(y, q, m, dd) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'quarter'
    WHEN 7 THEN 'year' ELSE 'total' END AS level,
  y AS year, q AS quarter_no, m AS month_no, dd AS day, count(*) AS total_tests,
  CAST(sum(pass_count) AS BIGINT) AS passed_units, CAST(sum(fail_count) AS BIGINT) AS failed_units,
  CAST(sum(pass_count) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS first_pass_yield
FROM (SELECT CAST(year(test_date) AS INTEGER) AS y, CAST(quarter(test_date) AS INTEGER) AS q,
             CAST(month(test_date) AS INTEGER) AS m, CAST(day(test_date) AS INTEGER) AS dd, pass_count, fail_count FROM detail)
GROUP BY ROLLUP (y, q, m, dd)""")


LINE_STATION_FIGURES_SQL = _q(f"""SELECT line_code, station_code, {_measures(*_MEASURES)}, count(test_result_id) AS test_result_id_count,
  CAST(sum(cycle_time_seconds) AS DOUBLE) AS cycle_time_seconds_sum, CAST(sum(target_cycle_seconds) AS DOUBLE) AS target_cycle_seconds_sum,
  CAST(sum(cycle_variance_seconds) AS DOUBLE) AS cycle_variance_seconds_sum, CAST(sum(measurement_value) AS DOUBLE) AS measurement_value_sum
FROM detail GROUP BY ALL""")

CAPABILITY_SQL = _q("""SELECT station_code, product_code, lower_spec_limit, upper_spec_limit, measured_units, mean_value, stddev_value,
  (hi - lo) / (6 * nullif(stddev_value, 0)) AS cp, least(hi - mean_value, mean_value - lo) / (3 * nullif(stddev_value, 0)) AS cpk
FROM (SELECT station_code, product_code, lower_spec_limit, upper_spec_limit, count(*) AS measured_units,
        CAST(sum(measurement_value) AS DOUBLE) / count(*) AS mean_value, stddev_samp(CAST(measurement_value AS DOUBLE)) AS stddev_value,
        CAST(lower_spec_limit AS DOUBLE) AS lo, CAST(upper_spec_limit AS DOUBLE) AS hi
      FROM detail WHERE measurement_value IS NOT NULL AND lower_spec_limit IS NOT NULL AND upper_spec_limit IS NOT NULL GROUP BY ALL)""")

CONTROL_CHART_SQL = _q("""SELECT station_code, test_date, n AS tested_units, f AS failed_units, f / n AS defect_rate, c AS centre_rate,
  greatest(0, c - w) AS lower_limit, least(1, c + w) AS upper_limit,
  CASE WHEN f / n > c + w + 1e-12 THEN 'high' WHEN f / n < c - w - 1e-12 THEN 'low' ELSE 'none' END AS signal
FROM (SELECT *, 3 * sqrt(c * (1 - c) / n) AS w FROM
  (SELECT station_code, test_date, count(*) AS n, CAST(sum(fail_count) AS BIGINT) AS f,
     sum(sum(fail_count)) OVER (PARTITION BY station_code) / sum(count(*)) OVER (PARTITION BY station_code) AS c
   FROM detail GROUP BY station_code, test_date))""")

LOT_QUALITY_SQL = _q(f""", tops AS (SELECT lot_code, failure_code, row_number() OVER (PARTITION BY lot_code ORDER BY count(*) DESC, failure_code) AS k
  FROM detail WHERE fail_count = 1 GROUP BY lot_code, failure_code),
sums AS (SELECT lot_code, count(*) AS n, CAST(sum(fail_count) AS BIGINT) AS f, min(test_date) AS d0, max(test_date) AS d1 FROM detail GROUP BY lot_code)
SELECT l.lot_code, l.line_code, l.product_code, l.planned_start_date, coalesce(n, 0) AS tested_units, coalesce(f, 0) AS failed_units,
  {_round_pct('n - f', 'n')} AS yield_pct, d0 AS first_test_date, d1 AS last_test_date, t.failure_code AS top_failure_code
FROM lots l LEFT JOIN sums s ON s.lot_code = l.lot_code LEFT JOIN tops t ON t.lot_code = l.lot_code AND t.k = 1""")

OPERATOR_YIELD_SQL = _q(f""", o AS (SELECT operator_code, count(*) AS n, CAST(sum(fail_count) AS BIGINT) AS f FROM detail GROUP BY operator_code),
m AS (SELECT operator_code, failure_code, count(*) AS k FROM detail WHERE fail_count = 1 GROUP BY operator_code, failure_code)
SELECT o.operator_code, n AS tested_units, f AS failed_units, {_round_pct('n - f', 'n')} AS first_pass_yield_pct, failure_code,
  coalesce(k, 0) AS failure_count, {_round_pct('coalesce(k, 0)', 'f')} AS failure_pct
FROM o LEFT JOIN m ON m.operator_code = o.operator_code""")

YIELD_CHANGE_CAUSES_SQL = _q("""
, u AS (SELECT CAST(date_trunc('week', test_date) AS DATE) AS w, pass_count, unnest([
    {'g': 'line', 'v': line_code}, {'g': 'station', 'v': station_code}, {'g': 'product', 'v': product_code}, {'g': 'shift', 'v': shift_name}], recursive := true)
  FROM detail),
t AS (SELECT w, count(*) / 4 AS n, sum(pass_count) / count(*) AS y, lag(w) OVER (ORDER BY w) AS w0 FROM u GROUP BY w),
c AS (SELECT w, g, v, count(*) AS n, sum(pass_count) / count(*) AS y FROM u GROUP BY w, g, v),
k AS (SELECT t.w, t.w0, t.n AS tn, t.y AS ty, b.n AS bn, b.y AS by0, x.g, x.v FROM t JOIN t b ON b.w = t.w0
  JOIN (SELECT DISTINCT w, g, v FROM c) x ON x.w IN (t.w, t.w0))
SELECT DISTINCT k.w AS week_start, k.g AS grouping, k.v AS group_value, coalesce(c1.n, 0) AS tested_units,
  coalesce(round(CAST(100 * c1.n / tn * (c1.y - coalesce(c0.y, by0)) AS DECIMAL(38, 11)), 4), 0)::DOUBLE AS yield_effect_pp,
  round(CAST(100 * (coalesce(c1.n, 0) / tn - coalesce(c0.n, 0) / bn) * (coalesce(c0.y, by0) - by0) AS DECIMAL(38, 11)), 4)::DOUBLE AS mix_effect_pp,
  round(CAST(100 * (ty - by0) AS DECIMAL(38, 11)), 4)::DOUBLE AS total_change_pp
FROM k LEFT JOIN c c1 ON c1.w = k.w AND c1.g = k.g AND c1.v = k.v LEFT JOIN c c0 ON c0.w = k.w0 AND c0.g = k.g AND c0.v = k.v""")

SLOW_CYCLES_SQL = _q(f"""SELECT station_code, slowness, count(*) AS tested_units, CAST(sum(fail_count) AS BIGINT) AS failed_units,
  sum(fail_count) / count(*) AS defect_rate, {_mean2('sum(cycle_variance_seconds)', 'count(*)')} AS avg_cycle_variance_seconds
FROM (SELECT *, CAST(1 + 10 * (rank() OVER (PARTITION BY station_code, product_code ORDER BY cycle_time_seconds) - 1)
        // count(*) OVER (PARTITION BY station_code, product_code) AS INTEGER) AS slowness FROM detail)
GROUP BY station_code, slowness""")

_TESTS = """, tests AS (SELECT DISTINCT export_file, file_line, nullif(serial_key, '') AS serial, tested_at, outcome, station_r, failure_r, lot_r
  FROM resolved WHERE tested_at IS NOT NULL AND outcome IS NOT NULL)"""

RETESTS_SQL = _q(f"""{_TESTS},
r AS (SELECT *, row_number() OVER (PARTITION BY serial ORDER BY tested_at, export_file, file_line) AS k FROM tests WHERE serial IS NOT NULL)
SELECT a.station_r AS station_code, a.failure_r AS failure_code, count(*) AS retested_units, count(*) FILTER (b.outcome = 'PASS') AS passed_on_retest,
  {_round_pct("count(*) FILTER (b.outcome = 'PASS')", 'count(*)')} AS retest_pass_pct
FROM r a JOIN r b ON b.serial = a.serial AND b.k = 2 WHERE a.k = 1 AND a.outcome = 'FAIL' GROUP BY a.station_r, a.failure_r""")

STREAKS_SQL = _q(f"""{_TESTS},
o AS (SELECT *, count(*) FILTER (outcome = 'PASS') OVER (PARTITION BY station_r ORDER BY tested_at, export_file, file_line) AS k
  FROM tests WHERE station_r IS NOT NULL)
SELECT station_r AS station_code, arg_min(export_file, (tested_at, export_file, file_line)) AS export_file,
  arg_min(file_line, (tested_at, export_file, file_line)) AS file_line, min(tested_at) AS first_failed_at, max(tested_at) AS last_failed_at,
  count(*) AS failed_tests, count(DISTINCT lot_r) AS lot_count, count(DISTINCT failure_r) AS failure_code_count
FROM o WHERE outcome = 'FAIL' GROUP BY station_r, k HAVING count(*) >= 3""")

LATE_ROWS_SQL = _q(f""", l AS (SELECT station_key AS station_code, CAST(tested_at AS DATE) AS test_date,
  TRY_CAST(replace(regexp_extract(export_file, '/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/', 1), '/', '-') AS DATE) - CAST(tested_at AS DATE) AS late FROM typed)
SELECT station_code, test_date, count(*) AS exported_rows, CASE WHEN test_date IS NOT NULL THEN count(*) FILTER (late > 0) END AS late_rows,
  CASE WHEN test_date IS NOT NULL THEN {_round_pct('count(*) FILTER (late > 0)', 'count(*)')} END AS late_pct,
  {_round_ratio('coalesce(sum(late) FILTER (late > 0), 0)', 'count(*) FILTER (late > 0)')} AS avg_days_late,
  CAST(max(late) FILTER (late > 0) AS INTEGER) AS max_days_late FROM l GROUP BY station_code, test_date""")

REJECT_REASONS_SQL = _q(f""", s AS (SELECT station_key, count(*) AS n FROM gated GROUP BY station_key),
b AS (SELECT station_key, len(failed_rules) AS k, unnest(failed_rules) AS failed_rule FROM gated WHERE NOT accepted)
SELECT b.station_key AS station_code, failed_rule, any_value(n) AS staged_rows, count(*) AS rejected_rows, count(*) FILTER (k = 1) AS only_this_rule,
  {_round_pct('count(*)', 'any_value(n)')} AS rejected_pct
FROM b JOIN s ON s.station_key IS NOT DISTINCT FROM b.station_key GROUP BY b.station_key, failed_rule""")

REPORTING_EXTRACT_SQL = f"""
SELECT test_result_id AS "Test Result ID", serial_number, tested_at AS "Tested At", test_date AS "Test Date", test_year, test_week,
       plant_code AS "Plant Code", plant_name AS "Plant Name", line_code AS "Line Code", line_name AS "Line Name",
       product_code AS "Product Code", product_name AS "Product Name", product_family AS "Product Family", lot_code AS "Lot Code",
       station_code AS "Station Code", station_name AS "Station Name", test_type AS "Test Type", shift_name AS "Shift",
       operator_code AS "Operator Code", outcome AS "Outcome", pass_count AS "Pass Count", fail_count AS "Fail Count",
       cycle_time_seconds::DOUBLE AS "Cycle Time Seconds", target_cycle_seconds::DOUBLE AS "Target Cycle Seconds",
       cycle_variance_seconds::DOUBLE AS "Cycle Variance Seconds", measurement_value::DOUBLE AS "Measurement Value",
       lower_spec_limit::DOUBLE AS lower_spec_limit, upper_spec_limit::DOUBLE AS upper_spec_limit,
       failure_code AS "Failure Code", failure_category AS "Failure Category", failure_description AS "Failure Description"
FROM ({UNIT_DETAIL_SQL})"""

# Job name -> reference SQL of its result.
REFERENCE_SQL = {
    "load_dimensions": DIMENSION_LOAD_SQL,
    "stage_tester_exports": STAGED_ROWS_SQL,
    "clean_test_results": CLEAN_FACT_SQL,
    "quarantine_rejects": QUARANTINE_SQL,
    "validity_gate": VALIDITY_GATE_SQL,
    "conform_plants": CONFORMED_PLANTS_SQL,
    "conform_lines": CONFORMED_LINES_SQL,
    "conform_products": CONFORMED_PRODUCTS_SQL,
    "conform_stations": CONFORMED_STATIONS_SQL,
    "conform_failure_modes": CONFORMED_FAILURE_MODES_SQL,
    "conform_lots": CONFORMED_LOTS_SQL,
    "normalize_codes": NORMALIZED_CODES_SQL,
    "map_outcome": OUTCOMES_SQL,
    "blank_to_null": BLANKS_SQL,
    "cast_fields": CAST_FIELDS_SQL,
    "keep_first_per_serial": FIRST_PER_SERIAL_SQL,
    "resolve_keys": RESOLVED_KEYS_SQL,
    "unit_detail": UNIT_DETAIL_SQL,
    "reporting_extract": REPORTING_EXTRACT_SQL,
    "derive_detail_columns": DERIVED_COLUMNS_SQL,
    "calendar_dimension": CALENDAR_SQL,
    "detail_with_calendar": DETAIL_CALENDAR_SQL,
    "date_hierarchy_rollup": DATE_ROLLUP_SQL,
    "yield_daily": YIELD_DAILY_SQL,
    "station_performance": STATION_PERFORMANCE_SQL,
    "failure_pareto": FAILURE_PARETO_SQL,
    "pareto_class": PARETO_CLASS_SQL,
    "yield_by_line_day": LINE_DAY_YIELD_SQL,
    "yield_by_station_week": STATION_WEEK_YIELD_SQL,
    "failure_counts": FAILURE_COUNTS_SQL,
    "yield_by_plant_line": PLANT_LINE_YIELD_SQL,
    "below_fleet_yield": BELOW_FLEET_SQL,
    "top_failures_per_line": TOP_FAILURES_SQL,
    "yield_change": YIELD_CHANGE_SQL,
    "rolling_yield": ROLLING_YIELD_SQL,
    "worst_weekly_change": WORST_WEEK_SQL,
    "yield_gap_to_best": YIELD_GAP_SQL,
    "yield_before_after": BEFORE_AFTER_SQL,
    "out_of_spec_rate": OUT_OF_SPEC_SQL,
    "station_yield_change_point": CHANGE_POINT_SQL,
    "kpi_cube": KPI_CUBE_SQL,
    "product_options": PRODUCT_OPTIONS_SQL,
    "plant_options": PLANT_OPTIONS_SQL,
    "overview_kpis": OVERVIEW_KPIS_SQL,
    "failure_kpis": FAILURE_KPIS_SQL,
    "daily_yield_trend": DAILY_TREND_SQL,
    "line_yield": LINE_YIELD_SQL,
    "station_failures": STATION_FAILURES_SQL,
    "shift_quality": SHIFT_QUALITY_SQL,
    "failure_mode_counts": FAILURE_MODE_COUNTS_SQL,
    "failure_category_counts": FAILURE_CATEGORY_COUNTS_SQL,
    "failure_hotspots": FAILURE_HOTSPOTS_SQL,
    "evaluate_measures": LINE_STATION_FIGURES_SQL,
    "process_capability": CAPABILITY_SQL,
    "yield_control_chart": CONTROL_CHART_SQL,
    "lot_quality": LOT_QUALITY_SQL,
    "yield_by_operator": OPERATOR_YIELD_SQL,
    "explain_yield_change": YIELD_CHANGE_CAUSES_SQL,
    "slow_cycle_failures": SLOW_CYCLES_SQL,
    "retest_outcomes": RETESTS_SQL,
    "failure_streaks": STREAKS_SQL,
    "late_arrival_profile": LATE_ROWS_SQL,
    "reject_reasons_by_station": REJECT_REASONS_SQL,
}
