-- The clean model of one load, written as plain SQL over the source tables
-- (plant_sites, production_lines, products, test_stations, failure_modes,
-- production_lots, tester_exports). It states the same rules as the Spark
-- cleaning job in one declarative piece and serves as its test oracle.
-- Ends with the CTEs fact, detail and gated; a query text follows it.
WITH
plants AS (
  SELECT upper(trim(plant_code, ' ')) AS plant_code, trim(plant_name, ' ') AS plant_name,
         trim(country, ' ') AS country, trim(timezone_name, ' ') AS timezone_name
  FROM plant_sites),
lines AS (
  SELECT upper(trim(l.line_code, ' ')) AS line_code, upper(trim(l.plant_code, ' ')) AS plant_code,
         trim(l.line_name, ' ') AS line_name
  FROM production_lines l
  WHERE upper(trim(l.plant_code, ' ')) IN (SELECT plant_code FROM plants)),
prods AS (
  SELECT upper(trim(product_code, ' ')) AS product_code, trim(product_name, ' ') AS product_name,
         trim(product_family, ' ') AS product_family, target_cycle_seconds
  FROM products),
stations AS (
  SELECT upper(trim(station_code, ' ')) AS station_code, trim(station_name, ' ') AS station_name,
         upper(trim(test_type, ' ')) AS test_type
  FROM test_stations),
modes AS (
  SELECT upper(trim(failure_code, ' ')) AS failure_code, trim(failure_category, ' ') AS failure_category,
         trim(failure_description, ' ') AS failure_description
  FROM failure_modes),
lots AS (
  SELECT upper(trim(lot_code, ' ')) AS lot_code, upper(trim(line_code, ' ')) AS line_code,
         upper(trim(product_code, ' ')) AS product_code, planned_start_date
  FROM production_lots
  WHERE upper(trim(line_code, ' ')) IN (SELECT line_code FROM lines)
    AND upper(trim(product_code, ' ')) IN (SELECT product_code FROM prods)),
staged AS (
  SELECT row_number() OVER (ORDER BY export_file, file_line) AS raw_id, *
  FROM tester_exports),
typed AS (
  SELECT s.*,
    upper(trim(serial_number, ' ')) AS serial_key,
    upper(trim(lot_code, ' ')) AS lot_key,
    upper(trim(line_code, ' ')) AS line_key,
    upper(trim(product_code, ' ')) AS product_key,
    upper(trim(station_code, ' ')) AS station_key,
    upper(nullif(trim(failure_code, ' '), '')) AS failure_key,
    upper(trim(operator_code, ' ')) AS operator_key,
    upper(trim(shift_name, ' ')) AS shift_key,
    CASE WHEN upper(trim(outcome_text, ' ')) IN ('PASS', 'OK') THEN 'PASS'
         WHEN upper(trim(outcome_text, ' ')) IN ('FAIL', 'NG') THEN 'FAIL' END AS outcome,
    CASE WHEN regexp_full_match(trim(source_row_number, ' '), '-?[0-9]+')
         THEN TRY_CAST(trim(source_row_number, ' ') AS INTEGER) END AS srn,
    CASE WHEN regexp_full_match(trim(tested_at_text, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(trim(tested_at_text, ' ') AS TIMESTAMP) END AS tested_at,
    CASE WHEN regexp_full_match(trim(cycle_time_seconds_text, ' '), '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(round(CAST(regexp_replace(trim(cycle_time_seconds_text, ' '), '^(-?[0-9]+(\.[0-9]{1,20})?)[0-9]*$', '\1') AS DECIMAL(38,20)), 2) AS DECIMAL(8,2)) END AS cycle,
    CASE WHEN regexp_full_match(trim(measurement_value_text, ' '), '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(round(CAST(regexp_replace(trim(measurement_value_text, ' '), '^(-?[0-9]+(\.[0-9]{1,20})?)[0-9]*$', '\1') AS DECIMAL(38,20)), 4) AS DECIMAL(12,4)) END AS meas,
    CASE WHEN regexp_full_match(trim(lower_spec_limit_text, ' '), '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(round(CAST(regexp_replace(trim(lower_spec_limit_text, ' '), '^(-?[0-9]+(\.[0-9]{1,20})?)[0-9]*$', '\1') AS DECIMAL(38,20)), 4) AS DECIMAL(12,4)) END AS lo,
    CASE WHEN regexp_full_match(trim(upper_spec_limit_text, ' '), '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(round(CAST(regexp_replace(trim(upper_spec_limit_text, ' '), '^(-?[0-9]+(\.[0-9]{1,20})?)[0-9]*$', '\1') AS DECIMAL(38,20)), 4) AS DECIMAL(12,4)) END AS hi
  FROM staged s),
resolved AS (
  SELECT t.*,
    l.lot_code AS lot_r, ln.line_code AS line_r, p.product_code AS product_r,
    st.station_code AS station_r, m.failure_code AS failure_r,
    row_number() OVER (PARTITION BY t.serial_key ORDER BY t.raw_id) AS dup_rank,
    (t.source_row_number IS NOT NULL AND t.srn IS NULL)
      OR (t.tested_at_text IS NOT NULL AND t.tested_at IS NULL)
      OR (t.cycle_time_seconds_text IS NOT NULL AND t.cycle IS NULL)
      OR (nullif(trim(t.measurement_value_text, ' '), '') IS NOT NULL AND t.meas IS NULL)
      OR (nullif(trim(t.lower_spec_limit_text, ' '), '') IS NOT NULL AND t.lo IS NULL)
      OR (nullif(trim(t.upper_spec_limit_text, ' '), '') IS NOT NULL AND t.hi IS NULL) AS malformed
  FROM typed t
  LEFT JOIN lots l ON l.lot_code = t.lot_key
  LEFT JOIN lines ln ON ln.line_code = t.line_key
  LEFT JOIN prods p ON p.product_code = t.product_key
  LEFT JOIN stations st ON st.station_code = t.station_key
  LEFT JOIN modes m ON m.failure_code = t.failure_key),
ruled AS (
  SELECT r.*, list_filter([
    CASE WHEN dup_rank > 1 THEN 'repeated_serial' END,
    CASE WHEN serial_number IS NULL OR length(serial_key) > 30 THEN 'bad_serial' END,
    CASE WHEN lot_r IS NULL THEN 'unknown_lot' END,
    CASE WHEN line_r IS NULL THEN 'unknown_line' END,
    CASE WHEN product_r IS NULL THEN 'unknown_product' END,
    CASE WHEN station_r IS NULL THEN 'unknown_station' END,
    CASE WHEN shift_key IS NULL OR shift_key NOT IN ('DAY', 'EVENING', 'NIGHT') THEN 'bad_shift' END,
    CASE WHEN outcome IS NULL THEN 'bad_outcome' END,
    CASE WHEN tested_at IS NULL THEN 'bad_timestamp' END,
    CASE WHEN cycle IS NULL OR cycle <= 0 THEN 'bad_cycle_time' END,
    CASE WHEN (nullif(trim(measurement_value_text, ' '), '') IS NOT NULL AND meas IS NULL)
           OR (nullif(trim(lower_spec_limit_text, ' '), '') IS NOT NULL AND lo IS NULL)
           OR (nullif(trim(upper_spec_limit_text, ' '), '') IS NOT NULL AND hi IS NULL) THEN 'bad_measurement' END,
    CASE WHEN lo > hi THEN 'inverted_limits' END,
    CASE WHEN operator_code IS NULL OR length(operator_key) > 20 THEN 'bad_operator' END,
    CASE WHEN srn IS NULL THEN 'bad_source_row_number' END,
    CASE WHEN (outcome = 'FAIL' AND failure_r IS NULL) OR (outcome = 'PASS' AND failure_r IS NOT NULL)
         THEN 'failure_mode_mismatch' END], lambda x: x IS NOT NULL) AS other_rules
  FROM resolved r),
competed AS (
  SELECT *, CASE WHEN len(other_rules) = 0
                 THEN row_number() OVER (PARTITION BY len(other_rules) = 0, srn ORDER BY raw_id) END AS srn_rank
  FROM ruled),
gated AS (
  SELECT *,
    CASE WHEN len(other_rules) = 0 AND srn_rank > 1 THEN ['repeated_source_row_number']
         ELSE list_sort(other_rules) END AS failed_rules,
    len(other_rules) = 0 AND srn_rank = 1 AS accepted
  FROM competed),
fact AS (
  SELECT raw_id AS test_result_id, srn AS source_row_number, serial_key AS serial_number,
    lot_r AS lot_code, line_r AS line_code, product_r AS product_code, station_r AS station_code,
    failure_r AS failure_code,
    upper(substr(lower(trim(shift_name, ' ')), 1, 1)) || substr(lower(trim(shift_name, ' ')), 2) AS shift_name,
    tested_at, outcome, cycle AS cycle_time_seconds, meas AS measurement_value,
    lo AS lower_spec_limit, hi AS upper_spec_limit, operator_key AS operator_code
  FROM gated WHERE accepted),
detail AS (
  SELECT f.test_result_id, f.serial_number, f.tested_at, CAST(f.tested_at AS DATE) AS test_date,
    CAST(isoyear(f.tested_at) AS INTEGER) AS test_year, CAST(week(f.tested_at) AS INTEGER) AS test_week,
    pl.plant_code, pl.plant_name, f.line_code, ln.line_name, f.product_code, p.product_name,
    p.product_family, f.lot_code, f.station_code, st.station_name, st.test_type, f.shift_name,
    f.operator_code, f.outcome,
    CAST(f.outcome = 'PASS' AS INTEGER) AS pass_count, CAST(f.outcome = 'FAIL' AS INTEGER) AS fail_count,
    f.cycle_time_seconds, p.target_cycle_seconds,
    CAST(f.cycle_time_seconds - p.target_cycle_seconds AS DECIMAL(9,2)) AS cycle_variance_seconds,
    f.measurement_value, f.lower_spec_limit, f.upper_spec_limit,
    f.failure_code, m.failure_category, m.failure_description
  FROM fact f
  JOIN lines ln ON ln.line_code = f.line_code
  JOIN plants pl ON pl.plant_code = ln.plant_code
  JOIN prods p ON p.product_code = f.product_code
  JOIN stations st ON st.station_code = f.station_code
  LEFT JOIN modes m ON m.failure_code = f.failure_code)
