"""Jobs over a folder of source tables: each takes (spark, source_dir) and
returns a DataFrame.

The folder holds one Parquet table per extract (plant_sites,
production_lines, products, test_stations, failure_modes, production_lots,
tester_exports). Jobs that need the clean model share one load per folder
and Spark application (plans.model.model_for).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabyield.operators import analytics as A
from fabyield.operators import cleaning as C
from fabyield.operators import conform as D
from fabyield.operators import exported_tests as E
from fabyield.operators import process as P
from fabyield.operators import quality as Q
from fabyield.operators import reports as R
from fabyield.operators import risk
from fabyield.operators.detail import derived_columns
from fabyield.plans import nightly as N
from fabyield.plans.model import load_dimensions as write_model_dimensions
from fabyield.plans.model import model_for, read_dimension_extracts
from fabyield.sources.extracts import read_extract
from fabyield.sources.workspace import new_run_dir


def _detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return model_for(spark, source_dir).detail


# --- dimensions -----------------------------------------------------------

def load_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform the dimensions and write them to a new folder; rows read, kept and dropped of each. Reads no export row."""
    return write_model_dimensions(spark, source_dir, new_run_dir(spark, "dimensions"))[1]


def _checked_extracts(spark: SparkSession, source_dir: str, *tables: str) -> dict[str, DataFrame]:
    extracts = {t: read_extract(spark, source_dir, t) for t in tables}
    D.validate_extracts(extracts)
    return extracts


def conform_plants(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.conform_plants(_checked_extracts(spark, source_dir, "plant_sites")["plant_sites"])


def conform_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    e = _checked_extracts(spark, source_dir, "production_lines", "plant_sites")
    return D.conform_lines(e["production_lines"], e["plant_sites"])


def conform_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.conform_products(_checked_extracts(spark, source_dir, "products")["products"])


def conform_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.conform_stations(_checked_extracts(spark, source_dir, "test_stations")["test_stations"])


def conform_failure_modes(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.conform_failure_modes(_checked_extracts(spark, source_dir, "failure_modes")["failure_modes"])


def conform_lots(spark: SparkSession, source_dir: str) -> DataFrame:
    e = _checked_extracts(spark, source_dir, "production_lots", "production_lines", "plant_sites", "products")
    lines = D.conform_lines(e["production_lines"], e["plant_sites"])
    return D.conform_lots(e["production_lots"], lines, D.conform_products(e["products"]))


def assign_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.assign_surrogate_keys(model_for(spark, source_dir).dims)


# --- staging and cleaning -------------------------------------------------

def stage_tester_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    return model_for(spark, source_dir).staged


def clean_test_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return model_for(spark, source_dir).fact


def quarantine_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return model_for(spark, source_dir).quarantine


def validity_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    return model_for(spark, source_dir).gated.select("raw_id", "accepted", "failed_rules")


def normalize_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.normalize_codes(model_for(spark, source_dir).staged)


def normalize_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.normalize_shift(model_for(spark, source_dir).staged)


def map_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.outcomes(model_for(spark, source_dir).staged)


def blank_to_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.blank_fields_to_null(model_for(spark, source_dir).staged)


def cast_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.cast_fields(model_for(spark, source_dir).staged)


def keep_first_per_serial(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.keep_first_per_serial(model_for(spark, source_dir).staged)


def resolve_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model_for(spark, source_dir)
    resolved = C.resolve_keys(C.prepare(m.staged), m.dims)
    return resolved.select(
        "raw_id",
        F.col("lot_code_r").alias("lot_code"),
        F.col("line_code_r").alias("line_code"),
        F.col("product_code_r").alias("product_code"),
        F.col("station_code_r").alias("station_code"),
        F.col("failure_code_r").alias("failure_code"),
    )


# --- model ----------------------------------------------------------------

def unit_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return _detail(spark, source_dir)


def derive_detail_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model_for(spark, source_dir)
    return derived_columns(m.fact, m.dims.products)


def calendar_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.calendar_dimension(_detail(spark, source_dir))


def detail_with_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.detail_with_calendar(_detail(spark, source_dir))


def reporting_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.reporting_extract(_detail(spark, source_dir))


def date_hierarchy_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.date_hierarchy_rollup(_detail(spark, source_dir))


# --- views and analyses ---------------------------------------------------

def yield_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.yield_daily(_detail(spark, source_dir))


def station_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.station_performance(_detail(spark, source_dir))


def failure_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.failure_pareto(_detail(spark, source_dir))


def yield_by_line_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.yield_by_line_day(_detail(spark, source_dir))


def yield_by_station_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.yield_by_station_week(_detail(spark, source_dir))


def failure_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.failure_counts(_detail(spark, source_dir))


def yield_by_plant_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.yield_by_plant_line(_detail(spark, source_dir))


def below_fleet_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.below_fleet_yield(_detail(spark, source_dir))


def top_failures_per_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.top_failures_per_line(_detail(spark, source_dir))


def yield_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.yield_change(_detail(spark, source_dir))


def rolling_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.rolling_yield(_detail(spark, source_dir))


def pareto_class(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.pareto_class(A.failure_pareto(_detail(spark, source_dir)))


def worst_weekly_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.worst_weekly_change(_detail(spark, source_dir))


def yield_gap_to_best(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.yield_gap_to_best(_detail(spark, source_dir))


def yield_before_after(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.yield_before_after(_detail(spark, source_dir))


def out_of_spec_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.out_of_spec_rate(_detail(spark, source_dir))


def station_yield_change_point(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.station_yield_change_point(_detail(spark, source_dir))


# --- report datasets ------------------------------------------------------

def kpi_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.kpi_cube(_detail(spark, source_dir))


def product_options(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.product_options(_detail(spark, source_dir))


def plant_options(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.plant_options(_detail(spark, source_dir))


def overview_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.overview_kpis(_detail(spark, source_dir))


def failure_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.failure_kpis(_detail(spark, source_dir))


def daily_yield_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.daily_yield_trend(_detail(spark, source_dir))


def line_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.line_yield(_detail(spark, source_dir))


def station_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.station_failures(_detail(spark, source_dir))


def shift_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.shift_quality(_detail(spark, source_dir))


def failure_mode_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.failure_mode_counts(_detail(spark, source_dir))


def failure_category_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.failure_category_counts(_detail(spark, source_dir))


def failure_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.failure_hotspots(_detail(spark, source_dir))


def approx_cycle_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_cycle_percentiles(_detail(spark, source_dir))


def approx_distinct_serials(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_distinct_serials(read_extract(spark, source_dir, "tester_exports"))


# --- data quality ---------------------------------------------------------

def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model_for(spark, source_dir)
    return Q.check_not_null(m.staged, m.fact)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model_for(spark, source_dir)
    return Q.check_unique(read_dimension_extracts(spark, source_dir), m.staged, m.fact)


def check_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model_for(spark, source_dir)
    return Q.check_orphans(read_dimension_extracts(spark, source_dir), m.dims, m.staged)


def check_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model_for(spark, source_dir)
    return Q.check_domain(read_dimension_extracts(spark, source_dir), m.dims, m.staged, m.fact)


def check_outcome_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model_for(spark, source_dir)
    return Q.check_outcome_consistency(C.resolved_rows(m.staged, m.dims), m.fact)


def check_spec_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model_for(spark, source_dir)
    return Q.check_spec_limits(C.cast_fields(m.staged), m.fact)


def check_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_row_count(model_for(spark, source_dir).fact)


def check_expected_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_expected_counts(model_for(spark, source_dir).gated)


def load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model_for(spark, source_dir)
    return Q.load_summary(m.gated, A.yield_daily(m.detail))


def reconcile_views(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model_for(spark, source_dir)
    d = m.detail
    return Q.reconcile_views(m.fact, d, A.yield_daily(d), A.station_performance(d), A.failure_pareto(d))


def repeated_serials(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model_for(spark, source_dir)
    return Q.repeated_serials(m.staged, m.gated)


def strict_load_precheck(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.strict_load_precheck(model_for(spark, source_dir).gated)


def profile_raw_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.profile_raw_labels(read_extract(spark, source_dir, "tester_exports"))


def lot_assignment_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model_for(spark, source_dir)
    return Q.lot_assignment_mismatches(m.fact, m.dims.lots)


# --- loading and publishing -----------------------------------------------

def run_nightly_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the folder, check it and publish it if every check passes; the three check rows."""
    return N.run_nightly_load(spark, source_dir)


def strict_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the folder's load only if no row is malformed or breaks a constraint."""
    return N.strict_load(spark, model_for(spark, source_dir))


def register_views(spark: SparkSession, source_dir: str) -> DataFrame:
    return N.register_views(spark, model_for(spark, source_dir))


def write_clustered_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return N.write_clustered_fact(spark, model_for(spark, source_dir))


# --- modelling --------------------------------------------------------------

def failure_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every unit's learned failure probability (model trained on a hash-split 80%)."""
    detail = _detail(spark, source_dir)
    return risk.train_failure_risk(detail).score_units(detail)


def failure_risk_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.failure_risk_drivers(_detail(spark, source_dir))


# --- process control --------------------------------------------------------

def evaluate_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.line_station_figures(_detail(spark, source_dir))


def process_capability(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.process_capability(_detail(spark, source_dir))


def yield_control_chart(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.yield_control_chart(_detail(spark, source_dir))


def lot_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model_for(spark, source_dir)
    return P.lot_quality(m.detail, m.dims.lots)


def yield_by_operator(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.yield_by_operator(_detail(spark, source_dir))


def explain_yield_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.explain_yield_change(_detail(spark, source_dir))


def slow_cycle_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.slow_cycle_failures(_detail(spark, source_dir))


# --- exported rows, retests and late files included ---------------------------

def _exported_tests(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    return [read_extract(spark, source_dir, t) for t in ("tester_exports", "test_stations", "failure_modes")]


def retest_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.retest_outcomes(*_exported_tests(spark, source_dir))


def failure_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.failure_streaks(*_exported_tests(spark, source_dir), conform_lots(spark, source_dir))


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.late_arrival_profile(read_extract(spark, source_dir, "tester_exports"))


def reject_reasons_by_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the rejected rows for correction to a new folder and count their reasons."""
    m = model_for(spark, source_dir)
    path = f"{new_run_dir(spark, 'corrections')}/rejected_rows"
    Q.rejected_rows(m.staged, m.gated).write.parquet(path)
    return Q.reject_reasons_by_station(m.staged, spark.read.parquet(path))
