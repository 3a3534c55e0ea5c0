"""Declared schemas of the source extracts and of the clean model.

Nothing is inferred: extracts are read with these schemas, so a file whose
column types differ fails the read instead of silently changing the model.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


PLANT_SITES = StructType(_strings("plant_code", "plant_name", "country", "timezone_name"))
PRODUCTION_LINES = StructType(_strings("line_code", "plant_code", "line_name"))
PRODUCTS = StructType(
    _strings("product_code", "product_name", "product_family")
    + [StructField("target_cycle_seconds", DecimalType(8, 2), True)]
)
TEST_STATIONS = StructType(_strings("station_code", "station_name", "test_type"))
FAILURE_MODES = StructType(_strings("failure_code", "failure_category", "failure_description"))
PRODUCTION_LOTS = StructType(
    _strings("lot_code", "line_code", "product_code")
    + [StructField("planned_start_date", DateType(), True)]
)

# The fifteen text fields of a tester export line, in file order.
EXPORT_TEXT_FIELDS = (
    "source_row_number",
    "serial_number",
    "lot_code",
    "line_code",
    "product_code",
    "station_code",
    "shift_name",
    "tested_at_text",
    "outcome_text",
    "failure_code",
    "cycle_time_seconds_text",
    "measurement_value_text",
    "lower_spec_limit_text",
    "upper_spec_limit_text",
    "operator_code",
)

TESTER_EXPORTS = StructType(
    [
        StructField("export_file", StringType(), True),
        StructField("file_line", IntegerType(), True),
    ]
    + _strings(*EXPORT_TEXT_FIELDS)
)

# Source table name -> declared schema.
EXTRACTS = {
    "plant_sites": PLANT_SITES,
    "production_lines": PRODUCTION_LINES,
    "products": PRODUCTS,
    "test_stations": TEST_STATIONS,
    "failure_modes": FAILURE_MODES,
    "production_lots": PRODUCTION_LOTS,
    "tester_exports": TESTER_EXPORTS,
}

# Columns of the clean unit fact, in order.
FACT_COLUMNS = (
    "test_result_id",
    "source_row_number",
    "serial_number",
    "lot_code",
    "line_code",
    "product_code",
    "station_code",
    "failure_code",
    "shift_name",
    "tested_at",
    "outcome",
    "cycle_time_seconds",
    "measurement_value",
    "lower_spec_limit",
    "upper_spec_limit",
    "operator_code",
)

# Columns of the per-unit detail dataset, in order.
DETAIL_COLUMNS = (
    "test_result_id",
    "serial_number",
    "tested_at",
    "test_date",
    "test_year",
    "test_week",
    "plant_code",
    "plant_name",
    "line_code",
    "line_name",
    "product_code",
    "product_name",
    "product_family",
    "lot_code",
    "station_code",
    "station_name",
    "test_type",
    "shift_name",
    "operator_code",
    "outcome",
    "pass_count",
    "fail_count",
    "cycle_time_seconds",
    "target_cycle_seconds",
    "cycle_variance_seconds",
    "measurement_value",
    "lower_spec_limit",
    "upper_spec_limit",
    "failure_code",
    "failure_category",
    "failure_description",
)

REJECTION_REASON = "Row failed normalization, key resolution, or domain validation"
