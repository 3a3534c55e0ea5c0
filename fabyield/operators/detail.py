"""The per-unit detail dataset every report reads.

The clean fact joined to its line, that line's plant (never the lot's),
product, station and failure mode, plus derived date, flag and variance
columns. All five dimensions are fixed-size and broadcast, so building the
detail is a narrow, shuffle-free pass over the fact. The fact's lot code is
already a resolved, kept lot (the gate guarantees it) and the lot dimension
adds no column, so the detail does not join the lot table; orphaned lots are
the business of the checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabyield import schemas
from fabyield.functions.dates import iso_week, iso_year, week_start
from fabyield.operators.conform import Dimensions


def derived_columns(fact: DataFrame, products: DataFrame) -> DataFrame:
    """test_result_id with test_date, ISO year and week, week_start, flags and cycle variance."""
    target = F.broadcast(products.select("product_code", "target_cycle_seconds"))
    return fact.join(target, "product_code").select(
        "test_result_id",
        F.to_date("tested_at").alias("test_date"),
        iso_year(F.to_date("tested_at")).alias("test_year"),
        iso_week(F.to_date("tested_at")).alias("test_week"),
        week_start(F.to_date("tested_at")).alias("week_start"),
        (F.col("outcome") == "PASS").cast("int").alias("pass_count"),
        (F.col("outcome") == "FAIL").cast("int").alias("fail_count"),
        (F.col("cycle_time_seconds") - F.col("target_cycle_seconds")).cast("decimal(9,2)").alias("cycle_variance_seconds"),
    )


def unit_detail(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """The 31-column detail, one row per fact row."""
    lines = F.broadcast(dims.lines.select("line_code", "plant_code", "line_name"))
    plants = F.broadcast(dims.plants.select("plant_code", "plant_name"))
    products = F.broadcast(dims.products.select("product_code", "product_name", "product_family", "target_cycle_seconds"))
    stations = F.broadcast(dims.stations.select("station_code", "station_name", "test_type"))
    modes = F.broadcast(dims.failure_modes.select("failure_code", "failure_category", "failure_description"))
    test_date = F.to_date("tested_at")
    joined = (
        fact.join(lines, "line_code")
        .join(plants, "plant_code")
        .join(products, "product_code")
        .join(stations, "station_code")
        .join(modes, "failure_code", "left")
    )
    return joined.select(
        "test_result_id",
        "serial_number",
        "tested_at",
        test_date.alias("test_date"),
        iso_year(test_date).alias("test_year"),
        iso_week(test_date).alias("test_week"),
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
        (F.col("outcome") == "PASS").cast("int").alias("pass_count"),
        (F.col("outcome") == "FAIL").cast("int").alias("fail_count"),
        "cycle_time_seconds",
        "target_cycle_seconds",
        (F.col("cycle_time_seconds") - F.col("target_cycle_seconds")).cast("decimal(9,2)").alias("cycle_variance_seconds"),
        "measurement_value",
        "lower_spec_limit",
        "upper_spec_limit",
        "failure_code",
        "failure_category",
        "failure_description",
    ).select(*schemas.DETAIL_COLUMNS)
