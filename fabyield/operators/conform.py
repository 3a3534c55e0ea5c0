"""Conforming the dimension extracts.

Codes are normalized (spaces stripped, upper-cased), texts only stripped.
Children whose parent is unknown are dropped silently: a line whose plant is
missing, a lot whose line or product is missing. A normalized code occurring
twice in any extract fails the load before anything is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabyield.functions.text import norm, strip_spaces
from fabyield.operators.ordering import number_in_place
from fabyield.sources.workspace import new_run_dir


class DimensionError(ValueError):
    """A dimension extract violates a rule that stops the load."""


def conform_plants(plants: DataFrame) -> DataFrame:
    return plants.select(
        norm("plant_code").alias("plant_code"),
        strip_spaces("plant_name").alias("plant_name"),
        strip_spaces("country").alias("country"),
        strip_spaces("timezone_name").alias("timezone_name"),
    )


def conform_lines(lines: DataFrame, plants: DataFrame) -> DataFrame:
    """Lines with normalized codes, keeping only those whose plant is known."""
    conformed = lines.select(
        norm("line_code").alias("line_code"),
        norm("plant_code").alias("plant_code"),
        strip_spaces("line_name").alias("line_name"),
    )
    known = conform_plants(plants).select("plant_code")
    return conformed.join(F.broadcast(known), "plant_code", "left_semi").select("line_code", "plant_code", "line_name")


def conform_products(products: DataFrame) -> DataFrame:
    return products.select(
        norm("product_code").alias("product_code"),
        strip_spaces("product_name").alias("product_name"),
        strip_spaces("product_family").alias("product_family"),
        F.col("target_cycle_seconds"),
    )


def conform_stations(stations: DataFrame) -> DataFrame:
    return stations.select(
        norm("station_code").alias("station_code"),
        strip_spaces("station_name").alias("station_name"),
        norm("test_type").alias("test_type"),
    )


def conform_failure_modes(modes: DataFrame) -> DataFrame:
    return modes.select(
        norm("failure_code").alias("failure_code"),
        strip_spaces("failure_category").alias("failure_category"),
        strip_spaces("failure_description").alias("failure_description"),
    )


def conform_lots(lots: DataFrame, kept_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lots with normalized codes whose line is a kept line and whose product is known.

    kept_lines is the output of conform_lines and products that of
    conform_products; both are small, fixed-size dimensions.
    """
    conformed = lots.select(
        norm("lot_code").alias("lot_code"),
        norm("line_code").alias("line_code"),
        norm("product_code").alias("product_code"),
        F.col("planned_start_date"),
    )
    return (
        conformed.join(F.broadcast(kept_lines.select("line_code")), "line_code", "left_semi")
        .join(F.broadcast(products.select("product_code")), "product_code", "left_semi")
        .select("lot_code", "line_code", "product_code", "planned_start_date")
    )


# Dimension name -> (extract table, code column).
DIMENSION_CODES = {
    "plant": ("plant_sites", "plant_code"),
    "line": ("production_lines", "line_code"),
    "product": ("products", "product_code"),
    "station": ("test_stations", "station_code"),
    "failure_mode": ("failure_modes", "failure_code"),
    "lot": ("production_lots", "lot_code"),
}

VALID_TEST_TYPES = ("AOI", "ICT", "FCT")


def repeated_codes(extracts: dict[str, DataFrame]) -> DataFrame:
    """(table, code, occurrences) for every normalized code found more than once in an extract."""
    parts = [
        extracts[table].select(F.lit(table).alias("table"), norm(code).alias("code"))
        for table, code in DIMENSION_CODES.values()
        if table in extracts
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return (
        union.groupBy("table", "code")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def validate_extracts(extracts: dict[str, DataFrame]) -> None:
    """Raise DimensionError when one of the given extracts breaks a load-stopping rule.

    Rules: a normalized code twice in one extract; a product target that is
    null or not above 0; a station test type other than AOI, ICT or FCT.
    All violations are written to a table that the error names, with the first few.
    """
    problems = repeated_codes(extracts).select(
        F.concat(F.lit("repeated code in "), F.col("table"), F.lit(": "), F.coalesce("code", F.lit("<null>"))).alias("problem")
    )
    if "products" in extracts:
        bad_target = F.col("target_cycle_seconds").isNull() | (F.col("target_cycle_seconds") <= 0)
        named = F.concat(F.lit("product target not above 0: "), F.coalesce(norm("product_code"), F.lit("<null>")))
        problems = problems.unionByName(extracts["products"].where(bad_target).select(named.alias("problem")))
    if "test_stations" in extracts:
        bad_type = ~F.coalesce(norm("test_type").isin(*VALID_TEST_TYPES), F.lit(False))
        named = F.concat(F.lit("unknown test type at station "), F.coalesce(norm("station_code"), F.lit("<null>")))
        problems = problems.unionByName(extracts["test_stations"].where(bad_type).select(named.alias("problem")))
    first = [r["problem"] for r in problems.take(5)]
    if first:
        path = f"{new_run_dir(problems.sparkSession, 'dimension-problems')}/problems"
        problems.write.parquet(path)
        raise DimensionError(f"{'; '.join(first)} (all problems: {path})")


@dataclass
class Dimensions:
    """The six conformed dimensions of one load."""

    plants: DataFrame
    lines: DataFrame
    products: DataFrame
    stations: DataFrame
    failure_modes: DataFrame
    lots: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "plant": self.plants,
            "line": self.lines,
            "product": self.products,
            "station": self.stations,
            "failure_mode": self.failure_modes,
            "lot": self.lots,
        }


def conform_all(extracts: dict[str, DataFrame]) -> Dimensions:
    """Conform all six extracts (no validation; see validate_extracts)."""
    products = conform_products(extracts["products"])
    lines = conform_lines(extracts["production_lines"], extracts["plant_sites"])
    return Dimensions(
        plants=conform_plants(extracts["plant_sites"]),
        lines=lines,
        products=products,
        stations=conform_stations(extracts["test_stations"]),
        failure_modes=conform_failure_modes(extracts["failure_modes"]),
        lots=conform_lots(extracts["production_lots"], lines, products),
    )


def load_report(extracts: dict[str, DataFrame], dims: Dimensions) -> DataFrame:
    """(dimension, rows_read, rows_kept, rows_dropped) for the six dimensions."""
    kept = dims.by_name()
    rows = None
    for name, (table, _code) in DIMENSION_CODES.items():
        read = extracts[table].agg(F.count(F.lit(1)).alias("rows_read"))
        written = kept[name].agg(F.count(F.lit(1)).alias("rows_kept"))
        part = read.crossJoin(written).select(
            F.lit(name).alias("dimension"),
            "rows_read",
            "rows_kept",
            (F.col("rows_read") - F.col("rows_kept")).alias("rows_dropped"),
        )
        rows = part if rows is None else rows.unionByName(part)
    return rows


def assign_surrogate_keys(dims: Dimensions) -> DataFrame:
    """(dimension, code, id): ids 1..n per dimension, restarted on every load.

    Which member gets which id is open; ids follow the physical order of the
    conformed tables, so no dimension, however large, is sorted in one task.
    """
    parts = []
    for name, (_table, code) in DIMENSION_CODES.items():
        parts.append(dims.by_name()[name].select(F.lit(name).alias("dimension"), F.col(code).alias("code")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return number_in_place(union, "id", "dimension")
