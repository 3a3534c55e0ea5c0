"""Report datasets: slicer options, headline cards, chart series, the KPI cube
and the calendar drill path.

Each dataset is one filtered aggregation of the unit detail with the report
measures (functions.measures). Optional slicers (`products`, `plants`) are
plain filters applied before aggregating, so they push down to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fabyield.functions import measures as M
from fabyield.functions.dates import month_name, quarter_label
from fabyield.functions.rounding import ratio


def slice_rows(detail: DataFrame, **filters: Iterable | None) -> DataFrame:
    """Keep rows whose column value is in the given list, which may hold None; a None list means no filter."""
    out = detail
    for column, values in filters.items():
        if values is not None:
            values = list(values)
            known = F.col(column).isin([v for v in values if v is not None])
            out = out.where(known | F.col(column).isNull() if None in values else known)
    return out


def figure(name: str) -> Column:
    """A report measure, or NAME_count (non-null values) or NAME_sum (exact, as double) of any column NAME."""
    if name in M.MEASURES:
        return M.MEASURES[name]().alias(name)
    column, _, kind = name.rpartition("_")
    if not column or kind not in ("count", "sum"):
        raise ValueError(f"{name} is neither a measure nor the count or sum of a column")
    return (F.count(column) if kind == "count" else F.sum(column).cast("double")).alias(name)


def evaluate_measures(detail: DataFrame, by: Sequence[str] = (), measures: Sequence[str] = tuple(M.MEASURES),
                      **filters: Iterable | None) -> DataFrame:
    """Any figures (see figure) by any detail columns under any slice; one row without grouping columns."""
    sliced = slice_rows(detail, **filters)
    aggs = [figure(m) for m in measures]
    return sliced.groupBy(*by).agg(*aggs) if by else sliced.agg(*aggs)


LINE_STATION_FIGURES = (*M.MEASURES, "test_result_id_count", "cycle_time_seconds_sum", "target_cycle_seconds_sum",
                        "cycle_variance_seconds_sum", "measurement_value_sum")


def line_station_figures(detail: DataFrame) -> DataFrame:
    """All measures and the plain column totals of every line and station."""
    return evaluate_measures(detail, ("line_code", "station_code"), LINE_STATION_FIGURES)


#: Detail columns that reports never show; they keep their names in the extract.
HIDDEN_COLUMNS = ("serial_number", "test_year", "test_week", "lower_spec_limit", "upper_spec_limit")


def _display_name(column: str) -> str:
    special = {"test_result_id": "Test Result ID", "shift_name": "Shift"}
    return column if column in HIDDEN_COLUMNS else special.get(column, column.replace("_", " ").title())


def reporting_extract(detail: DataFrame) -> DataFrame:
    """The unit detail as report tools import it: display names, whole numbers as long and decimals as double."""
    def converted(column: str, kind: str) -> Column:
        to = "double" if kind.startswith("decimal") else "long" if kind == "int" else kind
        return F.col(column).cast(to).alias(_display_name(column))

    return detail.select(*[converted(column, kind) for column, kind in detail.dtypes])


def product_options(detail: DataFrame) -> DataFrame:
    return detail.select("product_code").distinct()


def plant_options(detail: DataFrame) -> DataFrame:
    return detail.select("plant_code").distinct()


def overview_kpis(detail: DataFrame, products: Iterable[str] | None = None) -> DataFrame:
    return evaluate_measures(
        detail, (), ("total_tests", "first_pass_yield", "failed_units", "average_cycle_time"), product_code=products
    )


def failure_kpis(detail: DataFrame, plants: Iterable[str] | None = None) -> DataFrame:
    return evaluate_measures(detail, (), ("failed_units", "defect_rate", "cycle_target_attainment"), plant_code=plants)


def daily_yield_trend(detail: DataFrame, products: Iterable[str] | None = None) -> DataFrame:
    return evaluate_measures(detail, ("test_date",), ("first_pass_yield",), product_code=products)


def line_yield(detail: DataFrame, products: Iterable[str] | None = None) -> DataFrame:
    return evaluate_measures(detail, ("line_code",), ("first_pass_yield",), product_code=products)


def station_failures(detail: DataFrame, products: Iterable[str] | None = None) -> DataFrame:
    out = evaluate_measures(detail, ("station_code",), ("failed_units",), product_code=products)
    return out.orderBy(F.desc("failed_units"), "station_code")


def shift_quality(detail: DataFrame, products: Iterable[str] | None = None) -> DataFrame:
    return evaluate_measures(detail, ("shift_name",), ("defect_rate", "cycle_target_attainment"), product_code=products)


def failure_mode_counts(detail: DataFrame, plants: Iterable[str] | None = None) -> DataFrame:
    """Failed units by description; passing rows form the null group with 0."""
    out = evaluate_measures(detail, ("failure_description",), ("failed_units",), plant_code=plants)
    return out.orderBy(F.desc("failed_units"), F.asc_nulls_last("failure_description"))


def failure_category_counts(detail: DataFrame, plants: Iterable[str] | None = None) -> DataFrame:
    return evaluate_measures(detail, ("failure_category",), ("failed_units",), plant_code=plants)


def failure_hotspots(detail: DataFrame, plants: Iterable[str] | None = None) -> DataFrame:
    """Failures by line, station and description, with the group's and the line-station's defect rate."""
    keys = ["line_code", "station_code", "failure_description"]
    g = slice_rows(detail, plant_code=plants).groupBy(*keys).agg(
        M.failed_units().alias("failed_units"), M.total_tests().alias("_rows")
    )
    # The grouped table is small (line x station x description); the window sums it per line-station.
    line_station = Window.partitionBy("line_code", "station_code")
    return g.select(
        *keys,
        "failed_units",
        F.try_divide(F.col("failed_units").cast("double"), F.col("_rows").cast("double")).alias("defect_rate"),
        F.try_divide(
            F.col("failed_units").cast("double"), F.sum("_rows").over(line_station).cast("double")
        ).alias("line_station_defect_rate"),
    )


def kpi_cube(detail: DataFrame, dims: Sequence[str] = ("plant_code", "product_code", "shift_name")) -> DataFrame:
    """All report measures for every combination of dims with subtotals (null means all).

    Units are added up once, by all dims together; only these totals take part in the subtotals.
    """
    attained = F.when(F.col("cycle_time_seconds") <= F.col("target_cycle_seconds"), 1)
    totals = detail.groupBy(*dims).agg(
        M.total_tests().alias("_tests"), M.passed_units().alias("_passed"), M.failed_units().alias("_failed"),
        F.sum("cycle_time_seconds").alias("_seconds"), F.count("cycle_time_seconds").alias("_timed"), F.sum(attained).alias("_attained"),
    )
    tests, passed, failed = F.sum("_tests"), F.sum("_passed"), F.sum("_failed")
    return totals.cube(*dims).agg(
        tests.alias("total_tests"),
        passed.alias("passed_units"),
        failed.alias("failed_units"),
        ratio(passed, tests).alias("first_pass_yield"),
        ratio(failed, tests).alias("defect_rate"),
        ratio(F.sum("_seconds"), F.sum("_timed")).alias("average_cycle_time"),
        ratio(F.sum("_attained"), tests).alias("cycle_target_attainment"),
    )


def calendar_parts(d: Column | str) -> dict[str, Column]:
    """Civil calendar attributes of a date column."""
    d = F.col(d) if isinstance(d, str) else d
    return {
        "year": F.year(d).cast("int"),
        "quarter_no": F.quarter(d).cast("int"),
        "quarter_label": quarter_label(F.quarter(d)),
        "month_no": F.month(d).cast("int"),
        "month_name": month_name(d),
        "day": F.dayofmonth(d).cast("int"),
    }


def calendar_dimension(detail: DataFrame, date_col: str = "test_date") -> DataFrame:
    """Every day from 1 January of the earliest year to 31 December of the latest, with civil parts."""
    bounds = detail.agg(F.min(F.year(date_col)).alias("lo"), F.max(F.year(date_col)).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(
            F.sequence(F.make_date("lo", F.lit(1), F.lit(1)), F.make_date("hi", F.lit(12), F.lit(31)))
        ).alias("calendar_date")
    )
    parts = calendar_parts("calendar_date")
    return days.select(
        "calendar_date",
        parts["year"].alias("year"),
        parts["quarter_no"].alias("quarter_no"),
        parts["quarter_label"].alias("quarter_label"),
        parts["month_no"].alias("month_no"),
        parts["month_name"].alias("month_name"),
        parts["day"].alias("day"),
    )


def detail_with_calendar(detail: DataFrame) -> DataFrame:
    """Calendar attributes of each unit's test date.

    The calendar row of a date is a pure function of the date, so the
    attributes are computed in place rather than joined: the same values as a
    lookup in calendar_dimension, without a join.
    """
    parts = calendar_parts("test_date")
    return detail.select(
        "test_result_id",
        "test_date",
        "test_year",
        parts["year"].alias("year"),
        parts["quarter_label"].alias("quarter_label"),
        parts["month_name"].alias("month_name"),
        parts["day"].alias("day"),
    )


def date_hierarchy_rollup(detail: DataFrame) -> DataFrame:
    """Measures at year, quarter, month and day level plus a grand total, from the totals of each day."""
    parts = calendar_parts("test_date")
    daily = detail.groupBy("test_date").agg(
        M.total_tests().alias("_tests"), M.passed_units().alias("_passed"), M.failed_units().alias("_failed")
    )
    with_parts = daily.select(
        parts["year"].alias("year"),
        parts["quarter_no"].alias("quarter_no"),
        parts["month_no"].alias("month_no"),
        parts["day"].alias("day"),
        "_tests",
        "_passed",
        "_failed",
    )
    g = with_parts.rollup("year", "quarter_no", "month_no", "day").agg(
        F.sum("_tests").alias("total_tests"),
        F.sum("_passed").alias("passed_units"),
        F.sum("_failed").alias("failed_units"),
        F.grouping_id("year", "quarter_no", "month_no", "day").alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("day"))
        .when(F.col("_gid") == 1, F.lit("month"))
        .when(F.col("_gid") == 3, F.lit("quarter"))
        .when(F.col("_gid") == 7, F.lit("year"))
        .otherwise(F.lit("total"))
    )
    return g.select(
        level.alias("level"),
        "year",
        "quarter_no",
        "month_no",
        "day",
        "total_tests",
        "passed_units",
        "failed_units",
        F.try_divide(F.col("passed_units").cast("double"), F.col("total_tests").cast("double")).alias("first_pass_yield"),
    )
