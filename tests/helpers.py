import datetime
import decimal
import math
from collections import Counter

from fabyield import schemas
from fabyield.plans.model import build_model
from fabyield.sources.extracts import table_path


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("num", round(v, 9))
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 9))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def as_multiset(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(spark_rows, sql_rows):
    a, b = as_multiset(spark_rows), as_multiset(sql_rows)
    only_spark = list((a - b).elements())[:5]
    only_sql = list((b - a).elements())[:5]
    assert a == b, f"spark-only {only_spark}; sql-only {only_sql}"


def line(number, serial, outcome="PASS", cycle="10.00", operator="OP1", failure="", lot="LOT", station="S1", shift="Day",
         limits="0.5,1.5", row=None):
    """A made-up line of a tester export file."""
    return (f"a.csv,{number},{row or number},{serial},{lot},L1,PR,{station},{shift},2026-01-05 10:00:00,{outcome},{failure},{cycle},"
            f"1.0,{limits},{operator}\n")


def model_of(spark, folder, *rows, **tables):
    """A load of made-up rows; tables replaces made-up extracts."""
    folder.mkdir()
    ready = {
        "plant_sites": [("P1", "Plant", "X", "UTC")], "production_lines": [("L1", "P1", "Line")],
        "products": [("PR", "Prod", "Fam", decimal.Decimal("30.00"))], "test_stations": [("S1", "Station", "AOI")],
        "failure_modes": [("FM", "Cat", "Desc")], "production_lots": [("LOT", "L1", "PR", datetime.date(2026, 1, 1))],
        "tester_exports": [(f[0], int(f[1]), *f[2:]) for f in (r.strip().split(",") for r in rows)],
    }
    for table, values in (ready | tables).items():
        spark.createDataFrame(values, schemas.EXTRACTS[table]).write.parquet(table_path(str(folder), table))
    return build_model(spark, str(folder))
