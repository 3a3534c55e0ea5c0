"""Process reports and risk drivers, by hand and against an independent solver."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from fabyield.operators import process, reports, risk

DETAIL = ("station_code string, product_code string, line_code string, shift_name string, test_date date, pass_count int, "
          "fail_count int, measurement_value double, lower_spec_limit double, upper_spec_limit double")
DAY = dt.date(2026, 1, 5)


def units(spark, rows):
    """Made-up units: (station, product, line, shift, date, failed, measured value)."""
    detail = spark.createDataFrame([(*r[:5], 1 - r[5], r[5], r[6], 0.0, 10.0) for r in rows], DETAIL)
    return detail.withColumns({c: F.col(c).cast("decimal(12,4)") for c in ("measurement_value", "lower_spec_limit", "upper_spec_limit")})


def test_capability(spark):
    detail = units(spark, [("S", "P", "L", "Day", DAY, 0, v) for v in (4.0, 6.0, 8.0)] + [("T", "P", "L", "Day", DAY, 0, 1.0)] +
                   [("U", "P", "L", "Day", DAY, 0, v) for v in (0.1, 0.1, 0.1)] + [("V", "P", "L", "Day", DAY, 0, None)])
    found = {r.station_code: r[4:] for r in process.process_capability(detail).collect()}
    assert found["S"] == pytest.approx((3, 6.0, 2.0, 10 / 12, 4 / 6))
    assert found["T"] == (1, 1.0, None, None, None) and found["U"][2:] == (0.0, None, None) and "V" not in found


def test_rate_on_the_control_limit_gives_no_signal(spark):
    # 100 units with 10 failures: centre 0.1. Of 9 units, the limit is 0.1 + 3 * 0.1 = 0.4; of 36, it is 0.25, met by 9 failures.
    def day(n, tested, failed):
        return [("S", "P", "L", "Day", DAY + dt.timedelta(n), int(i < failed), 1.0) for i in range(tested)]

    found = {r.test_date.day: r.signal for r in process.yield_control_chart(units(spark, day(0, 36, 9) + day(1, 64, 1))).collect()}
    assert found == {5: "none", 6: "none"}
    found = {r.test_date.day: r.signal for r in process.yield_control_chart(units(spark, day(0, 36, 10) + day(1, 64, 0))).collect()}
    assert found == {5: "high", 6: "none"}


def test_figures_of_groups_add_up(spark):
    detail = units(spark, [("S", "P", None, "Day", DAY, 0, 1.5), ("S", "Q", "L", "Day", DAY, 1, None), ("T", "Q", "M", "Day", DAY, 1, 2.0)])
    figures = ("measurement_value_count", "measurement_value_sum", "fail_count_sum")
    every = reports.evaluate_measures(detail, (), figures).first()
    parts = reports.evaluate_measures(detail, ("line_code",), figures).collect()
    assert tuple(every) == (2, 3.5, 2.0) and len(parts) == 3
    assert tuple(map(sum, zip(*([x or 0 for x in r[1:]] for r in parts), strict=True))) == tuple(every)
    assert reports.evaluate_measures(detail, (), ("total_tests",), line_code=[None, "M"]).first()[0] == 2
    with pytest.raises(ValueError, match="neither"):
        reports.evaluate_measures(detail, (), ("nonsense",))


def test_risk_drivers_equal_gradient_descent(spark):
    draw = np.random.default_rng(4)
    rows = [(f"S{draw.integers(3)}", f"P{draw.integers(2)}", f"L{draw.integers(3)}", "Day", DAY + dt.timedelta(int(draw.integers(60))), 0, 1.0)
            for _ in range(600)]
    rows = [(*r[:5], int(draw.random() < 0.1 + 0.2 * (r[0] == "S1") + 0.1 * (r[2] == "L2")), 1.0) for r in rows]
    names = sorted({("station", r[0]) for r in rows} | {("product", r[1]) for r in rows} | {("line", r[2]) for r in rows} |
                   {("shift", r[3]) for r in rows} | {("month", f"{r[4]:%Y-%m}") for r in rows})
    table = np.array([[n in (("station", r[0]), ("product", r[1]), ("line", r[2]), ("shift", r[3]), ("month", f"{r[4]:%Y-%m}"))
                       for n in names] for r in rows], float)
    failed, x, constant = np.array([r[5] for r in rows]), np.zeros(len(names)), 0.0
    for _ in range(60_000):
        miss = 1 / (1 + np.exp(-(table @ x + constant))) - failed
        x, constant = x - 0.5 * (table.T @ miss / len(rows) + 0.00001 * x), constant - 0.5 * miss.mean()
    found = {(r.factor, r.level): r for r in risk.failure_risk_drivers(units(spark, rows)).collect()}
    assert set(found) == set(names)
    for k, (factor, level) in enumerate(names):
        same = [j for j, n in enumerate(names) if n[0] == factor]
        assert found[factor, level].odds_ratio == pytest.approx(np.exp(x[k] - (table[:, same] @ x[same]).mean()), rel=1e-4)
        assert found[factor, level].units == table[:, k].sum()


def test_risk_drivers_without_failures(spark):
    found = risk.failure_risk_drivers(units(spark, [("S", "P", "L", "Day", DAY, 0, 1.0)])).collect()
    assert [r.odds_ratio for r in found] == [None] * 5
    assert risk.failure_risk_drivers(units(spark, [("S", "P", "L", "Day", DAY, 0, 1.0)]).limit(0)).count() == 0
