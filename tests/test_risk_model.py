"""The failure risk model beats chance on held-out units and scores every unit."""

from fabyield.operators.risk import train_failure_risk
from fabyield.plans.model import model_for

from .conftest import data_dir


def test_held_out_auc_and_scores(spark):
    detail = model_for(spark, data_dir("sf0.01")).detail
    model = train_failure_risk(detail)
    assert model.held_out_auc > 0.55
    scored = model.score_units(detail)
    assert scored.count() == detail.count()
    bounds = scored.agg({"failure_probability": "min"}).first()[0], scored.agg({"failure_probability": "max"}).first()[0]
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    names = model.coefficients()
    levels = {f"{c}_vec_{r[0]}" for c in ("line_code", "shift_name", "product_code", "station_code") for r in detail.select(c).distinct().collect()}
    assert levels < set(names) and "day_number" in names
    assert names["station_code_vec_ICT-03"] > names["station_code_vec_ICT-01"]  # its failures rise in the data
