"""Deliveries appended one after the other give what one load of all files gives."""

import pytest
from pyspark.sql import functions as F

from fabyield.plans.incremental import append_exports
from fabyield.plans.model import build_model, model_for
from fabyield.sources.staging import read_exports

from .conftest import data_dir


def _rows(df):
    return sorted(df.drop("processed_at").collect(), key=lambda r: r[0])


def test_chained_deliveries_equal_a_full_load(spark):
    folder = data_dir("sf0.001")
    exports = read_exports(spark, folder)
    files = [r[0] for r in exports.select("export_file").distinct().orderBy("export_file").collect()]
    first, second = files[len(files) // 3], files[2 * len(files) // 3]
    name = F.col("export_file")
    middle = exports.where((name > first) & (name <= second))

    model = build_model(spark, folder, exports=exports.where(name <= first))
    for delivery in (middle, middle, exports.where(name > second)):  # the middle one arrives twice
        model = append_exports(spark, model, delivery)
        assert spark.read.parquet(f"{model.run_dir}/gated_resolved").count() == spark.read.parquet(f"{model.run_dir}/staged").count()

    whole = model_for(spark, folder)
    assert _rows(model.staged) == _rows(whole.staged)
    assert _rows(model.fact) == _rows(whole.fact)
    assert _rows(model.quarantine) == _rows(whole.quarantine)
