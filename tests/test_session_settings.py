import pytest

from fabyield.plans import model
from fabyield.sources.workspace import settings

LIMIT = "spark.sql.codegen.hugeMethodLimit"


def test_settings_end_with_their_block(spark):
    before = spark.conf.get(LIMIT)
    with pytest.raises(ValueError), settings(spark, {LIMIT: "123"}):
        assert spark.conf.get(LIMIT) == "123"
        raise ValueError
    assert spark.conf.get(LIMIT) == before


def test_the_load_parses_its_rows_in_compiled_methods(spark, tmp_path, monkeypatch):
    limits = []

    def parse(staged, dims):
        limits.append(int(spark.conf.get(LIMIT)))
        raise InterruptedError

    monkeypatch.setattr(model, "resolved_rows", parse)
    with pytest.raises(InterruptedError):
        model.gate_and_write(spark, spark.range(1), None, f"{tmp_path}/gated")
    assert limits == [8000]
