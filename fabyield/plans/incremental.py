"""Appending a delivery of new export files to an existing load.

The result equals a full reload of all files when every new file sorts after
every file already loaded (new ids continue the old numbering). A new row is
the first load of its serial only if no earlier staged row, accepted or not,
carried that serial; its source row number must not repeat one taken by an
accepted row. Files already loaded are skipped, so a rerun adds nothing. The
result is a model like that of a full load, on which the next delivery builds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabyield.functions.text import norm
from fabyield.plans.model import FactoryModel, gate_and_write
from fabyield.sources.staging import stage_exports
from fabyield.sources.workspace import new_run_dir


class OutOfOrderBatch(ValueError):
    """A new file sorts before a file of the existing load."""


def append_exports(spark: SparkSession, model: FactoryModel, batch: DataFrame, run_dir: str | None = None) -> FactoryModel:
    """The model after staging and gating a batch of export rows (read_exports() rows) behind those it has."""
    run_dir = run_dir or new_run_dir(spark, "append")
    loaded_files = model.staged.select("export_file").distinct()
    new = batch.join(loaded_files, "export_file", "left_anti")
    bounds = model.staged.agg(F.max("export_file").alias("last_file"), F.max("raw_id").alias("last_id")).crossJoin(
        new.agg(F.min("export_file").alias("first_new"))
    ).first()
    if bounds["first_new"] is not None and bounds["last_file"] is not None and bounds["first_new"] <= bounds["last_file"]:
        raise OutOfOrderBatch(f"new file {bounds['first_new']} sorts before loaded file {bounds['last_file']}")
    staged = stage_exports(spark, model.source_dir, run_dir, exports=new, start=bounds["last_id"] or 0)
    prior_serials = model.staged.select(norm("serial_number").alias("serial_key"))
    prior_srns = model.fact.select("source_row_number")
    gated = gate_and_write(spark, staged, model.dims, f"{run_dir}/gated", prior_serials, prior_srns)
    return FactoryModel(
        model.source_dir,
        run_dir,
        model.dims,
        model.dimension_report,
        model.staged.unionByName(staged),
        model.gated.unionByName(gated),
    )
