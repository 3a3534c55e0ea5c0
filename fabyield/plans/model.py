"""The clean model of one load: conformed dimensions, staged rows, the gated
rows (fact plus quarantine) and the detail built on them.

build_model() runs the load into a fresh run folder:

  1. read and validate the six dimension extracts, conform them and write them;
  2. stage the export rows with dense load-order ids and write them;
  3. gate every staged row and write the result once, partitioned by the
     verdict, so the fact (accepted=true) and the quarantine (accepted=false)
     come out of a single pass and each reads only its own partition.

Reports run on the written tables, so the load is paid once and every report
starts from Parquet with column pruning and partition pruning.
"""

from __future__ import annotations

import os
import threading
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fabyield import schemas
from fabyield.operators.cleaning import gate_rows, resolved_rows
from fabyield.operators.conform import (
    DIMENSION_CODES,
    Dimensions,
    conform_all,
    load_report,
    validate_extracts,
)
from fabyield.operators.detail import unit_detail
from fabyield.sources.extracts import read_extract
from fabyield.sources.staging import stage_exports
from fabyield.sources.workspace import compiled_expressions, new_run_dir, settings

DIMENSION_TABLES = tuple(table for table, _ in DIMENSION_CODES.values())


def read_dimension_extracts(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {t: read_extract(spark, source_dir, t) for t in DIMENSION_TABLES}


def write_dimensions(spark: SparkSession, dims: Dimensions, out_dir: str) -> Dimensions:
    """Write the six conformed dimensions (replacing earlier contents) and read them back."""
    written = {}
    for name, df in dims.by_name().items():
        path = f"{out_dir}/dim_{name}"
        df.write.mode("overwrite").parquet(path)
        written[name] = spark.read.parquet(path)
    return Dimensions(
        plants=written["plant"],
        lines=written["line"],
        products=written["product"],
        stations=written["station"],
        failure_modes=written["failure_mode"],
        lots=written["lot"],
    )


def load_dimensions(spark: SparkSession, source_dir: str, out_dir: str) -> tuple[Dimensions, DataFrame]:
    """Validate, conform and write the dimensions; return them and the rows read/kept report."""
    extracts = read_dimension_extracts(spark, source_dir)
    validate_extracts(extracts)
    dims = write_dimensions(spark, conform_all(extracts), out_dir)
    return dims, load_report(extracts, dims)


@dataclass
class FactoryModel:
    """Handles on the written tables of one load."""

    source_dir: str
    run_dir: str
    dims: Dimensions
    dimension_report: DataFrame
    staged: DataFrame
    gated: DataFrame
    _detail: DataFrame | None = field(default=None, repr=False)

    @property
    def fact(self) -> DataFrame:
        return self.gated.where(F.col("accepted")).select(*schemas.FACT_COLUMNS)

    @property
    def quarantine(self) -> DataFrame:
        return self.gated.where(~F.col("accepted")).select(
            "raw_id", F.lit(schemas.REJECTION_REASON).alias("rejection_reason")
        )

    @property
    def detail(self) -> DataFrame:
        if self._detail is None:
            self._detail = unit_detail(self.fact, self.dims)
        return self._detail


def write_by_verdict(gated: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write gated rows partitioned by the verdict.

    Each task keeps a file open for both verdicts; by default, Spark sorts all rows by
    verdict first. It does so, too, as soon as a task has as many files open as it may.
    """
    spark = gated.sparkSession
    with settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "3"}), compiled_expressions(spark):
        gated.write.mode(mode).option("compression", "zstd").partitionBy("accepted").parquet(path)


def gate_and_write(spark: SparkSession, staged: DataFrame, dims: Dimensions, path: str,
                   prior_serials: DataFrame | None = None, prior_source_rows: DataFrame | None = None) -> DataFrame:
    """Gate the staged rows and write them once, partitioned by the verdict; see gate_rows for those of earlier loads."""
    # The resolved rows feed three branches of the gate (serial firsts,
    # source-row-number winners, the rows): parse them once, write them next
    # to the staging and read the narrow typed rows back for all three.
    resolved_path = f"{path}_resolved"
    with compiled_expressions(spark):
        resolved_rows(staged, dims).write.mode("errorifexists").option("compression", "zstd").parquet(resolved_path)
    gated = gate_rows(spark.read.parquet(resolved_path), prior_serials, prior_source_rows)
    gated = gated.withColumn("processed_at", F.current_timestamp())
    write_by_verdict(gated, path)
    return _read_gated(spark, gated, path)


def _read_gated(spark: SparkSession, gated: DataFrame, path: str) -> DataFrame:
    """Read gated rows back with the written schema (partition column last), so `accepted` stays Boolean."""
    fields = [f for f in gated.schema.fields if f.name != "accepted"] + [gated.schema["accepted"]]
    return spark.read.schema(StructType(fields)).parquet(path)


def build_model(spark: SparkSession, source_dir: str, run_dir: str | None = None,
                num_partitions: int | None = None, exports: DataFrame | None = None) -> FactoryModel:
    """Run the load of source_dir into a fresh run folder and return the model.

    `exports` optionally replaces the folder's tester_exports rows with a
    subset of sources.staging.read_exports() rows (for example one delivery).
    """
    run_dir = run_dir or new_run_dir(spark, "load")
    dims, report = load_dimensions(spark, source_dir, run_dir)
    staged = stage_exports(spark, source_dir, run_dir, num_partitions, exports=exports)
    gated = gate_and_write(spark, staged, dims, f"{run_dir}/gated")
    return FactoryModel(source_dir, run_dir, dims, report, staged, gated)


_MODELS: dict[tuple[str, str], tuple[tuple, FactoryModel]] = {}
_LOCK = threading.Lock()


def _input_state(spark: SparkSession, source_dir: str) -> tuple:
    """Changes whenever an input file is added, removed or written again; reads no file's content."""
    paths = [f"{source_dir}/{t}.parquet" for t in (*DIMENSION_TABLES, "tester_exports")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def model_for(spark: SparkSession, source_dir: str) -> FactoryModel:
    """The model of source_dir, built on first use within this Spark application and when its files change.

    Reports over the same source folder share one load instead of re-running
    the cleaning job for each of them.
    """
    where = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    key = (spark.sparkContext.applicationId, where)
    with _LOCK:
        state = _input_state(spark, source_dir)
        loaded, model = _MODELS.get(key, (None, None))
        if loaded != state:
            model = build_model(spark, source_dir)
            _MODELS[key] = state, model
        return model
