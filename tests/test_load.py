"""What the load reads and moves."""

from pyspark.sql import functions as F

from fabyield.operators import ordering
from fabyield.operators.cleaning import gate_rows
from fabyield.plans import jobs
from fabyield.plans.model import DIMENSION_TABLES, write_by_verdict
from fabyield.sources import staging
from fabyield.sources.extracts import read_extract, table_path

from .conftest import data_dir
from .helpers import line, model_of


def test_dimensions_load_without_any_export(spark, tmp_path):
    for table in DIMENSION_TABLES:
        read_extract(spark, data_dir("sf0.001"), table).write.parquet(table_path(str(tmp_path), table))
    assert jobs.load_dimensions(spark, str(tmp_path)).count() == 6


def test_tables_of_a_load_are_compressed_well(spark, tmp_path):
    model = model_of(spark, tmp_path / "in", line(1, "A"), line(2, "A"))
    files = model.staged.inputFiles() + model.gated.inputFiles() + spark.read.parquet(f"{model.run_dir}/gated_resolved").inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_the_gate_leaves_whole_rows_in_place(spark, tmp_path):
    model = model_of(spark, tmp_path / "in", line(1, "A"), line(2, "A"), line(3, "B"), line(4, "C", row=3))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be broadcast
    try:
        gated = gate_rows(spark.read.parquet(f"{model.run_dir}/gated_resolved"))
        assert "SortMergeJoin" not in gated._jdf.queryExecution().executedPlan().toString()
        rules = dict(gated.select("raw_id", "failed_rules").collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert rules == {1: [], 2: ["repeated_serial"], 3: [], 4: ["repeated_source_row_number"]}


def test_staging_many_rows_sorts_them_in_more_parts(spark, tmp_path, monkeypatch):
    parts = []

    def number(tagged, *args):
        parts.append(tagged.select("_ord_part").distinct().count())
        return ordering.attach_ordinal(tagged, *args)

    monkeypatch.setattr(staging, "attach_ordinal", number)
    monkeypatch.setattr(ordering, "SORTED_ROWS", 2, raising=False)
    model = model_of(spark, tmp_path / "in", *[line(n, f"S{n}") for n in range(1, 61)])
    assert parts[0] > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [r[0] for r in model.staged.orderBy("file_line").select("raw_id").collect()] == list(range(1, 61))


def test_gated_rows_are_written_by_verdict(spark, tmp_path):
    rows = spark.range(0, 100, 1, 1).select("id", (F.col("id") % 3 == 0).alias("accepted"))
    write_by_verdict(rows, f"{tmp_path}/gated")
    assert spark.read.parquet(f"{tmp_path}/gated").where("accepted = 'true'").count() == 34
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
