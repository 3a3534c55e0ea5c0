"""Publishing: the views return the jobs' rows, the clustered copy keeps the fact's rows."""

from pyspark.sql import functions as F
from fabyield.plans import jobs
from fabyield.plans.model import model_for

from .conftest import TABLES, data_dir


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_new_export_file_is_loaded(spark, tmp_path):
    for table in TABLES:
        spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    exports = spark.read.parquet(f"{tmp_path}/tester_exports.parquet")
    before = jobs.load_summary(spark, str(tmp_path)).first()
    more = exports.limit(5).withColumn("export_file", F.lit("landing/tester-exports/2026/02/01/ICT-01_20260201_b0001.csv"))
    more.coalesce(1).write.mode("append").parquet(f"{tmp_path}/tester_exports.parquet")
    after = jobs.load_summary(spark, str(tmp_path)).first()
    assert after[0] == before[0] + 5
