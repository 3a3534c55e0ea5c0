"""Staging of raw tester export lines.

Every export line is kept as untouched text (spaces, case, nulls and empty
strings unchanged) and given a dense load-order id `raw_id`: the 1-based
position in the order export_file ascending (binary string order), then
file_line. Identical re-delivered rows take consecutive ids in either order.

The ids are computed once and stored in the files with the time of the load, so
any later session reads the same ids.
The numbering is a range partition plus per-partition offsets (see
operators.ordering); the physical position of the row in its source file is
the tiebreaker that keeps even a huge group of identical rows splittable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabyield import schemas
from fabyield.operators.ordering import attach_ordinal, partitions_to_sort, tag_range_positions
from fabyield.sources.extracts import read_extract
from fabyield.sources.workspace import new_run_dir

STAGED_COLUMNS = ("raw_id", "export_file", "file_line", *schemas.EXPORT_TEXT_FIELDS)
LOAD_ORDER = ("export_file", "file_line")


def default_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def stage_rows(spark: SparkSession, exports: DataFrame, out_path: str,
               tiebreak: tuple[str, ...] = (), num_partitions: int | None = None,
               start: int = 0, mode: str = "errorifexists") -> DataFrame:
    """Write `exports` with raw_id and loaded_at to out_path and return the staged columns.

    Ids run from start + 1; a later batch whose files all sort after the
    earlier ones continues the numbering of the earlier load.
    """
    n = num_partitions or partitions_to_sort(exports, default_partitions(spark))
    if "_src_file" in tiebreak:  # a hash tells identical rows of several files apart as well as the long name, and moves less
        exports = exports.withColumn("_src_file", F.hash("_src_file"))
    tagged = tag_range_positions(exports, [*LOAD_ORDER, *tiebreak], n)
    ranged = f"{new_run_dir(spark, 'staging')}/ranged"  # the partitions have to be written before their rows are counted
    tagged.drop(*tiebreak).write.option("compression", "zstd").parquet(ranged)
    numbered = attach_ordinal(spark.read.parquet(ranged), "raw_id", start)
    numbered = numbered.select(*STAGED_COLUMNS, F.current_timestamp().alias("loaded_at"))
    numbered.write.mode(mode).option("compression", "zstd").parquet(out_path)
    return spark.read.parquet(out_path).select(*STAGED_COLUMNS)


POSITION_COLUMNS = ("_src_file", "_src_row")


def read_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tester_exports table with each row's physical position (file, row index) attached."""
    return read_extract(spark, source_dir, "tester_exports").select(
        "*",
        F.col("_metadata.file_path").alias("_src_file"),
        F.col("_metadata.row_index").alias("_src_row"),
    )


def stage_exports(spark: SparkSession, source_dir: str, run_dir: str,
                  num_partitions: int | None = None, exports: DataFrame | None = None,
                  start: int = 0, name: str = "staged") -> DataFrame:
    """Stage tester exports (by default the table of source_dir) into run_dir.

    `exports`, when given, is a subset of read_exports() rows (position
    columns included), such as one delivery batch.
    """
    rows = exports if exports is not None else read_exports(spark, source_dir)
    return stage_rows(spark, rows, f"{run_dir}/{name}", POSITION_COLUMNS, num_partitions, start)
