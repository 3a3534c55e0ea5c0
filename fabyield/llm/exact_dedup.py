"""Exact deduplication by a stateful stream that keeps one entry per distinct text, for good.

The stream's state lives in RocksDB on the executors' disks and in the stream's
checkpoint. It never expires and holds, for each digest, the identifier and the
location of the row to keep and how many rows were seen. A digest that was seen
more than once is a hit; hits are decided by comparing the whole texts.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fabyield.llm.rows import ROW, ascii_lower, located, saved, stored
from fabyield.sources.workspace import new_run_dir

_STATE = "spark.sql.streaming.stateStore"
#: State on disk; without space set aside in advance, which for many small states is more than they hold.
_SETTINGS = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.allowFAllocate": "false",
}


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


@contextmanager
def _state_on_disk(spark: SparkSession):
    before = {name: spark.conf.get(name, None) for name in _SETTINGS}
    for name, value in _SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def observe(spark: SparkSession, digests: str, state: str) -> DataFrame:
    """Add the rows that are new in folder `digests` to the state, and return the whole state.

    digests holds Parquet files with text_sha256, doc_id and ROW; files seen in
    an earlier call with the same state folder are not read again. Rows of the
    result: text_sha256, keep (the row with the largest doc_id, null being the
    smallest; ties go to the last in storage) and group_size.
    """
    schema = spark.read.parquet(digests).schema
    keep = F.max(F.struct("doc_id", *ROW))
    groups = spark.readStream.schema(schema).parquet(digests).groupBy("text_sha256").agg(keep, F.count("*"))
    with _state_on_disk(spark):
        stream = groups.writeStream.format("noop").outputMode("update").option("checkpointLocation", state)
        stream.trigger(availableNow=True).start().awaitTermination()
        entries = spark.read.format("statestore").load(state)
    names = entries.schema["value"].dataType.names
    return entries.select("key.text_sha256", F.col("value")[names[0]].alias("keep"),
                          F.col("value")[names[1]].alias("group_size"))


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """doc_id, ROW, keep_id, group_size, kept and text_sha256, one row for each row of docs.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    Of equal texts the row with the largest doc_id is kept; of rows that repeat
    this id too, one. Texts that share a digest but differ are told apart by
    their bytes. Other columns of docs are ignored.
    """
    spark, docs = docs.sparkSession, stored(docs)
    text = ascii_lower(F.col("text"))
    rows = saved(located(docs, F.col("doc_id"), digest(text).alias("text_sha256")), "digests")
    source = rows.inputFiles()[0].rpartition("/")[0] if rows.inputFiles() else None
    if source is None:
        return _verdict(rows.withColumns({"keep": F.struct("doc_id", *ROW), "group_size": F.lit(1).cast("long")}))
    placed = rows.join(observe(spark, source, new_run_dir(spark, "digest-state")), "text_sha256")
    hits = placed.where("group_size > 1").select("text_sha256", "keep", "doc_id", *ROW)
    texts = saved(located(docs, text.alias("text")).join(hits, ROW), "digest-hits")
    return _verdict(placed.where("group_size = 1")).unionByName(_verdict(_compared(texts)))


def _compared(texts: DataFrame) -> DataFrame:
    """Hits with keep and group_size as their whole texts decide."""
    is_kept = " and ".join(f"{c} = keep.{c}" for c in ROW)
    kept = texts.where(is_kept).select("text_sha256", F.col("text").alias("kept_text"))
    other = F.when(F.col("text") != F.col("kept_text"), F.col("text")).alias("other_text")
    told = texts.drop("keep").join(kept, "text_sha256").select("text_sha256", "doc_id", *ROW, other)
    groups = told.groupBy("text_sha256", "other_text").agg(
        F.max(F.struct("doc_id", *ROW)).alias("keep"), F.count("*").alias("group_size"))
    same = F.expr("t.text_sha256 = g.text_sha256 and t.other_text <=> g.other_text")
    return told.alias("t").join(groups.alias("g"), same).select("t.text_sha256", "doc_id", *ROW, "keep", "group_size")


def _verdict(rows: DataFrame) -> DataFrame:
    kept = F.expr(" and ".join(f"{c} = keep.{c}" for c in ROW))
    return rows.select("doc_id", *ROW, F.col("keep.doc_id").alias("keep_id"), "group_size", kept.alias("kept"),
                       "text_sha256")
