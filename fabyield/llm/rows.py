"""Row identity, saved intermediate tables and text normalisation shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fabyield.sources.workspace import new_run_dir

#: The columns that name a row of a stored table for good.
ROW = ["row_file", "row_number"]

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """df written once below the shared checkpoint folder and read back, so that later steps never recompute it."""
    path = f"{new_run_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _places() -> list[Column]:
    return [F.col("_metadata.file_path").alias(ROW[0]), F.col("_metadata.row_index").alias(ROW[1])]


def _from_files(docs: DataFrame) -> bool:
    """Whether docs is a table in files with no more than filters and projections on it, so that no place occurs twice."""
    plan = docs._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias", "View"):
        plan = plan.children().head()
    if plan.children().size():
        return False
    try:
        docs.select(*_places())
        return True
    except AnalysisException:
        return False


def stored(docs: DataFrame) -> DataFrame:
    """docs if its rows come straight from files, else docs written once and read back."""
    return docs if _from_files(docs) else saved(docs, "rows")


def located(docs: DataFrame, *columns: Column) -> DataFrame:
    """The given columns and ROW, the file and position of each row.

    Ids may be null or repeated; the position in storage never is. To match ROW
    of two results over a table that does not come from files, pass stored(docs) to both.
    """
    return stored(docs).select(*columns, *_places())


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """docs without the rows that dropped names by ROW; all columns as they are."""
    docs = stored(docs)
    whole = F.struct(*[docs[c] for c in docs.columns]).alias("whole")
    return located(docs, whole).join(dropped.select(*ROW), ROW, "left_anti").select("whole.*")


def slices(batches: Iterator[pa.RecordBatch], most: int = 1 << 22, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of the batches in runs that hold at most `most` bytes of text (or list entries) each; a longer row comes alone."""
    for batch in batches:
        values = batch.column(column)
        sizes = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
        ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(), dtype=np.int64)
        at = 0
        while at < len(batch):
            to = max(at + 1, np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right"))
            yield batch.slice(at, to - at)
            at = to


def ascii_lower(text: Column) -> Column:
    """text with A-Z lower-cased and every other character as it is; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
