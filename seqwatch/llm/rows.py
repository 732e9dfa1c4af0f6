"""Tell the rows of a table of texts apart, so that a verdict on one text doesn't strike another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(docs: DataFrame) -> Column:
    """The same for rows with equal doc_id, text and, if the table has one, lang; null is a value of its own."""
    names = [c for c in ("doc_id", "text", "lang") if c in docs.columns]
    return F.xxhash64(*(x for c in names for x in (F.isnull(c), F.col(c))))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """The rows of a table as structs in ``row``, with their ``key``, so that no column name can clash."""
    return docs.select(row_key(docs).alias("key"), F.struct("*").alias("row"))


def without_rows(docs: DataFrame, refused: DataFrame) -> DataFrame:
    """The rows whose key isn't in the only column of ``refused``, with all their columns."""
    return keyed_rows(docs).join(refused.toDF("key").distinct(), "key", "left_anti").select("row.*")
