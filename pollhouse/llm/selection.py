"""Filter documents by a set of ids, avoiding a shuffle of their text where possible.

The ids are packed into one 64-bit bitmask per bucket of 64 consecutive ids. For dense ids this is much smaller than an
id list, so it can be broadcast for far larger corpora. Above the session's broadcast threshold, a shuffle join is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.operators.lookup import broadcast_if_small


def with_ids(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``chosen``, keeping all columns."""
    return _with_selection_flag(documents, chosen).filter("is_chosen").select("row.*")


def without_ids(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is non-null and not in ``chosen``, keeping all columns."""
    return (
        _with_selection_flag(documents, chosen).filter("NOT is_chosen").select("row.*")
    )


def one_row_each(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """Filter like :func:`with_ids` and deduplicate by ``doc_id``, keeping the row with the greatest ``text``."""
    duplicate_ids = broadcast_if_small(
        documents.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    duplicates = with_ids(documents, chosen.join(duplicate_ids, "doc_id", "left_semi"))
    deduped = (
        duplicates.groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), F.struct("text")).alias("row"))
        .select("row.*")
    )
    return with_ids(documents, chosen.join(duplicate_ids, "doc_id", "left_anti")).union(
        deduped
    )


def _with_selection_flag(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    bucket = F.expr("shiftright(bigint(doc_id), 6) AS run")
    bit = F.expr("shiftleft(1L, int(doc_id & 63))")
    bitmasks = broadcast_if_small(
        chosen.groupBy(bucket).agg(F.bit_or(bit).alias("mask"))
    )
    keyed_docs = documents.select(bucket, bit.alias("bit"), F.struct("*").alias("row"))
    return keyed_docs.join(bitmasks, "run", "left").withColumn(
        "is_chosen", F.expr("(nvl(mask, 0) & bit) <> 0")
    )
