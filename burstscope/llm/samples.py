"""Bounded training samples in which known labels are not thinned out by unlabelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstscope.llm.tables import store


def draw_labelled(rows: DataFrame, labels: DataFrame, id_col: str, label: Column, size: int) -> DataFrame:
    """``rows`` (with an ``id``) of about ``size`` labelled and as many unlabelled documents, with their ``label``.

    All labelled documents are taken if there are no more than ``size``, however many others
    there are. Only ids are joined to the labels; texts are read for the drawn ones alone.
    """
    known = labels.select(F.col(id_col).alias("id"), label.alias("label")).dropna().dropDuplicates(["id"])
    ids = store(rows.select("id").dropna().join(known, "id", "left"), "labelled-ids")
    total, labelled = ids.agg(F.count("*"), F.count("label")).first()
    share = F.when(F.col("label").isNull(), min(1.0, size / max(total - labelled, 1))).otherwise(min(1.0, size / max(labelled, 1)))
    drawn = ids.where(F.abs(F.xxhash64("id") % 1_000_003) < 1_000_003 * share).dropDuplicates(["id"])
    return rows.join(F.broadcast(drawn), "id")  # no more than twice the size
