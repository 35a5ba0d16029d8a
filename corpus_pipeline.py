"""From raw documents to training windows: five stages, each over all that the one before kept.

``STAGES`` lists them in order. A stage takes the session, the documents and the folder of
the tables, and returns documents with the same columns; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstscope.llm.languages import UNDETERMINED, fit_language_filters
from burstscope.llm.leaks import drop_leaks
from burstscope.llm.near_copies import drop_near_copies
from burstscope.llm.packing import pack_documents
from burstscope.llm.personal_data import remove_personal_data
from burstscope.llm.queries import held_out, tokenizer_path
from burstscope.llm.tables import store
from burstscope.sources.tables import read_table

#: Documents are rejected if less than this share of their letter runs belongs to any one language.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter or in no language that the labels cover."""
    found = fit_language_filters(docs.where(~held_out())).column(F.col("text"))
    known = (found["lang_pred"] != UNDETERMINED) & (found["score"] >= MIN_LANGUAGE_SCORE)
    return docs.where(known)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return drop_near_copies(docs, words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_leaks(docs, read_table(spark, root, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by placeholders and correct the documents' length."""
    clean = remove_personal_data(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_windows(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut and pack the documents' tokens into training windows."""
    return pack_documents(docs, tokenizer_path()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stages to ``documents``, storing what each returns before the next reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
