"""Tokens, vocabulary and L2-normalized TF-IDF, in long form and as ML vectors.

Long form ``(id, term, weight)`` serves relational work (explanations, cluster
terms); the vector form feeds Spark ML estimators. Both come from one vocabulary
table, so a term's index in the vectors is its rank - 1 in the vocabulary.

idf(t) = ln((1 + N) / (1 + doc_freq(t))) + 1; a review's raw weight of t is its
count of t times idf(t); weights are divided by the review's L2 norm. Terms
outside the vocabulary are ignored, so a text may have an all-zero vector.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, SQLTransformer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstscope.functions.text import ENGLISH_STOP_WORDS, TOKEN_PATTERN, word_tokens


def tokenize(df: DataFrame, id_col: str, text: str, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """One row per input row: the id and its lower-case word tokens without stop words."""
    return df.select(id_col, word_tokens(text, stop_words).alias("tokens"))


def term_counts(tokens: DataFrame, id_col: str) -> DataFrame:
    """Long form ``(id, term, tf)``: how often each term occurs in each row."""
    return (
        tokens.select(id_col, F.explode("tokens").alias("term"))
        .groupBy(id_col, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def vocabulary(counts: DataFrame, size: int = 20_000) -> DataFrame:
    """The ``size`` terms with the highest total count (ties by term), ranked from 1.

    Term totals are a grouped aggregate; the top-k keeps ``size`` rows per partition
    before one merge, and the rank window runs over those ``size`` rows only.
    """
    return most_frequent(term_totals(counts), size)


def term_totals(counts: DataFrame, *by: Column) -> DataFrame:
    """Total and document count of each term, within each value of ``by`` if given."""
    return counts.groupBy(*by, "term").agg(F.sum("tf").alias("total_count"), F.count(F.lit(1)).alias("doc_freq"))


def most_frequent(totals: DataFrame, size: int) -> DataFrame:
    """The ``size`` terms with the highest total count (ties by term), ranked from 1."""
    top = totals.orderBy(F.desc("total_count"), F.asc("term")).limit(size)
    w = Window.orderBy(F.desc("total_count"), F.asc("term"))
    return top.select("term", F.row_number().over(w).cast("int").alias("rank"), "total_count", "doc_freq")


def with_idf(vocab: DataFrame, n_docs: int) -> DataFrame:
    """Vocabulary plus ``idf = ln((1 + N) / (1 + doc_freq)) + 1``."""
    return vocab.withColumn("idf", F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("doc_freq"))) + F.lit(1.0))


def tfidf_long(counts: DataFrame, vocab_idf: DataFrame, id_col: str) -> DataFrame:
    """L2-normalized TF-IDF in long form ``(id, term, weight)``; rows without known terms vanish.

    The vocabulary is bounded by its size parameter, so it is broadcast.
    """
    raw = counts.join(F.broadcast(vocab_idf.select("term", "rank", "idf")), "term").withColumn(
        "_raw", F.col("tf") * F.col("idf")
    )
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, "term", (F.col("rank") - 1).alias("index"), (F.col("_raw") / norm).alias("weight"))


@dataclass
class TfidfModel:
    """A fitted vocabulary with idf weights."""

    vocab: DataFrame  # term, rank, total_count, doc_freq, idf
    terms: list[str]
    idf: list[float]
    n_docs: int

    def vectorizer(self, text: str = "text", output: str = "features") -> PipelineModel:
        """A saveable Spark ML pipeline: text -> tokens -> counts -> tf-idf -> L2 normalized.

        Spark ML needs one term at least, so an empty vocabulary holds the empty string, which is no token.
        """
        terms, idf = (self.terms, self.idf) if self.terms else ([""], [1.0])
        stop = ", ".join("'" + w + "'" for w in sorted(set(ENGLISH_STOP_WORDS)))
        pattern = TOKEN_PATTERN.replace("\\", "\\\\")
        tokens_sql = (
            f"SELECT *, filter(coalesce(regexp_extract_all(lower(`{text}`), '{pattern}', 0), array()), "
            f"t -> NOT t IN ({stop})) AS _tokens FROM __THIS__"
        )
        stages = [
            SQLTransformer(statement=tokens_sql),
            CountVectorizerModel.from_vocabulary(terms, inputCol="_tokens", outputCol="_tf"),
            ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="_tf", outputCol="_tfidf"),
            Normalizer(p=2.0, inputCol="_tfidf", outputCol=output),
        ]
        return PipelineModel(stages=stages)


def fit_tfidf(tokens: DataFrame, id_col: str, size: int = 20_000) -> tuple[TfidfModel, DataFrame]:
    """Fit the vocabulary and idf on ``tokens``; return the model and the term counts."""
    counts = term_counts(tokens, id_col)
    n_docs = tokens.count()
    # Every use of the weights reads the vocabulary again; kept, it costs one pass over the texts.
    vocab = with_idf(vocabulary(counts, size), n_docs).persist()
    return tfidf_model(vocab, n_docs), counts


def tfidf_model(vocab: DataFrame, n_docs: int) -> TfidfModel:
    """The model of a vocabulary with idf weights, which its size bounds."""
    rows = vocab.orderBy("rank").select("term", "idf").collect()
    return TfidfModel(vocab, [r["term"] for r in rows], [float(r["idf"]) for r in rows], n_docs)


def vocab_from_model(spark, terms: list[str], idf: list[float]) -> DataFrame:
    """The (term, rank, idf) table of a fitted model, for long-form weighting of new texts."""
    return spark.createDataFrame(
        [(t, i + 1, float(w)) for i, (t, w) in enumerate(zip(terms, idf))], "term string, rank int, idf double"
    )
