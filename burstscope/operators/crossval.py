"""Cross-validation that holds out whole groups, such as all reviews of a game.

The groups are dealt to folds of near-equal size. Terms are counted once, per fold; the
vocabulary and document frequencies of a fold's training rows are sums over the other folds'
counts. The folds' models are fitted side by side.
"""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burstscope.functions.stats import safe_ratio
from burstscope.operators import logistic, textfeatures


def deal_groups(rows: DataFrame, group: str, folds: int) -> DataFrame:
    """``(group, fold)``: every group in one fold from 1 to ``folds``, none empty if there are enough groups.

    Groups are dealt by descending size, forth and back, so the folds' rows stay near equal.
    The window runs over one row per group.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    at = F.row_number().over(Window.orderBy(F.desc("n"), F.asc_nulls_last(group))) - 1
    turn = at % (2 * folds)
    return sizes.select(group, (F.least(turn, 2 * folds - 1 - turn) + 1).cast("int").alias("fold"))


def grouped_predictions(rows: DataFrame, key: str, text: str, label: str, group: str, folds: int = 5,
                        vocab_size: int = 20_000, C: float = 1.0) -> DataFrame:
    """``rows`` with their ``fold`` and the class-1 ``probability`` by a model fitted on all other folds.

    TF-IDF, class weights and logistic regression are those of the text model, from the
    training rows alone. The probability is null where the other folds lack a class.
    """
    of_group = deal_groups(rows, group, folds).withColumnRenamed(group, "_group")
    dealt = rows.join(of_group, F.col(group).eqNullSafe(F.col("_group"))).drop("_group").persist()
    classes = {(r["fold"], r[label]): r["n"] for r in dealt.groupBy("fold", label).agg(F.count(F.lit(1)).alias("n")).collect()}
    tokens = textfeatures.tokenize(dealt.select(F.struct("fold", key).alias("_at"), text), "_at", text)
    totals = textfeatures.term_totals(textfeatures.term_counts(tokens, "_at"), F.col("_at.fold").alias("fold")).persist()

    def predict(fold: int) -> DataFrame:
        test = dealt.where(F.col("fold") == fold)
        sizes = {c: sum(n for (f, k), n in classes.items() if f != fold and k == c) for c in (0, 1)}
        if not all(sizes.values()):
            return test.withColumn("probability", F.lit(None).cast("double"))
        n_docs = sum(sizes.values())
        others = totals.where(F.col("fold") != fold).groupBy("term").agg(F.sum("total_count").alias("total_count"), F.sum("doc_freq").alias("doc_freq"))
        model = textfeatures.tfidf_model(textfeatures.with_idf(textfeatures.most_frequent(others, vocab_size), n_docs), n_docs)
        vectorizer = model.vectorizer(text=text, output="_features")
        weight = F.when(F.col(label) == 1, n_docs / (2.0 * sizes[1])).otherwise(n_docs / (2.0 * sizes[0]))
        train = vectorizer.transform(dealt.where(F.col("fold") != fold)).select("_features", label, weight.alias("_weight")).persist()
        fitted = logistic.fit(train, "_features", max(1, len(model.terms)), label, "_weight", C)
        train.unpersist()
        return logistic.probability(vectorizer.transform(test), "_features", fitted, "probability").select(*dealt.columns, "probability")

    present = sorted({fold for fold, _ in classes})
    if not present:
        return dealt.withColumn("probability", F.lit(None).cast("double"))
    with ThreadPool(len(present)) as pool:
        return reduce(DataFrame.unionByName, pool.map(inheritable_thread_target(rows.sparkSession)(predict), present))


def class_report(predictions: DataFrame, label: str = "label") -> DataFrame:
    """Precision, recall and F1 of class 1 at a threshold of 0.5, per ``fold`` and over all rows (null fold)."""
    said, true = F.col("probability") > 0.5, F.col(label) == 1
    counts = predictions.rollup("fold").agg(F.count_if(said & true).alias("hits"), F.count_if(said).alias("said"), F.count_if(true).alias("true"))
    return counts.select("fold", safe_ratio("hits", "said").alias("precision"), safe_ratio("hits", "true").alias("recall"),
                         safe_ratio(2 * F.col("hits"), F.col("said") + F.col("true")).alias("f1"))
