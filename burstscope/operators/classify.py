"""Text classifiers, their scores and explanations, and their evaluation.

* Logistic regression (fitted in ``operators.logistic``) scores a text as
  ``sigmoid(intercept + sum_t x_t beta_t)``; a term's contribution is ``x_t beta_t``.
* Complement naive Bayes is closed-form: for class c and term t, S_c(t) is the sum of
  t's weights over rows not of class c, and weight(c, t) = -ln((1 + S_c(t)) /
  sum_t' (1 + S_c(t'))). A row goes to the class with the larger sum of x_t
  weight(c, t), class 0 on ties. It is computed as grouped sums over the long form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstscope.operators.logistic import LogisticFit


def with_weights(df: DataFrame, weights: DataFrame, label: str = "label", weight: str = "weight") -> DataFrame:
    """Attach the per-class weight (a table of at most two rows) to every row."""
    return df.join(F.broadcast(weights.select(label, weight)), label)


def coefficient_table(spark, fit: LogisticFit, names: list, name_col: str = "term", name_type: str = "string") -> DataFrame:
    """One row per feature with its coefficient, and one row with a null name for the intercept."""
    rows = [(n, float(c)) for n, c in zip(names, fit.coefficients.tolist())] + [(None, float(fit.intercept))]
    return spark.createDataFrame(rows, f"{name_col} {name_type}, coefficient double")


def _scored(logit: Column) -> list[Column]:
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))
    return [prob.alias("probability"), F.when(prob > 0.5, 1).otherwise(0).cast("int").alias("prediction")]


def linear_scores(long: DataFrame, coefficients: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Probability and class of each id from long-form features and a coefficient table.

    logit = intercept + sum of weight x coefficient over the id's known terms; an id
    without known terms scores the intercept alone. The coefficient table is bounded
    by the vocabulary size and broadcast.
    """
    coefs = coefficients.where(F.col("term").isNotNull())
    icpt = coefficients.where(F.col("term").isNull()).select(F.first("coefficient")).scalar()
    sums = long.join(F.broadcast(coefs), "term").groupBy(id_col).agg(
        F.sum(F.col("weight") * F.col("coefficient")).alias("_s"))
    out = ids.join(sums, id_col, "left")
    logit = icpt + F.coalesce(F.col("_s"), F.lit(0.0))
    return out.select(*ids.columns, *_scored(logit))


def dense_scores(df: DataFrame, vec: str, fit: LogisticFit) -> DataFrame:
    """Probability and class from a dense array column and fitted coefficients."""
    basis = F.array(*[F.lit(float(c)) for c in fit.coefficients]).cast("array<double>")
    dot = F.aggregate(F.zip_with(F.col(vec), basis, lambda a, b: a * b), F.lit(0.0), lambda acc, t: acc + t)
    return df.select("*", *_scored(dot + F.lit(fit.intercept)))


def complement_nb_weights(train_long: DataFrame, labels: DataFrame, id_col: str, vocab: DataFrame,
                          label: str = "label", alpha: float = 1.0) -> DataFrame:
    """Per class and vocabulary term: the complement naive Bayes weight (see module notes)."""
    per = (
        train_long.join(labels.select(id_col, label), id_col)
        .groupBy("term")
        .agg(
            F.sum("weight").alias("_all"),
            F.sum(F.when(F.col(label) == 0, F.col("weight")).otherwise(0.0)).alias("_s0"),
            F.sum(F.when(F.col(label) == 1, F.col("weight")).otherwise(0.0)).alias("_s1"),
        )
    )
    terms = vocab.select("term").join(per, "term", "left").na.fill(0.0, ["_all", "_s0", "_s1"])
    # S_c(t): weights of t outside class c.
    comp = terms.select(
        "term",
        (F.col("_all") - F.col("_s0")).alias("_c0"),
        (F.col("_all") - F.col("_s1")).alias("_c1"),
    )
    totals = comp.select(F.struct(F.sum(F.col("_c0") + alpha).alias("t0"), F.sum(F.col("_c1") + alpha).alias("t1"))).scalar()
    out = []
    for c in (0, 1):
        sc = F.col(f"_c{c}") + alpha
        out.append(comp.select(F.lit(c).alias(label), "term", (-F.log(sc / totals[f"t{c}"])).alias("weight")))
    return out[0].unionByName(out[1])


def complement_nb_predict(long: DataFrame, weights: DataFrame, ids: DataFrame, id_col: str,
                          label: str = "label") -> DataFrame:
    """Predicted class per id from long-form features; ids without known terms score 0 and get class 0."""
    wide = weights.groupBy("term").agg(
        F.max(F.when(F.col(label) == 0, F.col("weight"))).alias("_w0"),
        F.max(F.when(F.col(label) == 1, F.col("weight"))).alias("_w1"),
    )
    scores = long.join(F.broadcast(wide), "term").groupBy(id_col).agg(
        F.sum(F.col("weight") * F.col("_w0")).alias("_s0"), F.sum(F.col("weight") * F.col("_w1")).alias("_s1")
    )
    return ids.join(scores, id_col, "left").select(
        "*", F.when(F.coalesce("_s1", F.lit(0.0)) > F.coalesce("_s0", F.lit(0.0)), 1).otherwise(0).cast("int").alias("prediction")
    ).drop("_s0", "_s1")


def classification_report(confusion: DataFrame, by: str = "model") -> DataFrame:
    """Per class precision, recall, F1, support; accuracy; macro and support-weighted means."""

    def cnt(lab: int, pr: int) -> Column:
        return F.sum(F.when((F.col("label") == lab) & (F.col("prediction") == pr), F.col("n")).otherwise(0))

    def ratio(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    wide = confusion.groupBy(by).agg(
        cnt(0, 0).alias("tn"), cnt(0, 1).alias("fp"), cnt(1, 0).alias("fn"), cnt(1, 1).alias("tp")
    )
    per_class = []
    for c, tp, fp, fn in (("0", "tn", "fn", "fp"), ("1", "tp", "fp", "fn")):
        p = ratio(F.col(tp), F.col(tp) + F.col(fp))
        r = ratio(F.col(tp), F.col(tp) + F.col(fn))
        per_class.append(
            wide.select(
                by,
                F.lit(c).alias("row"),
                p.alias("precision"),
                r.alias("recall"),
                ratio(2 * p * r, p + r).alias("f1"),
                (F.col(tp) + F.col(fn)).cast("bigint").alias("support"),
            )
        )
    cls = per_class[0].unionByName(per_class[1])
    total = wide.select(by, (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("_all"),
                        (F.col("tn") + F.col("tp")).alias("_ok"))
    acc = total.select(
        by, F.lit("accuracy").alias("row"), F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"), ratio(F.col("_ok"), F.col("_all")).alias("f1"),
        F.col("_all").cast("bigint").alias("support"),
    )
    means = cls.groupBy(by).agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum("support").alias("s"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    macro = means.select(by, F.lit("macro avg").alias("row"), F.col("mp").alias("precision"),
                         F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("s").cast("bigint").alias("support"))
    weighted = means.select(
        by, F.lit("weighted avg").alias("row"), ratio(F.col("wp"), F.col("s")).alias("precision"),
        ratio(F.col("wr"), F.col("s")).alias("recall"), ratio(F.col("wf"), F.col("s")).alias("f1"),
        F.col("s").cast("bigint").alias("support"),
    )
    return cls.unionByName(acc).unionByName(macro).unionByName(weighted)


def term_contributions(long: DataFrame, coefficients: DataFrame, id_col: str) -> DataFrame:
    """Per text and known term: tf-idf weight x coefficient, ranked from the top and from the bottom."""
    coefs = coefficients.where(F.col("term").isNotNull())
    contrib = long.join(F.broadcast(coefs), "term").select(
        id_col, "term", (F.col("weight") * F.col("coefficient")).alias("contribution")
    )
    top = Window.partitionBy(id_col).orderBy(F.desc("contribution"), F.asc("term"))
    bottom = Window.partitionBy(id_col).orderBy(F.asc("contribution"), F.asc("term"))
    return contrib.select(
        id_col, "term", "contribution",
        F.row_number().over(top).cast("int").alias("rank_top"),
        F.row_number().over(bottom).cast("int").alias("rank_bottom"),
    )


def threshold_curve(scores: DataFrame, thresholds: Sequence[float], negatives_ratio: float = 1.0) -> DataFrame:
    """Hits, misses and false alarms when rows with ``probability`` above each threshold are flagged.

    ``real_precision`` counts each false alarm ``negatives_ratio`` times, for scores whose class 0 was
    thinned out by that factor. Ratios without any row are 0. The scores are read once: each row is
    reduced to how many thresholds it exceeds.
    """
    steps = sorted(set(map(float, thresholds)))
    above = sum((F.when(F.col("probability") > step, 1).otherwise(0) for step in steps), F.lit(0))
    levels = scores.groupBy(above.alias("level")).agg(
        F.count_if(F.col("label") == 1).alias("positives"), F.count_if(F.col("label") == 0).alias("negatives"))
    positives = levels.select(F.coalesce(F.sum("positives"), F.lit(0))).scalar()
    passed = levels.where("level > 0").select("*", F.explode(F.sequence(F.lit(1), "level")).alias("step"))
    flagged = passed.groupBy("step").agg(F.sum("positives").alias("caught"), F.sum("negatives").alias("false_alarms"))
    grid = scores.sparkSession.createDataFrame([(i, step) for i, step in enumerate(steps, 1)], "step int, threshold double")
    counts = grid.join(flagged, "step", "left").na.fill(0, ["caught", "false_alarms"]).withColumn("missed", positives - F.col("caught"))

    def ratio(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))

    caught, missed, false = F.col("caught"), F.col("missed"), F.col("false_alarms")
    return counts.select(
        "threshold", "caught", "missed", "false_alarms", ratio(caught, caught + missed).alias("recall"),
        ratio(caught, caught + false).alias("precision"), ratio(2 * caught, 2 * caught + missed + false).alias("f1"),
        ratio(caught, caught + false * F.lit(float(negatives_ratio))).alias("real_precision"))
