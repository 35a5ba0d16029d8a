"""Queries of the text features, classifiers, LSA and clustering."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burstscope.config import ensure_checkpoint_dir, join_path, new_run_dir
from burstscope.functions.time import utc_day
from burstscope.operators import aftermath, classify, clustering, complaints, crossval, episodes, lsa, textfeatures
from burstscope.operators.classify import coefficient_table
from burstscope.plans.study import CREATED, ENTITY, ID, TEXT, VOTE
from burstscope.plans.text_models import KEY, TextStudy
from burstscope.sources.layouts import write_parquet

log = logging.getLogger("burstscope.text")


def review_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Lower-case word tokens of each clean review, stop words removed."""
    return TextStudy(spark, root).corpus_tokens


def text_vocabulary(spark: SparkSession, root: str, size: int = 20_000) -> DataFrame:
    """The most frequent terms of the clean reviews, ranked, with total and document counts."""
    return TextStudy(spark, root, vocab_size=size).corpus_vocab.select("term", "rank", "total_count", "doc_freq")


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    """L2-normalized TF-IDF of each clean review over the vocabulary, in long form."""
    return TextStudy(spark, root).corpus_tfidf.select(ID, "term", "weight")


def fit_text_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the class-weighted L2 logistic regression on training TF-IDF (intercept: null term)."""
    return TextStudy(spark, root).coefficients


def fit_complement_nb(spark: SparkSession, root: str) -> DataFrame:
    """Complement naive Bayes weights per class and vocabulary term."""
    return TextStudy(spark, root).nb_weights


def fit_lsa_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the weighted logistic regression on 100 LSA components (intercept: null component)."""
    fit = TextStudy(spark, root).lsa_logistic
    return coefficient_table(spark, fit, list(range(1, len(fit.coefficients) + 1)), "component", "int")


def train_text_classifiers(spark: SparkSession, root: str) -> DataFrame:
    """Fit the three models, save the vectorizer and logistic model, and compare class-1 F1 on held-out rows."""
    t = TextStudy(spark, root)
    t.saved_models
    report = t.training_report()
    log.info("LSA features keep %s of the training TF-IDF variance", report["lsa_explained_variance"])
    log.info("confusion matrix:\n%s", report["confusion"].orderBy("model", "label", "prediction").collect())
    return t.comparison()


def classifier_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Two-by-two counts of true and predicted classes on the test rows, per model."""
    return TextStudy(spark, root).confusion


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy and averages, per model."""
    return TextStudy(spark, root).report


def lsa_components(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Leading singular values of the clean reviews' TF-IDF matrix."""
    model, _ = TextStudy(spark, root, lsa_k=k).corpus_lsa
    rows = [(i + 1, float(s)) for i, s in enumerate(model.singular_values)]
    return spark.createDataFrame(rows, "component int, singular_value double")


def lsa_explained_variance(spark: SparkSession, root: str, ks=(100, 50)) -> DataFrame:
    """Share of the TF-IDF column variance kept by the leading 100 and 50 components."""
    t = TextStudy(spark, root, lsa_k=max(ks))
    model, rows = t.corpus_lsa
    out = [(int(k), lsa.explained_share(t.corpus_tfidf, rows, model, ID, k)) for k in ks]
    return spark.createDataFrame(out, "k int, explained double")


def score_texts(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Class-1 probability and predicted class of each submitted text (blank texts: null).

    This and the two queries below use the model saved in ``model_path``, and train one only without it.
    """
    return TextStudy(spark, root, model_path=model_path).scored_texts()


def text_term_contributions(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Every known term's contribution to each text's logistic score, ranked both ways."""
    return TextStudy(spark, root, model_path=model_path).text_contributions()


def score_and_explain_texts(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Score each text and list the ten terms pushing it most toward and away from class 1."""
    return TextStudy(spark, root, model_path=model_path).explained_texts()


def lsa_kmeans_clusters(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """K-means clusters (numbered by descending size) of the balanced set on 50 LSA components."""
    t = TextStudy(spark, root, n_clusters=k)
    return t.with_ids(t.clusters).select(ID, "cluster")


def silhouette_by_k(spark: SparkSession, root: str) -> DataFrame:
    """Mean silhouette for k = 2..6 on one shared sample, and the k chosen."""
    return TextStudy(spark, root).silhouette_table()


def cluster_composition(spark: SparkSession, root: str) -> DataFrame:
    """Size and class-1 share of each cluster of the chosen k, beside the overall share."""
    t = TextStudy(spark, root)
    return clustering.composition(t.chosen_clusters(), t.balanced.select(KEY, "label"), KEY)


def cluster_top_terms(spark: SparkSession, root: str) -> DataFrame:
    """The twelve terms of highest mean TF-IDF weight in each cluster."""
    t = TextStudy(spark, root)
    _, long, _ = t.cluster_features
    return clustering.top_terms(long, t.clusters, KEY, 12)


def cluster_projection_2d(spark: SparkSession, root: str, sample: int = 30_000) -> DataFrame:
    """2-D coordinates of a random sample of clustered reviews, with cluster and label."""
    t = TextStudy(spark, root)
    vectors, _, width = t.cluster_features
    picked = clustering.sample_rows(vectors, KEY, sample, t.seed, "projection")
    picked = picked.join(t.clusters, KEY).join(t.balanced.select(KEY, ID, "label"), KEY)
    proj = clustering.project_2d(picked, KEY, "lsa", width)
    return proj.select(ID, "x", "y", "cluster", "label")


def episode_terms(spark: SparkSession, root: str) -> DataFrame:
    """Which words mark episode reviews: each vocabulary term's mean TF-IDF weight over the reviews
    of episode days and over the other labeled reviews (rows without the term count as 0), the
    difference, and the terms ranked by it.

    Uses every labeled review and the vocabulary of the clean reviews.
    """
    t = TextStudy(spark, root)
    labeled = t.study.labeled_reviews.select(ID, "review", "label")
    counts = textfeatures.term_counts(textfeatures.tokenize(labeled, ID, "review"), ID)
    long = textfeatures.tfidf_long(counts, t.corpus_vocab, ID)
    sizes = labeled.select(F.struct(F.count_if(F.col("label") == 1).alias("n1"),
                                    F.count_if(F.col("label") == 0).alias("n0")).alias("s")).scalar()
    lab = labeled.select(F.col(ID).alias("_id"), "label")
    sums = long.join(lab, long[ID].eqNullSafe(lab["_id"])).groupBy("term").agg(
        F.sum(F.when(F.col("label") == 1, F.col("weight"))).alias("s1"),
        F.sum(F.when(F.col("label") == 0, F.col("weight"))).alias("s0"))
    means = t.corpus_vocab.select("term").join(sums, "term", "left").select(
        "term",
        F.when(sizes["n1"] > 0, F.coalesce("s1", F.lit(0.0)) / sizes["n1"]).alias("mean_episode"),
        F.when(sizes["n0"] > 0, F.coalesce("s0", F.lit(0.0)) / sizes["n0"]).alias("mean_other"),
    ).withColumn("difference", F.col("mean_episode") - F.col("mean_other"))
    # The vocabulary is bounded by its size, so one ranking window over it is small.
    w = Window.orderBy(F.desc_nulls_last("difference"), F.asc("term"))
    return means.withColumn("rank", F.row_number().over(w).cast("int"))


def text_signal_days(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Does text alone reveal an episode? Each game-day's label beside the scores of its reviews.

    Every clean review is scored once with the model saved in ``model_path`` (trained now only
    without it) and its score stored; the days and their labels come from the stored scores.
    """
    t = TextStudy(spark, root, model_path=model_path)
    rows = t.study.clean_base([ID, TEXT, ENTITY, CREATED, VOTE])
    path = write_parquet(t.score_corpus(rows).drop(TEXT), join_path(new_run_dir(spark, "text-scores"), "scores"))
    log.info("the score of every clean review is stored at %s", path)
    scores = spark.read.parquet(path)
    labeled = episodes.label_days(episodes.score_days(episodes.daily_series(scores, ENTITY, CREATED, F.col(VOTE) == 0), ENTITY))
    signal = scores.where(F.col("probability").isNotNull()).groupBy(ENTITY, utc_day(CREATED).alias("day")).agg(
        F.count(F.lit(1)).alias("scored"), F.avg("probability").alias("mean_probability"), F.avg(F.col("prediction").cast("double")).alias("flagged_share"))
    return labeled.where("day IS NOT NULL").join(signal, [ENTITY, "day"], "left").select(
        ENTITY, "day", "n", "label", F.coalesce("scored", F.lit(0)).alias("scored"), "mean_probability", "flagged_share")


def unseen_game_predictions(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Class-1 probability of every balanced-set review under a model that never saw its game.

    A split by row puts reviews of one episode on both sides; here whole games are held out.
    Precision, recall and F1 of class 1 are logged per fold and over all rows.
    """
    t = TextStudy(spark, root)
    found = crossval.grouped_predictions(t.balanced, KEY, TEXT, "label", ENTITY, folds, t.vocab_size, t.C)
    report = crossval.class_report(found).orderBy(F.asc_nulls_last("fold")).collect()
    log.info("class 1 on unseen games, per fold and over all rows:\n%s", "\n".join(str(r.asDict()) for r in report))
    return found.select(ID, ENTITY, "label", "fold", "probability")


def episode_terms_vs_baseline(spark: SparkSession, root: str, top: int = 12) -> DataFrame:
    """What each game's episodes complain about: the terms that weigh more on episode days than on its other days."""
    t = TextStudy(spark, root)
    days = t.study.labeled_days.where("day IS NOT NULL")
    sizes = days.groupBy(ENTITY).agg(
        F.sum(F.when(F.col("label") == 1, F.col("n"))).alias("n1"), F.sum(F.when(F.col("label") == 0, F.col("n"))).alias("n0"))
    sizes = sizes.where("n1 > 0")
    rows = t.study.labeled_reviews.join(sizes.select(ENTITY), ENTITY, "left_semi")
    sums = complaints.weight_sums(rows, ID, TEXT, [ENTITY, "label"], t.corpus_vocab)
    return complaints.episode_terms_by_entity(sums, sizes, ENTITY, top)


def similar_episodes(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """For each episode, the episodes of other games whose reviews complain in the most similar words.

    Words usual for a game are subtracted, so that games of one kind do not look alike for that alone.
    """
    t = TextStudy(spark, root)
    days = t.study.labeled_days.where("day IS NOT NULL")
    spans = aftermath.episode_spans(t.study.labeled_days, ENTITY)
    episode_of = spans.select(ENTITY, "first_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    sizes = days.join(spans.select(ENTITY), ENTITY, "left_semi").join(episode_of, [ENTITY, "day"], "left").groupBy(
        ENTITY, "first_day").agg(F.sum("n").alias("n"))
    rows = t.study.labeled_reviews.join(spans.select(ENTITY), ENTITY, "left_semi").join(episode_of, [ENTITY, "day"], "left")
    sums = complaints.weight_sums(rows, ID, TEXT, [ENTITY, "first_day"], t.corpus_vocab)
    ensure_checkpoint_dir(spark)
    return complaints.most_similar(complaints.episode_vectors(sums, sizes, ENTITY).checkpoint(), ENTITY, top)


def decision_threshold_curve(spark: SparkSession, root: str, model_path: str | None = None, thresholds: Sequence[float] | None = None) -> DataFrame:
    """How many episode reviews the text model misses, and how many false alarms it raises, at each threshold.

    Uses the model saved in ``model_path`` and trains one only without it. ``real_precision`` is the
    precision to expect on all labeled reviews, most of whose class 0 the balanced set leaves out.
    """
    t = TextStudy(spark, root, model_path=model_path)
    ordinary = t.study.labeled_days.where("label = 0 AND day IS NOT NULL").agg(F.sum("n")).first()[0] or 0
    drawn = t.balanced.where("label = 0").count()
    steps = thresholds or [i / 100 for i in range(5, 100, 5)]
    return classify.threshold_curve(t.held_out_scores(), steps, ordinary / drawn if drawn else 0.0)
