"""Text features, classifiers, latent semantic analysis and clustering of the reviews.

``TextStudy(spark, root)`` derives, lazily:

* the clean-review corpus: tokens, vocabulary (20,000 most frequent terms) and
  long-form TF-IDF;
* the balanced training set (stored by ``jobs.build_training_labels``), checkpointed
  with a row key, and its stratified train/test split;
* three classifiers fitted on the training rows with TF-IDF from those rows only:
  class-weighted logistic regression, complement naive Bayes, and logistic
  regression on 100 LSA components; their held-out evaluation;
* a saved vectorizer and logistic model that score new texts;
* k-means on 50 LSA components of the balanced set, its silhouettes and profiles.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstscope.config import ensure_checkpoint_dir, new_run_dir
from burstscope.functions.text import is_blank_or_whitespace
from burstscope.operators import classify, clustering, logistic, lsa, sampling, textfeatures
from burstscope.operators.logistic import LogisticFit
from burstscope.plans.jobs import build_training_labels
from burstscope.plans.study import ID, TEXT, ReviewStudy
from burstscope.sources.models import load_text_model, save_text_model

MODELS = ("logistic_regression", "complement_nb", "lsa_logistic")
KEY = "row_key"


class TextStudy:
    """Lazily built text features and models over the tables in ``root``."""

    def __init__(self, spark: SparkSession, root: str, *, vocab_size: int = 20_000, seed: int = 42,
                 test_fraction: float = 0.2, C: float = 1.0, lsa_k: int = 100, cluster_k: int = 50,
                 n_clusters: int = 2, n_init: int = 10, model_path: str | None = None) -> None:
        self.spark = spark
        self.root = root
        self.study = ReviewStudy(spark, root)
        self.vocab_size = vocab_size
        self.seed = seed
        self.test_fraction = test_fraction
        self.C = C
        self.lsa_k = lsa_k
        self.cluster_k = cluster_k
        self.n_clusters = n_clusters
        self.n_init = n_init
        self.model_path = model_path

    # -- the clean-review corpus --------------------------------------------------

    @cached_property
    def corpus_tokens(self) -> DataFrame:
        # Read for the document count, the term counts and the weights: computed once.
        return textfeatures.tokenize(self.study.clean_base([ID, TEXT]), ID, TEXT).persist()

    @cached_property
    def corpus_counts(self) -> DataFrame:
        return textfeatures.term_counts(self.corpus_tokens, ID).persist()

    @cached_property
    def corpus_vocab(self) -> DataFrame:
        n_docs = self.corpus_tokens.count()
        return textfeatures.with_idf(textfeatures.vocabulary(self.corpus_counts, self.vocab_size), n_docs)

    @cached_property
    def corpus_tfidf(self) -> DataFrame:
        return textfeatures.tfidf_long(self.corpus_counts, self.corpus_vocab, ID)

    @cached_property
    def corpus_lsa(self) -> tuple[lsa.LsaModel, DataFrame]:
        rows = lsa.with_empty_rows(self.corpus_tokens.select(ID), lsa.sparse_rows(self.corpus_tfidf, ID), ID).persist()
        n_terms = self.corpus_vocab.count()
        return lsa.fit_lsa(rows, n_terms, self.lsa_k, seed=self.seed), rows

    # -- the balanced set and its split ---------------------------------------------

    @cached_property
    def balanced(self) -> DataFrame:
        """The stored balanced set with a row key, checkpointed so the key is stable."""
        ensure_checkpoint_dir(self.spark)
        rows = build_training_labels(self.spark, self.root)
        return rows.withColumn(KEY, F.monotonically_increasing_id()).checkpoint(eager=True)

    @cached_property
    def split(self) -> DataFrame:
        # Drawn on the review id, so the same seed picks the same rows on any partitioning.
        parts = sampling.stratified_split(self.balanced, ID, "label", self.test_fraction, self.seed)
        return parts.persist()

    @cached_property
    def train(self) -> DataFrame:
        return self.split.where(F.col("part") == "train")

    @cached_property
    def test(self) -> DataFrame:
        return self.split.where(F.col("part") == "test")

    @cached_property
    def weights(self) -> DataFrame:
        return sampling.class_weights(self.train, "label")

    # -- features of the training rows ------------------------------------------------

    @cached_property
    def tfidf_model(self) -> textfeatures.TfidfModel:
        tokens = textfeatures.tokenize(self.train, KEY, TEXT)
        model, _ = textfeatures.fit_tfidf(tokens, KEY, self.vocab_size)
        return model

    @cached_property
    def vectorizer(self) -> PipelineModel:
        return self.tfidf_model.vectorizer(text=TEXT, output="features")

    def long_features(self, df: DataFrame, model: textfeatures.TfidfModel | None = None) -> DataFrame:
        m = model or self.tfidf_model
        counts = textfeatures.term_counts(textfeatures.tokenize(df, KEY, TEXT), KEY)
        return textfeatures.tfidf_long(counts, m.vocab, KEY)

    @cached_property
    def train_long(self) -> DataFrame:
        return self.long_features(self.train).persist()

    @cached_property
    def test_long(self) -> DataFrame:
        return self.long_features(self.test).persist()

    @cached_property
    def train_vectors(self) -> DataFrame:
        vec = self.vectorizer.transform(self.train)
        return classify.with_weights(vec, self.weights).select(KEY, ID, "label", "weight", "features").persist()

    # -- models ---------------------------------------------------------------------

    @cached_property
    def logistic(self) -> LogisticFit:
        return logistic.fit(self.train_vectors, "features", max(1, len(self.tfidf_model.terms)), C=self.C)

    @cached_property
    def coefficients(self) -> DataFrame:
        return classify.coefficient_table(self.spark, self.logistic, self.tfidf_model.terms)

    @cached_property
    def nb_weights(self) -> DataFrame:
        return classify.complement_nb_weights(
            self.train_long, self.train.select(KEY, "label"), KEY, self.tfidf_model.vocab
        ).persist()

    @cached_property
    def train_lsa(self) -> tuple[lsa.LsaModel, DataFrame]:
        rows = lsa.with_empty_rows(self.train.select(KEY), lsa.sparse_rows(self.train_long, KEY), KEY).persist()
        model = lsa.fit_lsa(rows, len(self.tfidf_model.terms), self.lsa_k, seed=self.seed)
        return model, rows

    def lsa_features(self, df: DataFrame, long: DataFrame | None = None) -> DataFrame:
        model, _ = self.train_lsa
        rows = lsa.sparse_rows(long if long is not None else self.long_features(df), KEY)
        rows = lsa.with_empty_rows(df.select(KEY), rows, KEY)
        proj = lsa.project(rows, model, KEY)
        return df.join(proj, KEY)

    @cached_property
    def lsa_logistic(self) -> LogisticFit:
        feats = classify.with_weights(self.lsa_features(self.train, self.train_long), self.weights).persist()
        model, _ = self.train_lsa
        return logistic.fit(feats, "lsa", model.k, C=self.C)

    # -- evaluation --------------------------------------------------------------------

    @cached_property
    def test_predictions(self) -> DataFrame:
        """(model, row_key, label, prediction) for every test row and model."""
        lr = classify.linear_scores(self.test_long, self.coefficients,
                                    self.test.select(KEY, "label"), KEY).select(
            F.lit(MODELS[0]).alias("model"), KEY, "label", "prediction")
        nb = classify.complement_nb_predict(self.test_long, self.nb_weights,
                                            self.test.select(KEY, "label"), KEY).select(
            F.lit(MODELS[1]).alias("model"), KEY, "label", "prediction")
        ll = classify.dense_scores(self.lsa_features(self.test, self.test_long), "lsa", self.lsa_logistic).select(
            F.lit(MODELS[2]).alias("model"), KEY, "label", "prediction")
        return lr.unionByName(nb).unionByName(ll).persist()

    @cached_property
    def confusion(self) -> DataFrame:
        cells = self.spark.createDataFrame(
            [(m, a, b) for m in MODELS for a in (0, 1) for b in (0, 1)], "model string, label int, prediction int")
        counts = self.test_predictions.groupBy("model", "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
        return cells.join(counts, ["model", "label", "prediction"], "left").select(
            "model", "label", "prediction", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))

    @cached_property
    def report(self) -> DataFrame:
        return classify.classification_report(self.confusion, "model")

    def lsa_explained(self) -> float | None:
        """Share of the training TF-IDF column variance kept by the LSA features."""
        model, rows = self.train_lsa
        return lsa.explained_share(self.train_long, rows, model, KEY)

    def training_report(self) -> dict:
        """Confusion matrix and class report of each model, and the LSA features' explained variance."""
        return {"confusion": self.confusion, "report": self.report, "lsa_explained_variance": self.lsa_explained()}

    def comparison(self) -> DataFrame:
        cls1 = self.report.where(F.col("row") == "1").select("model", "precision", "recall", "f1").collect()
        by = {r["model"]: r for r in cls1}
        rows, best = [], None
        for m in MODELS:
            r = by[m]
            if best is None or r["f1"] > by[best]["f1"]:
                best = m
        for m in MODELS:
            r = by[m]
            rows.append((m, float(r["precision"]), float(r["recall"]), float(r["f1"]), m == best))
        return self.spark.createDataFrame(rows, "model string, precision double, recall double, f1 double, best boolean")

    # -- saving and scoring -----------------------------------------------------------

    @cached_property
    def saved_models(self) -> str:
        """The folder of the vectorizer (a Spark ML pipeline) and the logistic coefficients.

        With ``model_path`` it is that folder, saved by an earlier run; otherwise the model is trained and saved now.
        """
        if self.model_path:
            return self.model_path
        return save_text_model(new_run_dir(self.spark, "models"), self.vectorizer, self.coefficients)

    def load_models(self) -> tuple[PipelineModel, DataFrame]:
        return load_text_model(self.spark, self.saved_models)

    def score_corpus(self, rows: DataFrame, text: str = TEXT) -> DataFrame:
        """``rows`` with ``probability`` and ``prediction`` of the saved model, in one pass without a shuffle.

        Texts that are null or only white space get null for both.
        """
        vectorizer, table = self.load_models()
        # One row per vocabulary term and one for the intercept.
        saved = {r["term"]: r["coefficient"] for r in table.collect()}
        fitted = LogisticFit(np.array([saved.get(t, 0.0) for t in vectorizer.stages[1].vocabulary]), saved[None])
        columns, chance = [F.col(c) for c in rows.columns], F.col("_chance")
        # Null texts have no features; they are told apart below.
        vectors = vectorizer.transform(rows.withColumn(TEXT, F.coalesce(text, F.lit(""))))
        scored = logistic.probability(vectors, vectorizer.stages[-1].getOutputCol(), fitted, "_chance")
        known = ~is_blank_or_whitespace(text)
        return scored.select(*columns, F.when(known, chance).alias("probability"), F.when(known, (chance > 0.5).cast("int")).alias("prediction"))

    def texts(self) -> DataFrame:
        return self.study.table("texts_to_score", ["text_id", "text"])

    def _text_features(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Non-blank submitted texts, their long-form TF-IDF under the saved vectorizer, and the coefficients."""
        ok = self.texts().where(~is_blank_or_whitespace("text"))
        long, coefs = self._saved_features(ok, "text_id", "text")
        return ok, long, coefs

    def _saved_features(self, rows: DataFrame, id_col: str, text: str) -> tuple[DataFrame, DataFrame]:
        """Long-form TF-IDF of ``rows`` under the saved vectorizer, and the saved coefficients."""
        vectorizer, coefs = self.load_models()
        terms = vectorizer.stages[1].vocabulary
        idf = vectorizer.stages[2].getScalingVec().toArray().tolist()
        vocab = textfeatures.vocab_from_model(self.spark, terms, idf)
        counts = textfeatures.term_counts(textfeatures.tokenize(rows, id_col, text), id_col)
        return textfeatures.tfidf_long(counts, vocab, id_col), coefs

    def held_out_scores(self) -> DataFrame:
        """Label and class-1 probability of each test row under the saved model; without known terms, the intercept's."""
        long, coefs = self._saved_features(self.test, KEY, TEXT)
        return classify.linear_scores(long, coefs, self.test.select(KEY, "label"), KEY)

    def scored_texts(self) -> DataFrame:
        """Class-1 probability and class of each submitted text, from the reloaded model; blank texts get null."""
        ok, long, coefs = self._text_features()
        scored = classify.linear_scores(long, coefs, ok.select("text_id"), "text_id")
        blank = self.texts().where(is_blank_or_whitespace("text")).select(
            "text_id", F.lit(None).cast("double").alias("probability"), F.lit(None).cast("int").alias("prediction"))
        return scored.unionByName(blank)

    def text_contributions(self) -> DataFrame:
        """Per non-blank text and known term: contribution to the logit, ranked both ways."""
        _, long, coefs = self._text_features()
        return classify.term_contributions(long, coefs, "text_id")

    def explained_texts(self, top: int = 10) -> DataFrame:
        """Score, prediction and the ten terms pushing each text most toward and away from class 1."""
        scores = self.scored_texts()
        contrib = self.text_contributions()

        def listed(rank: str) -> DataFrame:
            kept = contrib.where(F.col(rank) <= top)
            return kept.groupBy("text_id").agg(F.sort_array(F.collect_list(F.struct(rank, "term"))).alias("_l")).select(
                "text_id", F.col("_l.term").alias(rank))

        lists = listed("rank_top").join(listed("rank_bottom"), "text_id", "full_outer")
        out = scores.join(lists, "text_id", "left")
        empty = F.array().cast("array<string>")
        known = F.col("probability").isNotNull()
        return out.select(
            "text_id", "probability", "prediction",
            F.when(known, F.coalesce("rank_top", empty)).alias("top_terms"),
            F.when(known, F.coalesce("rank_bottom", empty)).alias("bottom_terms"),
        )

    # -- clustering of the balanced set -------------------------------------------------

    @cached_property
    def cluster_features(self) -> tuple[DataFrame, DataFrame, int]:
        """Up to 50 LSA components of every balanced row (TF-IDF fitted on these rows), the long form and their number."""
        tokens = textfeatures.tokenize(self.balanced, KEY, TEXT)
        model, counts = textfeatures.fit_tfidf(tokens, KEY, self.vocab_size)
        long = textfeatures.tfidf_long(counts, model.vocab, KEY).persist()
        rows = lsa.sparse_rows(long, KEY)
        rows = self.balanced.select(KEY).join(rows, KEY, "left").select(
            KEY, F.coalesce("idx", F.array().cast("array<int>")).alias("idx"),
            F.coalesce("val", F.array().cast("array<double>")).alias("val")).persist()
        fitted = lsa.fit_lsa(rows, len(model.terms), self.cluster_k, seed=self.seed)
        vectors = lsa.project(rows, fitted, KEY).persist()
        return vectors, long, fitted.k

    def clusters_for(self, k: int) -> DataFrame:
        vectors, _, _ = self.cluster_features
        assigned, _ = clustering.kmeans(vectors, KEY, "lsa", k, self.seed, self.n_init)
        return assigned

    @cached_property
    def clusters(self) -> DataFrame:
        return self.clusters_for(self.n_clusters).persist()

    def silhouette_table(self, ks=range(2, 7), sample: int = 25_000) -> DataFrame:
        """Mean silhouette per k on one shared sample, and the first k with the highest value."""
        vectors, _, _ = self.cluster_features
        ks = list(ks)
        fits = self._fits = clustering.fit_kmeans(vectors, KEY, "lsa", ks, self.seed, self.n_init)
        picked = clustering.sample_rows(vectors, KEY, sample, self.seed, "silhouette").toPandas()
        if picked.empty:
            return self.spark.createDataFrame([(int(k), None, False) for k in ks], "k int, silhouette double, chosen boolean")
        x = np.stack(picked["lsa"].map(lambda a: np.asarray(a, dtype=np.float64)).to_numpy())
        labels = {k: clustering.nearest_labels(x, fits[k]) for k in ks}
        scores = clustering.silhouette_scores(self.spark, x, labels).collect()
        by = {r["k"]: float(r["silhouette"]) for r in scores}
        best = None
        for k in ks:
            if k in by and (best is None or by[k] > by[best]):
                best = k
        return self.spark.createDataFrame([(int(k), by.get(k), k == best) for k in ks],
                                          "k int, silhouette double, chosen boolean")

    def chosen_clusters(self) -> DataFrame:
        """Clusters of the k with the highest silhouette (fits reused from ``silhouette_table``)."""
        table = self.silhouette_table()
        chosen = table.where("chosen").first()
        k = chosen["k"] if chosen else self.n_clusters
        vectors, _, _ = self.cluster_features
        return clustering.assign_clusters(vectors, KEY, "lsa", self._fits[k])

    def with_ids(self, df: DataFrame) -> DataFrame:
        return df.join(self.balanced.select(KEY, ID, "label"), KEY)
