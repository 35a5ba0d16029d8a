"""Fitted models checked against their definitions with numpy on small built inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from burstscope.operators import classify, clustering, logistic, lsa, textfeatures


def _train(spark):
    # Made-up short reviews for the test: two vocabularies, with some overlap.
    good = ["great fun game", "fun great story", "love story fun", "great music love", "fun fun great"]
    bad = ["crash bug refund", "bug crash boring", "refund scam crash", "boring bug fun", "scam refund bug"]
    rows = [(i, t, 0) for i, t in enumerate(good)] + [(100 + i, t, 1) for i, t in enumerate(bad)]
    return spark.createDataFrame(rows, "id long, review string, label int")


def test_logistic_gradient_is_near_zero(spark):
    df = _train(spark)
    tokens = textfeatures.tokenize(df, "id", "review")
    model, counts = textfeatures.fit_tfidf(tokens, "id", 100)
    vec = model.vectorizer(text="review").transform(df)
    train = vec.withColumn("weight", F.lit(10 / (2 * 5)))
    fitted = logistic.fit(train, "features", len(model.terms))
    rows = train.select("id", "features", "label", "weight").collect()
    x = np.array([r["features"].toArray() for r in rows])
    y = np.array([1.0 if r["label"] == 1 else -1.0 for r in rows])
    wt = np.array([r["weight"] for r in rows])
    beta, b = fitted.coefficients, fitted.intercept
    s = -y * wt / (1.0 + np.exp(y * (x @ beta + b)))
    grad = np.concatenate([beta + x.T @ s, [s.sum()]])
    assert np.abs(grad).max() <= 1e-6 * (1 + wt.sum())
    # A text without known terms scores the intercept alone.
    coefs = classify.coefficient_table(spark, fitted, model.terms)
    long = textfeatures.tfidf_long(counts, model.vocab, "id")
    ids = spark.createDataFrame([(1,), (999,)], "id long")
    got = {r["id"]: r["probability"] for r in classify.linear_scores(long, coefs, ids, "id").collect()}
    assert got[999] == pytest.approx(1.0 / (1.0 + np.exp(-b)))
    one = next(i for i, r in enumerate(rows) if r["id"] == 1)
    assert got[1] == pytest.approx(1.0 / (1.0 + np.exp(-(x[one] @ beta + b))))


def test_complement_nb_matches_closed_form(spark):
    df = _train(spark)
    tokens = textfeatures.tokenize(df, "id", "review")
    model, counts = textfeatures.fit_tfidf(tokens, "id", 100)
    long = textfeatures.tfidf_long(counts, model.vocab, "id")
    weights = classify.complement_nb_weights(long, df, "id", model.vocab).collect()
    got = {(r["label"], r["term"]): r["weight"] for r in weights}
    rows = long.join(df.select("id", "label"), "id").collect()
    for c in (0, 1):
        s = {t: 0.0 for t in model.terms}
        for r in rows:
            if r["label"] != c:
                s[r["term"]] += r["weight"]
        denom = sum(1 + v for v in s.values())
        for t in model.terms:
            assert got[(c, t)] == pytest.approx(-np.log((1 + s[t]) / denom))


def test_lsa_singular_values_match_numpy(spark):
    rng = np.random.default_rng(3)
    dense = np.abs(rng.standard_normal((40, 12))) * (rng.random((40, 12)) < 0.4)
    dense[:, 0] += 1.0  # non-zero column means: the matrix is not centred
    rows = []
    for i, r in enumerate(dense):
        nz = np.nonzero(r)[0]
        rows.append((i, [int(j) for j in nz], [float(r[j]) for j in nz]))
    df = spark.createDataFrame(rows, "id long, idx array<int>, val array<double>")
    model = lsa.fit_lsa(df, 12, k=5)
    want = np.linalg.svd(dense, compute_uv=False)[:5]
    assert np.allclose(model.singular_values, want, rtol=1e-8)
    proj = {r["id"]: r["lsa"] for r in lsa.project(df, model, "id").collect()}
    _, _, vt = np.linalg.svd(dense)
    for j in range(5):
        v = vt[j] * np.sign(vt[j][np.argmax(np.abs(vt[j]))])
        assert np.allclose(model.components[:, j], v, atol=1e-7)
        assert np.allclose([proj[i][j] for i in range(40)], dense @ v, atol=1e-7)


def test_silhouette_of_two_pairs(spark):
    df = spark.createDataFrame([(1, [0.0], 0), (2, [1.0], 0), (3, [10.0], 1), (4, [11.0], 1)],
                               "id long, v array<double>, c int")
    got = clustering.silhouettes(df, "id", "v", {2: "c"}).first()["silhouette"]
    assert got == pytest.approx((9.5 / 10.5 + 8.5 / 9.5) / 2)


def test_single_row_cluster_scores_zero(spark):
    df = spark.createDataFrame([(1, [0.0], 0), (2, [5.0], 1), (3, [6.0], 1)], "id long, v array<double>, c int")
    got = clustering.silhouettes(df, "id", "v", {2: "c"}).first()["silhouette"]
    # The singleton scores 0; the others have a = 1 and b = 5 and 6.
    assert got == pytest.approx((0.0 + (5.0 - 1.0) / 5.0 + (6.0 - 1.0) / 6.0) / 3)


def test_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(0)
    pts = np.vstack([rng.normal(0, 0.1, (30, 2)), rng.normal(5, 0.1, (20, 2))])
    df = spark.createDataFrame([(i, [float(a), float(b)]) for i, (a, b) in enumerate(pts)], "id long, v array<double>")
    assigned, cost = clustering.kmeans(df, "id", "v", k=2, seed=42, n_init=3)
    got = {r["id"]: r["cluster"] for r in assigned.collect()}
    assert all(got[i] == 0 for i in range(30)) and all(got[i] == 1 for i in range(30, 50))
    assert cost > 0


def test_kmeans_finds_a_rare_far_cluster(spark):
    rng = np.random.default_rng(1)
    pts = np.vstack([rng.normal(0, 0.1, (20_000, 2)), rng.normal(50, 0.1, (3, 2))])
    df = spark.createDataFrame([(i, [float(a), float(b)]) for i, (a, b) in enumerate(pts)], "id long, v array<double>")
    fit = clustering.fit_kmeans(df, "id", "v", [2], seed=42, n_init=1)[2]
    assert fit.sizes.tolist() == [20_000, 3]


def test_explanation_lists_overlap_for_short_texts(spark):
    long = spark.createDataFrame([(1, "a", 0.5), (1, "b", 0.5), (1, "c", 0.7071)], "id long, term string, weight double")
    coefs = spark.createDataFrame([("a", 1.0), ("b", -2.0), ("c", 0.5), (None, 0.3)], "term string, coefficient double")
    out = classify.term_contributions(long, coefs, "id").collect()
    top = [r["term"] for r in sorted(out, key=lambda r: r["rank_top"])]
    bottom = [r["term"] for r in sorted(out, key=lambda r: r["rank_bottom"])]
    assert top == ["a", "c", "b"] and bottom == list(reversed(top))


def test_classification_report_from_counts(spark):
    conf = spark.createDataFrame([("m", 0, 0, 50), ("m", 0, 1, 10), ("m", 1, 0, 5), ("m", 1, 1, 15)],
                                 "model string, label int, prediction int, n long")
    rep = {r["row"]: r for r in classify.classification_report(conf).collect()}
    p1, r1 = 15 / 25, 15 / 20
    assert rep["1"]["precision"] == pytest.approx(p1) and rep["1"]["recall"] == pytest.approx(r1)
    assert rep["1"]["f1"] == pytest.approx(2 * p1 * r1 / (p1 + r1))
    assert rep["accuracy"]["f1"] == pytest.approx(65 / 80) and rep["accuracy"]["support"] == 80
    assert rep["weighted avg"]["support"] == 80


def test_projection_2d_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((25, 4)) + 1.0
    df = spark.createDataFrame([(i, [float(v) for v in r]) for i, r in enumerate(x)], "id long, v array<double>")
    got = {r["id"]: (r["x"], r["y"]) for r in clustering.project_2d(df, "id", "v", 4).collect()}
    _, _, vt = np.linalg.svd(x)
    for j, name in enumerate(("x", "y")):
        v = vt[j] * np.sign(vt[j][np.argmax(np.abs(vt[j]))])
        assert np.allclose([got[i][j] for i in range(25)], x @ v, atol=1e-8)
    assert array_to_vector is not None


def test_logistic_converges_on_dependent_features(spark):
    """Features that almost repeat each other, and more of them than are held exactly."""
    rng = np.random.default_rng(3)
    common = rng.standard_normal((400, 1))
    x = np.hstack([common + 1e-3 * rng.standard_normal((400, 8)), rng.standard_normal((400, 592)) * (rng.random((400, 592)) < 0.02)])
    y = (common[:, 0] + rng.standard_normal(400) > 0).astype(int)
    rows = spark.createDataFrame([(v.tolist(), int(c), 1.0) for v, c in zip(x, y)], "features array<double>, label int, weight double").persist()
    fitted = logistic.fit(rows, "features", 600, C=100.0)
    assert np.abs(logistic.gradient(fitted, rows, "features", C=100.0)).max() <= 1e-6 * (1 + 400)


def test_passes_leave_out_the_starts_of_kmeans_that_have_stopped(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((300, 3))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, v array<double>").persist()
    sizes, one_pass = [], clustering._lloyd_pass
    monkeypatch.setattr(clustering, "_lloyd_pass", lambda df, vec, configs: sizes.append(len(configs)) or one_pass(df, vec, configs))
    fitted = clustering.fit_kmeans(rows, "id", "v", [4], n_init=5)[4]
    assert 5 in sizes and sizes[-1] < 5
    nearest = clustering.nearest_labels(x, fitted)
    assert np.allclose(fitted.centers, [x[nearest == c].mean(axis=0) for c in range(4)])
    assert np.isclose(fitted.cost, ((x - fitted.centers[nearest]) ** 2).sum())


def test_fitted_vocabulary_does_not_read_the_texts_again(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    words = textfeatures.tokenize(spark.createDataFrame([(1, "alpha beta"), (2, "beta")], "id long, text string"), "id", "text")
    model, _ = textfeatures.fit_tfidf(words.mapInPandas(counted, words.schema), "id", 10)
    before = read.value
    assert before and {r["term"] for r in model.vocab.collect()} == {"alpha", "beta"}
    assert read.value == before
