"""Quality classification by co-training two views of a document.

One classifier sees the text's content, the other only what a page's metadata say: source,
language and length. From few labels, each in turn labels the unlabelled documents it is
surest of for the other to learn from. The two are then calibrated on labels neither has
learned from and combined into one score for every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstscope.llm.arrays import let
from burstscope.llm.rules import measures
from burstscope.llm.samples import draw_labelled


def content_features(text: Column) -> Column:
    """Ratios of symbols, stop words, repetition, line and word length of a text."""

    def ratios(m: Column) -> Column:
        words, lines = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["n_lines"], F.lit(1))
        return F.array(
            F.least(m["n_symbols"] / words, F.lit(1.0)), m["n_stop_words"] / words, m["n_repeat_words"] / words,
            m["n_dup_lines"] / lines, F.least(m["word_chars"] / words / 10, F.lit(3.0)), F.log1p(words / lines) / 5,
            (m["n_words"] < 50).cast("double"), (m["n_stop_words"] < 0.06 * words).cast("double"),
            F.log1p(m["n_words"]) / 10,
        )

    return let(measures(text), ratios)


def _logit(features: np.ndarray, target: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Coefficients of a ridge logistic regression, intercept last, by Newton steps."""
    x = np.hstack([features, np.ones((len(features), 1))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (chance - target)) + penalty * beta
        curve = (x * (weight * chance * (1 - chance))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        beta -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return beta


def _raw(features: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return features @ beta[:-1] + beta[-1]


def co_train(views: list[np.ndarray], target: np.ndarray, rounds: int = 5, share: float = 0.05) -> tuple[list[np.ndarray], np.ndarray]:
    """Coefficients of each view after exchanging pseudo-labels, and of the combined score.

    ``target`` is 0, 1 or NaN. In each round a view hands over the ``share`` of the unlabelled
    rows it is surest of, in the proportion of the known classes. Every fourth labelled row is kept for
    calibration.
    """
    labelled = np.flatnonzero(~np.isnan(target))
    kept, learned = labelled[::4], np.setdiff1d(labelled, labelled[::4])
    mean = np.clip(target[labelled].mean(), 0.01, 0.99)
    own = [np.where(np.isin(np.arange(len(target)), learned), target, np.nan) for _ in views]
    betas = []
    for turn in range(rounds + 1):
        betas = []
        for view, labels in zip(views, own):
            rows = ~np.isnan(labels)
            betas.append(_logit(view[rows], labels[rows], np.where(np.isnan(target[rows]), 0.5, 1.0)))
        if turn == rounds:
            break
        for giver, taker in ((0, 1), (1, 0)):
            free = np.flatnonzero(np.isnan(own[taker]) & np.isnan(target))
            ranked = free[np.argsort(_raw(views[giver][free], betas[giver]), kind="stable")]
            many = int(share * len(free))
            low = int(round(many * (1 - mean)))
            own[taker][ranked[:low]] = 0
            own[taker][ranked[len(ranked) - (many - low) :]] = 1
    both = np.stack([_raw(v, b) for v, b in zip(views, betas)], axis=1)
    return betas, _logit(both[kept], target[kept], np.ones(len(kept)))


@dataclass(frozen=True)
class QualityModel:
    """Linear scores of both views and their calibrated combination."""

    content: list[float]
    lengths: list[float]
    places: dict[str, float]
    combined: list[float]

    def column(self, text: Column, source: Column, lang: Column) -> Column:
        """``struct<score, content, metadata>``: the probability of good quality, and each view's log odds."""

        def dot(values: Column, beta: list[float]) -> Column:
            parts = F.zip_with(values, F.array(*[F.lit(b) for b in beta[:-1]]), lambda a, b: a * b)
            return F.aggregate(parts, F.lit(float(beta[-1])), lambda total, x: total + x)

        place = F.lit(0.0)
        if self.places:
            known = F.create_map(*[F.lit(x) for item in self.places.items() for x in item])
            for key in _place_keys(source, lang):
                place = place + F.coalesce(F.try_element_at(known, key), F.lit(0.0))
        content = dot(content_features(text), self.content)
        metadata = dot(length_features(text), self.lengths) + place
        a, b, c = self.combined
        both = F.struct(content.alias("content"), metadata.alias("metadata"))
        return let(
            both,
            lambda x: F.struct((1 / (1 + F.exp(-(a * x["content"] + b * x["metadata"] + c)))).alias("score"), x["content"], x["metadata"]),
        )


def length_features(text: Column) -> Column:
    size = F.log1p(F.length(F.coalesce(text, F.lit("")))) / 10
    return F.array(size, size * size)


def _place_keys(source: Column, lang: Column) -> list[Column]:
    return [F.concat(F.lit("source:"), F.coalesce(source, F.lit(""))), F.concat(F.lit("lang:"), F.coalesce(lang, F.lit("")))]


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    lang_col: str = "lang", label_col: str = "quality", sample_docs: int = 20_000, min_place_docs: int = 50,
) -> QualityModel:
    """Learn from about ``sample_docs`` documents that ``labels`` know, and as many others.

    Only the features of the sample reach the driver. Sources and languages with fewer than
    ``min_place_docs`` documents there count as unknown. Without labels every score is 0.5.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(source_col).alias("source"), F.col(lang_col).alias("lang"))
    sample = draw_labelled(rows, labels, id_col, F.col(label_col).cast("double"), sample_docs)
    frame = sample.select(
        "id", "label", content_features(F.col("text")).alias("content"), length_features(F.col("text")).alias("lengths"),
        F.array(*_place_keys(F.col("source"), F.col("lang"))).alias("places"),
    ).toPandas().sort_values("id", ignore_index=True)  # sorting in Spark would compute the features twice
    target = frame.label.to_numpy(float)
    if len(np.unique(target[~np.isnan(target)])) < 2 or (~np.isnan(target)).sum() < 8:
        return QualityModel([0.0] * 10, [0.0] * 3, {}, [0.0, 0.0, 0.0])
    counts = pd.Series([p for places in frame.places for p in places]).value_counts()
    places = sorted(counts.index[counts >= min_place_docs])
    flags = np.array([[p in own for p in places] for own in map(set, frame.places)], float).reshape(len(frame), len(places))
    lengths = np.stack(frame.lengths)
    (content, metadata), combined = co_train([np.stack(frame.content), np.hstack([lengths, flags])], target)
    size = lengths.shape[1]
    return QualityModel(
        content.tolist(), [*metadata[:size].tolist(), float(metadata[-1])], dict(zip(places, metadata[size:-1].tolist())), combined.tolist()
    )
