"""Queries over the balanced training set: class shares, random draws, split and weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from burstscope.operators import sampling
from burstscope.plans.jobs import build_training_labels
from burstscope.plans.study import ENTITY, ID, TEXT, ReviewStudy


def labeled_class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share of each class in the balanced training set."""
    return sampling.class_distribution(build_training_labels(spark, root), "label")


def sample_reviews_exact(spark: SparkSession, root: str, n: int = 25_000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) clean reviews drawn uniformly without replacement."""
    rows = ReviewStudy(spark, root).clean_base([ID, TEXT])
    return sampling.sample_exact(rows, ID, n, seed, salt="reviews")


def example_reviews_per_class(spark: SparkSession, root: str, n: int = 3, seed: int = 42) -> DataFrame:
    """Three random reviews of each class of the balanced training set."""
    balanced = build_training_labels(spark, root)
    return sampling.examples_per_class(balanced, ID, "label", n, seed).select(ID, TEXT, "label", ENTITY, "day")


def stratified_split(spark: SparkSession, root: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Train and test parts of the balanced training set that keep the class shares."""
    balanced = build_training_labels(spark, root)
    return sampling.stratified_split(balanced.select(ID, "label"), ID, "label", test_fraction, seed)


def balanced_class_weights(spark: SparkSession, root: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Per class: training rows and the weight that balances the classes."""
    split = stratified_split(spark, root, test_fraction, seed)
    return sampling.class_weights(split.where("part = 'train'"), "label")
