"""Stored stages: upstream checks, reruns that replace, and the layouts' lookups."""

from __future__ import annotations

import pytest

from burstscope.config import new_run_dir
from burstscope.plans import jobs


def test_stage_refuses_to_start_without_upstream(spark):
    out = new_run_dir(spark, "missing")
    with pytest.raises(jobs.MissingUpstream):
        jobs.run_cohort_export(spark, "/nonexistent", out)
    with pytest.raises(jobs.MissingUpstream):
        jobs.run_build_training_labels(spark, out)


def test_rerunning_a_stage_replaces_its_output(spark, sf0001):
    out = new_run_dir(spark, "rerun")
    counts = {}
    for stage in jobs.STAGES:
        counts[stage] = jobs._run_stage(spark, sf0001, out, stage).rows.count()
    again = jobs.run_cohort_export(spark, sf0001, out).rows.count()
    assert again == counts["cohort_export"]
    later = jobs.run_clean_reviews(spark, out).rows.count()
    assert later == counts["clean_reviews"]
    assert jobs.run_build_training_labels(spark, out).rows.count() == counts["build_training_labels"]


def test_layouts_agree_and_prune(spark, sf0001):
    out = new_run_dir(spark, "layouts")
    jobs.run_game_census(spark, sf0001, out)
    jobs.run_cohort_export(spark, sf0001, out)
    result = jobs.run_review_store_layouts(spark, out)
    rows = result.reports["counts"].collect()
    assert [r["layout"] for r in rows] == ["table", "clustered", "partitioned"]
    assert len({r["n_neg"] for r in rows}) == 1
    from burstscope.schema import REVIEW_SCHEMA
    from burstscope.sources.layouts import read_partitioned
    from pyspark.sql import functions as F

    one = read_partitioned(spark, result.reports["partitioned_path"], REVIEW_SCHEMA, "game").where(
        F.col("game") == result.reports["game"])
    plan = one._sc._jvm.PythonSQLUtils.explainString(one._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(game" in plan
    clustered = spark.read.parquet(result.reports["clustered_path"]).where(F.col("game") == result.reports["game"])
    plan = clustered._sc._jvm.PythonSQLUtils.explainString(clustered._jdf.queryExecution(), "formatted")
    assert "PushedFilters: [IsNotNull(game), EqualTo(game," in plan
