"""Saved stages are served only for the same input files and options."""

from hedonic.operators.base import base_features, feature_stage_reuse_job
from hedonic.sources.ingest import load_current_sales
from hedonic.sources.stage_cache import reuse_or_build

from compare import assert_same


def test_stage_is_rebuilt_when_input_or_options_change(spark, tmp_path):
    source, builds = str(tmp_path / "numbers"), []

    def stage(options):
        def build():
            builds.append(options)
            return spark.read.parquet(source).selectExpr("id * 2 AS double_id")

        frame, reused = reuse_or_build(spark, "doubled", [source], options, build, root=str(tmp_path / "stages"))
        return frame.count(), reused

    spark.range(3).write.parquet(source)
    assert stage({"a": 1}) == (3, False)
    assert stage({"a": 1}) == (3, True)
    assert stage({"a": 2}) == (3, False)
    spark.range(4).write.mode("append").parquet(source)
    assert stage({"a": 1}) == (7, False)
    assert builds == [{"a": 1}, {"a": 2}, {"a": 1}]


def test_trial_runs_and_full_runs_stay_apart(spark, sf_small):
    expected = base_features(load_current_sales(spark, sf_small)).toPandas()
    assert feature_stage_reuse_job(spark, sf_small, trial_rows=10).count() == 10
    for _ in range(2):
        assert_same(feature_stage_reuse_job(spark, sf_small), expected)
    assert feature_stage_reuse_job(spark, sf_small, trial_rows=10).count() == 10
