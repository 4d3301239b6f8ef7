"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from urbanair.plans import air, live, text, traffic, training


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_are_broadcast_and_stay_in_the_jvm(spark, tiny):
    for df in (traffic.prepared_readings(spark, tiny), air.load_prepared_air(spark, tiny)):
        p = plan(df)
        assert "BroadcastHashJoin" in p
        assert "SortMergeJoin" not in p
        assert "EvalPython" not in p


def test_valid_flag_reaches_the_scan(spark, tiny):
    p = plan(training.daily_pollution_traffic(spark, tiny))
    assert "EqualTo(error,N)" in p


def test_folding_is_the_only_python_step(spark, tiny):
    p = plan(text.word_counts(spark, tiny))
    assert p.count("ArrowEvalPython") == 1
    # Tokens are counted (partial aggregation) before the fold.
    assert p.index("ArrowEvalPython") < p.rindex("HashAggregate")


def test_scoring_with_a_stored_model_reads_the_feed_alone(spark, tiny, tmp_path):
    from urbanair.operators.model import LinearModel, save_model
    save_model(spark, LinearModel(1.0, 2.0, 3.0), str(tmp_path / "model"))
    (tmp_path / "data").mkdir()
    (tmp_path / "data" / "traffic_feed.parquet").symlink_to(f"{tiny}/traffic_feed.parquet")
    for job in (training.score_traffic, training.first_scored_day, live.score_traffic_stream, live.score_traffic_stream_watermarked):
        assert job(spark, str(tmp_path / "data"), model_path=str(tmp_path / "model")).count() > 0
