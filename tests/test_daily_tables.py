"""Daily tables stored for repeated joins."""

from __future__ import annotations

from compare import rows_of_spark
from urbanair.plans import training


def test_stored_daily_tables_join_without_a_shuffle(spark, tiny):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = training.stored_daily_air_traffic(spark, tiny)
        found = rows_of_spark(joined)
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert found and found == rows_of_spark(training.daily_air_traffic(spark, tiny))
