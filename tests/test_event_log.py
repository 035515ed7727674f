from tests.comparison import get_physical_plan
from tremorlake.workspace import materialize


def test_event_log_records_join_executed_during_materialization(spark, event_log):
    with event_log.tagged("pairs"):
        pairs_df = materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
    with event_log.tagged("plain"):
        materialize(spark.range(2))

    assert "NestedLoopJoin" not in get_physical_plan(pairs_df)
    assert "BroadcastNestedLoopJoin" in event_log.operators(
        "pairs"
    ) - event_log.operators("plain")
