import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_rows_equal
from tillscope.sources.replay import replay_by_day


@pytest.mark.parametrize(
    ("days", "delivered"),
    [(0, [10]), (1, [20]), (2, [20, 30]), (6, [30, 50, 70])],
)
def test_replay_delivers_rows_exactly_once_without_sorting(
    spark, tmp_path, monkeypatch, days, delivered
):
    def fail_on_partition_by(*_):
        raise AssertionError("a partitioned write sorts all rows of each task")

    monkeypatch.setattr(DataFrameWriter, "partitionBy", fail_on_partition_by)
    source_df = spark.range(10 * (days + 1)).selectExpr(
        "id",
        "TIMESTAMP_NTZ '2024-03-07 23:59:59' + nullif(id DIV 10, 0) * INTERVAL 1 DAY AS at",
    )
    sink_dir, row_counts = str(tmp_path / "copy"), []
    for stream_df in replay_by_day(source_df, "at"):
        writer = stream_df.writeStream.option(
            "checkpointLocation", str(tmp_path / "checkpoint")
        )
        writer.trigger(availableNow=True).start(sink_dir).awaitTermination()
        row_counts.append(spark.read.parquet(sink_dir).count())
    assert row_counts == delivered
    assert_rows_equal(spark.read.parquet(sink_dir), source_df)
