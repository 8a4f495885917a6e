"""Tests for partition discovery over many small, synthetic price files."""

from ledgerloom.sources import archives
from tests.settings import changed_settings

PARALLEL_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2"
}


def test_partition_discovery_uses_fewer_tasks_than_directories(spark, tmp_path):
    sc = spark.sparkContext
    n_symbols = 5 * sc.defaultParallelism
    for i in range(n_symbols):
        partition_dir = tmp_path / f"stock_symbol=S{i}" / "seq=1"
        partition_dir.mkdir(parents=True)
        (partition_dir / "prices.csv").write_text("8-Nov-13,1,2,3,4,5\n")

    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        with changed_settings(spark, PARALLEL_LISTING_SETTINGS):
            result_df = archives.read_price_csv(spark, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert result_df.count() == n_symbols
    tracker = sc.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup("listing")
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks < n_symbols
