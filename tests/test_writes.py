import pytest

from tablewright.plans import writes

from .sql_check import assert_same

CASES = [
    (writes.overwrite_dynamic_time, writes.OVERWRITE_DYNAMIC_TIME_SQL),
    (writes.overwrite_dynamic_range, writes.OVERWRITE_DYNAMIC_RANGE_SQL),
    (writes.write_time_partitioned, writes.WRITE_TIME_PARTITIONED_SQL),
    (writes.write_range_partitioned, writes.WRITE_RANGE_PARTITIONED_SQL),
    (writes.write_clustered, writes.WRITE_CLUSTERED_SQL),
    (writes.write_staged_load, writes.WRITE_STAGED_LOAD_SQL),
    (writes.write_at_least_once_dedup, writes.WRITE_AT_LEAST_ONCE_DEDUP_SQL),
    (writes.ingestion_time_partitions, writes.INGESTION_TIME_PARTITIONS_SQL),
    (writes.expire_partitions, writes.EXPIRE_PARTITIONS_SQL),
    (writes.require_partition_filter, writes.REQUIRE_PARTITION_FILTER_SQL),
    (writes.scan_partition_range, writes.SCAN_PARTITION_RANGE_SQL),
    (writes.join_partition_pruned, writes.JOIN_PARTITION_PRUNED_SQL),
    (writes.read_snapshot, writes.READ_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql)
