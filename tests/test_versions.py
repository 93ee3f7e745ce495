"""Versioned tables show all old or all new rows, whatever fails."""

import os

import pytest

from tablewright.operators import versions
from tablewright.operators.versions import NewFields, NoSuchVersion, TypeConflict, VersionedTable
from tablewright.plans.releases import PUBLISH_TABLE_VERSIONS_SQL, publish_table_versions
from tablewright.workspace import deal_out
from tests.sql_check import assert_same


@pytest.fixture
def orders(spark, tmp_path):
    made = VersionedTable(spark, str(tmp_path / "orders"))
    made.replace(spark.range(3), at=100)
    return made


def _ids(frame):
    return sorted(r.id for r in frame.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_releases(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_same(publish_table_versions(spark, path), path, PUBLISH_TABLE_VERSIONS_SQL)


def test_rows_of_a_release_come_together(spark, tmp_path):
    rows = spark.range(0, 1000, 1, 8).selectExpr("id", "if(id % 2 = 0, '202401', '202402') AS release")
    assert sorted(deal_out(rows, "release", str(tmp_path / "dealt")).collect()) == sorted(rows.collect())
    assert [len(list((tmp_path / "dealt" / f"release={month}").glob("*.parquet"))) for month in (202401, 202402)] == [1, 1]


@pytest.mark.parametrize("moment", ["writing", "auditing", "before", "after"])
def test_a_failure_leaves_old_or_new_rows(spark, orders, monkeypatch, moment):
    def fail(*_):
        raise OSError("made up")

    publish = versions.publish_text
    if moment in ("before", "after"):
        monkeypatch.setattr(versions, "publish_text", lambda *a: fail(moment == "after" and publish(*a)))
    rows = spark.range(10, 12) if moment != "writing" else spark.range(2).selectExpr("if(id = 1, raise_error('made up'), 0) AS id")
    with pytest.raises(Exception, match="made up"):
        orders.replace(rows, audit=fail if moment == "auditing" else None)
    assert _ids(orders.read()) == ([10, 11] if moment == "after" else [0, 1, 2])
    assert len(os.listdir(f"{orders.path}/rows")) == (2 if moment == "after" else 1)


def test_old_versions_are_read_until_they_expire(spark, orders):
    orders.append(spark.range(5, 6), at=200)
    orders.replace(spark.range(9, 10), at=300)
    assert [_ids(orders.read(as_of=t)) for t in (100, 250, 300)] == [[0, 1, 2], [0, 1, 2, 5], [9]]
    with pytest.raises(NoSuchVersion):
        orders.read(as_of=99)
    assert orders.expire(before=200) == []
    with pytest.raises(NoSuchVersion):
        orders.read(as_of=150)
    assert _ids(orders.read(as_of=250)) == [0, 1, 2, 5]  # the first rows are still needed
    stranger = VersionedTable(spark, orders.path)
    assert len(stranger.expire(before=300)) == 2 and len(os.listdir(f"{orders.path}/rows")) == 3
    assert _ids(stranger.read()) == [9]


def test_fields_are_only_added_when_allowed(spark, orders):
    wider = spark.sql("SELECT 7L AS id, 1.5D AS x, named_struct('a', 1) AS s")
    with pytest.raises(NewFields, match="x, s"):
        orders.append(wider)
    with pytest.raises(TypeConflict, match="id"):
        orders.append(spark.sql("SELECT 'a' AS id"))
    assert orders.read().columns == ["id"]
    orders.append(wider, add_fields=True)
    orders.append(spark.sql("SELECT named_struct('b', 2, 'a', 3) AS s, 8L AS id"), add_fields=True)
    rows = {r.id: (r.x, r.s and tuple(r.s)) for r in orders.read().collect()}
    assert rows == {0: (None, None), 1: (None, None), 2: (None, None), 7: (1.5, (1, None)), 8: (None, (3, 2))}
