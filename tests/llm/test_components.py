import pytest

from tablewright.llm.components import connected_components


def test_long_chain_is_followed_to_its_end_or_refused(spark, tmp_path):
    links = spark.range(306).selectExpr("(id * 7) % 307 AS a", "((id + 1) * 7) % 307 AS b")
    found = connected_components(links, str(tmp_path / "whole")).collect()
    assert {r.node: r.component for r in found} == dict.fromkeys(range(1, 307), 0)
    with pytest.raises(RuntimeError, match="not complete"):
        connected_components(links, str(tmp_path / "short"), max_rounds=2)
    assert connected_components(links.limit(0), str(tmp_path / "none")).count() == 0
