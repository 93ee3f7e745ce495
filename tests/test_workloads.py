import pytest

from tablewright.plans import workloads

from .sql_check import assert_same

CASES = [
    (workloads.word_count_job, workloads.WORD_COUNT_JOB_SQL),
    (workloads.top_word_per_corpus, workloads.TOP_WORD_PER_CORPUS_SQL),
    (workloads.unnest_top_tags, workloads.UNNEST_TOP_TAGS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql)
