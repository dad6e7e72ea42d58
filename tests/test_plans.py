"""Plan shape: what the jobs ask Spark to do, checked on the physical plans."""

import pytest

from rosterkit.plans import jobs, lists
from rosterkit.sources.extracts import Extracts


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lists_have_no_python_or_cartesian_steps(spark, sf):
    for variant in (lists.PERSONAL, lists.WORK):
        text = plan(lists.list_from_folder(spark, sf, variant))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text, bad


def test_dedupe_limits_rows_before_the_shuffle(spark, sf):
    text = plan(jobs.personal_contacts(spark, sf))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_small_lookups_are_broadcast(spark, sf):
    text = plan(jobs.prep_jobs(spark, sf))
    assert "SortMergeJoin" not in text and "Exchange hashpartitioning" not in text


def test_filters_and_columns_reach_the_scan(spark, sf):
    from pyspark.sql import functions as F
    df = jobs.contacts_read(spark, sf).where(F.col("ord") <= 100).select("ord", "member_id")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ord), LessThanOrEqual(ord,100)]" in text
    assert "ReadSchema: struct<ord:bigint,member_id:bigint>" in text


def test_null_job_ids_are_spread_over_partitions(spark):
    from rosterkit.operators.joins import left_enrich
    left = spark.createDataFrame([(i, None if i % 3 else i) for i in range(300)], "id int, job int")
    right = spark.createDataFrame([(i, "s") for i in range(0, 300, 3)], "job int, site string")
    joined = left_enrich(left, right, "job")
    text = plan(joined)
    assert "__salt" in text.split("SortMergeJoin")[1].split("\n")[0] or "BroadcastHashJoin" in text
    assert joined.count() == 300


def test_header_map_errors_name_every_absent_column(spark, sf):
    p = lists.Prepared.from_extracts(Extracts.of(spark, sf))
    wrong = spark.createDataFrame([(f"gone_{i}", f"to_{i}", f"nowhere_{i}", f"to_{i}") for i in range(8)], "from_work string, to_work string, from_personal string, to_personal string")
    p.header_map = p.header_map.unionByName(wrong)
    with pytest.raises(ValueError) as e:
        lists.finished_list(p, lists.PERSONAL)
    assert all(f"nowhere_{i}" in str(e.value) for i in range(8)) and "gone_" not in str(e.value)


def test_planning_a_list_starts_few_jobs(spark, sf):
    jobs.personal_list(spark, sf)  # learns the tables' schemas
    spark.sparkContext.setJobGroup("planning", "")
    jobs.personal_list(spark, sf)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("planning")) <= 5
