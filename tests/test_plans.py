"""Physical plans: JVM-only expressions, top-K without global sorts, bounded iteration plans."""

from __future__ import annotations

import pytest

from compare import tables_dir
from ripple.operators import pagerank as PR
from ripple.plans import graph_jobs as GJ
from ripple.plans import ranking_jobs as RJ


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [RJ.top_influencers, RJ.ranking_sql_job, RJ.top_authors_per_day,
                                GJ.degree_histogram])
def test_no_python_evaluation(spark, fn):
    plan = executed(fn(spark, tables_dir("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_ranking_has_no_global_sort_and_pushes_filters(spark):
    df = RJ.top_influencers(spark, tables_dir("sf0.001"))
    plan = executed(df)
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan
    scan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(retweeted_status)" in scan


def test_per_group_top_k_limits_before_the_shuffle(spark):
    df = RJ.top_authors_per_day(spark, tables_dir("sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_originals_ranks_without_texts(spark):
    """Both reads of the table: numbers for the ranking, then texts of the top ones."""
    plan = executed(RJ.top_originals(spark, tables_dir("sf0.001"))).split("Initial Plan")[0]
    assert plan.count("FileScan parquet") == 2
    ranking = plan[plan.index("BroadcastExchange"):]
    assert "TakeOrderedAndProject" in ranking or "GlobalLimit" in ranking
    assert "SortAggregate" not in ranking


def test_pagerank_plan_does_not_grow_with_rounds(spark):
    edges = GJ.edges_of(spark, tables_dir("sf0.001"))
    short = PR.pagerank_rounds(edges, 1)
    long = PR.pagerank_rounds(edges, 4)
    def nodes(df):
        return df._jdf.queryExecution().logical().toString().strip().count("\n") + 1

    assert nodes(long) == nodes(short) == 1
