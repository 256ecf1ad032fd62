"""Each query with a SQL statement of its result agrees with DuckDB on the test tables.

Run on the smallest scale and on the odd tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from compare import assert_same, duck, tables_dir
from ripple.plans import incremental_jobs as IJ2


INCREMENTAL = {
    "upsert_tweet_maxima": (IJ2.upsert_tweet_maxima, IJ2.UPSERT_TWEET_MAXIMA_SQL),
    "upsert_adjacency": (IJ2.upsert_adjacency, IJ2.UPSERT_ADJACENCY_SQL),
    "incremental_daily_ranking": (IJ2.incremental_daily_ranking, IJ2.INCREMENTAL_DAILY_RANKING_SQL),
}


@pytest.mark.parametrize("name", sorted(INCREMENTAL))
def test_incremental_matches_sql(spark, scratch, name):
    fn, sql = INCREMENTAL[name]
    where = tables_dir("odd")
    assert_same(fn(spark, where, root=scratch + "/state"), duck(where), sql)
