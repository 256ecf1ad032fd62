"""Writers for the text formats and the typed tables.

Text outputs are tab-separated lines written with Spark's text writer; a
result that must be one file in order (a top-K ranking) is first reduced to a
bounded number of rows and then written from a single partition.  Every
writer replaces an existing output instead of failing on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _as_text(c) -> F.Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("")) if isinstance(c, str) else c


def tab_lines(df: DataFrame, columns: list) -> DataFrame:
    """One string column ``value``: the given columns joined by tabs."""
    return df.select(F.concat_ws("\t", *[_as_text(c) for c in columns]).alias("value"))


def write_lines(lines: DataFrame, path: str, single_file: bool = False, order_by=None) -> None:
    """Write a one-column ``value`` DataFrame as text files.

    With ``single_file`` the rows are written by one task in ``order_by``
    order; use it only for results of bounded size.
    """
    if single_file:
        out = lines.repartition(1)
        if order_by is not None:
            out = out.sortWithinPartitions(*order_by)
        out = out.select("value")
    else:
        out = lines.select("value")
    out.write.mode("overwrite").text(path)


def write_ranking(ranking: DataFrame, path: str, name_col: str = "screen_name",
                  total_col: str = "total_retweets") -> None:
    """Write a ranked result as one file of ``name<TAB>total`` lines in rank order."""
    lines = ranking.select(
        "rank", F.concat_ws("\t", _as_text(name_col), _as_text(total_col)).alias("value")
    )
    write_lines(lines, path, single_file=True, order_by=["rank"])


def write_scores(scores: DataFrame, path: str) -> None:
    """Write ``name<TAB>score`` lines (a score snapshot)."""
    write_lines(tab_lines(scores, ["screen_name", "score"]), path)


def score_snapshot_path(root: str, iteration: int) -> str:
    """Where round ``iteration`` of score propagation is saved."""
    root = root.rstrip("/")
    return f"{root}/weight" if iteration == 0 else f"{root}/iteration_{iteration}/weight"


def adjacency_text(dsts) -> F.Column:
    """A target list in the saved form: a leading comma, then the names by commas."""
    return F.concat(F.lit(","), F.array_join(dsts, ","))


def write_graph(adjacency: DataFrame, path: str) -> None:
    """Write the two outputs of graph building from one computation.

    ``graph/`` holds ``src<TAB>,dst1,dst2`` lines and ``weight/`` holds
    ``src<TAB>1`` lines.  The adjacency is persisted so both outputs come from
    the same rows; each output is committed by Spark's writer.
    """
    path = path.rstrip("/")
    cached = adjacency.persist()
    try:
        write_lines(
            cached.select(
                F.concat_ws("\t", F.col("src"), adjacency_text(F.col("dsts"))).alias("value")
            ),
            f"{path}/graph",
        )
        write_lines(
            cached.select(F.concat_ws("\t", F.col("src"), F.lit("1")).alias("value")),
            f"{path}/weight",
        )
    finally:
        cached.unpersist()


def scored_adjacency_line(src, score, dsts) -> F.Column:
    """``src:score<TAB>,dst1,dst2``; the score text reads back as the same double."""
    return F.concat(
        src, F.lit(":"), score.cast("string"), F.lit("\t"), adjacency_text(dsts)
    )
