"""Parsers for the text formats of earlier runs, over line tables.

Each parser takes a line table ``(file_name, line_no, value)`` and returns
typed rows; lines that do not parse are dropped, and the matching
``*_rejects`` function reports them with a reason instead.  Formats:

* ranking      ``name<ws>total`` (extra tokens ignored)
* name list    ``name`` optionally followed by white space and anything
* graph        ``src<TAB>,dst1,dst2`` under ``graph/`` (leading comma)
* scored       ``src:score<ws>,dst1,dst2`` under ``scored/``
* weight       ``name<ws>score`` under ``weight/`` (snapshot 0) or
               ``iteration_N/weight/`` (snapshot N)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.functions.text import (
    DECIMAL_REGEX,
    decimal_or_null,
    first_token,
    is_blank,
    long_or_null,
    strip_ws,
    tokens,
)

GRAPH_PREFIX = "graph/"
SCORED_PREFIX = "scored/"


# --------------------------------------------------------------------------- names


def read_names(lines: DataFrame) -> DataFrame:
    """The set of screen names in hand-kept lists: first token of each line."""
    return (
        lines.select(first_token("value").alias("screen_name"))
        .where(F.col("screen_name").isNotNull())
        .distinct()
    )


# ------------------------------------------------------------------------ rankings


def _keys(lines: DataFrame) -> list[str]:
    return [c for c in ("file_name", "line_no") if c in lines.columns]


def _ranking_fields(lines: DataFrame) -> DataFrame:
    keys = _keys(lines)
    toks = tokens("value")
    return lines.select(*keys, "value", toks.alias("_tokens")).select(
        *keys,
        "value",
        F.size("_tokens").alias("_n"),
        F.get("_tokens", 0).alias("_name"),
        long_or_null(F.get("_tokens", 1)).alias("_total"),
    )


def read_rankings(lines: DataFrame) -> DataFrame:
    """Ranking lines as ``(file_name, line_no, screen_name, total_retweets)``.

    Works on any frame with a ``value`` column; the key columns are kept when
    present.
    """
    return (
        _ranking_fields(lines)
        .where((F.col("_n") >= 2) & F.col("_total").isNotNull())
        .select(
            *_keys(lines),
            F.col("_name").alias("screen_name"),
            F.col("_total").alias("total_retweets"),
        )
    )


def ranking_rejects(lines: DataFrame) -> DataFrame:
    """Ranking lines that do not parse, with reason ``blank``, ``fields`` or ``number``."""
    reason = (
        F.when(F.col("_n") == 0, F.lit("blank"))
        .when(F.col("_n") == 1, F.lit("fields"))
        .when(F.col("_total").isNull(), F.lit("number"))
    )
    return (
        _ranking_fields(lines)
        .select("file_name", "line_no", "value", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# --------------------------------------------------------------------------- graph


def _graph_fields(lines: DataFrame) -> DataFrame:
    fields = F.split(F.col("value"), "\t", -1)
    return lines.where(F.col("file_name").startswith(GRAPH_PREFIX)).select(
        "file_name",
        "line_no",
        "value",
        F.size(fields).alias("_n"),
        strip_ws(F.get(fields, 0)).alias("_src"),
        F.get(fields, 1).alias("_targets"),
    )


def _split_targets(c) -> F.Column:
    trimmed = F.transform(F.split(c, ",", -1), lambda t: strip_ws(t))
    return F.filter(trimmed, lambda t: t != F.lit(""))


def graph_lines(lines: DataFrame) -> DataFrame:
    """Valid ``graph/`` lines as ``(file_name, line_no, src, dsts)``, targets as written."""
    return (
        _graph_fields(lines)
        .where((F.col("_n") == 2) & (F.col("_src") != F.lit("")))
        .select(
            "file_name",
            "line_no",
            F.col("_src").alias("src"),
            _split_targets(F.col("_targets")).alias("dsts"),
        )
    )


def graph_edges(lines: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` edges of the saved graph (union over all lines)."""
    return (
        graph_lines(lines)
        .select("src", F.explode("dsts").alias("dst"))
        .distinct()
    )


def graph_sources(lines: DataFrame) -> DataFrame:
    """Every source named by a valid graph line, including those with no targets."""
    return graph_lines(lines).select("src").distinct()


# ------------------------------------------------------------------ scored graph


def _scored_fields(lines: DataFrame) -> DataFrame:
    toks = tokens("value")
    return lines.where(F.col("file_name").startswith(SCORED_PREFIX)).select(
        "file_name",
        "line_no",
        "value",
        toks.alias("_tokens"),
    ).select(
        "file_name",
        "line_no",
        "value",
        F.size("_tokens").alias("_n"),
        F.get("_tokens", 0).alias("_head"),
        F.get("_tokens", 1).alias("_list"),
    ).select(
        "*",
        F.split(F.col("_head"), ":", -1).alias("_parts"),
    ).select(
        "*",
        F.get("_parts", 0).alias("_src"),
        F.get("_parts", 1).alias("_score_text"),
    )


def read_scored_adjacency(lines: DataFrame) -> DataFrame:
    """``scored/`` lines as ``(file_name, line_no, src, score, dsts)``.

    ``dsts`` keeps order and repeats as written, minus the element before the
    first comma and empty elements.
    """
    dsts = F.filter(
        F.slice(F.split(F.col("_list"), ",", -1), 2, 1 << 30),
        lambda t: t != F.lit(""),
    )
    return (
        _scored_fields(lines)
        .where(
            (F.col("_n") == 2)
            & (F.size("_parts") >= 2)
            & F.col("_score_text").rlike(DECIMAL_REGEX)
        )
        .select(
            "file_name",
            "line_no",
            F.col("_src").alias("src"),
            decimal_or_null("_score_text").alias("score"),
            dsts.alias("dsts"),
        )
        .where(F.col("score").isNotNull())
    )


def filter_linked(scored: DataFrame) -> DataFrame:
    """Keep scored adjacency rows whose source has at least one out-link."""
    return scored.where(F.size("dsts") > 0)


def adjacency_rejects(lines: DataFrame) -> DataFrame:
    """Saved graph lines that fail their path's format, with the reason.

    ``blank`` for empty or white-space-only values; ``fields`` for graph lines
    without exactly two tab-separated fields or with an empty source, and for
    scored lines without exactly two white-space tokens; ``score`` for scored
    lines whose first token has no ``:`` or no decimal score after it.
    """
    value = F.col("value")
    tab_fields = F.split(value, "\t", -1)
    toks = tokens(value)
    head_parts = F.split(F.get(toks, 0), ":", -1)
    is_graph = F.col("file_name").startswith(GRAPH_PREFIX)
    is_scored = F.col("file_name").startswith(SCORED_PREFIX)
    reason = (
        F.when(is_blank(value), F.lit("blank"))
        .when(
            is_graph
            & ((F.size(tab_fields) != 2) | (strip_ws(F.get(tab_fields, 0)) == F.lit(""))),
            F.lit("fields"),
        )
        .when(is_scored & (F.size(toks) != 2), F.lit("fields"))
        .when(
            is_scored
            & (
                (F.size(head_parts) < 2)
                | ~F.coalesce(F.get(head_parts, 1).rlike(DECIMAL_REGEX), F.lit(False))
                | decimal_or_null(F.get(head_parts, 1)).isNull()
            ),
            F.lit("score"),
        )
    )
    return lines.select(
        "file_name", "line_no", "value", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


# ------------------------------------------------------------- score snapshots


def snapshot_number(file_name) -> F.Column:
    """0 for ``weight/...``, N for ``iteration_N/weight/...``, else null."""
    n = F.regexp_extract(file_name, r"^iteration_([0-9]+)/weight/", 1)
    return (
        F.when(file_name.startswith("weight/"), F.lit(0))
        .when(n != F.lit(""), n.try_cast("int"))
    )


def read_weights(lines: DataFrame) -> DataFrame:
    """All score snapshots as ``(snapshot, screen_name, score)``.

    A line is ``name<ws>score`` with a finite score >= 0; a name repeated in
    one snapshot keeps its largest score.
    """
    toks = tokens("value")
    parsed = lines.select(
        snapshot_number(F.col("file_name")).alias("snapshot"),
        toks.alias("_tokens"),
    ).select(
        "snapshot",
        F.size("_tokens").alias("_n"),
        F.get("_tokens", 0).alias("screen_name"),
        decimal_or_null(F.get("_tokens", 1)).alias("score"),
    )
    valid = parsed.where(
        F.col("snapshot").isNotNull()
        & (F.col("_n") == 2)
        & F.col("score").isNotNull()
        & (F.col("score") >= 0)
        & (F.col("score") < F.lit(float("inf")))
    )
    return valid.groupBy("snapshot", "screen_name").agg(F.max("score").alias("score"))


def snapshots_present(lines: DataFrame) -> DataFrame:
    """The snapshot numbers that have at least one file."""
    return (
        lines.select(snapshot_number(F.col("file_name")).alias("snapshot"))
        .where(F.col("snapshot").isNotNull())
        .distinct()
    )
