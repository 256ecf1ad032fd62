"""Allow or block pages by rules on host and path.

A rule names a host, which covers its subdomains, and the beginning of a path.  Each URL
is expanded into the host and path combinations that a rule could name, and these meet
the rules in an equi-join on a short hash prefix, so the work per URL does not grow with
the number of rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.llm.line_dedup import LOWER, UPPER

PREFIX_DIGITS = 8


def _digest(host, path):
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``) by ``rules``.

    ``rules`` has ``host``, ``path`` (beginning with a slash) and ``verdict``.  The longest
    rule that fits wins, then the longer host, then ``block``.  URLs that no rule fits get
    ``default``.  Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each
    input row; a null URL or one without ``://`` has an empty host and path.  Rules with a
    null column are ignored.  Repeated rows are judged alike.
    """
    after = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)"))
    after = F.coalesce(after, F.lit(""))
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))

    rules = rules.select("host", "path", "verdict").dropna().select(
        F.concat("host", "path").alias("rule"), "verdict",
        F.length("host").alias("host_length"), F.length("path").alias("path_length"),
        _digest(F.col("host"), F.col("path")).alias("digest"))
    rules = rules.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    # Rules use few path lengths, never more than the longest path has characters.
    lengths = sorted(r[0] for r in rules.select("path_length").distinct().collect())

    labels = F.split("host", r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"),
                       lambda n: n <= F.length("path"))
    # Many pages share a host and path once queries are cut off; each pair is judged once.
    expanded = (
        urls.select("host", "path").distinct()
        .select("host", "path", F.explode(suffixes).alias("_suffix"))
        .select("host", "path", "_suffix", F.explode(fitting).alias("_length"))
        .select("host", "path",
                _digest(F.col("_suffix"), F.expr("substring(path, 1, _length)")).alias("_digest"))
        .withColumn("prefix", F.substring("_digest", 1, PREFIX_DIGITS))
    )
    best = F.struct((F.col("host_length") + F.col("path_length")).alias("length"), "host_length",
                    (F.col("verdict") == "block").alias("blocks"), "rule", "verdict")
    judged = (
        expanded.join(rules, "prefix").where(F.col("_digest") == F.col("digest"))
        .groupBy("host", "path").agg(F.max(best).alias("_best"))
    )
    return urls.join(judged, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))
