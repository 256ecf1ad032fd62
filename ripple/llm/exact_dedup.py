"""Keep one of each set of equal texts, however often one text repeats.

A few texts (error pages, empty templates) can make up a large part of a crawl, and a
plain shuffle sends all their rows to the same tasks.  The Misra-Gries summary finds such
digests in one pass with fixed memory.  Their exact counts are broadcast, so these rows
are resolved where they lie; only the digests left over are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.llm.tables import saved

COUNTERS = 1000


def misra_gries(parts: Iterable[tuple[np.ndarray, np.ndarray]], counters: int
                ) -> tuple[np.ndarray, np.ndarray]:
    """Frequent values and lower bounds of their counts, from the counts in parts of the data.

    Any value that makes up more than 1 / (``counters`` + 1) of the data is kept, and no
    count is too low by more than that share.
    """
    values, counts = None, np.zeros(0, dtype=np.int64)
    for more, n in parts:
        if values is not None:
            more, n = np.concatenate([values, more]), np.concatenate([counts, n])
        values, which = np.unique(more, return_inverse=True)
        counts = np.bincount(which, weights=n, minlength=len(values)).astype(np.int64)
        if len(values) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
            values, counts = values[counts > 0], counts[counts > 0]
    return (np.zeros(0) if values is None else values), counts


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Candidates for frequent values of ``digest``: at most ``counters`` + 1 rows."""

    def summarise(batches):
        columns = (batch.column(0).to_numpy(zero_copy_only=False) for batch in batches)
        found, n = misra_gries((np.unique(c.astype(str), return_counts=True) for c in columns), counters)
        yield pa.RecordBatch.from_pydict(
            {"digest": pa.array(found.tolist(), pa.string()), "n": pa.array(n, pa.int64())})

    rows = digests.count()
    return (
        digests.select("digest").mapInArrow(summarise, "digest string, n long")
        .groupBy("digest").agg(F.sum("n").alias("n"))
        .where(F.col("n") * (counters + 1) >= max(rows, 1)).select("digest")
    )


def group_equal_texts(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Group documents whose texts are equal up to the amount of white space.

    Reads ``doc_id`` and ``text`` only.  Returns one row per input row: ``doc_id``,
    ``keep_id`` (the smallest id of the group), ``group_size``, ``kept`` and
    ``text_sha256`` of the text with each run of white space replaced by one space.

    A null text counts as empty.  Rows without ``doc_id`` count in their group but never
    stay, unless no row of the group has an id.  Equal rows repeated under one ``doc_id``
    all stay together.
    """
    plain = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    digests = saved(docs.select("doc_id", F.sha2(plain, 256).alias("digest")), "text-digests")
    group = [F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    # The Misra-Gries bound holds these two tables to `counters` + 1 rows.
    candidates = F.broadcast(frequent_digests(digests, counters))
    frequent = saved(digests.join(candidates, "digest").groupBy("digest").agg(*group),
                     "frequent-digests")
    resolved = digests.join(F.broadcast(frequent), "digest")
    rest = digests.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
    return (
        resolved.unionByName(rest.join(rest.groupBy("digest").agg(*group), "digest"))
        .select("doc_id", "keep_id", "group_size",
                F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                F.col("digest").alias("text_sha256"))
    )
