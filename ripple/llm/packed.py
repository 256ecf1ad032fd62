"""Send NumPy records through a Spark shuffle in compact blocks.

Comparing hashes across a corpus moves billions of tiny records.  Packed into one binary
value per bucket and task, they cost their own bytes and no row overhead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Buckets per shuffle partition at most; a task holds the records of one at a time.
BUCKETS_PER_PARTITION = 4
# Records that one bucket may well hold before a partition is cut into more of them.
BUCKET_RECORDS = 500_000
BLOCK = "bucket int, records binary, extra binary"
# Records brought together in a task before they travel on.
FLUSH_RECORDS = 500_000


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(df: DataFrame, records: int | None = None) -> int:
    """How many buckets to deal records into, of which there are about ``records`` if known.

    Every task sends a block to each bucket, so few records in many partitions would travel
    as a great many tiny blocks.  They get one bucket per partition.
    """
    partitions = _partitions(df)
    if records is None:
        return BUCKETS_PER_PARTITION * partitions
    return partitions * min(BUCKETS_PER_PARTITION, 1 + records // (BUCKET_RECORDS * partitions))


def pack(keys: np.ndarray, buckets: int, records: np.ndarray,
         extra: np.ndarray | None = None, extra_counts: np.ndarray | None = None
         ) -> Iterator[pa.RecordBatch]:
    """One row per bucket, holding the records whose key falls into it.

    ``extra`` has ``extra_counts[i]`` values for record ``i``; they travel beside it.
    """
    bucket = (keys % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    records, bucket = records[order], bucket[order]
    edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=buckets))
    if extra is not None:
        extra = take_ranges(extra, np.cumsum(extra_counts) - extra_counts, extra_counts, order)
        extra_edges = np.concatenate([[0], np.cumsum(extra_counts[order])])[edges]
    pairs = list(zip(edges[:-1], edges[1:], strict=True))
    yield pa.RecordBatch.from_arrays([
        pa.array(bucket[edges[:-1]], pa.int32()),
        pa.array([records[a:b].tobytes() for a, b in pairs], pa.binary()),
        pa.array([b"" for _ in pairs] if extra is None else
                 [extra[a:b].tobytes() for a, b in zip(extra_edges[:-1], extra_edges[1:], strict=True)],
                 pa.binary()),
    ], names=["bucket", "records", "extra"])


def take_ranges(values: np.ndarray, first: np.ndarray, counts: np.ndarray,
                order: np.ndarray) -> np.ndarray:
    """Concatenate ``values[first[i]:first[i] + counts[i]]`` for each ``i`` of ``order``."""
    counts = counts[order]
    ends = np.cumsum(counts)
    at = np.repeat(first[order] - (ends - counts), counts)
    return values[at + np.arange(len(at))]


def in_parts(arrays: Iterator[np.ndarray], forward: Callable, limit: int = FLUSH_RECORDS) -> Iterator[pa.RecordBatch]:
    """Apply ``forward`` to the records of several arrays at once, about ``limit`` of them."""
    held, size = [], 0
    for records in arrays:
        held.append(records)
        size += len(records)
        if size >= limit:
            yield from forward(np.concatenate(held))
            held, size = [], 0
    if size:
        yield from forward(np.concatenate(held))


def over_buckets(df: DataFrame, work: Callable, record: np.dtype, extra: np.dtype | None, schema: str) -> DataFrame:
    """Bring each bucket of packed blocks together and apply ``work`` to those of a task.

    ``work`` gets an iterator of ``(records, extra)``, one pair per bucket, and yields record
    batches of ``schema``.  A task holds one bucket at a time.
    """

    def joined(records, more):
        return (np.frombuffer(b"".join(records), dtype=record),
                None if extra is None else np.frombuffer(b"".join(more), dtype=extra))

    def buckets(batches):
        now, records, more = None, [], []
        for batch in batches:
            # The blocks stay in the batch until their bucket is joined.
            blocks = ([value.as_buffer() for value in batch.column(name)] for name in ("records", "extra"))
            for bucket, block, beside in zip(batch.column("bucket").to_pylist(), *blocks, strict=True):
                if records and bucket != now:
                    yield joined(records, more)
                    records, more = [], []
                now = bucket
                records.append(block)
                more.append(beside)
        if records:
            yield joined(records, more)

    def run(batches):
        yield from work(buckets(batches))

    # Hashing so few buckets would fill the partitions unevenly.
    return df.repartitionById(_partitions(df), "bucket").sortWithinPartitions("bucket").mapInArrow(run, schema)


def by_bucket(df: DataFrame, work: Callable, record: np.dtype, extra: np.dtype | None, schema: str) -> DataFrame:
    """Apply ``work(records, extra)``, which yields record batches of ``schema``, to each bucket."""

    def run(buckets):
        for records, more in buckets:
            yield from work(records, more)

    return over_buckets(df, run, record, extra, schema)
