"""Bring sets together that share one of their rarest shingles.

A set similar to another holds only a few shingles that the other lacks.  So if all shingles
are put into one order, two similar sets share one among the first few of each.  Here rare
shingles come first.  A set with enough shingles of its own then meets no other, and
passages that many documents share bring only those together that hold little else.

Sizes, counts and keys travel as packed records: by shingle, to count the sets that hold
it, then by set, to choose its rarest shingles, then by the chosen ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.llm.blocks import TEXT_BYTES, keyed_records, link_sent_keys, send_keys
from ripple.llm.packed import BLOCK, bucket_count, in_parts, over_buckets, pack
from ripple.llm.shingles import set_names, shingle_sets
from ripple.llm.words import mix, slices

# Larger sets are judged by every second shingle, drawn by hash.  Similar sets share one of
# those too: too few would be drawn from fewer than one set in a billion.
HALVED = 128
# Shingles that this many in about 10,000 sampled documents hold are the last in the order.
# They need no counting, so no task receives all sets that hold a very common shingle.
SAMPLE, COMMON, MOST_COMMON = 10_000, 25, 100_000
# Bytes of text for each shingle, to tell how many records there will be.
SHINGLE_BYTES = 5

# A code is, from the top bit down: whether the record needs no counting (1 bit), how common
# the shingle is (6), whether it speaks for a halved set (1), and the shingle's hash (56).
# A set's own record has 0 for how common it is, so it comes first, and a number for a hash.
RECORD = np.dtype([("code", "<u8"), ("set", "<i8")])
SETTLED, RANK, HALF = np.uint64(1 << 63), np.uint64(57), np.uint64(1 << 56)
ZERO = 1 << 40
COMMON_RANK = 56


def common_shingles(docs: DataFrame, length: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Very common shingles of ``rows`` documents in order, and how common each is.

    The sample only decides on the order of shingles, never on which sets are linked.
    """
    def spell(batches):
        for batch in slices(batches, limit=TEXT_BYTES):
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingle_sets(batch.column("text"), length)[0].view(np.int64))], names=["shingle"])

    share = min(1.0, SAMPLE / max(rows, 1))
    counts = docs.select("text").sample(share, seed=1).mapInArrow(spell, "shingle long").groupBy("shingle").agg(
        F.count("*").alias("n")).where(F.col("n") >= COMMON)
    found = counts.orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).toArrow()
    shingles = found["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    rank = COMMON_RANK + np.minimum(np.log2(found["n"].to_numpy() / COMMON), 7).astype(np.uint64)
    return shingles[order], rank[order].astype(np.uint64)


def describe_sets(texts: pa.Array, length: int, percent: int, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """A record for each set, with how many shingles it may choose, and one for each shingle."""
    hashes, borders = shingle_sets(texts, length)
    names, sizes = set_names(hashes, borders)[0], np.diff(borders)
    filled = np.flatnonzero(sizes)
    fresh = np.zeros(len(sizes), dtype=bool)
    fresh[filled[np.unique(names[filled], return_index=True)[1]]] = True
    owner = np.repeat(np.arange(len(sizes)), sizes)
    codes = mix(hashes) >> np.uint64(8)
    shingles, ranks = common
    if len(shingles):
        at = np.minimum(np.searchsorted(shingles, hashes), len(shingles) - 1)
        known = shingles[at] == hashes
        codes[known] |= SETTLED | ranks[at[known]] << RANK
    drawn = hashes >> np.uint64(63) == 0
    # A similar set may lack so many shingles of this one; the next is shared.
    chosen = sizes - -(-percent * sizes // 100) + 1
    parts = []
    for half, members, inside in (
            (np.uint64(0), fresh & (percent * sizes < 100 * HALVED), np.ones(len(hashes), dtype=bool)),
            (HALF, fresh & (sizes >= HALVED), drawn)):
        inside = inside & members[owner]
        held = np.bincount(owner[inside], minlength=len(sizes))[members]
        own = np.zeros(len(held), dtype=RECORD)
        own["code"] = (chosen[members] - held + ZERO).astype(np.uint64) | half | SETTLED
        own["set"] = names[members]
        each = np.zeros(np.count_nonzero(inside), dtype=RECORD)
        each["code"], each["set"] = codes[inside] | half, names[owner[inside]]
        parts += [own, each]
    return np.concatenate(parts)


def _distinct(records: np.ndarray, first: str, then: str) -> np.ndarray:
    """Records in order, each once."""
    records = records[np.lexsort((records[then], records[first]))]
    return records[np.append(True, records[1:] != records[:-1])[:len(records)]]


def count_holders(records: np.ndarray) -> np.ndarray:
    """Give each shingle its place in the order; those of a single set are left out."""
    settled = records["code"] >= SETTLED
    counted = _distinct(records[~settled], "code", "set")
    edge = np.flatnonzero(np.append(True, counted["code"][1:] != counted["code"][:-1])[:len(counted)])
    holders = np.diff(edge, append=len(counted))
    rank = np.minimum(1 + 2 * np.log2(holders), COMMON_RANK - 1).astype(np.uint64)
    counted["code"] |= np.repeat(rank << RANK, holders)
    return np.concatenate([records[settled], counted[np.repeat(holders > 1, holders)]])


def rarest_shingles(records: np.ndarray) -> np.ndarray:
    """The rarest shingles of each set, as many as it may choose."""
    records = records.copy()
    records["code"] &= ~SETTLED
    half = records["code"] & HALF > 0
    chosen = []
    for part in (records[~half], records[half]):
        part = _distinct(part, "set", "code")
        edge = np.flatnonzero(np.append(True, part["set"][1:] != part["set"][:-1])[:len(part)])
        held = np.diff(edge, append=len(part))
        # Shingles that no other set holds come first, and were left out.
        most = (part["code"][edge] & (HALF - np.uint64(1))).astype(np.int64) - ZERO + held - 1
        place = np.arange(len(part)) - np.repeat(edge, held)
        chosen.append(part[(place > 0) & (place <= np.repeat(most, held))])
    return np.concatenate(chosen)


def link_by_rare_shingles(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Edges (``a``, ``b``) between names of sets, which connect all that can be similar."""
    size = docs.agg(F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes")).first()
    common = common_shingles(docs, length, size["rows"])
    buckets = bucket_count(docs, (size["bytes"] or 0) // SHINGLE_BYTES)

    def send(records):
        settled = records["code"] >= SETTLED
        yield from pack(np.where(settled, mix(records["set"].view(np.uint64)), records["code"]), buckets, records)

    def describe(batches):
        yield from in_parts((describe_sets(batch.column("text"), length, percent, common)
                             for batch in slices(batches, limit=TEXT_BYTES)), send)

    def count(shingles):
        yield from in_parts((count_holders(records) for records, _ in shingles),
                            lambda found: pack(mix(found["set"].view(np.uint64)), buckets, found))

    def choose(sets):
        chosen = (rarest_shingles(records) for records, _ in sets)
        yield from in_parts((keyed_records(mix(records["code"]), records["set"]) for records in chosen),
                            lambda keyed: send_keys(keyed, buckets))

    described = docs.select("text").mapInArrow(describe, BLOCK)
    counted = over_buckets(described, count, RECORD, None, BLOCK)
    return link_sent_keys(over_buckets(counted, choose, RECORD, None, BLOCK))
