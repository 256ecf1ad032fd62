"""Link similar sets block by block.

Operators that compare documents first find blocks: groups outside of which no document
has a similar one.  Here every set of a block is compared with the others by an index that
the operator brings, which forgets sets once they are linked.  A group of copies so costs
about one search per copy and never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.llm.components import connected_components
from ripple.llm.packed import BLOCK, bucket_count, by_bucket, in_parts, pack
from ripple.llm.shingles import set_names, shingle_sets
from ripple.llm.tables import saved
from ripple.llm.words import slices

# Shingles and sets in one search task; larger blocks are split and their parts linked again.
TASK_SHINGLES = 1_000_000
TASK_SETS = 1_000
# Members of each part that stand for it when parts of a block are linked.
ENVOYS = 16
# Bytes of text turned into sets at once.
TEXT_BYTES = 1 << 20

KEYED = np.dtype([("key", "<u8"), ("set", "<i8"), ("peer", "<i8")])


class Index(Protocol):
    """Finds the sets similar to a given one among those not removed yet."""

    left: int

    def remove(self, rows: list[int]) -> None: ...

    def similar(self, row: int) -> list[int]: ...


def _star(key: np.ndarray, name: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order records by key; returns the order, where keys begin, and each one's least set."""
    order = np.lexsort((name, key))
    edge = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1]))
    return order, edge, np.repeat(name[order][edge], np.diff(edge, append=len(order)))


def keyed_records(key: np.ndarray, name: np.ndarray) -> np.ndarray:
    records = np.zeros(len(key), dtype=KEYED)
    records["key"], records["set"] = key, name
    return records


def send_keys(records: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Send each key once, with its least set, and what links its other sets to that one."""
    order, edge, least = _star(records["key"], records["set"])
    key, name = records["key"][order], records["set"][order]
    links = np.unique(np.stack([name, least], axis=1)[name != least], axis=0)
    met = np.zeros(len(links), dtype=KEYED)
    met["set"], met["peer"] = links.T
    place = np.concatenate([key[edge], met["set"].view(np.uint64)])
    yield from pack(place, buckets, np.concatenate([keyed_records(key[edge], name[edge]), met]))


def link_sent_keys(blocks: DataFrame) -> DataFrame:
    """Edges (``a``, ``b``) that connect all sets which share one of the keys sent."""
    def compare(records, _):
        linked = records["peer"] != 0
        met, rest = records[linked], records[~linked]
        links = np.stack([met["set"], met["peer"]], axis=1)
        if len(rest):
            order, _, least = _star(rest["key"], rest["set"])
            pairs = np.stack([rest["set"][order], least], axis=1)
            links = np.concatenate([links, pairs[pairs[:, 0] != pairs[:, 1]]])
        links = np.unique(links, axis=0)
        if len(links):
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    return by_bucket(blocks, compare, KEYED, None, "a long, b long")


def link_by_keys(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Edges (``a``, ``b``) that connect all sets which share a key.

    ``keys_of`` returns keys and the name of the set of each.  A task sends each key once,
    with its least set, so a key that very many sets share stays small.
    """
    buckets = bucket_count(rows)

    def collect(batches):
        keyed = (keyed_records(*keys_of(batch)) for batch in slices(batches))
        yield from in_parts(keyed, lambda records: send_keys(records, buckets))

    return link_sent_keys(rows.mapInArrow(collect, BLOCK))


def join_labels(index: Index, labels: list[int]) -> dict[int, int]:
    """Join labels whose sets are linked: for each label, one label of its component.

    Walks each component from set to set.  Every set searches once, for sets not reached yet.
    """
    members: dict[int, list[int]] = {}
    for row, label in enumerate(labels):
        members.setdefault(label, []).append(row)
    root = {}
    for seed in sorted(members, key=lambda label: -len(members[label])):
        if seed in root:
            continue
        root[seed] = seed
        index.remove(members[seed])
        queue = list(members[seed])
        while queue and index.left:
            for label in {labels[other] for other in index.similar(queue.pop())}:
                root[label] = seed
                index.remove(members[label])
                queue += members[label]
    return root


def link_blocks(members: DataFrame, make_index: Callable[[list[np.ndarray]], Index],
                task_shingles: int = TASK_SHINGLES, task_sets: int = TASK_SETS) -> DataFrame:
    """Edges (``a``, ``b``) that connect linked sets within each block.

    ``members`` has ``block``, ``id`` and ``shingles`` (64-bit hashes as bytes), and was
    written to a table before, since it is read several times.
    """
    def search(rows: DataFrame, keys: list[str]) -> DataFrame:
        def work(table: pa.Table) -> pa.Table:
            labels, shingles = table["label"].to_pylist(), table["shingles"]
            sets = [np.frombuffer(value.as_buffer(), dtype=np.uint64) for value in shingles]
            root = join_labels(make_index(sets), labels)
            return pa.table({"a": pa.array(root.keys(), pa.int64()), "b": pa.array(root.values(), pa.int64())})

        sets = rows.join(members, ["block", "id"]).select(*keys, "label", "shingles")
        return sets.groupBy(*keys).applyInArrow(work, "a long, b long").where("a <> b")

    sizes = members.groupBy("block").agg(F.greatest(
        F.ceil(F.sum(F.octet_length("shingles")) / (8 * task_shingles)),
        F.ceil(F.count("*") / task_sets)).alias("parts"))
    rows = saved(members.select("block", "id").join(sizes, "block").withColumn(
        "part", F.pmod(F.xxhash64("id"), "parts")), "blocks")
    links = saved(search(rows.withColumn("label", F.col("id")), ["block", "part"]), "links")
    split = rows.where("parts > 1")
    if split.isEmpty():
        return links

    def labelled(links):
        joined = split.join(connected_components(links), F.col("id") == F.col("node"), "left")
        return saved(joined.select(*split.columns, F.coalesce("component", "id").alias("label")), "labels")

    def largest(rows, keys):
        counts = rows.groupBy(*keys, "label").count()
        return counts.groupBy(*keys).agg(F.max_by("label", F.struct("count", "label")).alias("main"))

    # Envoys of each part's largest component link the parts, so that few sets stay outside
    # the block's main component.  They are far fewer than the members they stand for.
    now = labelled(links)
    main = now.join(largest(now, ["block", "part"]), ["block", "part"]).where("label = main")
    spread = F.pmod(F.xxhash64("id", F.lit(1)), F.greatest(F.lit(1), F.floor(F.col("n") / ENVOYS)))
    envoys = main.join(main.groupBy("block", "part").agg(F.count("*").alias("n")), ["block", "part"]).where(
        spread == 0).select("block", "id")
    if envoys.count() < split.count():
        chosen = saved(members.join(envoys, ["block", "id"]), "envoys")
        links = saved(links.unionByName(link_blocks(chosen, make_index, task_shingles, task_sets)), "links")
        now = labelled(links)

    # Every set outside the main component meets every other part of its block.
    now = now.join(largest(now, ["block"]), "block")
    outside = now.where("label <> main").withColumn("other", F.col("part"))
    inside = now.join(outside.select("block", "other").distinct(), "block").where("part <> other")
    outside = outside.withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).where("part <> other")
    columns = ["block", "part", "other", "id", "label"]
    met = inside.select(columns).unionByName(outside.select(columns))
    return links.unionByName(saved(search(met, ["block", "part", "other"]), "links"))


def group_documents(docs: DataFrame, length: int, candidates: Callable[[DataFrame], DataFrame],
                    make_index: Callable[[list[np.ndarray]], Index], **limits: int) -> DataFrame:
    """The component of each document under the links that an index finds.

    ``candidates`` takes ``doc_id`` and ``text`` and returns edges (``a``, ``b``) between the
    names of sets; sets that they don't connect are never compared.  Equal sets are compared
    once.  Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    of the group.
    """
    def describe(batches):
        for batch in slices(batches, limit=TEXT_BYTES):
            hashes, borders = shingle_sets(batch.column("text"), length)
            high, low = set_names(hashes, borders)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(borders), pa.int64()), pa.array(high), pa.array(low)],
                names=["doc_id", "n_shingles", "high", "low"])

    def spell(batches):
        for batch in slices(batches, limit=TEXT_BYTES):
            hashes, borders = shingle_sets(batch.column("text"), length)
            sets = [hashes[a:b].tobytes() for a, b in zip(borders[:-1], borders[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("id"), pa.array(sets, pa.binary())],
                names=["block", "id", "shingles"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    name = ["high", "low", "n_shingles"]
    sets = saved(docs.mapInArrow(describe, "doc_id long, n_shingles long, high long, low long"), "sets")
    distinct = sets.where("n_shingles > 0 and doc_id is not null").groupBy(*name).agg(F.min("doc_id").alias("id"))
    blocks = connected_components(candidates(docs))
    chosen = distinct.join(blocks, F.col("high") == F.col("node")).select(F.col("component").alias("block"), "id")
    # Rows that share a doc_id are copies of one row, so one of them will do.
    texts = docs.join(chosen, F.col("doc_id") == F.col("id")).select("block", "id", "text")
    members = saved(texts.mapInArrow(spell, "block long, id long, shingles binary").groupBy("block", "id").agg(
        F.max("shingles").alias("shingles")), "members")
    components = connected_components(link_blocks(members, make_index, **limits))
    groups = distinct.join(components, F.col("id") == F.col("node"), "left").select(
        *name, F.coalesce("component", "id").alias("component_id"))
    return sets.join(groups, name, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
