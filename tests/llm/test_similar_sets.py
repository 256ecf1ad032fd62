"""The search within a block of shingle sets, against comparing all pairs."""

import numpy as np
import pytest

from ripple.llm.blocks import join_labels
from ripple.llm.ngram_join import InvertedIndex
from ripple.llm.packed import BUCKETS_PER_PARTITION, bucket_count


def similar(a, b, percent):
    shared = len(np.intersect1d(a, b))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def components_of_all_pairs(sets, percent):
    label = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            if label[i] != label[j] and similar(one, sets[j], percent):
                label = [label[j] if x == label[i] else x for x in label]
    return label


@pytest.mark.parametrize("percent", [80, 90])
@pytest.mark.parametrize("seed", range(12))
def test_copies_with_changes_are_linked_as_by_all_pairs(seed, percent):
    rng = np.random.default_rng(seed)
    original = rng.integers(0, 1 << 60, rng.integers(5, 80), dtype=np.uint64)
    sets = []
    for changed in rng.choice([0, 0.02, 0.08, 0.15, 0.3], rng.integers(2, 80)):
        copy = original.copy()
        other = rng.random(len(copy)) < changed
        copy[other] = rng.integers(0, 1 << 60, other.sum(), dtype=np.uint64)
        sets.append(np.unique(copy[:rng.integers(len(copy) * 3 // 4, len(copy)) + 1]))
    expected = components_of_all_pairs(sets, percent)
    found = join_labels(InvertedIndex(sets, percent), list(range(len(sets))))
    pairs = {(expected[i], found[i]) for i in range(len(sets))}
    assert len(pairs) == len(set(expected)) == len(set(found.values()))


def test_few_records_travel_in_one_block_per_task_and_partition(spark):
    docs = spark.range(1)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert bucket_count(docs, 0) == bucket_count(docs, 1000) == partitions
    assert bucket_count(docs, 1 << 40) == bucket_count(docs) == BUCKETS_PER_PARTITION * partitions
