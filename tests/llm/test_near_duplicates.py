"""Near duplicates by MinHash, against comparing all pairs."""

import numpy as np
import pytest
from near_sets import SCHEMA, groups_of_all_pairs, made_up_documents

from ripple.llm import near_duplicates as ND


def groups(found):
    return {row.doc_id: (row.n_shingles, row.component_id) for row in found.collect()}


@pytest.mark.parametrize("seed, limits", [
    (0, {}), (1, {}), (2, {"task_sets": 5}), (3, {"task_shingles": 700}),
])
def test_groups_equal_those_of_all_pairs(spark, seed, limits):
    rows = made_up_documents(seed)
    found = ND.find_near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3), length=4, **limits)
    assert groups(found) == groups_of_all_pairs(rows, 4, 80)
    assert all(row.kept == (row.doc_id == row.component_id) for row in found.collect())


def test_minima_are_those_of_each_set():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 2000, dtype=np.uint64)
    borders = np.array([0, 3, 3, 1200, 1201, 2000, 2000])
    found = ND.signatures(hashes, borders)
    for i, (a, b) in enumerate(zip(borders, borders[1:])):
        short = (hashes[a:b] >> np.uint64(32)).astype(np.uint32)
        direct = (short[:, None] * ND.FACTORS + ND.SHIFTS).min(axis=0, initial=0xFFFFFFFF)
        assert (found[i] == direct).all()


def test_odd_rows(spark):
    text = "the same few words in every one of these rows"
    rows = [(None, text, 1), (5, text, 2), (5, text, 2), (9, text, 3), (7, None, 4), (8, "", 5)]
    found = ND.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (None, 6, None, True), (5, 6, 5, True), (5, 6, 5, True), (9, 6, 5, False), (7, 0, 7, True),
        (8, 0, 8, True)], key=str)
    assert not ND.find_near_duplicates(spark.createDataFrame([], SCHEMA)).collect()
