"""Phrase mining, against counting every phrase directly."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark import SparkFiles

from ripple.llm.phrase_mining import marked, mine_phrases, share_bitmap

SCHEMA = "doc_id long, text string, lang string"


def phrases_directly(rows, least, percent, top):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts[lang or "und", tuple(words[i:i + n])] += 1
    out = []
    for lang in totals:
        found = {w: a for (x, w), a in counts.items() if x == lang and a >= least and len(w) > 1}
        ranked = []
        for words, a in found.items():
            if any(len(o) > len(words) and 100 * b >= percent * a and
                   any(o[i:i + len(words)] == words for i in range(len(o))) for o, b in found.items()):
                continue
            cuts = []
            for k in range(1, len(words)):
                left, right = counts[lang, words[:k]], counts[lang, words[k:]]
                cuts.append((2000000 * a // (left + right), k, left, right))
            score, _, left, right = min(cuts)
            ranked.append((-score, -a, " ".join(words).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_rows(seed):
    draw = random.Random(seed)
    vocabulary = ["Apple", "apple", "pie", "É", "of", "the", "day", "good", "😀", "x"]
    runs = [draw.choices(vocabulary, k=draw.randint(2, 6)) for _ in range(5)]
    rows = []
    for i in range(60):
        words = []
        for _ in range(draw.randint(0, 12)):
            words += draw.choice(runs) if draw.random() < 0.5 else [draw.choice(vocabulary)]
        text = "".join(w + draw.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "."]) for w in words)
        rows.append((i if i % 9 else None, text if i % 17 else None, draw.choice(["en", "fr", None])))
    return rows + rows[:3]


@pytest.mark.parametrize("seed, shards", [(0, 1), (1, 2), (2, 3), (3, 5)])
def test_phrases_and_scores_equal_direct_counts(spark, seed, shards):
    rows = made_up_rows(seed)
    found = mine_phrases(spark.createDataFrame(rows, SCHEMA), least=4, top=25, shards=shards)
    assert sorted(map(tuple, found.collect())) == phrases_directly(rows, 4, 80, 25)


def test_empty_table_and_clashing_columns(spark):
    assert not mine_phrases(spark.createDataFrame([], SCHEMA)).collect()
    rows = [(i, "good day", "en", 7, "x") for i in range(30)]
    found = mine_phrases(spark.createDataFrame(rows, SCHEMA + ", n long, phrase string"))
    assert [tuple(row) for row in found.collect()] == [("en", 1, "good day", 30, 30, 30, 60, 1000000)]


def test_rare_phrases_are_left_out_however_many_are_frequent(spark):
    for frequent in (0, 1_000, 300_000):
        phrases = spark.range(frequent).selectExpr("array(xxhash64(id)) as names")
        bitmap = np.fromfile(SparkFiles.get(share_bitmap(phrases, 1)), dtype=np.uint8)
        others = np.random.default_rng(1).integers(0, 1 << 63, 100_000).astype(np.uint64)
        assert marked(bitmap, others).mean() < 0.13
        # Each frequent phrase has its bit, and few share one.
        assert frequent * 0.9 <= np.unpackbits(bitmap).sum() <= frequent
