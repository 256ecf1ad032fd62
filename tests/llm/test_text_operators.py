"""The text operators against plain Python versions, on small made-up rows."""

from __future__ import annotations

import random
import re
import time
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from ripple.llm import decontamination, exact_dedup, line_dedup, ngram_join, substring_dedup, url_filter
from ripple.llm.tables import SHUFFLE_CLEANUP
from ripple.llm.words import WHITE_SPACE, Alphabet, read_words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACE = r"[\x20\x09-\x0D]"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared lines and passages, and odd texts."""
    rnd = random.Random(5)
    word = lambda: rnd.choice("ab") + str(rnd.randrange(300))
    passage, line = " ".join(word() for _ in range(20)), "A line that many documents share"
    texts = [None, "", " ", "\n\n", "one", "One ", "two words", "é É x", "a " * 60, "a " * 45, "x" * 5000]
    for _ in range(40):
        words = [word() for _ in range(rnd.randrange(5, 120))]
        texts += [" ".join(words), " ".join(words), "  ".join(words[:-1] + ["changed"])]
        at = rnd.randrange(len(words))
        texts.append(" ".join(words[:at] + [passage] + words[at:]) + "\n" + line.upper() + " \n" + line)
    rnd.shuffle(texts)
    return [(7 * k % 1009, text) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(*row, "x", 1) for row in rows], "doc_id long, text string, digest string, n long").repartition(3)


def test_repeated_lines_stay_in_their_first_document(docs, rows):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    want = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == doc]
        want[doc] = len(lines), len(lines) - len(kept), "\n".join(kept)
    assert {r[0]: tuple(r[1:]) for r in line_dedup.drop_repeated_lines(docs).collect()} == want


@pytest.mark.parametrize("counters", [1, 3, 1000])
def test_equal_texts_share_a_group(docs, rows, counters):
    plain, groups = {doc: re.sub(SPACE + "+", " ", text or "") for doc, text in rows}, defaultdict(list)
    for doc, text in plain.items():
        groups[text].append(doc)
    want = {doc: (min(groups[t]), len(groups[t]), min(groups[t]) == doc) for doc, t in plain.items()}
    got = exact_dedup.group_equal_texts(docs, counters).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want


def test_repeated_passages_stay_in_their_first_document(docs, rows):
    words = {doc: re.findall(r"[^\x20\x09-\x0D]+", text or "") for doc, text in rows}
    first = {}
    for doc in sorted(words):
        for k in range(len(words[doc]) - 12):
            first.setdefault(tuple(words[doc][k:k + 13]), doc)
    want = {}
    for doc, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < doc for j in range(13)}
        want[doc] = len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)
    assert sum(v[1] for v in want.values()) > 500
    assert {r[0]: tuple(r[1:]) for r in substring_dedup.drop_repeated_passages(docs).collect()} == want


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_benchmark_windows_are_found(spark, docs, rows, block_bytes):
    texts = [text for _, text in rows if text and len(text.split()) > 30]
    items = [(0, texts[0]), (1, " ".join(texts[1].split()[5:25])), (2, "two, WORDS!"), (3, None), (4, "..."),
             (None, texts[2]), (5, texts[1])]
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        for k in range(max(len(words) - 12, 1) if words else 0):
            windows[tuple(words[k:k + 13])].add(item)
    want = {}
    for doc, text in rows:
        words, hit, met = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if (found := windows.get(tuple(words[k:k + n]))):
                    hit |= set(range(k, k + n))
                    met |= {str(i) for i in found if i is not None}
        want[doc] = len(words), sorted(hit), sorted(met)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_benchmark_passages(docs, benchmark, block_bytes).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want
    left = decontamination.drop_contaminated(docs, benchmark)
    dirty = {doc for doc, (n, hit, _) in want.items() if hit and 20 * len(hit) >= n}
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(want) - dirty


@pytest.mark.parametrize("length,percent,task", [(3, 90, 4_000_000), (5, 80, 2_000)])
def test_similar_documents_form_components(docs, rows, length, percent, task):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        n = min(length, len(words))
        sets[doc] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if n else set()
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {doc: new if g == old else g for doc, g in group.items()}
    got = ngram_join.link_similar_documents(docs, length, percent, task).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {doc: (len(sets[doc]), group[doc]) for doc in sets}


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame(
        [("org", "/", "allow"), ("a.org", "/x", "block"), ("com", "/de/", "block"), (None, "/", "block")],
        "host string, path string, verdict string")
    urls = {"http://b.A.org/x1?q#f": ("b.a.org", "/x1", "a.org/x", "block"), "http://a.org/y": ("a.org", "/y", "org/", "allow"),
            "http://aa.com/de": ("aa.com", "/de", None, "allow"), "http://xcom/de/": ("xcom", "/de/", None, "allow"),
            "https://com/de/1": ("com", "/de/1", "com/de/", "block"), "a.org/x": ("", "", None, "allow"),
            None: ("", "", None, "allow"), "http://a.org?x": ("a.org", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate([*urls, None])), "page_id long, url string")
    got = {r[0]: tuple(r[1:]) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate([*urls.values(), urls[None]]))


def test_empty_tables_and_rows_without_an_id(spark):
    schema = "doc_id long, text string"
    for rows in ([], [(None, "a b c d e f g h i j k l m n"), (1, "a b c d e f g h i j k l m n")]):
        docs = spark.createDataFrame(rows, schema)
        for operator in (line_dedup.drop_repeated_lines, exact_dedup.group_equal_texts,
                         substring_dedup.drop_repeated_passages, ngram_join.link_similar_documents):
            assert operator(docs).count() == len(rows)
        assert decontamination.find_benchmark_passages(docs, spark.createDataFrame(
            [], "item_id long, text string")).count() == len(rows)


def test_a_common_phrase_alone_is_no_repeat():
    # Windows around one phrase that very many documents hold, between words made up for the test.
    count, phrase = 300_000, "six words that all documents hold"
    texts = pa.array([" ".join(f"{i}-{k}" for k in range(7)) + f" {phrase} " + " ".join(f"{k}-{i}" for k in range(7))
                      for i in range(count)])
    words = read_words(texts, Alphabet(WHITE_SPACE, lower=False))
    records, hashes = substring_dedup._anchor_records(words, np.arange(count))
    assert len(records) > count
    assert not len(substring_dedup._repeated_windows(records, hashes)[0])


def test_shuffled_windows_leave_the_disk_before_the_texts_are_cut(spark, docs):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {str(path) for folder in blocks.localDirs() for path in Path(folder.getAbsolutePath()).rglob("shuffle_*")}
    before = files()
    kept = substring_dedup.drop_repeated_passages(docs)
    # The packed windows are no longer part of what is left to compute.
    assert "records" not in kept._jdf.queryExecution().optimizedPlan().toString()
    for _ in range(50):
        if files() <= before:
            break
        time.sleep(0.1)
    assert files() <= before
    assert spark.conf.get(SHUFFLE_CLEANUP) == "false"
