"""Encoding against the tokenizer library, and the models on held-out made-up texts."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ripple.llm import language_id, quality, toxicity, word_bpe
from ripple.llm.tables import training_texts


@pytest.mark.parametrize("lexicon_words", [0, 3, 1000])
def test_encoding_equals_the_library(spark, lexicon_words):
    texts = [None, "", "  ", "It's the DON'T we'll  x y", "foo<|endoftext|>bar <|startoftext|>", "İstanbul ΣΑΣ",
             "é ́x", "日本語 テスト", "👍🏽 a\x1cb\x85c d e", "a" * 3000, "123 4.5,6", "x\x00y", "the the the"]
    vocabulary = word_bpe.vocabulary_file()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = word_bpe.decode(word_bpe.encode(docs, vocabulary, lexicon_words), vocabulary).collect()
    for row in got:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded_text == library.decode(ids, skip_special_tokens=False)


def _texts(n, seed, extra=()):
    rnd = random.Random(seed)
    return [" ".join([*(f"{rnd.choice('bcdf')}{rnd.choice('aeiou')}{rnd.choice('lmnr')}{rnd.choice('aeiou')}"
                        for _ in range(rnd.randrange(20, 90))), *extra]) for _ in range(n)]


def test_memory_for_unseen_words_is_bounded():
    merger = word_bpe.Merger(word_bpe.vocabulary_file())
    words = [b"made%dup" % k for k in range(60_000)]
    tracemalloc.start()
    ids, counts = merger.encode(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(counts) == len(words) and counts.sum() == len(ids)
    assert peak < 30 << 20, peak


def test_toxic_words_are_found_in_disguise():
    # The insults and their disguises are made up for the test.
    texts = pd.Series([f"{a} {w} {b}" for k, w in enumerate(["idiot", "moron"] * 30)
                       for a, b in [_texts(2, k)]] + _texts(300, 99))
    model = toxicity.ToxicityModel(texts, np.array([1] * 60 + [0] * 300))
    scores = model.score(pa.array(["you 1d10t", "what a m o r o n", "m0r0n", "idiooot!", "idiot", *_texts(5, 7), "", None]))
    assert (scores[:5] >= 0.5).all() and (scores[5:] < 0.5).all()


def test_disguises_at_any_place():
    # The insults and their disguises are made up for the test.
    insults = ["idiot", "moron", "loser", "ass", "kill", "imbécile", "дурак"]
    texts = pd.Series([f"{a} {w} {b}" for k, w in enumerate(insults * 30) for a, b in [_texts(2, k)]]
                      + _texts(600, 99, ["u", "r", "a", "class", "will", "still"]))
    model = toxicity.ToxicityModel(texts, np.array([1] * 210 + [0] * 600))
    disguised = ["idi0+", "a55", "kil1", "@$$", "los€r", "m o r 0 n", "1 d 1 o t", "l o 5 e r", "u r a m o r o n",
                 "you i d i o t!", "i m b é c i l e", "д у р а к", "дурррак", "i,d,i,o,t"]
    clean = ["455", "4 5 5", "c l a s s", "cla55", "u r a", "- - -", "1 2 3", "!!!"]
    scores = dict(zip(disguised + clean, model.score(pa.array(disguised + clean)), strict=True))
    assert [text for text, score in scores.items() if score >= 0.5] == disguised


def test_letters_come_from_all_documents(spark):
    # The words are made up for the test.  Only a document without a label has "zorg", once.
    docs = spark.createDataFrame([(1, "plain words"), (2, "a zorg"), (3, None), (4, "ÿ 漢字 Zo")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, label int")
    restorer = toxicity.fit_toxicity(docs, labels).restorer
    assert restorer.restore("z0rg") == "zorg"
    assert restorer.model.triples["  z"] == 2 and restorer.model.triples["rg "] == 1
    assert restorer.model.triples[" a "] == 1 and restorer.model.pairs["  "] == 7


def test_quality_finds_the_bad_passage():
    junk = " ".join(["BUY!!"] * 200)
    train = pd.Series(_texts(80, 1) + _texts(80, 2, [junk]))
    model = quality.QualityModel(train, np.array([1] * 80 + [0] * 80))
    scores = model.score(pa.array(_texts(20, 3) + _texts(20, 4, [junk]) + ["", None]))
    assert (scores[:20] >= 0.5).all() and (scores[20:40] < 0.5).all()
    assert ((scores >= 0) & (scores <= 1)).all()


def test_language_of_held_out_texts(spark):
    rnd = random.Random(1)
    write = lambda letters: " ".join("".join(rnd.choices(letters, k=5)) for _ in range(60))
    kinds = {"aa": "abcde", "bb": "defgh", "cc": "éèçab"}
    train = [(write(letters), lang) for lang, letters in kinds.items() for _ in range(20)]
    model = language_id.LanguageModel(*map(pd.Series, zip(*train, strict=True)), steps=60)
    rows = [(k, write(letters)) for k, letters in enumerate(kinds.values())] + [(3, None), (4, "12 !"), (5, "")]
    got = language_id.predict_language(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert [r.lang_pred for r in sorted(got)] == [*kinds, "und", "und", "und"]


def test_rare_languages_stay_in_the_sample(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'text' AS text", "if(id % 10000 = 7, 'rare', 'common') AS label")
    sample = training_texts(docs, docs, 200)
    assert (sample["label"] == "rare").sum() == 2 and 100 < len(sample) < 300
