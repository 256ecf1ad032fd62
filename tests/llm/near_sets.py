"""Made-up documents with near copies, and their groups by comparing all pairs."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string"


def made_up_documents(seed: int, originals: int = 12) -> list[tuple[int, str | None]]:
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = draw.choices(vocabulary, k=40)
    texts = [None, "", " \n", "One", "one", "one two", "ONE two"]
    for _ in range(originals):
        words = draw.choices(vocabulary, k=draw.randint(3, 150))
        if draw.random() < 0.4:
            words += passage
        for _ in range(draw.choice([1, 1, 2, 8, 25])):
            copy = list(words)
            for _ in range(draw.choice([0, 1, 1, 2, 4])):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(draw.choice([" ", "\n"]).join(copy[:draw.randint(len(copy) * 9 // 10, len(copy))]))
    draw.shuffle(texts)
    return list(enumerate(texts, 100))


def groups_of_all_pairs(rows, length: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + length]) for i in range(max(len(words) - length + 1, 1))} if words else set()
    component = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if a < b and component[a] != component[b] and sets[a] and \
                    100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted([component[a], component[b]])
                component = {k: low if v == high else v for k, v in component.items()}
    return {doc_id: (len(sets[doc_id]), component[doc_id]) for doc_id in sets}
