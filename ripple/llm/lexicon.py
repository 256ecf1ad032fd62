"""A minimal acyclic transducer from words to lists of numbers.

Words that share endings share states, so a large lexicon fits in a few megabytes.  It is
one flat file, which all worker processes of a machine map into memory together.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

HEADER = 4


def build_lexicon(entries: Iterable[tuple[bytes, list[int]]]) -> bytes:
    """Compile words and their outputs, by the incremental method for sorted words.

    Each edge stores how many words come before those behind it, so the sum along a path is
    the word's number, which finds its output.
    """
    entries = sorted(dict(entries).items())
    # A state is [is a word's end, {byte: state}]; equal finished states become one.
    root, known, path = [False, {}], {}, []

    def finish(depth: int) -> None:
        while len(path) > depth:
            parent, byte, state = path.pop()
            signature = state[0], tuple((b, id(s)) for b, s in state[1].items())
            parent[1][byte] = known.setdefault(signature, state)

    previous = b""
    for word, _ in entries:
        shared = next((k for k, (a, b) in enumerate(zip(previous, word, strict=False)) if a != b),
                      min(len(previous), len(word)))
        finish(shared)
        state = path[-1][2] if path else root
        for byte in word[shared:]:
            following = [False, {}]
            state[1][byte] = following
            path.append((state, byte, following))
            state = following
        state[0] = True
        previous = word
    finish(0)

    numbers, words = {id(root): 0}, {}
    order = [root]
    for state in order:
        for following in state[1].values():
            if id(following) not in numbers:
                numbers[id(following)] = len(numbers)
                order.append(following)
    # Children have finished before the parents that share them, so walk by need.
    stack = [root]
    while stack:
        state = stack[-1]
        open_states = [s for s in state[1].values() if id(s) not in words]
        if open_states:
            stack += open_states
        else:
            words[id(state)] = state[0] + sum(words[id(s)] for s in state[1].values())
            stack.pop()
    keys, targets, skips = [], [], []
    for state in order:
        skip = int(state[0])
        for byte, following in state[1].items():
            keys.append(numbers[id(state)] << 8 | byte)
            targets.append(numbers[id(following)])
            skips.append(skip)
            skip += words[id(following)]
    outputs = [output for _, output in entries]
    ends = np.cumsum([0] + [len(output) for output in outputs])
    flat = [number for output in outputs for number in output]
    parts = [[len(keys), len(order), len(outputs), len(flat)], keys, targets, skips,
             [state[0] for state in order], ends, flat]
    return b"".join(np.array(part, dtype="<u4").tobytes() for part in parts)


class Lexicon:
    """Looks up many words at once in a mapped lexicon file."""

    def __init__(self, path: str):
        data = np.memmap(path, dtype="<u4", mode="r")
        edges, states, words, numbers = data[:HEADER].tolist()
        borders = np.cumsum([HEADER, edges, edges, edges, states, words + 1, numbers])
        self.keys, self.targets, self.skips, self.final, self.ends, self.numbers = (
            data[a:b] for a, b in zip(borders[:-1], borders[1:], strict=True))

    def find(self, buffer: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The number of each word ``buffer[start:end]``, or -1 if it isn't in the lexicon."""
        result = np.full(len(start), -1, dtype=np.int64)
        rows = np.arange(len(start) if len(self.keys) else 0)
        state, number, at = (np.zeros(len(rows), dtype=np.int64) for _ in range(3))
        at += start[rows]
        while len(rows):
            key = state << 8 | buffer[at]
            edge = np.minimum(np.searchsorted(self.keys, key.astype(np.uint32)), len(self.keys) - 1)
            alive = self.keys[edge] == key
            rows, edge, at = rows[alive], edge[alive], at[alive] + 1
            state, number = self.targets[edge].astype(np.int64), number[alive] + self.skips[edge]
            done = at == end[rows]
            ended = done & (self.final[state] == 1)
            result[rows[ended]] = number[ended]
            rows, state, number, at = (values[~done] for values in (rows, state, number, at))
        return result
