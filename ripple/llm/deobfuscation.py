"""Restore words that were disguised with digits, signs, spacing or repeated letters.

The noisy channel: someone meant a word and typed it so that filters miss it.  Each typed
character could stand for one of a few letters or for nothing, which makes a lattice of
readings, and the Viterbi algorithm finds the likeliest one under a model of how letters
follow each other.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from ripple.llm.words import ASCII_NON_ALNUM

# What signs and digits stand for in disguised words.
LEET = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
        "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
# Log-probability that a letter was typed as a sign, typed once more, or set apart, and
# that a sign which could stand for a letter stands for nothing.
DISGUISED = math.log(0.1)
MEANINGLESS = math.log(1e-6)
# How much less likely than the best reading one may be that starts a word within spaced letters.
DOUBTFUL = math.log(1e-3)
# Weight of one unseen letter in place of a rare sequence.
SMOOTHING = 0.01
REMEMBERED = 100_000
# Ideographs and syllables start here.  They count as one letter: no sign stands for any of
# them, and there are too many to tell their sequences apart.
IDEOGRAPH = "\u2e80"
LETTER_BITS = 14

_FOLDED = np.arange(ord(IDEOGRAPH) + 1, dtype=np.int64)
_FOLDED[65:91] += 32
_FOLDED[list(ASCII_NON_ALNUM)] = 32


def count_triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The letter triples in all words of some texts, each as one number, and their counts.

    A word has two spaces before it and one behind it.
    """
    joined = " ".join(["", *filter(None, texts.to_pylist()), ""])
    letters = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
    letters = _FOLDED[np.minimum(letters, ord(IDEOGRAPH))]
    letters = np.repeat(letters, 1 + (letters == 32))
    inside = (letters[1:-1] != 32) | (letters[2:] != 32)
    triples = (letters[:-2] << 2 * LETTER_BITS) + (letters[1:-1] << LETTER_BITS) + letters[2:]
    return np.unique(triples[inside], return_counts=True)


class LetterModel:
    """How likely each letter follows the two before it, from counted triples."""

    def __init__(self, triples: Iterable[tuple[int, int]]):
        self.triples, self.pairs = Counter(), Counter()
        for triple, n in triples:
            spelled = "".join(chr(triple >> k * LETTER_BITS & (1 << LETTER_BITS) - 1) for k in (2, 1, 0))
            self.triples[spelled] += n
            self.pairs[spelled[:2]] += n

    def cost(self, before: str, letter: str) -> float:
        triple = before + letter
        if not triple.isascii():
            triple = "".join(min(char, IDEOGRAPH) for char in triple)
        return math.log((self.triples[triple] + SMOOTHING) / (self.pairs[triple[:2]] + 40 * SMOOTHING))


class Restorer:
    """Restores words, remembering those seen before."""

    def __init__(self, model: LetterModel):
        self.model, self.seen = model, {}

    def restore(self, typed: str) -> str:
        if typed not in self.seen:
            if len(self.seen) >= REMEMBERED:
                self.seen.clear()
            self.seen[typed] = self._decode(typed)
        return self.seen[typed]

    @staticmethod
    def _readings(typed: str, at: int) -> dict[str, float]:
        """What one typed character could stand for, with log-probabilities."""
        char = typed[at]
        if char == " ":
            return {"": 0.0, " ": 0.0}
        before = typed[:at][-2:].rstrip(" ")[-1:]
        readings = {char: 0.0} if char.isalpha() else dict.fromkeys(LEET.get(char, ""), DISGUISED)
        if not char.isalpha() or before == char:
            readings[""] = MEANINGLESS if char in LEET else DISGUISED
        return readings

    def _decode(self, typed: str) -> str:
        """The likeliest word behind ``typed``, which is in lower case.

        Where ``typed`` has spaces, each may set letters of one word apart or end a word.  Then
        the result has a word for each place where one could well start.
        """
        # Only the first letters of a long repetition can matter.
        typed = re.sub(r"(. ?)\1{3,}", r"\1\1\1", typed)
        steps, ahead = [], [{"  ": 0.0}]
        for at in range(len(typed)):
            readings = self._readings(typed, at)
            step, following = [], {}
            for before, score in ahead[-1].items():
                for letter, channel in readings.items():
                    if letter == " " and before == "  ":
                        continue
                    state = "  " if letter == " " else (before + letter)[-2:]
                    gain = channel + (self.model.cost(before, letter) if letter else 0)
                    step.append((before, letter, state, gain))
                    following[state] = max(score + gain, following.get(state, -math.inf))
            steps.append(step)
            ahead.append(following)
        # From the end: the best score of the rest after each state, and the step that leads there.
        behind = [{state: (self.model.cost(state, " "), " ", "  ") for state in ahead[-1]}]
        for step in reversed(steps):
            rest: dict[str, tuple[float, str, str]] = {}
            for before, letter, state, gain in step:
                total = gain + behind[-1][state][0]
                if before not in rest or total > rest[before][0]:
                    rest[before] = total, letter, state
            behind.append(rest)
        behind.reverse()
        least = behind[0]["  "][0] + DOUBTFUL
        words = []
        for start in [0, *(at + 1 for at, char in enumerate(typed) if char == " ")]:
            if "  " in ahead[start] and ahead[start]["  "] + behind[start]["  "][0] >= least:
                word, state = "", "  "
                for rest in behind[start:]:
                    _, letter, state = rest[state]
                    if letter == " ":
                        break
                    word += letter
                words.append(word)
        return " ".join(words)
