"""Local alignment of word sequences, within a band of diagonals.

Words are numbers: equal numbers match, and 0 matches nothing. A match scores 1,
a changed, added or missing word costs 1.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

PUNCTUATION = b".,;:!?\"'()[]{}<>*_#|"


class WordCodes(dict):
    """Numbers for the words of a fixed vocabulary, 0 for all others; punctuation around a word is ignored."""

    LIMIT = 1 << 18

    def __init__(self, vocabulary: dict[bytes, int]):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        code = self[word] = self.vocabulary.get(word.strip(PUNCTUATION), 0)
        return code

    def of(self, tokens: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))


@dataclass(frozen=True)
class Match:
    """Score, equal words, both stretches with exclusive ends, and the text position of each pattern word that is equal."""

    score: int
    equal: int
    pattern: tuple[int, int]
    text: tuple[int, int]
    places: dict[int, int] = field(default_factory=dict)


def align(pattern: np.ndarray, text: np.ndarray, low: int, high: int) -> Match | None:
    """Best local alignment whose cells have text position minus pattern position in ``low..high``; None without an equal word.

    Row ``i`` holds the cells of pattern word ``i``, shifted so that a column is a
    diagonal. A run of added text words is resolved for the whole row at once, as a
    running maximum.
    """
    width = high - low + 1
    padded = np.zeros(len(pattern) + width, np.int64)
    first, last = max(low, 0), min(len(text), len(pattern) + high)
    if last > first:
        padded[first - low : last - low] = text[first:last]
    steps = np.arange(width)
    scores = np.zeros((len(pattern) + 1, width + 1), np.int32)
    for i, word in enumerate(pattern, 1):
        equal = (padded[i - 1 : i - 1 + width] == word) & (word != 0)
        before = scores[i - 1]
        row = np.maximum(before[:width] + np.where(equal, 1, -1), before[1:] - 1)
        np.maximum(row, 0, out=row)
        scores[i, :width] = np.maximum.accumulate(row + steps) - steps
    i, k = (int(x) for x in np.unravel_index(np.argmax(scores), scores.shape))
    best = int(scores[i, k])
    if not best:
        return None
    end, places = (i, i + low + k), {}
    while scores[i, k] > 0:
        here = scores[i, k]
        equal = pattern[i - 1] != 0 and padded[i - 1 + k] == pattern[i - 1]
        if here == scores[i - 1, k] + (1 if equal else -1):
            i -= 1
            if equal:
                places[i] = i + low + k
        elif here == scores[i - 1, k + 1] - 1:
            i, k = i - 1, k + 1
        else:
            k -= 1
    return Match(best, len(places), (i, end[0]), (i + low + k, end[1]), places)
