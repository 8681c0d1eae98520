"""Restoring of disguised words by a noisy channel.

A disguised word is read as a lattice: each character may stand for itself, for
a letter that it looks like, or for nothing. Repeated letters may be one, and
single letters with gaps between them may be a word. The Viterbi algorithm finds
the reading that a character model of the whole corpus and the costs of the
disguises make likeliest. A word of plain letters has one reading only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# the letters that a character may stand for
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "+": "t", "€": "e", "£": "l", "¢": "c", "×": "x",
}
# costs in nats, beside those of the character model; a lookalike before the end of a word is rarely what it seems
SWAP, SEEMS, SKIP_MARK, SKIP_GAP, SKIP_REPEAT = 1.0, 6.0, 2.5, 1.0, 0.2

SLOTS = 1 << 20  # of the hashed counts
SLICES = 16
PIECE = 1 << 22  # characters counted at once
CHARACTERS = 256  # assumed in an alphabet
FACTORS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
SPACED = re.compile(r"(?<!\S)(?:\S\s){2,}\S(?!\S)")


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _slots(codes: np.ndarray, length: int) -> np.ndarray:
    """Slots of all runs of so many characters."""
    mixed = np.full(len(codes) - length + 1, length, np.uint32)
    for i in range(length):
        mixed = (mixed ^ codes[i : i + len(mixed)]) * np.uint32(FACTORS[i])
        mixed ^= mixed >> np.uint32(15)
    return mixed & np.uint32(SLOTS - 1)


def slot(run: str) -> int:
    """The slot of one run of characters."""
    mixed = len(run)
    for char, factor in zip(run, FACTORS):
        mixed = (mixed ^ ord(char)) * factor & 0xFFFFFFFF
        mixed ^= mixed >> 15
    return mixed & SLOTS - 1


def count_runs(texts: list[str | None]) -> np.ndarray:
    """Hashed counts of the runs of one to three characters; all that is no letter is one space."""
    whole, counts = " " + " ".join(text or "" for text in texts).lower() + " ", np.zeros(SLOTS, np.int64)
    for at in range(0, len(whole), PIECE):
        codes = np.frombuffer(whole[max(0, at - 2) : at + PIECE].encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(_letters()[codes], codes, np.uint32(32))
        codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
        for length in (1, 2, 3):
            if len(codes) >= length:
                counts += np.bincount(_slots(codes, length), minlength=SLOTS)
    return counts


def corpus_runs(texts: DataFrame) -> np.ndarray:
    """The counts of :func:`count_runs` over the column ``text`` of a whole table, merged slice by slice."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, packer = np.zeros(SLOTS, np.int64), zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                total += count_runs(batch["text"].slice(at, 1000).to_pylist())
        parts = [packer.compress(part.tobytes()) for part in np.split(total, SLICES)]
        yield pa.RecordBatch.from_pydict({"slice": range(SLICES), "counts": parts})

    def merge(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, unpack = np.zeros(SLOTS // SLICES, np.int64), zstandard.ZstdDecompressor().decompress
        for part in parts:
            for counts in part["counts"]:
                total += np.frombuffer(unpack(counts), np.int64)
        yield pd.DataFrame({"slice": [key[0]], "counts": [total.tobytes()]})

    counted = texts.select("text").mapInArrow(count, "slice long, counts binary")
    merged = dict(counted.groupBy("slice").applyInPandas(merge, "slice long, counts binary").collect())  # SLICES rows of a fixed size
    return np.concatenate([np.frombuffer(merged[i], np.int64) for i in range(SLICES)]) if merged else np.zeros(SLOTS, np.int64)


class Restorer:
    """Reads disguised words with the help of a corpus's character runs."""

    def __init__(self, runs: np.ndarray):
        self.runs, self.costs = runs, {}
        self.total = max(1, int(runs.sum()) // 3)

    def _count(self, run: str) -> int:
        return int(self.runs[slot(run)])

    def cost(self, before: str, char: str) -> float:
        """Surprise at a character after two others, in nats; rare contexts borrow from shorter ones."""
        found = self.costs.get(before + char)
        if found is None:
            if len(self.costs) > 200_000:
                self.costs.clear()
            share = (self._count(char) + 1) / (self.total + CHARACTERS)
            share = (self._count(before[1] + char) + 5 * share) / (self._count(before[1]) + 5)
            share = (self._count(before + char) + 5 * share) / (self._count(before) + 5)
            self.costs[before + char] = found = -log(share)
        return found

    def restore(self, word: str) -> str:
        """The likeliest reading of a lower-case word or of spaced letters, as words between single spaces."""
        end = max((i for i, char in enumerate(word) if char.isalnum()), default=-1)
        best = {"  ": (0.0, None)}  # last two characters -> cost and the reading, as a chain
        for i, char in enumerate(word):
            if char.isalpha():
                repeated = i and word[i - 1] == char and (word[i - 2 : i - 1] == char or word[i + 1 : i + 2] == char)
                choices = [(char, 0.0)] + [("", SKIP_REPEAT)] * bool(repeated)
            else:
                alike = LOOKALIKES.get(char, "")
                choices = [(" ", SEEMS * (alike != "" and i <= end)), *((letter, SWAP) for letter in alike)]
                if not alike:
                    choices.append(("", SKIP_GAP if char.isspace() else SKIP_MARK))
            after = {}
            for state, (cost, chain) in best.items():
                for out, extra in choices:
                    if not out or out == " " == state[1]:
                        new = (state, cost + extra, chain)
                    else:
                        new = (state[1] + out, cost + extra + self.cost(state, out), (out, chain))
                    if new[0] not in after or new[1] < after[new[0]][0]:
                        after[new[0]] = new[1:]
            best = after
        _, chain = min((cost + (state[1] != " " and self.cost(state, " ")), i, chain) for i, (state, (cost, chain)) in enumerate(best.items()))[1:]
        found = []
        while chain:
            found.append(chain[0])
            chain = chain[1]
        return "".join(reversed(found)).strip()


THRICE = re.compile(r"(.)\1\1")
MARKS = "".join(set(map(chr, range(33, 127))) - set(LOOKALIKES) - set("abcdefghijklmnopqrstuvwxyz"))


def tokens(text: str | None) -> set[str]:
    """The different lower-case words of a text between white space, and its runs of spaced single characters."""
    low = (text or "").lower()
    return {*low.split(), *SPACED.findall(low)}


def plain(token: str) -> str | None:
    """The reading of a token that has only one: letters between marks, or nothing if there are no letters."""
    core = token.strip(MARKS)
    if core.isalpha():
        return None if THRICE.search(core) else core
    return None if any(map(str.isalpha, core)) else ""
