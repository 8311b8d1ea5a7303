"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a period: words that far apart are equal, and no
neighbouring word continues it.  Every run holds, in one of the two
orders of the words (some order and its reverse), a Lyndon word that is the
longest to start at its place, so these words are found for every place and
extended to both sides as far as the period holds.

The longest Lyndon words come from the first phase of Baier's suffix sorting.  It
starts with groups of places by word and takes the groups from highest to lowest;
the nearest lower place before each member moves up into a group of its own,
whose Lyndon word is the old one with those of its members added.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from termdex.llm.words import slices, split_words

# Passes that rule out words which occur too seldom nearby; what they leave is searched in full.
PASSES = 6


@dataclass
class Repeats:
    """Which runs count: those of at least ``words`` words and ``times`` periods (2 or more)."""

    words: int = 6
    times: int = 4


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each place of ``symbols``, whose zeros separate texts.

    The first symbol must be a zero.
    """
    n, order = len(symbols), np.argsort(symbols, kind="stable")
    ranks = symbols[order]
    cuts = np.flatnonzero(np.diff(ranks, prepend=-1))
    group_of = np.empty(n, np.int64)
    group_of[order] = np.cumsum(np.diff(ranks, prepend=ranks[0]) != 0)
    group_of = group_of.tolist()
    members = [m.tolist() for m in np.split(order, cuts[1:])]
    length = [1] * len(members)
    lower = list(range(-1, len(members) - 1))
    higher = list(range(1, len(members) + 1))
    # ``left`` leads from a place already taken to the nearest one before it that isn't.
    left = list(range(n))
    group = len(members) - 1
    while group > 0:
        places = [i for i in members[group] if group_of[i] == group]
        for i in places:
            left[i] = i - 1
        pointers = defaultdict(int)
        for i in places:
            while left[i] != i:
                left[i] = left[left[i]]
                i = left[i]
            pointers[i] += 1
        moved = defaultdict(list)
        for i, times in pointers.items():
            if group_of[i]:
                moved[-times, group_of[i]].append(i)
        for times, old in sorted(moved):
            new, above = len(members), higher[old]
            members.append(moved[times, old])
            length.append(length[old] - times * length[group])
            lower.append(old)
            higher.append(above)
            higher[old] = new
            lower[above] = new
            for i in members[new]:
                group_of[i] = new
        group = lower[group]
    return np.array(length)[group_of]


class Extensions:
    """How far two places of ``symbols`` agree, to the right and to the left.

    Stretches of 1, 2, 4, ... symbols are numbered, equal ones alike, as long as
    any of them occurs twice.  Those that don't, and those with a zero in them,
    have negative numbers of their own.  The first and last symbol must be zeros.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.names = [np.where(symbols > 0, symbols, -np.arange(1, n + 1))]
        while True:
            width, last = 1 << (len(self.names) - 1), self.names[-1]
            both = np.flatnonzero((last[:-width] > 0) & (last[width:] > 0))
            pairs = last[both] * np.int64(n + 1) + last[both + width]
            distinct, place, times = np.unique(pairs, return_inverse=True, return_counts=True)
            if len(distinct) == len(both):
                return
            again = times[place] > 1
            longer = -np.arange(1, n + 1)
            longer[both[again]] = place[again] + 1
            self.names.append(longer)

    def right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal symbols from places ``a`` and ``b`` on."""
        shared = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            names = self.names[k]
            shared += (names[a + shared] == names[b + shared]) << k
        return shared

    def left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal symbols just before places ``a`` and ``b``, where ``a`` is the lower one."""
        shared = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            names, at = self.names[k], a - shared - (1 << k)
            shared += ((at >= 0) & (names[at] == names[b - shared - (1 << k)])) << k
        return shared


def _repetitive(codes: np.ndarray, text: np.ndarray, repeats: Repeats) -> tuple[np.ndarray, np.ndarray]:
    """Places that runs can cover, and the number of the unbroken stretch that each belongs to.

    Every word of a run occurs in it as often as the run has whole periods.
    So a word that is rarer in its stretch lies in none, and cuts the stretch.
    """
    places, stretch = np.arange(len(codes)), text
    for _ in range(PASSES):
        _, kind, times = np.unique(stretch * (codes.max(initial=0) + 1) + codes[places], return_inverse=True, return_counts=True)
        often = times[kind] >= repeats.times
        before = len(places)
        places, stretch = places[often], stretch[often]
        stretch = np.cumsum((np.diff(places, prepend=-2) != 1) | (np.diff(stretch, prepend=-1) != 0)) - 1
        long = np.bincount(stretch) >= repeats.words
        places, stretch = places[long[stretch]], stretch[long[stretch]]
        if len(places) == before:
            break
    return places, np.cumsum(np.diff(stretch, prepend=-1) != 0) - 1


def find_runs(codes: np.ndarray, offsets: np.ndarray, repeats: Repeats) -> np.ndarray:
    """Runs in texts of words ``codes[offsets[i]:offsets[i + 1]]``: rows (start, length, period) in ascending order.

    Starts count from the first text's first word.
    """
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    places, stretch = _repetitive(codes.astype(np.int64), text, repeats)
    if len(places) == 0:
        return np.empty((0, 3), np.int64)
    at = np.arange(len(places)) + stretch + 1
    symbols = np.zeros(at[-1] + 2, np.int64)
    symbols[at] = np.unique(codes[places], return_inverse=True)[1] + 1
    reverse = np.where(symbols > 0, symbols.max() + 1 - symbols, 0)
    start, period = np.tile(at, 2), np.concatenate([lyndon_lengths(symbols)[at], lyndon_lengths(reverse)[at]])
    follows = (symbols[start + period] == symbols[start]) | (symbols[start - 1] == symbols[start + period - 1])
    start, period = start[follows], period[follows]
    agree = Extensions(symbols)
    before = agree.left(start, start + period)
    length = before + period + agree.right(start, start + period)
    start = start - before
    enough = length >= np.maximum(repeats.words, repeats.times * period)
    runs = np.unique(np.stack([start, length, period], axis=1)[enough], axis=0)
    word_at = np.zeros(len(symbols), np.int64)
    word_at[at] = places
    runs[:, 0] = word_at[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _run_rows(repeats: Repeats):
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                offsets, words = split_words(part.column("text"), lower=False)
                runs = find_runs(words.dictionary_encode().indices.to_numpy(), offsets, repeats)
                start, length, period = runs.T
                text = np.searchsorted(offsets, start, side="right") - 1
                # Repeats begin after a run's first period.
                depth = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
                kept = np.cumsum(depth[: len(words)]) == 0
                ends = np.concatenate(([0], np.cumsum(kept)))[offsets]
                collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(kept))), " ")
                found = pa.StructArray.from_arrays(
                    [pa.array(start - offsets[text]), pa.array(length), pa.array(period)], ["start", "length", "period"]
                )
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "n_words": np.diff(offsets),
                    "runs": pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(offsets))), pa.int32()), found),
                    "collapsed": collapsed,
                })

    return run


def collapse_runs(docs: DataFrame, repeats: Repeats | None = None) -> DataFrame:
    """Find the runs in every text of ``docs (doc_id, text)``, and leave each run's first period only.

    Returns ``(doc_id, n_words, runs, collapsed)``, one row per document.  Words
    are what stands between ASCII white space, compared as written.  ``runs``
    lists ``(start, length, period)`` in words from 0, by start, then period.
    ``collapsed`` has the words left, joined by single spaces: a word goes if
    any run holds it after that run's first period.  A null, empty or blank
    text has no words and no runs.  Repeated rows are each returned; other columns
    are ignored.
    """
    repeats = repeats or Repeats()
    if repeats.times < 2:
        raise ValueError("a run has at least two periods")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _run_rows(repeats),
        f"doc_id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string",
    )
