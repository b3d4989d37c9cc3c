"""Stretches of a text in which a few words repeat over and over.

A run is a stretch of consecutive words with a smallest period that no neighbouring
word continues. Runs are found with a suffix automaton whose suffix links form a tree.
Each appended word visits the tree path of all suffixes that end there, by the access
operation of link-cut trees: the path falls into a few segments that were last visited
together, and the visit recolours them. A segment holds the longest suffix with its
previous end. Where the distance between both ends is within that suffix's length, the
two occurrences overlap or touch in a square, and together they are a run up to this word.

Only stretches whose word windows recur often enough to lie in a run get an automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtside.llm.words import mix, text_runs, with_fields, words

_STEP = np.uint64(0x9E3779B97F4A7C15)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _suffix_tree(text: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix automaton of a word sequence: each state's suffix link (-1: the empty word) and longest length, and the state of each prefix."""
    steps, link, length, prefixes = [{}], [-1], [0], []
    last = 0
    for word in text:
        new = len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at != -1 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at != -1:
            target = steps[at][word]
            if length[target] != length[at] + 1:
                copy = len(steps)
                steps.append(steps[target].copy())
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = copy
                while at != -1 and steps[at].get(word) == target:
                    steps[at][word] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
        prefixes.append(new)
    return [x or -1 for x in link], length, prefixes


class _Paths:
    """The tree cut into paths of states that ended together last; each path is a splay tree ordered by depth."""

    def __init__(self, parents: list[int]):
        self.up = parents
        self.left = [-1] * len(parents)
        self.right = [-1] * len(parents)
        self.end = [-1] * len(parents)  # where the states of a path ended last, kept at the root of its splay tree

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        p = up[x]
        g = up[p]
        if left[p] == x:
            moved = left[p] = right[x]
            right[x] = p
        else:
            moved = right[p] = left[x]
            left[x] = p
        if moved != -1:
            up[moved] = p
        up[p], up[x] = x, g
        if g != -1:
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x

    def _splay(self, x: int) -> None:
        up, left, right, rotate = self.up, self.left, self.right, self._rotate
        root = x
        while (p := up[x]) != -1 and (left[p] == x or right[p] == x):
            root, g = p, up[p]
            if g != -1 and (left[g] == p or right[g] == p):
                root = g
                rotate(p if (left[g] == p) == (left[p] == x) else x)
            rotate(x)
        self.end[x] = self.end[root]

    def access(self, state: int, now: int) -> Iterator[tuple[int, int]]:
        """Visit the path from a state up: the deepest state of each segment and where it ended before; all of them end ``now``."""
        below = -1
        while state != -1:
            self._splay(state)
            before = self.end[state]
            if before != -1:
                yield state, before
            if (cut := self.right[state]) != -1:
                self.end[cut] = before
            self.right[state] = below
            below, state = state, self.up[state]
        self.end[below] = now


def runs_of(text: list[int], least_words: int = 6, least_repeats: int = 4) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of each run of a word sequence with so many words and periods, by start and period."""
    link, length, prefixes = _suffix_tree(text)
    paths, found = _Paths(link), []
    for now, state in enumerate(prefixes):
        following = text[now + 1] if now + 1 < len(text) else None
        for suffix, before in paths.access(state, now):
            period = now - before
            total = length[suffix] + period
            if total >= least_repeats * period and total >= least_words and text[before + 1] != following:
                found.append((now + 1 - total, total, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _recurring_windows(least_words: int, least_repeats: int) -> list[tuple[int, int]]:
    """Window sizes, and how often each window of that size within a run recurs in the run at least."""
    out = {}
    for size in range(1, least_words):
        least = min((max(least_words, least_repeats * q) - size + 1) // q for q in range(1, least_words + size + 1))
        if least > 1:
            out[least] = size  # the longest window for each count
    return [(size, least) for least, size in sorted(out.items())]


def _dense_stretches(hashes: np.ndarray, first: np.ndarray, least_words: int, least_repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of the stretches in which runs can lie; every run lies within one."""
    starts, ends = first[:-1], first[1:]
    checks = _recurring_windows(least_words, least_repeats)
    for size, least in checks + checks:
        long = ends - starts >= least_words
        starts, ends = starts[long], ends[long]
        windows = ends - starts - size + 1
        if not len(windows):
            break
        begin = np.cumsum(windows) - windows
        at = np.arange(windows.sum()) + np.repeat(starts - begin, windows)
        key = np.repeat(mix(starts.astype(np.uint64) + np.uint64(1)), windows)
        for k in range(size):
            key = key * _STEP + hashes[at + k]
        order = np.argsort(key)
        edges = np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1], [True]]))
        often = np.zeros(len(key) + 1, bool)
        often[order] = np.repeat(np.diff(edges) >= least, np.diff(edges))
        joined = often[:-1].copy()
        joined[begin] = False  # a stretch does not go on from one text to the next
        joined[1:] &= often[:-2]
        head = np.flatnonzero(often[:-1] & ~joined)
        tail = np.flatnonzero(often[:-1] & ~np.append(joined[1:], False))
        starts, ends = at[head], at[tail] + size
    long = ends - starts >= least_words
    return starts[long], ends[long]


def word_runs(docs: DataFrame, least_words: int = 6, least_repeats: int = 4) -> DataFrame:
    """``(id, n_words, runs, collapsed)`` for each row of ``docs(id, text)``.

    Words are split at ASCII white space and compared exactly. ``runs`` lists
    ``(start, length, period)`` in words, by start and period, of all runs with
    ``least_words`` words and ``least_repeats`` times their period. ``collapsed`` is the text
    with only the first period of each run: its words joined by one space. Null texts and texts
    without words have no runs and an empty ``collapsed``. Rows that repeat each stand for themselves.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_runs(batch.column(1)):
                found = words(texts, fold=False)
                runs = [[] for _ in range(len(texts))]
                starts, ends = _dense_stretches(found.hashes, found.first, least_words, least_repeats)
                owner = np.searchsorted(found.first, starts, side="right") - 1
                for text, a, b in zip(owner.tolist(), starts.tolist(), ends.tolist()):
                    shift = a - int(found.first[text])
                    runs[text] += [(s + shift, n, q) for s, n, q in runs_of(found.hashes[a:b].tolist(), least_words, least_repeats)]
                collapsed = []
                for i, own in enumerate(runs):
                    left = texts.data[texts.bounds[i] : texts.bounds[i + 1]].tobytes().split()
                    if own:
                        own.sort(key=lambda one: (one[0], one[2]))
                        stay = np.ones(len(left), bool)
                        for s, n, q in own:
                            stay[s + q : s + n] = False
                        left = [left[k] for k in np.flatnonzero(stay).tolist()]
                    collapsed.append(b" ".join(left))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, len(texts)),
                        pa.array(np.diff(found.first), pa.int64()),
                        pa.array([[dict(zip(("start", "length", "period"), one)) for one in own] for own in runs], pa.list_(_RUN)),
                        pa.array(collapsed, pa.binary()).cast(pa.string()),
                    ],
                    ["id", "n_words", "runs", "collapsed"],
                )

    schema = with_fields(docs, ["id"], "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return docs.select("id", "text").mapInArrow(run, schema)
