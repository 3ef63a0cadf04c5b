"""Counts of word sequences held in minimal acyclic transducers.

A transducer reads a sequence word by word and adds up the weights on its way:
the sum is the sequence's count. Sequences share the states of equal beginnings
and of equal endings. Each is built in one pass over sorted sequences; states
that the next sequence cannot change any more are merged with equal ones.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa

#: A word sequence and how often it was seen.
Entry = tuple[tuple[str, ...], int]
#: A state: the weight of ending here (None: no sequence ends) and the arcs ``(word, next state, weight)``.
State = tuple[int | None, tuple[tuple[str, int, int], ...]]

#: A transducer as columns: per state the weight of ending and the number of arcs, then the arcs.
COLUMNS = "ends array<long>, n_arcs array<int>, word array<string>, next array<int>, weight array<long>"
TYPES = [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.string()), pa.list_(pa.int32()), pa.list_(pa.int64())]


def built(entries: Iterable[Entry]) -> list[State]:
    """The transducer of sorted, distinct sequences; its last state is the first to read from."""
    states: list[State] = []
    known: dict[State, int] = {}
    path: list[list] = [[None, []]]
    latest: tuple[str, ...] = ()

    def close(depth: int) -> None:
        while len(path) > depth:
            ends, arcs = path.pop()
            state = (ends, tuple(arcs))
            if state not in known:
                known[state] = len(states)
                states.append(state)
            if path:
                word, _, weight = path[-1][1][-1]
                path[-1][1][-1] = (word, known[state], weight)

    for words, count in entries:
        shared = 0
        while shared < len(latest) and shared < len(words) and latest[shared] == words[shared]:
            shared += 1
        close(shared + 1)
        for k in range(shared):  # the shared way carries the smaller weight, the rest moves on
            word, after, weight = path[k][1][-1]
            if weight > count:
                ends, arcs = path[k + 1]
                path[k + 1] = [None if ends is None else ends + weight - count,
                               [(w, a, x + weight - count) for w, a, x in arcs]]
                path[k][1][-1] = (word, after, count)
            count -= min(weight, count)
        for word in words[shared:]:
            path[-1][1].append((word, -1, count))
            path.append([None, []])
            count = 0
        path[-1][0] = count
        latest = words
    close(0)
    return states


def entries(states: list[State], at: int = -1, words: tuple[str, ...] = (), total: int = 0) -> Iterator[Entry]:
    """All sequences with their counts, in order."""
    ends, arcs = states[at]
    if ends is not None:
        yield words, total + ends
    for word, after, weight in arcs:
        yield from entries(states, after, (*words, word), total + weight)


def union(transducers: Iterable[list[State]], least: int = 1) -> list[State]:
    """One transducer with the summed counts of several, without sums below ``least``."""
    merged = groupby(heapq.merge(*map(entries, transducers)), key=lambda e: e[0])
    sums = ((words, sum(n for _, n in same)) for words, same in merged)
    return built(e for e in sums if e[1] >= least)


def finder(states: list[State]) -> Callable[[tuple[str, ...]], int]:
    """A function that reads a sequence and returns its count, 0 for unknown ones."""
    steps = [{word: (after, weight) for word, after, weight in arcs} for _, arcs in states]

    def count(words: tuple[str, ...]) -> int:
        at, total = len(states) - 1, 0
        for word in words:
            if word not in steps[at]:
                return 0
            at, weight = steps[at][word]
            total += weight
        return 0 if states[at][0] is None else total + states[at][0]

    return count


def to_columns(transducers: list[list[State]]) -> list[pa.Array]:
    """Transducers as Arrow columns, one row each."""
    arcs = [[arc for _, arcs in states for arc in arcs] for states in transducers]
    values = ([[ends for ends, _ in t] for t in transducers], [[len(a) for _, a in t] for t in transducers],
              *([[arc[k] for arc in row] for row in arcs] for k in range(3)))
    return [pa.array(v, t) for v, t in zip(values, TYPES)]


def from_columns(row: dict) -> list[State]:
    """The transducer of one row with the columns of ``to_columns``."""
    arcs = zip(row["word"], row["next"], row["weight"])
    return [(ends, tuple(next(arcs) for _ in range(n))) for ends, n in zip(row["ends"], row["n_arcs"])]
