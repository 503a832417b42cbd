"""Minimal acyclic transducers: sorted words stored as one small graph that numbers them."""

from __future__ import annotations

from collections.abc import Iterable


class Transducer:
    """Gives each of its words the word's place in byte order, from 0.

    Words are added in ascending order. Endings that several words share are
    stored once: as soon as no further word can change a state, it is replaced by
    an equal one if there is any. Each arc carries how many words come before
    those that pass it, so the place of a word is the sum along its path.
    """

    def __init__(self, words: Iterable[bytes] = ()):
        self.arcs: dict[tuple[int, int], tuple[int, int]] = {}   # (state, letter): (next state, words before)
        self.final: set[int] = set()
        self.words: list[int] = []                               # number of words from each state on
        equal: dict[tuple, int] = {}
        # The last word's path: for each state whether a word ends there, and its finished arcs.
        path: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]
        last = None

        def finish(ends: bool, arcs: list[tuple[int, int]]) -> int:
            known = (ends, *arcs)
            if known not in equal:
                state, before = len(self.words), int(ends)
                for letter, target in arcs:
                    self.arcs[state, letter] = target, before
                    before += self.words[target]
                if ends:
                    self.final.add(state)
                self.words.append(before)
                equal[known] = state
            return equal[known]

        for word in words:
            if last is None:
                last = b""
            elif word <= last:
                raise ValueError("words must ascend and differ")
            shared = next((n for n, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            for at in range(len(last), shared, -1):
                path[at - 1][1].append((last[at - 1], finish(*path.pop())))
            path += [(False, []) for _ in range(len(word) - shared)]
            path[-1] = (True, path[-1][1])
            last = word
        for at in range(len(last or b""), 0, -1):
            path[at - 1][1].append((last[at - 1], finish(*path.pop())))
        self.start = finish(*path[0])

    def __len__(self) -> int:
        return self.words[self.start]

    def ordinal(self, word: bytes) -> int | None:
        """The word's place among all words; None for a word that isn't there."""
        state, place = self.start, 0
        for letter in word:
            arc = self.arcs.get((state, letter))
            if arc is None:
                return None
            state, before = arc
            place += before
        return place if state in self.final else None
