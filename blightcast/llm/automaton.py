"""A generalised suffix automaton over words: every run of words that occurs in some item."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Tracks, word by word, the longest run at the end of a text that also occurs in an item.

    A state stands for runs that end at the same places in the items; ``size``
    is the longest of them, and ``link`` leads to the state of the next shorter
    ones.  What is looked for are the items' windows of ``window`` words, and the
    whole of shorter items; ``marks`` holds their lengths and items by state.
    """

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int):
        self.follow: list[dict[bytes, int]] = [{}]
        self.link, self.size = [0], [0]
        self.marks: dict[int, dict[int, set]] = {}
        items = [(item, words) for item, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        for item, words in items:
            self._mark(item, words, min(window, len(words)))
        self.least = min((n for marks in self.marks.values() for n in marks), default=0)
        self.above = self._marked_links()

    def _state(self, follow: dict[bytes, int], link: int, size: int) -> int:
        self.follow.append(follow)
        self.link.append(link)
        self.size.append(size)
        return len(self.size) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the run at ``last`` with one more word."""
        known = self.follow[last].get(word)
        if known is not None:
            return self._split(last, word, known)
        new, at = self._state({}, 0, self.size[last] + 1), last
        while word not in self.follow[at]:
            self.follow[at][word] = new
            if not at:
                return new
            at = self.link[at]
        self.link[new] = self._split(at, word, self.follow[at][word])
        return new

    def _split(self, at: int, word: bytes, known: int) -> int:
        """The state for exactly the run at ``at`` and ``word``, parted from longer ones where ``known`` holds both."""
        size = self.size[at] + 1
        if self.size[known] == size:
            return known
        short = self._state(dict(self.follow[known]), self.link[known], size)
        self.link[known] = short
        while self.follow[at].get(word) == known:
            self.follow[at][word] = short
            at = self.link[at]
        return short

    def _mark(self, item: str | None, words: list[bytes], length: int) -> None:
        """Note ``item`` at the states that hold its runs of ``length`` words."""
        for i, state, size in self._walk(words):
            if i + 1 >= length:
                while self.size[self.link[state]] >= length:
                    state = self.link[state]
                self.marks.setdefault(state, {}).setdefault(length, set()).add(item)

    def _marked_links(self) -> list[int]:
        """For each state the next one up its links that has marks, or 0."""
        above = [0] * len(self.size)
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__):
            up = self.link[state]
            above[state] = up if up in self.marks else above[up]
        return above

    def _walk(self, words: Iterable[bytes]) -> Iterator[tuple[int, int, int]]:
        """(position, state, length of the longest run that ends there) for each word that an item holds."""
        follow, link, sizes = self.follow, self.link, self.size
        state = size = 0
        for i, word in enumerate(words):
            after = follow[state].get(word)
            while after is None and state:
                state = link[state]
                size = sizes[state]
                after = follow[state].get(word)
            if after is not None:
                state = after
                size += 1
                yield i, state, size

    def matches(self, words: Iterable[bytes]) -> Iterator[tuple[int, int, set]]:
        """(first position, position behind the last, items) of each marked run in ``words``."""
        least = self.least
        for i, state, size in self._walk(words):
            if size >= least:
                while state:
                    for length, items in self.marks.get(state, {}).items():
                        if length <= size:
                            yield i + 1 - length, i + 1, items
                    state = self.above[state]
