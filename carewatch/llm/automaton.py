"""A suffix automaton over the words of several texts."""

from __future__ import annotations

from collections.abc import Iterable

#: Bytes that words consist of: digits, letters and everything beyond ASCII. A-Z become a-z.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256))


def word_list(text: bytes) -> list[bytes]:
    """Lower-cased words of a text; punctuation and white space part them."""
    return text.translate(WORD_BYTES).split()


class WindowAutomaton:
    """Finds every occurrence of the texts' windows in a stream of words.

    A window is ``window`` consecutive words of a text; a shorter text is one
    window. Each state stands for the substrings that end at the same places.
    Reading a word moves to the state of the longest suffix read so far that
    occurs in some text, so the current match length is always known.
    """

    def __init__(self, texts: Iterable[tuple[str | None, list[bytes]]], window: int) -> None:
        self.window = window
        self.moves: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(name, words) for name, words in texts if words]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self._name_windows(texts)

    def _new(self, length: int, link: int, moves: dict[bytes, int]) -> int:
        self.moves.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for exactly ``state`` plus ``word``, split off a longer one where needed."""
        found = self.moves[state][word]
        if self.length[found] == self.length[state] + 1:
            return found
        copy = self._new(self.length[state] + 1, self.link[found], dict(self.moves[found]))
        self.link[found] = copy
        while state >= 0 and self.moves[state].get(word) == found:
            self.moves[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.moves[last]:
            return self._split(last, word)
        state = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.moves[last]:
            self.moves[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word)
        return state

    def _name_windows(self, texts: list[tuple[str | None, list[bytes]]]) -> None:
        """Note, per state, the window that ends there and the texts that hold it."""
        # A state can hold a full window and end shorter texts as well.
        self.names: dict[int, dict[int, set]] = {}
        for name, words in texts:
            size, state = min(self.window, len(words)), 0
            for i, word in enumerate(words, 1):
                state = self.moves[state][word]
                if i >= size:
                    home = state
                    while self.length[self.link[home]] >= size:
                        home = self.link[home]
                    self.names.setdefault(home, {}).setdefault(size, set()).add(name)
        # All windows that end at a state, its shorter suffixes included.
        self.ends: list[tuple] = [()] * len(self.length)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            own = tuple((size, names) for size, names in self.names.get(state, {}).items())
            self.ends[state] = own + self.ends[self.link[state]]

    def hits(self, words: list[bytes]) -> tuple[set[int], set]:
        """Positions of the words inside any window, and the names of the texts whose windows occur."""
        moves, link, length, ends = self.moves, self.link, self.length, self.ends
        state = matched = 0
        covered: set[int] = set()
        names: set = set()
        for i, word in enumerate(words, 1):
            target = moves[state].get(word)
            while target is None and state:
                state = link[state]
                matched = length[state]
                target = moves[state].get(word)
            if target is None:
                continue
            state = target
            matched += 1
            for size, found in ends[state]:
                if size <= matched:
                    covered.update(range(i - size, i))
                    names |= found
        return covered, names
