"""Results for words, remembered by a Python worker across batches and tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

#: Longer words are rare, or whole sentences of a script without spaces, and are not remembered.
LONGEST_WORD = 64
#: About what an entry takes beside the word itself: its result, two headers and its slot.
ENTRY_BYTES = 160


class WordMemory:
    """A table from word to result of about ``most_bytes``.

    It has a newer and an older half. When the newer one is full it becomes the
    older one, and words that are still in use move over; the others are
    computed again when they are next needed. If ``halves`` splits a word in
    two, its result is the sum of theirs, and only halves are computed.
    """

    _shared: dict = {}

    def __init__(
        self,
        compute: Callable[[list[bytes]], list],
        halves: Callable[[bytes], tuple[bytes, bytes]] | None = None,
        most_bytes: int = 110_000_000,
    ) -> None:
        self._compute, self._halves, self._most = compute, halves, most_bytes // 2
        self._known, self._older, self._bytes = {}, {}, 0

    @classmethod
    def shared(cls, key, make: Callable[[], WordMemory]) -> WordMemory:
        """The worker's memory for ``key``; only the latest key's is kept."""
        if key not in cls._shared:
            cls._shared.clear()
            cls._shared[key] = make()
        return cls._shared[key]

    def _found(self, words: Sequence[bytes], compute: Callable[[list[bytes]], list]) -> list:
        results = list(map(self._known.get, words))
        missing = [i for i, result in enumerate(results) if result is None]
        if missing:
            new = []
            for i in missing:
                results[i] = self._older.get(words[i])
                if results[i] is None:
                    new.append(i)
            for i, result in zip(new, compute([words[i] for i in new]) if new else (), strict=True):
                results[i] = result
            fresh = {words[i]: results[i] for i in missing if len(words[i]) <= LONGEST_WORD}
            self._known.update(fresh)
            self._bytes += ENTRY_BYTES * len(fresh) + sum(map(len, fresh))
        return results

    def _sums(self, words: list[bytes]) -> list:
        split = list(map(self._halves, words))
        parts = list(set().union(*split))
        known = dict(zip(parts, self._found(parts, self._compute), strict=True))
        return [known[a] + known[b] for a, b in split]

    def results(self, words: Sequence[bytes]) -> list:
        """The result of each of some different words."""
        if self._bytes > self._most:
            self._known, self._older, self._bytes = {}, self._known, 0
        return self._found(words, self._sums if self._halves else self._compute)

    def lookup(self, texts: Iterable[Sequence[bytes]]) -> Callable[[bytes], object]:
        """A function that gives the result of any word in ``texts``."""
        words = list(set().union(*texts))
        return dict(zip(words, self.results(words), strict=True)).__getitem__
