"""A table of distinct text chunks, each encoded once and looked up by position.

Tokenizers never merge across certain borders of a text (a space that follows a
character, for most of them). Between two such borders lies a chunk, whose token
ids do not depend on what stands around it. Corpora repeat their chunks, so a
task numbers the distinct ones, encodes each once, and puts a text's ids together
from the numbers of its chunks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import count, islice

# Characters of distinct chunks a table may hold. With the ids and Python's own
# overhead this is about 100 MB.
TABLE_CHARS = 3_000_000


class ChunkTable:
    """Numbers distinct chunks in order of first sight; ``add`` gets the new ones.

    ``add`` receives the chunks that the last text brought, in the order of their
    numbers, and appends what it needs to know of each to the caller's columns. A full
    table drops the younger half of its chunks, since common ones are met early;
    ``cut`` shortens the columns to the number given. That bounds a task's memory and
    changes no result: a chunk that comes back is added again.
    """

    def __init__(self, add: Callable[[Sequence[str]], None], cut: Callable[[int], None],
                 max_chars: int | None = None):
        self._add, self._cut, self._max_chars = add, cut, max_chars or TABLE_CHARS
        self._numbers: dict[str, int] = defaultdict(count().__next__)
        self._chars = 0

    def _drop_younger_half(self) -> None:
        kept = len(self._numbers) // 2
        for chunk in list(islice(reversed(self._numbers), len(self._numbers) - kept)):
            del self._numbers[chunk]
            self._chars -= len(chunk)
        self._numbers.default_factory = count(kept).__next__
        self._cut(kept)

    def number(self, chunk: str) -> int | None:
        """The chunk's number if it has one."""
        return self._numbers.get(chunk)

    def numbers(self, chunks: Sequence[str]) -> list[int]:
        """The number of each chunk; the caller's columns cover them all afterwards."""
        while self._chars > self._max_chars:
            self._drop_younger_half()
        known = len(self._numbers)
        found = list(map(self._numbers.__getitem__, chunks))
        if len(self._numbers) > known:
            new = list(islice(reversed(self._numbers), len(self._numbers) - known))[::-1]
            self._chars += sum(map(len, new))
            self._add(new)
        return found
