"""A worker's table of what a costly function gives for words, asked once for each word in use."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa

#: Length of the texts that are worked on at a time; a longer text is a block of its own.
BLOCK = 2_000_000
#: Mean length of the words that fill a table; in scripts without spaces a word can be a whole text.
WORD_LENGTH = 20


class WordTable:
    """Remembers the results of ``learn``, which takes distinct words and gives each with its result.

    The table holds two generations of at most ``limit`` words each, fewer if
    they are long.  When the newer one is full it becomes the older one, and
    words met again move back to the newer, so that memory is bounded and
    frequent words stay.
    """

    def __init__(self, learn: Callable[[list], dict[str | bytes, bytes] | Iterable[tuple[str | bytes, bytes]]], limit: int = 500_000):
        self.learn, self.limit = learn, limit
        self.newer: dict[str | bytes, bytes] = {}
        self.older: dict[str | bytes, bytes] = {}
        self.length = 0  # of the newer words together

    def results(self, wanted: set) -> dict[str | bytes, bytes]:
        """The table's newer words with their results, all wanted ones among them."""
        missing = wanted.difference(self.newer)
        length = self.length + sum(map(len, missing))
        if missing and (len(self.newer) + len(missing) > self.limit or length > self.limit * WORD_LENGTH):
            self.older, self.newer, missing = self.newer, {}, wanted
            length = sum(map(len, wanted))
        self.length = length
        # Unlike an intersection, a difference with a table looks up the few words and does not walk the table.
        new = missing.difference(self.older)
        self.newer.update((word, self.older[word]) for word in missing - new)
        self.newer.update(self.learn(list(new)))
        return self.newer

    def joined(self, texts: Sequence[list]) -> list[bytes]:
        """The results of each text's words, joined in the order of the words."""
        known = self.results(set().union(*texts))
        return [b"".join(map(known.__getitem__, words)) for words in texts]


def in_blocks(column: pa.Array, length: int = BLOCK) -> Iterator[list]:
    """The texts of a column, nulls included, in lists of about ``length`` characters or bytes."""
    block, held = [], 0
    for value in column:
        block.append(value.as_py())
        held += len(block[-1] or "")
        if held >= length:
            yield block
            block, held = [], 0
    if block:
        yield block
