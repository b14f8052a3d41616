"""Token ids of whole texts from the ids of their distinct words."""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

#: Words that a Python worker remembers, twice over: the recent ones and those before (some 200 bytes each).
REMEMBERED = 200_000
GROUP_CHARS = 1 << 20


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Encodes a text word by word, each distinct word once.

    Byte-level encodings split a text before every space that a visible character
    follows, so the words of a text can be encoded apart. Where white space meets
    white space that does not hold, and the text is encoded as a whole.
    ``encode`` turns strings into ids as little-endian unsigned 32-bit integers.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode = encode
        self.marks = dict(zip(",.", encode([",", "."]), strict=True))
        self.recent: dict[str, bytes | None] = {}
        self.older: dict[str, bytes | None] = {}

    def _learn(self, words: set[str]) -> dict[str, bytes | None]:
        """Ids of new words. A comma or full stop after a letter is a token of its own, so the stem will do."""
        apart = {w for w in words if w[-1:] in self.marks and w[-2:-1].isalpha()}
        stems = {w[:-1] for w in apart}
        plain = words - apart
        known = {w: self.recent.get(w) or self.older.get(w) for w in stems - plain}
        new = [w for w in plain.union(w for w, ids in known.items() if not ids) if w and not w[0].isspace()]
        known.update(zip(new, self.encode([f" {w}" for w in new]), strict=True))
        found = {w: known.get(w) for w in plain}
        for w in apart:
            stem = known.get(w[:-1])
            found[w] = stem and stem + self.marks[w[-1]]
        return found

    def _look_up(self, words: set[str]) -> dict[str, bytes | None]:
        """Ids of distinct words; none for those that cannot stand alone."""
        missing = words.difference(self.recent)
        found = {w: self.recent[w] for w in words.difference(missing)}
        new = missing.difference(self.older)
        more = {w: self.older[w] for w in missing.difference(new)} | self._learn(new)
        self.recent.update(more)
        if len(self.recent) > REMEMBERED:
            self.older, self.recent = self.recent, {}
        return found | more

    def _group(self, texts: list[str]) -> Iterator[bytes]:
        split = [t.split(" ") for t in texts]
        heads = self.encode([parts.pop(0) for parts in split])
        ids = self._look_up(set().union(*split))
        for text, head, parts in zip(texts, heads, split, strict=True):
            found = [ids[p] for p in parts]
            yield self.encode([text])[0] if None in found else head + b"".join(found)

    def texts(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text, in order."""
        group, size = [], 0
        for t in texts:
            group.append(t)
            size += len(t)
            if size > GROUP_CHARS:
                yield from self._group(group)
                group, size = [], 0
        yield from self._group(group)
