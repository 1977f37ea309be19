"""Words of a text as 64-bit numbers, for work inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

TO_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def hashed_words(text: bytes) -> np.ndarray:
    """One number for each run of characters other than ASCII white space, with A-Z in lower case."""
    words = text.translate(TO_LOWER).split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the differences of each value over all its bits; different values stay different."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


GOLD = np.uint64(0x9E3779B97F4A7C15)
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
#: A number for each byte, and what each place in a word multiplies it with.
BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * GOLD)
STEP = np.uint64(0xD1342543DE82EF95)


def placed_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """One number for each run of characters other than ASCII white space, and where it starts.

    All words are hashed together, without a Python call for each.  The numbers differ from those of
    :func:`hashed_words`, and letters count as they are.
    """
    chars = np.frombuffer(text, dtype=np.uint8)
    inside = ~IS_SPACE[chars]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), starts
    firsts = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(firsts, sizes)
    powers = np.multiply.accumulate(np.full(sizes.max(), STEP))
    sums = np.add.reduceat(BYTES[chars[inside]] * powers[place], firsts)
    return mixed(sums + sizes.astype(np.uint64) * GOLD), starts
