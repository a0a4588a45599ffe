"""Simple-8b: whole numbers packed into 64-bit words.

A word's top four bits, the selector, say how many numbers share the other 60
bits.  Selector 0 is an escape: the next word is one number as it stands.
"""

from __future__ import annotations

import numpy as np

# (numbers in a word, bits of each) for the selectors 1 to 14, fullest first.
PACKINGS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]


def pack(blocks: list[np.ndarray]) -> list[np.ndarray]:
    """Words (uint64) for each block of uint64 numbers, taking as many numbers into each word as fit."""
    numbers = np.concatenate([*blocks, np.zeros(0, np.uint64)])
    n, ends = len(numbers), np.cumsum([len(b) for b in blocks])
    # One place stays free after each block, so that no word reaches into the next.
    places = np.arange(n) + np.repeat(np.arange(len(blocks)), [len(b) for b in blocks])
    best = np.zeros(n + len(blocks), np.uint8)
    fitting, where = numbers, places
    for selector in range(len(PACKINGS), 0, -1):
        count, bits = PACKINGS[selector - 1]
        small = fitting < np.uint64(1 << bits)
        fitting, where = fitting[small], where[small]
        if len(where) < count:
            break
        first = where[:len(where) - count + 1]
        best[first[where[count - 1:] - first == count - 1]] = selector
    best = best[places]
    steps = np.array([1, *[count for count, _ in PACKINGS]])[best].tolist()
    at, firsts = 0, []
    while at < n:
        firsts.append(at)
        at += steps[at]
    first = np.array(firsts, np.int64)
    selectors = best[first]
    place = np.cumsum(np.where(selectors == 0, 2, 1))
    words = np.zeros(int(place[-1]) if n else 0, np.uint64)
    for selector in np.unique(selectors).tolist():
        chosen = selectors == selector
        if selector == 0:
            words[place[chosen] - 1] = numbers[first[chosen]]
            continue
        count, bits = PACKINGS[selector - 1]
        shifts = np.arange(count, dtype=np.uint64) * np.uint64(bits)
        packed = np.bitwise_or.reduce(numbers[first[chosen][:, None] + np.arange(count)] << shifts, axis=1)
        words[place[chosen] - 1] = packed | np.uint64(selector << 60)
    stops = np.concatenate(([0], place))[np.searchsorted(first, ends)].tolist()
    return [words[i:j] for i, j in zip([0, *stops], stops)]


def unpack(words: np.ndarray) -> np.ndarray:
    """The numbers (uint64) again."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    # A word after an escape is a number, whatever its top bits; escapes are rare, so they are followed one by one.
    raw = np.zeros(len(words), bool)
    for i in np.flatnonzero(selectors == 0).tolist():
        if not raw[i]:
            raw[i + 1] = True
    counts = np.array([0, *[count for count, _ in PACKINGS], 0])[selectors]
    counts[raw] = 1
    ends = np.cumsum(counts)
    numbers = np.zeros(int(ends[-1]) if len(words) else 0, np.uint64)
    numbers[ends[raw] - 1] = words[raw]
    for selector, (count, bits) in enumerate(PACKINGS, 1):
        chosen = (selectors == selector) & ~raw
        if chosen.any():
            shifts = np.arange(count, dtype=np.uint64) * np.uint64(bits)
            places = (ends[chosen] - count)[:, None] + np.arange(count)
            numbers[places] = (words[chosen][:, None] >> shifts) & np.uint64((1 << bits) - 1)
    return numbers
