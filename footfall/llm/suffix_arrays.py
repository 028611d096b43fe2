"""Suffix arrays by induced sorting, and their common prefixes, on NumPy arrays.

A suffix is small if it sorts before the one a character further on, else large.
Small suffixes that follow a large one are sorted first, by sorting the text
between them and, where such pieces repeat, the text of their ranks.  All other
suffixes are induced from them in two passes: a suffix sorts by its first
character and then as the next one does, which is in place already.

A pass goes through the characters in order.  Characters that never stand side by
side depend on nothing within their range, so the whole range takes one step.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` (whole numbers from 0) in ascending order."""
    size = len(text)
    if size < 2:
        return np.arange(size, dtype=np.int32)
    text = text.astype(np.min_scalar_type(int(text.max())))
    step = np.zeros(size, np.int8)
    step[:-1] = (text[1:] > text[:-1]).astype(np.int8) - (text[1:] < text[:-1])
    step[-1] = -1
    following = np.where(step != 0, np.arange(size), size)
    following = np.minimum.accumulate(following[::-1])[::-1]
    small = step[following] > 0
    seeds = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(seeds) > 1:
        rank = _piece_ranks(text, small, seeds)
        again = np.bincount(rank).max() > 1
        seeds = seeds[suffix_array(rank) if again else np.argsort(rank)]
    return _induced(text, small, seeds)


def _piece_ranks(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Rank of the text from each seed up to and with the next, equal for equal pieces.

    At equal characters the large suffix is less, so pieces that are equal so far
    end together.  As many characters as fit into 64 bits are compared at once.
    """
    bits = (2 * int(text.max()) + 2).bit_length()
    letters = np.append(text.astype(np.int64) * 2 + small + 1, 0)
    end = np.append(seeds[1:] + 1, len(text) + 1)
    rank, at, active = np.zeros(len(seeds), np.int64), seeds.copy(), np.arange(len(seeds))
    while len(active):
        word = np.zeros(len(active), np.int64)
        for _ in range(63 // bits):
            word = word << bits | np.where(at < end[active], letters[np.minimum(at, len(text))], 0)
            at = at + 1
        order = np.lexsort((word, rank[active]))
        active, at, word = active[order], at[order], word[order]
        group = np.concatenate(([True], rank[active[1:]] != rank[active[:-1]]))
        part = group | np.concatenate(([True], word[1:] != word[:-1]))
        place = np.arange(len(active))
        rank[active] += np.maximum.accumulate(np.where(part, place, 0)) - np.maximum.accumulate(
            np.where(group, place, 0))
        more = at < end[active]
        active, at = active[more], at[more]
    used = np.zeros(len(seeds), bool)
    used[rank] = True
    return (np.cumsum(used) - 1)[rank]


def _induced(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order all suffixes from the order of the seeds."""
    size, letters = len(text), int(text.max()) + 1
    start = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=letters))))
    change = _changes(text)
    place = np.arange(size, dtype=np.int32)
    run = place - np.repeat(change, np.diff(np.append(change, size)))  # equal characters before
    slots = np.full(size, -1, np.int32)
    # Seeds stand at the end of their character's range, in their order.
    ranked = seeds[np.argsort(text[seeds], kind="stable")]
    count = np.bincount(text[ranked], minlength=letters)
    slots[np.arange(len(ranked)) + np.repeat(start[1:] - np.cumsum(count), count)] = ranked
    _pass(text, ~small, run, start, slots, np.array([size - 1]))
    slots[(slots >= 0) & small[slots]] = -1
    # The same pass from the other end places the small suffixes.
    _pass((letters - 1 - text).astype(text.dtype), small, run, size - start[::-1], slots[::-1], np.zeros(0, np.int64))
    return slots


def _pass(text: np.ndarray, wanted: np.ndarray, run: np.ndarray, start: np.ndarray, slots: np.ndarray,
          first: np.ndarray) -> None:
    """Put each ``wanted`` suffix behind those of its character whose next suffix sorts before its own."""
    head = start[:-1].copy()

    def put(suffixes: np.ndarray) -> None:
        letter = text[suffixes]
        order = np.argsort(letter, kind="stable")
        letter = letter[order]
        begin = _changes(letter)
        count = np.append(begin[1:], len(letter)) - begin
        letter = letter[begin]
        slots[np.arange(len(order)) + np.repeat(head[letter] - begin, count)] = suffixes[order]
        head[letter] += count

    if len(first):
        put(first)
    falls = np.flatnonzero(text[:-1] > text[1:])
    falls = falls[np.argsort(text[falls + 1], kind="stable")]
    below = np.full(len(head), -1)
    below[text[falls]] = text[falls + 1]  # the last one stays, which is the largest
    cuts = [0]
    for letter, low in enumerate(below.tolist()):
        if low >= cuts[-1]:
            cuts.append(letter)
    for low, high in zip(cuts, [*cuts[1:], len(head)]):
        here = slots[start[low]:start[high]]
        placed = here[here >= 0]
        placed = placed[wanted[placed]]
        again = run[placed]
        total = int(again.sum())
        if total:  # suffixes that begin with more of the same character
            which = np.repeat(np.arange(len(placed)), again)
            back = np.arange(1, total + 1) - np.repeat(np.cumsum(again) - again, again)
            put((placed[which] - back)[np.argsort(back, kind="stable")])
        ahead = here[here > 0] - 1
        ahead = ahead[text[ahead] > text[ahead + 1]]
        if len(ahead):
            put(ahead)


def _changes(values: np.ndarray) -> np.ndarray:
    """Places where a value differs from the one before, the first included."""
    return np.concatenate(([0], np.flatnonzero(values[1:] != values[:-1]) + 1))


def common_prefixes(data: np.ndarray, order: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bytes that each suffix, by place in the text, shares with the one sorted before it.

    ``ends`` gives for every place where its text ends; nothing is compared beyond.
    A suffix whose preceding byte is also the neighbour's has one byte less in common
    than the suffix before it, so only the others are compared.
    """
    size = len(data)
    before = np.full(size, -1, np.int64)
    before[order[1:]] = order[:-1]
    place = np.arange(size)
    follows = np.zeros(size, bool)
    follows[1:] = (before[1:] > 0) & (before[1:] == before[:-1] + 1) & (before[:-1] >= 0) & (
        data[:-1] == data[before[1:] - 1]) & (ends[1:] == ends[:-1])
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(size + 1, "<u8", padded, strides=(1,))
    shared = np.zeros(size, np.int64)
    active = np.flatnonzero(~follows & (before >= 0))
    while len(active):
        a, b = active + shared[active], before[active] + shared[active]
        inside = np.maximum(a, b) < size
        differs = eight[np.minimum(a, size)] ^ eight[np.minimum(b, size)]
        lowest = differs & (~differs + np.uint64(1))
        same = np.where(differs == 0, 8, np.frexp(lowest.astype(float))[1] - 1 >> 3)
        shared[active] += np.where(inside, np.minimum(same, size - np.maximum(a, b)), 0)
        active = active[inside & (same == 8) & (active + shared[active] < ends[active])]
    head = np.maximum.accumulate(np.where(follows, 0, place))
    return np.clip(shared[head] - (place - head), 0, ends - place)
