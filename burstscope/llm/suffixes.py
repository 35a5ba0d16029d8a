"""Suffix arrays by induced sorting, and permuted longest common prefixes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def _is_smaller(codes: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last is not."""
    n = len(codes)
    steps = np.sign(np.diff(codes))
    last = np.where(steps != 0, np.arange(n - 1), n - 1)
    decides = np.minimum.accumulate(last[::-1])[::-1]  # where the next change of symbol is
    return np.append(np.append(steps, -1)[decides] > 0, False)


def suffix_array(text: Sequence[int], symbols: int) -> list[int]:
    """Starts of the suffixes of ``text`` in order; its items are below ``symbols``.

    Suffixes are classified as smaller or larger than their successor. The leftmost of each
    run of smaller ones are sorted, recursively where their substrings repeat, and the order
    of all others is induced from them in two linear passes.
    """
    n = len(text)
    if n < 2:
        return list(range(n))
    codes = np.frombuffer(text, np.uint8).astype(np.int64) if isinstance(text, bytes) else np.asarray(text, np.int64)
    smaller = _is_smaller(codes)
    leftmost = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).tolist()
    ends = np.cumsum(np.bincount(codes, minlength=symbols))
    starts = np.concatenate([[0], ends[:-1]]).tolist()
    ends = ends.tolist()
    # For each suffix, the symbol before it if the suffix that begins there is larger, or smaller; else -1.
    # The last entry answers for empty places, which hold -1.
    before = np.concatenate([[-1], codes])
    kinds = np.concatenate([[False], smaller])
    larger_before = np.where(kinds, -1, before)
    larger_before[-1] = -1
    smaller_before = np.where(kinds, before, -1)
    smaller_before[-1] = -1
    larger_before, smaller_before = larger_before.tolist(), smaller_before.tolist()

    def induce(sorted_leftmost: list[int]) -> list[int]:
        order = [-1] * n
        place = ends.copy()
        for at in reversed(sorted_leftmost):
            symbol = text[at]
            place[symbol] -= 1
            order[place[symbol]] = at
        place = starts.copy()
        order[place[text[n - 1]]] = n - 1
        place[text[n - 1]] += 1
        for at in order:  # sees the entries that the loop itself writes further on
            symbol = larger_before[at]
            if symbol >= 0:
                order[place[symbol]] = at - 1
                place[symbol] += 1
        place = ends.copy()
        for at in reversed(order):
            symbol = smaller_before[at]
            if symbol >= 0:
                place[symbol] -= 1
                order[place[symbol]] = at - 1
        return order

    if not leftmost:
        return induce([])
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = np.array(induce(leftmost))
    found = order[is_leftmost[order]].tolist()
    end_of = dict(zip(leftmost, [*(at + 1 for at in leftmost[1:]), n]))
    pieces = [text[at : end_of[at]] for at in found]
    # Equal pieces get one name; the last one has no leftmost suffix at its end, so it equals no other.
    last = found.index(leftmost[-1])
    new = [i == last or i == last + 1 or piece != before for i, (piece, before) in enumerate(zip(pieces, [None, *pieces]))]
    names = np.zeros(n, np.int64)
    names[found] = np.cumsum(new) - 1
    reduced = names[leftmost].tolist()
    count = sum(new)
    if count == len(leftmost):
        ranked = found
    else:
        ranked = np.array(leftmost)[suffix_array(reduced, count)].tolist()
    return induce(ranked)


def common_prefixes(text: bytes, order: list[int], length: int) -> np.ndarray:
    """For each position, how much its suffix shares with the one sorted before it, up to ``length`` at least.

    The lengths stand in text order. They are built from the largest power of two down:
    each step adds a block if both suffixes go on with the same one, judged by a 64-bit hash.
    """
    n = len(text)
    before = np.full(n, n)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    blocks = [np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)]
    power = 0x9E3779B97F4A7C15
    for step in range(length.bit_length() - 1):
        last = blocks[-1]
        blocks.append(last[: -(1 << step)] * np.uint64(power) + last[1 << step :] if len(last) > 1 << step else last[:0])
        power = power * power % 2**64
    shared = np.zeros(n, np.int64)
    for step in reversed(range(len(blocks))):
        block = blocks[step]
        fits = np.flatnonzero(np.maximum(at, before) + shared < len(block))
        same = fits[block[at[fits] + shared[fits]] == block[before[fits] + shared[fits]]]
        shared[same] += 1 << step
    return shared
