"""Deep-shallow sorting of suffixes by their first bytes.

Random suffixes part within a few bytes, repeated passages only after many, so
the two are sorted in different ways.  Down to a shallow depth, multikey
quicksort partitions the suffixes by eight bytes at a time.  What is still
undivided there has a long common prefix and goes into blind tries: a node
skips the bytes on which all its suffixes agree and branches on the first one
that differs.  The tries of all groups are built together, one level at a time.
"""

from __future__ import annotations

import numpy as np

WORD = 8
SHALLOW_DEPTH = 16
TRIE_ROWS = 250_000


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Start of each run of equal rows."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def _tries(rows: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order rows of bytes within their groups (ascending runs); also the final groups."""
    order, branch = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    active = np.arange(len(rows))
    while len(active):
        heads = _runs(group[active])
        here = rows[order[active]]
        size = np.diff(np.append(heads, len(active)))
        # A group branches where one of its rows first leaves the group's first row.
        unlike = here != here[heads.repeat(size)]
        leaves = np.where(unlike.any(axis=1), unlike.argmax(axis=1), rows.shape[1])
        column = np.minimum.reduceat(leaves, heads).repeat(size)
        split = column < rows.shape[1]
        column = column[split]
        active, here = active[split], here[split]
        if not len(active):
            break
        byte = here[np.arange(len(here)), column].astype(np.int64)
        sort = np.lexsort((byte, group[active]))
        order[active], branch[active] = order[active][sort], byte[sort]
        # Each branch becomes a group, numbered by the place of its first row.
        heads = _runs(group[active], branch[active])
        group[active] = active[heads].repeat(np.diff(np.append(heads, len(active))))
        alone = np.diff(np.append(heads, len(active))) == 1
        active = active[~alone.repeat(np.diff(np.append(heads, len(active))))]
    return order, group


def sort_suffixes(data: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `data` (bytes) at `starts` by their first `width` bytes.

    Returns the order (indices into `starts`) and, alongside, a group number
    that is equal for suffixes with the same first `width` bytes.  Every start
    must have `width` bytes after it; `width` is at least `SHALLOW_DEPTH`.
    """
    n = len(starts)
    order, group = np.arange(n), np.zeros(n, np.int64)
    if n < 2:
        return order, group
    data = np.ascontiguousarray(data)
    words = np.ndarray((len(data) - WORD + 1,), ">u8", data, strides=(1,))
    active = np.arange(n)
    for depth in range(0, SHALLOW_DEPTH, WORD):
        key = words[starts[order[active]] + depth].astype(np.uint64)
        sort = np.lexsort((key, group[active])) if depth else np.argsort(key, kind="stable")
        order[active], key = order[active][sort], key[sort]
        heads = _runs(group[active], key)
        size = np.diff(np.append(heads, len(active)))
        group[active] = active[heads].repeat(size)
        active = active[(size > 1).repeat(size)]
        if not len(active):
            return order, group
    rows = np.lib.stride_tricks.sliding_window_view(data, width)
    heads = np.append(_runs(group[active]), len(active))
    at = 0
    while at < len(active):  # as many whole groups at a time as fit the row limit, one at least
        end = heads[max(np.searchsorted(heads, at + TRIE_ROWS, side="right") - 1, np.searchsorted(heads, at, side="right"))]
        part = active[at:end]
        # Groups go by the place of their first row, here within the part.
        sort, final = _tries(rows[starts[order[part]]][:, SHALLOW_DEPTH:], np.searchsorted(part, group[part]))
        order[part], group[part] = order[part][sort], part[final]
        at = end
    return order, group
