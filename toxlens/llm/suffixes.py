"""Suffix order of a byte string by two-stage sorting, and common prefixes of its neighbours."""

from __future__ import annotations

import numpy as np


def suffix_order(text: bytes, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text``, ordered by their first ``depth`` bytes.

    Only suffixes smaller than the one that starts a byte later are sorted
    directly. The others follow from one scan over the buckets of first bytes:
    the scan meets every suffix after its successor, and suffixes of one bucket
    are in the order of their successors.
    """
    t = np.frombuffer(text, np.uint8)
    n = len(t)
    if not n:
        return np.zeros(0, np.int64)
    # A suffix compares to its successor as the first two neighbouring bytes that differ do.
    differs = np.flatnonzero(np.r_[t[1:] != t[:-1], True])
    nearest = differs[np.searchsorted(differs, np.arange(n))]
    smaller = np.r_[t, 0][nearest + 1] > t[nearest]
    smaller[nearest == n - 1] = False
    direct = np.array(sorted(np.flatnonzero(smaller).tolist(), key=lambda i: text[i : i + depth]), np.int64)
    bounds = np.searchsorted(t[direct], np.arange(257)) if len(direct) else np.zeros(257, np.int64)

    arrived: list[list[np.ndarray]] = [[] for _ in range(256)]
    arrived[t[-1]].append(np.array([n - 1]))  # its successor is the empty suffix, the smallest
    order = []
    for c in np.unique(t).tolist():
        bucket, front = [], np.concatenate(arrived[c] or [np.zeros(0, np.int64)])
        while len(front):
            bucket.append(front)
            front = front[front > 0] - 1
            front = front[t[front] == c]
        bucket = np.concatenate([*bucket, direct[bounds[c] : bounds[c + 1]]])
        order.append(bucket)
        induced = bucket[bucket > 0] - 1
        first = t[induced]
        induced, first = induced[first > c], first[first > c]
        by_byte = np.argsort(first, kind="stable")
        induced, first = induced[by_byte], first[by_byte]
        cuts = np.flatnonzero(np.r_[True, first[1:] != first[:-1]]) if len(first) else []
        for a, b in zip(cuts, [*cuts[1:], len(first)]):
            arrived[first[a]].append(induced[a:b])
    return np.concatenate(order)


def common_prefixes(text: bytes, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """Bytes that the suffixes at ``left`` and ``right`` have in common, ``length`` at most."""
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), length)
    out = np.empty(len(left), np.int64)
    for k in range(0, len(left), 2048):
        unlike = windows[left[k : k + 2048]] != windows[right[k : k + 2048]]
        out[k : k + 2048] = np.where(unlike.any(axis=1), unlike.argmax(axis=1), length)
    return out


def repeated_windows(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Those of ``starts`` whose next ``length`` bytes also follow another of ``starts``."""
    wanted = np.zeros(len(text), bool)
    wanted[starts] = True
    order = suffix_order(text, length)
    order = order[wanted[order]]
    same = common_prefixes(text, order[:-1], order[1:], length) == length
    return np.sort(order[np.r_[same, False] | np.r_[False, same]])
