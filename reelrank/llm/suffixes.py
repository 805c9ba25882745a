"""Sort the suffixes of a byte buffer by their first bytes, shallow first and then deep.

Multikey quicksort settles the shallow part, eight bytes at a time: suffixes
that differ there need no more work.  Those that still agree share a long
prefix, where comparing byte by byte is wasteful.  They go to a blind trie,
which looks only at the bits where its members differ.
"""

from __future__ import annotations

import numpy as np

SHALLOW_WORDS = 4


def _blind_trie(values: list[int], ids: list[int]) -> list[list[int]]:
    """Ids by ascending value, those of equal values together.

    An inner node is [bit, lower, higher]; a leaf is [-1, value, ids].
    """
    root = [-1, values[0], [ids[0]]]
    for value, number in zip(values[1:], ids[1:]):
        node = root
        while node[0] >= 0:
            node = node[1 + (value >> node[0] & 1)]
        differ = value ^ node[1]
        if not differ:
            node[2].append(number)
            continue
        bit = differ.bit_length() - 1
        parent, node = None, root
        while node[0] > bit:
            parent, node = node, node[1 + (value >> node[0] & 1)]
        leaf = [-1, value, [number]]
        fork = [bit, node, leaf] if value >> bit & 1 else [bit, leaf, node]
        if parent is None:
            root = fork
        else:
            parent[1 + (value >> parent[0] & 1)] = fork
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        if node[0] < 0:
            found.append(node[2])
        else:
            stack += [node[2], node[1]]
    return found


def equal_runs(data: np.ndarray, starts: np.ndarray, depth: int) -> list[list[int]]:
    """Runs of the suffix array whose first ``depth`` bytes agree, in suffix order.

    ``starts`` are the suffixes to sort; each must have ``depth`` bytes.  A run
    lists positions in ``starts``, ascending.  Suffixes that agree with no
    other are left out.
    """
    rest = np.arange(len(starts))
    group = np.zeros(len(starts), dtype=np.int64)
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded.view(np.uint8), (len(data) + 1, 8), (1, 1))
    for level in range(min(SHALLOW_WORDS, depth // 8)):
        if len(rest) < 2:
            return []
        key = np.ascontiguousarray(words[starts[rest] + 8 * level]).view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((key, group))
        rest, group, key = rest[order], group[order], key[order]
        new = np.ones(len(rest) + 1, dtype=bool)
        new[1:-1] = (group[1:] != group[:-1]) | (key[1:] != key[:-1])
        tied = ~(new[1:] & new[:-1])
        group = np.cumsum(new[:-1])[tied]
        rest = rest[tied]
    if len(rest) < 2:
        return []
    text = data.tobytes()
    cut = np.flatnonzero(np.diff(group, prepend=-1, append=-1)).tolist()
    at, ids = starts[rest].tolist(), rest.tolist()
    values = [int.from_bytes(text[s:s + depth]) for s in at]
    runs = []
    for low, high in zip(cut[:-1], cut[1:]):
        if high - low == 2:
            if values[low] == values[low + 1]:
                runs.append(ids[low:high])
        else:
            runs += [run for run in _blind_trie(values[low:high], ids[low:high]) if len(run) > 1]
    return runs
