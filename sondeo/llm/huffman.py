"""Canonical Huffman codes of limited length, packed and unpacked with numpy.

A canonical code follows from its code lengths alone. Decoding looks up the
next ``limit`` bits in a table. The bit position of every ``STEP``-th id is kept,
so that all stretches between them are decoded side by side.
"""

from __future__ import annotations

import numpy as np

LIMIT = 20
STEP = 256


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """The best code lengths of at most ``limit`` bits for these counts (package-merge); 0 for ids that don't occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids don't fit codes of {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.int64)
    packages, chosen = np.zeros(0, np.int64), []
    for _ in range(limit):
        weight = np.concatenate([leaves, packages])
        order = np.argsort(weight, kind="stable")
        chosen.append(order < len(leaves))
        weight = weight[order]
        pairs = len(weight) // 2
        packages = weight[0 : 2 * pairs : 2] + weight[1 : 2 * pairs : 2]
    take = 2 * (len(leaves) - 1)
    for is_leaf in reversed(chosen):
        n_leaves = int(is_leaf[:take].sum())
        lengths[used[:n_leaves]] += 1
        take = 2 * (take - n_leaves)
    return lengths


def codes(lengths: np.ndarray) -> np.ndarray:
    """The canonical code of each id: by length, then by id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = np.uint64(1) << (np.uint64(63) - lengths[order].astype(np.uint64))
    result = np.zeros(len(lengths), np.uint64)
    result[order] = (np.cumsum(steps) - steps) >> (np.uint64(63) - lengths[order].astype(np.uint64))
    return result


def pack(ids: np.ndarray, lengths: np.ndarray, code: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids as bits, and the bit at which every ``STEP``-th begins."""
    size = lengths[ids].astype(np.int64)
    end = np.cumsum(size)
    begin = end - size
    n_words = int(end[-1] + 63) // 64 + 1 if len(ids) else 1
    words = np.zeros(n_words, np.uint64)
    at, room = begin >> 6, 64 - (begin & 63)
    over = size - room
    value = code[ids]
    left = np.where(over > 0, value >> np.maximum(over, 0).astype(np.uint64), value << np.maximum(-over, 0).astype(np.uint64))
    if len(ids):
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        words[at[first]] = np.bitwise_or.reduceat(left, first)
        split = np.flatnonzero(over > 0)
        words[at[split] + 1] |= value[split] << (64 - over[split]).astype(np.uint64)
    return words.astype(">u8").tobytes()[: int(end[-1] + 7) // 8 if len(ids) else 0], begin[::STEP]


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The id and the code length for each value of the next ``limit`` bits."""
    limit = int(lengths.max(initial=1))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    ids = np.repeat(order, 1 << (limit - lengths[order].astype(np.int64))).astype(np.int32)
    ids = np.concatenate([ids, np.zeros((1 << limit) - len(ids), np.int32)])
    return ids, lengths[ids]


def unpack(data: bytes, count: int, checkpoints: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ``count`` ids of packed data."""
    ids, sizes = table
    limit = len(ids).bit_length() - 1
    padded = data + bytes(8)
    window = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    result = np.zeros((STEP, len(checkpoints)), np.int32)
    at = checkpoints.astype(np.int64)
    last = count - (len(checkpoints) - 1) * STEP
    for i in range(min(STEP, count)):
        if i == last:
            at = at[:-1]
        bits = window[at >> 3].astype(np.uint64) << (at & 7).astype(np.uint64)
        key = (bits >> np.uint64(64 - limit)).astype(np.int64)
        result[i, : len(at)] = ids[key]
        at = at + sizes[key]
    return result.T.reshape(-1)[:count]
