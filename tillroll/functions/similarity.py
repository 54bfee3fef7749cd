"""Token-sort similarity of labels.

The score of two keys is 200 × LCS / (len a + len b), rounded half to even,
where LCS is the length of their longest common subsequence; equal keys
score 100 and an empty key against a non-empty one scores 0.

Spark has no built-in LCS, so tasks compute it for many pairs of keys at once
with the bit-parallel algorithm (one machine-word operation per character of
the shorter key).
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Ship this module's code with the functions that use it so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


#: Cells of the character masks that are held at once.
MASK_CELLS = 1 << 22
#: Characters are counted by their code modulo this number, which keeps letters, digits, `_` and space apart.
COUNTERS = 91
#: Marks for how often a key has a character.
MARKS = 3
#: Pairs of keys whose shared characters are counted at once.
CELLS = 1 << 18
#: Pairs of short keys that are compared at once, few enough for the processor's cache.
PAIRS_AT_ONCE = 1 << 14
#: Keys of each block whose pairs follow each other, so that few keys have to be prepared to compare many pairs.
TILE = 100


def lcs_lengths(a: list[str], b: list[str]) -> np.ndarray:
    """Lengths of the longest common subsequences of many pairs at once, for strings of any length."""
    ordered = [sorted(pair, key=len) for pair in zip(a, b)]
    shorter, longer = [pair[0] for pair in ordered], [pair[1] for pair in ordered]
    filled = np.array([len(x) > 0 for x in shorter], bool)
    fits = np.array([len(x) <= 64 for x in longer], bool)
    out = np.zeros(len(a), np.int32)
    rows = np.flatnonzero(filled & fits)
    for at in range(0, len(rows), MASK_CELLS // 64):
        part = rows[at : at + MASK_CELLS // 64]
        out[part] = _bit_parallel([longer[i] for i in part], [shorter[i] for i in part])
    rows = np.flatnonzero(filled & ~fits)
    out[rows] = _long_lcs([a[i] for i in rows], [b[i] for i in rows])
    return out


def _char_places(text: str) -> dict[str, bytes]:
    """Where each character stands in the text, a bit for each place and a free one at the end; "" has all places."""
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    rows = {c: chars == ord(c) for c in set(text)} | {"": np.ones(len(chars), bool)}
    return {c: np.packbits(np.append(places, False), bitorder="little").tobytes() for c, places in rows.items()}


def _long_lcs(a: list[str], b: list[str]) -> np.ndarray:
    """LCS lengths of pairs of non-empty strings. All partners of a string are joined to one large integer, and meet it at once."""
    partners, places, out = {}, {text: _char_places(text) for text in set(b)}, np.zeros(len(a), np.int64)
    for at, text in enumerate(a):
        partners.setdefault(text, []).append(at)
    for text, rows in partners.items():
        met_now = [places[b[row]] for row in rows]
        sizes = [len(bits[""]) for bits in met_now]
        none = [bytes(size) for size in sizes]
        masks = {c: int.from_bytes(b"".join([bits.get(c, no) for bits, no in zip(met_now, none)]), "little") for c in {"", *text}}
        state = every = masks[""]
        for c in text:
            met = state & masks[c]
            state = ((state + met) | (state - met)) & every  # what is carried beyond a partner ends in its free bit
        shared = np.frombuffer((every ^ state).to_bytes(sum(sizes), "little"), np.uint8)
        out[rows] = np.add.reduceat(np.bitwise_count(shared), np.cumsum([0, *sizes[:-1]]), dtype=np.int64)
    return out


def _places(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """String and position of each character of joined strings."""
    return np.repeat(np.arange(len(lengths)), lengths), np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _bit_parallel(a: list[str], b: list[str]) -> np.ndarray:
    """LCS lengths of pairs whose first string fits into a machine word, a step per character of the second."""
    len_a, len_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
    chars = np.frombuffer("".join(a + b).encode("utf-32-le"), np.uint32)
    codes = np.unique(chars, return_inverse=True)[1]
    codes_a, codes_b = np.split(codes, [len_a.sum()])
    absent = codes.max() + 1
    row, at = _places(len_a)
    masks = np.zeros((len(a), absent + 1), np.uint64)
    np.bitwise_or.at(masks, (row, codes_a), np.left_shift(np.uint64(1), at.astype(np.uint64)))
    row, at = _places(len_b)
    steps = np.full((len_b.max(), len(a)), absent)
    steps[at, row] = codes_b
    state, every = np.full(len(a), np.iinfo(np.uint64).max, np.uint64), np.arange(len(a))
    for step in steps:
        met = state & masks[every, step]
        state = (state + met) | (state - met)
    return 64 - np.bitwise_count(state).astype(np.int64)


def _char_counts(keys: list[str]) -> np.ndarray:
    lengths = np.array([len(k) for k in keys])
    chars = np.frombuffer("".join(keys).encode("utf-32-le"), np.uint32) % COUNTERS
    return np.bincount(_places(lengths)[0] * COUNTERS + chars, minlength=len(keys) * COUNTERS).reshape(-1, COUNTERS).astype(np.int32)


class _ShortKeys:
    """LCS lengths of keys of `a` that fit into one machine word with keys of `b` up to twice as long."""

    def __init__(self, a: list[str], b: list[str]):
        short_a, short_b = [x if len(x) <= 64 else "" for x in a], [x if len(x) <= 128 else "" for x in b]
        self.lengths = np.array([len(x) for x in short_b])
        chars_a, chars_b = (np.frombuffer("".join(keys).encode("utf-32-le"), np.uint32) for keys in (short_a, short_b))
        alphabet, self.codes_a = np.unique(chars_a, return_inverse=True)
        self.absent = len(alphabet)
        self.ends = np.concatenate([[0], np.cumsum([len(x) for x in short_a])])
        codes_b = np.searchsorted(alphabet, chars_b)
        codes_b[np.append(alphabet, 0)[codes_b] != chars_b] = self.absent
        row, at = _places(self.lengths)
        self.steps = np.full((self.lengths.max(), len(b)), self.absent)
        self.steps[at, row] = codes_b

    def lcs(self, first: int, last: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """LCS lengths of the pairs (i, j), where i is from `first` to before `last`."""
        row, at = _places(np.diff(self.ends[first : last + 1]))
        masks = np.zeros((last - first, self.absent + 1), np.uint64)
        np.bitwise_or.at(masks, (row, self.codes_a[self.ends[first] : self.ends[last]]), np.left_shift(np.uint64(1), at.astype(np.uint64)))
        out, by_length = np.zeros(len(i), np.int64), np.argsort(self.lengths[j])
        for part in np.split(by_length, range(PAIRS_AT_ONCE, len(i), PAIRS_AT_ONCE)):
            mask_row, other = (i[part] - first) * masks.shape[1], j[part]
            state = np.full(len(part), np.iinfo(np.uint64).max, np.uint64)
            for step in self.steps[: self.lengths[other].max(initial=0)]:
                met = state & masks.take(mask_row + step[other])
                state = (state + met) | (state - met)
            out[part] = 64 - np.bitwise_count(state).astype(np.int64)
        return out


def similar_in_blocks(a: list[str], b: list[str], threshold: int | np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of non-empty keys from two blocks that score at least `threshold`, which may differ by key of `a`: index in `a`, index in `b`, score.

    The characters that two keys share bound their LCS, so only pairs that can reach the threshold are compared.
    A character that one key has x times and the other y times is shared min(x, y) times, which is how many of the
    marks "at least once", "at least twice" and so on both have. One product of matrices counts them for all pairs.
    """
    len_a, len_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
    counts_a, counts_b = _char_counts(a), _char_counts(b)
    floors = np.broadcast_to(threshold, len(a)) - 0.5
    marks_a, marks_b = ((counts[:, :, None] > np.arange(MARKS)).reshape(len(counts), -1) for counts in (counts_a, counts_b))
    used = marks_a.any(0) & marks_b.any(0)
    # Characters beyond the marks may all be shared. The last two columns take off what a pair needs to reach its threshold.
    more_a, more_b = (np.maximum(counts - MARKS, 0).sum(1).astype(np.float32) for counts in (counts_a, counts_b))
    left = np.column_stack([marks_a[:, used], -floors / 200, -floors * len_a / 200]).astype(np.float32)
    right = np.column_stack([marks_b[:, used], len_b, np.ones(len(b))]).astype(np.float32).T
    short, found, long = _ShortKeys(a, b), [], []
    rows = max(1, CELLS // len(b))
    for first in range(0, len(a), rows):
        last = min(first + rows, len(a))
        spare = left[first:last] @ right
        spare += np.minimum(more_a[first:last, None], more_b)
        i, j = np.divmod(np.flatnonzero(spare > -0.01), len(b))  # the margin covers rounding
        i += first
        unsure = np.flatnonzero((more_a[i] > 0) & (more_b[j] > 0))
        shared = np.minimum(counts_a[i[unsure]], counts_b[j[unsure]]).sum(1)
        failed = unsure[200 * shared < floors[i[unsure]] * (len_a[i[unsure]] + len_b[j[unsure]])]
        i, j = np.delete(i, failed), np.delete(j, failed)
        is_short = (len_a[i] <= 64) & (len_b[j] <= 128)
        found.append((i[is_short], j[is_short], short.lcs(first, last, i[is_short], j[is_short])))
        long.append((i[~is_short], j[~is_short]))
    i, j = (np.concatenate(part) for part in zip(*long))
    found.append((i, j, lcs_lengths([a[x] for x in i], [b[x] for x in j])))
    i, j, lcs = (np.concatenate(part) for part in zip(*found))
    score = np.rint(200 * lcs / (len_a[i] + len_b[j])).astype(np.int32)
    good = score > floors[i]
    return i[good], j[good], score[good]


def similar_pairs(a: list[str], b: list[str], i: np.ndarray, j: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the pairs (i, j) of non-empty keys score at least `threshold`, and their scores; i is an index in `a` and j one in `b`.

    As in `similar_in_blocks`, only pairs that share enough characters are compared.
    """
    len_a, len_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
    shared = np.minimum(_char_counts(a)[i], _char_counts(b)[j]).sum(1)
    rows = np.flatnonzero(200 * shared >= (threshold - 0.5) * (len_a[i] + len_b[j]))
    i, j = i[rows], j[rows]
    is_short, lcs = (len_a[i] <= 64) & (len_b[j] <= 128), np.zeros(len(i), np.int64)
    lcs[is_short] = _ShortKeys(a, b).lcs(0, len(a), i[is_short], j[is_short])
    lcs[~is_short] = lcs_lengths([a[x] for x in i[~is_short]], [b[x] for x in j[~is_short]])
    score = np.rint(200 * lcs / (len_a[i] + len_b[j])).astype(np.int32)
    return rows[score >= threshold], score[score >= threshold]


def sharing_a_group(groups_a: pa.Array, groups_b: pa.Array) -> np.ndarray:
    """Matrix that tells which rows of two blocks have a group in common, from the list of groups of each row."""
    found, held = np.zeros((len(groups_a), len(groups_b)), bool), []
    for lists in (groups_a, groups_b):
        groups, rows = lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
        order = np.argsort(groups, kind="stable")
        groups, starts = np.unique(groups[order], return_index=True)
        held.append((groups, np.split(rows[order], starts[1:])))
    (groups_a, rows_a), (groups_b, rows_b) = held
    _, i, j = np.intersect1d(groups_a, groups_b, assume_unique=True, return_indices=True)
    for x, y in zip(i.tolist(), j.tolist()):
        found[rows_a[x][:, None], rows_b[y]] = True
    return found


def candidate_pairs(key_a: pa.Array, groups_a: pa.Array, key_b: pa.Array, groups_b: pa.Array, ratio: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of different keys from two blocks that share a group, the shorter key having at least `ratio` of the longer one's length."""
    len_a, len_b = (pc.utf8_length(key).to_numpy() for key in (key_a, key_b))
    number = pa.concat_arrays([key_a, key_b]).dictionary_encode().indices.to_numpy()
    alike = (len_a[:, None] >= len_b * ratio) & (len_b >= len_a[:, None] * ratio) & (number[: len(key_a), None] != number[len(key_a) :])
    i, j = np.nonzero(alike & sharing_a_group(groups_a, groups_b))
    order = np.argsort(i // TILE * len(key_b) + j // TILE, kind="stable")
    return i[order], j[order]


def min_length_ratio(threshold: int) -> float:
    """Smallest shorter/longer key length ratio that can still reach the threshold."""
    t = threshold - 0.5
    return t / (200.0 - t)
