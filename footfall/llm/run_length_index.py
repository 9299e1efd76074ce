"""A run-length compressed Burrows-Wheeler transform (BWT) of one shard's strings.

The suffix array is sampled only at the ends of BWT runs (Gagie, Navarro and Prezza, JACM 2020), so
more repetitive input gives a smaller index. Matching statistics are streamed from right to left,
and suffixes are compared directly only at the start of a run (Boucher et al., DCC 2021).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from footfall.llm.arrays import Ragged, run_offsets

# Symbol 0 terminates the text, 1 separates the strings, and byte values start at 2.
_SEPARATOR, _FIRST_BYTE = 1, 2
_SYMBOL_BITS = 9


class RunLengthIndex:
    """An index over one or more concatenated ``strings``, whose offsets are held in ``starts``."""

    def __init__(self, strings: Ragged) -> None:
        symbols = strings.values.astype(np.uint16) + _FIRST_BYTE
        self.text = np.insert(symbols, strings.offsets[1:], _SEPARATOR)
        self.text[-1] = 0
        self.starts = strings.offsets[:-1] + np.arange(len(strings.lengths))

        suffixes = suffix_array(self.text)
        bwt = self.text[suffixes - 1]
        self.run_offsets = run_offsets(bwt)
        self.run_symbols = bwt[self.run_offsets[:-1]]
        self.run_end_samples = suffixes[self.run_offsets[1:] - 1]
        # Separators sort first, so each string's backward traversal starts at one of these rows.
        self.separator_samples = suffixes[: len(self.starts)].copy()

    def matching_statistics(self, max_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's lexicographic predecessor position and their common prefix length.

        Lengths are capped at ``max_length`` and at the end of the string. From any substring of
        ``max_length`` bytes, following the full-length matches leads to the occurrence whose
        suffix sorts first.
        """
        symbol_order = np.argsort(self.run_symbols, kind="stable")
        run_lengths = np.diff(self.run_offsets)[symbol_order]
        # The LF mapping shifts all rows of a run by the same distance. The run's first row then
        # follows the last row of the previous run in symbol order, which is sampled.
        lf_shifts = np.empty_like(run_lengths)
        jump_targets = np.empty_like(run_lengths)
        lf_shifts[symbol_order] = (
            np.cumsum(run_lengths) - run_lengths - self.run_offsets[symbol_order]
        )
        jump_targets[symbol_order] = (
            np.roll(self.run_end_samples[symbol_order], 1) - 1
        ) % len(self.text)

        lookahead = sliding_window_view(
            np.pad(self.text, (0, max_length)), max_length + 1
        )
        pointers = np.arange(len(self.text))
        lengths = np.zeros(len(self.text), np.int64)
        row = np.arange(len(self.starts))
        position = self.separator_samples
        pointer, steps = np.roll(position, 1), 0
        while (is_active := self.text[position - 1] >= _FIRST_BYTE).any():
            row = row[is_active]
            position = position[is_active] - 1
            pointer = pointer[is_active] - 1
            length = lengths[position + 1] + 1
            steps = steps + 1
            run = np.searchsorted(self.run_offsets, row, "right") - 1
            at_run_start = np.flatnonzero(row == self.run_offsets[run])
            pointer[at_run_start] = jump_targets[run[at_run_start]]
            mismatches = (
                lookahead[position[at_run_start]] != lookahead[pointer[at_run_start]]
            )
            mismatches[:, max_length] = True
            length[at_run_start] = mismatches.argmax(axis=1)
            pointers[position], lengths[position] = pointer, np.minimum(
                length, min(steps, max_length)
            )
            row = row + lf_shifts[run]
        return pointers, lengths


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that still tie."""
    depth = 63 // _SYMBOL_BITS
    padded = np.pad(text, (0, depth)).astype(np.int64)
    keys = np.zeros(len(text), np.int64)
    for shift in range(depth):
        keys = keys << _SYMBOL_BITS | padded[shift : shift + len(text)]

    suffixes, ranks, tied = (np.arange(len(text)) for _ in range(3))
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = members = suffixes[tied][order]
        group_offsets = run_offsets(keys[order])
        sizes = np.diff(group_offsets)
        ranks[members] = np.repeat(tied[group_offsets[:-1]], sizes)
        still_tied = np.flatnonzero(np.repeat(sizes > 1, sizes))
        tied = tied[still_tied]
        members = members[still_tied]
        keys = ranks[members] * len(text) + ranks[members + depth]
        depth *= 2
    return suffixes
