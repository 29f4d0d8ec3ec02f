"""A run-length Burrows-Wheeler index of one shard of passages (based on Gagie, Navarro and Prezza, JACM 2020)."""

from dataclasses import dataclass

import numpy as np

from changeflow.llm import arrays

_SYMBOL_BITS = 9
_FIRST_WIDTH = 4


@dataclass(frozen=True)
class RunLengthIndex:
    """A run-length encoded Burrows-Wheeler transform (BWT) with suffix array samples at both ends of each run.

    `overlaps` holds the longest common prefix (LCP) length of each run's first suffix and the previous run's last.
    Index size is proportional to the number of runs, which is small for repetitive text.
    """

    run_symbols: np.ndarray
    run_lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray
    overlaps: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray) -> "RunLengthIndex":
        """Build an index of `text`, which must contain only symbols below 512 and end with a unique 0 sentinel."""
        suffix_array, ranks_by_width = _build_suffix_array(text)
        bwt = text[suffix_array - 1]
        run_offsets = arrays.run_offsets(bwt)
        first_samples = suffix_array[run_offsets[:-1]]
        last_samples = suffix_array[run_offsets[1:] - 1]
        lcp = np.concatenate(
            (
                [0],
                _common_prefix_lengths(
                    first_samples[1:], last_samples[:-1], ranks_by_width
                ),
            )
        )
        return cls(
            bwt[run_offsets[:-1]],
            np.diff(run_offsets),
            first_samples,
            last_samples,
            lcp,
        )

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each text position.

        This is the larger of the suffix's LCPs with its two suffix array neighbours. Within a run, adjacent suffixes
        are also adjacent one text position earlier, so their match ends at the same offset. A single pass over the
        text therefore only needs to update the match end at sampled positions.
        """
        match_ends = np.zeros(self.run_lengths.sum(), np.int64)
        match_ends[self.first_samples] = self.first_samples + self.overlaps
        last_samples = self.last_samples[:-1]
        match_ends[last_samples] = np.maximum(
            match_ends[last_samples], last_samples + self.overlaps[1:]
        )
        return np.maximum(
            np.maximum.accumulate(match_ends) - np.arange(len(match_ends)), 0
        )


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Build the suffix array by prefix doubling.

    Also returns ranks for each width. Two suffixes have the same rank if their prefixes of that width are equal.
    """
    ranks_by_width = {}
    width = 1
    keys = text.astype(np.int64)
    while width < _FIRST_WIDTH:
        ranks_by_width[width] = keys.astype(np.int32)
        keys = keys << (_SYMBOL_BITS * width) | np.append(keys, [0] * width)[width:]
        width *= 2

    rank_bits = len(text).bit_length()
    suffix_array = np.arange(len(text))
    ranks = np.zeros(len(text), np.int32)
    slots = suffix_array.copy()
    tied_suffixes = suffix_array.copy()
    while len(tied_suffixes):
        keys, order = _sort_with_indices(keys)
        suffix_array[slots] = tied_suffixes = tied_suffixes[order]
        group_offsets = arrays.run_offsets(keys)
        group_sizes = np.diff(group_offsets)
        ranks[tied_suffixes] = group_ranks = np.repeat(
            slots[group_offsets[:-1]], group_sizes
        )
        ranks_by_width[width] = ranks.copy()
        still_tied = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        slots = slots[still_tied]
        tied_suffixes = tied_suffixes[still_tied]
        keys = group_ranks[still_tied] << rank_bits | ranks[tied_suffixes + width]
        width *= 2
    return suffix_array, ranks_by_width


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    When both fit in 63 bits, packing the index into the low bits and sorting is several times faster than `argsort`.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def _common_prefix_lengths(
    left: np.ndarray, right: np.ndarray, ranks_by_width: dict[int, np.ndarray]
) -> np.ndarray:
    lengths = np.zeros(len(left), np.int64)
    for width, ranks in reversed(ranks_by_width.items()):
        lengths += width * (ranks[left + lengths] == ranks[right + lengths])
    return lengths
