"""Jaccard similarity self-join over one block of sets, using a prefix tree.

Each set is a path of tokens sorted by corpus frequency, rarest first. Sets with a common prefix share nodes, so
a probe's overlap with a node is computed once for the whole subtree. A subtree is pruned for a probe as soon as
the remaining tokens, in either the probe or the subtree, are too few to reach the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np


@dataclass
class Node:
    """Radix tree node holding a non-branching ``run`` of tokens, the sets that end here, and subtree pruning bounds."""

    run: np.ndarray
    ending: list[int]
    longest_rest: int
    least_size: int
    children: list["Node"] = field(default_factory=list)


def build_tree(paths: list[np.ndarray], sizes: np.ndarray) -> Node:
    """Build a prefix tree from ``paths``, each an ascending array of token ids."""
    roots: list[Node] = []
    stack = [
        (
            roots,
            sorted(
                range(len(paths)),
                key=lambda set_idx: paths[set_idx].astype(">u4").tobytes(),
            ),
            0,
        )
    ]
    while stack:
        siblings, members, start = stack.pop()
        # Paths are sorted lexicographically, so the common prefix of the first and last is shared by all.
        first = paths[members[0]]
        last = paths[members[-1]]
        min_length = min(len(first), len(last))
        mismatches = np.flatnonzero(first[start:min_length] != last[start:min_length])
        stop = start + mismatches[0] if len(mismatches) else min_length

        terminal_sets = [set_idx for set_idx in members if len(paths[set_idx]) == stop]
        max_length = max(len(paths[set_idx]) for set_idx in members)
        siblings.append(
            node := Node(
                first[start:stop],
                terminal_sets,
                max_length - stop,
                sizes[members].min(),
            )
        )
        for _, branch in groupby(
            members[len(terminal_sets) :],
            key=lambda set_idx, depth=stop: paths[set_idx][depth],
        ):
            stack.append((node.children, list(branch), stop))
    return roots[0]


def find_similar_sets(
    paths: list[np.ndarray], sizes: np.ndarray, threshold_pct: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set's index and the indices of earlier sets whose Jaccard similarity to it meets ``threshold_pct``.

    A path may omit tokens that are unique to its set. Those tokens are counted only in ``sizes``.
    """
    lengths = np.array([len(path) for path in paths])
    tokens = np.concatenate(paths)
    set_indices = np.repeat(np.arange(len(paths)), lengths)
    vocab_size = tokens.max(initial=0) + 1
    membership = np.zeros((vocab_size, len(paths)), bool)
    membership[tokens, set_indices] = True
    set_token_keys = set_indices * vocab_size + tokens
    end_offsets = np.cumsum(lengths)

    stack = [
        (
            build_tree(paths, sizes),
            np.arange(len(paths)),
            np.zeros(len(paths), np.int64),
        )
    ]
    while stack:
        node, probes, overlaps = stack.pop()
        if len(node.run):
            overlaps = (
                overlaps + membership[node.run].sum(axis=0, dtype=np.int32)[probes]
            )
            num_remaining = end_offsets[probes] - np.searchsorted(
                set_token_keys, probes * vocab_size + node.run[-1], "right"
            )
            max_overlaps = overlaps + np.minimum(num_remaining, node.longest_rest)
            can_match = _meets_jaccard_threshold(
                max_overlaps, sizes[probes] + node.least_size, threshold_pct
            )
            probes, overlaps = probes[can_match], overlaps[can_match]
        for set_idx in node.ending:
            yield set_idx, probes[
                (probes < set_idx)
                & _meets_jaccard_threshold(
                    overlaps, sizes[probes] + sizes[set_idx], threshold_pct
                )
            ]
        if len(probes):
            stack.extend((child, probes, overlaps) for child in node.children)


def _meets_jaccard_threshold(
    overlaps: np.ndarray, summed_sizes: np.ndarray, threshold_pct: int
) -> np.ndarray:
    return 100 * overlaps >= threshold_pct * (summed_sizes - overlaps)
