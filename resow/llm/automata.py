"""Weighted acyclic automata that map short sequences of symbols to counts.

States are numbered per depth and each depth's arcs are stored as arrays, so every operation needs
only a few NumPy calls per depth. A sequence's count is the weight of the last arc on its path.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from resow.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_to_bytes,
    group_offsets,
    to_list_array,
    ranges,
)

LABEL_BITS = 32
ARC = np.dtype([("weight", "<i8"), ("label", "<i4"), ("target", "<i4")])


class Branches(NamedTuple):
    """One level of a trie, sorted by state and label. Arc i leads to state i."""

    state: np.ndarray
    label: np.ndarray
    weight: np.ndarray

    @classmethod
    def summed(
        cls, states: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None
    ) -> tuple["Branches", np.ndarray]:
        """Aggregate transitions into sorted arcs, and also return each input's target state."""
        keys = _arc_keys(states, labels)
        order = np.argsort(keys)
        offsets = group_offsets(keys[order])
        sizes = np.diff(offsets)
        first_indices = order[offsets[:-1]]
        targets = np.empty(len(keys), np.int32)
        targets[order] = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        totals = (
            sizes
            if weights is None
            else np.diff(lengths_to_offsets(weights[order])[offsets])
        )
        return cls(states[first_indices], labels[first_indices], totals), targets


class Layer(NamedTuple):
    """The out-degrees of the states at one depth, and their arcs sorted by state and label."""

    degree: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    target: np.ndarray

    def arcs_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the outgoing arcs of ``states`` and each arc's source as an index into them."""
        degrees = self.degree[states].astype(np.int64)
        arcs = ranges(lengths_to_offsets(self.degree)[states], degrees)
        return arcs, np.repeat(np.arange(len(states), dtype=np.int32), degrees)


@dataclass(frozen=True)
class Automaton:
    """A minimal deterministic automaton whose start state is state 0 of the first layer."""

    # Distinct byte strings in ascending order. Labels are indices into this array.
    symbols: pa.Array
    layers: list[Layer]

    @classmethod
    def minimal(cls, symbols: pa.Array, trie: Sequence[Branches]) -> "Automaton":
        """Minimize a trie by merging equivalent states, and drop unused symbols.

        States are deduplicated bottom-up through a register keyed by the bytes of their arcs.
        """
        is_used = np.zeros(len(symbols), bool)
        for branches in trie:
            is_used[branches.label] = True
        used_labels = np.flatnonzero(is_used)
        label_map = np.empty(len(symbols), np.int32)
        label_map[used_labels] = np.arange(len(used_labels))

        layers, state_map = [], 0
        for depth, branches in reversed(list(enumerate(trie))):
            arcs = np.empty(len(branches.label), ARC)
            arcs["weight"], arcs["target"] = branches.weight, state_map
            arcs["label"] = label_map[branches.label]
            num_states = len(trie[depth - 1].label) if depth else 1
            degree = np.bincount(branches.state, minlength=num_states)
            signatures = to_binary_array(
                arcs.view(np.uint8), lengths_to_offsets(degree) * ARC.itemsize
            )
            register = signatures.dictionary_encode()
            state_map = register.indices.to_numpy()
            data, offsets = flatten_to_bytes(register.dictionary)
            arcs = data.view(ARC)
            degree = np.diff(offsets) // ARC.itemsize
            layers.insert(
                0, Layer(degree, arcs["label"], arcs["weight"], arcs["target"])
            )
        return cls(symbols.take(used_labels), layers)

    @classmethod
    def union(cls, automata: Sequence["Automaton"], min_count: int = 1) -> "Automaton":
        """Sum counts across automata, keeping sequences with a total of at least ``min_count``.

        Uses subset construction: each new state represents the input states reached by the same
        prefix, and the weights of arcs with the same label are summed.
        """
        symbols, labels = alphabet(pa.concat_arrays([fsa.symbols for fsa in automata]))
        label_maps = np.split(
            labels, lengths_to_offsets([len(fsa.symbols) for fsa in automata])[1:-1]
        )
        input_states = subsets = [np.zeros(1, np.int32)] * len(automata)
        trie = []
        for layers in zip(*(fsa.layers for fsa in automata), strict=True):
            transitions, targets = [], []
            for layer, label_map, states, subset in zip(
                layers, label_maps, input_states, subsets, strict=True
            ):
                arcs, sources = layer.arcs_of(states)
                transitions.append(
                    (subset[sources], label_map[layer.label[arcs]], layer.weight[arcs])
                )
                targets.append(layer.target[arcs])
            branches, next_subsets = Branches.summed(
                *map(np.concatenate, zip(*transitions, strict=True))
            )
            trie.append(branches)
            input_states = targets
            subsets = np.split(
                next_subsets, lengths_to_offsets(list(map(len, targets)))[1:-1]
            )
        return cls.minimal(symbols, _prune_tree(trie, min_count))

    def tree(self) -> list[Branches]:
        """Expand this automaton into a trie."""
        trie, states = [], np.zeros(1, np.int32)
        for layer in self.layers:
            arcs, sources = layer.arcs_of(states)
            trie.append(Branches(sources, layer.label[arcs], layer.weight[arcs]))
            states = layer.target[arcs]
        return trie

    def sequences(self) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield the sorted sequences and their nonzero counts for each length, starting at 1."""
        paths = np.zeros((1, 0), np.int32)
        for length, branches in enumerate(self.tree(), start=1):
            paths = np.column_stack([paths[branches.state], branches.label])
            accepted = np.flatnonzero(branches.weight)
            symbols = self.symbols.take(paths[accepted].ravel()).cast(pa.binary())
            offsets = np.arange(len(accepted) + 1) * length
            yield to_list_array(symbols, offsets), branches.weight[accepted].astype(
                np.int64
            )

    def compose(self, queries: pa.Array) -> np.ndarray:
        """Return the count of each query sequence, or 0 if it is not found.

        The queries are merged into an acceptor whose arcs are matched against this automaton's
        one depth at a time, so shared prefixes are traversed only once.
        """
        lengths = pc.list_value_length(queries).to_numpy()
        symbol_ids = pc.index_in(
            queries.flatten().cast(pa.large_binary()), self.symbols
        )
        labels = symbol_ids.fill_null(len(self.symbols)).to_numpy()
        offsets = lengths_to_offsets(lengths)
        counts = np.zeros(len(queries), np.int64)
        # Track active queries, their acceptor states, and the acceptor-to-automaton state mapping.
        active = np.flatnonzero(lengths)
        states = np.zeros(len(active), np.int32)
        state_map = np.zeros(1, np.int32)
        for depth, layer in enumerate(self.layers):
            if not len(layer.label):
                break
            query_arcs, states = Branches.summed(
                states, labels[offsets[active] + depth]
            )
            layer_keys = _arc_keys(
                np.repeat(np.arange(len(layer.degree)), layer.degree), layer.label
            )
            query_keys = _arc_keys(state_map[query_arcs.state], query_arcs.label)
            arcs = np.minimum(
                np.searchsorted(layer_keys, query_keys), len(layer_keys) - 1
            )
            matched = (layer_keys[arcs] == query_keys)[states]
            is_last = lengths[active] == depth + 1
            counts[active[matched & is_last]] = layer.weight[
                arcs[states[matched & is_last]]
            ]
            active = active[matched & ~is_last]
            states = states[matched & ~is_last]
            state_map = layer.target[arcs]
        return counts

    def to_bytes(self) -> bytes:
        """Serialize and compress, downcasting each array to the smallest type that fits."""
        data, offsets = flatten_to_bytes(self.symbols)
        int_arrays = [
            np.diff(offsets),
            *(array for layer in self.layers for array in layer),
        ]
        arrays = [
            data,
            *(a.astype(np.min_scalar_type(~int(a.max(initial=0)))) for a in int_arrays),
        ]
        header = [
            len(arrays),
            *(n for array in arrays for n in (len(array), array.itemsize)),
        ]
        return zstandard.compress(b"".join([np.array(header, "<i8"), *arrays]), level=1)

    @classmethod
    def from_bytes(cls, compressed: bytes) -> "Automaton":
        """Deserialize an automaton written by ``to_bytes``."""
        raw = zstandard.decompress(compressed)
        num_arrays = int.from_bytes(raw[:8], "little")
        arrays, offset = [], 8 + 16 * num_arrays
        for length, width in (
            np.frombuffer(raw, "<i8", 2 * num_arrays, 8).reshape(-1, 2).tolist()
        ):
            arrays.append(np.frombuffer(raw, f"<i{width}", length, offset))
            offset += length * width
        data, lengths, *layer_arrays = arrays
        num_fields = len(Layer._fields)
        layers = [
            Layer(*layer_arrays[i : i + num_fields])
            for i in range(0, len(layer_arrays), num_fields)
        ]
        return cls(to_binary_array(data, lengths_to_offsets(lengths)), layers)


def alphabet(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct byte strings and each word's index into them."""
    encoded = words.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    return encoded.dictionary.take(order), ranks[encoded.indices.to_numpy()]


def _arc_keys(states: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << LABEL_BITS | labels


def _prune_tree(trie: list[Branches], min_count: int) -> list[Branches]:
    """Zero out counts below ``min_count`` and remove subtrees with no remaining counts."""
    keep_masks = [branches.weight >= min_count for branches in trie]
    for depth in range(len(trie) - 1, 0, -1):
        keep_masks[depth - 1][trie[depth].state[keep_masks[depth]]] = True
    pruned, state_map = [], np.zeros(1, np.int64)
    for branches, mask in zip(trie, keep_masks, strict=True):
        state, label, weight = (array[mask] for array in branches)
        pruned.append(Branches(state_map[state], label, weight * (weight >= min_count)))
        state_map = np.cumsum(mask) - 1
    return pruned
