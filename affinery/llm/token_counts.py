"""Count tokens under a unigram model using dynamic programming over a trie of pre-tokens.

The best segmentation of a prefix is independent of what follows it, so each batch's distinct
pre-tokens are inserted into a trie and the Viterbi forward score is computed once per node, level
by level. A pre-token's terminal node holds its token count. Token sequences are never materialized.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from affinery.llm.arrays import RaggedArray, lengths_to_offsets, split_into_runs
from affinery.llm.batches import LARGE_CHUNK_BYTES, struct_array, apply_text_kernel
from affinery.llm.frames import with_struct_fields
from affinery.llm.pieces import Vocabulary, load_vocabulary, pretokenize, utf8_lengths
from affinery.llm.text import decode_utf8

# Exceeds the largest code point, so the root gets a sentinel character that appears in no piece.
ALPHABET_SIZE = 2**21

# As in SentencePiece, an unknown character scores this much below the rarest piece.
UNKNOWN_PENALTY = 10.0

# Longer pre-tokens, such as encoded data and unspaced scripts, are split before trie insertion.
LONG_WORD_BYTES = 64

# Number of nodes whose candidate last pieces are held in memory at once. A node may have a dozen.
CHUNK_NODES = 2**14


@dataclass(frozen=True)
class Trie:
    """A trie with nodes numbered in level order from the root, 0.

    `levels` holds the start offset of each level below the root.
    """

    parents: np.ndarray
    letters: np.ndarray
    levels: np.ndarray
    terminals: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> Trie:
        """Build a trie from non-empty UTF-8 words. Word `i` ends at node `terminals[i]`."""
        order = pc.sort_indices(words).to_numpy()
        code_points = decode_utf8(RaggedArray.from_binary(words.take(order)))
        chars = code_points.values
        depths = code_points.positions()
        lengths = code_points.lengths

        # In sorted order, each word shares the nodes of its common prefix with the previous word.
        prev_lengths = np.repeat(np.append(0, lengths)[:-1], lengths)
        differs = (depths >= prev_lengths) | (
            chars != chars[np.arange(len(chars)) - prev_lengths]
        )
        n_differences = lengths_to_offsets(differs)
        is_new = n_differences[1:] > np.repeat(
            n_differences[code_points.starts], lengths
        )

        downcast_depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))
        level_order = np.argsort(downcast_depths, kind="stable")
        nodes = np.empty(len(chars), np.int64)
        creates_node = is_new[level_order]
        nodes[level_order] = np.cumsum(creates_node)
        first_indices = level_order[creates_node]
        terminals = np.empty(len(order), np.int64)
        terminals[order] = nodes[code_points.offsets[1:] - 1]
        return cls(
            parents=np.append(
                0, np.where(depths[first_indices] > 0, nodes[first_indices - 1], 0)
            ),
            letters=np.append(ALPHABET_SIZE - 1, chars[first_indices]),
            levels=split_into_runs(depths[first_indices]).offsets + 1,
            terminals=terminals,
        )


class UnigramTokenCounter:
    """Counts tokens under a unigram model, using a trie of reversed pieces for suffix matching.

    A segmentation's cost is a complex number: the real part is its negative log probability and the
    imaginary part is its token count. NumPy orders these lexicographically, real part first.
    """

    def __init__(self, log_probabilities: dict[str, float]) -> None:
        reverse_trie = Trie.of(pa.array([piece[::-1] for piece in log_probabilities]))
        costs = -np.fromiter(log_probabilities.values(), float)
        self.steps = pd.Index(
            (reverse_trie.parents * ALPHABET_SIZE + reverse_trie.letters)[1:]
        )
        self.costs = np.full(len(reverse_trie.parents), np.inf)
        self.costs[reverse_trie.terminals] = costs
        self.unknown_cost = costs.max() + UNKNOWN_PENALTY
        bigrams = (
            reverse_trie.letters * ALPHABET_SIZE
            + reverse_trie.letters[reverse_trie.parents]
        )
        self.adjacent_letters = pd.Index(np.unique(bigrams))

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Return `(n_pretokens, n_tokens, log_probability)` for each text."""
        words = pretokenize(texts)
        segments = self._cut_long(words.vocabulary)
        trie = Trie.of(segments.to_binary())
        word_offsets = np.searchsorted(segments.offsets, words.vocabulary.offsets)
        costs = words.spread(
            RaggedArray(self.forward(trie)[trie.terminals], word_offsets).sums()
        ).sums()
        return struct_array(
            n_pretokens=words.ids.lengths,
            n_tokens=costs.imag.astype(np.int64),
            log_probability=0.0 - costs.real,
        )

    def forward(self, trie: Trie) -> np.ndarray:
        """Compute the minimum segmentation cost of each node's prefix."""
        costs = np.zeros(len(trie.parents), complex)
        for start, end in pairwise([*range(1, len(costs), CHUNK_NODES), len(costs)]):
            ancestors, piece_costs = self._last_pieces(trie, np.arange(start, end))
            level_offsets = trie.levels[
                slice(*np.searchsorted(trie.levels, [start + 1, end]))
            ]
            for level_start, level_end in pairwise(
                [start, *level_offsets.tolist(), end]
            ):
                bounds = ancestors.offsets[level_start - start : level_end - start + 1]
                edges = slice(bounds[0], bounds[-1])
                path_costs = costs[ancestors.values[edges]] + piece_costs[edges]
                costs[level_start:level_end] = np.minimum.reduceat(
                    path_costs, bounds[:-1] - bounds[0]
                )
        return costs

    def _cut_long(self, words: RaggedArray) -> RaggedArray:
        """Split long UTF-8 words at each character bigram that does not occur in any piece."""
        byte_indices = np.flatnonzero(
            np.repeat(words.lengths > LONG_WORD_BYTES, words.lengths)
        )
        chars = decode_utf8(
            RaggedArray.of_lengths(words.values[byte_indices], [len(byte_indices)])
        ).values
        starts = byte_indices[lengths_to_offsets(utf8_lengths(chars))[1:-1]]
        bigrams = chars[:-1].astype(np.int64) * ALPHABET_SIZE + chars[1:]
        split_offsets = starts[self.adjacent_letters.get_indexer(bigrams) < 0]
        return RaggedArray(words.values, np.union1d(words.offsets, split_offsets))

    def _last_pieces(
        self, trie: Trie, end_nodes: np.ndarray
    ) -> tuple[RaggedArray, np.ndarray]:
        """For each end node, return the ancestors one piece away and the costs of those pieces."""
        ancestors = trie.parents[end_nodes]
        chars = trie.letters[end_nodes]
        states = self.steps.get_indexer(chars) + 1
        costs = self.costs[states]
        byte_fallback_costs = self.unknown_cost + 1j * utf8_lengths(chars)
        edges = [
            (
                end_nodes,
                ancestors,
                np.where(np.isfinite(costs), costs + 1j, byte_fallback_costs),
            )
        ]
        while len(active := np.flatnonzero(states)):
            end_nodes = end_nodes[active]
            ancestors = ancestors[active]
            states = states[active]
            states = (
                self.steps.get_indexer(states * ALPHABET_SIZE + trie.letters[ancestors])
                + 1
            )
            ancestors = trie.parents[ancestors]
            costs = self.costs[states]
            is_piece = np.isfinite(costs)
            edges.append(
                (end_nodes[is_piece], ancestors[is_piece], costs[is_piece] + 1j)
            )
        end_nodes, ancestors, piece_costs = map(np.concatenate, zip(*edges))
        order = np.argsort(end_nodes, kind="stable")
        return (
            split_into_runs(end_nodes[order]).with_values(ancestors[order]),
            piece_costs[order],
        )


def unigram_scores(vocabulary: Vocabulary) -> dict[str, float]:
    """Return the log probability of each piece.

    Unigram model files store these directly. BPE files only rank their pieces, so probabilities
    are estimated using Zipf's law.
    """
    scores = vocabulary.scores[list(vocabulary.ids.values())]
    if vocabulary.is_bpe:
        weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(weights / weights.sum())
    # Round to float32, as in model files, so that sums are exact and tied scores compare equal.
    return dict(zip(vocabulary.ids, scores.astype(np.float32).tolist()))


def count_tokens(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add `n_pretokens`, `n_tokens` and `log_probability` for the full text, without a shuffle.

    Values describe the most likely segmentation under a SentencePiece model, with ties broken by
    fewest tokens. Unknown characters count as one token per byte, and BOS/EOS tokens are excluded.
    Null or empty texts yield zeros. Duplicate rows get identical results.
    """
    counter = UnigramTokenCounter(unigram_scores(load_vocabulary(model_file)))
    schema = "n_pretokens long, n_tokens long, log_probability double"
    counts = apply_text_kernel(docs, counter.count, schema, LARGE_CHUNK_BYTES)
    return with_struct_fields(
        docs, counts, ["n_pretokens", "n_tokens", "log_probability"]
    )
