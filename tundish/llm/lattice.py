"""Segmentation lattices covering every tokenisation of a text under a SentencePiece model."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from tundish.llm.batches import (
    strings_to_buffers,
    buffers_to_strings,
    sizes_to_offsets,
    concat_ranges,
    mix64,
)


class Vocabulary:
    """The piece bytes, log probabilities and trie of a SentencePiece model with byte fallback.

    Unigram models provide log probabilities. BPE models only provide ranks, so their
    probabilities are derived from rank using Zipf's law.
    """

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = list(range(len(model)))
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(model.is_byte(self.byte_ids.tolist())):
            raise ValueError(
                "the model needs byte fallback, so that every text can be encoded"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = np.flatnonzero(
            ~np.any([check(ids) for check in special_checks], axis=0)
        ).tolist()
        pieces = {
            i: model.id_to_piece(i).replace("▁", " ").encode() for i in normal_ids
        }
        if any(b" " in piece.lstrip(b" ") for piece in pieces.values()):
            raise ValueError("the model's pieces must not reach across words")
        bytes_by_id = pieces | {
            i: bytes([byte]) for byte, i in enumerate(self.byte_ids.tolist())
        }
        self.spellings = pa.array(
            [bytes_by_id.get(i, b"") for i in ids], pa.large_binary()
        )
        self.prefix = " " if model.encode("a", out_type=str)[0].startswith("▁") else ""

        scores = np.array(model.get_score(normal_ids))
        if np.array_equal(scores, scores.round()):
            zipf = 1 / np.arange(1, len(normal_ids) + 1)
            scores[np.argsort(-scores, kind="stable")] = np.log(zipf / zipf.sum())
        self.log_probs = np.full(len(ids), scores.min())
        self.log_probs[normal_ids] = scores

        # Trie node n is reached by transition n - 1, which is encoded as 256 * parent + byte.
        transitions, terminals = {}, {}
        for piece_id, piece in pieces.items():
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminals[node] = piece_id
        self.moves = pd.Index(list(transitions), dtype=np.int64)
        self.piece_at = np.array(
            [terminals.get(node, -1) for node in range(len(transitions) + 1)]
        )

    def decode(self, piece_ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to bytes, stripping the leading space added by encoding."""
        data, offsets = strings_to_buffers(
            self.spellings.take(piece_ids.flatten()).fill_null(b"")
        )
        bounds = offsets[
            sizes_to_offsets(piece_ids.value_lengths().fill_null(0).to_numpy())
        ]
        has_prefix = np.diff(bounds) > 0
        has_prefix[has_prefix] = (data[bounds[:-1][has_prefix]] == ord(" ")) & bool(
            self.prefix
        )
        return buffers_to_strings(
            np.delete(data, bounds[:-1][has_prefix]),
            bounds - sizes_to_offsets(has_prefix),
        )


class Lattice:
    """Segmentation lattices for a batch of texts, with a sampling probability for each edge.

    Pieces never cross word boundaries, so a text's lattice concatenates its words' lattices and
    each distinct word is built once. Nodes are byte positions in the distinct words. The edges of
    node ``n`` start at ``first_edge[n]``, longest first. A path's probability is proportional to
    the product of its pieces' probabilities raised to the power ``alpha``.
    """

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary, alpha: float) -> None:
        data, offsets = strings_to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = buffers_to_strings(data, boundaries).dictionary_encode()
        data, starts = strings_to_buffers(words.dictionary)
        self.word_bounds = np.searchsorted(boundaries, offsets)
        self.word_nodes = starts[words.indices.to_numpy()]

        bytes_left = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(data))
        sizes = self._find_edges(data, bytes_left, vocabulary)
        self.source = np.repeat(
            np.arange(len(data), dtype=np.int32), np.diff(self.first_edge)
        )
        self.target = np.where(sizes < bytes_left[self.source], self.source + sizes, -1)
        self._weigh_edges(alpha * vocabulary.log_probs[self.piece], bytes_left)

    def _find_edges(
        self, data: np.ndarray, bytes_left: np.ndarray, vocabulary: Vocabulary
    ) -> np.ndarray:
        """Traverse the trie from all positions at once, using byte fallback if no piece matches."""
        matches = []
        degrees = np.zeros(len(data), np.int64)
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(positions):
            nodes = (
                vocabulary.moves.get_indexer(
                    nodes << 8 | data[positions + len(matches)]
                )
                + 1
            )
            piece_ids = vocabulary.piece_at[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            matches.append((positions[matched], piece_ids[matched]))
            degrees[matches[-1][0]] += 1
            active = np.flatnonzero(
                (nodes > 0) & (bytes_left[positions] > len(matches))
            )
            positions = positions[active]
            nodes = nodes[active]

        self.first_edge = sizes_to_offsets(np.maximum(degrees, 1))
        self.piece = np.empty(self.first_edge[-1], np.int32)
        sizes = np.ones_like(self.piece)
        next_slot = self.first_edge[:-1].copy()
        self.piece[next_slot] = vocabulary.byte_ids[data]
        while matches:
            size, (positions, piece_ids) = len(matches), matches.pop()
            edges = next_slot[positions]
            self.piece[edges], sizes[edges], next_slot[positions] = (
                piece_ids,
                size,
                edges + 1,
            )
        return sizes

    def _weigh_edges(self, scores: np.ndarray, bytes_left: np.ndarray) -> None:
        """Compute edge probabilities with the backward algorithm, batched by ``bytes_left``."""
        log_beta = np.zeros(len(bytes_left) + 1)
        self.log_chance = scores
        order = np.argsort(
            bytes_left.astype(np.min_scalar_type(bytes_left.max(initial=0))),
            kind="stable",
        )
        for nodes in np.split(order, np.cumsum(np.bincount(bytes_left)))[1:-1]:
            edge_starts = self.first_edge[nodes]
            degrees = self.first_edge[nodes + 1] - edge_starts
            edges = concat_ranges(edge_starts, degrees)
            sources = np.repeat(np.arange(len(nodes)), degrees)
            path_scores = scores[edges] + log_beta[self.target[edges]]
            max_scores = np.maximum.reduceat(
                path_scores, sizes_to_offsets(degrees)[:-1]
            )
            path_scores -= max_scores[sources]
            log_sums = np.log(np.bincount(sources, np.exp(path_scores)))
            log_beta[nodes], self.log_chance[edges] = (
                max_scores + log_sums,
                path_scores - log_sums[sources],
            )
        self.chance = np.exp(self.log_chance)

    def walks(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path through each word; return the concatenated edges and per-word offsets.

        Sampling depends on the text's seed and the word's index in the text, not on batching.
        """
        n_words = np.diff(self.word_bounds)
        word_positions = concat_ranges(np.zeros_like(n_words), n_words).astype(
            np.uint64
        )
        rng_state = np.repeat(seeds, n_words) + word_positions
        edge_probs = self.chance.copy()
        edge_probs[self.first_edge[1:] - 1] = np.inf
        words = np.arange(len(self.word_nodes))
        nodes = self.word_nodes
        steps = []
        lengths = np.zeros(len(words), np.int64)
        while len(words):
            rng_state = mix64(rng_state + np.uint64(0x9E3779B97F4A7C15))
            edges = self.first_edge[nodes]
            draws = (rng_state >> 11) * 2.0**-53 - edge_probs[edges]
            pending = np.flatnonzero(draws >= 0)
            while len(pending):
                edges[pending] += 1
                draws[pending] -= edge_probs[edges[pending]]
                pending = pending[draws[pending] >= 0]
            steps.append((words, edges))
            lengths[words] = len(steps)
            nodes = self.target[edges]
            active = np.flatnonzero(nodes >= 0)
            words = words[active]
            nodes = nodes[active]
            rng_state = rng_state[active]

        offsets = sizes_to_offsets(lengths)
        path = np.empty(offsets[-1], np.int32)
        for step, (words, edges) in enumerate(steps):
            path[offsets[words] + step] = edges
        return path, offsets
