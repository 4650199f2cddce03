"""SentencePiece encoding by sampling without replacement, and decoding.

Adding Gumbel noise to each segmentation's log probability and taking the top k samples k distinct
segmentations (Kool, van Hoof and Welling, 2019). A* search finds them without enumerating the rest
(Maddison, Tarlow and Minka, 2014): the maximum perturbed score in a set of paths is itself
Gumbel-distributed around the set's log probability, and serves as an exact heuristic.
"""

from __future__ import annotations

import heapq
import math
import os
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tundish.llm.batches import map_texts, sizes_to_offsets, mix64
from tundish.llm.corpus import documents
from tundish.llm.lattice import Lattice, Vocabulary

MODEL_NAME = "piece_bpe_32k.model"
LATTICE_BYTES = 1 << 20

_SAMPLES_SCHEMA = (
    "doc_id long, rank int, piece_ids array<int>, log_prob double, log_inclusion double, "
    "round_trips boolean"
)


def sample_segmentations(
    docs: DataFrame,
    model_file: str | None = None,
    n_samples: int = 3,
    alpha: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Sample ``n_samples`` distinct segmentations per text, or all of them if there are fewer.

    Returns one row per document and 1-based ``rank``, with the ``piece_ids``, their ``log_prob``
    under smoothing ``alpha``, and ``log_inclusion``, the log inclusion probability. Weighting
    samples by ``exp(log_prob - log_inclusion)`` gives unbiased estimates. ``round_trips`` is true
    if the ids decode to exactly the input text, which is never normalised.

    Sampling depends only on ``seed`` and ``doc_id``, so task retries produce the same rows.
    ``model_file`` defaults to the model in the ``TOKENIZER_DIR`` directory. A null or empty text
    has a single empty segmentation; the package's other rules for edge-case rows also apply.
    """
    if n_samples < 1:
        raise ValueError("at least one sample is needed")
    vocabulary = _load_vocabulary(model_file)

    def sample_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        texts = batch["text"]
        prefixed = pc.binary_replace_slice(texts, 0, 0, vocabulary.prefix)
        lattice = Lattice(
            pc.if_else(pc.equal(texts, ""), texts, prefixed), vocabulary, alpha
        )
        row_seeds = batch["key"].to_numpy().view(np.uint64)
        walks = [
            lattice.walks(mix64(row_seeds + np.uint64(i))) for i in range(n_samples)
        ]
        samples = [
            (row, *sample)
            for row, row_seed in enumerate(row_seeds.tolist())
            for sample in _sample_top_paths(
                lattice, walks, row, random.Random(row_seed)
            )
        ]
        rows, ranks, paths, log_probs, log_inclusions = map(list, zip(*samples))
        piece_ids = pa.ListArray.from_arrays(
            sizes_to_offsets([len(path) for path in paths]),
            lattice.piece[np.concatenate(paths)],
        )
        original_texts = texts.cast(pa.large_binary()).take(rows)
        yield {
            "doc_id": batch["doc_id"].take(rows),
            "rank": ranks,
            "piece_ids": piece_ids,
            "log_prob": log_probs,
            "log_inclusion": log_inclusions,
            "round_trips": pc.equal(vocabulary.decode(piece_ids), original_texts),
        }

    seeded_docs = documents(docs).withColumn(
        "key", F.xxhash64(F.lit(seed).cast("long"), "doc_id")
    )
    return map_texts(seeded_docs, sample_batch, _SAMPLES_SCHEMA, LATTICE_BYTES)


def decode(df: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode each row's ``piece_ids`` into ``text``. Nulls and control ids produce no text."""
    vocabulary = _load_vocabulary(model_file)

    @F.arrow_udf("binary")
    def decode_pieces(piece_ids: pa.Array) -> pa.Array:
        return vocabulary.decode(piece_ids).cast(pa.binary())

    return df.withColumn(
        "text", F.make_valid_utf8(decode_pieces("piece_ids").cast("string"))
    )


def _load_vocabulary(model_file: str | None) -> Vocabulary:
    if model_file is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a model file, or set TOKENIZER_DIR to a folder with {MODEL_NAME}"
        )
    return Vocabulary(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)
    )


class _Path:
    """A sampled path and its unexplored branches after the first ``prefix_length`` edges."""

    def __init__(self, lattice: Lattice, edges: np.ndarray, prefix_length: int) -> None:
        self.lattice = lattice
        self.edges = edges
        self.fixed = prefix_length
        log_probs = lattice.log_chance[edges]
        self.log_prefix = float(log_probs[:prefix_length].sum())
        log_probs = log_probs[prefix_length:]
        self.log_prob = self.log_prefix + float(log_probs.sum())
        self.reach = np.exp(log_probs.cumsum() - log_probs)
        self.leaving = self.reach * -np.expm1(log_probs)
        self.explored: set[tuple[int, int]] = set()

    def best_unexplored(self, upper_bound: float, rng: random.Random) -> float:
        """Sample the unexplored branches' maximum perturbed score, truncated at ``upper_bound``."""
        if (mass := self.leaving.sum()) <= 0:
            return -math.inf
        untruncated = self.log_prefix + math.log(mass) + _sample_gumbel(rng)
        return min(untruncated, upper_bound) - math.log1p(
            math.exp(-abs(untruncated - upper_bound))
        )

    def branch_off(self, rng: random.Random) -> list[int]:
        """Sample where the best unexplored branch diverges and mark it as explored.

        Returns the shared prefix followed by the diverging edge.
        """
        cumulative_mass = self.leaving.cumsum()
        step = int(
            cumulative_mass.searchsorted((1 - rng.random()) * cumulative_mass[-1])
        )
        path_edge = self.edges[self.fixed + step]
        candidates = _outgoing_edges(self.lattice, self.lattice.source[path_edge])
        candidates = [
            edge
            for edge in candidates
            if edge != path_edge and (step, edge) not in self.explored
        ]
        branch_edge = _sample_edge(self.lattice, candidates, rng)
        candidates.remove(branch_edge)
        self.explored.add((step, branch_edge))
        self.leaving[step] = self.reach[step] * self.lattice.chance[candidates].sum()
        return [*self.edges[: self.fixed + step].tolist(), branch_edge]


def _sample_top_paths(
    lattice: Lattice, walks: list, row: int, rng: random.Random
) -> Iterator[tuple]:
    """Yield one text's top paths by perturbed score, at most one per independent random walk.

    The top path in a set is distributed as an ordinary sample from that set. After its branch
    point, a path is therefore sampled edge by edge to the end of the word, then completed from an
    unused walk.
    """
    first_word, end_word = lattice.word_bounds[row : row + 2]
    paths: list[_Path] = []
    queue = [(-_sample_gumbel(rng), -1)]
    for edges, offsets in walks:
        if queue[0][0] == math.inf:
            break
        cost, parent = heapq.heappop(queue)
        head = paths[parent].branch_off(rng) if paths else []
        prefix_length = len(head)
        while head and (node := lattice.target[head[-1]]) >= 0:
            head.append(_sample_edge(lattice, _outgoing_edges(lattice, node), rng))
        head = np.array(head, np.int64)
        next_word = first_word + np.count_nonzero(lattice.target[head] < 0)
        tail = edges[offsets[next_word] : offsets[end_word]]
        paths.append(_Path(lattice, np.concatenate([head, tail]), prefix_length))
        for path_idx in (len(paths) - 1, parent) if parent >= 0 else (0,):
            heapq.heappush(
                queue, (-paths[path_idx].best_unexplored(-cost, rng), path_idx)
            )

    threshold = -queue[0][0]
    for rank, path in enumerate(paths, 1):
        yield rank, path.edges, path.log_prob, _log_exceedance_probability(
            path.log_prob - threshold
        )


def _outgoing_edges(lattice: Lattice, node: int) -> list[int]:
    return list(range(lattice.first_edge[node], lattice.first_edge[node + 1]))


def _sample_edge(lattice: Lattice, edges: list[int], rng: random.Random) -> int:
    return rng.choices(edges, lattice.chance[edges].tolist())[0]


def _sample_gumbel(rng: random.Random) -> float:
    return -math.log(rng.expovariate(1) or math.ulp(0))


def _log_exceedance_probability(margin: float) -> float:
    """Return log P(margin + Gumbel noise > 0), avoiding underflow for tiny probabilities."""
    return margin if margin < -35 else math.log(-math.expm1(-math.exp(min(margin, 35))))
