"""Sample SentencePiece segmentations for subword regularization (Kudo, 2018), and decode them losslessly.

A text's lattice has a node at every byte boundary and an edge for every matching piece. Forward filtering sums the
weights of all paths into each node. Backward sampling then starts from the end and samples each edge in proportion
to the total weight of the paths ending with it, which gives an exact sample over all segmentations.
"""

import array
import bisect
import functools
import itertools
import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from reportlift.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    lengths_to_offsets,
    slice_by_budget,
    distinct_segments,
    flat_bytes,
    list_array,
    mix64,
    concat_ranges,
)
from reportlift.llm.tasks import SLICE_BYTES, Kernel, annotate, sanitize_text
from reportlift.llm.vocabulary import PIECE_MODEL, read_vocabulary

# Log weight of a byte fallback piece, low enough that it is only sampled when no other piece covers the byte.
_FALLBACK_WEIGHT = -1e4
_BATCH_BYTES = 2 * SLICE_BYTES


class PieceModel(NamedTuple):
    """Vocabulary data: surface bytes per id, normal piece ids and their log probabilities, and byte fallback ids."""

    surfaces: list[bytes]
    ordinary: np.ndarray
    log_probs: np.ndarray
    byte_ids: np.ndarray
    leading_space: bool


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a SentencePiece model, which must support byte fallback.

    A unigram model's scores are log probabilities. A BPE model only ranks its pieces, so its probabilities are
    derived from the ranks using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_proto=read_vocabulary(path, PIECE_MODEL)
    )
    byte_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
    if not all(model.is_byte(byte_ids)):
        raise ValueError(
            "Only a model with byte fallback can encode every text without loss"
        )

    ids = list(range(model.get_piece_size()))
    is_special = np.any(
        [
            predicate(ids)
            for predicate in (
                model.is_byte,
                model.is_control,
                model.is_unknown,
                model.is_unused,
            )
        ],
        0,
    )
    surfaces = [
        b"" if is_special[id_] else model.id_to_piece(id_).replace("▁", " ").encode()
        for id_ in ids
    ]
    for byte, id_ in enumerate(byte_ids):
        surfaces[id_] = bytes([byte])

    normal_ids = np.flatnonzero(~is_special)
    scores = np.array(model.get_score(normal_ids.tolist()))
    if np.array_equal(scores, scores.round()):
        zipf = 1 / np.arange(1, len(normal_ids) + 1)
        scores = np.log(zipf / zipf.sum())
    return PieceModel(
        surfaces,
        normal_ids,
        scores,
        np.array(byte_ids),
        model.encode("a", out_type=str)[0][0] == "▁",
    )


def sample_pieces(
    docs: DataFrame,
    model: PieceModel,
    alpha: float = 0.5,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
    verify: bool = False,
    long_run_bytes: int = 4096,
) -> DataFrame:
    """Add ``piece_ids``, a segmentation sampled in proportion to its probability raised to the power ``alpha``.

    Sampling depends only on the seed and the row's key and text, so reruns and duplicate rows agree regardless of
    partitioning; null is a valid key. Text is not normalized, and a literal ``▁`` is encoded as byte pieces
    to distinguish it from a space. Null or empty text produces no pieces, and long text is not truncated. All rows
    are preserved; an existing ``piece_ids`` column is replaced.

    A segment longer than ``long_run_bytes`` with no safe split point would stall its vectorized batch, so it is
    sampled separately from the same distribution.

    If ``verify`` is set, also add ``lossless``, which indicates whether the ids decode back to the text.
    """
    trie = _build_trie(model)

    def create_kernel() -> Kernel:
        sampler = _Sampler(model, trie, alpha, long_run_bytes)
        decode = _build_decoder(model)

        def encode(texts, seeds):
            ids = sampler.sample(texts, seeds.to_numpy().view(np.uint64))
            return {
                "piece_ids": ids,
                "lossless": verify
                and pc.equal(decode(ids), texts.cast(pa.large_binary())),
            }

        return encode

    inputs = [sanitize_text(text_col), xxhash64(lit(seed), col(key_col).cast("string"))]
    return annotate(
        docs,
        inputs,
        "piece_ids array<int>" + ", lossless boolean" * verify,
        create_kernel,
    )


def decode_pieces(
    df: DataFrame, model: PieceModel, ids_col: str = "piece_ids"
) -> DataFrame:
    """Decode each list of piece ids into a ``decoded`` text column.

    A null or empty list decodes to an empty string. Null, control and out-of-vocabulary ids are skipped, and
    invalid UTF-8 is replaced with U+FFFD. All rows are preserved; an existing ``decoded`` column is replaced.
    """
    decode = _build_decoder(model)

    def decode_batch(id_lists):
        return {"decoded": decode(id_lists)}

    decoded = annotate(
        df, [col(ids_col).cast("array<int>")], "decoded binary", lambda: decode_batch
    )
    return decoded.withColumn("decoded", sanitize_text("decoded"))


def _build_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    """Return a function that decodes lists of piece ids to bytes."""
    sentinel_id = len(model.surfaces)
    surface_bytes, surface_offsets = flat_bytes(pa.array([*model.surfaces, b""]))
    sizes = np.diff(surface_offsets)
    leading_space = model.leading_space

    def decode(id_lists):
        ids = id_lists.flatten().fill_null(sentinel_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < sentinel_id), ids, sentinel_id).astype(
            np.int64
        )
        id_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        lengths = sizes[ids]
        texts = binary_array(
            surface_bytes[concat_ranges(surface_offsets[ids], lengths)],
            lengths_to_offsets(lengths)[id_offsets],
        )
        if leading_space:
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, ""),
                texts,
            )
        return texts

    return decode


class _Trie(NamedTuple):
    """Byte trie rooted at node 0. ``steps[n]`` encodes the transition to node ``n + 1`` as ``256 * parent + byte``."""

    steps: np.ndarray
    piece_at: np.ndarray
    inner_pairs: np.ndarray


def _build_trie(model: PieceModel) -> _Trie:
    nodes = {}
    terminal_nodes = []
    inner_pairs = np.zeros(1 << 16, bool)
    for id_ in model.ordinary:
        node = 0
        for byte in model.surfaces[id_]:
            node = nodes.setdefault(node << 8 | byte, len(nodes) + 1)
        terminal_nodes.append(node)
    transitions = np.array(list(nodes))
    piece_at = np.full(len(nodes) + 1, -1, np.int32)
    piece_at[terminal_nodes] = model.ordinary
    inner_transitions = transitions[transitions > 255]
    inner_pairs[
        (transitions[(inner_transitions >> 8) - 1] & 255) << 8 | inner_transitions & 255
    ] = True
    return _Trie(transitions, piece_at, inner_pairs)


def _uniform(seeds: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return a deterministic uniform value in [0, 1) per node, used to sample its incoming edge."""
    return (
        mix64(seeds + nodes.view(np.uint64) * GOLDEN_RATIO_64) >> np.uint64(40)
    ).astype(np.float32) / (1 << 24)


class _Sampler:
    """Vectorized sampler for batches of segmentation lattices.

    A lattice splits into independent segments at each byte pair that occurs in no piece. Forward filtering runs
    once per distinct segment; each occurrence is then sampled with its own random numbers.
    """

    def __init__(
        self, model: PieceModel, trie: _Trie, alpha: float, long_run_bytes: int
    ) -> None:
        self.model = model
        self.trie = trie
        self.long_run_bytes = long_run_bytes
        self.child = np.zeros(
            len(trie.piece_at) << 8, np.min_scalar_type(len(trie.steps))
        )
        self.child[trie.steps] = np.arange(1, len(trie.steps) + 1)
        # The extra trailing entry is the weight for id -1, the sentinel for a missing edge.
        self.weights = np.full(len(model.surfaces) + 1, -np.inf)
        self.weights[model.ordinary] = alpha * model.log_probs
        self.weights[model.byte_ids] = _FALLBACK_WEIGHT * max(1.0, alpha)

    def sample(self, texts: pa.Array, seeds: np.ndarray) -> pa.Array:
        if self.model.leading_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        data, text_offsets = flat_bytes(texts)
        offsets = self._segment_bounds(data, text_offsets)
        # A node's random value depends only on its row's seed and its byte offset within the row.
        segment_seeds = seeds - text_offsets[:-1].astype(np.uint64) * GOLDEN_RATIO_64
        segment_seeds = np.repeat(
            segment_seeds, np.diff(np.searchsorted(offsets, text_offsets))
        )
        sampled_ids = np.full(len(data), -1, np.int32)
        is_long = np.diff(offsets) > self.long_run_bytes
        for batch in slice_by_budget(
            np.diff(offsets) + is_long * _BATCH_BYTES, _BATCH_BYTES
        ):
            sample_fn = self._draw_alone if is_long[batch.start] else self._draw
            sample_fn(
                data,
                offsets[batch.start : batch.stop + 1],
                segment_seeds[batch],
                sampled_ids,
            )
        starts = np.flatnonzero(sampled_ids >= 0)
        return list_array(sampled_ids[starts], np.searchsorted(starts, text_offsets))

    def _segment_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.trie.inner_pairs.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _draw(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        seeds: np.ndarray,
        sampled_ids: np.ndarray,
    ) -> None:
        """Sample the segments given by ``offsets``, writing each piece id to ``sampled_ids`` at its start offset."""
        distinct, inverse_indices = distinct_segments(data, offsets)
        distinct_data, distinct_offsets = flat_bytes(distinct)
        edges = self._edges(distinct_data, distinct_offsets)
        cdf = self._filter_forward(edges, distinct_offsets)

        start = offsets[:-1]
        end = offsets[1:]
        node = distinct_offsets[1:][inverse_indices] - 1
        while len(end):
            edge_idx = (cdf.take(node, axis=0) > _uniform(seeds, end)[:, None]).argmax(
                axis=1
            )
            end = end - edge_idx - 1
            sampled_ids[end] = edges[edge_idx, node]
            active = np.flatnonzero(end > start)
            start = start[active]
            end = end[active]
            node = (node - edge_idx - 1)[active]
            seeds = seeds[active]

    def _draw_alone(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        seeds: np.ndarray,
        sampled_ids: np.ndarray,
    ) -> None:
        """Sample a single segment like ``_draw``, storing each node's forward log weight but not its edges."""
        segment = data[offsets[0] : offsets[1]].tobytes()
        pieces = self._pieces
        max_piece_len = max(map(len, pieces))
        log_forward = array.array("d", [0])

        @functools.lru_cache(maxsize=4096)
        def match_suffixes(tail: bytes) -> list[tuple[int, int, float]]:
            return [
                pieces[tail[-size:]]
                for size in range(1, len(tail) + 1)
                if tail[-size:] in pieces
            ]

        def score_incoming_edges(node: int) -> tuple[list, list[float]]:
            edges = match_suffixes(segment[max(0, node - max_piece_len) : node])
            return edges, [
                log_forward[node - size] + weight for _, size, weight in edges
            ]

        for node in range(1, len(segment) + 1):
            _, scores = score_incoming_edges(node)
            max_score = max(scores)
            log_forward.append(
                max_score
                + math.log(sum(math.exp(score - max_score) for score in scores))
            )

        node, uniform = len(segment), _uniform(
            seeds, np.arange(offsets[0], offsets[1] + 1)
        )
        while node:
            edges, scores = score_incoming_edges(node)
            cdf = list(
                itertools.accumulate(
                    math.exp(score - log_forward[node]) for score in scores[:-1]
                )
            )
            id_, size, _ = edges[bisect.bisect(cdf, float(uniform[node]))]
            node -= size
            sampled_ids[offsets[0] + node] = id_

    @functools.cached_property
    def _pieces(self) -> dict[bytes, tuple[int, int, float]]:
        """Map each piece's bytes to ``(id, size, weight)``. Normal pieces override identical byte fallback pieces."""
        surfaces = self.model.surfaces
        ids = [*self.model.byte_ids.tolist(), *self.model.ordinary.tolist()]
        return {
            surfaces[id_]: (id_, len(surfaces[id_]), float(self.weights[id_]))
            for id_ in ids
        }

    def _edges(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a matrix where ``[n, i]`` is the id of the piece of ``n + 1`` bytes ending at byte ``i``, or -1."""
        is_interior = np.ones(len(data) + 1, bool)
        is_interior[offsets] = False
        edges = [self.model.byte_ids[data].astype(np.int32)]
        position = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        while len(position):
            node = self.child[node << 8 | data[position]].astype(np.int64)
            piece = self.trie.piece_at[node]
            edges[-1][position[piece >= 0]] = piece[piece >= 0]
            active = np.flatnonzero((node > 0) & is_interior[position + 1])
            position = position[active] + 1
            node = node[active]
            if len(position):
                edges.append(np.full(len(data), -1, np.int32))
        return np.stack(edges)

    def _filter_forward(self, edges: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the cumulative probabilities of the edges ending at each byte, shortest edge first."""
        max_piece_len, n_bytes = edges.shape
        cdf = np.ones((n_bytes, max_piece_len), np.float32)
        log_forward = np.zeros(n_bytes)
        position = offsets[:-1]
        end = offsets[1:]
        depth = 1
        while len(position):
            n_edges = min(depth, max_piece_len)
            scores = self.weights.take(edges[:n_edges].take(position, axis=1))
            # An edge of length ``depth`` starts the segment, so it has no prefix weight to add.
            lookback = np.arange(1, min(depth - 1, max_piece_len) + 1)
            scores[: len(lookback)] += log_forward[position - lookback[:, None]]
            max_score = scores.max(axis=0)
            cum_weights = np.exp((scores - max_score).astype(np.float32)).cumsum(axis=0)
            log_forward[position] = max_score + np.log(cum_weights[-1])
            cdf[position, :n_edges] = (cum_weights / cum_weights[-1]).T
            active = position + 1 < end
            position = position[active] + 1
            end = end[active]
            depth = depth + 1
        return cdf
