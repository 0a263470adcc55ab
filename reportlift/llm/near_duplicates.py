"""Group near-duplicate documents with a multi-index Hamming join on b-bit MinHash signatures.

1. Compute a signature of 16-bit MinHash symbols per document, and deduplicate identical shingle sets.
2. Split each signature into chunks. By the pigeonhole principle, two signatures that differ in fewer symbols than
   twice the number of chunks have a chunk with at most one mismatch (Norouzi, Punjani and Fleet, 2012). Each chunk
   is therefore indexed once per symbol with that symbol masked, so every such pair collides in some bucket.
3. Find the connected components of the pairs within that distance. Within each candidate component, verify links
   against the full shingle sets. The verified links define the final groups.

Two common kinds of large group would make these comparisons quadratic, and each has a lossless optimization. Edited
copies of one text need not resemble each other, so members are first compared with their component's most
representative document. Pages that share a template are pruned by counting the shingles unique to each page.
"""

import functools
import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from reportlift.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    lengths_to_offsets,
    flat_bytes,
    list_array,
    mix64,
    row_numbers,
    run_starts,
    sorted_distinct,
)
from reportlift.llm.linking import (
    BlockLimits,
    CandidateFilter,
    Similarity,
    spanning_links,
    assign_leaders,
)
from reportlift.llm.tasks import annotate, sanitize_text
from reportlift.llm.words import WHITESPACE_TABLE, ngrams, split_words
from reportlift.operators.components import connected_components
from reportlift.operators.skew import (
    broadcast_if_small,
    join_summary,
    materialize_lookup_table,
)
from reportlift.scratch import keeps_only_result, materialize, materialize_counted

# A chunk packs four symbols into one 64-bit integer.
_SYMBOL_BITS, _CHUNK_SYMBOLS = 16, 4
_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Documents link if their ``shingle_words``-word shingles have a Jaccard similarity of at least ``min_percent``.

    With 20 ``chunks``, a pair at exactly 75% exceeds the maximum signature distance about once in a million times.
    More chunks lower this false negative rate for any threshold well above 50%.
    """

    shingle_words: int = 5
    min_percent: int = 75
    chunks: int = 20
    limits: BlockLimits = BlockLimits()

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance, in symbols, at which two signatures are guaranteed to share a bucket."""
        return 2 * self.chunks - 1


@keeps_only_result
def near_duplicate_groups(
    docs: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the connected component's smallest id) and ``kept``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle forms a single shingle;
    a null or blank text has none and is never linked. Long texts are not truncated, and the similarity threshold is
    inclusive. The output has one row per input row. Rows that share an id are treated as one document with the
    links of all their texts; rows with a null id are never linked and always kept. Other columns are ignored.
    """
    texts = docs.select(
        col(id_col).cast("bigint").alias("node"), sanitize_text(text_col).alias("text")
    )
    signatures = materialize(add_signatures(texts, settings).drop("text"))
    linkable = signatures.filter("n_shingles > 0 AND node IS NOT NULL")
    dedup_aggs = [
        F.min("node").alias("node"),
        any_value("signature").alias("signature"),
    ]
    deduplicated = materialize(linkable.groupBy("fingerprint").agg(*dedup_aggs))
    exact_matches = linkable.join(
        deduplicated.select("fingerprint", col("node").alias("a")), "fingerprint"
    )

    candidate_filter = functools.partial(
        could_be_linked, texts=texts, settings=settings
    )
    candidate_links = materialize(
        hamming_links(deduplicated, settings, candidate_filter)
    )
    candidate_nodes = candidate_links.select(
        explode(array("a", "b")).alias("node")
    ).distinct()
    candidate_components = with_typicality(
        connected_components(candidate_nodes, candidate_links).join(
            deduplicated, "node"
        ),
        settings,
    )
    verified_links = _verify_links(
        texts, candidate_components, settings, candidate_filter
    )

    links = verified_links.union(exact_matches.select("a", "node"))
    components = materialize(
        connected_components(signatures.select("node", "n_shingles"), links)
    )
    min_ids = (
        components.groupBy("component")
        .agg(F.min("node").alias("smallest"))
        .filter("smallest != component")
    )
    component_id = coalesce("smallest", "component")
    return components.join(
        materialize_lookup_table(min_ids), "component", "left"
    ).select(
        col("node").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each ``near_duplicate_groups`` group, preserving all columns.

    If several rows share that id, keep the one that sorts first when cast to a string. Rows with a null id are kept.
    """
    groups = near_duplicate_groups(docs, settings, id_col, text_col)
    id_counts = groups.groupBy("doc_id", "kept").count()
    excluded_ids, repeated_ids = (
        materialize_lookup_table(id_counts.filter(condition))
        for condition in ("NOT kept OR count > 1", "kept AND count > 1")
    )
    rows = docs.select(
        col(id_col).cast("bigint").alias("doc_id"), struct("*").alias("row")
    )
    first_row = min_by("row", col("row").cast("string")).alias("row")
    deduplicated = (
        rows.join(repeated_ids, "doc_id", "left_semi").groupBy("doc_id").agg(first_row)
    )
    return (
        rows.join(excluded_ids, "doc_id", "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def add_signatures(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Add ``n_shingles``, a 128-bit shingle set ``fingerprint`` and a MinHash ``signature`` for each ``text``."""
    n_symbols = settings.chunks * _CHUNK_SYMBOLS
    # Multiplying by an odd number permutes the 64-bit hashes.
    permutations = mix64(
        np.arange(1, n_symbols + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ) | np.uint64(1)

    def compute_signatures(column):
        shingles, offsets = shingle_sets(column, settings.shingle_words)
        non_empty = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((len(column), n_symbols), np.uint64)
        for symbol, permutation in enumerate(permutations):
            min_hashes[non_empty, symbol] = np.minimum.reduceat(
                shingles * permutation, offsets[non_empty]
            )
        return {
            "n_shingles": np.diff(offsets),
            "fingerprint": [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, offsets[1:-1])
            ],
            "signature": binary_array(
                mix64(min_hashes).astype(np.uint16).ravel(),
                n_symbols * np.arange(len(offsets)),
            ),
        }

    return annotate(
        texts,
        [col("text")],
        "n_shingles bigint, fingerprint binary, signature binary",
        lambda: compute_signatures,
    )


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes as a flat array with offsets."""
    words = split_words(texts, WHITESPACE_TABLE)
    ngram_hashes = ngrams(words.hashes, size)
    sets = []
    for start, stop in itertools.pairwise(words.bounds.tolist()):
        if stop - start >= size:
            sets.append(sorted_distinct(ngram_hashes[start : stop - size + 1]))
        else:
            sets.append(ngrams(words.hashes[start:stop], max(1, stop - start)))
    return np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))


def hamming_links(
    signatures: DataFrame,
    settings: NearDuplicateSettings,
    candidate_filter: CandidateFilter | None = None,
) -> DataFrame:
    """Return links ``(a, b)`` that yield the same connected components as all pairs within ``max_distance``.

    Pairs rejected by ``candidate_filter`` may remain disconnected.
    """
    wildcards = [
        ~((1 << _SYMBOL_BITS) - 1 << _SYMBOL_BITS * position) % 2**64
        for position in range(_CHUNK_SYMBOLS)
    ]
    masks = np.array(wildcards, np.uint64)
    table_salts = mix64(
        np.arange(1, settings.chunks * _CHUNK_SYMBOLS + 1, dtype=np.uint64)
    )

    def assign_buckets(batches):
        for batch in batches:
            chunks = _decode_signatures(batch["signature"]).view(np.uint64)
            buckets = (
                mix64((chunks[:, :, None] & masks).reshape(len(batch), -1))
                + table_salts
            )
            nodes = np.repeat(batch["node"].to_numpy(), len(table_salts))
            yield pa.record_batch(
                {"group": buckets.ravel().view(np.int64), "node": nodes}
            )

    def compare_rowwise(left, right):
        return (_decode_signatures(left) != _decode_signatures(right)).sum(
            axis=1
        ) <= settings.max_distance

    def compare_all_pairs(left, right):
        return (
            _hamming_distances(_decode_signatures(left), _decode_signatures(right))
            <= settings.max_distance
        )

    members = signatures.select("node", "signature").mapInArrow(
        assign_buckets, "group bigint, node bigint"
    )
    payloads = signatures.select("node", col("signature").alias("payload"))
    followers = assign_leaders(members, F.min("node"))
    return spanning_links(
        followers,
        payloads,
        Similarity(compare_rowwise, compare_all_pairs),
        settings.limits,
        candidate_filter,
    )


def with_typicality(
    signatures: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return ``component``, ``node`` and ``typicality``, the total frequency of the node's chunks in its component."""
    chunk_bytes = _CHUNK_SYMBOLS * _SYMBOL_BITS // 8
    starts = sequence(lit(1), lit(chunk_bytes * settings.chunks), lit(chunk_bytes))
    keys = transform(
        starts,
        lambda start: xxhash64(
            "component", start, substring("signature", start, chunk_bytes)
        ),
    )
    chunks = signatures.select("component", "node", explode(keys).alias("chunk"))
    chunk_counts = join_summary(chunks, chunks.groupBy("chunk").count(), ["chunk"])
    return chunk_counts.groupBy("component", "node").agg(
        F.sum("count").alias("typicality")
    )


def could_be_linked(
    followers: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Filter ``(leader, node)`` rows to nodes that could be near duplicates of another with the same leader.

    A text can only share shingles that also occur in another follower. It is dropped only if that upper bound falls
    below the threshold even against its group's smallest shingle set, so there are no false negatives.
    """

    def compute_shingles(column):
        shingles, offsets = shingle_sets(column, settings.shingle_words)
        return {
            "shingles": list_array(shingles.view(np.int64), offsets),
            "size": np.diff(offsets),
        }

    candidate_texts = texts.join(
        materialize_lookup_table(followers.select("node").distinct()),
        "node",
        "left_semi",
    ).distinct()
    sets = annotate(
        candidate_texts,
        [col("text")],
        "shingles array<bigint>, size bigint",
        lambda: compute_shingles,
    ).drop("text")
    sets = materialize(sets.withColumn("owner", monotonically_increasing_id()))
    by_shingle = sets.select("owner", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    singleton_shingles = by_shingle.agg(
        F.min("owner").alias("owner"), count("*").alias("owners")
    ).filter("owners = 1")
    sizes = sets.join(singleton_shingles.groupBy("owner").count(), "owner", "left")
    sizes = materialize(
        sizes.selectExpr("node", "size", "size - coalesce(count, 0) AS shareable")
    )

    follower_sizes = followers.join(sizes, "node")
    follower_sizes = follower_sizes.join(
        materialize_lookup_table(
            follower_sizes.groupBy("leader").agg(F.min("size").alias("smallest"))
        ),
        "leader",
    )
    min_union_size = col("size") + greatest(col("smallest") - col("shareable"), lit(0))
    candidates = follower_sizes.filter(
        100 * col("shareable") >= settings.min_percent * min_union_size
    )
    return candidates.select(*followers.columns).distinct()


def _verify_links(
    texts: DataFrame,
    candidate_components: DataFrame,
    settings: NearDuplicateSettings,
    candidate_filter: CandidateFilter,
) -> DataFrame:
    """Link documents within each candidate component whose full shingle sets meet the Jaccard threshold."""

    def compute_shingles(column):
        return {"payload": binary_array(*shingle_sets(column, settings.shingle_words))}

    def meets_threshold(intersection_size, left_size, right_size):
        return 100 * intersection_size >= settings.min_percent * (
            left_size + right_size - intersection_size
        )

    def compare_rowwise(left, right):
        sets = (
            np.split(shingles, offsets[1:-1])
            for shingles, offsets in map(_decode_shingle_sets, (left, right))
        )
        return [
            meets_threshold(
                len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)
            )
            for a, b in zip(*sets)
        ]

    def compare_all_pairs(left, right):
        left = _decode_shingle_sets(left)
        right = _decode_shingle_sets(right)
        return meets_threshold(
            _intersection_sizes(*left, *right),
            np.diff(left[1])[:, None],
            np.diff(right[1]),
        )

    members, n_members = materialize_counted(
        candidate_components.withColumnRenamed("component", "group")
    )
    candidate_texts = texts.join(
        broadcast_if_small(members, n_members), "node", "left_semi"
    ).distinct()
    payloads = materialize(
        annotate(
            candidate_texts, [col("text")], "payload binary", lambda: compute_shingles
        ).drop("text")
    )
    followers = assign_leaders(
        members, max_by("node", struct("typicality", bitwise_not("node")))
    )
    return spanning_links(
        followers,
        payloads,
        Similarity(compare_rowwise, compare_all_pairs),
        settings.limits,
        candidate_filter,
    )


def _decode_signatures(signatures: pa.Array) -> np.ndarray:
    return flat_bytes(signatures)[0].view(np.uint16).reshape(len(signatures), -1)


def _decode_shingle_sets(payloads: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat_bytes(payloads)
    return data.view(np.uint64), offsets // 8


def _hamming_distances(
    left: np.ndarray, right: np.ndarray, batch_size: int = 8
) -> np.ndarray:
    """Return the Hamming distance, in symbols, between every left and right signature."""
    distances = np.empty((len(left), len(right)), np.min_scalar_type(left.shape[1]))
    right_transposed = np.ascontiguousarray(right.T)
    for start in range(0, len(left), batch_size):
        rows = slice(start, start + batch_size)
        (left[rows, :, None] != right_transposed).view(np.uint8).sum(
            axis=1, dtype=distances.dtype, out=distances[rows]
        )
    return distances


def _intersection_sizes(
    left: np.ndarray,
    left_offsets: np.ndarray,
    right: np.ndarray,
    right_offsets: np.ndarray,
):
    """Compute the intersection size of every left and right shingle set as a product of incidence matrices."""
    n_left = len(left_offsets) - 1
    n_right = len(right_offsets) - 1
    shingles = np.concatenate([left, right])
    order = np.argsort(shingles, kind="stable")
    set_ids = row_numbers(
        np.concatenate([np.diff(left_offsets), np.diff(right_offsets)])
    )[order]
    shingle_starts = np.flatnonzero(run_starts(shingles[order]))
    doc_freq = np.diff(shingle_starts, append=len(set_ids))
    on_both_sides = (set_ids[shingle_starts] < n_left) & (
        set_ids[shingle_starts + doc_freq - 1] >= n_left
    )

    # Most shingles occur in only one set per side, so counting them directly is cheaper.
    intersections = np.zeros((n_left, n_right), np.int64)
    pair_starts = shingle_starts[on_both_sides & (doc_freq == 2)]
    np.add.at(
        intersections, (set_ids[pair_starts], set_ids[pair_starts + 1] - n_left), 1
    )

    is_frequent = on_both_sides & (doc_freq > 2)
    set_ids = set_ids[np.repeat(is_frequent, doc_freq)]
    column_ids = row_numbers(doc_freq[is_frequent])
    for start in range(0, is_frequent.sum(), _SHINGLES_PER_PRODUCT):
        batch = slice(
            *np.searchsorted(column_ids, [start, start + _SHINGLES_PER_PRODUCT])
        )
        incidence = np.zeros(
            (n_left + n_right, column_ids[batch][-1] - start + 1), np.float32
        )
        incidence[set_ids[batch], column_ids[batch] - start] = 1
        intersections += (incidence[:n_left] @ incidence[n_left:].T).astype(np.int32)
    return intersections
