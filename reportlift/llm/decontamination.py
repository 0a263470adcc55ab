"""Detect benchmark items that have leaked into training documents.

Each document passage is used to query a BM25 index of the items. An item that scores above the threshold is a
leak if the document also contains enough of its question and answer verbatim. A long excerpt or a long answer is
a leak even if it is only a small fraction of its item, so items are also indexed by overlapping word n-grams.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sort_array,
    xxhash64,
)

from reportlift.llm.arrays import (
    flat_values,
    list_array,
    lookup_positions,
    concat_ranges,
    row_numbers,
    sorted_distinct,
)
from reportlift.llm.bm25 import BlockMaxIndex, normalized_bm25_weights
from reportlift.llm.tasks import annotate, sanitize_text
from reportlift.llm.words import Words, ngrams, split_terms
from reportlift.scratch import keeps_only_result, materialize

_LEAKS_TYPE = "array<struct<item_id bigint, score double, question_overlap double, answer_overlap double>>"


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds and sizing options for leak detection.

    ``min_score``: the minimum passage score, as a fraction of the item's maximum BM25 score.
    ``min_overlap``: the minimum fraction of the question's words, or of all the item's words, that the document
    must match in sequences of at least ``run_words`` words.
    ``passage_step``: the stride between passages, in words. Passages overlap by the length of the items being
    searched for, so none is missed at a passage boundary.
    ``index_words``: the approximate number of item words per index; a larger benchmark takes more passes.
    ``excerpt_words``: a verbatim excerpt of this many words is a leak regardless of score and overlap, as is a
    fully matched answer of at least this many words.
    """

    min_score: float = 0.4
    min_overlap: float = 0.6
    run_words: int = 4
    passage_step: int = 96
    index_words: int = 2_000_000
    excerpt_words: int = 13


def as_completion_items(items: DataFrame, text_col: str = "text") -> DataFrame:
    """Split each text into a completion task: the first two thirds as ``question``, the rest as ``answer``."""
    words = regexp_extract_all(sanitize_text(text_col), lit(r"\S+"), 0)
    question_length = ceil(F.size(words) * 2 / 3).cast("int")
    question = F.slice(words, 1, question_length)
    answer = F.slice(words, question_length + 1, F.size(words))
    return items.withColumns(
        {"question": array_join(question, " "), "answer": array_join(answer, " ")}
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    settings: LeakSettings = LeakSettings(),
    text_col: str = "text",
) -> DataFrame:
    """Add a ``leaks`` column listing the items ``(item_id, question, answer)`` found in each text, sorted by ID.

    Each leak has the best ``score`` of any passage and the matched fractions of its question and answer (null for
    a part without words). The score is always normalized by the whole item, so an excerpt may score below
    ``min_score``.

    Case and punctuation are ignored. Null texts, questions and answers are treated as empty. An item without words
    never matches, and one shorter than ``run_words`` must match in full. Items are deduplicated, and long texts are
    not truncated. All documents are kept, including duplicates; an existing ``leaks`` column is replaced.
    """
    indexed_items = _indexed_items(items)
    n_words = indexed_items.agg(F.sum(F.size("words"))).first()[0] or 0
    n_shards = math.ceil(n_words / settings.index_words)

    annotated = docs.withColumn("leaks", array().cast(_LEAKS_TYPE))
    for shard_id in range(n_shards):
        shard_items = indexed_items.filter(
            pmod(xxhash64("item_id", "words"), n_shards) == shard_id
        ).toArrow()
        # Materialize between passes so that a task holds only one index in memory at a time.
        annotated = _search(
            materialize(annotated) if shard_id else annotated,
            shard_items,
            settings,
            text_col,
        )
    return annotated.withColumn("leaks", sort_array("leaks"))


@keeps_only_result
def _indexed_items(items: DataFrame) -> DataFrame:
    """Return the word hashes, question word count and postings of each distinct item."""

    def tokenize(texts, questions):
        words = split_terms(texts)
        return {
            "words": list_array(words.hashes.view(np.int64), words.bounds),
            "asked": split_terms(questions).counts,
        }

    distinct_items = items.select(
        col("item_id").cast("bigint"), "question", "answer"
    ).distinct()
    inputs = [
        concat_ws(" ", sanitize_text("question"), sanitize_text("answer")),
        sanitize_text("question"),
    ]
    tokenized = annotate(
        distinct_items, inputs, "words array<bigint>, asked bigint", lambda: tokenize
    )
    with_ids = tokenized.select(
        monotonically_increasing_id().alias("item"), "item_id", "words", "asked"
    )
    with_ids = materialize(with_ids).filter(F.size("words") > 0)
    with_postings = with_ids.join(normalized_bm25_weights(with_ids), "item")
    return with_postings.select(
        "item_id", "words", "asked", "postings.term", "postings.weight"
    )


def _search(
    docs: DataFrame, items: pa.Table, settings: LeakSettings, text_col: str
) -> DataFrame:
    # Items of similar length have similar weights, so sorting by length keeps the block maxima tight.
    items = items.take(pc.sort_indices(pc.list_value_length(items["words"])))
    # Bucket items by length: long items need long passages, in which short items would match by chance.
    length_in_steps = (
        pc.list_value_length(items["words"]).to_numpy() / settings.passage_step
    )
    length_buckets = np.ceil(np.log2(np.maximum(length_in_steps, 1)) / 2)
    searchers = [
        _LeakSearcher(items.filter(length_buckets == bucket), settings)
        for bucket in np.unique(length_buckets)
    ]

    def append_leaks(texts, existing_leaks):
        words = split_terms(texts)
        leaks = existing_leaks.to_pylist()
        for searcher in searchers:
            for doc_idx, leak in searcher.leaks(words):
                leaks[doc_idx].append(leak)
        return {"leaks": leaks}

    return annotate(
        docs,
        [sanitize_text(text_col), col("leaks")],
        f"leaks {_LEAKS_TYPE}",
        lambda: append_leaks,
    )


class _WindowHashes:
    """A hash index of ``size``-word sliding windows, with ``counts`` windows per item beginning at ``starts``."""

    def __init__(
        self, words: np.ndarray, starts: np.ndarray, counts: np.ndarray, size: int
    ) -> None:
        hashes = ngrams(words.view(np.uint64), size).view(np.int64)[
            concat_ranges(starts, counts)
        ]
        order = np.argsort(hashes)
        self.size = size
        self.hashes = hashes[order]
        self.items = row_numbers(counts)[order]
        # Prefilter on the low bits of each hash so that most document windows skip the binary search.
        self.low_bits = (16 << len(hashes).bit_length()) - 1
        self.occupied = np.zeros(self.low_bits + 1, bool)
        self.occupied[hashes & self.low_bits] = True

    def matches(self, words: Words) -> Iterator[tuple[int, int]]:
        """Yield the distinct (document index, item index) pairs that share a window."""
        hashes = ngrams(words.hashes, self.size).view(np.int64)
        starts = np.flatnonzero(self.occupied[hashes & self.low_bits])
        doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
        left, right = (
            np.searchsorted(self.hashes, hashes[starts], side)
            for side in ("left", "right")
        )
        is_match = (left < right) & (
            starts + self.size <= words.bounds[doc_indices + 1]
        )
        windows = sorted_distinct(doc_indices[is_match] << 32 | left[is_match])
        doc_indices = windows >> 32
        left = windows & 0xFFFFFFFF
        counts = np.searchsorted(self.hashes, self.hashes[left], "right") - left
        pairs = sorted_distinct(
            np.repeat(doc_indices, counts) << 32
            | self.items[concat_ranges(left, counts)]
        )
        return zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist())


class _LeakSearcher:
    def __init__(self, items: pa.Table, settings: LeakSettings) -> None:
        self.settings = settings
        self.item_ids = items["item_id"].to_pylist()
        self.asked = items["asked"].to_numpy()
        self.words, self.word_bounds = flat_values(items["words"])
        self.terms, self.term_bounds = flat_values(items["term"])
        self.weights = flat_values(items["weight"])[0]
        self.index = BlockMaxIndex(self.terms, self.weights, self.term_bounds)
        lengths = np.diff(self.word_bounds)
        excerpt_size = settings.excerpt_words
        self.longest = int(lengths.max())
        self.excerpts = _WindowHashes(
            self.words,
            self.word_bounds[:-1],
            np.maximum(0, lengths - excerpt_size + 1),
            excerpt_size,
        )
        # An answer may be matched in several separate spans, but one of them must cover the item's suffix.
        self.has_long_answer = lengths - self.asked >= excerpt_size
        suffix_size = min(settings.run_words, excerpt_size)
        self.endings = _WindowHashes(
            self.words,
            self.word_bounds[1:] - suffix_size,
            self.has_long_answer.astype(int),
            suffix_size,
        )

    def leaks(self, words: Words) -> Iterator[tuple[int, dict]]:
        """Yield a (document index, leak) pair for every leak found."""
        scores_by_doc = {}
        for doc_idx, item_idx, score in self._retrieve(
            words.hashes.view(np.int64), words.bounds
        ):
            scores = scores_by_doc.setdefault(doc_idx, {})
            scores[item_idx] = max(score, scores.get(item_idx, 0))
        excerpt_matches = set(self.excerpts.matches(words))
        for doc_idx, item_idx in excerpt_matches.union(self.endings.matches(words)):
            scores_by_doc.setdefault(doc_idx, {}).setdefault(item_idx, None)
        for doc_idx, scores in scores_by_doc.items():
            doc_hashes = words.hashes[words.bounds[doc_idx] : words.bounds[doc_idx + 1]]
            for leak in self._verify(
                doc_hashes,
                scores,
                {
                    item_idx
                    for item_idx in scores
                    if (doc_idx, item_idx) in excerpt_matches
                },
            ):
                yield doc_idx, leak

    def _retrieve(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int, float]]:
        doc_indices, passages, terms = self._passages(
            *self.index.look_up(words), offsets
        )
        hits = self.index.search(passages, terms, self.settings.min_score)
        return [
            (int(doc_indices[passage]), item_idx, score)
            for passage, item_idx, score in hits
        ]

    def _score(self, doc_hashes: np.ndarray, item_idx: int) -> float:
        """Return a document's best passage score for one item, without applying the threshold."""
        item_slice = slice(self.term_bounds[item_idx], self.term_bounds[item_idx + 1])
        positions, term_ids = lookup_positions(
            doc_hashes.view(np.int64), self.terms[item_slice]
        )
        _, passages, terms = self._passages(
            positions, term_ids, np.array([0, len(doc_hashes)])
        )
        pairs = sorted_distinct(passages << 32 | terms)
        return float(
            np.bincount(pairs >> 32, self.weights[item_slice][pairs & 0xFFFFFFFF]).max()
        )

    def _passages(
        self, positions: np.ndarray, term_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each passage's document index, and parallel passage and term IDs for the terms at ``positions``."""
        step = max(self.settings.passage_step, self.longest)
        n_passages = np.maximum(1, -((self.longest - np.diff(offsets)) // step))
        doc_indices = row_numbers(n_passages)
        starts = offsets[doc_indices] + step * concat_ranges(0, n_passages)
        stops = np.minimum(starts + step + self.longest, offsets[doc_indices + 1])

        term_starts = np.searchsorted(positions, starts)
        n_terms = np.searchsorted(positions, stops) - term_starts
        return (
            doc_indices,
            row_numbers(n_terms),
            term_ids[concat_ranges(term_starts, n_terms)],
        )

    def _verify(
        self,
        doc_hashes: np.ndarray,
        scores: dict[int, float | None],
        excerpt_items: set[int],
    ) -> Iterator[dict]:
        """Yield the confirmed leaks among the candidate items. A ``None`` score means below ``min_score``."""
        ngrams_by_size = {}
        for item_idx, score in scores.items():
            words = self.words[
                self.word_bounds[item_idx] : self.word_bounds[item_idx + 1]
            ].view(np.uint64)
            size = min(self.settings.run_words, len(words))
            if size not in ngrams_by_size:
                ngrams_by_size[size] = sorted_distinct(ngrams(doc_hashes, size))
            doc_ngrams = ngrams_by_size[size]
            item_ngrams = ngrams(words, size)
            is_match = np.searchsorted(
                doc_ngrams, item_ngrams, "right"
            ) > np.searchsorted(doc_ngrams, item_ngrams)
            overlap_mask = np.convolve(is_match, np.ones(size)) > 0
            question_overlap, answer_overlap = (
                part.mean() if len(part) else None
                for part in np.split(overlap_mask, [self.asked[item_idx]])
            )
            meets_thresholds = (
                score is not None
                and max(question_overlap or 0, overlap_mask.mean())
                >= self.settings.min_overlap
            )
            if (
                meets_thresholds
                or item_idx in excerpt_items
                or (self.has_long_answer[item_idx] and answer_overlap == 1)
            ):
                overlaps = {
                    "question_overlap": question_overlap,
                    "answer_overlap": answer_overlap,
                }
                yield {
                    "item_id": self.item_ids[item_idx],
                    "score": round(score or self._score(doc_hashes, item_idx), 9),
                    **overlaps,
                }
