"""Detect short license notices, using fuzzy matching to tolerate misspellings.

A notice that allows k edits is split into k + 1 seeds, so any match contains at least one seed unchanged. Seeds are
matched exactly, and only the words around each hit are passed to the ``regex`` library's fuzzy matcher.
"""

import bisect
import itertools
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame

from reportlift.llm.tasks import Kernel, annotate, sanitize_text
from reportlift.llm.words import PUNCTUATION_TABLE


class Notice(NamedTuple):
    """A phrase that identifies a license, and the maximum Levenshtein distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int


COMMON_NOTICES = (
    Notice("mit", "mit license", 1),
    Notice("apache", "apache license", 2),
    Notice("gpl", "general public license", 3),
)
NOTICES = COMMON_NOTICES + (
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("lgpl", "lesser general public license", 2),
    Notice("agpl", "affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("bsd", "bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 5),
    Notice("cc", "creative commons", 2),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("public-domain", "into the public domain", 2),
    Notice("proprietary", "all rights reserved", 2),
)


def scan_licenses(
    docs: DataFrame, text_col: str = "text", notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Add ``n_words`` and ``notices``, the whole-word matches within each notice's edit distance, in text order.

    A-Z are lowercased, and each run of non-alphanumeric ASCII characters is treated as one space. Each match has
    its ``label`` and ``phrase``, its span in the original text (``start`` and exclusive ``end``, in code points),
    the zero-based index of its first ``word``, and its number of ``edits``. All exact matches are reported; a fuzzy
    match is dropped if it overlaps a better match of the same phrase (fewer edits, then earlier position).

    Null or empty texts have no words and no notices, and long texts are not truncated. All rows are kept,
    including duplicates; existing ``n_words`` and ``notices`` columns are replaced.
    """
    if any(
        not 0 <= notice.max_edits < len(_normalize_text(notice.phrase))
        for notice in notices
    ):
        raise ValueError("A notice must have more characters than it may have edits")

    def create_kernel() -> Kernel:
        matcher = _NoticeMatcher(notices)
        return lambda texts: dict(
            zip(("n_words", "notices"), zip(*map(matcher.scan, texts.to_pylist())))
        )

    match_schema = (
        "struct<start int, end int, word int, label string, phrase string, edits int>"
    )
    return annotate(
        docs,
        [sanitize_text(text_col)],
        f"n_words bigint, notices array<{match_schema}>",
        create_kernel,
    )


def _normalize_text(text: str) -> str:
    return b" ".join(text.encode().translate(PUNCTUATION_TABLE).split()).decode()


def _word_spans(text: str) -> list[tuple[int, int]]:
    return [
        word.span()
        for word in re.finditer(
            "[^ ]+", text.encode().translate(PUNCTUATION_TABLE).decode()
        )
    ]


class _NoticeMatcher:
    def __init__(self, notices: Sequence[Notice]) -> None:
        self.seeds = ahocorasick.Automaton()
        self.matchers = {}
        for raw_notice in notices:
            notice = raw_notice._replace(phrase=_normalize_text(raw_notice.phrase))
            phrase, n_seeds = notice.phrase, notice.max_edits + 1
            self.matchers[notice] = [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={n}}}")
                for n in range(n_seeds)
            ]
            for start, end in itertools.pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seed = phrase[start:end]
                self.seeds.add_word(seed, [*self.seeds.get(seed, []), (notice, end)])
        self.seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        normalized = _normalize_text(text)
        candidates = defaultdict(set)
        for last_pos, seed_entries in self.seeds.iter(normalized):
            for notice, seed_end in seed_entries:
                candidates[notice].update(
                    _candidate_spans(normalized, last_pos + 1 - seed_end, notice)
                )
        matches = [
            (notice, *match)
            for notice, spans in candidates.items()
            for match in self._verify(normalized, notice, spans)
        ]
        return normalized.count(" ") + bool(normalized), (
            _map_matches_to_text(text, normalized, matches) if matches else []
        )

    def _verify(
        self, normalized: str, notice: Notice, spans: set[tuple[int, int]]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(edits, start, end)`` for each matching span, skipping fuzzy matches that overlap a better one."""
        matchers = self.matchers[notice]
        matches = [
            (
                next(
                    n
                    for n, matcher in enumerate(matchers)
                    if matcher.fullmatch(normalized[start:end])
                ),
                start,
                end,
            )
            for start, end in spans
            if matchers[-1].fullmatch(normalized[start:end])
        ]
        covered_positions = set()
        for edits, start, end in sorted(matches):
            if edits == 0 or covered_positions.isdisjoint(range(start, end)):
                covered_positions.update(range(start, end))
                yield edits, start, end


def _candidate_spans(
    normalized: str, start: int, notice: Notice
) -> list[tuple[int, int]]:
    """Return the whole-word spans that could match the notice, where an exact match would begin at ``start``."""
    end = start + len(notice.phrase)
    max_edits = notice.max_edits

    def get_nearby_positions(pos: int) -> range:
        return range(max(0, pos - max_edits), min(len(normalized), pos + max_edits) + 1)

    span_starts = [
        pos
        for pos in get_nearby_positions(start)
        if pos == 0 or normalized[pos - 1] == " "
    ]
    span_ends = [
        pos
        for pos in get_nearby_positions(end)
        if pos == len(normalized) or normalized[pos] == " "
    ]
    return [
        (left, right)
        for left in span_starts
        for right in span_ends
        if abs(left - start) + abs(right - end) <= max_edits
    ]


def _map_matches_to_text(
    text: str, normalized: str, matches: list[tuple[Notice, int, int, int]]
) -> list[tuple]:
    """Map match offsets from the normalized text back to the original text."""
    spans = _word_spans(text)
    word_starts = [start for start, _ in _word_spans(normalized)]
    mapped_matches = []
    for notice, edits, start, end in matches:
        first_word = bisect.bisect_left(word_starts, start)
        last_word = bisect.bisect_left(word_starts, end) - 1
        mapped_matches.append(
            (
                spans[first_word][0],
                spans[last_word][1],
                first_word,
                notice.label,
                notice.phrase,
                edits,
            )
        )
    return sorted(mapped_matches)
