"""Finding licence notices in documents, also when they were edited.

Templates are reduced to winnowed fingerprints (the smallest hash of every
``WINNOW`` neighbouring ``GRAM``-byte grams) in an inverted index. A document's grams are
looked up there; hits along one diagonal name a template and a place. A banded
alignment of words then measures how much of the template is there and where.
Words that name a licence and its version have to be there unchanged.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import map_batches, read
from shelfwise.llm.license_templates import NAMED_BY, TEMPLATES

GRAM = 10
WINNOW = 6
BAND = 12
MIN_COVERAGE = 0.7
SHARED = 0.8

_WORD = re.compile(r"[^\W_]+")


def _plain(text: str) -> str:
    """The words in lower case, joined by blanks."""
    return " ".join(_WORD.findall(text)).lower()


def _gram_hashes(plain: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the grams of words joined by blanks, and the word each gram starts in."""
    line = np.frombuffer(plain.encode("utf-8", "replace"), np.uint8)
    if len(line) < GRAM:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = line[: len(line) - GRAM + 1].astype(np.uint64)
    for i in range(1, GRAM):
        h = h * np.uint64(0x100000001B3) + line[i : len(line) - GRAM + 1 + i]
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(32)), np.cumsum(line == 32)[: len(h)]


class TemplateIndex:
    """Inverted index from fingerprints to (template, word position)."""

    def __init__(self, templates: dict[str, str], named_by: dict[str, tuple[str, ...]] = NAMED_BY):
        self.named_by = {
            name: [[f" {_plain(spelling)} " for spelling in phrase.split("|")] for phrase in named_by.get(name, ())]
            for name in templates
        }
        self.words = {name: _WORD.findall(text.lower()) for name, text in templates.items()}
        self.counts = {name: Counter(words) for name, words in self.words.items()}
        self.names = list(templates)
        prints, places = [np.zeros(0, np.uint64)], [np.zeros((0, 2), np.int64)]
        for number, text in enumerate(templates.values()):
            h, word = _gram_hashes(_plain(text))
            if len(h):
                windows = np.lib.stride_tricks.sliding_window_view(h, min(WINNOW, len(h)))
                at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
                prints.append(h[at])
                places.append(np.stack([np.full(len(at), number), word[at]], axis=1))
        order = np.argsort(np.concatenate(prints), kind="stable")
        self.prints, self.places = np.concatenate(prints)[order], np.concatenate(places)[order]
        self.known = np.zeros(1 << 20, bool)
        self.known[self.prints >> np.uint64(44)] = True

    def named(self, name: str, plain: str) -> bool:
        """Whether the phrases that tell this template from others are in a text of plain words."""
        padded = f" {plain} "
        return all(any(spelling in padded for spelling in phrase) for phrase in self.named_by[name])

    def candidates(self, text: str) -> dict[str, list[tuple[int, int, int]]]:
        """By template, (word where it would begin, first hit, last hit) per place, most hits first."""
        plain = _plain(text)
        h, word = _gram_hashes(plain)
        hits = np.flatnonzero(self.known[h >> np.uint64(44)])
        low, high = (np.searchsorted(self.prints, h[hits], side) for side in ("left", "right"))
        places: dict[int, set[tuple[int, int]]] = {}
        for i in np.flatnonzero(high > low):
            at = int(word[hits[i]])
            for number, before in self.places[low[i] : high[i]].tolist():
                places.setdefault(number, set()).add((at - before, at))
        found = {self.names[number]: of_template for number, of_template in places.items()}
        return {name: _places(of_template) for name, of_template in found.items() if self.named(name, plain)}


def _places(hits: set[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Hits whose diagonals lie close together, taken as one place."""
    groups: list[list[tuple[int, int]]] = []
    for hit in sorted(hits):
        if not groups or hit[0] - groups[-1][0][0] > BAND // 2:
            groups.append([])
        groups[-1].append(hit)
    groups.sort(key=len, reverse=True)
    return [(g[0][0], min(word for _, word in g), max(word for _, word in g)) for g in groups]


def align(template: list[str], words: list[str], *begins: int, band: int = BAND) -> tuple[int, int, int]:
    """(matched words, first, last) of the best alignment within ``band`` of the diagonals from ``begins``.

    A longest common subsequence, built from the equal words only: of all
    subsequences of one length, the one that ends first is kept. Stray words at
    either end, which any text shares, are left out.
    """
    places: dict[str, list[int]] = {}
    for j in range(max(min(begins) - band, 0), min(max(begins) + len(template) + band, len(words))):
        places.setdefault(words[j], []).append(j)
    bands: list[list[int]] = []
    for begin in sorted(begins):
        if bands and begin - band <= bands[-1][1] + 1:
            bands[-1][1] = begin + band
        else:
            bands.append([begin - band, begin + band])

    def near(i: int) -> list[int]:
        at = places.get(template[i], [])
        return [j for low, high in bands for j in at[bisect_left(at, i + low) : bisect_right(at, i + high)]]

    ends: list[int] = []
    chains: list[tuple] = []
    for i in range(len(template)):
        for j in reversed(near(i)):
            k = bisect_left(ends, j)
            ends[k : k + 1] = [j]
            chains[k : k + 1] = [(i, chains[k - 1] if k else None)]
    if not ends:
        return 0, 0, 0
    matched, chain = [ends[-1]], chains[-1][1]
    while chain:  # from the end, the latest equal word keeps the notice together
        i, chain = chain
        matched.append(max(j for j in near(i) if j < matched[-1]))
    return _without_strays(matched[::-1], min(band, len(template) // 2))


def _without_strays(matched: list[int], widest: int) -> tuple[int, int, int]:
    """The stretch whose matches most outweigh its gaps; gaps count half, and up to ``widest`` words."""
    best, score, start, kept = 0.0, 0.0, 0, (0, 0, 0)
    for k, j in enumerate(matched):
        score -= min(j - matched[k - 1] - 1, widest) / 2 if k else 0
        if score <= 0:
            score, start = 0.0, k
        score += 1
        if score > best:
            best, kept = score, (k - start + 1, matched[start], j)
    return kept


def _gap(a: tuple[int, int, int], b: tuple[int, int, int]) -> int:
    """Words between two alignments; less than 1 where they touch or overlap."""
    return max(a[1] - b[2], b[1] - a[2])


def _notices(
    template: list[str], words: list[str], places: list[tuple[int, int, int]], least: float
) -> list[tuple[int, int, int]]:
    """Alignments of one template; parts that follow each other in template and text become one.

    Text put into a notice may be as long as the notice itself. Parts that
    cannot come to ``least`` matched words together are not joined.
    """
    parts: list[tuple[tuple[int, int, int], int]] = []
    for begin, low, high in places:
        if not any(first <= low and high <= last for (_, first, last), _ in parts):
            parts.append((align(template, words, begin), begin))
    parts.sort(reverse=True)
    found = []
    while parts and sum(part[0] for part, _ in parts) >= least:
        (whole, begin), *parts = parts
        begins = [begin]
        nearest = sorted(parts, key=lambda p, seed=whole: _gap(p[0], seed))
        for part, begin in nearest if whole[0] < len(template) else ():
            if _gap(part, whole) > len(template) or whole[1] <= part[1] and part[2] <= whole[2]:
                continue
            both = align(template, words, *begins, begin)
            # Two copies of a notice match the same words of the template, two parts of it do not.
            if both[0] > max(whole[0], part[0]) and both[0] >= SHARED * (whole[0] + part[0]):
                whole = both
                begins.append(begin)
        found.append(whole)
        parts = [p for p in parts if p[0][1] < whole[1] or p[0][2] > whole[2]]
    return found


def find_licenses(text: str, index: TemplateIndex, min_coverage: float = MIN_COVERAGE) -> list[tuple]:
    """(template, coverage, start, end) of the notices in a text; of overlapping ones the fullest stays."""
    candidates = index.candidates(text)
    if not candidates:
        return []
    spans = [m.span() for m in _WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spans]
    counts = Counter(words)
    found = []
    for name, places in candidates.items():
        template = index.words[name]
        least = min_coverage * len(template)
        # No alignment matches more words than text and template have in common.
        if len(words) < least or sum(min(n, counts[word]) for word, n in index.counts[name].items()) < least:
            continue
        for n, first, last in _notices(template, words, places, least):
            coverage = n / len(template)
            if coverage >= min_coverage and index.named(name, " ".join(words[first : last + 1])):
                found.append((-n, -coverage, name, spans[first][0], spans[last][1]))
    chosen: list[tuple] = []
    for n, coverage, name, start, end in sorted(found):
        if all(end <= c[2] or start >= c[3] for c in chosen):
            chosen.append((name, -coverage, start, end))
    return sorted(chosen, key=lambda c: c[2])


def scan_licenses(
    docs: DataFrame, templates: dict[str, str] = TEMPLATES, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """One row per notice found: ``doc_id``, ``license``, ``coverage`` and its character span.

    Whole texts are read; null and empty texts hold no notice. Repeated rows are
    each reported; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates)
        for batch in batches:
            rows = [
                (doc_id, *found)
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                for found in find_licenses(text.as_py() or "", index, min_coverage)
            ]
            types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, types)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "license", "coverage", "start", "end"])

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"),
        scan,
        "doc_id long, license string, coverage double, start long, end long",
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the whole ``documents`` table."""
    return scan_licenses(read(spark, folder, "documents"))
