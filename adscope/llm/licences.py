"""Finding licence notices in texts, also where their wording was changed."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.llm.licence_templates import TEMPLATES
from adscope.llm.storage import corpus_table

MIN_COVERAGE = 0.8
# A notice shares a selected hash with its template if they have this many
# words in a row in common: GRAM + WINDOW - 1.
GRAM, WINDOW = 3, 3
# Templates with fewer words than SHORT are found by any two words in a row, as
# a single changed word may leave no more.
SHORT = 12
# Words that may be missing or added in a row between matches.
BAND = 8

_WORD = re.compile(r"[^\W_]+")
_NONE = np.iinfo(np.int64).max


def winnow(ids: np.ndarray, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Selected hashes of a word sequence and the places where they start.

    Every run of ``gram`` words is hashed, and of each ``window`` hashes in a row
    the smallest is selected.  Runs with an unknown word (id zero) are in no
    template and are not selected.
    """
    if len(ids) < gram:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = np.lib.stride_tricks.sliding_window_view(ids, gram)
    code = np.zeros(len(grams), np.uint64)
    for k in range(gram):
        code = (code ^ grams[:, k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
    hashes = np.where((grams == 0).any(axis=1), _NONE, (code >> np.uint64(1)).astype(np.int64))
    window = min(window, len(hashes))
    first = np.lib.stride_tricks.sliding_window_view(hashes, window).argmin(axis=1) + np.arange(len(hashes) - window + 1)
    places = np.unique(first)
    places = places[hashes[places] != _NONE]
    return hashes[places], places


class TemplateIndex:
    """Templates as word ids, with an inverted index of their selected hashes."""

    def __init__(self, templates: dict[str, list[str]]):
        self.words: dict[str, int] = {}
        self.templates: list[tuple[str, np.ndarray]] = []
        # Words in each template that tell licences and their versions apart:
        # those of the licence's name, and all numbers.
        self.telling: list[set[int]] = []
        postings: list[tuple[int, int, int]] = []
        for name, texts in templates.items():
            for text in texts:
                ids = [self.words.setdefault(w, len(self.words) + 1) for w in _WORD.findall(text.lower())]
                number = len(self.templates)
                self.templates.append((name, np.array(ids)))
                named = set(_WORD.findall(name.lower()))
                self.telling.append({self.words[w] for w in _WORD.findall(text.lower()) if w.isdigit() or w in named})
                runs = (2, 1) if len(ids) < SHORT else (GRAM, WINDOW)
                postings += [(int(h), number, int(at)) for h, at in zip(*winnow(np.array(ids), *runs))]
        self.hashes = np.array(sorted({p[0] for p in postings}), np.int64)
        self.postings: dict[int, list[tuple[int, int]]] = {}
        for h, number, at in postings:
            self.postings.setdefault(h, []).append((number, at))

    def candidates(self, ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """Templates with the places where they would start in the text.

        Starts at most BAND words apart are one candidate.
        """
        hashes, places = (np.concatenate(both) for both in zip(winnow(ids), winnow(ids, 2, 1)))
        known = np.isin(hashes, self.hashes)
        starts = sorted({
            (number, int(place) - at)
            for h, place in zip(hashes[known].tolist(), places[known])
            for number, at in self.postings[h]
        })
        last = None
        for number, start in starts:
            if last is None or last[0] != number or start - last[1] > BAND:
                yield number, start
                last = (number, start)


def align(template: np.ndarray, ids: np.ndarray, start: int) -> tuple[int, int, int]:
    """Most template words in order within a band around ``start``.

    Returns the number of matched words and the places of the first and the
    last match; of equally good alignments, the shortest.
    """
    low = max(0, start - BAND)
    part = ids[low : max(0, start + len(template) + 2 * BAND)].tolist()
    # Best alignment that ends at or before each place: matches, -length, first, last.
    best = [(0, 0, -1, -1)] * (len(part) + 1)
    for t, word in enumerate(template.tolist()):
        row = list(best)
        centre = start + t - low
        for j in range(max(0, centre - BAND), min(len(part), centre + 2 * BAND + 1)):
            options = [best[j + 1], row[j]]
            if part[j] == word:
                n, _, first, _ = best[j]
                first = j if first < 0 else first
                options.append((n + 1, first - j, first, j))
            row[j + 1] = max(options)
        for j in range(min(len(part), centre + 2 * BAND + 1), len(part)):
            row[j + 1] = max(row[j + 1], row[j])
        best = row
    matched, _, first, last = best[-1]
    return matched, low + first, low + last


def licence_spans(text: str, index: TemplateIndex, min_coverage: float) -> list[tuple[str, float, int, int]]:
    """Licence notices in a text: name, coverage, start and end in code points.

    Coverage is the share of the template's words that the text has in order.
    The licence's name and all numbers, as far as the template has them, must
    be there, so that no notice is taken for that of another licence or version.
    Where notices overlap, the one with more matched words stands.
    """
    lower = text.lower()
    if len(lower) != len(text):  # places must hold for the text itself
        lower = text
    ids = np.array([index.words.get(w, 0) for w in _WORD.findall(lower)], np.int64)
    known = ids > 0
    if not (known[:-1] & known[1:]).any():
        return []
    found = []
    for number, start in index.candidates(ids):
        name, template = index.templates[number]
        matched, first, last = align(template, ids, start)
        if matched >= min_coverage * len(template) and index.telling[number] <= set(ids[first : last + 1].tolist()):
            found.append((matched, matched / len(template), name, first, last))
    if not found:
        return []
    places = [m.span() for m in _WORD.finditer(lower)]
    taken: list[tuple] = []
    for _, coverage, name, first, last in sorted(found, key=lambda f: (-f[0], -f[1], f[3], f[2])):
        if all(last < a or first > b for *_, a, b in taken):
            taken.append((name, coverage, first, last))
    return [(name, c, places[a][0], places[b][1]) for name, c, a, b in sorted(taken, key=lambda t: t[2])]


def find_licences(
    docs: DataFrame, templates: dict[str, list[str]] | None = None, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """Find licence notices in every whole text.

    Winnowed hashes of the templates form an inverted index, which every task
    holds; hashes that a text shares with it pick candidates, and aligning
    the words within a band decides.  Case and punctuation do not count.

    Returns one row per notice: ``(doc_id, licence, coverage, start, end)``.
    Texts that are null, empty or without a notice give no row, nor does an empty table; repeated rows
    and null ids are kept, other columns are ignored.
    """
    index = TemplateIndex(templates or TEMPLATES)
    names = ["doc_id", "licence", "coverage", "start", "end"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [
                (doc, *span)
                for doc, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist())
                for span in licence_spans(text or "", index, min_coverage)
            ]
            columns = list(zip(*rows)) or [[] for _ in names]
            kinds = [b.schema.field(0).type, pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, licence string, coverage double, start long, end long"
    )


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in all documents, with coverage and place."""
    return find_licences(corpus_table(spark, base_dir, "documents"))
