"""License notices found by an exact set-similarity join with notice templates.

The words of the templates are put in one global order, rarest in the corpus first.
A passage can hold enough of a template only if it holds one of the template's few
rarest words (prefix filter), so only the text around those is read. It must have
enough different words (length filter); while the two are compared in that order, the
comparison ends as soon as the words still to come cannot make up for those missed
(positional filter).

In what remains, a window of ``2 n`` words for a template of ``n`` moves on word by word,
so a notice is found wherever it starts, however lines wrap and with words put in.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections import Counter, deque
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notices by which works name their license, as their publishers word them.
NOTICES = {
    "apache-2": ["Licensed under the Apache License, Version 2.0"],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met"
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "gpl-3": [
        "licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version",
    ],
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "mpl-2": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}

#: Lower-case letters, digits and bytes of other scripts form words; all other ASCII parts them.
_PARTING = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))

FOUND = "array<struct<label:string,start:long,end:long,containment:double>>"


def words(text: str | None) -> list[bytes]:
    """The text's words, A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_PARTING).split()


def phrase_places(text_words: Sequence[bytes], phrase: Sequence[bytes]) -> list[int]:
    """Every place, counted in words from 0, where the phrase's words stand one after another."""
    places, at = [], -1
    while True:
        try:
            at = text_words.index(phrase[0], at + 1)
        except ValueError:
            return places
        if list(text_words[at : at + len(phrase)]) == list(phrase):
            places.append(at)


class _Template:
    def __init__(self, label: str, notice: str, share: float, frequency: Mapping[bytes, int]):
        own = words(notice)
        self.label, self.length = label, len(own)
        self.order = sorted(set(own), key=lambda w: (frequency.get(w, 0), w))
        self.needed = math.ceil(share * len(self.order) - 1e-9)
        self.prefix = self.order[: len(self.order) - self.needed + 1]

    def may_be_in(self, block: set[bytes]) -> bool:
        """Whether the block has enough of the template's words."""
        if len(block) < self.needed:
            return False
        missed = 0
        for word in self.order:
            missed += word not in block
            if missed > len(self.order) - self.needed:
                return False
        return True

    def passages(self, text_words: Sequence[bytes], places: Sequence[int]) -> Iterator[tuple[int, int, int]]:
        """``(words held, first, last)`` for every last word of a passage that holds enough.

        ``places`` are those of the prefix words, in text order. Of the passages with one
        last word, the shortest that holds the most is given.
        """
        reach, own, done = 2 * self.length, set(self.order), 0
        while done < len(places):
            start = max(0, places[done] - reach + 1)
            while done + 1 < len(places) and places[done + 1] - places[done] < 2 * reach:
                done += 1
            end = min(len(text_words), places[done] + reach)
            done += 1
            if not self.may_be_in(set(text_words[start:end])):
                continue
            inside: deque[int] = deque()
            held: Counter[bytes] = Counter()
            for at in range(start, end):
                if text_words[at] not in own:
                    continue
                inside.append(at)
                held[text_words[at]] += 1
                while inside[0] <= at - reach or held[text_words[inside[0]]] > 1:
                    gone = text_words[inside.popleft()]
                    held[gone] -= 1
                    if not held[gone]:
                        del held[gone]
                if len(held) >= self.needed:
                    yield len(held), inside[0], at


def _notices_in(text_words: list[bytes], by_word: Mapping[bytes, list[_Template]]) -> list[dict]:
    places: dict[_Template, list[int]] = {}
    for at, word in enumerate(text_words):
        for template in by_word.get(word, ()):
            places.setdefault(template, []).append(at)
    found = []
    for template, own_places in places.items():
        # The fullest passages first, then the shortest; those that overlap one of them are the same notice.
        taken: list[tuple[int, int]] = []
        for held, start, end in sorted(template.passages(text_words, own_places), key=lambda p: (-p[0], p[2] - p[1], p[1])):
            i = bisect(taken, (start, end))
            if (i and taken[i - 1][1] >= start) or (i < len(taken) and taken[i][0] <= end):
                continue
            taken.insert(i, (start, end))
            found.append({"label": template.label, "start": start, "end": end, "containment": held / len(template.order)})
    return found


def _word_frequency(docs: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """Number of documents that hold each of the templates' words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(vocabulary.intersection(words(text.as_py())))
        yield pa.RecordBatch.from_pydict({"word": [*seen], "n": pa.array([*seen.values()], pa.int64())})

    counted = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in counted.collect()}  # a row for each word of the templates at most


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str],
    notices: Mapping[str, Sequence[str]] = NOTICES,
    min_containment: float = 0.9,
) -> DataFrame:
    """``[doc_id, n_words, places, notices]``, one row per document.

    ``places`` lists where the words of a phrase (phrase: label) stand one after
    another; ``notices`` the passages, up to twice as long as a template, that hold at least
    ``min_containment`` of its different words; of overlapping ones the fullest. Both give label, first and last word (from 0) and
    containment, in text order. Null and empty texts have no words; other columns are
    ignored; an empty table gives an empty result.
    """
    vocabulary = frozenset(w for texts in notices.values() for t in texts for w in words(t))
    frequency = _word_frequency(docs, vocabulary)
    wanted = [(label, words(phrase)) for phrase, label in phrases.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_word: dict[bytes, list[_Template]] = {}
        for template in (_Template(k, t, min_containment, frequency) for k, texts in notices.items() for t in texts):
            for word in template.prefix:
                by_word.setdefault(word, []).append(template)
        starts = {phrase[0] for _, phrase in wanted}
        signs = starts | by_word.keys()
        kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("containment", pa.float64())]))
        for batch in batches:
            counts, places, blocks = [], [], []
            for text in batch["text"]:
                own = words(text.as_py())
                counts.append(len(own))
                places.append([])
                blocks.append([])
                if signs.isdisjoint(own):
                    continue
                for label, phrase in wanted:
                    last = len(phrase) - 1
                    places[-1] += [
                        {"label": label, "start": p, "end": p + last, "containment": 1.0} for p in phrase_places(own, phrase)
                    ]
                places[-1].sort(key=lambda p: (p["start"], p["label"]))
                blocks[-1] = sorted(_notices_in(own, by_word), key=lambda p: (p["start"], p["label"]))
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(places, kind), pa.array(blocks, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "places", "notices"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, n_words long, places {FOUND}, notices {FOUND}")
