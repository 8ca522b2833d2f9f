"""Licence scan: exact licence names and short notices with typing errors.

Names such as "mit license" are found wherever their words stand in a row.

Notices are short fixed sentences that people copy with small changes.  A notice may differ in a
few characters.  It is split into one more piece than errors are allowed, so at least one piece
must occur unchanged.  One Aho-Corasick pass over the text finds those pieces, and only around
them the ``regex`` library matches the whole notice within the allowed number of edits.

Both searches read the text as lower-case words with single spaces (runs of ASCII letters and
digits and of all non-ASCII characters).  NULL and empty texts contain nothing.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteward.llm.common import map_slices, plain_words, read_documents, text_bytes

# Words of each name, and the label that it stands for.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Short notices as plain words, with their labels.
NOTICES = (
    ("licensed under the gnu general public license", "gpl"),
    ("under the terms of the gnu general public license", "gpl"),
    ("under the terms of the gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("licensed under the apache license version 2 0", "apache"),
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    ("redistribution and use in source and binary forms with or without modification", "bsd"),
    ("permission to use copy modify and or distribute this software for any purpose", "isc"),
    ("subject to the terms of the mozilla public license", "mpl"),
    ("licensed under a creative commons attribution", "cc-by"),
    ("licensed under the creative commons attribution sharealike", "cc-by-sa"),
    ("dedicated to the public domain", "public-domain"),
    ("all rights reserved", "reserved"),
)
# One edit for so many characters of a notice.
CHARACTERS_PER_ERROR = 10
# Length of text, in notices, that is searched for the best match at a time.
NOTICES_AT_ONCE = 16

_FOUND = "doc_id {}, n_words bigint, names array<struct<label:string,start:bigint>>, " \
         "notices array<struct<label:string,start:bigint,end:bigint,errors:int>>"
_NAME = re.compile(b"(?<= )(?:" + b"|".join(n.encode() for n in NAMES) + b")(?= )")
_NAME_BYTES = {name.encode(): label for name, label in NAMES.items()}


def pieces(notice: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` parts of almost equal length that cover the notice, with their places."""
    cuts = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]


@cache
def _searcher() -> tuple[ahocorasick.Automaton, list]:
    """An automaton from pieces to (notice, place), and each notice's label, length, errors and matcher."""
    places: dict[str, list] = {}
    notices = []
    for n, (notice, label) in enumerate(NOTICES):
        errors = len(notice) // CHARACTERS_PER_ERROR
        for at, piece in pieces(notice, errors):
            places.setdefault(piece, []).append((n, at))
        fuzzy = regex.compile(f"(?b)(?:{regex.escape(notice, literal_spaces=True)}){{e<={errors}}}")
        notices.append((label, len(notice), errors, fuzzy))
    automaton = ahocorasick.Automaton()
    for piece, where in places.items():
        automaton.add_word(piece, (len(piece), where))
    automaton.make_automaton()
    return automaton, notices


def _best_matches(fuzzy: regex.Pattern, least: int, text: str, start: int, end: int) -> list[regex.Match]:
    """All matches between two places: the best one, and then those before and after it."""
    found, parts = [], [(start, end)]
    while parts:
        start, end = parts.pop()
        if end - start >= least and (m := fuzzy.search(text, start, end)):
            found.append(m)
            parts += [(start, m.start()), (m.end(), end)]
    return found


def _matches(fuzzy: regex.Pattern, least: int, most: int, text: str, start: int, end: int) -> list[regex.Match]:
    """All matches between two places; ``least`` and ``most`` are the lengths that a match can have.

    A long stretch is searched in overlapping parts, so that many notices in a row take no more time each.  A match
    that ends where the next part may know a better one is left to that part.
    """
    found = []
    while end - start > NOTICES_AT_ONCE * most:
        certain = start + (NOTICES_AT_ONCE - 1) * most
        sure = [m for m in _best_matches(fuzzy, least, text, start, certain + most) if m.end() <= certain]
        found += sure
        start = max([certain - most, *(m.end() for m in sure)])
    return found + _best_matches(fuzzy, least, text, start, end)


def fuzzy_notices(spaced: str) -> list[tuple[int, int, str, int]]:
    """(start, end, label, errors) of every notice in a text of plain words with single spaces."""
    automaton, notices = _searcher()
    windows: dict[int, list[list[int]]] = {}
    for last, (length, where) in automaton.iter(spaced):
        for n, at in where:
            _, size, errors, _ = notices[n]
            start = last + 1 - length - at - errors
            start, end = max(0, start), start + size + 2 * errors
            around = windows.setdefault(n, [])
            if around and start <= around[-1][1]:
                around[-1][1] = max(end, around[-1][1])
            else:
                around.append([start, end])
    found = []
    for n, around in windows.items():
        label, size, errors, fuzzy = notices[n]
        for start, end in around:
            for m in _matches(fuzzy, size - errors, size + errors, spaced, start, end):
                found.append((m.start(), m.end(), label, sum(m.fuzzy_counts)))
    return sorted(found)


def _spaces_before(characters: np.ndarray, places: list[int]) -> list[int]:
    """How many spaces stand before each place of a text."""
    return np.searchsorted(np.flatnonzero(characters == 32), places).tolist() if places else []


def _scan(batch: pa.RecordBatch) -> pa.RecordBatch:
    counts, names, notices = [], [], []
    for value in batch.column(1):
        words = plain_words(value.as_py())
        spaced = b" ".join([b"", *words, b""])
        counts.append(len(words))
        named = list(_NAME.finditer(spaced)) if any(name in spaced for name in _NAME_BYTES) else []
        before = _spaces_before(np.frombuffer(spaced, np.uint8), [m.start() for m in named])
        names.append([{"label": _NAME_BYTES[m[0]], "start": n - 1} for m, n in zip(named, before)])
        text = spaced.decode()
        fuzzy = fuzzy_notices(text)
        places = [place for start, end, _, _ in fuzzy for place in (start + 1, end)]
        before = _spaces_before(np.frombuffer(text.encode("utf-32-le"), np.uint32), places) if fuzzy else []
        notices.append([
            {"label": label, "start": first - 1, "end": last, "errors": errors}
            for (_, _, label, errors), first, last in zip(fuzzy, before[::2], before[1::2])
        ])
    name = pa.struct([("label", pa.string()), ("start", pa.int64())])
    notice = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("errors", pa.int32())])
    return pa.RecordBatch.from_arrays(
        [batch.column(0), pa.array(counts, pa.int64()), pa.array(names, pa.list_(name)),
         pa.array(notices, pa.list_(notice))],
        ["doc_id", "n_words", "names", "notices"],
    )


def find_licenses(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, names, notices): names by their first word, notices as word spans with their edits.

    Words count from 0, and ends are exclusive.
    """
    rows = documents.select("doc_id", text_bytes().alias("text"))
    return map_slices(rows, _scan, _FOUND.format(documents.schema["doc_id"].dataType.simpleString()))


def licenses_per_document(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels and places for every document, with a score for how exact the best match is."""
    starts = F.col("names.start")
    joined = "array_join(array_sort(array_distinct({})), ',')"
    sizes = "filter(notices, n -> n.errors = 0)"
    best = f"CASE WHEN size(names) + size({sizes}) > 0 THEN 1D WHEN size(notices) > 0 THEN " \
           "1D / (1 + array_min(notices.errors)) ELSE 0D END"
    return find_licenses(read_documents(spark, root)).select(
        "doc_id",
        "n_words",
        F.size("names").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.expr(joined.format("names.label")).alias("base_labels"),
        F.expr(joined.format("concat(names.label, notices.label)")).alias("labels"),
        F.expr(best).alias("score"),
        F.expr("concat_ws(',', transform(notices, n -> concat_ws(':', n.label, n.start, n.end, n.errors)))").alias(
            "notice_spans"
        ),
    )
