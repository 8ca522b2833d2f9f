"""Personal data: finding it by pattern, and the terms that give it away by co-occurrence.

Pattern findings are e-mail addresses, IPv4 addresses, payment card numbers that pass the Luhn
check, and international phone numbers.

Removing an address doesn't help if a rare word in the same text identifies the same person.  The
second step therefore estimates from the whole corpus how much each word reveals a value that it
shares a text with.  For a protected value e and a word t, the pointwise mutual information
log(p(e, t) / (p(e) p(t))) is compared with the information content -log p(e) of the value itself.
A ratio of 1 means that the word always points to that value.  Words at or above ``remove_at`` are to
be removed, and words at or above ``generalise_at`` to be replaced by their class, wherever they stand
in any text.

Values, words and pairs are all counted in distinct texts, so copies of a text change nothing.  Few
texts are weak evidence: p(e | t) is estimated as if ``PRIOR_TEXTS`` more texts had the word, with the
value as frequent in them as everywhere.  It must reach ``LEAST_CHANCE`` too: the ratio alone would mark ever more
ordinary words as the corpus grows, because each value becomes rarer.

Everything runs as DataFrame expressions.  Spans are in code points, with the end exclusive.  NULL
and empty texts have none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteward.llm.common import read_documents, settled

KINDS = ("email", "ip", "card", "phone")
PRIOR_TEXTS = 0.5
# A word must share at least this part of its texts with a value to reveal it, however rare the value is.
LEAST_CHANCE = 1 / 3
GENERALISE_AT = 0.8
REMOVE_AT = 0.95
# Tables of up to so many small rows are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
# Words and gaps of a text whose places are added up at a time.
_PART = 64

_PATTERNS = {
    # A run is tried from its start, or from where the last address ended; a later start can't succeed.
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DIGITS = "regexp_replace(x.m, '[^0-9]', '')"
_VALID = {
    "email": "true",
    "ip": f"x.m rlike '^{_BYTE}(?:[.]{_BYTE}){{3}}$'",
    "card": f"length({_DIGITS}) BETWEEN 13 AND 19 AND luhn_check({_DIGITS})",
    "phone": f"length({_DIGITS}) BETWEEN 9 AND 15",
}
_SPAN = "struct<kind:string,start:bigint,end:bigint,value:string>"
_NONE = f"CAST(array() AS array<{_SPAN}>)"
# Marks belong to words, since a capital letter can become a small one and a mark.
_LETTER = r"[\p{L}\p{N}\p{M}]"
_WORD_GAPS = r"[^\p{L}\p{N}\p{M}]+"
_WORD = "struct<start:bigint,end:bigint,value:string>"


def _matches(text: str, pattern: str) -> str:
    """SQL for the matches ``m`` of ``pattern``, each with the text before it (``gap``); the last one is NULL."""
    return f"""zip_with(regexp_extract_all({text}, r'{pattern}', 0), split({text}, r'{pattern}', -1),
            (m, gap) -> named_struct('m', m, 'gap', gap))"""


def _places(text: str, pattern: str, item: str, keep: str, fields: str) -> str:
    """SQL for the matches of ``pattern`` in ``text`` that pass ``keep``, as ``item`` structs with ``fields``.

    The places follow from the lengths of the matches and of the text between them.  They are added up in parts, so
    that twice the matches take twice the time.
    """
    pairs = _matches(text, pattern)
    length = "length(x.gap) + coalesce(length(x.m), 0)"
    return f"""flatten(transform(
        aggregate(
            transform(array({pairs}), all -> transform(sequence(0, (size(all) - 1) DIV {_PART}),
                i -> slice(all, i * {_PART} + 1, {_PART})))[0],
            named_struct('at', 0L, 'parts', CAST(array() AS array<struct<at:bigint,pairs:array<struct<m:string,gap:string>>>>)),
            (acc, p) -> named_struct('at', acc.at + aggregate(p, 0L, (n, x) -> n + {length}),
                'parts', concat(acc.parts, array(named_struct('at', acc.at, 'pairs', p)))),
            acc -> acc.parts),
        part -> aggregate(part.pairs, named_struct('at', part.at, 'found', CAST(array() AS array<{item}>)),
            (acc, x) -> named_struct(
                'at', acc.at + {length},
                'found', IF(x.m IS NOT NULL AND ({keep}), concat(acc.found, array(named_struct({fields},
                    'start', acc.at + length(x.gap), 'end', acc.at + length(x.gap) + length(x.m), 'value', x.m))),
                    acc.found)),
            acc -> acc.found)))"""


def _spans(kind: str) -> Column:
    """The valid matches of one kind in the column ``body``."""
    found = _places("body", _PATTERNS[kind], _SPAN, _VALID[kind], f"'kind', '{kind}'")
    return F.expr(f"CASE WHEN body rlike r'{_HINTS[kind]}' THEN {found} ELSE {_NONE} END")


def _blanked(kind: str, text: str) -> Column:
    """``text`` with spaces in place of its valid matches of one kind."""
    blank = f"IF({_VALID[kind]}, repeat(' ', length(x.m)), x.m)"
    joined = f"array_join(transform({_matches(text, _PATTERNS[kind])}, x -> concat(x.gap, IF(x.m IS NULL, '', {blank}))), '')"
    return F.expr(f"IF(size({kind}) = 0, {text}, {joined})")


def _joinable(frame: DataFrame, array: str | None = None) -> DataFrame:
    """A stored table of small rows, to be broadcast if it is short enough; each element of ``array`` counts as a row."""
    rows = F.count(F.lit(1)) if array is None else F.coalesce(F.sum(1 + F.size(array)), F.lit(0))
    return F.broadcast(frame) if frame.agg(rows).first()[0] <= BROADCAST_ROWS else frame


def _scanned(documents: DataFrame) -> DataFrame:
    """Every document with a key of its own, its findings, and its text with spaces in their place (``rest``)."""
    body = documents.select("doc_id", "text", F.coalesce("text", F.lit("")).alias("body"))
    found = body.select("doc_id", "text", "body", *(_spans(kind).alias(kind) for kind in KINDS))
    found = found.withColumn("rest", F.col("text"))
    for kind in KINDS:
        found = found.withColumn("rest", _blanked(kind, "rest"))
    return settled(
        found.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_key"), *KINDS, "rest"),
        "scanned-texts",
    )


def _distinct_texts(scanned: DataFrame) -> DataFrame:
    """One row of each text."""
    repeated = settled(
        scanned.groupBy("text_key").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first")).where("n > 1")
        .select(F.col("text_key").alias("_key"), "first"),
        "repeated-texts",
    )
    joined = scanned.where("rest IS NOT NULL").join(_joinable(repeated), F.col("text_key") == F.col("_key"), "left")
    return joined.where("first IS NULL OR row = first").drop("_key", "first")


def _value_groups(texts: DataFrame) -> DataFrame:
    """(row, groups): the protected values of each text, with how many texts have them (``of_value``).

    Values that stand in exactly the same texts are equally revealed by any word and form one group.
    """
    found = F.expr(f"array_distinct(transform(concat({', '.join(KINDS)}), s -> xxhash64(s.kind, lower(s.value))))")
    values = settled(texts.select("row", F.explode(found).alias("value")), "values-of-texts")
    same = values.groupBy("value").agg(
        F.count(F.lit(1)).alias("of_value"), F.expr("bit_xor(xxhash64(row))").alias("rows_a"),
        F.expr("bit_xor(xxhash64(row, 1))").alias("rows_b"),
    )
    same = settled(same.select("value", "of_value", F.xxhash64("of_value", "rows_a", "rows_b").alias("id")), "value-groups")
    return settled(
        values.join(_joinable(same), "value").groupBy("row").agg(F.collect_set(F.struct("id", "of_value")).alias("groups")),
        "groups-of-texts",
    )


def _distinct_words() -> Column:
    """Each word of ``rest`` once, in lower case, and an empty one."""
    return F.explode(F.array_distinct(F.split(F.lower("rest"), _WORD_GAPS, -1))).alias("term")


def revealing_terms(scanned: DataFrame, generalise_at: float = GENERALISE_AT) -> DataFrame:
    """(term, disclosure) for the words whose ratio to some value reaches ``generalise_at``."""
    texts = _distinct_texts(scanned)
    words = _distinct_words()
    uses = texts.select(words).groupBy("term").agg(F.count(F.lit(1)).alias("of_term"))
    together = (
        texts.select("row", "rest").join(_joinable(_value_groups(texts), "groups"), "row").select("groups", words)
        .select("term", F.explode("groups").alias("g")).where("term != ''")
        .groupBy("term", "g").agg(F.count(F.lit(1)).alias("together"))
    )
    n = float(max(2, texts.count()))
    of_value = F.least("g.of_value", F.lit(n - 1))
    likely = (F.col("together") + PRIOR_TEXTS * of_value / n) / (F.col("of_term") + PRIOR_TEXTS)
    return (
        together.join(uses, "term").where(likely >= LEAST_CHANCE)
        .select("term", (1 + F.log(likely) / F.log(n / of_value)).alias("disclosure"))
        .groupBy("term").agg(F.max("disclosure").alias("disclosure"))
        .where(F.col("disclosure") >= generalise_at)
    )


def _words(texts: DataFrame) -> DataFrame:
    """(row, start, end, value): every word of each text with its place.

    Places are added up in parts, so that the work grows with the length of a text and not with its square.
    """
    cut = f"transform(sequence(0, (size(tokens) - 1) DIV {_PART}), i -> slice(tokens, i * {_PART} + 1, {_PART}))"
    parts = """aggregate(parts, named_struct('at', 0L, 'all', CAST(array() AS array<struct<at:bigint,tokens:array<string>>>)),
        (acc, p) -> named_struct('at', acc.at + length(array_join(p, '')),
            'all', concat(acc.all, array(named_struct('at', acc.at, 'tokens', p)))), acc -> acc.all)"""
    words = f"""aggregate(p.tokens, named_struct('at', p.at, 'all', CAST(array() AS array<{_WORD}>)),
        (acc, w) -> named_struct('at', acc.at + length(w), 'all', IF(w rlike r'^{_LETTER}', concat(acc.all,
            array(named_struct('start', acc.at, 'end', acc.at + length(w), 'value', w))), acc.all)), acc -> acc.all)"""
    return (
        texts.where("rest != ''")
        .select("row", F.expr(f"regexp_extract_all(rest, r'{_LETTER}+|{_WORD_GAPS}', 0)").alias("tokens"))
        .select("row", F.expr(cut).alias("parts"))
        .select("row", F.explode(F.expr(parts)).alias("p"))
        .select("row", F.explode(F.expr(words)).alias("w"))
        .select("row", "w.*")
    )


def _term_spans(scanned: DataFrame, generalise_at: float = GENERALISE_AT, remove_at: float = REMOVE_AT) -> DataFrame:
    """(row, terms): spans of the revealing words in every text, as ``generalise`` or ``remove``."""
    revealing = settled(revealing_terms(scanned, generalise_at), "revealing-terms")
    kind = F.when(F.col("disclosure") >= remove_at, "remove").otherwise("generalise")
    # Finding places costs far more than finding words, so only texts with a revealing word are gone through.
    holding = scanned.select("row", _distinct_words()).join(_joinable(revealing), "term", "left_semi").select("row").distinct()
    texts = scanned.join(_joinable(settled(holding, "revealing-texts")), "row", "left_semi")
    return (
        _words(texts).withColumn("term", F.lower("value")).join(_joinable(revealing), "term")
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(kind.alias("kind"), "start", "end", "term"))).alias("terms"))
        .select("row", F.expr(f"CAST(transform(terms, t -> named_struct('kind', t.kind, 'start', t.start, "
                              f"'end', t.end, 'value', t.term)) AS array<{_SPAN}>)").alias("terms"))
    )


def term_findings(documents: DataFrame, generalise_at: float = GENERALISE_AT, remove_at: float = REMOVE_AT) -> DataFrame:
    """(doc_id, terms): spans of revealing words for the documents that have some."""
    scanned = _scanned(documents)
    return scanned.select("row", "doc_id").join(_term_spans(scanned, generalise_at, remove_at), "row").drop("row")


def sanitised(documents: DataFrame, **limits) -> DataFrame:
    """(doc_id, text) with findings replaced by their kind, and revealing words generalised or removed.

    A generalised word becomes ``<number>``, ``<name>`` if it starts with a capital, or ``<word>``.
    """
    scanned = _scanned(documents)
    spans = "array_sort(concat({}, coalesce(terms, {})), (a, b) -> CAST(a.start - b.start AS INT))"
    found = scanned.withColumnRenamed("rest", "body").join(_term_spans(scanned, **limits), "row", "left")
    cut = "substring(body, CAST({0} AS INT) + 1, CAST({1} - {0} AS INT))"
    word = cut.format("s.start", "s.end")
    rebuilt = f"""aggregate(all_spans, named_struct('at', 0L, 'out', ''),
        (acc, s) -> IF(s.start < acc.at, named_struct('at', greatest(acc.at, s.end), 'out', acc.out),
            named_struct('at', s.end, 'out', concat(acc.out, {cut.format("acc.at", "s.start")},
                CASE s.kind WHEN 'remove' THEN '' WHEN 'generalise' THEN
                    CASE WHEN {word} rlike '^[0-9]+$' THEN '<number>'
                         WHEN {word} rlike '^\\\\p{{Lu}}' THEN '<name>' ELSE '<word>' END
                ELSE concat('<', s.kind, '>') END))),
        acc -> concat(acc.out, substring(body, CAST(acc.at AS INT) + 1)))"""
    return found.withColumn("all_spans", F.expr(spans.format(", ".join(KINDS), _NONE))).select(
        "doc_id", F.expr(f"CASE WHEN body IS NULL OR size(all_spans) = 0 THEN body ELSE {rebuilt} END").alias("text")
    )


def personal_data_per_document(spark: SparkSession, root: str) -> DataFrame:
    """Counts, spans and a digest of the pattern findings for every document."""
    scanned = _scanned(read_documents(spark, root))
    found = scanned.drop("rest").join(_term_spans(scanned), "row", "left")
    listed = "concat_ws(',', transform(concat({}), s -> concat_ws(':', s.kind, s.start, s.end)))"
    base = ", ".join(KINDS)
    return found.select(
        "doc_id",
        *(F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(F.expr(listed.format(base)), 256).alias("base_sha256"),
        F.expr(listed.format(f"{base}, coalesce(terms, {_NONE})")).alias("spans"),
    )
