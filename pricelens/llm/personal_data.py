"""Finding personal data, and the words that give it away.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers.
Taking these out may not be enough: a project name that only ever occurs in
documents with one person's address still points to that person.  How much a word
reveals of a value is the share of the value's information content that the
word carries: their pointwise mutual information over that content, counted
by the documents of the whole corpus.  It is 1 for a word seen nowhere else.  Such a word
points to the person wherever it stands, so all its occurrences are found,
also in documents without the value.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.session import written

KINDS = ("email", "ip", "card", "phone", "term")
MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W_]+")
#: Letters on each side of a value or word that make its surroundings, by which copied passages are told.
REACH = 60
#: Different words counted at once in a task.
COUNTED = 500_000
#: Bits of a filter of words, and of each part that Spark builds.
FILTER_BITS, PART_BITS = 1 << 26, 1 << 15

Span = tuple[int, int, int]


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Around each @ the longest name before it and host after it; no letter is read twice."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in MAIL_NAME:
            start -= 1
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        free = host.end() if host else at + 1
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    doubled = (int(digit) * 2 for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(value - 9 * (value > 9) for value in doubled)) % 10 == 0


def find_personal_data(text: str) -> list[Span]:
    """(start, kind, end) of each value, kinds as numbered in KINDS, sorted."""
    found = [(start, 0, end) for start, end in emails(text)]
    for match in IP.finditer(text):
        if all(len(part) <= 3 and int(part or "0") <= 255 for part in (part.lstrip("0") for part in match[0].split("."))):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        if 11 < match.end() - match.start():
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text):
        if 9 <= sum(letter.isdigit() for letter in match[0]) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def without_values(text: str, spans: list[Span]) -> str:
    """The text with blanks in place of each value."""
    parts, at = [], 0
    for start, _, end in spans:
        parts += [text[at:start], " " * (end - max(at, start))]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def surroundings(plain: str, start: int, end: int) -> int:
    """A hash of the whole words within REACH letters of a place."""
    low, high = start - REACH, end + REACH
    around = [m[0].lower() for m in WORD.finditer(plain, max(0, low - 1), high + 1) if low <= m.start() and m.end() <= high]
    return zlib.crc32(" ".join(around).encode("utf-8", "replace"))


def count_words(text: Column, documents: DataFrame) -> DataFrame:
    """(term, total): how many documents have each word outside values, added up in each task before they move."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.array(list(totals.values()), pa.int64())], ["term", "n"])

        totals: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                text = value.as_py() or ""
                totals.update({word.lower() for word in set(WORD.findall(without_values(text, find_personal_data(text))))})
                if len(totals) > COUNTED:
                    yield table()
                    totals.clear()
        yield table()

    return documents.select(text).mapInArrow(counted, "term string, n long").groupBy("term").agg(F.sum("n").alias("total"))


def word_filter(words: Column, table: DataFrame) -> bytes:
    """A bitmap with the hashes of all words of a column; few other words pass it, and its size is fixed."""
    bit = F.crc32(words.cast("binary")) % FILTER_BITS
    parts = table.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / PART_BITS).alias("part")).agg(F.bitmap_construct_agg(F.col("bit") % PART_BITS).alias("bits"))
    out = bytearray(FILTER_BITS // 8)
    for part, bits in parts.collect():
        out[part * PART_BITS // 8 : (part + 1) * PART_BITS // 8] = bits
    return bytes(out)


def passes(word: str, bits: bytes) -> int:
    bit = zlib.crc32(word.encode("utf-8", "replace")) % FILTER_BITS
    return bits[bit >> 3] >> (bit & 7) & 1


def find_terms(documents: DataFrame, terms: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, terms): where the words of `terms` (term) stand outside values, in all documents that have any.

    Only words that pass a filter leave the documents, one row for each word of a document.
    """
    bits = word_filter(F.col("term"), terms)

    @F.arrow_udf("array<struct<term:string,places:array<struct<start:int,kind:int,end:int>>>>")
    def searched(texts: pa.Array) -> pa.Array:
        rows = []
        for item in texts:
            text = item.as_py() or ""
            plain = without_values(text, find_personal_data(text))
            found: dict[str, list[dict]] = {}
            wanted = {word for word in set(WORD.findall(plain)) if passes(word.lower(), bits)}
            for m in WORD.finditer(plain) if wanted else ():
                if m[0] in wanted:
                    found.setdefault(m[0].lower(), []).append({"start": m.start(), "kind": KINDS.index("term"), "end": m.end()})
            rows.append([{"term": term, "places": places} for term, places in found.items()])
        place = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.list_(pa.struct([("term", pa.string()), ("places", pa.list_(place))])))

    found = documents.select(F.col(id_col).alias("id"), F.explode(searched(F.col(text_col))).alias("w")).select("id", "w.*")
    return found.join(terms, "term", "left_semi").groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("terms"))


def find_meetings(documents: DataFrame, values: DataFrame, words: DataFrame, text_col: str) -> DataFrame:
    """(value, holders, term, total, together, contexts) of the `values` and `words` that have documents in common.

    `values` has (value, holders, most): the documents with it, and the most
    that a word may have to be met.  `words` has (term, total).
    """
    value_bits, word_bits = word_filter(F.col("value"), values), word_filter(F.col("term"), words)

    @F.arrow_udf("struct<values:array<struct<value:string,around:long>>,words:array<struct<term:string,around:long>>>")
    def searched(texts: pa.Array) -> pa.Array:
        rows = []
        for item in texts:
            text = item.as_py() or ""
            spans = find_personal_data(text)
            own: dict[str, tuple[int, int]] = {}
            for start, _, end in spans:
                if passes(value := text[start:end].lower(), value_bits):
                    own.setdefault(value, (start, end))
            plain = without_values(text, spans) if own else ""
            wanted = {word for word in set(WORD.findall(plain)) if not word.isdigit() and passes(word.lower(), word_bits)}
            found: dict[str, tuple[int, int]] = {}
            for m in WORD.finditer(plain) if wanted else ():
                if m[0] in wanted:
                    found.setdefault(m[0].lower(), m.span())
            rows.append({
                "values": [{"value": value, "around": surroundings(plain, *place)} for value, place in own.items()],
                "words": [{"term": term, "around": surroundings(plain, *place)} for term, place in found.items()],
            })
        value = pa.struct([("value", pa.string()), ("around", pa.int64())])
        word = pa.struct([("term", pa.string()), ("around", pa.int64())])
        return pa.array(rows, pa.struct([("values", pa.list_(value)), ("words", pa.list_(word))]))

    found = documents.select(searched(F.col(text_col)).alias("f")).select("f.*").where(F.size("words") > 0)
    found = written(found.withColumn("document", F.monotonically_increasing_id()), "meetings")
    held = found.select("document", F.explode("values").alias("v")).select("document", "v.value", F.col("v.around").alias("value_around"))
    used = found.select("document", F.explode("words").alias("w")).select("document", "w.term", F.col("w.around").alias("term_around"))
    return held.join(values, "value").join(used.join(words, "term"), "document").where("total <= most").groupBy("value", "holders", "term", "total").agg(
        F.countDistinct("document").alias("together"),
        F.greatest(F.countDistinct("value_around"), F.countDistinct("term_around")).alias("contexts"),
    )


def find_spans(
    documents: DataFrame, revealed: float = 0.9, contexts: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id and `spans` of each document: array of (start, kind, end), sorted, in code points, end exclusive.

    Kinds are numbered as in KINDS.  A word is a term if it reveals at least the
    share `revealed` of a value and the two share documents in which one of
    them has `contexts` different surroundings; copied passages count once.
    Every occurrence of a term in any document is a `term` span.  Null and empty texts have no spans.  Every row gives one row.  Rows
    that repeat an id all get the id's term spans.
    """

    @F.arrow_udf("struct<spans:array<struct<start:int,kind:int,end:int>>,values:array<string>>")
    def searched(texts: pa.Array) -> pa.Array:
        rows = []
        for item in texts:
            text = item.as_py() or ""
            spans = find_personal_data(text)
            rows.append({
                "spans": [dict(zip(("start", "kind", "end"), span, strict=True)) for span in spans],
                "values": list({text[start:end].lower() for start, _, end in spans}),
            })
        span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.struct([("spans", pa.list_(span)), ("values", pa.list_(pa.string()))]))

    found = written(documents.select(F.col(id_col).alias("id"), searched(F.col(text_col)).alias("f")).select("id", "f.*"), "personal-data")
    every = found.count()
    # A word reveals enough if `together / total` is at least the value's share of all documents to the power 1 - revealed.
    needed = F.pow(F.col("holders") / F.lit(float(every or 1)), F.lit(1.0 - revealed))
    values = found.select(F.explode("values").alias("value")).groupBy("value").agg(F.count("*").alias("holders"))
    values = written(values.where(F.col("holders").between(contexts, every - 1)).withColumn("most", F.col("holders") / needed), "values")
    most = values.agg(F.max("most")).first()[0] or 0
    words = written(count_words(F.col(text_col), documents).where(F.col("total").between(contexts, most)), "words")
    met = find_meetings(documents, values, words, text_col)
    telling = met.where((F.col("contexts") >= contexts) & (F.col("together") >= F.col("total") * needed)).select("term").distinct()
    terms = find_terms(documents, written(telling, "terms"), id_col, text_col)
    return found.select("id", "spans").join(terms, "id", "left").select(
        F.col("id").alias(id_col), F.array_sort(F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.concat("spans", "terms"))).alias("spans")
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for item, row in zip(texts, lists, strict=True):
            text, at, parts = item.as_py() or "", 0, []
            for span in row.as_py() or []:
                if span["start"] >= at:
                    parts += [text[at : span["start"]], f"[{KINDS[span['kind']].upper()}]"]
                at = max(at, span["end"])
            out.append("".join([*parts, text[at:]]))
        return pa.array(out, pa.string())

    return cleaned(text, spans)
