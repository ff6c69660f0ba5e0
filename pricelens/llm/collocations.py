"""Phrases whose words occur together more than by themselves.

Texts are parsed into chunks that start at words chosen by their hash, so
that a passage gives the same chunks wherever it stands.  Each chunk also
holds the first words of the next one.  The different chunks and how often
each occurs then stand for the whole corpus: a phrase is counted inside each
different chunk once, times the chunk's frequency, and only where it starts
before the overlap.

Phrases are counted by rising length.  A phrase can only be frequent if both
phrases one word shorter are, which a bit table of fixed size tells.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.byte_words import STEP, cut_out, find_words, in_batches, mixed
from pricelens.session import written

#: One word in so many starts a chunk; a chunk without one ends after so many words.
TRIGGER, LONGEST_CHUNK = 16, 64
#: Bits of the table of frequent phrases. As it fills up, more phrases are counted; none is lost.
FILTER_BITS = 2**26
#: Bytes worked on at once.
BATCH_BYTES = 8_000_000

_BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_BETWEEN = _BREAK | np.isin(np.arange(256), [0x20, 0x09])


def parse(texts: list[bytes], overlap: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(text number, words before the overlap, words with a blank after each) of each chunk."""
    line = np.frombuffer(b"\n".join([*texts, b""]).lower(), np.uint8)
    inside = ~_BETWEEN[line]
    starts, ends, word = find_words(line, inside)
    count = len(word)
    piece = np.cumsum(_BREAK[line])[starts]
    new = np.diff(piece, prepend=-1) != 0
    cut = new | (word % np.uint64(TRIGGER) == 0)
    begin = np.flatnonzero(cut)
    since = np.arange(count) - begin[np.cumsum(cut) - 1] if count else begin
    begin = np.flatnonzero(since % LONGEST_CHUNK == 0)
    end = np.r_[begin[1:], count][: len(begin)]
    pieces = np.flatnonzero(new)
    last = np.minimum(end + overlap, np.r_[pieces, count][np.searchsorted(pieces, begin, "right")])

    followed = inside.copy()
    followed[ends] = True  # one blank after each word
    joined = np.where(inside, line, np.uint8(0x20))[followed]
    at = np.r_[0, np.cumsum(ends - starts + 1)]
    row = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), starts[begin], "right")
    return row, end - begin, cut_out(joined, at[begin], at[last])


def chunk_dictionary(documents: DataFrame, overlap: int, lang_col: str, text_col: str) -> DataFrame:
    """The different chunks of each language (lang, own, chunk) and how often each occurs (n)."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in in_batches(batch["text"], BATCH_BYTES):
                row, own, chunk = parse(texts, overlap)
                yield pa.record_batch([batch["lang"].take(pa.array(first + row)), pa.array(own, pa.int32()), chunk.cast(pa.string())], ["lang", "own", "chunk"])

    texts = documents.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    return texts.mapInArrow(parsed, "lang string, own int, chunk string").groupBy("lang", "own", "chunk").agg(F.count("*").alias("n"))


def _phrase_hashes(lang: pa.Array, text: pa.Array, size: int) -> tuple[np.ndarray, ...]:
    """Bytes, word starts and ends, text of each word, words left in it, and the hashes of phrases of size - 1 and size from each word on.

    Each text has a blank after each word, so the array's own bytes serve as one line.
    """
    bounds = np.frombuffer(text.buffers()[1], np.int32)[text.offset : text.offset + len(text) + 1]
    line = np.frombuffer(text.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    starts, ends, word = find_words(line, line != 0x20)
    row = np.searchsorted(bounds[1:] - bounds[0], starts, "right")
    words = np.bincount(row, minlength=len(text))
    left = np.cumsum(words)[row] - np.arange(len(word))
    names = lang.dictionary_encode()
    seeds = np.array([int.from_bytes(hashlib.blake2b(name.as_py().encode(), digest_size=8).digest()) for name in names.dictionary], np.uint64)
    shorter = phrase = seeds[names.indices.to_numpy()][row] if len(row) else word
    for k in range(size):
        following = np.r_[word[k:], np.zeros(min(k, len(word)), np.uint64)]
        shorter, phrase = phrase, mixed(phrase * STEP + following)
    return line, starts, ends, row, left, shorter, phrase


def _frequent_bits(frequent: DataFrame, size: int) -> np.ndarray:
    """The bit table of the phrases in a table, which all have `size` words."""

    @F.arrow_udf("long")
    def places(lang: pa.Array, phrase: pa.Array) -> pa.Array:
        _, _, _, row, _, _, hashes = _phrase_hashes(lang, phrase, size)
        first = np.flatnonzero(np.diff(row, prepend=-1))
        return pa.array((hashes[first] % np.uint64(FILTER_BITS)).astype(np.int64))

    place = frequent.select(places("lang", F.concat("phrase", F.lit(" "))).alias("place"))
    cells = place.groupBy(F.expr("place div 64").alias("cell")).agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")).toPandas()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def count_phrases(dictionary: DataFrame, size: int, shorter_bits: np.ndarray | None) -> DataFrame:
    """(lang, phrase, n): all occurrences of phrases of `size` words whose shorter phrases are in the bit table."""

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= BATCH_BYTES:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
        if held:
            yield pa.Table.from_batches(held).combine_chunks()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gathered(batches):
            if not len(table):
                continue
            lang, own, chunk, times = (table[name].combine_chunks() for name in ("lang", "own", "chunk", "n"))
            line, starts, ends, row, left, shorter, phrase = _phrase_hashes(lang, chunk, size)
            first = np.searchsorted(row, np.arange(len(table)))
            wanted = (left >= size) & (np.arange(len(row)) - first[row] < own.to_numpy()[row])
            if shorter_bits is not None:
                place = shorter % np.uint64(FILTER_BITS)
                frequent = (shorter_bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
                wanted &= frequent & np.r_[frequent[1:], False]
            at = np.flatnonzero(wanted)
            which, different = pd.factorize(phrase[at])
            total, one = np.zeros((2, len(different)), np.int64)
            np.add.at(total, which, times.to_numpy()[row[at]])
            one[which] = at  # any of a phrase's places
            yield pa.record_batch([lang.take(pa.array(row[one])), cut_out(line, starts[one], ends[one + size - 1]).cast(pa.string()), pa.array(total)], ["lang", "phrase", "n"])

    return dictionary.mapInArrow(counted, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _part(words: Column) -> Column:
    """The first words of a phrase, or the last ones for a negative number."""
    return F.call_function("substring_index", "phrase", F.lit(" "), words)


def collocations(
    documents: DataFrame, top: int = 2000, longest: int = 4, least: int = 30, covered: int = 80, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """The `top` phrases of each language whose words belong together most.

    Texts are lower-cased (A-Z), split at `.,;:!?` and line ends, then at
    blanks and tabs.  Phrases of 2 to `longest` words with at least `least`
    occurrences a take part.  A cut after k words gives the occurrences l and
    r of both parts and the score floor(2000000 * a / (l + r)); the lowest
    score of all cuts counts, the smallest k on ties.  A phrase is left out
    if a longer one that holds it occurs at least `covered` percent as often.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and
    score.  Ties go to the more frequent phrase, then to the smaller one.  A
    null language counts as `und`, a null text as empty.  Repeated rows count
    each time; other columns are ignored; an empty table gives an empty result.
    """
    dictionary = written(chunk_dictionary(documents, longest - 1, lang_col, text_col), "chunks")
    words = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("n")).alias("n"))
    bits, levels = None, []
    for size in range(1, longest + 1):
        level = written(count_phrases(dictionary, size, bits).where(F.col("n") >= least).withColumn("size", F.lit(size)), "phrases")
        levels.append(level)
        if size < longest:
            bits = _frequent_bits(level, size)
    known = levels[0]
    for level in levels[1:]:
        known = known.union(level)
    phrases = known.where("size > 1").withColumnRenamed("n", "a")

    cuts = phrases.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.col("k")).alias("first"), _part(F.col("k") - F.col("size")).alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    score = F.expr("cast(2000000 as decimal(7)) * cast(a as decimal(19)) div (cast(l as decimal(19)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # A phrase one word longer occurs at least as often as any still longer one that holds both.
    held = phrases.where("size > 2").select("lang", "a", F.explode(F.array(_part(F.col("size") - 1), _part(1 - F.col("size")))).alias("phrase"))
    held = held.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    apart = F.col("longer").isNull() | (F.col("longer").cast("decimal(19)") * 100 < F.col("a").cast("decimal(19)") * covered)
    kept = scored.join(held, ["lang", "phrase"], "left").where(apart)

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
