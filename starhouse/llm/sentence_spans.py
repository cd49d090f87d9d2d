"""Removing passages that repeat across documents, found as runs of sentences and of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from starhouse.llm.expressions import with_numbered_columns
from starhouse.llm.repeated_bytes import merge_ranges, sliding
from starhouse.llm.scratch import Scratch

SENTENCE = r"[^.!?\n]*+(?:[.!?\n]++\s*+|$)"
GRAM = 32  # words compared at places chosen by content
FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
SPACE, MARK, LEAD = 1, 2, 3
KINDS = np.zeros(256, np.uint8)
KINDS[[9, 10, 11, 12, 13, 32]] = SPACE
KINDS[list(b".!?")] = MARK
KINDS[0xE3:0xEA] = LEAD  # first byte of kana and Han characters, each a word of its own


def split_sentences(text: Column) -> Column:
    """Sentences with the marks and white space that end them; joined they are the text again."""
    return F.array_remove(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SENTENCE), F.lit(0)), "")


def word_starts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a UTF-8 text begins, and which words begin a sentence.

    Lower case has the same words, so places found there hold for the text itself.
    """
    kinds = KINDS[np.frombuffer(text, np.uint8)]
    before = np.concatenate([[SPACE], kinds[:-1]])[:len(kinds)]
    begins = (before == SPACE) | ((before == MARK) & (kinds != MARK)) | (kinds == LEAD)
    after = np.flatnonzero(kinds == LEAD) + 3
    after = after[after < len(kinds)]
    begins[after[kinds[after] != MARK]] = True
    starts = np.flatnonzero(begins & (kinds != SPACE))
    ends = np.flatnonzero((kinds == MARK) | (np.frombuffer(text, np.uint8) == 10))
    first = np.zeros(len(starts), bool)
    first[:1] = True
    following = np.searchsorted(starts, ends, "right")
    first[following[following < len(starts)]] = True
    return starts, first


def _mixed(values: np.ndarray, factor: int) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(factor)
    return values ^ (values >> np.uint64(29))


def _powers(factor: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.ones(1, np.uint64), np.full(n, factor, np.uint64)))


def passages(text: bytes, run: int, min_chars: int, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and two hashes of the passages of a lower-case text to compare.

    These are, from each sentence on, the shortest run of at least ``run``
    sentences that reaches ``min_chars``; each sentence of ``GRAM`` words or more;
    and ``GRAM`` words from places chosen so that any ``min_words`` words hold one.
    The choice depends on those words alone, so equal passages have equal places.
    """
    starts, first = word_starts(text)
    n = len(starts)
    if not n:
        return (np.zeros(0, np.int64),) * 4
    data = np.frombuffer(text, np.uint8)[starts[0]:]
    sizes = np.diff(np.append(starts, len(text)))
    inside = np.arange(len(data)) - np.repeat(starts - starts[0], sizes)
    solid = np.where(KINDS[data] == SPACE, 0, data.astype(np.uint64) + np.uint64(1))
    words = np.add.reduceat(solid * _powers(FACTORS[0], int(sizes.max()))[inside], starts - starts[0])
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(words, f) * _powers(f, n)[:n])]) for f in FACTORS]
    back = [_powers(pow(f, -1, 1 << 64), n) for f in FACTORS]
    hashed = lambda k, at, end: _mixed((sums[k][end] - sums[k][at]) * back[k][at], FACTORS[1 - k])

    bounds = np.append(np.flatnonzero(first), n)
    chars = np.append(0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))[np.append(starts, len(text))]
    at = np.arange(len(bounds) - 1)
    reach = np.maximum(at + run, np.searchsorted(chars[bounds], chars[bounds[:-1]] + min_chars))
    whole = reach < len(bounds)
    long = np.diff(bounds) >= GRAM
    begins, ends = [bounds[:-1][whole], bounds[:-1][long]], [bounds[reach[whole]], bounds[1:][long]]
    if n >= min_words:
        grams = hashed(0, np.arange(n - GRAM + 1), np.arange(GRAM, n + 1))
        width = min_words - GRAM + 1
        edge = np.zeros(width - 1, np.uint64)
        least = sliding(grams, width, np.minimum)
        chosen = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), width, np.maximum) == grams)
        begins, ends = [*begins, chosen], [*ends, chosen + GRAM]
    begin, end = np.concatenate(begins), np.concatenate(ends)
    return begin, end - begin, hashed(0, begin, end).view(np.int64), hashed(1, begin, end).view(np.int64)


def repeated_spans(documents: DataFrame, run: int, min_chars: int, min_words: int, scratch: Scratch) -> DataFrame:
    """``_key, _spans``: first word and number of words of passages that also occur earlier in the corpus.

    Passages are compared by 128 bits of hash, without case or white space between
    words.  Hashes that occur at one place only are dropped first.  Each passage's
    first place is found with a combining aggregate, so one in very many documents
    reaches the join as one row.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [passages(text.as_buffer().to_pybytes(), run, min_chars, min_words) for text in batch.column(1)]
            row = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            at, n, a, b = (np.concatenate([np.zeros(0, np.int64), *parts]) for parts in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0).take(row), pa.array(at.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(a), pa.array(b)],
                                             ["_key", "at", "n", "a", "b"])

    texts = documents.select("_key", F.lower("_text").cast("binary").alias("_text")).where("_text IS NOT NULL")
    schema = StructType([texts.schema["_key"], StructField("at", IntegerType()), StructField("n", IntegerType()),
                         StructField("a", LongType()), StructField("b", LongType())])
    spans = texts.mapInArrow(mark, schema)
    place = F.xxhash64("_key", "at")
    several = scratch.save(spans.select("a", place.alias("place")).groupBy("a").agg(F.min("place").alias("x"), F.max("place").alias("y"))
                           .where("x <> y").select("a"), "several")
    spans = scratch.save(spans.join(several, "a", "left_semi"), "spans")
    first = spans.groupBy("a", "b", "n").agg(F.min(F.struct("_key", "at")).alias("_first"))
    # A passage that overlaps its own first place would take words from it.
    apart = (F.col("_key") != F.col("_first._key")) | (F.col("at") >= F.col("_first.at") + F.col("n"))
    return spans.join(first, ["a", "b", "n"]).where(apart).groupBy("_key").agg(F.collect_set(F.struct("at", "n")).alias("_spans"))


def remove_repeated_passages(documents: DataFrame, run: int = 3, min_chars: int = 60, id_column: str = "doc_id",
                             text_column: str = "text", min_words: int = 50) -> DataFrame:
    """Remove passages that an earlier place already has.

    Earlier means a smaller id, then an earlier place in the text.  The first
    place keeps its words, so nothing vanishes from the corpus altogether.  A
    passage is a run of ``run`` sentences or more with ``min_chars`` characters, a
    sentence of ``GRAM`` words, or any ``min_words`` words, wherever sentences
    begin and end.  Of the last kind, up to ``min_words - GRAM`` words can stay at
    either end.  Returns every input row with the text cut and ``n_sentences,
    n_removed`` added (replacing such columns); ``n_removed`` counts sentences cut
    in whole or in part.

    A null text stays null with no sentences.  Rows alike in id and text count as
    one document and are cut alike; a null id comes first in order.
    """
    if min_words < GRAM:
        raise ValueError(f"min_words must be at least {GRAM}")
    keep = [c for c in documents.columns if c not in ("n_sentences", "n_removed")]
    rows, id_column, text_column = with_numbered_columns(documents.select(*keep), id_column, text_column)
    keyed = rows.withColumn("_key", F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("hash")))
    scratch = Scratch(documents.sparkSession)
    spans = scratch.save(repeated_spans(keyed.withColumn("_text", F.col(text_column)), run, min_chars, min_words, scratch), "cuts")
    joined = (keyed.join(spans, "_key", "left").withColumn("n_sentences", F.size(split_sentences(F.col(text_column))).cast("long"))
              .withColumn("n_removed", F.lit(0).cast("long")).withColumn(text_column, F.col(text_column).cast("binary"))
              .select(*rows.columns, "n_sentences", "n_removed", "_spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            spans, at = table["_spans"], table.column_names.index(text_column)
            texts, removed = table[at].to_pylist(), [0] * len(table)
            for row in np.flatnonzero(spans.is_valid().to_numpy()):
                text = texts[row]
                starts, first = word_starts(text)
                sentence, bounds = np.cumsum(first), np.append(starts, len(text))
                left, done, touched = [], 0, set()
                for begin, end in merge_ranges([(s["at"], s["at"] + s["n"]) for s in spans[int(row)].as_py()]):
                    left.append(text[done:bounds[begin]])
                    done = bounds[end]
                    touched.update(range(sentence[begin], sentence[end - 1] + 1))
                texts[row], removed[row] = b"".join([*left, text[done:]]), len(touched)
            table = table.set_column(at, text_column, pa.array(texts, table.schema.field(at).type))
            table = table.set_column(table.column_names.index("n_removed"), "n_removed", pa.array(removed, pa.int64()))
            yield from table.drop_columns("_spans").to_batches()

    result = joined.mapInArrow(cut, StructType(joined.schema.fields[:-1])).withColumn(text_column, F.col(text_column).cast("string"))
    return result.toDF(*keep, "n_sentences", "n_removed")


def build_deduplicated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document already has."""
    return remove_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
