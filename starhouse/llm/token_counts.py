"""Exact token counts of whole texts, with huge texts encoded in overlapping chunks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "\u2581"


class Splicer:
    """A sentencepiece model, and where in a text its tokens never reach across.

    That is before a space that follows a word, as no piece has a space after
    another character, and on both sides of a character that no piece joins to
    others, such as a line break or most Chinese characters.
    """

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_file=model_path)
        size = self.processor.get_piece_size()
        pieces = [self.processor.id_to_piece(i) for i in range(size) if not (self.processor.is_byte(i) or self.processor.is_control(i))]
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError(f"{model_path} has pieces that reach over a space after a word; chunks can't be spliced there")
        joined = "".join(map(re.escape, {" ", *(c for piece in pieces if len(piece) > 1 for c in piece)}))
        # A model that changes characters before it encodes them is only spliced at spaces.
        sample = "\ufb01\uff21\u2460\t\n"
        alone = f"|(?<=[^{joined}])|(?=[^{joined}])" if self.processor.normalize(sample).endswith(sample) else ""
        self.stable = re.compile(f"(?<=[^ {SPACE}])(?= ){alone}")

    def token_starts(self, text: str) -> np.ndarray:
        return np.array([start for start, _ in self.processor.encode(text, return_type="offset_mapping")["offsets"]], dtype=np.int64)

    def common_boundary(self, text: str, start: int, end: int, left: np.ndarray, right: np.ndarray) -> int | None:
        """First stable place in text[start+1:end] where both encodings start a token."""
        return next((int(at) for at in np.intersect1d(left[(left > start) & (left < end)], right) if self.stable.match(text, at)), None)


@cache
def load_splicer(model_path: str) -> Splicer:
    """One per Python worker."""
    return Splicer(model_path)


def count_in_chunks(model: Splicer, text: str, chunk: int, overlap: int) -> int:
    """Tokens of a text, encoded chunk by chunk and spliced where neighbouring encodings agree.

    An overlap is doubled until it has a stable place, and so is a chunk, before
    anything is encoded.  So time stays in proportion to the text, and a text
    without any such place is encoded in one piece.
    """
    def end_after(least: int, known: int) -> int:
        """Where a chunk ends that has a stable place after ``known``."""
        end = min(len(text), least)
        while end < len(text) and not model.stable.search(text, known + 1, end):
            end = min(len(text), 2 * end - known)
        return end

    total, begin, counted_from = 0, 0, 0
    end = end_after(chunk + overlap, 0)
    if end == len(text):
        return len(model.processor.encode(text, return_type="numpy"))
    starts = model.token_starts(text[:end])
    while end < len(text):
        shared, splice = overlap, None
        while splice is None:
            following = max(begin, end - shared)
            if following == begin or model.stable.search(text, max(following, counted_from) + 1, end):
                next_end = end_after(end + chunk, end)
                next_starts = model.token_starts(text[following:next_end]) + following
                splice = model.common_boundary(text, max(following, counted_from), end, starts, next_starts)
                if following == begin:
                    break
            shared *= 2
        if splice is not None:
            total += int(np.count_nonzero((starts >= counted_from) & (starts < splice)))
            counted_from = splice
        begin, end, starts = following, next_end, next_starts
    return total + int(np.count_nonzero(starts >= counted_from))


def count_tokens(documents: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text",
                 limit: int = 4096, chunk: int = 32_768, overlap: int = 256) -> DataFrame:
    """Count the tokens a sentencepiece model gives for every whole text.

    Returns ``id_column, n_bytes, n_tokens, over_limit``, one row per input row.
    A null or empty text has no bytes and no tokens; a null id stays null and
    repeated rows are counted each.  Other columns are ignored.  Texts longer
    than ``chunk`` characters are encoded in chunks that overlap.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_splicer(model_path)
        processor = model.processor
        for batch in batches:
            counts = []
            for at in range(0, batch.num_rows, 64):
                texts = [t or "" for t in batch.column(1).slice(at, 64).to_pylist()]
                short = iter(processor.encode([t for t in texts if len(t) <= chunk], num_threads=1,
                                             return_type="numpy"))
                counts += [len(next(short)) if len(t) <= chunk else count_in_chunks(model, t, chunk, overlap)
                           for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])

    id_type = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                             F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"))
    return (texts.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def build_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, to size a training run and find texts beyond the context length."""
    from starhouse.llm.tokenizers import tokenizer_file

    return count_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
