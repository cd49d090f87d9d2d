"""Packing documents into training sequences of a fixed length, best fit first."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.scratch import Scratch
from starhouse.llm.tokenizers import load_word_encoder, tokenizer_file

PIECES = "id {id}, piece int, start long, length long, ids_crc32 long"


def cut_into_pieces(documents: DataFrame, tokenizer_path: str, capacity: int, id_column: str = "doc_id",
                    text_column: str = "text", end_id: int = 0) -> DataFrame:
    """Token ids of each document plus an end id, cut into pieces of at most ``capacity`` tokens.

    A null text counts as empty: it has the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, width = load_word_encoder(tokenizer_path), np.array([end_id], dtype="<u4").tobytes(), 4 * capacity
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for at in range(0, batch.num_rows, 512):
                texts = [t or "" for t in batch.column(1).slice(at, 512).to_pylist()]
                for i, ids in enumerate(encoder.encode(texts), at):
                    ids += end
                    for k, begin in enumerate(range(0, len(ids), width)):
                        part = ids[begin:begin + width]
                        row.append(i)
                        piece.append(k)
                        start.append(begin // 4)
                        length.append(len(part) // 4)
                        crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                ["id", "piece", "start", "length", "ids_crc32"])

    schema = PIECES.format(id=documents.schema[id_column].dataType.simpleString())
    return documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(cut, schema)


def match_sizes(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit rounds over the sizes of pieces and gaps.

    ``counts`` has the number of pieces of each length.  A round takes the
    longest pieces left, finds the smallest gap that holds them (their successor
    in the order of sizes), fills it in order of rank and puts what remains back
    among the gaps; where no gap is large enough it opens sequences.  Pieces of
    one length and sequences with one gap are handled as runs, so rounds and
    memory are bounded by ``capacity``, whatever the number of documents.

    Returns rows ``length, first rank, pieces, first sequence, offset``: piece
    number r of a length goes to sequence ``first sequence + r - first rank``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    filled = 0  # bit g is set while some run of sequences has a gap of g
    opened, moves = 0, []

    def put_back(gap: int, first: int, sequences: int) -> None:
        nonlocal filled
        if gap and sequences:
            gaps.setdefault(gap, []).append((first, sequences))
            filled |= 1 << gap

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            larger = filled >> length
            if larger:
                gap = length + (larger & -larger).bit_length() - 1
                first, sequences = gaps[gap].pop()
                if not gaps[gap]:
                    filled &= ~(1 << gap)
            else:
                gap, first, sequences = capacity, opened, -(-left // (capacity // length))
                opened += sequences
            each = gap // length
            full = min(sequences, left // each)
            more = min(each, left - full * each) if full < sequences else 0
            for of, at, times in ((full, first, each), (1, first + full, more)):
                for k in range(times if of else 0):
                    moves.append((length, rank, of, at, capacity - gap + k * length))
                    rank += of
            left -= full * each + more
            put_back(gap - each * length, first, full)
            put_back(gap - more * length, first + full, 1 if more else 0)
            put_back(gap, first + full + bool(more), sequences - full - bool(more))
    return np.array(moves, dtype=np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int, scratch: Scratch) -> DataFrame:
    """Give every piece a sequence and its place there; sequences have no holes.

    Pieces are sorted over all tasks by length, longest ties by id, which spreads a
    length that many pieces share.  The only figures gathered are the pieces of
    each length per task: tasks plus lengths rows.  Adds ``sequence_id, offset``.
    """
    pieces = scratch.save(pieces, "pieces")
    ordered = scratch.save(
        pieces.repartitionByRange("length", "id", "piece").sortWithinPartitions("length", "id", "piece")
        .withColumn("place", F.monotonically_increasing_id()), "ordered")
    scratch.drop("pieces")
    part = F.shiftright("place", 33)
    runs = sorted(ordered.groupBy(part.alias("part"), "length").agg(F.min("place"), F.count("*")).collect(),
                  key=lambda r: (r[1], r[0]))
    counts: dict[int, int] = {}
    firsts = []
    for _, length, place, n in runs:
        firsts.append((place, counts.get(length, 0)))
        counts[length] = counts.get(length, 0) + n
    firsts.sort()
    tables = pieces.sparkSession.sparkContext.broadcast(
        (np.array(firsts, dtype=np.int64).reshape(-1, 2), match_sizes(counts, capacity)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, moves = tables.value
        keys = moves[:, 0] << 44 | moves[:, 1]  # a length's ranks ascend, lengths descend
        order = np.argsort(keys)
        keys = keys[order]
        for batch in batches:
            place, length = batch.column("place").to_numpy(), batch.column("length").to_numpy()
            run = firsts[np.searchsorted(firsts[:, 0], place, side="right") - 1]
            rank = run[:, 1] + place - run[:, 0]
            move = moves[order[np.searchsorted(keys, length << 44 | rank, side="right") - 1]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(move[:, 3] + rank - move[:, 1]), pa.array(move[:, 4])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return ordered.mapInArrow(assign, f"{schema}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Pack whole documents into as few sequences of ``capacity`` tokens as best fit finds.

    Returns ``id_column, piece, start, length, ids_crc32, sequence_id, offset``,
    one row per piece; only documents longer than a sequence are cut.  Rows with
    null or repeated ids are packed like any other; a null text is an end id
    alone; no documents give no rows.  Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession)
    pieces = cut_into_pieces(documents, tokenizer_path, capacity, id_column, text_column)
    return pack_pieces(pieces, capacity, scratch).withColumnRenamed("id", id_column)


def build_packed_sequences(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))
