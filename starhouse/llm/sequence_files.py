"""Token ids of documents in Arrow files of equal-length sequences with random access."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.scratch import Scratch
from starhouse.llm.tokenizers import load_byte_level_encoder, tokenizer_file

FILES = "shard int, place int, path string, tokens long"


class SequenceWriter:
    """One Arrow file: a stream of token ids cut into sequences of ``length``.

    Columns: ``ids`` and ``mask`` (false where the last sequence is filled up) as
    fixed-size lists, and ``ends`` and ``documents``, the places in the sequence
    where documents end and their ids.  Every record batch but the last holds
    ``per_batch`` sequences, so a sequence's number says where it lies.
    """

    def __init__(self, folder: str, id_type: pa.DataType, ids_type: np.dtype, length: int, per_batch: int):
        self.path = f"{folder}/{uuid.uuid4().hex}.arrow"
        self.length, self.per_batch, self.ids_type = length, per_batch, ids_type
        self.schema = pa.schema({
            "ids": pa.list_(pa.from_numpy_dtype(ids_type), length), "mask": pa.list_(pa.bool_(), length),
            "ends": pa.list_(pa.int32()), "documents": pa.list_(id_type)}, metadata={"per_batch": str(per_batch)})
        system, inner = fs.FileSystem.from_uri(self.path)
        self.out = system.open_output_stream(inner)
        self.file = pa.ipc.new_file(self.out, self.schema)
        self.tokens, self.held, self.waiting = 0, 0, []
        self.ends: list[int] = []
        self.documents: list = []

    def add(self, document, ids: bytes) -> None:
        part = np.frombuffer(ids, "<u4").astype(self.ids_type)
        self.waiting.append(part)
        self.held += len(part)
        self.tokens += len(part)
        self.ends.append(self.held - 1)
        self.documents.append(document)
        if self.held >= self.length * self.per_batch:
            self._flush()

    def _flush(self, last: bool = False) -> None:
        """Write whole batches; what is left waits for more, or is filled up in the end."""
        stream, size = np.concatenate(self.waiting or [np.empty(0, self.ids_type)]), self.length * self.per_batch
        ends, done = np.array(self.ends, dtype=np.int64), 0
        for begin in range(0, len(stream) if last else len(stream) - size + 1, size):
            part = stream[begin:begin + size]
            rows = -(-len(part) // self.length)
            full = np.zeros(rows * self.length, self.ids_type)
            full[:len(part)] = part
            upto = int(np.searchsorted(ends, begin + size))
            offsets = pa.array(np.searchsorted(ends[done:upto], begin + self.length * np.arange(rows + 1)), pa.int32())
            self.file.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(full), self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(full)) < len(part)), self.length),
                pa.ListArray.from_arrays(offsets, pa.array((ends[done:upto] - begin) % self.length, pa.int32())),
                pa.ListArray.from_arrays(offsets, pa.array(self.documents[done:upto], self.schema.field("documents").type.value_type)),
            ], schema=self.schema))
            done = upto
        written = len(stream) if last else len(stream) // size * size
        self.waiting, self.held = [stream[written:]], len(stream) - written
        self.ends, self.documents = (ends[done:] - written).tolist(), self.documents[done:]

    def close(self) -> None:
        self._flush(last=True)
        self.file.close()
        self.out.close()


class SequenceFile:
    """Random access to the sequences of one file; ids are views of the mapped file, not copies."""

    def __init__(self, path: str):
        self.reader = pa.ipc.open_file(pa.memory_map(path))
        self.per_batch = int(self.reader.schema.metadata[b"per_batch"])

    def __len__(self) -> int:
        full = self.reader.num_record_batches - 1
        return full * self.per_batch + self.reader.get_batch(full).num_rows if full >= 0 else 0

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of a sequence."""
        if not 0 <= number < len(self):
            raise IndexError(number)
        batch, row = self.reader.get_batch(number // self.per_batch), number % self.per_batch
        return batch.column("ids")[row].values.to_numpy(), batch.column("mask")[row].values


def write_sequences(documents: DataFrame, folder: str, tokenizer_path: str, length: int = 2048, id_column: str = "doc_id",
                    text_column: str = "text", end_id: int = 0, per_batch: int = 64, tokens_per_file: int = 64_000_000) -> DataFrame:
    """Encode documents with a byte-level tokenizer and write their ids in ascending order of ``id_column``.

    Every document's ids end with ``end_id``.  Files end at a document's end once
    they hold ``tokens_per_file``; their sequences are filled up there.  A task
    writes under new names, and only the files of tasks that succeeded are
    listed: that list, ``shard, place, path, tokens`` in the order of the stream,
    is returned and kept in ``folder``/files.

    A null text is an end id alone; null ids come first; rows with one id follow
    each other in an order fixed by their texts; no documents give no files.
    Other columns are ignored.
    """
    spark = documents.sparkSession
    system, inner = fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)
    system.create_dir(inner)
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    order = ["id", F.xxhash64("text")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_byte_level_encoder(tokenizer_path)
        ids_type = np.dtype("<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        end, shard, files, writer = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId(), [], None
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for document, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist()), strict=True):
                    writer = writer or SequenceWriter(folder, batch.schema.field(0).type, ids_type, length, per_batch)
                    writer.add(document, ids + end)
                    if writer.tokens >= tokens_per_file:
                        writer.close()
                        files.append(writer)
                        writer = None
        if writer:
            writer.close()
            files.append(writer)
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard, "place": k, "path": f.path, "tokens": f.tokens} for k, f in enumerate(files)],
            pa.schema({"shard": pa.int32(), "place": pa.int32(), "path": pa.string(), "tokens": pa.int64()}))

    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, FILES).write.parquet(f"{folder}/files")
    return spark.read.schema(FILES).parquet(f"{folder}/files").orderBy("shard", "place")


def read_documents(files: DataFrame, id_column: str, id_type: str) -> DataFrame:
    """Read the listed files back: ``id_column, start, n_tokens, ids_crc32`` for every document in them.

    Only the list of files passes through the driver, a row per file.
    """
    listed, start = [], 0
    for row in files.collect():
        listed.append((row["path"], start))
        start += row["tokens"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in (pair for batch in batches for pair in zip(*(c.to_pylist() for c in batch.columns), strict=True)):
            system, inner = fs.FileSystem.from_uri(path)
            with system.open_input_file(inner) as source:
                file, crc, tokens = pa.ipc.open_file(source), 0, 0
                for number in range(file.num_record_batches):
                    batch = file.get_batch(number)
                    used = np.asarray(batch.column("mask").flatten())
                    ids = np.asarray(batch.column("ids").flatten())[used].astype("<u4")
                    rows = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(batch.column("ends").offsets)))
                    cuts = rows * batch.schema.field("ids").type.list_size + np.asarray(batch.column("ends").flatten()) + 1
                    found, begin = [], 0
                    for cut in cuts.tolist():
                        found.append((start, tokens + cut - begin, zlib.crc32(ids[begin:cut], crc)))
                        start += found[-1][1]
                        begin, crc, tokens = cut, 0, 0
                    crc, tokens = zlib.crc32(ids[begin:], crc), tokens + len(ids) - begin
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("documents").flatten(), *(pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else [[]] * 3))],
                        ["id", "start", "n_tokens", "ids_crc32"])

    spread = files.sparkSession.createDataFrame(listed, "path string, start long").repartition(max(len(listed), 1))
    return spread.mapInArrow(read, f"id {id_type}, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_column)


def build_token_stream(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents written as one stream of tokens in Arrow files; where each lies, read back from them."""
    documents, scratch = spark.read.parquet(f"{source_dir}/documents.parquet"), Scratch(spark)
    files = write_sequences(documents, scratch.path("sequences"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    found = scratch.save(read_documents(files, "doc_id", documents.schema["doc_id"].dataType.simpleString()), "documents")
    scratch.drop("sequences")
    return found
