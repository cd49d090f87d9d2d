"""Near-duplicate documents: SetSketch registers find candidates, full shingle sets confirm them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.components import connected_components
from starhouse.llm.scratch import Scratch

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
BANDS, ROWS = 40, 6  # a pair with similarity 0.8 shares no band with a probability of 5e-6
BASE, RATE = 1.001, 20.0  # spacing of register values and rate of the exponential minima
MARGIN = 0.14  # over five standard errors of an estimate from 240 registers
BLOCK = 512


class WordHashes(dict):
    """64-bit hash of each word, remembered while a worker meets it again."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


@cache
def _worker_hashes() -> WordHashes:
    return WordHashes()


@cache
def _multipliers() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(7)
    a, b = rng.integers(0, 1 << 63, (2, BANDS * ROWS), dtype=np.uint64)
    return a << np.uint64(1) | np.uint64(1), b


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of a text's distinct runs of ``width`` words; a shorter text is one run."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(_worker_hashes().__getitem__, words), np.uint64, len(words))
    runs = max(1, len(words) - width + 1)
    joined = np.full(runs, min(width, len(words)), np.uint64)
    for k in range(min(width, len(words))):
        joined = _mix(joined + hashes[k:k + runs])
    return np.unique(joined)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set; the sketch of a union has the larger of two registers each.

    A register is the smallest of the set's exponential variates, on a scale of
    powers of ``BASE`` and cut off to 16 bits.
    """
    a, b = _multipliers()
    least = np.full(len(a), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1024):
        least = np.minimum(least, (shingles[at:at + 1024, None] * a + b).min(axis=0))
    uniform = (least.astype(np.float64) + 1) / 2.0 ** 64
    smallest = -np.log1p(-np.minimum(uniform, 1 - 2.0 ** -53)) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, 65535).astype("<u2")


def band_keys(sketch: np.ndarray) -> np.ndarray:
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in sketch.reshape(BANDS, ROWS).T:
        key = _mix(key + column.astype(np.uint64))
    return key.view(np.int64)


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity for rows of registers and set sizes.

    With spacing this fine a register of ``a`` is larger with probability
    u - v J, smaller with v - u J and equal with J, where u and v are the sets'
    shares of both sizes.  The likelihood is compared on a grid of J.
    """
    larger, smaller = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    equal = a.shape[1] - larger - smaller
    u = (size_a / (size_a + size_b))[:, None]
    grid = np.linspace(0.005, 0.995, 100)[None, :]
    log = lambda p: np.log(np.maximum(p, 1e-9))
    likelihood = larger * log(u - (1 - u) * grid) + smaller * log(1 - u - u * grid) + equal * log(grid)
    return grid[0][likelihood.argmax(axis=1)]


def sketch_documents(documents: DataFrame, width: int) -> DataFrame:
    """``id, n_shingles, signature, sketch, bands`` of every row; the signature is equal for equal sets."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sizes, signatures, sketches, bands = [], [], [], []
                for text in part.column(1).to_pylist():
                    shingles = shingle_set(text, width)
                    values = registers(shingles)
                    sizes.append(len(shingles))
                    signatures.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    sketches.append(values.tobytes())
                    bands.append(band_keys(values))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary()), pa.array(sketches, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64()))], ["id", "n_shingles", "signature", "sketch", "bands"])

    return documents.select("id", "text").mapInArrow(
        sketch, f"id {documents.schema['id'].dataType.simpleString()}, n_shingles long, signature binary, sketch binary, bands array<long>")


def load_sets(documents: DataFrame, width: int) -> DataFrame:
    """``id, shingles`` with the full sorted set of each row as bytes."""

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = [shingle_set(text, width).tobytes() for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])

    return documents.mapInArrow(load, f"id {documents.schema['id'].dataType.simpleString()}, shingles binary")


def _is_similar(common: np.ndarray, size_a, size_b, percent: int) -> np.ndarray:
    return 100 * common >= percent * (size_a + size_b - common)


def confirm_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the pairs ``a, b``, those whose estimate allows it and whose full sets are similar enough."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("sketch").alias(f"{name}_sketch"),
                                    F.col("n_shingles").alias(f"{name}_size"), F.col("shingles").alias(f"{name}_set"))
    fits = f"100 * least(a_size, b_size) >= {percent} * greatest(a_size, b_size)"
    joined = pairs.join(side("a"), "a").join(side("b"), "b").where(fits)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                rows = lambda name: np.frombuffer(b"".join(part.column(name).to_pylist()), "<u2").reshape(part.num_rows, -1)
                sizes = [part.column(name).to_numpy() for name in ("a_size", "b_size")]
                likely = estimate_similarity(rows("a_sketch"), rows("b_sketch"), *sizes) >= percent / 100 - MARGIN
                links = []
                for i in np.flatnonzero(likely):
                    a, b = (np.frombuffer(part.column(name)[i].as_buffer(), np.uint64) for name in ("a_set", "b_set"))
                    if _is_similar(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b), percent):
                        links.append(i)
                yield pa.RecordBatch.from_arrays([part.column(n).take(pa.array(links, pa.int64())) for n in ("a", "b")], ["a", "b"])

    kind = pairs.schema["a"].dataType.simpleString()
    return joined.select("a", "b", "a_sketch", "b_sketch", "a_size", "b_size", "a_set", "b_set").mapInArrow(confirm, f"a {kind}, b {kind}")


def compare_split_buckets(buckets: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of one bucket that no chain of links joins yet.

    In each such bucket all members outside its largest component (guests) meet
    all members (hosts), in blocks of bounded size.  A pair is compared in its
    first common band only, and a guest reports one link to a component, so
    neither pairs nor groups are ever written out in full.
    """
    placed = buckets.join(components, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    counts = placed.groupBy("band", "component_id").agg(F.count("*").alias("n"))
    split = (counts.groupBy("band").agg(F.max(F.struct("n", "component_id")).alias("top"), F.sum("n").alias("members"), F.count("*").alias("parts"))
             .where("parts > 1").select("band", F.col("top.component_id").alias("top"),
                                        F.ceil(F.col("members") / BLOCK).cast("int").alias("host_blocks"),
                                        F.ceil((F.col("members") - F.col("top.n")) / BLOCK).cast("int").alias("guest_blocks")))
    members = placed.join(split, "band")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    own = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")
    hosts = members.select("band", "id", "component_id", F.lit(False).alias("guest"), own("host_blocks").alias("h"), every("guest_blocks").alias("g"))
    guests = members.where("component_id <> top").select(
        "band", "id", "component_id", F.lit(True).alias("guest"), every("host_blocks").alias("h"), own("guest_blocks").alias("g"))
    rows = hosts.union(guests).join(sets.select("id", "sketch", "n_shingles", "shingles"), "id")
    kind = buckets.schema["id"].dataType.simpleString()

    def compare(table: pa.Table) -> pa.Table:
        guest = table["guest"].to_numpy()
        ids, component, size = (table[c].to_numpy() for c in ("id", "component_id", "n_shingles"))
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), "<u2").reshape(len(ids), BANDS, ROWS)
        shingles = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        band, host_rows = table["band"][0].as_py(), np.flatnonzero(~guest)
        links = []
        for g in np.flatnonzero(guest):
            fits = (component[host_rows] != component[g]) & (100 * np.minimum(size[host_rows], size[g]) >= percent * np.maximum(size[host_rows], size[g]))
            near = host_rows[fits]
            first = (sketch[near] == sketch[g]).all(axis=2).argmax(axis=1)
            near = near[band_keys(sketch[g].ravel())[first] == band]
            if not len(near):
                continue
            flat = sketch.reshape(len(ids), -1)
            likely = estimate_similarity(flat[near], flat[g][None, :], size[near], size[g]) >= percent / 100 - MARGIN
            near = near[likely]
            if not len(near):
                continue
            ends = np.cumsum(size[near])
            found = np.isin(np.concatenate([shingles[i] for i in near]), shingles[g])
            common = np.diff(np.concatenate([[0], np.cumsum(found)[ends - 1]]))
            similar = near[_is_similar(common, size[near], size[g], percent)]
            _, one_each = np.unique(component[similar], return_index=True)
            links += [(ids[g], ids[i]) for i in similar[one_each]]
        return pa.table({"a": pa.array([a for a, _ in links], table["id"].type), "b": pa.array([b for _, b in links], table["id"].type)})

    return rows.groupBy("band", "h", "g").applyInArrow(compare, f"a {kind}, b {kind}")


def link_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """Group documents whose sets of word shingles are similar by at least ``percent`` of 100.

    Returns ``id_column, n_shingles, component_id, kept``, one row per input row;
    the component is the smallest id reachable over links, and its document is
    the one kept.  Equal sets are folded into one first.  Then each bucket's
    members meet its smallest id, and buckets that hold several components
    compare the rest, so a group of copies never forms all its pairs.

    Ids are integers.  A null or empty text has no shingles and is linked with
    nothing.  A row without an id is linked with nothing and kept; rows that share
    an id count as one document with several texts.  Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession)
    documents = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketched = scratch.save(sketch_documents(documents, width), "sketches")
    usable = sketched.where("n_shingles > 0 AND id IS NOT NULL")
    first = usable.groupBy("signature").agg(F.min("id").alias("first"))
    folded = scratch.save(usable.select("id", "signature").join(first, "signature").select("id", "first").distinct(), "folded")
    unique = usable.join(folded.where("id = first").select("id"), "id", "left_semi").select("id", F.explode("bands").alias("band")).distinct()
    shared = unique.groupBy("band").agg(F.min("id").alias("centre"), F.count("*").alias("n")).where("n > 1").drop("n")
    buckets = scratch.save(unique.join(shared, "band"), "buckets")
    candidates = buckets.select("id").distinct()
    sets = scratch.save(
        load_sets(documents.join(candidates, "id", "left_semi"), width)
        .join(usable.join(candidates, "id", "left_semi").select("id", "n_shingles", "sketch"), "id")
        .where(F.octet_length("shingles") == 8 * F.col("n_shingles")).dropDuplicates(["id", "shingles"]), "sets")
    stars = buckets.where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    links = scratch.save(confirm_pairs(stars, sets, percent), "star-links")
    part = connected_components(links, scratch)
    more = scratch.save(compare_split_buckets(buckets.select("band", "id"), part, sets, percent), "more-links")
    scratch.drop("buckets", "sets")
    same = folded.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    component = connected_components(links.union(more).union(same), Scratch(documents.sparkSession))
    return (sketched.select("id", "n_shingles").join(component, "id", "left")
            .withColumn("component_id", F.coalesce("component_id", "id"))
            .select(F.col("id").alias(id_column), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """The documents without all but one of each group; columns stay as they are."""
    dropped = link_near_duplicates(documents, width, percent, id_column).where("NOT kept").select(id_column).distinct()
    return documents.join(dropped, id_column, "left_anti").select(*documents.columns)


def build_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return link_near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), width=2)
