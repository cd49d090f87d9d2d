"""Mixing sources to target weights, with documents that several sources share."""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.expressions import with_numbered_columns
from starhouse.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
SLICE_ROWS = 1024  # documents of a pattern that a slice of its seeded order holds on average, or fewer


def capped_targets(sizes: dict, weights: dict, total: float, cap: float) -> dict:
    """Share ``total`` by weight, no source above ``cap`` times its size; what is cut off is shared again."""
    targets, open_sources, left = {}, set(sizes), float(total)
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] > cap * sizes[s]}
        for s in full or open_sources:
            targets[s] = cap * sizes[s] if full else unit * weights[s]
        left -= sum(targets[s] for s in full)
        open_sources -= full or open_sources
    return targets


def route_capacity(patterns: dict[str, tuple[list, int]], quotas: dict, max_copies: int) -> dict[str, int]:
    """Words each membership pattern gives, by min-cost flow from patterns to source quotas.

    The n-th copy of a document costs n, so costs are convex and equal for all
    patterns.  The cheapest flow then grows level by level: open one more copy of
    every pattern and push along augmenting paths until none is left.
    """
    given = dict.fromkeys(patterns, 0)
    flow = {p: dict.fromkeys(members, 0) for p, (members, _) in patterns.items()}
    holders: dict = {s: [p for p in patterns if s in flow[p]] for s in quotas}
    left = dict(quotas)
    for copies in range(1, max_copies + 1):
        for start, (_, size) in patterns.items():
            while (spare := copies * size - given[start]) > 0:
                came_from, queue, end = {("pattern", start): None}, deque([("pattern", start)]), None
                while queue and end is None:
                    kind, node = here = queue.popleft()
                    onward = ([("source", s) for s in flow[node]] if kind == "pattern"
                              else [("pattern", p) for p in holders[node] if flow[p][node] > 0])
                    for step in onward:
                        if step not in came_from:
                            came_from[step] = here
                            queue.append(step)
                            if step[0] == "source" and left[step[1]] > 0:
                                end = step
                                break
                if end is None:
                    break
                path, node = [], end
                while came_from[node]:
                    path.append((came_from[node], node))
                    node = came_from[node]
                amount = min([spare, left[end[1]], *(flow[to[1]][at[1]] for at, to in path if at[0] == "source")])
                for at, to in path:
                    if at[0] == "pattern":
                        flow[at[1]][to[1]] += amount
                    else:
                        flow[to[1]][at[1]] -= amount
                given[start] += amount
                left[end[1]] -= amount
    return given


def fill_in_order(documents: list[tuple[int, int]], begin: int, end: int, left: int) -> tuple[list[tuple[int, int, int]], int]:
    """Take each document, given as key and size in order, that still fits into ``left`` words.

    Returns what was taken as ``(first key, last key, largest size)`` and the words left.
    """
    ranges, limit = [], left
    for key, size in documents:
        if size <= left:
            left -= size
        elif size <= limit:
            ranges.append((begin, key - 1, limit))
            begin, limit = key + 1, left
    return [*ranges, (begin, end, limit)], left


def choose_copies(sized: DataFrame, given: dict[str, int], totals: dict[str, int], seed: int, id_column: str, max_copies: int,
                  scratch: Scratch) -> DataFrame:
    """Add ``copies``: how often each document is taken for its pattern to give the words routed from it.

    Every document is taken as often as all are.  The rest comes from whole
    documents in seeded order; one that doesn't fit is left out and the next are
    tried, to the last.  If words are still missing then, documents are taken once
    more, up to ``max_copies``.  So no document that may be taken fits at the end.
    """
    spark = sized.sparkSession
    keyed = sized.withColumn("_key", F.xxhash64(F.lit(seed), id_column))
    groups = scratch.save(keyed.where("_size > 0").groupBy("_pattern", "_key").agg(F.sum("_size").alias("_whole")), "groups")
    # The order is cut into equal ranges of keys, so many that one of them is a small, bounded set of documents.
    bits = 64 - max(12, int(groups.count() / SLICE_ROWS).bit_length())
    lowest, last = -(1 << 63 - bits), (1 << 63 - bits) - 1
    taken: dict[str, list] = {p: [] for p in given if totals[p]}
    copies = {p: given[p] // totals[p] for p in taken}
    missing = {p: (lowest, given[p] % totals[p]) for p in taken if given[p] % totals[p]}  # next slice, words left
    earlier = "PARTITION BY _pattern ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    while missing:
        plan = spark.createDataFrame([(p, *m) for p, m in missing.items()], "_pattern string, _begin long, _left long")
        fitting = (groups.withColumn("_slice", F.shiftright("_key", bits)).join(F.broadcast(plan), "_pattern")
                   .where("_slice >= _begin AND _whole <= _left"))
        sums = fitting.groupBy("_pattern", "_slice", "_left").agg(F.sum("_whole").alias("_sum")).withColumn(
            "_before", F.expr(f"coalesce(sum(_sum) OVER ({earlier}), 0)"))
        full = F.col("_before") + F.col("_sum") > F.col("_left")
        found = {r[0]: r[1:] for r in sums.groupBy("_pattern").agg(
            F.min(F.when(full, F.struct("_slice", "_before"))), F.sum("_sum")).collect()}
        crossed = {p: tuple(at) for p, (at, _) in found.items() if at}
        inside: dict[str, list] = {p: [] for p in crossed}
        if crossed:
            where = spark.createDataFrame([(p, at) for p, (at, _) in crossed.items()], "_pattern string, _slice long")
            for p, key, size in fitting.join(F.broadcast(where), ["_pattern", "_slice"]).select("_pattern", "_key", "_whole").collect():
                inside[p].append((key, size))
        for p, (begin, left) in list(missing.items()):
            if p not in found and begin == lowest:  # nothing fits, however often
                del missing[p]
                continue
            end, before = crossed.get(p, (last + 1, found[p][1] if p in found else 0))
            taken[p].append((begin << bits, (end << bits) - 1, left))
            left -= before
            if p in crossed:
                ranges, left = fill_in_order(sorted(inside[p]), end << bits, (end + 1 << bits) - 1, left)
                taken[p] += ranges
            missing[p] = (end + 1, left)
            if end >= last:
                missing[p] = (lowest, left)
            if not left or end >= last and copies[p] + sum(t[0] == lowest << bits for t in taken[p]) >= max_copies:
                del missing[p]
    steps = spark.createDataFrame([(p, copies[p], taken[p]) for p in taken],
                                  "_pattern string, _times long, _taken array<struct<first: long, last: long, largest: long>>")
    more = F.filter("_taken", lambda t: F.col("_key").between(t["first"], t["last"]) & (F.col("_whole") <= t["largest"]))
    chosen = groups.join(F.broadcast(steps), "_pattern").select("_pattern", "_key", (F.col("_times") + F.size(more)).alias("copies"))
    return (keyed.join(chosen, ["_pattern", "_key"], "left")
            .withColumn("copies", F.when(F.col("_size") > 0, F.coalesce("copies", F.lit(0))).otherwise(0).cast("long")).drop("_key"))


def default_targets(sizes: dict, share: float = 1.5, weights: tuple[int, ...] = (5, 2, 1), cap: float = 2.0) -> dict:
    """Targets by repeating weights over the sources in order of their names, null last."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    return capped_targets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(names)}, share * sum(sizes.values()), cap)


def mix_sources(documents: DataFrame, targets_of=default_targets, members: Column | None = None, max_copies: int = 2,
                seed: int = 17, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Decide how often to take each document so that sources reach their target words.

    ``members`` is the array of sources a document belongs to, by default its
    ``source`` column alone; ``targets_of`` maps the sources' words to their
    targets.  Returns ``id_column, members, size, copies, source_size, target``,
    one row per input row; the last two are those of the first source.  Memory on
    the driver grows with the number of distinct membership patterns, never with
    documents.

    A null source is a source of its own.  A null or empty text has no words and
    is never taken.  Rows with one id are taken alike.
    """
    members = F.array("source") if members is None else F.sort_array(F.array_distinct(members))
    sized = documents.select(
        F.col(id_column), members.alias("members"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("_size"))
    scratch = Scratch(documents.sparkSession)
    sized = scratch.save(sized.withColumn("_pattern", F.to_json("members")), "sizes")
    rows = sized.groupBy("_pattern", "members").agg(F.sum("_size")).collect()
    patterns = {r[0]: (list(r[1]), r[2]) for r in rows if r[1]}
    sizes: dict = {}
    for members_, size in patterns.values():
        for source in members_:
            sizes[source] = sizes.get(source, 0) + size
    targets = targets_of(sizes)
    given = route_capacity(patterns, {s: round(t) for s, t in targets.items()}, max_copies)
    chosen = choose_copies(sized, given, {p: size for p, (_, size) in patterns.items()}, seed, id_column,
                           max_copies, scratch)
    first = documents.sparkSession.createDataFrame(
        [(p, sizes[m[0]], float(targets[m[0]])) for p, (m, _) in patterns.items()], "_pattern string, source_size long, target double")
    return (chosen.join(F.broadcast(first), "_pattern", "left")
            .select(id_column, "members", F.col("_size").alias("size"), "copies", "source_size", "target"))


def take_documents(documents: DataFrame, mixed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The mix itself: each document as many times as ``mixed`` says, with its own columns."""
    copies = mixed.where("copies > 0").groupBy(F.col(id_column).alias("_id")).agg(F.max("copies").alias("_copies"))
    rows, own_id = with_numbered_columns(documents, id_column)
    taken = rows.join(copies, F.col(own_id).eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*rows.columns).toDF(*documents.columns)


def build_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words the training mix takes from every document, sources weighted 5, 2, 1 in turn."""
    mixed = mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
