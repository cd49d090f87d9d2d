"""Repairing the turn structure of conversations with the cheapest edits."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache
from itertools import groupby, islice, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starhouse.llm.scratch import Scratch

# Role initials of a sound conversation are those of (s?(ua)+)? and a state names the last one.
STEPS = {("start", "s"): "system", ("start", "u"): "asked", ("system", "u"): "asked", ("answered", "u"): "asked", ("asked", "a"): "answered"}
SOUND = ("start", "answered")
ROLES = {"u": "user", "a": "assistant"}
FOLLOWING = {("s", "u"), ("u", "a"), ("a", "u")}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; a truncated message that stays adds the last
SPAN = 4096  # rows handled at once

# For the nonterminals [state before, state after] of a span: the least cost and, at that cost, the least audit.
Cell = dict[tuple[str, str], tuple[int, str]]


def cheapest(ways: Iterable[tuple[tuple[str, str], tuple[int, str]]]) -> Cell:
    best: Cell = {}
    for nonterminal, way in ways:
        if nonterminal not in best or way < best[nonterminal]:
            best[nonterminal] = way
    return best


def combine(left: Cell, right: Cell) -> Cell:
    """The grammar's binary rule: [p, q] is [p, r] followed by [r, q].

    Of two ways with one cost neither audit begins the other, as only an
    insertion could follow and that costs more.  So the least parts give the least whole.
    """
    return cheapest(((p, q), (cost + more, audit + rest)) for (p, r), (cost, audit) in left.items()
                    for (s, q), (more, rest) in right.items() if r == s)


@cache
def insertions() -> Cell:
    """What inserted messages can do between two rows: nothing, or any number of steps."""
    states = {p for p, _ in STEPS} | {*STEPS.values()}
    step = cheapest([((p, p), (0, "")) for p in states] + [((p, q), (INSERT, "I")) for (p, role), q in STEPS.items() if role in ROLES])
    closed = step
    while (longer := combine(closed, step)) != closed:
        closed = longer
    return closed


@cache
def row_cell(initial: str, fault: str) -> Cell:
    """The grammar's terminal rules for a row, closed under insertions on both sides."""
    ways = [((p, p), (DELETE, "D")) for p in {p for p, _ in STEPS} | {*STEPS.values()}]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        ways += [((p, q), (extra, "K")) for (p, role), q in STEPS.items() if role == initial]
        ways += [((p, q), (REROLE + extra, "R")) for (p, role), q in STEPS.items() if role in ROLES]
    return combine(combine(insertions(), cheapest(ways)), insertions())


@lru_cache(maxsize=50_000)
def short_span_cell(rows: tuple[tuple[str, str], ...]) -> Cell:
    """As ``span_cell``; short conversations repeat, so their cells are remembered."""
    return span_cell(rows)


def span_cell(rows: tuple[tuple[str, str], ...]) -> Cell:
    """The cell of a span of rows, bottom up over spans of 1, 2, 4 ... rows.

    A nonterminal names the states at both ends, so every parse of a span passes
    its middle in one of them, and one place to split a span is enough.
    """
    cells = [row_cell(*row) for row in rows]
    while len(cells) > 1:
        cells = [combine(*cells[at:at + 2]) if at + 1 < len(cells) else cells[at] for at in range(0, len(cells), 2)]
    return cells[0]


def digest(*columns: str) -> Column:
    """Equal for equal values, nulls included."""
    return F.md5(F.to_json(F.struct(*columns)))


def mark_faults(messages: DataFrame) -> DataFrame:
    """Each message's first fault: blank, duplicate of an earlier one with its role and text, or truncated.

    Texts stay behind: their digests are compared, and their first letters order
    messages that tie on turn and role.
    """
    rows = messages.select(
        "conversation", "turn", "role", F.substring("text", 1, 32).alias("begin"), digest("conversation", "turn", "role", "text").alias("row_key"),
        digest("role", "text").alias("said"), F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1).alias("end"))
    earlier = F.row_number().over(Window.partitionBy("conversation", "said").orderBy("turn")) > 1
    fault = (F.when(F.col("end") == "", "blank").when(earlier, "duplicate")
             .when(~F.col("end").isin(".", "!", "?"), "truncated").otherwise(""))
    return rows.select("conversation", "turn", "role", "begin", "row_key", fault.alias("fault"))


def map_rows(rows: DataFrame, work: Callable[[Iterator[tuple]], Iterable[tuple]], ddl: str) -> DataFrame:
    """``work`` on each task's rows as tuples, in Arrow batches."""
    schema = to_arrow_schema(T.StructType.fromDDL(ddl))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = iter(work(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)))
        while part := list(islice(out, 2000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), schema, strict=True)], schema=schema)

    return rows.mapInArrow(run, ddl)


SPANS = ("conversation {id}, span long, turns array<long>, initials array<string>, faults array<string>, row_keys array<string>, "
         "cells array<struct<before:string,after:string,cost:long,audit:string>>")


def cut_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Sorted messages as spans of one conversation with their cells; ``turns`` has the first, the last and their number."""
    number = TaskContext.get().partitionId() << 33
    for conversation, group in groupby(rows, key=lambda row: row[0]):
        while part := list(islice(group, SPAN)):
            _, turns, initials, row_keys, faults = zip(*part, strict=True)
            known = {turn for turn in turns if turn is not None}
            cell = (short_span_cell if len(part) < 16 else span_cell)(tuple(zip(initials, faults, strict=True)))
            yield (conversation, number, [min(known), max(known), len(known)] if known else [], initials, faults, row_keys,
                   [(*ends, *way) for ends, way in cell.items()])
            number += 1


DECISIONS = ("conversation {id}, span long, said array<struct<position:long,row:int,role:string,edit:string>>, "
             "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def decide(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The cheapest repair of each conversation from its spans' cells, span by span.

    The first span's row also carries the conversation's figures.
    """
    for conversation, group in groupby(rows, key=lambda row: row[0]):
        numbers, turns, initials, faults, cells = [list(column) for column in zip(*(row[1:] for row in group), strict=True)]
        whole: Cell = {("start", "start"): (0, "")}
        for cell in cells:
            whole = combine(whole, {(c["before"], c["after"]): (c["cost"], c["audit"]) for c in cell})
        cost, audit = min(way for (_, after), way in whole.items() if after in SOUND)
        known = [t for t in turns if t]
        distinct = sum(t[2] for t in known) - sum(a[1] == b[0] for a, b in pairwise(known))
        counts = Counter(fault for part in faults for fault in part)
        every = [initial for part in initials for initial in part]
        figures = (known[-1][1] - known[0][0] + 1 - distinct if known else 0, counts["blank"], counts["duplicate"], counts["truncated"],
                   sum(pair not in FOLLOWING for pair in pairwise(every)), cost, audit)
        edits, state = enumerate(audit), "start"
        for at, number in enumerate(numbers):
            said, row = [], 0
            while row < len(initials[at]) or at + 1 == len(numbers):
                if (step := next(edits, None)) is None:
                    break
                position, edit = step
                if edit != "D":
                    role = initials[at][row] if edit == "K" else "a" if state == "asked" else "u"
                    said.append((position, None if edit == "I" else row, ROLES.get(role), edit))
                    state = STEPS[state, role]
                row += edit != "I"
            yield conversation, number, said, *(figures if at == 0 else [None] * len(figures))


class Repairs(NamedTuple):
    figures: DataFrame
    messages: DataFrame


def repair_conversations(messages: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                         text_column: str = "text") -> Repairs:
    """Edit conversations so that an optional system message is followed by whole pairs of user and assistant messages.

    Messages are taken by turn, nulls first, then role and text.  A message may be
    kept, given the role user or assistant (cost 1) or deleted (2); a blank one or
    one whose role and text came before must be deleted; one that doesn't end in
    ``.``, ``!`` or ``?`` costs 5 more if it stays.  An empty message may be
    inserted anywhere (5).  Of the cheapest repairs the one whose audit, the
    edits' initials K, R, D and I, comes first is taken.

    ``figures`` has a row per conversation: ``gaps`` (turns missing between the
    first and the last), messages whose first fault is ``blank``, ``duplicate`` or
    ``truncated``, ``illegal`` neighbours, ``cost`` and ``audit``.  ``messages``
    has the repaired ones: ``position`` in the audit, ``role``, ``text``, ``edit``.

    A null role or text counts as one space; messages without a conversation id
    form one conversation; no messages give no rows.  Other columns are ignored.
    """
    scratch, id_type = Scratch(messages.sparkSession), messages.schema[conversation_column].dataType.simpleString()
    messages = messages.select(F.col(conversation_column).alias("conversation"), F.col(turn_column).cast("long").alias("turn"),
                               F.coalesce(role_column, F.lit(" ")).alias("role"), F.coalesce(text_column, F.lit(" ")).alias("text"))
    # Copies of a message tie; the one that is no duplicate goes first.
    order = ["conversation", "turn", "role", "begin", "row_key", F.col("fault") == "duplicate"]
    marked = mark_faults(messages).repartitionByRange(*order).sortWithinPartitions(*order)
    spans = scratch.save(map_rows(marked.select("conversation", "turn", F.substring("role", 1, 1), "row_key", "fault"), cut_spans,
                                  SPANS.format(id=id_type)), "spans")
    decisions = scratch.save(map_rows(
        spans.select("conversation", "span", "turns", "initials", "faults", "cells").repartition("conversation").sortWithinPartitions("conversation", "span"),
        decide, DECISIONS.format(id=id_type)), "decisions")
    said = (decisions.select("span", F.explode("said").alias("said")).select("span", "said.*")
            .join(spans.select("span", "conversation", "row_keys"), "span")
            .select("conversation", "position", F.col("role").alias("new_role"), "edit", F.get("row_keys", "row").alias("row_key")))
    texts = messages.select(digest("conversation", "turn", "role", "text").alias("row_key"), "role", "text").dropDuplicates(["row_key"])
    stay = said.where("edit != 'I'").join(texts, "row_key").select(
        "conversation", "position", F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role")).alias("role"), "text", "edit")
    inserted = said.where("edit = 'I'").select("conversation", "position", F.col("new_role").alias("role"), F.lit("").alias("text"), "edit")
    named = lambda df: df.withColumnRenamed("conversation", conversation_column)
    return Repairs(named(decisions.where("audit IS NOT NULL").drop("span", "said")), named(stay.union(inserted)))


def hash_lines(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, group in groupby(rows, key=lambda row: row[0]):
        found, between = hashlib.sha256(), b""
        for _, line in group:
            found.update(between + line.encode())
            between = b"\n"
        yield conversation, found.hexdigest()


def summarize_repairs(messages: DataFrame) -> DataFrame:
    """The figures of every conversation's repair and ``repaired_sha256``, of its repaired ``role:text`` lines.

    A hash takes lines in turn, so a conversation's lines stream through one task.
    """
    figures, repaired = repair_conversations(messages)
    lines = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", F.concat("role", F.lit(":"), "text"))
    hashes = map_rows(lines, hash_lines, f"id {messages.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")
    return figures.join(hashes, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
