"""Token files, gap filling and conversation repair against plain Python on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starhouse.llm import conversation_repair as repair
from starhouse.llm import fill_in_middle as middle
from starhouse.llm import sequence_files as files
from starhouse.llm.tokenizers import ByteLevelEncoder, WordEncoder, tokenizer_file

RNG = random.Random(11)
ODD = " \t\n\r\x0b\xa0 ab1!'sé漢ÀßÿİÉ😀\x00.,;́"
TEXTS = [None, "", " \n", "one", "a <S> mark", "x" * 3000, "word and more. " * 900, "ÀÉ ß 漢字 😀 <|endoftext|> A\x00B"] + [
    "".join(RNG.choices(ODD, k=RNG.randint(1, 60))) for _ in range(60)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, -1, "clash") for i, text in enumerate(TEXTS)] + [(3, "one", -1, "clash"), (None, "no id", 0, "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, start long, path string").repartition(3)


@pytest.mark.parametrize("kind, name", [(WordEncoder, "word_bpe_49k.json"), (ByteLevelEncoder, "byte_bpe_50k.json")])
def test_remembered_words_give_the_ids_of_the_tokenizer(kind, name):
    encoder, tokenizer = kind(tokenizer_file(name), max_words=50), Tokenizer.from_file(tokenizer_file(name))
    texts = ["".join(RNG.choices(ODD, k=RNG.randint(0, 14))) for _ in range(5000)] + [t or "" for t in TEXTS]
    for at in range(0, len(texts), 100):
        part = texts[at:at + 100]
        want = [np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in part]
        assert encoder.encode(part) == want


def test_token_files_hold_every_document_in_order(spark, documents, scratch):
    path, tokenizer = tokenizer_file("byte_bpe_50k.json"), Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    listed = files.write_sequences(documents, f"{scratch}/tokens", path, length=64, per_batch=4, tokens_per_file=2000)
    found = [tuple(r) for r in files.read_documents(listed, "doc_id", "long").orderBy("start").collect()]
    rows = sorted(((r["doc_id"], r["text"] or "") for r in documents.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    stream, want = [], []
    for doc_id, text in rows:
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        want.append((doc_id, len(stream), len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        stream += ids
    assert found == want and listed.count() > 1
    # The same stream from random access, sequence by sequence; masks leave out what fills a file up.
    again = []
    for row in listed.collect():
        file = files.SequenceFile(row["path"].removeprefix("file:"))
        assert len(file) == -(-row["tokens"] // 64)
        for number in range(len(file)):
            ids, mask = file[number]
            assert len(ids) == len(mask) == 64 and not ids.flags.owndata and not ids.flags.writeable
            again += ids[np.array(mask)].tolist()
        with pytest.raises(IndexError):
            file[len(file)]
    assert again == stream
    none = files.write_sequences(documents.limit(0), f"{scratch}/none", path)
    assert none.count() == 0 and files.read_documents(none, "doc_id", "long").count() == 0


def test_skip_list_finds_the_code_points_before_every_unit():
    for size in (0, 1, 5, 32, 33, 1100):
        widths = np.array([RNG.randint(1, 9) for _ in range(size)], np.int64)
        units = middle.SkipList(widths, stride=4)
        assert [units.code_points_before(rank) for rank in range(size + 1)] == [0, *np.cumsum(widths).tolist()]


def test_moved_middles_can_be_restored(documents):
    rows = middle.transform_documents(documents).withColumn("back", middle.restore_text(F.col("output"), F.col("form"))).collect()
    texts = {i: t or "" for i, t in enumerate(TEXTS)} | {None: "no id"}
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        text = texts[r["doc_id"]]
        digest = hashlib.sha256(f"1:{'' if r['doc_id'] is None else r['doc_id']}".encode()).hexdigest()
        a, b, plain, first = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
        low, high = sorted((a % (len(text) + 1), b % (len(text) + 1)))
        prefix, mid, suffix = text[:low], text[low:high], text[high:]
        if not text or "<S>" in text or plain % 100 >= 90:
            want = ("plain", None, None, text)
        elif first % 100 < 20:
            want = ("spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{mid}")
        else:
            want = ("psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{mid}")
        assert (r["n"], r["back"]) == (len(text), text)
        assert (r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == want
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}


def test_whole_words_stay_together(spark):
    texts = spark.createDataFrame([(i, "some words, all  of them whole\n") for i in range(40)], "doc_id long, text string")
    for r in middle.transform_documents(texts, plain_percent=0, unit=r"\S+\s*").collect():
        assert r["n"] == 6
        assert all(re.fullmatch(r"(\S+\s+)*", part) for part in re.split("<[PSM]>", r["output"]))


def cheapest_by_trying(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """All sequences of edits with at most two insertions between rows, tried one by one."""
    best = None
    choices = []
    for initial, fault in rows:
        extra = 5 if fault == "truncated" else 0
        stays = [] if fault in ("blank", "duplicate") else [(extra, "K", initial), (1 + extra, "R", "u"), (1 + extra, "R", "a")]
        choices.append([(2, "D", ""), *stays])
    added = [(5 * n, "I" * n, "".join(roles)) for n in range(3) for roles in product("ua", repeat=n)]
    steps = [added]
    for choice in choices:
        steps += [choice, added]
    for way in product(*steps):
        if re.fullmatch("(s?(ua)+)?", "".join(w[2] for w in way)):
            found = sum(w[0] for w in way), "".join(w[1] for w in way)
            best = min(best or found, found)
    return best


def test_repairs_are_the_cheapest():
    for size in (0, 1, 2, 3):
        for _ in range(12 if size == 3 else 40):
            rows = tuple((RNG.choice("sua "), RNG.choice(["", "", "truncated", "blank", "duplicate"])) for _ in range(size))
            cell = repair.span_cell(rows) if rows else repair.insertions()
            assert min(way for (before, after), way in cell.items() if before == "start" and after in repair.SOUND) == cheapest_by_trying(list(rows))


def test_conversations_are_repaired(spark, monkeypatch):
    """Messages made up for the test."""
    monkeypatch.setattr(repair, "SPAN", 3)  # conversations of several spans
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 1, "user", "One?"), (2, 1, "user", "One?"), (2, 3, "assistant", "Yes."), (2, 4, "assistant", "More."), (2, 5, "user", " \t"),
        (3, None, "user", None), (3, None, None, "cut off"), (3, None, "user", "Why?"),
        (None, 7, "tool", "Result."), (None, 8, "assistant", "So it is."),
    ] + [(4, i, ["user", "assistant"][i % 2], f"Line {i}.") for i in range(20)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("span", F.lit("clash"))
    figures = {r["conv_id"]: r.asDict() for r in repair.summarize_repairs(messages).collect()}
    line = lambda *said: hashlib.sha256("\n".join(said).encode()).hexdigest()
    pick = lambda r: tuple(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"))
    assert pick(figures[1]) == (0, 0, 0, 0, 0, 0, "KKK", line("system:Be kind.", "user:Hello?", "assistant:Hi."))
    assert pick(figures[2]) == (1, 1, 1, 0, 2, 6, "KDDKD", line("user:One?", "assistant:More."))
    assert pick(figures[3])[:4] == (0, 1, 0, 1) and figures[3]["audit"].count("D") == 3
    assert pick(figures[None]) == (0, 0, 0, 0, 1, 1, "RK", line("user:Result.", "assistant:So it is."))
    assert pick(figures[4]) == (0, 0, 0, 0, 0, 0, "K" * 20, line(*(f"{r[2]}:{r[3]}" for r in rows if r[0] == 4)))
    assert repair.summarize_repairs(messages.limit(0)).count() == 0
    kept = repair.repair_conversations(messages).messages.where("conv_id = 2").orderBy("position").collect()
    assert [(r["role"], r["text"], r["edit"]) for r in kept] == [("user", "One?", "K"), ("assistant", "More.", "K")]
