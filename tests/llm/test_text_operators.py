"""Text operators against brute force on small tables made up for the tests."""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from starhouse.llm import (mixing, near_duplicates, nearest, packing, quality, repeated_bytes, sentence_spans, token_counts, url_filter,
                           warc)
from starhouse.llm.tokenizers import WordEncoder, tokenizer_file

RNG = random.Random(5)
WORDS = ["the", "of", "and", "to", "in"] + ["".join(RNG.choices("abdeinorst", k=RNG.randint(2, 9))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS) + RNG.choice(["", "", "", "", ".", ",", ".\n"]) for _ in range(n))


def english(n: int) -> str:
    """Made-up words with the common words of English as often as English has them."""
    return " ".join(RNG.choices([*quality.COMMON_WORDS["en"], *WORDS[5:]], [*quality.USUAL_WORDS["en"][:-1], *[7843 / 400] * 400], k=n)) + "."


PASSAGE = prose(90)
BASE = prose(150).split()
TEXTS = ([prose(RNG.randint(1, 400)) for _ in range(25)] + [f"{prose(60)}. {PASSAGE}. {prose(40)}" for _ in range(3)]
         + [" ".join(w if RNG.random() > 0.04 else "edited" for w in BASE) for _ in range(8)]
         + [None, "", " \n\t", "one", "to " * 300, "x" * 5000, prose(9000), "same text twice", "same text twice", "ÀÉ ß 漢字 😀 <|endoftext|> A\x00B"])


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en" if i % 3 else None, [None, "a", "b"][i % 3], -1, "clash") for i, t in enumerate(TEXTS)]
    rows += [(None, PASSAGE, "xx", "a", 0, "clash"), rows[0]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long, copies string").repartition(3)


@pytest.fixture(scope="module")
def rows(documents):
    return [(r["doc_id"], r["text"] or "") for r in documents.collect()]


def test_packing_keeps_every_token_and_fills_sequences(documents, rows):
    path = tokenizer_file("word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer, want = Tokenizer.from_file(path), Counter()
    for doc_id, text in rows:
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        for k in range(0, len(ids), 2048):
            part = np.array(ids[k:k + 2048], "<u4")
            want[doc_id, k // 2048, k, len(part), zlib.crc32(part.tobytes())] += 1
    packed = packing.pack_documents(documents, path).collect()
    assert Counter(tuple(r)[:5] for r in packed) == want
    places: dict = {}
    for r in packed:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in places.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 2048
    assert packing.pack_documents(documents.limit(0), path).count() == 0


def test_best_fit_equals_one_by_one_placement():
    for _ in range(20):
        counts = {RNG.randint(1, 60): RNG.randint(1, 30) for _ in range(12)}
        gaps: list[int] = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fits = [g for g in gaps if g >= length]
                gaps.remove(min(fits)) if fits else None
                gaps.append((min(fits) if fits else 60) - length)
        moves = packing.match_sizes(counts, 60)
        assert int((moves[:, 3] + moves[:, 2]).max()) == len(gaps)


def test_word_memory_starting_afresh_changes_no_ids():
    path = tokenizer_file("word_bpe_49k.json")
    small, large = WordEncoder(path, max_words=10), WordEncoder(path)
    assert [small.encode([t or ""]) for t in TEXTS] == [large.encode([t or ""]) for t in TEXTS]


def test_mix_reaches_targets_with_whole_documents(documents):
    got = mixing.mix_sources(documents).collect()
    again = mixing.mix_sources(documents).collect()
    assert sorted(map(str, got)) == sorted(map(str, again)) and len(got) == documents.count()
    assert all(0 <= r["copies"] <= 2 for r in got)
    for source in {tuple(r["members"]) for r in got}:
        own = [r for r in got if tuple(r["members"]) == source]
        missing = own[0]["target"] - sum(r["size"] * r["copies"] for r in own)
        # Near the target, or no whole document that may be taken again would bring it nearer.
        assert abs(missing) <= 0.02 * own[0]["target"] or all(abs(missing - r["size"]) >= abs(missing) for r in own if r["copies"] < 2)
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_one_very_long_document_does_not_spoil_the_mix(spark):
    table = spark.createDataFrame([(i, "w " * (40_000 if i == 500 else 30 + i % 21), "a") for i in range(1001)], "doc_id long, text string, source string")
    for seed in range(4):
        got = mixing.mix_sources(table, lambda sizes: {s: 0.6 * n for s, n in sizes.items()}, seed=seed).collect()
        missing = got[0]["target"] - sum(r["size"] * r["copies"] for r in got)
        assert 0 <= round(missing) < 50 and max(r["copies"] for r in got) <= 2


def test_shared_documents_serve_the_source_that_lacks_words():
    flow = mixing.route_capacity({"a": (["a"], 100), "ab": (["a", "b"], 100), "b": (["b"], 10)}, {"a": 150, "b": 100}, 2)
    assert sum(flow.values()) == 250 and flow == {"a": 140, "ab": 100, "b": 10}


def test_neighbours_are_mostly_those_of_a_full_scan(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16))
    vectors[:40] = vectors[0]
    table = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (None, [1.0] * 16), (5060, [1.0])]
    found = nearest.search_neighbours(spark.createDataFrame(table, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q in range(0, 3000, 20):
        score = (vectors * vectors[q]).sum(axis=1)
        exact = [int(i) for i in np.lexsort((np.arange(3000), -score)) if i != q][:20]
        hits += len(set(exact) & set(got[q]))
    assert set(got) == set(range(0, 3000, 20)) and hits >= 0.9 * 20 * 150
    assert got[0][:20] == list(range(1, 21))


def test_small_tables_give_all_neighbours(spark):
    rng = np.random.default_rng(4)
    for n in (10, 21, 26):
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(n, 8)))], "vec_id long, embedding array<double>")
        found = Counter(r["query_id"] for r in nearest.search_neighbours(table, F.lit(True)).collect())
        assert found == dict.fromkeys(range(n), min(20, n - 1))


def test_quality_counts_match_brute_force(documents, rows):
    def count(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    judged = quality.judge_quality(documents)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert Counter(tuple(r) for r in judged.select("doc_id", *names).collect()) == Counter((i, *count(t)) for i, t in rows)
    assert "Python" not in judged._jdf.queryExecution().executedPlan().toString()


def test_texts_unlike_their_language_are_rejected(spark):
    good = [(i, english(200), "en") for i in range(30)]
    noise = " ".join("".join(RNG.choices("#$%&*|<>@~", k=6)) for _ in range(200))
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_quality(spark.createDataFrame([*good, (99, noise, "en")], "doc_id long, text string, lang string")).collect()}
    assert not kept.pop(99) and all(kept.values())


def test_verdicts_do_not_depend_on_other_texts(spark):
    # Made-up texts; the tables of numbers outweigh the others.
    good = [(i, english(300), "en") for i in range(20)]
    numbers = [(100 + i, " ".join(str(RNG.randint(1000, 99999)) for _ in range(3000)), "en") for i in range(20)]
    judged = quality.judge_quality(spark.createDataFrame([*good, *numbers], "doc_id long, text string, lang string"))
    assert {r["doc_id"] for r in judged.where("kept").collect()} == set(range(20))


def test_repeated_passages_stay_once(documents):
    cut = {r["doc_id"]: r for r in sentence_spans.remove_repeated_passages(documents.where("doc_id IS NOT NULL")).collect()}
    middle = PASSAGE[200:400]
    assert [i for i, t in enumerate(TEXTS) if t and middle in t] == [25, 26, 27]
    assert [i for i, r in cut.items() if r["text"] and middle in r["text"]] == [25]
    assert cut[3]["text"] == TEXTS[3] and cut[3]["n_removed"] == 0 and cut[36]["text"] is None


def test_long_passages_are_found_whatever_their_sentences(spark):
    # Texts made up for the test; only the middle of each pair is shared.
    plain = lambda n: " ".join("".join(RNG.choices("abdeinorst", k=7)) for _ in range(n))
    middles = {"one sentence": plain(50) + ".", "no marks": plain(50), "tiny sentences": " ".join(f"{c}{d}!" for c in "abcdefg" for d in "hijklmno")}
    texts = [f"{plain(30)} {middle} {plain(30)}" for middle in middles.values() for _ in range(2)]
    table = spark.createDataFrame([*enumerate(texts), (6, "to " * 300)], "doc_id long, text string")
    cut = {r["doc_id"]: r for r in sentence_spans.remove_repeated_passages(table).collect()}
    windows = lambda text: {tuple(w[i:i + 50]) for w in [text.split()] for i in range(len(w) - 49)}
    for first in (0, 2, 4):
        assert cut[first]["text"] == texts[first] and cut[first]["n_removed"] == 0
        assert not windows(texts[first]) & windows(cut[first + 1]["text"]) and cut[first + 1]["n_removed"] > 0
        assert cut[first + 1]["text"].split()[:30] == texts[first + 1].split()[:30]
        assert cut[first + 1]["text"].split()[-30:] == texts[first + 1].split()[-30:]
    assert cut[6]["text"] == "to " * 32


def test_components_match_all_pairs(documents, rows):
    for width in (2, 5):
        sets = [(i, set(near_duplicates.shingle_set(t, width).tolist())) for i, t in rows if i is not None]
        component = {i: i for i, _ in sets}
        for a, x in sets:
            for b, y in sets:
                if a < b and x and y and 100 * len(x & y) >= 80 * len(x | y):
                    low, high = sorted((component[a], component[b]))
                    component = {i: low if c == high else c for i, c in component.items()}
        got = near_duplicates.link_near_duplicates(documents, width).collect()
        assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == component and len(got) == len(rows)
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_captures_meet_the_list_of_their_day(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = spark.createDataFrame([("bad.org", day(5), True), ("bad.org", day(9), False), ("a.good.org", day(3), None), (None, day(1), True)],
                                    "entry string, listed_at timestamp, active boolean")
    captures = [(1, "http://www.BAD.org:80/x?q", day(4)), (2, "http://www.BAD.org:80/x?q", day(5)), (3, "http://bad.org", day(9)),
                (4, "https://u@a.good.org/", day(20)), (5, "https://good.org/", day(20)), (6, None, day(20)), (7, "http://bad.org", None), (2, "http://bad.org/", day(6))]
    table = spark.createDataFrame([(*c, "clash") for c in captures], "page_id long, url string, fetched_at timestamp, blocked string")
    got = sorted((r["page_id"], r["blocked"], r["blocked_by"]) for r in url_filter.filter_captures(table, entries).collect())
    assert [g[:2] for g in got] == [(1, False), (2, True), (2, True), (3, False), (4, True), (5, False), (6, False), (7, False)]


def test_repeated_bytes_match_brute_force(documents, rows):
    texts = [t.encode() for _, t in rows]
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    want = Counter()
    for (doc_id, _), text in zip(rows, texts, strict=True):
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                covered[i:i + 200] = True
        left = np.frombuffer(text, np.uint8)[~covered].tobytes()
        want[doc_id, len(text), int(covered.sum()), int((np.diff(covered.astype(int), prepend=0) == 1).sum()), hashlib.sha256(left).hexdigest()] += 1
    assert Counter(tuple(r)[:5] for r in repeated_bytes.remove_repeated_bytes(documents).collect()) == want


def test_chunked_token_counts_equal_whole_ones(documents, rows):
    path = tokenizer_file("piece_bpe_32k.model")
    processor = token_counts.load_splicer(path).processor
    want = Counter((i, len(t.encode()), len(processor.encode(t))) for i, t in rows)
    assert Counter(tuple(r)[:3] for r in token_counts.count_tokens(documents, path, chunk=700, overlap=20).collect()) == want


def test_texts_without_spaces_are_counted_in_proportion_to_their_length():
    """Characters are counted as they are encoded: chunks of any size give the same count, and none is encoded many times."""
    model = token_counts.load_splicer(tokenizer_file("piece_bpe_32k.model"))
    encoded, starts = [], model.token_starts
    model.token_starts = lambda text: encoded.append(len(text)) or starts(text)
    try:
        for letters in ("abcdefgh", "的一是不了人我在", "ab\n", "a", " ", "ab 的\n\t\u2581é😀  x."):
            for size in (1, 50, 5000):
                text = "".join(RNG.choices(letters, k=size))
                for chunk, overlap in ((7, 2), (300, 16)):
                    encoded.clear()
                    assert token_counts.count_in_chunks(model, text, chunk, overlap) == len(model.processor.encode(text))
                    assert sum(encoded) <= 4 * size
    finally:
        del model.token_starts


def test_archives_round_trip(spark):
    html = ["<p>a</p>", None, "", "WARC/1.1\r\n\r\nx", "é" * 300, "<p>a</p>", "<p>a</p>"]
    pages = [(i, f"http://h{i % 3}.org/{i}?q" if i else None, h) for i, h in enumerate(html)]
    got = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)).collect()
    digest = lambda h: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()
    first: dict = {}
    for i, h in enumerate(html):
        first.setdefault(digest(h), i)
    assert sorted(tuple(r)[:5] for r in got) == [
        (i, len((h or "").encode()), digest(h), *(("response", None) if first[digest(h)] == i else ("revisit", first[digest(h)]))) for i, h in enumerate(html)]
    ordered = sorted(got, key=lambda r: r["history"])
    assert [r["url_key"] for r in ordered] == sorted(r["url_key"] for r in got)


def test_damaged_payloads_are_noticed(spark, scratch):
    pages = spark.createDataFrame([(1, "http://a.org/", "<p>whole</p>")], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/whole", "2000-01-01T00:00:00Z")
    content = b"".join(gzip.decompress(p.read_bytes()) for p in Path(scratch, "whole").glob("part-*"))
    Path(scratch, "damaged").mkdir()
    # Corrupted on purpose for the test, with its length unchanged.
    Path(scratch, "damaged", "part-0.gz").write_bytes(gzip.compress(content.replace(b"whole", b"whale")))
    assert warc.read_index_runs(spark, f"{scratch}/whole").count() == 1
    with pytest.raises(Exception, match="is damaged"):
        warc.read_index_runs(spark, f"{scratch}/damaged").collect()


def test_loser_tree_merges_any_number_of_runs():
    for n in range(9):
        runs = [sorted((str(RNG.randint(0, 30)),) for _ in range(RNG.randint(0, 6))) for _ in range(n)]
        assert list(warc.merge_runs([iter(r) for r in runs])) == sorted(x for r in runs for x in r)
