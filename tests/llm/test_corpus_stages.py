"""Every stage of the corpus pipeline on odd rows and on columns named like those operators add."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from starhouse.llm import mixing, quality

RNG = random.Random(3)
OTHERS = ["".join(RNG.choices("abdeinorst", k=RNG.randint(5, 9))) for _ in range(3000)]
CLASHING = ["_id", "_key", "_text", "_spans", "_language", "_words", "_common", "_copies", "_copy", "_size", "_pattern", "id", "size",
            "copies", "members", "char_bins", "place", "length", "component", "first", "c0", "c1"]


def text_like(shares, n=300):
    """Made-up prose with the common words of English in the given shares."""
    return " ".join(RNG.choices([*quality.COMMON_WORDS["en"], *OTHERS], [*shares[:-1], *[shares[-1] / 3000] * 3000], k=n)) + "."


@pytest.fixture(scope="module")
def documents(spark):
    plain = [text_like(quality.USUAL_WORDS["en"]) for _ in range(12)]
    texts = [*plain, plain[0], plain[1] + " more", f"{plain[2]} {plain[3]}", None, "", " \n", "one", "# $ % " * 100]
    rows = [(i, t, "en", [None, "a", "b"][i % 3], len(t or ""), *["clash"] * len(CLASHING)) for i, t in enumerate(texts)]
    rows += [rows[4], (None, plain[5], None, "a", 0, *[None] * len(CLASHING))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"{c} string" for c in CLASHING)).repartition(2)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_keep_columns_and_take_odd_rows(spark, documents, name, stage):
    for given in (documents, documents.limit(0)):
        result = stage(spark, given, "")
        rows = result.collect()
        assert bool(rows) == (given is documents)
        if name != "packing":
            assert result.columns == documents.columns
            assert {r[c] for r in rows for c in CLASHING} <= {"clash", None}
    ids = [r["doc_id"] for r in stage(spark, documents, "").collect()]
    expected = {
        "quality rules": lambda: set(range(15)) <= set(ids) and not {15, 16, 17, 18, 19} & set(ids),
        "near duplicates": lambda: {0, 1, 2, 3, 14} <= set(ids) and not {12, 13} & set(ids),
        "repeated passages": lambda: {0, 1, 2, 3, 15, 16} <= set(ids) and not {12, 14} & set(ids),
        "source mix": lambda: not {None, 15, 16, 17} & set(ids) - {None} and max(map(ids.count, range(3))) <= 2,
        "packing": lambda: set(ids) == {None, *range(20)},
    }
    assert expected[name]()


def test_slices_of_any_size_give_the_same_mix(documents, monkeypatch):
    copies = lambda: sorted(map(tuple, mixing.mix_sources(documents).select("doc_id", "size", "copies").collect()), key=str)
    usual = copies()
    monkeypatch.setattr(mixing, "SLICE_ROWS", 0.0001)
    assert copies() == usual


def test_references_measured_on_trusted_texts(spark):
    shares = [200] * 16 + [6800]  # other habits than the default references know
    texts = spark.createDataFrame([(i, text_like(shares, 2000), "en") for i in range(20)], "doc_id long, text string, lang string")
    chars, words = quality.usual_shares(texts)
    assert all(abs(found - given) < 100 for found, given in zip(words["en"], shares, strict=True)) and set(chars) == {"en", ""}
    judged = quality.judge_quality(texts, usual_chars=chars, usual_words=words, max_word_distance=0.1, max_char_distance=0.1)
    assert judged.where("kept").count() == 20
    assert quality.judge_quality(texts, max_word_distance=0.1).where("kept").count() == 0
