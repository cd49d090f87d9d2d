"""Quality rules that compare a text's make-up with what is usual in its language."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.expressions import let, with_numbered_columns
from starhouse.llm.scratch import Scratch

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Frequent function words, one bin each in the word histogram of their language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "on", "with", "as", "be", "at", "by"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "dans", "qui", "par", "pour"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "dem"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "una"],
}

# Usual make-up of running text, in parts of 10,000: characters that are letters, digits, symbols,
# punctuation and white space, by language ("" for any other); and words that are one of
# COMMON_WORDS, in that order, or another.  Measured on generated sample documents, not on a published
# corpus: where real texts differ, pass the shares that ``usual_shares`` finds in texts you trust.
USUAL_CHARS = {
    "en": [8086, 5, 3, 237, 1669],
    "fr": [8085, 7, 2, 239, 1668],
    "de": [8231, 4, 0, 217, 1548],
    "es": [8146, 6, 0, 230, 1618],
    "": [8080, 5, 30, 232, 1653],
}
USUAL_WORDS = {
    "en": [550, 288, 231, 168, 118, 139, 105, 93, 79, 75, 65, 58, 52, 49, 41, 47, 7843],
    "fr": [553, 297, 223, 165, 138, 117, 111, 95, 79, 73, 67, 62, 49, 52, 44, 62, 7811],
    "de": [545, 288, 229, 168, 142, 115, 101, 93, 78, 76, 66, 64, 60, 52, 50, 47, 7826],
    "es": [550, 290, 224, 164, 142, 118, 0, 103, 90, 75, 85, 68, 66, 60, 53, 51, 7861],
}


def count_repeated_words(words: Column) -> Column:
    """Words inside a window of three words that the text has twice or more, the first included."""

    def covered(windows: Column) -> Column:
        # Sorted by content, repeated windows are neighbours; each then covers up to three words.
        before = lambda at: F.get(windows, at - F.lit(1))["window"]
        after = lambda at: F.get(windows, at + F.lit(1))["window"]
        repeated = F.filter(windows, lambda w, at: (w["window"].eqNullSafe(before(at))) | (w["window"].eqNullSafe(after(at))))
        return let(F.sort_array(F.transform(repeated, lambda w: w["at"])), lambda starts: F.aggregate(
            F.transform(starts, lambda start, at: F.least(F.lit(3), F.coalesce(F.get(starts, at + F.lit(1)) - start, F.lit(3)))),
            F.lit(0), lambda total, n: total + n))

    def count(words: Column) -> Column:
        windows = F.transform(F.slice(words, F.lit(1), F.size(words) - 2), lambda word, at: F.xxhash64(
            word, F.get(words, at + F.lit(1)), F.get(words, at + F.lit(2))))
        return let(windows, lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(F.sort_array(F.transform(hashes, lambda h, at: F.struct(h.alias("window"), at.alias("at")))), covered)))

    return F.when(F.size(words) < 4, 0).otherwise(let(words, count)).cast("long")


def text_features(documents: DataFrame, text_column: str, language_column: str) -> DataFrame:
    """Add base counts, a character-class histogram and a common-word histogram for each whole text."""
    language = F.col(language_column)
    frequent = {form for words in COMMON_WORDS.values() for word in words for form in (word, word.capitalize())}
    counted = (documents.withColumn("_text", F.coalesce(text_column, F.lit("")))
               .withColumn("_words", F.array_remove(F.split("_text", BLANKS), ""))
               .withColumn("_common", F.filter("_words", lambda word: word.isin(*frequent)))
               .withColumn("_common", F.concat(F.lit(" "), F.lower(F.array_join("_common", "  ")), F.lit(" ")))
               .withColumn("_solid", F.array_join("_words", ""))
               .withColumn("_marks", F.regexp_replace("_solid", r"\p{L}+", "")))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    without = lambda column, pattern: F.length(F.regexp_replace(column, pattern, ""))

    def occurrences(word: str) -> Column:
        spaced = f" {word} "
        rest = F.octet_length(F.replace("_common", F.lit(spaced), F.lit("")))
        return ((F.octet_length("_common") - rest) / len(spaced.encode())).cast("long")

    bins = reduce(lambda case, item: case.when(language == item[0], F.array(*map(occurrences, item[1]))),
                  COMMON_WORDS.items(), F.when(F.lit(False), F.array(F.lit(0).cast("long"))))
    symbols, digits = f"[{SYMBOLS}]+", "[0-9]+"
    return (counted.withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.length("_solid").cast("long"))
            .withColumn("n_symbols", (F.length("_marks") - without("_marks", symbols)).cast("long"))
            .withColumn("n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
            .withColumn("n_repeat_words", count_repeated_words(F.col("_words")))
            .withColumn("char_bins", F.array(
                F.col("word_chars") - F.length("_marks"), F.length("_marks") - without("_marks", digits), F.col("n_symbols"),
                without("_marks", f"{symbols}|{digits}"), F.length("_text") - F.col("word_chars")).cast("array<long>"))
            .withColumn("word_bins", bins)
            .withColumn("word_bins", F.concat("word_bins", F.array(F.col("n_words") - F.aggregate(
                "word_bins", F.lit(0).cast("long"), lambda total, n: total + n))))
            .drop("_text", "_words", "_common", "_solid", "_marks"))


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Distance from 0 (same shares) to 1 (nothing in common) between two histograms of one length."""

    def shares(bins: Column) -> Column:
        total = F.aggregate(bins, F.lit(0.0), lambda t, n: t + n)
        return let(total, lambda t: F.transform(bins, lambda n: n / F.greatest(t, F.lit(1.0))))

    term = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    parts = F.zip_with(shares(counts), shares(reference), lambda p, q: (term(p, (p + q) / 2) + term(q, (p + q) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda t, x: t + x), F.lit(0.0)))


def usual_shares(trusted: DataFrame, text_column: str = "text", language_column: str = "lang") -> tuple[dict, dict]:
    """Measure ``usual_chars`` and ``usual_words`` for ``judge_quality`` on texts known to be good.

    Every text weighs by its length.  Languages without COMMON_WORDS count only for
    the characters usual in any language; languages without texts are left out.
    """
    rows, text, language = with_numbered_columns(trusted.select(text_column, language_column), text_column, language_column)
    features = text_features(rows, text, language)
    sums = {}
    for bins in ("char_bins", "word_bins"):
        totals = features.select(language, F.posexplode(bins)).groupBy(language, "pos").agg(F.sum("col")).collect()
        sums[bins] = {}
        for name, at, total in totals:
            for group in {name if name in COMMON_WORDS else "", ""}:
                row = sums[bins].setdefault(group, [0] * (5 if bins == "char_bins" else 17))
                row[at] += total
    shares = lambda counts: {name: [round(10_000 * n / max(sum(row), 1)) for n in row] for name, row in counts.items()}
    return shares(sums["char_bins"]), {name: row for name, row in shares(sums["word_bins"]).items() if name}


def judge_quality(documents: DataFrame, text_column: str = "text", language_column: str = "lang",
                  max_char_distance: float = 0.3, max_word_distance: float = 0.28, min_words: int = 50,
                  min_words_for_histogram: int = 100, usual_chars: dict[str, list[int]] | None = None,
                  usual_words: dict[str, list[int]] | None = None) -> DataFrame:
    """Add counts and a verdict to every document; no row is dropped.

    A text fails the base rules with under ``min_words`` words or over half of
    them in repeated windows.  Of the others, a text is rejected if its shares
    of letters, digits, symbols, punctuation and white space lie further than
    ``max_char_distance`` from its language's, or its shares of common words
    further than ``max_word_distance``; the second rule needs
    ``min_words_for_histogram`` words.  The references are given (by default
    ``USUAL_CHARS`` and ``USUAL_WORDS``), so a verdict depends on the document alone.

    A null text has no words and fails.  A null or unknown language has no
    reference for its common words and is compared with the characters usual in
    any language.
    Added columns: ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, char_distance, word_distance, kept``; input
    columns of those names are replaced.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "char_distance",
             "word_distance", "kept"]
    keep = [c for c in documents.columns if c not in added]
    rows, text, language = with_numbered_columns(documents.select(*keep), text_column, language_column)
    counted = text_features(rows, text, language).withColumn(
        "base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    features = Scratch(documents.sparkSession).save(counted, "features")

    def usual(shares: dict[str, list[int]]) -> Column:
        case = reduce(lambda case, lang: case.when(F.col(language) == lang, F.lit(shares[lang])), sorted(shares.keys() - {""}), F.when(F.lit(False), F.lit([0])))
        return case.otherwise(F.lit(shares[""])) if "" in shares else case

    verdict = (F.coalesce(F.col("char_distance") <= max_char_distance, F.lit(True))
               & ((F.col("n_words") < min_words_for_histogram) | F.coalesce(F.col("word_distance") <= max_word_distance, F.lit(True))))
    return (features.withColumn("char_distance", jensen_shannon_distance(F.col("char_bins"), usual(usual_chars or USUAL_CHARS)))
            .withColumn("word_distance", jensen_shannon_distance(F.col("word_bins"), usual(usual_words or USUAL_WORDS)))
            .withColumn("kept", ~F.col("base_failed") & verdict)
            .select(*rows.columns, *added).toDF(*keep, *added))


def build_quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word and line counts of every document, with whether it is fit for training."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    judged = judge_quality(documents)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "char_distance", "word_distance")
