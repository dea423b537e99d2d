"""Quality rules whose thresholds follow each language and source.

Every measure of a text (symbols, word length, capitals, repeated lines and
word sequences) is sketched per language and source.  A document is rejected
if one of its measures lies far outside the middle half of its own group, so a
source of tables or a language of long words is judged by its own habits.  A
small group leans on its whole language, the less the larger it is.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tyrebook.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Measure -> the least spread that its group is taken to have.  A group of equal texts would
#: otherwise reject every small difference.
SPREADS = {"symbols_a_word": 0.1, "chars_a_word": 0.6, "capitals_a_char": 0.03, "repeated_lines": 0.12,
           "repeated_words": 0.12}
#: A document this many spreads beyond the middle half of its group is rejected.
REACH = 3.0
#: A group's quartiles are mixed with its language's, which count as so many documents.
LANGUAGE_WEIGHT = 100


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where a lambda inside uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Number of words in three-word windows that are found twice or more, the first included."""
    windows = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                      F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(ordered, lambda o: F.filter(o, lambda s, k: F.coalesce(
            s["h"] == F.get(o, k - 1)["h"], F.lit(False)) | F.coalesce(s["h"] == F.get(o, k + 1)["h"], F.lit(False))))
        return F.size(F.array_distinct(F.flatten(F.transform(
            twice, lambda s: F.array(s["i"], s["i"] + 1, s["i"] + 2)))))

    return _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def _repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    return _let(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def measures(text: Column) -> Column:
    """A struct of the counts that the rules use; a null text has no word."""
    whole = F.coalesce(text, F.lit(""))

    def counted(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
                        _repeated_lines(whole).cast("long").alias("n_dup_lines"),
                        _repeated_words(words).cast("long").alias("n_repeat_words"),
                        F.size(F.split(whole, "\n")).cast("long").alias("n_lines"),
                        F.regexp_count(whole, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))

    return _let(F.filter(F.split(whole, r"[\x20\x09-\x0D]+"), lambda w: w != ""), counted)


def judge(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``row`` (a struct of the named columns), ``counts`` (see :func:`measures`), ``base_failed``
    and ``kept`` for every document.

    Texts under 50 words, or with over half of their words in repeated
    three-word windows, fail at once and take no part in the thresholds.  Null
    languages and sources form groups of their own; ids may be null or repeat;
    an empty table gives no rows.
    """
    m = F.col("counts")
    ratios = {name: F.try_divide(m[part], m[whole]) for name, part, whole in (
        ("symbols_a_word", "n_symbols", "n_words"), ("chars_a_word", "word_chars", "n_words"),
        ("capitals_a_char", "n_capitals", "word_chars"), ("repeated_lines", "n_dup_lines", "n_lines"),
        ("repeated_words", "n_repeat_words", "n_words"))}
    failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    measured = stored(docs.select(F.struct(*columns).alias("row"), F.coalesce("lang", F.lit("")).alias("lang"),
                                  F.coalesce("source", F.lit("")).alias("source"), measures(F.col("text")).alias("counts"))
                      .withColumn("base_failed", failed), "quality-measures")
    sound = measured.where("not base_failed").select("lang", "source", *[r.alias(n) for n, r in ratios.items()])
    groups = stored(sound.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("size"), *[F.kll_sketch_agg_double(n).alias(n) for n in ratios]), "quality-sketches")
    languages = groups.groupBy("lang").agg(*[F.kll_merge_agg_double(n).alias(f"all_{n}") for n in ratios])
    quartiles = F.array(F.lit(0.25), F.lit(0.75))

    def mixed(name: str) -> Column:
        own, whole = (F.kll_sketch_get_quantile_double(c, quartiles) for c in (name, f"all_{name}"))
        return F.zip_with(own, whole, lambda a, b: (F.col("size") * a + LANGUAGE_WEIGHT * b) / (F.col("size") + LANGUAGE_WEIGHT))

    limits = groups.join(languages, "lang").select("lang", "source", *[mixed(n).alias(n) for n in ratios])

    def outside(name: str) -> Column:
        low, high = F.get(F.col(name), F.lit(0)), F.get(F.col(name), F.lit(1))
        reach = REACH * F.greatest(high - low, F.lit(SPREADS[name]))
        return (ratios[name] < low - reach) | (ratios[name] > high + reach)

    beyond = reduce(Column.__or__, [outside(n) for n in ratios])
    return measured.join(limits, ["lang", "source"], "left").select(
        "row", "counts", "base_failed", (~F.col("base_failed") & ~F.coalesce(beyond, F.lit(False))).alias("kept"))
