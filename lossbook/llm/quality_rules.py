"""Quality rules with thresholds learned from the corpus, in DataFrame operations only.

Every document gets a few measures (words, symbols, repeated lines, repeated runs of
words). Fixed rules catch what is unusable anywhere. For the rest, a document is judged
against its own language and source: mergeable quantile sketches give the usual range
of each ratio there, and documents far outside it are rejected. Small groups use
the merged sketch of their language, or of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.llm.frames import SPACES, read_documents, saved, words_sql

RUN_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Groups with fewer documents use a wider group's range.
MIN_GROUP = 100
#: Interquartile ranges beyond the quartiles that still count as usual.
SPREAD = 3.0
#: Least distance from the quartiles that is ever rejected, by ratio: in uniform groups the range is nearly 0.
MARGINS = {"symbols_per_word": 0.2, "repeated_line_share": 0.3, "chars_per_word": 2.5}


def _let(value: str, name: str, body: str) -> str:
    """SQL that computes ``value`` once and uses it as ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _repeated_words(words: str) -> str:
    """SQL for the number of words that lie in a run of words found twice or more in ``words``."""
    run = ", ".join(f"get(codes, i + {k})" for k in range(RUN_WORDS))
    # Equal runs are neighbours once sorted; each repeated run covers up to the next one's start.
    places = ("sort_array(transform(filter(pairs, (p, k) -> coalesce(p.h = get(pairs, k - 1).h, false) "
              "OR coalesce(p.h = get(pairs, k + 1).h, false)), p -> p.i))")
    covered = (f"aggregate(transform(starts, (s, k) -> least({RUN_WORDS}, coalesce(get(starts, k + 1) - s, {RUN_WORDS}))), "
               "0L, (a, n) -> a + n)")
    from_pairs = _let("sort_array(transform(runs, (h, i) -> named_struct('h', h, 'i', i)))", "pairs", _let(places, "starts", covered))
    from_runs = f"if(size(array_distinct(runs)) = size(runs), 0L, {from_pairs})"
    runs = f"transform(sequence(0, size(codes) - {RUN_WORDS}), i -> xxhash64({run}))"
    return _let(f"transform({words}, w -> xxhash64(w))", "codes",
                f"if(size(codes) <= {RUN_WORDS}, 0L, {_let(runs, 'runs', from_runs)})")


def measures(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the measures of each row's whole text (null: no words)."""
    text = "coalesce(text, '')"
    of_words = _let(words_sql("text"), "words", "named_struct('n_words', cast(size(words) AS long), "
                                    "'word_chars', cast(length(array_join(words, '')) AS long), "
                                    f"'n_repeat_words', {_repeated_words('words')})")
    lines = f"filter(split({text}, '\\\\n'), l -> btrim(l, {SPACES}) <> '')"
    of_lines = _let(lines, "lines", "named_struct('n_lines', cast(size(lines) AS long), "
                                    "'n_dup_lines', cast(size(lines) - size(array_distinct(lines)) AS long))")
    return (docs.select("doc_id", "lang", "source", F.expr(of_words).alias("w"), F.expr(of_lines).alias("l"),
                        F.expr(f"cast(regexp_count({text}, '[#*$%&|<>]') AS long)").alias("n_symbols"))
                .select("doc_id", "lang", "source", "w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines",
                        "w.n_repeat_words", "l.n_lines"))


def _ratios() -> dict[str, Column]:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / words, "repeated_line_share": F.col("n_dup_lines") / lines,
            "chars_per_word": F.col("word_chars") / words}


def usual_ranges(measured: DataFrame) -> DataFrame:
    """Lowest and highest usual value of each ratio per lang and source, for documents that pass the fixed rules."""
    names = list(MARGINS)
    sketches = measured.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(ratio).alias(name) for name, ratio in _ratios().items()))

    def merged(keys: list[str], mark: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(F.sum("n").alias(f"n{mark}"), *(F.kll_merge_agg_double(c).alias(f"{c}{mark}") for c in names))

    wide = (sketches.join(merged(["lang"], "_lang").withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang")))
                    .crossJoin(merged([], "_all")))  # one row
    bounds = []
    for name, margin in MARGINS.items():
        sketch = F.when(F.col("n") >= MIN_GROUP, F.col(name)).when(F.col("n_lang") >= MIN_GROUP, F.col(f"{name}_lang")).otherwise(F.col(f"{name}_all"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        reach = SPREAD * (high - low) + margin
        bounds += [(low - reach).alias(f"{name}_low"), (high + reach).alias(f"{name}_high")]
    return wide.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *bounds)


def judge(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang, source): its measures and the verdict ``kept``.

    Null and empty texts have no words and fail the fixed rules. Null languages and sources
    form groups of their own. Further columns of ``docs`` are ignored.
    """
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = saved(measures(docs).withColumn("base_failed", base), "quality-measures")
    usual = F.lit(True)
    for name, ratio in _ratios().items():
        usual = usual & F.coalesce(ratio.between(F.col(f"{name}_low"), F.col(f"{name}_high")), F.lit(True))
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return (measured.join(usual_ranges(measured), same_group, "left")
                    .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                            (~F.col("base_failed") & usual).alias("kept"), "n_lines"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(read_documents(spark, folder))
