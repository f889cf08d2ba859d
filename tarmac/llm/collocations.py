"""Collocation extraction: rank phrases in each language by how strongly their words co-occur."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_min,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tarmac.llm.phrase_tree import count_phrases
from tarmac.operators.lookup import Lookup
from tarmac.workspace import materialise

# The score of a phrase whose parts only ever occur together.
MAX_SCORE = 1_000_000

# Hash bucket counts for the staged per-language top-k, so that no task merges more than 32 buckets' results.
_FREQUENCY_TIERS = (1_024, 32, 1)


@dataclass(frozen=True)
class CollocationRules:
    """Selection thresholds: a candidate has 2 to `max_words` words and at least `min_count` occurrences.

    A candidate is dropped as a fragment if a longer candidate containing it accounts for at least
    `fragment_percent` percent of its occurrences. The `top` highest-scoring phrases are kept per language.
    """

    max_words: int = 4
    min_count: int = 30
    fragment_percent: int = 80
    top: int = 2_000


def find_collocations(
    docs: DataFrame,
    rules: CollocationRules | None = None,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return (lang, rank, phrase, a, l, r, n, score) for each language's top phrases; see `score_phrases`.

    Ranks start at 1, ordered by descending score, then descending count, then the phrase's bytes. Null text
    is treated as empty and a null language as `und`. Texts are not truncated, rows are not deduplicated, and
    other columns are ignored. An empty table or a language with no candidates produces no rows.
    """
    rules = rules or CollocationRules()
    counts = materialise(
        count_phrases(docs, rules.max_words, rules.min_count, text_col, lang_col)
    )
    ranked = score_phrases(counts, rules)
    for n_buckets in _FREQUENCY_TIERS:
        bucket_window = Window.partitionBy(
            "lang", pmod(xxhash64("phrase"), lit(n_buckets))
        )
        rank = row_number().over(
            bucket_window.orderBy(desc("score"), desc("a"), "phrase")
        )
        ranked = ranked.withColumn("rank", rank).filter(col("rank") <= rules.top)
    return ranked.select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def score_phrases(counts: DataFrame, rules: CollocationRules) -> DataFrame:
    """Return (lang, phrase, a, l, r, n, score) for the non-fragment candidates in materialised `count_phrases` output.

    A phrase that occurs `a` times is split into two parts that occur `l` and `r` times. Each split is scored by
    the Dice coefficient 2a / (l + r) in millionths, rounded down. The phrase takes its lowest-scoring split,
    with ties going to the first. `n` is the total word count for the language.
    """
    candidates = counts.filter(col("n_words") > 1).withColumnRenamed("count", "a")
    splits = candidates.withColumn("cut", explode(sequence(lit(1), col("n_words") - 1)))
    halves = array(
        expr("substring_index(phrase, ' ', cut)"),
        expr("substring_index(phrase, ' ', cut - n_words)"),
    )
    parts = splits.select(
        "lang",
        "phrase",
        "a",
        "cut",
        posexplode(array_append(halves, "")).alias("side", "part"),
    )
    # The join key is skewed: a common word is part of many phrases, and every phrase looks up the empty phrase.
    count_lookup = Lookup.measured(
        counts.select("lang", col("phrase").alias("part"), "count")
    )
    part_counts = count_lookup.attach(parts, ["lang", "part"])

    def get_part_count(split: int, side: int) -> Column:
        return F.max(when((col("cut") == split) & (col("side") == side), col("count")))

    def score_split(split: int) -> Column:
        left = get_part_count(split, 0)
        right = get_part_count(split, 1)
        score = call_function(
            "div",
            2 * MAX_SCORE * _to_wide_decimal(F.max("a")),
            _to_wide_decimal(left) + right,
        )
        fields = (
            score.alias("score"),
            lit(split).alias("cut"),
            left.alias("l"),
            right.alias("r"),
        )
        return when(left.isNotNull(), struct(*fields))

    phrases = part_counts.unionByName(
        _extract_subphrases(candidates, rules.max_words), allowMissingColumns=True
    )
    phrases = phrases.groupBy("lang", "phrase").agg(
        F.max("a").alias("a"),
        array_min(array(*map(score_split, range(1, rules.max_words)))).alias("weakest"),
        get_part_count(1, 2).alias("n"),
        coalesce(F.max("longer"), lit(0)).alias("longer"),
    )
    non_fragments = phrases.filter(
        100 * _to_wide_decimal(col("longer"))
        < rules.fragment_percent * _to_wide_decimal(col("a"))
    )
    return non_fragments.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def _extract_subphrases(candidates: DataFrame, max_words: int) -> DataFrame:
    """Return each candidate's proper subphrases of at least two words, with the candidate's count as `longer`."""
    n_words = col("n_words")
    words = F.split("phrase", " ")
    subphrases = [
        when(
            (size < n_words) & (start + size <= n_words),
            array_join(F.slice(words, start + 1, size), " "),
        )
        for size in range(2, max_words + 1)
        for start in range(max_words - size + 1)
    ]
    phrase = explode(array_compact(array(*subphrases))).alias("phrase")
    return candidates.select("lang", phrase, col("a").alias("longer"))


def _to_wide_decimal(count: Column) -> Column:
    """Cast a count to decimal so that products stay exact beyond 64 bits."""
    return count.cast("decimal(20,0)")
