"""Quality rules whose cutoffs are proven not to reject too many good texts.

Each rule measures something that bad text has too much of. Texts labelled as good are
the holdout. For each stratum and rule the strictest cutoff is taken for which an exact
binomial test shows that good texts fail it less often than allowed. Strata and rules
share one error probability (Bonferroni). The cutoffs of a rule are tested from lenient
to strict up to the first failure, which needs no further correction. Where the
holdout is too small to prove anything, the rule rejects nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from headway.llm.shared import stored

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
FALSE_REJECTION = 0.02
ERROR = 0.05
# Cutoffs tried for each rule, from strict to lenient: a text that fails one fails all before it.
CUTOFFS = [0.85 ** k for k in range(30, 0, -1)]


def _let(value: Column, then) -> Column:
    """``then`` applied to ``value``, which is computed once for each row."""
    return F.transform(F.array(value), then)[0]


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of WINDOW words found twice or more in the text."""
    def covered(hashes: Column) -> Column:
        def total(placed: Column) -> Column:
            repeated = F.filter(placed, lambda x, j: (
                F.get(placed, j - 1)["h"].eqNullSafe(x["h"]) & (j > 0)) | F.get(placed, j + 1)["h"].eqNullSafe(x["h"]))
            starts = F.array_sort(F.transform(repeated, lambda x: x["i"]))
            none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
            return F.aggregate(starts, none, lambda got, i: F.struct(
                (got["n"] + i + WINDOW - F.greatest(i, got["end"])).alias("n"), (i + WINDOW).alias("end")))["n"]

        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _let(
            F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), total)).otherwise(0)

    return F.when(F.size(words) < WINDOW, 0).otherwise(_let(
        F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1),
                    lambda i: F.xxhash64(F.slice(words, i, WINDOW))), covered))


def measured(docs: DataFrame, stratum: str) -> DataFrame:
    """Counts that the rules build on, for each text of ``docs``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    without = lambda signs: F.length(text) - F.length(F.translate(text, signs, ""))
    counts = _let(F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), _repeat_words(words).cast("long").alias("n_repeat_words")))
    lines = _let(F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\t-\\r]")), lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return docs.select(
        "doc_id", F.col(stratum).cast("string").alias("stratum"), counts.alias("w"), lines.alias("l"),
        (F.length(text) - without(" \t\n\x0b\x0c\r")).cast("long").alias("word_chars"),
        without("#*$%&|<>").cast("long").alias("n_symbols"),
        without("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
    ).select("doc_id", "stratum", "w.*", "l.*", "word_chars", "n_symbols", "n_capitals")


def _rules() -> dict[str, Column]:
    """What each rule measures, as a share from 0 (good) to 1 (bad)."""
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return {"symbols": share("n_symbols", "word_chars"), "capitals": share("n_capitals", "word_chars"),
            "repeated_lines": share("n_dup_lines", "n_lines"), "repeated_words": share("n_repeat_words", "n_words"),
            "long_words": F.least(share("word_chars", "n_words") / 40, F.lit(1.0))}


def _chance_of_at_most(k: Column, n: Column, p: float) -> Column:
    """Probability of at most ``k`` successes in ``n`` draws, summed term by term in logarithms."""
    odds = F.log(F.lit(p / (1 - p)))
    first = n * F.log(F.lit(1 - p))
    start = F.struct(first.alias("term"), F.exp(first).alias("sum"))
    step = lambda got, j: _let(got["term"] + F.log((n - j + 1) / j) + odds, lambda t: F.struct(
        t.alias("term"), (got["sum"] + F.exp(t)).alias("sum")))
    return F.when(k == 0, F.exp(first)).otherwise(
        F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1))), start, step)["sum"])


def proven_cutoffs(counts: DataFrame, good: DataFrame, false_rejection: float = FALSE_REJECTION,
                   error: float = ERROR) -> DataFrame:
    """The strictest proven cutoff of each rule: stratum and a column for each rule, null if none is proven.

    ``counts`` comes from :func:`measured`, ``good`` (doc_id) names the good texts. With
    probability 1 - ``error`` no stratum loses more than ``false_rejection`` of them.
    """
    rules = _rules()
    level = lambda x: sum((x > c).cast("int") for c in CUTOFFS)
    holdout = (counts.join(good.select("doc_id").distinct(), "doc_id", "left_semi")
               .select("stratum", *[level(x).cast("tinyint").alias(r) for r, x in rules.items()])
               .groupBy("stratum", *rules).count())
    by_level = holdout.select("stratum", "count", F.explode(F.array(
        *[F.struct(F.lit(r).alias("rule"), F.col(r).alias("level")) for r in rules])).alias("x"))
    # A text at some level fails all cutoffs up to that one.
    failed = (by_level.select("stratum", "count", "x.rule", F.explode(F.sequence(F.lit(0), F.col("x.level").cast("int")))
                              .alias("level"))
              .groupBy("stratum", "rule", "level").agg(F.sum("count").alias("failed")))
    every = F.explode(F.array(*[F.struct(F.lit(i + 1).alias("level"), F.lit(c).alias("cutoff"))
                                for i, c in enumerate(CUTOFFS)]))
    total = failed.where("level = 0").select("stratum", "rule", F.col("failed").alias("n"), every.alias("c"))
    tests = total.select("stratum").distinct().agg((F.count("*") * len(rules)).alias("tests"))
    allowed = false_rejection / len(rules)
    match = total.select(F.col("stratum").alias("s"), F.col("rule").alias("r"), "n", "c.*")
    k = F.coalesce(F.col("failed"), F.lit(0)).cast("long")
    proven = (match.join(failed, match.s.eqNullSafe(failed.stratum) & (match.r == failed.rule)
                         & (match.level == failed.level), "left")
              .select("s", "r", "cutoff", "n", k.alias("k")).join(F.broadcast(tests))
              .where(F.when(F.col("k") < F.col("n") * allowed, _chance_of_at_most(F.col("k"), F.col("n"), allowed)
                            <= error / F.col("tests")).otherwise(False)))
    return (proven.groupBy(F.col("s").alias("stratum"))
            .agg(*[F.min(F.when(F.col("r") == r, F.col("cutoff"))).alias(f"{r}_cutoff") for r in rules]))


def rule_verdicts(docs: DataFrame, good: DataFrame, stratum: str = "lang",
                  false_rejection: float = FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """Applies fixed base rules and the proven cutoffs to each whole text of ``docs`` (doc_id, text, stratum).

    Returns one row for each input row: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed (fewer than 20 words, or over 30 % of them
    repeated) and kept. Null texts count as empty and fail the base rules. Null is a
    stratum of its own. Repeated rows stay repeated, other columns are ignored, no rows
    give no rows. Without good texts only the base rules reject.
    """
    counts = stored(measured(docs, stratum))
    cutoffs = proven_cutoffs(counts, good, false_rejection, error)
    failed = F.lit(False)
    for rule, value in _rules().items():
        failed = failed | F.coalesce(value > F.col(f"{rule}_cutoff"), F.lit(False))
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    known = cutoffs.withColumnRenamed("stratum", "of")
    return (counts.join(known, F.col("stratum").eqNullSafe(F.col("of")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base.alias("base_failed"), (~base & ~failed).alias("kept")))


def run_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule verdicts for all ``documents``; ``labels`` name the good ones among them."""
    return rule_verdicts(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                         spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1"))
