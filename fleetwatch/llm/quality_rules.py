"""Quality rules whose cutoffs come with a guarantee.

Every document gets a few measures (symbols, repetition, capitals, toxic words).
A rule rejects documents whose measure exceeds a cutoff.  Which words are toxic
is learned per language from the labels: those that stand in more toxic
documents than chance explains.  For each stratum of documents,
labelled good documents decide how strict each rule may be: the
exact binomial test must show that the rule rejects at most a stated share of
good documents.  Cutoffs of one rule are tested in a fixed order, from lax to
strict, until one fails, which needs no correction; the error probability is
divided among the rules and strata (Bonferroni).  Good documents that taught the
toxic words take no part in these tests.  The number of labels alone decides
which share is tested: the smallest that so many could prove.

Strata are languages, and within them classes of length, so that long documents
have a bound of their own.  A class with too few labels for any share takes the
cutoffs of its language, whose bound then holds for the language as a whole, and
a language with too few takes those of all languages together, whose bound holds
for the whole corpus.  Where even these prove nothing, only the base rules reject.
"""

from __future__ import annotations

import re
from collections import Counter
from math import exp, lgamma, log, log1p

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.common import save, schema_of, split_by_keys, text_function

#: Rule to its cutoffs, from lax to strict.  Shares refer to the characters or words of a text.
RULES = {
    "symbol_share": (0.5, 0.3, 0.2, 0.1, 0.05, 0.03),
    "repeat_share": (0.5, 0.4, 0.3, 0.2, 0.15),
    "line_share": (0.8, 0.6, 0.4, 0.3),
    "capital_share": (0.8, 0.6, 0.4, 0.3),
    "toxic_share": (0.1, 0.05, 0.03, 0.02, 0.01, 0.005),
}
#: Most good documents that one rule may reject, where labels suffice to prove it and where they don't, and the
#: chance that any cutoff breaks this.
FALSE_REJECTIONS, ERROR = (0.01, 0.05), 0.05

#: One good document in so many teaches toxic words; the others prove the cutoffs.
TEACHING = 4
#: Documents in which a word must stand to be judged.
FREQUENT = 5
WORD = re.compile(r"[^\W\d_]+")
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
_CAPITALS = bytes(range(65, 91))

#: Strata up to which the table of cutoffs is copied to every task.
FEW_STRATA = 10_000

MIN_WORDS = 50
#: Numbers of words that part the classes of length, and the mark of all classes together.
LENGTHS, ALL = (500, 2000), -1
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            + ", ".join(f"{r} double" for r in RULES))


def measure(text: str, toxic: frozenset = frozenset()) -> tuple:
    """The values of ``MEASURES`` for one text, given its language's toxic words."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()  # bytes split at SPACES only
    n = len(words)
    if n == 0:
        return 0, 0, 0, 0, 0, *[0.0] * len(RULES)
    chars = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))

    lines = text.split("\n")
    repeated_lines = 0
    if len(lines) > 1:
        with_word = [x for x in lines if x.strip(SPACES)]
        repeated_lines = len(with_word) - len(set(with_word))

    repeated = 0
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) < len(windows):
        count, covered = Counter(windows), 0
        for i, w in enumerate(windows):
            if count[w] > 1:
                repeated += i + 3 - max(covered, i)
                covered = i + 3

    hits = sum(map(toxic.__contains__, WORD.findall(text.lower()))) if toxic else 0
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    return (n, chars, symbols, repeated_lines, repeated, symbols / chars, repeated / n, repeated_lines / len(lines),
            capitals / chars, hits / n)


def measures(toxic: dict[str, frozenset]) -> Column:
    """The measures of whole texts (null: empty), as a struct."""
    schema = schema_of(MEASURES)

    def run(texts: pd.Series, languages: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t or "", toxic.get(x, frozenset())) for t, x in zip(texts, languages)],
                            columns=schema.names)

    return F.pandas_udf(run, schema).asNondeterministic()("text", stratum())


def length_class() -> Column:
    return sum((F.col("m.n_words") > n).cast("int") for n in LENGTHS).alias("length")


def judged_labels(labels: DataFrame) -> DataFrame:
    """One row per labelled document: whether it is toxic, whether it is good
    (every label says quality 1 and none says toxic), and whether it teaches
    toxic words.  Good documents that don't teach prove the cutoffs."""
    good = F.coalesce(F.expr("q = 1 and t = 0"), F.lit(False))
    return (labels.where("doc_id is not null").groupBy("doc_id")
            .agg(F.min("quality").alias("q"), F.max(F.coalesce("toxic", F.lit(0))).alias("t"))
            .select("doc_id", (F.col("t") > 0).alias("toxic"), good.alias("good"),
                    (~good | (F.pmod(F.xxhash64("doc_id", F.lit("teaches")), F.lit(TEACHING)) == 0)).alias("teaches")))


def toxic_words(docs: DataFrame, judged: DataFrame) -> dict[str, frozenset]:
    """The toxic words of each language.  A word counts as toxic if so many of
    the documents that have it are toxic that, by the Chernoff bound, less than
    one word of the language would get there by chance."""
    teachers = save(judged.where("teaches").select("doc_id", "toxic"), "quality-teachers")
    asked, _ = split_by_keys(docs.select("doc_id", "text", stratum()), "doc_id", teachers.select("doc_id"))
    # the empty word stands in every document and so counts them
    found = text_function(lambda text: ([*{"", *WORD.findall(text.lower())}],), "words array<string>")
    counts = save(asked.select("doc_id", "stratum", found("text")["words"].alias("words")).join(teachers, "doc_id")
                  .select("stratum", "toxic", F.explode("words").alias("word")).groupBy("stratum", "word")
                  .agg(F.count("*").alias("n"), F.count_if("toxic").alias("t")).where(F.col("n") >= FREQUENT), "quality-words")
    totals = counts.groupBy("stratum").agg(F.max(F.when(F.col("word") == "", F.col("t") / F.col("n"))).alias("p"),
                                           F.count("*").alias("words"))
    surprise = F.expr("n * (q * ln(q / p) + if(q < 1, (1 - q) * ln((1 - q) / (1 - p)), 0))")
    learned = (counts.join(totals, "stratum").withColumn("q", F.col("t") / F.col("n")).where("q > p and p > 0")
               .where(surprise > F.log("words")).groupBy("stratum").agg(F.collect_list("word").alias("words")))
    return {r["stratum"]: frozenset(r["words"]) for r in learned.collect()}


def at_most(rejected: int, good: int, share: float) -> float:
    """Probability of ``rejected`` or fewer among ``good`` documents if each is
    rejected with probability ``share``: the exact binomial tail."""
    if rejected >= good:
        return 1.0
    return min(1.0, sum(exp(lgamma(good + 1) - lgamma(k + 1) - lgamma(good - k + 1)
                            + k * log(share) + (good - k) * log1p(-share)) for k in range(rejected + 1)))


def cutoffs(measured: DataFrame, judged: DataFrame, rules: dict = RULES,
            false_rejections: tuple[float, ...] = FALSE_REJECTIONS, error: float = ERROR) -> DataFrame:
    """One row per stratum and class of length with its number of good documents, the share of them
    that a rule may reject (null: too few to prove any of ``false_rejections``)
    and the strictest proven cutoff of each rule, or null.  The rows with a null stratum are those of
    all languages together.  ``measured`` has doc_id, stratum, length and a column per rule; ``judged``
    comes from ``judged_labels``."""
    good = judged.where("good and not teaches").select("doc_id")
    over = [F.count_if(F.col(r) > c).alias(f"{r}_{i}") for r, cuts in rules.items() for i, c in enumerate(cuts)]
    counted = measured.join(good, "doc_id", "left_semi").withColumn("at", F.explode(F.array(
        F.struct("stratum", "length"), F.struct("stratum", F.lit(ALL).alias("length")),
        F.struct(F.lit(None).cast("string").alias("stratum"), F.lit(ALL).alias("length"))))).groupBy(
        F.col("at.stratum").alias("stratum"), F.col("at.length").alias("length")).agg(F.count("*").alias("good"), *over)
    # the error is divided among the strata that can prove something: the largest ones, as many as suffice
    provable = lambda share, strata: F.col("good") * log1p(-share) <= log(error / len(rules)) - F.log(strata)
    ranked = counted.withColumn("rank", F.expr("row_number() over (partition by 1 order by good desc, stratum, length)"))
    tested = ranked.withColumn("strata", F.max(F.when(provable(max(false_rejections), F.col("rank")), F.col("rank")))
                               .over(Window.partitionBy(F.lit(1))))
    limit = F.coalesce(*[F.when(provable(x, F.col("strata")), F.lit(x)) for x in sorted(false_rejections)])

    def strictest(rule: str) -> Column:
        cuts = rules[rule]

        def choose(good, limits, tests, *rejected):
            out = []
            for n, share, m, *ks in zip(good, limits, tests, *rejected):
                best = None
                for cut, k in zip(cuts, ks) if share > 0 else ():
                    if at_most(int(k), int(n), share) > error / (len(rules) * int(m)):
                        break
                    best = cut
                out.append(best)
            return pd.Series(out, dtype="float64")

        return F.pandas_udf(choose, "double")("good", "false_rejections", "strata", *[f"{rule}_{i}" for i in range(len(cuts))])

    proven = tested.withColumn("false_rejections", limit).select(
        "stratum", "length", F.struct("good", "false_rejections", *[strictest(r).alias(f"{r}_cutoff") for r in rules]).alias("c"))
    # a language answers for all its classes of length, and a class that can prove something for itself
    classes = F.when(F.col("stratum").isNull(), F.array("length")).when(F.col("length") == ALL, F.array(*map(F.lit, range(len(LENGTHS) + 1)))).otherwise(F.array("length"))
    return (proven.where((F.col("length") == ALL) | F.col("c.false_rejections").isNotNull())
            .select("stratum", F.explode(classes).alias("class"), "length", "c").groupBy("stratum", F.col("class").alias("length"))
            .agg(F.max_by("c", proven["length"]).alias("c")).select("stratum", "length", "c.*"))


def judge(measured: DataFrame, chosen: DataFrame, rules: dict = RULES) -> DataFrame:
    """Add ``base_failed`` (too few words, or more than half of them repeated)
    and ``kept``.  Strata without a proven limit take the cutoffs of all languages
    together.  A language may hold most documents, so they stay where they are
    as long as the cutoffs are few."""
    chosen = save(chosen, "quality-cutoffs")
    common = chosen.where("stratum is null").first()
    if chosen.count() <= FEW_STRATA:
        chosen = F.broadcast(chosen)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))

    def cutoff(rule: str) -> Column:
        fallback = F.lit(common[f"{rule}_cutoff"] if common else None).cast("double")
        return F.when(F.col("false_rejections").isNull(), fallback).otherwise(F.col(f"{rule}_cutoff"))

    over = [F.coalesce(F.col(r) > cutoff(r), F.lit(False)) for r in rules]
    rejected = over[0]
    for o in over[1:]:
        rejected = rejected | o
    return (measured.join(chosen, ["stratum", "length"], "left").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & ~rejected))


def stratum() -> Column:
    """Documents are judged among those of their language."""
    return F.coalesce("lang", F.lit("")).alias("stratum")


def _measured(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame, dict[str, frozenset]]:
    """The measures of every document, the judged labels and the toxic words."""
    judged = save(judged_labels(labels), "quality-labels")
    toxic = toxic_words(docs, judged)
    return save(docs.select("doc_id", stratum(), measures(toxic).alias("m"))
                .select("doc_id", "stratum", length_class(), "m.*"), "quality-measures"), judged, toxic


def quality_verdicts(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """One row per row of ``docs`` with its counts, ``base_failed`` and
    ``kept``.  Without labels only the base rules reject."""
    measured, judged, _ = _measured(docs, labels)
    return judge(measured, cutoffs(measured, judged, **options)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *RULES)


def keep_good(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, unchanged, that the rules keep."""
    measured, judged, toxic = _measured(docs, labels)
    chosen = cutoffs(measured, judged, **options)
    row = F.struct(*[F.col(c) for c in docs.columns])
    verdicts = judge(docs.select(row.alias("row"), stratum(), measures(toxic).alias("m"))
                     .select("row", "stratum", length_class(), "m.*"), chosen)
    return verdicts.where("kept").select("row.*")
