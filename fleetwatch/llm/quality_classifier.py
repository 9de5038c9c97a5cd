"""Scoring documents by co-training on two views of them.

One classifier sees a document's content (how it is written, and the toxic words
that the labels teach), the other its metadata (source, language, size).  In
every round each labels the unlabelled documents that it is most sure of, and
these become training rows of the other.  Such lessons weigh as much as their
teacher proved right beyond chance on held-out documents, and at most as much
as the labelled rows.  A last model, fitted on the held-out documents, weighs
the two views and calibrates their joint score.

Every text is read whole and once for its measures.  Documents that look alike in
both views then count as one weighted row, so the rounds learn from all documents,
labelled or not, without going back to the texts.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.common import save
from fleetwatch.llm.quality_rules import RULES, measures, toxic_words

#: Share of the unlabelled documents that a view labels for the other, round by round.
LESSONS = (0.1, 0.2, 0.4)
#: One labelled document in so many is held out to prove the lessons and to calibrate.
HELD = 4
#: Joint score from which a document is kept.
KEEP = 0.5
#: Most tokens of a view that a classifier tells apart, the commonest first; rarer sources tell it nothing.
TOKENS = 2 ** 18
VIEWS = ("content", "metadata")


def _level(name: str, value: Column) -> Column:
    """A token for the magnitude of ``value``: each level is twice the one before."""
    return F.concat(F.lit(f"{name}="), F.ceil(F.log2(1 + value)).cast("string"))


def views(docs: DataFrame, toxic: dict[str, frozenset]) -> DataFrame:
    """doc_id and the tokens of both views of every row (null texts: empty)."""
    measured = docs.select("doc_id", "source", "lang", "n_chars", measures(toxic).alias("m"))
    written = [_level(r, 1000 * F.col(f"m.{r}")) for r in RULES]
    length = _level("word_length", F.coalesce(F.try_divide("m.word_chars", "m.n_words"), F.lit(0.0)))
    return measured.select(
        "doc_id", F.array(*written, length).alias("content"),
        F.array(F.concat(F.lit("source="), F.coalesce("source", F.lit(""))), F.concat(F.lit("lang="), F.coalesce("lang", F.lit(""))),
                _level("size", F.greatest(F.coalesce("n_chars", F.lit(0)), F.lit(0)))).alias("metadata"))


def _fit(rows: DataFrame, view: str) -> LogisticRegressionModel:
    return LogisticRegression(featuresCol=f"{view}_vector", labelCol="good", weightCol="weight", regParam=0.001,
                              standardization=False, maxIter=25, probabilityCol=f"{view}_p", rawPredictionCol=f"{view}_raw",
                              predictionCol=f"{view}_class").fit(rows)


def _scored(rows: DataFrame, models: dict[str, LogisticRegressionModel]) -> DataFrame:
    for v, m in models.items():
        rows = m.transform(rows).withColumn(f"{v}_score", vector_to_array(f"{v}_p")[1]).drop(
            f"{v}_p", f"{v}_raw", f"{v}_class")
    return rows


def _lessons(teacher: str, taught: DataFrame, proof: DataFrame, share: float, good: float, bad: float) -> DataFrame | None:
    """The ``share`` of unlabelled rows that ``teacher`` is most sure of, in the
    proportion of ``good`` to ``bad`` labelled documents; ties go along.  None if
    the teacher is no better than chance."""
    score, base = F.round(f"{teacher}_score", 3), good / (good + bad)
    low, high = taught.agg(F.percentile(score, [share * (1 - base), 1 - share * base], F.col("weight"))).first()[0] or (0, 1)
    sure = F.when((score >= high) & (score > base), 1.0).when((score <= low) & (score < base), 0.0)
    right = {r["said"]: r["right"] for r in proof.withColumn("said", sure).where("said is not null").groupBy("said").agg(
        (F.sum(F.when(F.col("said") == F.col("good"), F.col("weight")).otherwise(0)) / F.sum("weight")).alias("right")).collect()}
    chosen = taught.withColumn("said", sure).where("said is not null")
    number = {r["said"]: r["n"] for r in chosen.groupBy("said").agg(F.sum("weight").alias("n")).collect()}
    weight = {said: labelled * max(0.0, (right.get(said, 0.0) - chance) / (1 - chance)) / number[said]
              for said, labelled, chance in ((1.0, good, base), (0.0, bad, 1 - base)) if said in number}
    if not any(weight.values()):
        return None
    factor = F.when(F.col("said") == 1, weight.get(1.0, 0.0)).otherwise(weight.get(0.0, 0.0))
    return chosen.select(*[f"{v}_vector" for v in VIEWS], F.col("said").alias("good"),
                         (F.col("weight") * factor).alias("weight")).where("weight > 0")


def quality_scores(docs: DataFrame, labels: DataFrame, lessons: tuple[float, ...] = LESSONS, keep: float = KEEP) -> DataFrame:
    """One row per row of ``docs``: doc_id, the scores of both views, the joint
    score (probability that the document is good) and whether it is kept.  A
    document is good if every label of it says quality 1 and none says toxic.
    Null and empty texts have no words and are scored by that; rows that look
    the same in both views score the same.  Without good and bad labels all
    documents score 1.  ``lessons`` has one entry per round."""
    known = save(labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
                 .agg(F.min("quality").alias("q"), F.max(F.coalesce("toxic", F.lit(0))).alias("t"))
                 .select("doc_id", F.expr("cast(q = 1 and t = 0 as double)").alias("good"), (F.col("t") > 0).alias("toxic"),
                         (F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(HELD)) == 0).alias("held")), "quality-known")
    toxic = toxic_words(docs, known.select("doc_id", "toxic", (~F.col("held")).alias("teaches")))
    rows = save(views(docs, toxic), "quality-views")
    alike = save(rows.join(known.drop("toxic"), "doc_id", "left").groupBy(*VIEWS, "good", "held")
                 .agg(F.count("*").alias("weight")), "quality-patterns")
    number = {(r["held"], r["good"]): r["n"] for r in alike.where("good is not null").groupBy("held", "good").agg(
        F.sum("weight").alias("n")).collect()}
    if len(number) < 4:
        one = F.lit(1.0)
        return rows.select("doc_id", one.alias("content_score"), one.alias("metadata_score"), one.alias("score"),
                           F.lit(True).alias("keep"))

    coders = [CountVectorizer(inputCol=v, outputCol=f"{v}_vector", vocabSize=TOKENS, binary=True).fit(alike) for v in VIEWS]

    def vectors(tokens: DataFrame) -> DataFrame:
        for c in coders:
            tokens = c.transform(tokens)
        return tokens.drop(*VIEWS)

    patterns = vectors(alike)
    train, held, unlabelled = (patterns.where(c) for c in ("good is not null and not held", "held", "good is null"))
    columns = [*[f"{v}_vector" for v in VIEWS], "good", "weight"]
    models = {v: _fit(train, v) for v in VIEWS}
    for share in lessons:
        taught, proof = _scored(unlabelled, models), _scored(held, models)
        told = {view: _lessons(teacher, taught, proof, share, number[False, 1.0], number[False, 0.0])
                for view, teacher in zip(VIEWS, reversed(VIEWS))}
        models |= {v: _fit(train.select(columns).union(more.select(columns)), v) for v, more in told.items() if more}

    both = VectorAssembler(inputCols=[f"{v}_logit" for v in VIEWS], outputCol="joint_vector")

    def logits(scored: DataFrame) -> DataFrame:
        for v in VIEWS:
            p = F.least(F.greatest(f"{v}_score", F.lit(1e-6)), F.lit(1 - 1e-6))
            scored = scored.withColumn(f"{v}_logit", F.log(p / (1 - p)))
        return both.transform(scored)

    joint = _fit(logits(_scored(held, models)), "joint")
    return _scored(logits(_scored(vectors(rows), models)), {"joint": joint}).select(
        "doc_id", "content_score", "metadata_score", F.col("joint_score").alias("score"),
        (F.col("joint_score") >= keep).alias("keep"))
