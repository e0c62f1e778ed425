"""Severity of toxic language by cumulative-link ordinal regression on sparse word features.

Documents have ordered grades 0, 1, 2, ... The model keeps one weight per word and one
intercept per threshold: P(grade >= k) = logistic(words . weights + intercept_k). It is
fitted as one logistic regression in which every labelled document stands once per threshold,
marked with the threshold and asked whether its grade reaches it; the weights are thereby
shared, and the intercepts fall in order. The expected severity is the sum of P(grade >= k).

Training takes a bounded number of labelled documents; every document is scored, whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.text import read, stored

MAX_LABELLED = 8_000
MAX_VOCABULARY = 50_000
MARKER_SHARE = 0.95
SEVERITY_STEPS = (2, 4)  # distinct marker words from which a toxic text is graded 2 and 3


def terms(text: Column) -> Column:
    """Distinct lower-case words, and their beginnings of four and of five characters; none for NULL.

    Beginnings stand for a word in all its inflections, also those that no labelled text holds.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    words = F.array_distinct(words)
    stems = F.array_distinct(F.transform(words, lambda w: F.substring(w, 1, 5)))
    return F.array_distinct(F.concat(words, stems, F.transform(stems, lambda w: F.substring(w, 1, 4))))


@dataclass(frozen=True)
class SeverityModel:
    """Word vocabulary, shared weights and how far each intercept lies from the first."""

    vocabulary: CountVectorizerModel
    regression: LogisticRegressionModel
    shifts: tuple[float, ...]


def labelled_sample(documents: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """``doc_id``, ``toxic`` and ``terms`` of at most ``most`` labelled documents, picked by hash."""
    picked = (
        labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most)
    )
    # At most ``most`` ids are broadcast.
    chosen = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    return chosen.select("doc_id", "toxic", terms(F.col("text")).alias("terms"))


def with_grades(sample: DataFrame) -> DataFrame:
    """Severity grades for documents labelled only toxic or not.

    Clean documents get grade 0. Toxic ones get 1, and more when they hold several marker
    words: words of which nearly all labelled occurrences lie in toxic documents.
    """
    words = sample.select("doc_id", "toxic", F.explode("terms").alias("term"))
    markers = words.groupBy("term").agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count("*").alias("n"))
    markers = markers.where((F.col("t") >= 5) & (F.col("t") >= MARKER_SHARE * F.col("n"))).select("term")
    held = words.where("toxic = 1").join(markers, "term").groupBy("doc_id").agg(F.count("*").alias("_held"))
    held = F.coalesce(F.col("_held"), F.lit(0)), held
    extra = sum((held[0] >= s).cast("int") for s in SEVERITY_STEPS)
    return sample.join(held[1], "doc_id", "left").select(
        "doc_id", "terms", F.when(F.col("toxic") == 1, 1 + extra).otherwise(0).alias("grade"))


def fit_severity(graded: DataFrame, grades: int = len(SEVERITY_STEPS) + 1) -> SeverityModel | None:
    """Fit the model on ``terms`` and integer ``grade`` 0 to ``grades``.

    None when no term is frequent in toxic documents or only one side of the first threshold.
    """
    sides = graded.agg(F.min("grade"), F.max("grade"), F.avg((F.col("grade") > 0).cast("double"))).first()
    if sides[0] != 0 or not sides[1]:
        return None
    counted = graded.select(F.explode("terms").alias("term"), (F.col("grade") > 0).alias("toxic")).groupBy("term").agg(
        F.count_if("toxic").alias("t"), F.count("*").alias("n"))
    # Terms no more frequent in toxic documents than elsewhere say nothing about severity.
    telling = counted.where((F.col("t") >= 3) & (F.col("t") > 2 * F.lit(sides[2]) * F.col("n")))
    terms_ = [r["term"] for r in telling.orderBy(F.desc("t"), "n", "term").limit(MAX_VOCABULARY).collect()]
    if not terms_:
        return None
    vocabulary = CountVectorizerModel.from_vocabulary(terms_, inputCol="terms", outputCol="_words")
    marks = [(F.col("_k") == k).cast("double") for k in range(2, grades + 1)]
    asked = vocabulary.transform(graded).select(
        "_words", "grade", F.explode(F.sequence(F.lit(1), F.lit(grades))).alias("_k")
    ).select("_words", (F.col("grade") >= F.col("_k")).cast("double").alias("label"), array_to_vector(F.array(*marks)).alias("_marks"))
    tasks = int(graded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(_assembled(asked).select("label", "features").repartition(tasks), "severity-examples")
    regression = LogisticRegression(regParam=5e-4, elasticNetParam=0.9, maxIter=60, standardization=False).fit(rows)
    weights = regression.coefficients
    first = len(vocabulary.vocabulary)
    return SeverityModel(vocabulary, regression, (0.0, *(float(weights[first + i]) for i in range(grades - 1))))


def _assembled(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=["_words", "_marks"], outputCol="features").transform(df)


def _margins(rows: DataFrame, model: SeverityModel) -> DataFrame:
    """``rows`` with ``_margin``, the log odds of a grade of at least 1, in place of ``text``."""
    zeros = array_to_vector(F.array(*[F.lit(0.0) for _ in model.shifts[1:]]))
    others = [c for c in rows.columns if c != "text"]
    words = model.vocabulary.transform(rows.select(*others, terms(F.col("text")).alias("terms")))
    scored = model.regression.transform(_assembled(words.select(*others, "_words", zeros.alias("_marks"))))
    return scored.select(*others, vector_to_array("rawPrediction")[1].alias("_margin"))


def severity(documents: DataFrame, model: SeverityModel | None) -> DataFrame:
    """``doc_id``, expected ``severity`` and ``toxic`` (P(grade >= 1) above one half) per document.

    NULL and empty texts hold no words and are scored by the intercepts alone. Without a model
    every severity is 0. Repeated rows each get their own result; other columns are left out.
    """
    if model is None:
        return documents.select("doc_id", F.lit(0.0).alias("severity"), F.lit(False).alias("toxic"))
    expected = sum(1 / (1 + F.exp(-(F.col("_margin") + F.lit(s)))) for s in model.shifts)
    return _margins(documents.select("doc_id", "text"), model).select(
        "doc_id", expected.alias("severity"), (F.col("_margin") > 0).alias("toxic"))


def drop_toxic(documents: DataFrame, model: SeverityModel | None) -> DataFrame:
    """The documents that are not toxic, with their own columns; all of them without a model."""
    if model is None:
        return documents
    rows = documents.select(F.struct("*").alias("_document"), "text")
    return _margins(rows, model).where("_margin <= 0").select("_document.*")


def fitted(documents: DataFrame, labels: DataFrame) -> SeverityModel | None:
    """The model trained on the labelled documents of these tables."""
    sample = stored(labelled_sample(documents, labels), "labelled-documents")
    return fit_severity(stored(with_grades(sample), "graded-documents"))


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    documents = read(spark, folder, "documents")
    return severity(documents, fitted(documents, read(spark, folder, "labels")))
