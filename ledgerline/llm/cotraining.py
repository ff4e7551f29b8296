"""A quality classifier trained on two views of a document that teach each other.

One classifier reads the words of a text, the other what is known about the page: its source,
language, length and layout. In each round, the documents without a label of which one view is
sure become examples for the other. At the end both views are calibrated together on examples
that neither has seen, and the combined score judges every document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, FeatureHasher, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint, staged

# Runs of letters, and single other characters, are the words of a text.
WORDS = r"\p{L}+|[^\p{L}\s]"
# Counts as a word of every text, so that the vocabulary is never empty.
TEXT_END = "\x03"


@dataclass(frozen=True)
class Settings:
    """Bounds and thresholds of the training.

    Training uses a sample of about ``max_labelled`` labelled documents, drawn by a hash of the key,
    and every document without a label. A word counts if ``min_documents`` of all documents have it, or
    one in a hundred if there are few.
    A view is sure at a probability of ``sure``. Documents below ``accept_from`` are rejected.
    """

    max_labelled: int = 16_000
    vocabulary: int = 30_000
    min_documents: int = 10
    rounds: int = 2
    sure: float = 0.98
    accept_from: float = 0.5


@dataclass(frozen=True)
class Judge:
    """The trained features, the classifier of each view, and their calibrated combination."""

    features: PipelineModel
    words: object
    page: object
    combined: object


def described(df: DataFrame, text: str) -> DataFrame:
    """Add the page facts; nulls become a value of their own."""
    body = F.coalesce(F.col(text), F.lit(""))
    length = F.length(body)
    lines = F.length(body) - F.length(F.translate(body, "\n", "")) + 1
    marks = F.length(F.regexp_replace(body, r"[\p{L}\p{N}\s.,]+", ""))
    return df.withColumns({
        "_text": F.concat(body, F.lit(TEXT_END)),
        "_source": F.coalesce(F.col("source").cast("string"), F.lit("none")) if "source" in df.columns else F.lit("none"),
        "_lang": F.coalesce(F.col("lang").cast("string"), F.lit("none")) if "lang" in df.columns else F.lit("none"),
        "_length": F.log1p(length.cast("double")),
        "_line": F.log1p(length / lines),
        "_marks": F.least(F.lit(1.0), 5.0 * marks / F.greatest(length, F.lit(1))),
    })


def feature_stages(settings: Settings, examples: int) -> list:
    least = min(settings.min_documents, examples // 100 + 1)
    return [
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=WORDS, gaps=False),
        CountVectorizer(inputCol="_words", outputCol="_content", vocabSize=settings.vocabulary, minDF=least, binary=True),
        FeatureHasher(inputCols=["_source", "_lang"], outputCol="_names", numFeatures=512),
        VectorAssembler(inputCols=["_names", "_length", "_line", "_marks"], outputCol="_page"),
    ]


def view(column: str, label: str = "_good") -> LogisticRegression:
    return LogisticRegression(
        featuresCol=column, labelCol=label, predictionCol=f"{column}_says", rawPredictionCol=f"{column}_raw",
        probabilityCol=f"{column}_sure", maxIter=30, regParam=0.002, standardization=False,
    )


def good(column: str) -> Column:
    """The probability a view gives to a good document."""
    return F.element_at(vector_to_array(column), 2)


def drawn(key: str, share: float, salt: int) -> Column:
    """A draw by hash that keeps about this share of the keys."""
    return F.pmod(F.xxhash64(F.lit(salt), F.col(key)), F.lit(1_000_000)) < F.lit(int(share * 1_000_000) + 1)


def train(df: DataFrame, labels: DataFrame, key: str, text: str, settings: Settings) -> Judge | None:
    """Train on ``labels`` (``key`` and boolean ``good``); None if one kind has no examples."""
    known = labels.where(F.col("good").isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.min("good").alias("good"))
    share = min(1.0, settings.max_labelled / max(1, known.count()))
    own = described(df.select(key, text, *[c for c in ("source", "lang") if c in df.columns and c not in (key, text)]), text)
    features = Pipeline(stages=feature_stages(settings, df.count())).fit(own)
    labelled = F.col("good").cast("double").alias("_good")
    # Only the features are stored, a fraction of the texts' size.
    ready = staged(features.transform(own).select(key, "_content", "_page").join(known, key, "left").select(key, labelled, "_content", "_page"), "features")
    sample = checkpoint(ready.where(F.col("_good").isNotNull() & drawn(key, share, 1)))
    if sample.select("_good").distinct().count() < 2:
        return None

    held_out = drawn(key, 0.25, 3)
    lessons = sample.where(~held_out)
    if lessons.select("_good").distinct().count() < 2:  # too few labels to hold any back
        lessons = sample
    taught = {"_content": lessons, "_page": lessons}
    unlabelled = ready.where(F.col("_good").isNull())
    for _ in range(settings.rounds):
        models = {column: view(column).fit(examples) for column, examples in taught.items()}
        for teacher, pupil in (("_content", "_page"), ("_page", "_content")):
            p = good(f"{teacher}_sure")
            sure = models[teacher].transform(unlabelled).where((p >= settings.sure) | (p <= 1 - settings.sure))
            learnt = sure.withColumn("_good", F.round(p)).select(*ready.columns)
            taught[pupil] = lessons.unionByName(learnt)
    words, page = (view(column).fit(examples) for column, examples in taught.items())
    judged = opinions(sample.where(held_out), words, page)
    if judged.select("_good").distinct().count() < 2:
        judged = opinions(lessons, words, page)
    combined = LogisticRegression(featuresCol="_views", labelCol="_good", probabilityCol="_score", maxIter=50, regParam=0.001)
    return Judge(features, words, page, combined.fit(judged))


def opinions(ready: DataFrame, words, page) -> DataFrame:
    """Add what both views say, as log odds, for the calibration; full certainty stays finite."""
    both = page.transform(words.transform(ready))
    odds = [F.greatest(F.lit(-50.0), F.least(F.lit(50.0), F.element_at(vector_to_array(f"{c}_raw"), 2))).alias(c + "_odds") for c in ("_content", "_page")]
    wide = both.select("*", *odds)
    return VectorAssembler(inputCols=["_content_odds", "_page_odds"], outputCol="_views").transform(wide)


def judge_documents(
    df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", settings: Settings = Settings()
) -> DataFrame:
    """Add ``text_score``, ``page_score``, ``score`` (probabilities of a good document) and
    ``accepted`` to every row of ``df``.

    ``labels`` has ``key`` and a boolean ``good``; a key with several labels is good only if all
    say so. ``source`` and ``lang`` are used where ``df`` has them. Null texts count as empty.
    If the labels don't show both kinds, every document is accepted with null scores. Columns
    of ``df`` with the names of new ones are replaced.
    """
    added = ["text_score", "page_score", "score", "accepted"]
    df = df.drop(*added)
    judge = train(df, labels, key, text, settings)
    if judge is None:
        nothing = {c: F.lit(None).cast("double") for c in added[:3]}
        return df.withColumns(nothing | {"accepted": F.lit(True)})
    scored = judge.combined.transform(opinions(judge.features.transform(described(df, text)), judge.words, judge.page))
    return scored.select(
        *df.columns, good("_content_sure").alias("text_score"), good("_page_sure").alias("page_score"),
        good("_score").alias("score"), (good("_score") >= settings.accept_from).alias("accepted"),
    )
