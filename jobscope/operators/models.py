"""Learned models over postings, built as Spark ML pipelines.

Both models train and score on the cluster: feature extraction, fitting and
prediction are Spark ML stages, so nothing is collected to the driver.

* ``salary_model`` predicts the monthly midpoint from the posting's labels,
  employer and keywords with gradient-boosted trees, which pick up
  interactions such as category x experience. Trees keep every feature of
  every row in memory, so labels are one feature each, and a linear model over
  all keywords and labels gives them the keywords as one more.
* ``category_classifier`` predicts the job category from the title (character
  uni- and bigrams) and the keywords with multinomial naive Bayes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    NGram,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions import salary, text

# Label columns used as categorical features by the salary model.
SALARY_FEATURES = [
    "job_category",
    "job_sub_category",
    "experience_requirement",
    "education_requirement",
    "company_scale",
    "company_category",
]


def _with_keyword_tokens(postings: DataFrame) -> DataFrame:
    return postings.withColumn(
        "_kw", F.coalesce(text.keyword_list(F.col("keywords")), F.array().cast("array<string>"))
    )


def _filled(postings: DataFrame, cols: list[str]) -> DataFrame:
    # A null label is its own category.
    return postings.withColumns({f"_{c}": F.coalesce(F.col(c), F.lit("\u0000null")) for c in cols})


def salary_model(postings: DataFrame, holdout_mod: int = 5, seed: int = 0) -> DataFrame:
    """Predicted midpoint for held-out postings (``idx % holdout_mod == 0``).

    Trains on the other postings with a known midpoint; returns
    ``idx, predicted`` for held-out postings with a known midpoint.
    """
    mid = salary.monthly_midpoint(F.col("min_salary"), F.col("max_salary"))
    data = _filled(_with_keyword_tokens(postings.withColumn("midpoint", mid)), SALARY_FEATURES)
    labels = F.array(*[F.concat(F.lit(f"{c}="), F.col(f"_{c}")) for c in SALARY_FEATURES])
    data = data.withColumn("_tokens", F.concat("_kw", labels))
    held = F.col("idx") % holdout_mod == 0
    train = data.filter(~held & F.col("midpoint").isNotNull())
    test = data.filter(held & F.col("midpoint").isNotNull())
    indexer = StringIndexer(
        inputCols=[f"_{c}" for c in SALARY_FEATURES], outputCols=[f"_{c}_i" for c in SALARY_FEATURES], handleInvalid="keep"
    ).fit(train)
    tokens = HashingTF(inputCol="_tokens", outputCol="_tokens_v", numFeatures=1 << 11)
    # Solved from one pass over the data.
    linear = LinearRegression(
        featuresCol="_tokens_v", labelCol="midpoint", predictionCol="_linear", solver="normal", regParam=0.001
    )
    assemble = VectorAssembler(inputCols=[*indexer.getOutputCols(), "_linear"], outputCol="features")
    gbt = GBTRegressor(
        featuresCol="features", labelCol="midpoint", maxDepth=5, maxIter=25, stepSize=0.2, seed=seed,
        lossType="absolute", maxBins=max(32, *[len(labels) + 1 for labels in indexer.labelsArray]),
    )
    model = Pipeline(stages=[indexer, tokens, linear, assemble, gbt]).fit(train)
    return model.transform(test).select("idx", F.col("prediction").alias("predicted"))


def category_classifier(postings: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Predicted job category for held-out and unlabelled postings.

    Labelled rows with ``idx % holdout_mod != 0`` train the model; it scores
    labelled rows with ``idx % holdout_mod == 0`` and rows without a category.
    """
    data = _with_keyword_tokens(postings).withColumn("_title", F.coalesce(F.col("job_name"), F.lit("")))
    labelled = F.col("job_category").isNotNull()
    held = F.col("idx") % holdout_mod == 0
    train = data.filter(labelled & ~held)
    score = data.filter(~labelled | held)
    chars = RegexTokenizer(inputCol="_title", outputCol="_chars", pattern=".", gaps=False, toLowercase=True)
    bigrams = NGram(n=2, inputCol="_chars", outputCol="_bigrams")
    tf_chars = HashingTF(inputCol="_chars", outputCol="_chars_v", numFeatures=1 << 14)
    tf_bigrams = HashingTF(inputCol="_bigrams", outputCol="_bigrams_v", numFeatures=1 << 16)
    tf_kw = HashingTF(inputCol="_kw", outputCol="_kw_v", numFeatures=1 << 12)
    assemble = VectorAssembler(inputCols=["_chars_v", "_bigrams_v", "_kw_v"], outputCol="features")
    label = StringIndexer(inputCol="job_category", outputCol="_label")
    nb = NaiveBayes(featuresCol="features", labelCol="_label", modelType="multinomial", smoothing=0.1)
    pipeline = Pipeline(stages=[chars, bigrams, tf_chars, tf_bigrams, tf_kw, assemble, label, nb])
    model = pipeline.fit(train)
    labels = model.stages[-2].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return to_name.transform(model.transform(score.drop("job_category"))).select("idx", "predicted")
