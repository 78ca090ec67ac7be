"""Learned jobs: which reported crimes get an outcome record, and next month's counts.

``outcome_classifier`` trains a logistic regression with Spark ML on crimes
of past months and scores newer ones. Each crime is one row: its earliest
street row in a published month provides the features (crime type as
canonical text, the report's own status, district, whether it has a place),
and the label says whether any outcome row carries its id. Training and
scoring are distributed; the model is a handful of coefficients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimelens.functions.columns import district_from_path, is_valid_month
from crimelens.operators.base import filter_null_ids
from crimelens.operators.quality import canonical_text
from crimelens.schemas import SOURCE_FILE
from crimelens.session import work_folder
from crimelens.sources.stored_tables import read_table, write_table

TRAIN_MONTHS = ("2018-07", "2019-03")
SCORE_MONTHS = ("2019-04", "2019-06")

_CATEGORICAL = ["typeKey", "statusKey", "districtName"]


def _key(c: F.Column) -> F.Column:
    """Category label that is never empty: a prefix, with null marked apart."""
    return F.coalesce(F.concat(F.lit("v:"), c), F.lit("null"))


def crime_features(street: DataFrame, outcomes: DataFrame, path_col: str = SOURCE_FILE) -> DataFrame:
    """One row per crime: crimeId, month, features and label.

    The crime's month is the earliest published month among its street rows;
    its features come from that earliest row (ties broken by the lowest status
    and type text). An aggregate of structs keeps this a map-side combinable
    reduction per id.
    """
    rows = filter_null_ids(street).where(is_valid_month("month"))
    first = rows.groupBy("crimeId").agg(
        F.min_by(
            F.struct(
                F.col("month"),
                _key(canonical_text(F.col("crimeType"))).alias("typeKey"),
                _key(F.col("lastOutcomeCategory")).alias("statusKey"),
                _key(district_from_path(path_col)).alias("districtName"),
                (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).cast("double").alias("located"),
            ),
            F.struct(F.col("month"), F.col("lastOutcomeCategory"), F.col("crimeType")),
        ).alias("f")
    )
    with_outcome = filter_null_ids(outcomes).select("crimeId").distinct().withColumn("label", F.lit(1.0))
    return first.join(with_outcome, "crimeId", "left").select(
        "crimeId", "f.*", F.coalesce(F.col("label"), F.lit(0.0)).alias("label")
    )


def outcome_classifier(street: DataFrame, outcomes: DataFrame, path_col: str = SOURCE_FILE) -> DataFrame:
    """Probability that a crime of 2019-04 to 2019-06 gets an outcome record.

    Trained only on crimes of 2018-07 to 2019-03.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    data = crime_features(street, outcomes, path_col)
    # Fitting reads the training rows once for the categories and once for each step of the regression.
    path = work_folder(street.sparkSession, "training-crimes")
    write_table(data.where(F.col("month").between(*TRAIN_MONTHS)), path)
    train = read_table(street.sparkSession, path)
    score = data.where(F.col("month").between(*SCORE_MONTHS))

    indexer = StringIndexer(inputCols=_CATEGORICAL, outputCols=[f"{c}_i" for c in _CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(
        inputCols=[f"{c}_i" for c in _CATEGORICAL], outputCols=[f"{c}_v" for c in _CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in _CATEGORICAL] + ["located"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    model = Pipeline(stages=[indexer, encoder, assembler, lr]).fit(train)
    return model.transform(score).select(
        "crimeId", vector_to_array(F.col("probability"))[1].cast("double").alias("probability")
    )
