"""Predicting a brewery's type label from its name and address text.

A Spark ML pipeline (tokens of the name and address, hashed term counts,
inverse document frequency, multinomial logistic regression) is trained on
the latest record of every brewery whose label is one of the thirteen, and
applied to every landed record whose label is unknown or null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopvault.lake import materialize
from hopvault.schema import BREWERY_TYPES, KEY
from hopvault.sources.landing import daily_view, read_landing

TEXT_FIELDS_FOR_TYPE = ("name", "address_1", "street", "city", "state_province", "country")


def with_text(df: DataFrame) -> DataFrame:
    return df.withColumn("text", F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in TEXT_FIELDS_FOR_TYPE])))


def type_pipeline(features: int = 1 << 15, reg: float = 0.02) -> Pipeline:
    """Tokens of the text, hashed term counts, IDF, multinomial regression."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{M}\p{N}]+", minTokenLength=1),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=reg, family="multinomial"),
        ]
    )


@dataclass(frozen=True)
class TypeModel:
    labels: tuple[str, ...]
    pipeline: PipelineModel


def fit_type_model(labelled: DataFrame) -> TypeModel:
    """Fit on rows with ``text`` and a known ``brewery_type``."""
    indexer = StringIndexer(inputCol="brewery_type", outputCol="label", stringOrderType="alphabetAsc").fit(labelled)
    return TypeModel(tuple(indexer.labels), type_pipeline().fit(indexer.transform(labelled)))


def predict_types(model: TypeModel, rows: DataFrame) -> DataFrame:
    """Rows with ``predicted_type`` and its probability ``confidence``."""
    scored = model.pipeline.transform(rows)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=list(model.labels))
    return to_label.transform(scored).withColumn("confidence", F.array_max(vector_to_array("probability")))


def training_rows(views: DataFrame) -> DataFrame:
    """The latest record of each id whose label is one of the thirteen."""
    known = views.where(F.col("brewery_type").isin(*BREWERY_TYPES))
    latest = Window.partitionBy(KEY).orderBy(F.col("snapshot_date").desc())
    return with_text(known.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1).drop("_n"))


def brewery_type_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted type labels for every landed record (day and id) whose label
    is unknown or null, with the model's confidence."""
    views = daily_view(read_landing(spark, source_dir))
    model = fit_type_model(materialize(training_rows(views)))
    unknown = with_text(views.where(F.col("brewery_type").isNull() | ~F.col("brewery_type").isin(*BREWERY_TYPES)))
    served = unknown.withColumnRenamed("brewery_type", "served_type")
    predicted = predict_types(model, served)
    return predicted.select(
        "snapshot_date", KEY, "name", F.col("served_type").alias("brewery_type"), "predicted_type", "confidence"
    )
