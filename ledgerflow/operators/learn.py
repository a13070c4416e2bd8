"""A learned job: predict from an invoice's generated fields whether its total is left out.

Logistic regression (Spark ML, trained with distributed aggregation) on
numeric features and hashed categorical features: the party pools grow with
the data, so vendor and currency are hashed into a fixed number of features
instead of building a vocabulary on the driver. Rows are split into training
and held-out sets by a hash of the invoice number, so the split is the same
on every run and partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC = ["num_line_items", "log_subtotal", "tax_share", "month", "weekday"]


def invoice_features(truth: DataFrame) -> DataFrame:
    d = F.try_to_date(F.col("invoice_date"), "yyyy-MM-dd")
    return truth.select(
        "invoice_number", "has_issue", "currency", "vendor_name",
        F.col("num_line_items").cast("double").alias("num_line_items"),
        F.log1p(F.greatest(F.col("subtotal"), F.lit(0.0))).alias("log_subtotal"),
        F.when(F.col("subtotal") > 0, F.col("tax_amount") / F.col("subtotal")).otherwise(F.lit(0.0))
        .alias("tax_share"),
        F.coalesce(F.month(d), F.lit(0)).cast("double").alias("month"),
        F.coalesce(F.dayofweek(d), F.lit(0)).cast("double").alias("weekday"),
        F.col("has_issue").cast("double").alias("label"),
        F.when(F.pmod(F.xxhash64(F.lit(17), F.col("invoice_number")), F.lit(5)) == 0, F.lit("test"))
        .otherwise(F.lit("train")).alias("split"),
    )


def predict_missing_total(truth: DataFrame) -> DataFrame:
    """Scores every invoice: probability that its total is left out, the 0/1 prediction,
    and whether the row was held out from training."""
    feats = invoice_features(truth).fillna({"currency": "", "vendor_name": ""})
    stages = [
        FeatureHasher(inputCols=["currency", "vendor_name"], outputCol="parties", numFeatures=1 << 12),
        VectorAssembler(inputCols=NUMERIC + ["parties"], outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(feats.where(F.col("split") == "train"))
    scored = model.transform(feats)
    return scored.select(
        "invoice_number", "has_issue", "split",
        vector_to_array("probability")[1].alias("probability"),
        (F.col("prediction") == 1.0).alias("predicted_issue"))
