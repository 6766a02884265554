"""Learned models over the cleaned adverts (Spark ML).

* ``price_per_m2_model``: predicts an advert's price per m² from its region,
  offer and property type, layout, floor area and posting month, to value new
  adverts and flag adverts priced far from comparable ones.
* ``missing_area_model``: predicts the floor area from layout, types, region
  and price, for the adverts whose area cannot be recovered from their text
  (which the cleaning job otherwise deletes).

Both are linear regressions on a log scale over one-hot encoded categories,
fitted with the normal-equation solver: one distributed pass aggregates the
Gram matrix, so fitting scales with the data like any aggregation and needs
no iteration over it.  The models learn from four fifths of the adverts;
accuracy is measured on the rest, chosen by a hash of town and floor area, so
a rerun splits the same way and reposts of an advert stay on one side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertflow.plans import listings as L

# One advert in HOLDOUT_BUCKETS goes to the held-out part.
HOLDOUT_BUCKETS = 5


def holdout() -> Column:
    """TRUE for the held-out adverts: those of a fixed fifth of all pairs of town and floor area."""
    return F.pmod(F.xxhash64("City", "livingArea"), F.lit(HOLDOUT_BUCKETS)) == 0


def _months_since_2019(date: str = "Date") -> Column:
    return F.months_between(F.trunc(F.col(date), "month"), F.lit("2019-01-01").cast("date")).cast("double")


def _layout() -> Column:
    """The layout by its room count (ten at most) and kitchen, such as ``2+kk``.

    Layouts are free text; these few kinds, ``other`` and ``none`` keep the
    number of model inputs the same however many texts there are.
    """
    text = F.lower(F.trim("Arrangement"))
    rooms = F.regexp_extract(text, r"^([0-9]{1,2})(?![0-9])", 1).try_cast("int")
    kitchen = F.regexp_extract(text, r"^[0-9]+ *\+ *(kk|1)$", 1)
    named = F.concat_ws("+", F.when(rooms > 10, 10).otherwise(rooms).cast("string"), kitchen)
    return F.when(F.coalesce(text, F.lit("")) == "", "none").when(rooms.isNull(), "other").otherwise(named)


def _categorical(names: list[str]) -> list:
    stages = [
        StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in names
    ]
    stages.append(
        OneHotEncoder(
            inputCols=[f"{c}__idx" for c in names], outputCols=[f"{c}__vec" for c in names], handleInvalid="keep"
        )
    )
    return stages


def _regression(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    assembler = VectorAssembler(
        inputCols=[f"{c}__vec" for c in categorical] + numeric, outputCol="features", handleInvalid="keep"
    )
    lr = LinearRegression(
        featuresCol="features", labelCol=label, predictionCol="__prediction", solver="normal", regParam=0.01
    )
    return Pipeline(stages=_categorical(categorical) + [assembler, lr])


@dataclass
class Fitted:
    model: PipelineModel
    holdout_rmse: float
    holdout_r2: float
    baseline_rmse: float


def _fit(features: DataFrame, pipeline: Pipeline, label: str) -> Fitted:
    """Fits the pipeline on four fifths of the adverts and evaluates it on the held-out fifth."""
    data = features.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = data.where(~F.col("__holdout")), data.where(F.col("__holdout"))
        model = pipeline.fit(train)
        scored = model.transform(test)
        ev = RegressionEvaluator(labelCol=label, predictionCol="__prediction")
        rmse = ev.evaluate(scored, {ev.metricName: "rmse"})
        r2 = ev.evaluate(scored, {ev.metricName: "r2"})
        mean = train.agg(F.avg(label)).first()[0]
        baseline = test.agg(F.sqrt(F.avg((F.col(label) - F.lit(mean)) ** 2))).first()[0]
        return Fitted(model, rmse, r2, baseline)
    finally:
        data.unpersist()


# --- price per m² -----------------------------------------------------------------

PRICE_CATEGORIES = ["Region", "offerType", "propertyType", "layout", "region_offer"]
PRICE_NUMERIC = ["log_area", "month_index"]


def price_features(clean: DataFrame) -> DataFrame:
    """Model inputs for price per m²: categories, log area, month index, log price per m²."""
    return clean.select(
        "Id",
        "Date",
        "Region",
        "offerType",
        "propertyType",
        _layout().alias("layout"),
        F.concat_ws("|", "Region", "offerType").alias("region_offer"),
        F.log(F.col("livingArea").cast("double")).alias("log_area"),
        _months_since_2019().alias("month_index"),
        "PricePerM2",
        F.log(F.col("PricePerM2").cast("double")).alias("log_ppm2"),
        holdout().alias("__holdout"),
    )


def fit_price_per_m2(clean: DataFrame) -> Fitted:
    """The price-per-m² model with its held-out accuracy."""
    return _fit(price_features(clean).where("PricePerM2 > 0"), _regression(PRICE_CATEGORIES, PRICE_NUMERIC, "log_ppm2"), "log_ppm2")


def score_price_per_m2(clean: DataFrame, fitted: Fitted, outlier_sigmas: float = 3.0) -> DataFrame:
    """Every advert with its predicted price per m², the actual-to-predicted ratio and an outlier flag.

    An advert whose price per m² rounds to 0 has no ratio and counts as an outlier.
    """
    scored = fitted.model.transform(price_features(clean))
    residual = F.col("log_ppm2") - F.col("__prediction")
    return scored.select(
        "Id",
        "Date",
        "Region",
        "offerType",
        "propertyType",
        "PricePerM2",
        F.exp("__prediction").alias("predicted_ppm2"),
        F.exp(residual).alias("price_ratio"),
        F.coalesce(F.abs(residual) > F.lit(outlier_sigmas * fitted.holdout_rmse), F.lit(True)).alias("is_outlier"),
        F.col("__holdout").alias("held_out"),
    )


# --- floor area ---------------------------------------------------------------------

AREA_CATEGORIES = ["Region", "offerType", "propertyType", "layout", "type_offer"]
AREA_NUMERIC = ["log_price"]


def area_features(df: DataFrame, area: str | None) -> DataFrame:
    """Model inputs for floor area: categories, log price and, when given, the log area."""
    cols = [
        "Id",
        "Region",
        "offerType",
        "propertyType",
        "Arrangement",
        _layout().alias("layout"),
        F.concat_ws("|", "propertyType", "offerType").alias("type_offer"),
        F.log(F.greatest(F.col("Price").cast("double"), F.lit(1.0))).alias("log_price"),
        holdout().alias("__holdout"),
    ]
    if area is not None:
        cols += [F.col(area).alias("livingArea"), F.log(F.col(area).cast("double")).alias("log_area")]
    return df.select(*cols)


def fit_missing_area(clean: DataFrame) -> Fitted:
    """The floor-area model, trained on the cleaned adverts, with its held-out accuracy."""
    features = area_features(clean, "livingArea").where(F.col("livingArea") > 0)
    return _fit(features, _regression(AREA_CATEGORIES, AREA_NUMERIC, "log_area"), "log_area")


def predict_missing_area(trace: DataFrame, fitted: Fitted) -> DataFrame:
    """Adverts whose area no text could recover, with a predicted floor area."""
    missing = L.normalized_text(trace.where(F.col(L.DEL_MISSING)))
    scored = fitted.model.transform(area_features(missing, None))
    return scored.select(
        "Id",
        "Region",
        "offerType",
        "propertyType",
        "Arrangement",
        F.exp("__prediction").alias("predicted_area"),
        F.round(F.exp("__prediction")).cast("decimal(38,0)").alias("livingArea"),
    )
