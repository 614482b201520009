"""Classifiers that predict an incident's arrest outcome, category or ward from labeled incidents.

Training rows with identical features are first aggregated into one weighted row, so the cost of
fitting does not depend on the number of incidents.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import (
    CountVectorizer,
    FeatureHasher,
    IndexToString,
    StringIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geometry import grid_cell
from blotter.operators.bounded import materialize_for_join
from blotter.operators.fields import prefilter_by_year, field, select_typed_fields
from blotter.operators.proximity import search_nearest_site
from blotter.operators.ranking import most_frequent
from blotter.sources.datasets import read_incidents
from blotter.storage import materialize, materialize_with_metrics

# Incidents from this year onward are scored; earlier ones are used for training.
_FIRST_SCORING_YEAR = 2020
_WARD_HOLD_OUT_YEAR = 2022


def predict_arrests(incidents: DataFrame, first_scoring_year: int) -> DataFrame:
    """Fit a logistic regression on incidents before ``first_scoring_year`` and score the rest."""
    # Arrest rates drift over time. Extrapolate the trend for at most three years.
    decades = (
        F.least(
            F.greatest(F.year("occurred_at") - first_scoring_year, F.lit(-30)), F.lit(3)
        )
        / 10
    )
    fields = ["category", "place", "domestic"]
    features = [*fields, "time_of_day", "decades"]
    history_df, scoring_df = (
        split_df.withColumn("decades", decades)
        for split_df in _train_test_split_by_year(
            incidents, first_scoring_year, ["arrest", *fields]
        )
    )
    train_df, metrics = materialize_with_metrics(
        history_df.filter(F.col("arrest").isNotNull())
        .groupBy(*features, F.col("arrest").cast("double").alias("label"))
        .count(),
        rows=F.coalesce(F.sum("count"), F.lit(0)),
        arrests=F.coalesce(F.sum(F.col("count") * F.col("label")), F.lit(0)),
    )
    if 0 < metrics["arrests"] < metrics["rows"]:
        hasher = FeatureHasher(
            inputCols=features, outputCol="features", numFeatures=2**14
        )
        # This L2 penalty equals a standard normal prior on each coefficient at any row count.
        regression = LogisticRegression(
            weightCol="count",
            regParam=1 / metrics["rows"],
            standardization=False,
            tol=1e-4,
        )
        scoring_df = (
            Pipeline(stages=[hasher, regression]).fit(train_df).transform(scoring_df)
        )
        probability = vector_to_array("probability")[1]
    else:
        probability = F.lit((metrics["arrests"] + 1) / (metrics["rows"] + 2))
    return scoring_df.select(
        "id", "occurred_at", "arrest", probability.alias("probability")
    )


def predict_categories(incidents: DataFrame, first_scoring_year: int) -> DataFrame:
    """Predict categories from time and location using naive Bayes trained on earlier years."""
    fields = ["place", "domestic", "beat"]
    features = [*fields, "time_of_day"]
    tokens = F.array(*(F.concat_ws("=", F.lit(name), F.col(name)) for name in features))
    history_df, scoring_df = _train_test_split_by_year(
        incidents, first_scoring_year, ["category", *fields]
    )
    train_df, metrics = materialize_with_metrics(
        history_df.filter(F.col("category").isNotNull())
        .groupBy(*features, "category")
        .count(),
        rows=F.count("*"),
    )
    if metrics["rows"]:
        indexer = StringIndexer(inputCol="category", outputCol="label").fit(train_df)
        stages = [
            CountVectorizer(inputCol="tokens", outputCol="features"),
            NaiveBayes(weightCol="count"),
            IndexToString(
                inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
            ),
        ]
        model = Pipeline(stages=stages).fit(
            indexer.transform(train_df.withColumn("tokens", tokens))
        )
        scoring_df = model.transform(scoring_df.withColumn("tokens", tokens))
    else:
        scoring_df = scoring_df.withColumn("predicted_type", F.lit(None).cast("string"))
    return scoring_df.select(
        "id", "occurred_at", F.col("category").alias("actual_type"), "predicted_type"
    )


def predict_wards(
    incidents: DataFrame, held_out_year: int, side: int = 250
) -> DataFrame:
    """Predict the ward of geocoded incidents that have no ward or are held out for validation.

    Each grid cell is labeled with its most frequent ward, which suppresses label noise and bounds
    the model size by the number of cells. Each point gets the ward of the nearest labeled cell.
    """
    needs_prediction = field("ward").isNull() | F.col("incident_year").eqNullSafe(
        held_out_year
    )
    site = F.struct(F.col("ward").alias("site_id"), "site_x", "site_y")
    sites, metrics = materialize_with_metrics(
        select_typed_fields(incidents.filter(~needs_prediction), ["x", "y", "ward"])
        .groupBy(*grid_cell(side), "ward")
        .agg(
            F.count("*").alias("count"),
            F.avg("x").alias("site_x"),
            F.avg("y").alias("site_y"),
        )
        .groupBy("cell_x", "cell_y")
        .agg(most_frequent(site).alias("site"))
        .select("site.*"),
        rows=F.count("*"),
    )
    scoring_df = select_typed_fields(
        incidents.filter(needs_prediction), ["x", "y"], ["id", "ward"]
    )
    scoring_df = scoring_df.select("id", "x", "y", "ward")
    if not metrics["rows"]:
        return scoring_df.withColumn("predicted_ward", F.lit(None).cast("int"))
    scoring_df = materialize(scoring_df)
    nearest = search_nearest_site(
        scoring_df.select("x", "y").distinct(), sites, radius=6 * side
    )
    wards = nearest.select("x", "y", F.col("site_id").alias("predicted_ward"))
    return scoring_df.join(materialize_for_join(wards), ["x", "y"]).select(
        *scoring_df.columns, "predicted_ward"
    )


def arrest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict arrest probability for incidents from 2020 onward, training on earlier years."""
    return predict_arrests(read_incidents(spark, data_dir), _FIRST_SCORING_YEAR)


def category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of incidents from 2020 onward, training on earlier years."""
    return predict_categories(read_incidents(spark, data_dir), _FIRST_SCORING_YEAR)


def ward_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing wards for geocoded incidents, and score 2022 as a holdout set."""
    return predict_wards(read_incidents(spark, data_dir), _WARD_HOLD_OUT_YEAR)


def _train_test_split_by_year(
    incidents: DataFrame, year: int, fields: list[str]
) -> list[DataFrame]:
    """Split incidents at the start of ``year`` and add a three-hour ``time_of_day`` bucket."""
    time_of_day = F.floor(F.hour("occurred_at") / 3).cast("string")
    return [
        select_typed_fields(split_df, ["occurred_at"], ["id", *fields]).withColumn(
            "time_of_day", time_of_day
        )
        for split_df in (
            prefilter_by_year(incidents, last_year=year - 1),
            prefilter_by_year(incidents, year),
        )
    ]
