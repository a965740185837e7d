"""Cluster users into segments with similar spending patterns, so that limits could be set per segment."""

from __future__ import annotations

from dataclasses import astuple, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
    when,
)

from txwatch.plans.inputs import Inputs
from txwatch.workspace import (
    materialize,
    resolve_output_folder,
    create_small_dataframe,
    write_table,
)

FEATURE_COLUMNS = ("n_transactions", "n_receivers", "mean_amount", "max_amount")
MODEL_SCHEMA = "means ARRAY<DOUBLE>, scales ARRAY<DOUBLE>, centres ARRAY<ARRAY<DOUBLE>>"
MAX_ITERATIONS = 1000


def compute_spending_features(transactions: DataFrame) -> DataFrame:
    abs_amount = F.abs("amount").cast("double")
    return transactions.groupBy("user_id").agg(
        count("*").alias("n_transactions"),
        count_distinct("receiver").alias("n_receivers"),
        avg(abs_amount).alias("mean_amount"),
        F.max(abs_amount).alias("max_amount"),
    )


@dataclass(frozen=True)
class Segmentation:
    """K-means model on the output of `compute_spending_features`, log-transformed and scaled to mean 0 and variance 1."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, users_df: DataFrame, n_segments: int) -> Segmentation:
        log_features = [log1p(name) for name in FEATURE_COLUMNS]
        stddevs = (
            when(F.min(feature) < F.max(feature), stddev_pop(feature))
            for feature in log_features
        )
        scales = (coalesce(1 / stddev, lit(0.0)) for stddev in stddevs)
        means, scales = users_df.agg(
            array(*map(avg, log_features)), array(*scales)
        ).first()
        scaler = cls(means, scales, [[0.0] * len(FEATURE_COLUMNS)])
        if not any(scales):
            return scaler
        vectors_df = users_df.select(array_to_vector(scaler.point()).alias("features"))
        kmeans_model = KMeans(
            k=n_segments, seed=1, maxIter=MAX_ITERATIONS, tol=0.01
        ).fit(vectors_df)
        if kmeans_model.summary.numIter >= MAX_ITERATIONS:
            raise RuntimeError("The segments did not converge.")
        return replace(
            scaler,
            centres=sorted(centre.tolist() for centre in kmeans_model.clusterCenters()),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Segmentation:
        return cls(*spark.read.schema(MODEL_SCHEMA).parquet(path).first())

    def save(self, spark: SparkSession, path: str) -> None:
        write_table(create_small_dataframe(spark, [astuple(self)], MODEL_SCHEMA), path)

    def point(self) -> Column:
        return array(
            *(
                (log1p(name) - mean) * scale
                for name, mean, scale in zip(FEATURE_COLUMNS, self.means, self.scales)
            )
        )

    def assign(self, users_df: DataFrame) -> DataFrame:
        """Add `segment`, the index of the nearest cluster centre. Also works for users not seen in training."""
        squared_distances = array(
            *(
                sum(
                    (col("_point")[axis] - coord) ** 2
                    for axis, coord in enumerate(centre)
                )
                for centre in self.centres
            )
        )
        distances_df = users_df.withColumn("_point", self.point()).withColumn(
            "_distances", squared_distances
        )
        nearest_index = array_position("_distances", array_min("_distances")) - 1
        return distances_df.select(
            *users_df.columns, nearest_index.cast("int").alias("segment")
        )


def user_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_segments: int = 6,
) -> DataFrame:
    """Cluster users by transaction count, distinct receivers and amounts, and save the model to `segmentation`."""
    path = f"{resolve_output_folder(spark, output_dir)}/segmentation"
    users_df = materialize(
        compute_spending_features(Inputs(spark, data_dir).transactions), "users"
    )
    Segmentation.fit(users_df, n_segments).save(spark, path)
    return Segmentation.load(spark, path).assign(users_df)
