"""Train a fraud classifier on analyst verdicts and score transactions in batch or streaming mode."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, lit, try_divide

from txwatch.functions.clock import timestamp_literal
from txwatch.functions.measures import sum_of
from txwatch.models.features import feature_input, feature_windows, features
from txwatch.operators.deliveries import get_latest_verdicts
from txwatch.operators.running import running_totals
from txwatch.operators.windows import add_window_totals
from txwatch.plans.inputs import Inputs
from txwatch.sources.outputs import BatchLog
from txwatch.streaming.replay import NO_RESTART, ReplaySchedule, replay
from txwatch.streaming.scoring import find_first_seq_since
from txwatch.streaming.tracking import start_tracking
from txwatch.workspace import (
    Folder,
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
    create_small_dataframe,
    write_table,
)

SCORES_SCHEMA = "seq BIGINT, id BIGINT, fraud_score DOUBLE"
WEIGHTS_SCHEMA = "feature STRING, weight DOUBLE"
INTERCEPT = "intercept"
MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class FraudModel:
    """Logistic regression on `features`, saved as a table of weights and evaluated as a single column expression."""

    weights: dict[str, float]

    @classmethod
    def train(cls, labelled_df: DataFrame) -> FraudModel:
        """Fit to rows with window totals and an `is_fraud` label. If either class is missing, every score is 0.5."""
        feature_cols = features()
        training_df = labelled_df.select(
            array(*feature_cols.values()), col("is_fraud").cast("double")
        ).toDF("x", "label")
        training_df, label_range = materialize_with_metrics(
            training_df, "examples", least=F.min("label"), most=F.max("label")
        )
        if label_range["least"] == label_range["most"]:
            return cls({INTERCEPT: 0.0})
        vectors_df = training_df.withColumn("features", array_to_vector("x"))
        lr_model = LogisticRegression(
            regParam=0.003, maxIter=MAX_ITERATIONS, tol=1e-5
        ).fit(vectors_df)
        if lr_model.summary.totalIterations >= MAX_ITERATIONS:
            raise RuntimeError("The fraud model did not converge.")
        weights = {
            INTERCEPT: lr_model.intercept,
            **dict(zip(feature_cols, lr_model.coefficients)),
        }
        # Round the weights because the last digits depend on task completion order.
        return cls({name: float(f"{weight:.6f}") for name, weight in weights.items()})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FraudModel:
        return cls(
            dict(sorted(spark.read.schema(WEIGHTS_SCHEMA).parquet(path).collect()))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_table(
            create_small_dataframe(spark, list(self.weights.items()), WEIGHTS_SCHEMA),
            path,
        )

    def score(self) -> Column:
        feature_cols = {INTERCEPT: lit(1.0), **features()}
        margin = sum(
            feature_cols[name] * weight for name, weight in self.weights.items()
        )
        return (1 / (1 + exp(-margin))).alias("fraud_score")


def evaluate_scores(labelled_df: DataFrame) -> DataFrame:
    """Return the class counts `n_fraud` and `n_clear`, and the exact ROC AUC of `fraud_score`."""
    fraud_count = col("fraud")
    clear_count = col("clear")
    is_fraud = col("is_fraud")
    counts_df = labelled_df.groupBy("fraud_score").agg(
        count_if(is_fraud), count_if(~is_fraud)
    )
    counts_df = materialize(
        counts_df.toDF("fraud_score", "fraud", "clear"), "verdicts-by-score"
    )
    return (
        running_totals(
            counts_df, [], ["fraud_score"], through={"reached": sum_of(clear_count)}
        )
        .withColumn("wins", fraud_count * (col("reached") - clear_count / 2))
        .agg(
            F.sum(fraud_count).alias("n_fraud"),
            F.sum(clear_count).alias("n_clear"),
            try_divide(
                try_divide(F.sum("wins"), F.sum(fraud_count)), F.sum(clear_count)
            ).alias("auc"),
        )
    )


def _train_and_save(
    inputs: Inputs, window_totals_df: DataFrame, reviewed_before: datetime, path: str
) -> None:
    labels_df = get_latest_verdicts(
        inputs.table("fraud_reviews").filter(
            col("reviewed_at") < timestamp_literal(reviewed_before)
        )
    )
    FraudModel.train(inputs.id_cuts.join(window_totals_df, labels_df)).save(
        inputs.spark, path
    )


def fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut: datetime = datetime(2025, 3, 31),
) -> DataFrame:
    """Train on data available before `cut`, then score every transaction that arrived at or after it.

    Writes `model`, `scores` and `quality`, which evaluates the scores against the final verdicts.
    """
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    input_df = feature_input(
        inputs.transactions.withColumn(
            "is_later", col("arrived_at") >= timestamp_literal(cut)
        ),
        "is_later",
    )
    window_totals_df = materialize(
        add_window_totals(input_df, feature_windows(), inputs.card_cuts), "features"
    )
    _train_and_save(
        inputs, window_totals_df.filter(~col("is_later")), cut, f"{output}/model"
    )

    model = FraudModel.load(spark, f"{output}/model")
    scores_df = write_table(
        window_totals_df.filter("is_later").select("seq", "id", model.score()),
        f"{output}/scores",
    )
    write_table(evaluate_scores(inputs.with_verdicts(scores_df)), f"{output}/quality")
    return scores_df


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: ReplaySchedule = NO_RESTART,
    live_from: datetime = datetime(2025, 3, 31),
) -> DataFrame:
    """Train a `model` on transactions before `live_from`, then stream scores for the rest to `score_log`.

    Streaming state is initialized from the historical transactions, so scores match a batch run.
    A restarted job reuses its saved model.
    """
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    score_log = BatchLog(spark, f"{output}/score_log", SCORES_SCHEMA)
    model_dir = Folder(spark, f"{output}/model")
    if (first_live_seq := find_first_seq_since(inputs.transactions, live_from)) is None:
        return score_log.read()
    history_df = inputs.transactions.filter(col("seq") < first_live_seq)
    spec = feature_windows()
    if not (model_dir / "_SUCCESS").exists():
        _train_and_save(
            inputs,
            add_window_totals(feature_input(history_df), spec, inputs.card_cuts),
            live_from,
            model_dir.path,
        )

    score_col = FraudModel.load(spark, model_dir.path).score()

    def write_scores(window_totals_df: DataFrame, batch_id: int) -> None:
        score_log.append(window_totals_df.select("seq", "id", score_col), batch_id)

    start_query = partial(
        start_tracking,
        admit=feature_input,
        spec=spec,
        sink=write_scores,
        earlier=history_df,
    )
    replay(
        inputs,
        output,
        pace,
        ["card_transactions"],
        start_query,
        {"card_transactions": col("seq") >= first_live_seq},
    )
    return score_log.read()
