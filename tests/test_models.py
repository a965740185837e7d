from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest

from tests.support import utc_datetime, run_sql, write_tables, read_rows
from txwatch.models.anomalies import ANOMALY_FEATURES, anomaly_scores
from txwatch.models.classifier import FraudModel, fraud_classifier, stream_model_scoring
from txwatch.models.features import feature_input, feature_windows
from txwatch.models.segments import FEATURE_COLUMNS, Segmentation, user_segments
from txwatch.operators.windows import add_window_totals
from txwatch.plans.inputs import Inputs
from txwatch.plans.inputs_sql import TRANSACTIONS, VERDICTS
from txwatch.streaming.replay import ReplaySchedule

TRAIN_CUTOFF = datetime(2025, 3, 31, tzinfo=UTC)


def compute_auc(scores: list[tuple[int, float]], data_dir: str) -> float:
    labels = dict(run_sql(data_dir, f"WITH {VERDICTS} SELECT * FROM verdicts"))
    labelled = [
        (labels[payment_id], value)
        for payment_id, value in scores
        if payment_id in labels
    ]
    is_fraud, score = map(np.array, zip(*labelled))
    return (pd.Series(score).rank()[is_fraud].mean() - (is_fraud.sum() + 1) / 2) / (
        ~is_fraud
    ).sum()


def get_valid_seqs(data_dir: str, condition: str = "true") -> list[int]:
    rows = run_sql(
        data_dir, f"{TRANSACTIONS} SELECT seq FROM transactions WHERE {condition}"
    )
    return sorted(seq for (seq,) in rows)


def test_classifier_has_high_auc_on_holdout_set(spark, medium_dir, tmp_path):
    scores = fraud_classifier(spark, medium_dir, str(tmp_path)).collect()
    assert sorted(row.seq for row in scores) == get_valid_seqs(
        medium_dir, f"arrived_at >= '{TRAIN_CUTOFF}'"
    )
    assert all(0 <= row.fraud_score <= 1 for row in scores)
    auc = compute_auc([row[1:] for row in scores], medium_dir)
    assert auc > 0.85
    assert spark.read.parquet(f"{tmp_path}/quality").first().auc == pytest.approx(
        auc, abs=1e-9
    )


def test_weekly_window_is_complete_for_row_ten_days_late(spark, tmp_path):
    rows = [
        (seq, seq, 1, 2, 5.0, day * 86_400, "A", utc_datetime(17 * 86_400))
        for seq, day in enumerate([0, 3, 17, 7])
    ]
    transactions_df = Inputs(
        spark, write_tables(tmp_path, card_transactions=rows)
    ).transactions
    features_df = add_window_totals(feature_input(transactions_df), feature_windows())
    assert [row.week_count for row in sorted(features_df.collect())] == [1, 2, 1, 3]


def write_modified_reviews(data_dir: str, output_dir, label_fn) -> str:
    reviews = [
        {**review, "is_fraud": label_fn(review)}.values()
        for review in read_rows(data_dir, "fraud_reviews")
    ]
    transactions = [row.values() for row in read_rows(data_dir, "card_transactions")]
    return write_tables(
        output_dir, card_transactions=transactions, fraud_reviews=reviews
    )


def test_reviews_after_cutoff_do_not_leak_into_training(spark, awkward_dir, tmp_path):
    late_fraud_dir = write_modified_reviews(
        awkward_dir, tmp_path, lambda review: review["reviewed_at"] >= TRAIN_CUTOFF
    )
    assert {
        row.fraud_score for row in fraud_classifier(spark, late_fraud_dir).collect()
    } == {0.5}


def test_streaming_scores_match_batch_scores_across_restart(
    spark, awkward_dir, tmp_path
):
    stream_scores = stream_model_scoring(
        spark, awkward_dir, str(tmp_path), ReplaySchedule(batches=2, stop_after=1)
    ).collect()
    first_seq = get_valid_seqs(awkward_dir, f"arrived_at >= '{TRAIN_CUTOFF}'")[0]
    assert sorted(row.seq for row in stream_scores) == get_valid_seqs(
        awkward_dir, f"seq >= {first_seq}"
    )

    features_df = add_window_totals(
        feature_input(Inputs(spark, awkward_dir).transactions), feature_windows()
    )
    batch_scores = dict(
        features_df.select(
            "seq", FraudModel.load(spark, f"{tmp_path}/model").score()
        ).collect()
    )
    assert len({row.fraud_score for row in stream_scores}) > 100
    assert all(
        row.fraud_score == pytest.approx(batch_scores[row.seq], abs=1e-9)
        for row in stream_scores
    )


def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, any_dir, tmp_path
):
    segments_df = user_segments(spark, any_dir, str(tmp_path))
    users = pd.DataFrame(sorted(segments_df.collect()), columns=segments_df.columns)
    select_list = "user_id, count(*), count(DISTINCT receiver), avg(abs(amount::DOUBLE)), max(abs(amount))"
    expected = run_sql(
        any_dir,
        f"{TRANSACTIONS} SELECT {select_list} FROM transactions GROUP BY ALL ORDER BY 1",
    )
    np.testing.assert_allclose(users[["user_id", *FEATURE_COLUMNS]], expected)

    points = np.log1p(users[list(FEATURE_COLUMNS)])
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(users.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.95
    assert (
        distances[users.index, users.segment].sum()
        <= (points.to_numpy() ** 2).sum() / 2
    )

    assigned_df = Segmentation.load(spark, f"{tmp_path}/segmentation").assign(
        segments_df.drop("segment")
    )
    assert [row.segment for row in sorted(assigned_df.collect())] == list(users.segment)


def test_anomaly_scores_detect_fraud_without_labels(spark, medium_dir):
    scores = anomaly_scores(spark, medium_dir).collect()
    assert (
        compute_auc([(row.id, row.anomaly_score) for row in scores], medium_dir) > 0.75
    )


def test_every_valid_transaction_has_anomaly_score(spark, awkward_dir):
    scores = anomaly_scores(spark, awkward_dir).collect()
    assert sorted(row.seq for row in scores) == get_valid_seqs(awkward_dir)
    assert all(
        0 <= row.anomaly_score < 100 and row.strangest_trait in ANOMALY_FEATURES
        for row in scores
    )
