import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_matches_sql, utc_datetime, write_tables
from txwatch.functions.aggregates import (
    MEDIAN_RANKS,
    Aggregate,
    distinct_amounts,
    median_amount,
)
from txwatch.functions.measures import count_of, min_of, sum_of
from txwatch.plans.alerts import custom_aggregate_alerts
from txwatch.plans.alerts_sql import ALERTS_WITH_MEDIAN_AND_COUNT
from txwatch.streaming.scoring import stream_custom_aggregates

AMOUNTS = [10.0, -4.0, 0.0, -0.0, 10.0, 32.0]
EXPECTED_FINAL_VALUES = {
    "AVG": 8,
    "SUM": 48,
    "MAX": 32,
    "REFUNDS": 1,
    "SPREAD": 36,
    "STEP": 22,
    "MEDIAN": 5,
    "DISTINCT": 4,
}


def aggregates() -> dict[str, Aggregate]:
    return {
        "REFUNDS": Aggregate(
            col("window_count"), measures={"count": count_of(col("amount") < 0)}
        ),
        "SPREAD": Aggregate(
            col("window_max") - col("window_count"),
            measures={"count": min_of("amount")},
        ),
        "UNUSED": Aggregate(
            col("window_sum"), measures={"sum": sum_of(lit(0)), "max": sum_of(lit(0))}
        ),
        "STEP": Aggregate(
            function=lambda amounts: np.abs(np.diff(amounts)).max(initial=0)
        ),
        "MEDIAN": median_amount(),
        "DISTINCT": distinct_amounts(),
    }


@pytest.mark.parametrize(
    "job", [custom_aggregate_alerts, stream_custom_aggregates], ids=["batch", "live"]
)
def test_aggregates_work_in_batch_and_streaming_without_name_collisions(
    spark, tmp_path, job
):
    rules = [
        (-i, agg_type, 1.0, 60, agg_type, utc_datetime(0))
        for i, agg_type in enumerate(EXPECTED_FINAL_VALUES)
    ]
    payments = [
        (amount, created_at, agg_type)
        for created_at, amount in enumerate(AMOUNTS)
        for agg_type in EXPECTED_FINAL_VALUES
    ]
    transactions = [
        (seq, seq, 1, 2, *payment, utc_datetime(0))
        for seq, payment in enumerate(payments)
    ]
    alerts_df = job(
        spark,
        write_tables(tmp_path, card_transactions=transactions, rule_updates=rules),
        aggregates=aggregates(),
    )
    final_alerts_df = alerts_df.filter(
        col("seq") >= len(payments) - len(EXPECTED_FINAL_VALUES)
    )
    assert {
        alert.window_type: alert.agg_value for alert in final_alerts_df.collect()
    } == EXPECTED_FINAL_VALUES


def test_custom_functions_receive_full_windows_when_hot_key_is_split(
    spark, awkward_dir, short_runs
):
    custom_aggregates = {
        "MEDIAN": Aggregate(function=np.median),
        "COUNT": Aggregate(function=len, violated=lambda count, limit: count > limit),
    }
    alerts_df = custom_aggregate_alerts(spark, awkward_dir, custom_aggregates)
    assert assert_matches_sql(alerts_df, awkward_dir, ALERTS_WITH_MEDIAN_AND_COUNT) > 0


def test_streaming_rejects_rank_aggregate_without_function():
    with pytest.raises(ValueError, match="live job"):
        Aggregate(col("window_lower_middle"), ranks=MEDIAN_RANKS).without_ranks()
