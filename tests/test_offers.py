"""Test that dish lists are aggregated per menu and never shuffled per hold."""

from pyspark.sql import functions as F

from tests.helpers import get_plan_text, collect_sorted_tuples
from venueloom.operators import offers
from venueloom.operators.menu_pools import (
    OVERSIZED_COL,
    POOL_KEY,
    top_n_per_pool,
    shared,
)
from venueloom.plans.quotes.offers import prepare_hold_offers


def test_messages_are_built_without_shuffle(spark, messy, monkeypatch):
    original_messages, plans = offers.messages, []

    def capture_plan(offers_df):
        plans.append(get_plan_text(original_messages(offers_df)))
        return original_messages(offers_df)

    monkeypatch.setattr(offers, "messages", capture_plan)
    prepare_hold_offers(spark, messy)
    (plan,) = plans
    assert "Exchange" not in plan


def test_top_n_handles_both_oversized_and_regular_shared_pools(spark):
    key_columns = dict.fromkeys(POOL_KEY, F.lit("x")) | {"hotel_code": F.col("id") < 10}
    pools_df = spark.range(1000).withColumns(key_columns | {"kind": F.col("id") % 2})
    depths_df = spark.createDataFrame(
        [(0, 1), (10, 2)], "id long, depth int"
    ).withColumns(key_columns)
    flagged_df = shared(pools_df, pools_df)
    assert flagged_df.filter(OVERSIZED_COL).count() == 990
    top_n_df = top_n_per_pool(flagged_df, depths_df, ["id"], ["kind"])
    assert collect_sorted_tuples(top_n_df, "id") == [
        (n,) for n in (0, 1, 10, 11, 12, 13)
    ]
