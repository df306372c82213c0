from datetime import UTC, date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, make_dataframe, collect_rows, write_tables
from venueloom.schemas import CALENDAR, DISHES, EVENTS, HOTELS
from venueloom.session import (
    materialize_with_stats,
    passing_steps,
    get_scratch_dir,
    run_concurrently,
)
from venueloom.sources.tables import Source
from venueloom.sources.warehouse import Warehouse


def ids(df):
    return sorted(row["id"] for row in collect_rows(df))


def test_read_returns_latest_replace_plus_later_appends(spark, output):
    output.append("numbers", spark.range(100, 101))
    snapshot_df = output.replace("numbers", spark.range(2))
    output.replace(
        "numbers", output.read("numbers").select((F.col("id") + 10).alias("id"))
    )
    output.append("numbers", spark.range(20, 21))
    assert ids(Warehouse(spark, output.root).read("numbers")) == [10, 11, 20]
    assert ids(snapshot_df) == [0, 1]


def test_failed_write_is_not_visible_and_can_be_retried(spark, output):
    output.replace("numbers", spark.range(2))
    failing_df = spark.range(50).filter(F.assert_true(F.col("id") < 49).isNull())
    with pytest.raises(Exception, match="is not true"):
        output.replace("numbers", failing_df, "second")
    assert ids(output.read("numbers")) == [0, 1]
    assert ids(output.replace("numbers", spark.range(3), "second")) == [0, 1, 2]


def test_append_with_same_tag_is_idempotent(spark, output):
    output.append("numbers", spark.range(2), "batch-1")
    assert ids(output.append("numbers", spark.range(9), "batch-1")) == [0, 1]
    assert ids(output.read("numbers")) == [0, 1]


def test_release_is_atomic_across_tables(spark, output, stopped_before):
    output.release({"one": spark.range(1), "other": spark.range(1)})
    new_tables = {"one": spark.range(2), "other": spark.range(2)}
    with stopped_before("other"):
        output.release(new_tables)
    pinned_reader = Warehouse(spark, output.root)
    pinned_reader.pin_releases()
    output.release(new_tables)
    assert [ids(pinned_reader.read(table)) for table in new_tables] == [[0], [0]]
    assert [ids(output.read(table)) for table in new_tables] == [[0, 1], [0, 1]]


def test_outlier_dates_share_month_partitions(spark, output):
    rows = [
        {"hotel_id": 1, "event_date": date(year, 5, 5)}
        for year in (1, 1999, 2025, 2100, 9999)
    ]
    output.replace(CALENDAR.name, make_dataframe(spark, CALENDAR, rows))
    (folder,) = output.current_folders(CALENDAR.name)
    assert len(list(Path(folder).glob("event_month=*"))) == 3
    assert_same_rows(
        Source(spark, output.root).calendar, make_dataframe(spark, CALENDAR, rows)
    )


def test_tag_with_path_traversal_is_rejected(spark, output):
    with pytest.raises(ValueError, match="tag"):
        output.replace("numbers", spark.range(1), "../elsewhere")


def test_warehouse_table_takes_precedence_over_input_table(spark, tmp_path):
    folder = write_tables(tmp_path, {HOTELS: [{"id": 1}]})
    assert ids(Source(spark, folder).hotels) == [1]
    Warehouse(spark, folder).replace(
        HOTELS.name, make_dataframe(spark, HOTELS, [{"id": 2}])
    )
    assert ids(Source(spark, folder).hotels) == [2]


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    input_df = spark.createDataFrame(
        [("D1", None, "120", "x")],
        "dish_id string, active boolean, grammage_g string, extra string",
    )
    conformed_df = DISHES.conform(input_df)
    (dish,) = collect_rows(conformed_df)
    assert conformed_df.dtypes == list(DISHES.columns.items())
    assert (dish["veg_flag"], dish["active"], dish["grammage_g"]) == (True, None, 120)


def test_missing_event_timestamps_default_to_current_time(spark):
    started_at = datetime.now(UTC)
    (event,) = collect_rows(EVENTS.conform(spark.range(1)))
    assert started_at <= event["created_at"] == event["updated_at"]


def test_default_warehouse_root_is_under_checkpoint_dir(spark):
    assert Path(Warehouse(spark).root).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_passing_steps_cleans_up_only_its_own_temp_tables(spark):
    scratch_dir = Path(get_scratch_dir(spark))
    existing_df = materialize_with_stats(spark.range(1))
    paths_before = set(scratch_dir.iterdir())
    with passing_steps():
        (temp_df,) = run_concurrently(
            spark, lambda: materialize_with_stats(existing_df)
        )
        retained_df = materialize_with_stats(temp_df, lasting=True)
    assert len(set(scratch_dir.iterdir()) ^ paths_before) == 1
    assert ids(existing_df) == ids(retained_df) == [0]


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))
