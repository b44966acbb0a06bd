"""Tests for CSV I/O, the sales calendar, partitioned tables and the checkpoint directory."""

from datetime import UTC, datetime
from types import SimpleNamespace

import pytest

from tests.support import assert_rows_equal
from tillroll.sources.calendar import MAX_CALENDAR_ROWS, SalesCalendar
from tillroll.sources.csv_files import (
    has_line_breaks,
    read_csv,
    write_csv,
    write_single_csv,
)
from tillroll.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    new_scratch_path,
    get_checkpoint_dir,
    checkpoint_to_parquet,
)
from tillroll.sources.sliced_table import GroupSelection, SlicedTable

CALENDAR_SCHEMA = "d string, wm_yr_wk int"
PARTITIONED_SCHEMA = "id int, week int"


def test_read_csv_infers_types_without_schema(spark, tmp_path):
    (tmp_path / "stock.csv").write_text("units,item\n3,TEA")
    stock_df = read_csv(spark, str(tmp_path / "stock.csv"))
    assert stock_df.dtypes == [("units", "int"), ("item", "string")]
    assert_rows_equal(stock_df, [(3, "TEA")])


def test_read_csv_resolves_columns_by_name_and_preserves_string_ids(spark, tmp_path):
    (tmp_path / "stock.csv").write_text("UNITS,note,Item\n3,x,007\n,y,\n")
    stock_df = read_csv(spark, str(tmp_path), "item string, units int")
    assert stock_df.columns == ["item", "units"]
    assert_rows_equal(stock_df, [("007", 3), (None, None)])


@pytest.mark.parametrize(
    ("files", "message"),
    [
        (["item\nTEA"], "lacks 1 column.*units"),
        (["item,units\nTEA,many"], "MALFORMED_RECORD"),
        (["item,units\n1,2", "units,item\n2,1"], "header does not conform"),
    ],
)
def test_read_csv_raises_on_schema_mismatch(spark, tmp_path, files, message):
    for index, text in enumerate(files):
        (tmp_path / f"{index}.csv").write_text(text)
    with pytest.raises(Exception, match=message):
        read_csv(spark, str(tmp_path), "item string, units int").collect()


@pytest.mark.parametrize("breaks", [[], ["a\nb", "a\r\nb", "\r", "\n", '"\n']])
def test_csv_round_trip_preserves_edge_case_values(spark, frame, tmp_path, breaks):
    texts = [
        *breaks,
        "text",
        "#",
        '"',
        '""',
        ",",
        "\\",
        '\\"',
        " ",
        "\ta ",
        "null",
        "\0",
        "﻿é",
    ]
    timestamps = [
        datetime(1, 1, 2, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
    ]
    rows = [
        (text, 2**63 - 1, 1e21 / 3, ts) for text in texts for ts in timestamps
    ] + [(None,) * 4]
    df = frame("text string, id bigint, price double, at timestamp", rows)
    assert has_line_breaks(df) == bool(breaks)

    write_csv(df, str(tmp_path))

    assert_rows_equal(
        read_csv(spark, str(tmp_path), df.schema, multiline=bool(breaks)), rows
    )


@pytest.mark.parametrize("write", [write_csv, write_single_csv])
def test_empty_dataframe_overwrites_csv_with_header_only(frame, tmp_path, write):
    write(frame(PARTITIONED_SCHEMA, [(1, 2), (3, 4)]), str(tmp_path))
    write(frame(PARTITIONED_SCHEMA, []), str(tmp_path))
    assert [path.read_text() for path in tmp_path.glob("*.csv")] == ["id,week\n"]


def test_calendar_maps_days_to_weeks(frame):
    calendar = SalesCalendar(frame(CALENDAR_SCHEMA, [("d_2", 12001), ("d_1", 11952)]))
    assert (calendar.day(2).week, calendar.day(2).week_no) == (12001, 1)
    assert calendar.day_weeks().columns == ["week", "day"]
    assert_rows_equal(calendar.day_weeks(), [(11952, "d_1"), (12001, "d_2")])


@pytest.mark.parametrize(
    ("day_no", "message"), [(1, "2 times"), (2, "no week"), (3, "missing")]
)
def test_day_lookup_requires_exactly_one_week(frame, day_no, message):
    calendar = SalesCalendar(
        frame(CALENDAR_SCHEMA, [("d_1", 1), ("d_1", 1), ("d_2", None)])
    )
    with pytest.raises(ValueError, match=f"d_{day_no}.*{message}"):
        calendar.day(day_no)


def test_rejects_calendar_exceeding_row_limit(spark):
    with pytest.raises(ValueError, match="more than"):
        SalesCalendar(
            spark.range(MAX_CALENDAR_ROWS + 1).selectExpr("id as d", "1 as wm_yr_wk")
        )


@pytest.fixture
def reopen(spark, frame, tmp_path):
    """Return a function that opens a table seeded with one row each for weeks 1, 2 and null."""

    def open_table(**options) -> SlicedTable:
        return SlicedTable(
            spark, str(tmp_path), PARTITIONED_SCHEMA, slice_by="week", **options
        )

    open_table().replace(frame(PARTITIONED_SCHEMA, [(1, 1), (2, 2), (3, None)]))
    return open_table


def test_partition_overwrite_preserves_other_partitions_and_snapshots(reopen, frame):
    snapshot_df = reopen().read()
    reopen().replace(frame(PARTITIONED_SCHEMA, [(4, 2)]), [2])
    assert_rows_equal(reopen().read(), [(1, 1), (4, 2), (3, None)])
    assert_rows_equal(reopen().read([2]), [(4, 2)])
    assert_rows_equal(snapshot_df, [(1, 1), (2, 2), (3, None)])


def test_replace_groups_preserves_other_rows_in_partition(reopen, frame):
    groups = GroupSelection([1, 2], frame("id int", [(1,), (4,), (4,)]))
    assert_rows_equal(reopen().read_groups(groups), [(1, 1)])
    reopen().replace_groups(frame(PARTITIONED_SCHEMA, [(4, 2)]), groups)
    assert_rows_equal(reopen().read(), [(2, 2), (4, 2), (3, None)])


def test_failed_write_leaves_table_unchanged(reopen, spark):
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, int(id), raise_error('lost')) id", "2 week"
    )
    with pytest.raises(Exception, match="lost"):
        reopen().replace(failing_df, [2])
    assert_rows_equal(reopen().read(), [(1, 1), (2, 2), (3, None)])


def test_concurrent_write_fails_without_overwriting_first_commit(reopen, frame):
    first_writer, second_writer = reopen(), reopen()
    first_writer.replace(frame(PARTITIONED_SCHEMA, []), [1])
    with pytest.raises(FileExistsError):
        second_writer.replace(frame(PARTITIONED_SCHEMA, []), [2])
    assert_rows_equal(reopen().read(), [(2, 2), (3, None)])
    assert len(reopen().unused_folders()) == 1


def test_add_new_deduplicates_by_id_and_compacts_segments(reopen, frame):
    for new_id in (4, 5, 5):
        reopen(max_segments=2).add_new(
            frame(PARTITIONED_SCHEMA, [(2, 2), (new_id, 2), (new_id, 2)]), "id"
        )
    partition_df = reopen().read([2])
    assert_rows_equal(partition_df, [(2, 2), (4, 2), (5, 2)])
    assert len({path.rpartition("/")[0] for path in partition_df.inputFiles()}) <= 2


def test_add_new_returns_all_partition_values_at_high_cardinality(reopen, spark):
    df = spark.range(1, 6001).selectExpr("int(id) as id", "int(id) as week")
    assert reopen().add_new(df, "id") == list(range(1, 6001))
    assert reopen().read().count() == 6001


def test_checkpoint_leaves_session_config_unchanged(many_tasks):
    original_conf = many_tasks.conf.getAll
    assert_rows_equal(
        checkpoint_to_parquet(many_tasks.range(3).distinct(), "numbers"), zip(range(3))
    )
    assert many_tasks.conf.getAll == original_conf


def test_scratch_path_uses_session_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_DIR_KEY) in new_scratch_path(spark, "trial")


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
