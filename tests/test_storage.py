"""Tests for file I/O, append and upsert tables, and topics."""

import pytest
from pyspark.sql import functions as F

from tests.support import BASE_TIME, assert_same_rows, collect_rows, write_json_lines
from tillroll.schemas import MESSAGE_SCHEMA
from tillroll.sources.files import FileTarget, read_lines
from tillroll.sources.tables import AppendTable, UpsertTable, latest_per_key
from tillroll.sources.topics import FolderTopic, from_kafka, open_topic, to_kafka


def list_file_names(directory) -> list[str]:
    return sorted(path.name for path in directory.iterdir())


def test_file_target_overwrites_previous_output(spark, tmp_path):
    FileTarget(str(tmp_path), "orc").replace(spark.range(100))
    assert_same_rows(
        FileTarget(str(tmp_path), file_count=1).replace(spark.range(2)), [(0,), (1,)]
    )
    assert [path.suffix for path in tmp_path.glob("part-*")] == [".parquet"]


def test_file_target_does_not_overwrite_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep")
    for invalid_path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError):
            FileTarget(str(invalid_path)).replace(spark.range(1))
    assert unrelated_file.read_text() == "keep"


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    paths = [
        write_json_lines(tmp_path / name, map(str, range(1, 301)))
        for name in ("a", "b")
    ]
    lines = read_lines(spark, paths).select(
        "line_no", F.col("line_text").cast("bigint")
    )
    assert_same_rows(lines, [(number, number) for number in range(1, 301)] * 2)


def test_committed_batch_is_not_rewritten(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), spark.range(1).schema)
    assert (table.last_batch(), table.read().count()) == (-1, 0)
    table.append(spark.range(2), 0)
    table.append(spark.range(50), 0)
    assert (table.last_batch(), table.read().count()) == (0, 2)


def test_uncommitted_batch_is_ignored_on_read_and_rewritten_on_retry(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), spark.range(1).schema)
    table.append(spark.range(50), 0)
    (tmp_path / "batch=0" / "_SUCCESS").unlink()
    assert table.read().count() == 0
    table.append(spark.range(2), 0)
    assert table.read().count() == 2


def test_append_casts_rows_to_table_schema(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), spark.range(1).schema)
    table.append(
        spark.range(7, 8).withColumn("id", F.col("id").cast("decimal(5,2)")), 0
    )
    assert collect_rows(table.read()) == [(7,)]


def test_small_partition_is_written_as_one_file_regardless_of_task_count(
    spark, tmp_path
):
    df = spark.range(0, 100, 1, 8).withColumn("odd", F.col("id") % 2)
    AppendTable(spark, str(tmp_path), df.schema, divided_by=["odd"]).append(df, 0)
    assert len(list(tmp_path.rglob("part-*"))) == 2


def test_compaction_preserves_rows_and_deletes_only_current_run_batches(
    spark, tmp_path
):
    def make_updates(batch_id: int):
        return spark.range(batch_id, batch_id + 2, 1, 1).withColumn(
            "version", F.lit(batch_id)
        )

    def open_table() -> UpsertTable:
        return UpsertTable(
            spark, str(tmp_path), make_updates(0).schema, latest_per_key("id"), 2
        )

    open_table().upsert(make_updates(0), 0)
    table = open_table()
    for batch_id in (1, 2, 3, 4, 5, 2):
        table.upsert(make_updates(batch_id), batch_id)
    assert_same_rows(open_table().read(), [*((n, n) for n in range(6)), (6, 5)])
    assert_same_rows(table.read(keys=spark.range(3, 4)), [(3, 3)])
    assert list_file_names(tmp_path / "changes") == ["batch=0", "batch=4", "batch=5"]
    assert list_file_names(tmp_path / "layers/after=-1") == ["batch=3", "batch=5"]


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    def make_updates(row_count: int, batch_id: int):
        return spark.range(0, row_count, 1, 1).withColumn("version", F.lit(batch_id))

    table = UpsertTable(
        spark, str(tmp_path), make_updates(1, 0).schema, latest_per_key("id"), 2
    )
    for batch_id, row_count in enumerate([50_000, 1, 1, 1, 1, 1]):
        table.upsert(make_updates(row_count, batch_id), batch_id)
    assert list_file_names(tmp_path / "layers/after=-1") == ["batch=1"]
    assert_same_rows(table.read().groupBy("version").count(), [(0, 49_999), (5, 1)])


def test_open_topic_parses_uris():
    topic = open_topic("kafka://one:9092,two:9092/orders?maxOffsetsPerTrigger=500")
    connection_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "maxOffsetsPerTrigger": "500",
    }
    subscription_options = {"subscribe": "orders", "startingOffsets": "earliest"}
    assert topic.reader_options() == connection_options | subscription_options
    assert topic.writer_options() == connection_options | {"topic": "orders"}
    assert open_topic("hdfs:///topics/orders") == FolderTopic("hdfs:///topics/orders")
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        open_topic("kafka://one:9092")


def test_kafka_records_round_trip_through_message_schema(spark):
    records = spark.sql("""
        SELECT binary('k') AS key, binary('v') AS value, 'orders' AS topic, 2 AS partition,
            7L AS offset, TIMESTAMP '2024-03-01 12:00:00Z' AS timestamp, 0 AS timestampType
    """)
    messages = from_kafka(records)
    assert messages.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    assert collect_rows(messages) == [(2, 7, BASE_TIME, b"k", b"v")]
    assert to_kafka(messages).first().asDict() == {"key": b"k", "value": b"v"}
