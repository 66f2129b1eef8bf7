"""Keyed state retains the latest row per key without accumulating in Python worker memory."""

import pyarrow.parquet as pq
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from tests.support import make_messages_table, make_order
from tillroll.sources.decoding import decode_messages
from tillroll.sources.topics import FolderTopic
from tillroll.streaming import state


def test_new_keys_share_state_groups_and_are_flushed_from_worker(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "2"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(state, "_STATE_GROUPS", 3, raising=False)
    original_apply = GroupedData.applyInPandasWithState
    monkeypatch.setattr(
        GroupedData,
        "applyInPandasWithState",
        lambda *args: original_apply(*args).observe("sent", F.count("*").alias("rows")),
    )
    (tmp_path / "topic").mkdir()
    topic = FolderTopic(str(tmp_path / "topic"))
    stream_df = state.with_previous_state(
        decode_messages(topic.stream(spark)), "product_id"
    )

    def publish_and_process(offset: int, arrivals: list[tuple]) -> tuple[list, dict]:
        orders = [
            (seconds, make_order(product_id=key, price=seconds))
            for seconds, key in arrivals
        ]
        pq.write_table(
            make_messages_table(orders, offset), f"{topic.path}/{offset}.parquet"
        )
        output_rows = []
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: output_rows.extend(batch_df.collect())
        )
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "state")
        )
        query.awaitTermination()
        previous_state = sorted(
            (row.product_id, row.price) for row in output_rows if not row.is_new
        )
        return previous_state, query.lastProgress

    keys = ["", 'é"\\', *(f"p{n}" for n in range(58))]
    previous_state, progress = publish_and_process(
        0, [(seconds, key) for seconds in (5, 4) for key in keys]
    )
    assert previous_state == []
    assert progress["observedMetrics"]["sent"]["rows"] == len(keys)
    assert progress["stateOperators"][0]["numRowsTotal"] == 3

    updates = [(seconds, key) for seconds in (7, 6) for key in keys[:20]]
    previous_state, _ = publish_and_process(
        200, [*updates, (1, keys[20]), (2, "new"), (9, None)]
    )
    assert previous_state == sorted((key, 5) for key in keys[:21])

    previous_state, _ = publish_and_process(
        400, [(8, key) for key in [*keys, "new", None]]
    )
    latest_prices = dict.fromkeys(keys, 5) | dict.fromkeys(keys[:20], 7) | {"new": 2}
    assert previous_state == sorted(latest_prices.items())
