"""Keyed state for jobs that need only the latest row per key from previous micro-batches."""

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillroll.operators.selection import drop_nulls

_EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
_DIGITS = 16

# Each group that Spark passes to Python costs milliseconds, so keys are hashed into shared state
# groups. A group can hold any number of keys. Changing this value breaks existing checkpoints.
_STATE_GROUPS = 8192


def with_previous_state(
    events: DataFrame, key: str, remember: Column | bool = True
) -> DataFrame:
    """Union each micro-batch, flagged ``is_new``, with the latest previous row for each of its keys.

    The latest row is chosen by arrival time, partition and offset among rows matching ``remember``.
    ``key`` must be a string column, and null keys have no state. Only the state groups for the
    batch's keys are accessed. Rows are reduced to one per key before the shuffle to avoid skew.
    """
    sort_columns = [F.unix_micros("arrived_at"), "partition_id", "msg_offset"]
    # Serialize each row to a string that sorts by arrival, so the state is a simple maximum.
    entry = F.concat(
        *(F.lpad(F.hex(F.zeroifnull(column)), _DIGITS, "0") for column in sort_columns),
        F.to_json(F.struct("*"), _EXACT_TIMES),
    )
    entry = F.when(F.lit(remember), entry).otherwise("")

    def keep_latest_per_key(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            chunk.sort_values("entry").drop_duplicates("key", keep="last")
            for chunk in chunks
        )

    def update_state(
        _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        [stored_json] = state.getOption or ["{}"]
        latest, previous = json.loads(stored_json), {}
        for chunk in chunks:
            for row_key, new_entry in zip(chunk["key"], chunk["entry"]):
                current_entry = latest.get(row_key, "")
                previous.setdefault(row_key, current_entry)
                if new_entry > current_entry:
                    latest[row_key] = new_entry
        if (updated_json := json.dumps(latest)) != stored_json:
            state.update((updated_json,))
        # A worker buffers every group's state until it has a full batch of output rows. Emitting
        # one row per key, blank if there is no previous row to return, bounds the buffered keys.
        yield pd.DataFrame(
            {"entry": [previous.get(row_key, "") for row_key in latest | previous]}
        )

    row_json = F.substr("entry", F.lit(len(sort_columns) * _DIGITS + 1))
    previous_rows = (
        drop_nulls(events, key)
        .select(F.col(key).alias("key"), entry.alias("entry"))
        .mapInPandas(keep_latest_per_key, "key string, entry string")
        .withColumn("state_group", F.pmod(F.xxhash64("key"), F.lit(_STATE_GROUPS)))
        .groupBy("state_group")
        .applyInPandasWithState(
            update_state,
            "entry string",
            "entry string",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .where(F.col("entry") != "")
        .select(F.inline(F.array(F.from_json(row_json, events.schema, _EXACT_TIMES))))
    )
    return events.withColumn("is_new", F.lit(True)).union(
        previous_rows.select("*", F.lit(False))
    )
