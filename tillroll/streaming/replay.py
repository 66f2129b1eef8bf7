"""Run a streaming job over captured messages to backfill its output or test a change."""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.scratch import create_scratch_folder
from tillroll.session import SHUFFLE_PARTITIONS, session_defaults
from tillroll.sources.filesystem import Folder
from tillroll.sources.topics import FolderTopic
from tillroll.streaming.job import StreamJob

_MESSAGES_PER_TASK = 1_000_000


def replay(
    messages: DataFrame,
    job_factory: Callable[..., StreamJob],
    min_chunks: int = 2,
    messages_per_chunk: int = 200_000_000,
    **other_topics: DataFrame,
) -> DataFrame:
    """Replay all ``messages`` through a job in arrival order and return its result.

    ``job_factory`` receives the message stream, an output folder and the streams for any
    ``other_topics`` as keyword arguments. Messages are replayed in consecutive chunks of arrival
    time, which limits the number of open windows regardless of the capture's length. The job
    resumes from its checkpoint for each chunk.
    """
    spark = messages.sparkSession
    root = Folder(spark, create_scratch_folder(spark, "replay"))
    staging_folder = root.child("pending")
    topics_folder = root.child("topics")
    captures = {"messages": messages, **other_topics}

    arrival_millis = F.unix_millis("arrived_at")
    arrivals = reduce(
        DataFrame.union, (df.select("arrived_at") for df in captures.values())
    )
    count, start_millis, end_millis = arrivals.agg(
        F.count("*"), F.min(arrival_millis), F.max(arrival_millis) + 1
    ).first()
    num_chunks = max(min_chunks, math.ceil(count / messages_per_chunk))
    chunk_column = F.width_bucket(
        arrival_millis, F.lit(start_millis), F.lit(end_millis), num_chunks
    ).alias("delivery")
    streams = {}
    for name, df in captures.items():
        df.select("*", chunk_column).write.partitionBy("delivery").parquet(
            staging_folder.child(name).path
        )
        topics_folder.child(name).create()
        streams[name] = FolderTopic(topics_folder.child(name).path).stream(spark)

    job = job_factory(streams.pop("messages"), root.child("output").path, **streams)
    # Spark cannot repartition state once a query has started, so size it from the known input.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, count // num_chunks // _MESSAGES_PER_TASK
    )
    with session_defaults(spark, {SHUFFLE_PARTITIONS: str(num_partitions)}):
        for chunk_id in range(1, num_chunks + 1):
            for name in staging_folder.find(f"*/delivery={chunk_id}"):
                staging_folder.child(name).move_to(topics_folder.child(name))
            job.catch_up(root.child("checkpoint").path)
    return job.result()
