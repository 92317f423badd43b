"""Replay stored data through a streaming job to backfill its tables or compare with batch results.

The data is split into several batches. The job is restarted from its checkpoint for each batch,
as it would be under a scheduler.
"""

import time
from collections.abc import Callable, Sequence
from itertools import batched, count
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showtally import files
from showtally.sources.inputs import Sources
from showtally.sources.log_folder import LogFolder, restore_log_folder
from showtally.sources.schemas import Table
from showtally.streaming.runner import StreamRunner
from showtally.workspace import make_unique_path

NUM_REPLAY_BATCHES = 3


def replay_tables(
    sources: Sources,
    tables: Sequence[Table],
    start_stream: Callable[[Sources, StreamRunner], StreamingQuery],
    num_batches: int = NUM_REPLAY_BATCHES,
) -> None:
    """Stream all rows of ``tables`` to the job. Rows are batched round-robin, so most arrive late."""
    spark = sources.spark
    root = make_unique_path(spark, "replay")
    for table in tables:
        batch_index_col = F.monotonically_increasing_id() % num_batches
        staged_df = sources.read(table).select(
            *table.types, batch_index_col.alias("delivery")
        )
        staged_df.write.partitionBy("delivery").parquet(f"{root}/waiting/{table.name}")
        files.make_folder(spark, f"{root}/inbox/{table.name}")
    stream_sources = sources.with_streams(f"{root}/inbox", tables)
    for batch_index in range(num_batches):
        for table in tables:
            for part_file in files.list_folder(
                spark, f"{root}/waiting/{table.name}/delivery={batch_index}"
            ):
                files.move(
                    spark,
                    part_file.path,
                    f"{root}/inbox/{table.name}/{batch_index}-{part_file.name}",
                )
        start_stream(stream_sources, StreamRunner(f"{root}/job")).awaitTermination()


def replay_log_files(
    sources: Sources,
    start_stream: Callable[[DataFrame, StreamRunner], StreamingQuery],
    num_batches: int = NUM_REPLAY_BATCHES,
) -> None:
    """Stream whole access log files to the job: archives in name order, then the live file."""
    spark = sources.spark
    root = make_unique_path(spark, "replay")
    input_folder = LogFolder(spark, f"{root}/inbox")
    files.make_folder(spark, input_folder.path)
    restored_files = restore_log_folder(sources.access_log_lines).entries()
    pending_files = sorted(
        restored_files,
        key=lambda entry: (entry.name == input_folder.base_name, entry.name),
    )
    modification_times = count(int(time.time()) * 1000, 1000)
    for file_batch in batched(
        pending_files, ceil(len(pending_files) / num_batches) or 1
    ):
        for entry in file_batch:
            files.move(spark, entry.path, f"{input_folder.path}/{entry.name}")
            files.set_modification_time(
                spark, f"{input_folder.path}/{entry.name}", next(modification_times)
            )
        start_stream(
            input_folder.stream(with_live=True), StreamRunner(f"{root}/job")
        ).awaitTermination()
