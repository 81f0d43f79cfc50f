"""Replay of archived events through a streaming job, to backfill its outputs or test a configuration."""

from collections.abc import Callable, Mapping
from datetime import UTC, datetime, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from shopstream.filesystem import FileSystem
from shopstream.sources.datasets import FILES_PER_BATCH_SETTING
from shopstream.sources.landing import arrived_between

_EPOCH = datetime.fromtimestamp(0, UTC)


def arrival_cutoffs(events: DataFrame, num_intervals: int) -> list[datetime]:
    """Split the `arrived_at` range into equal intervals and return their end times; the last is the latest arrival."""
    arrival_micros = unix_micros("arrived_at")
    first, last = (
        micros or 0
        for micros in events.agg(F.min(arrival_micros), F.max(arrival_micros)).first()
    )
    return [
        _EPOCH + timedelta(microseconds=first + (last - first) * i // num_intervals)
        for i in range(1, num_intervals + 1)
    ]


def replay(
    archives: Mapping[str, DataFrame],
    run_job: Callable[[], object],
    deliveries: int = 2,
) -> None:
    """Write each archive to its input directory in chunks ordered by arrival, calling `run_job` after each round.

    `archives` maps input directories to events. Each call to `run_job` restarts the job from its checkpoint.
    """
    arrivals_df = reduce(
        DataFrame.union, (events.select("arrived_at") for events in archives.values())
    )
    for start, end in pairwise([None, *arrival_cutoffs(arrivals_df, deliveries)]):
        for input_dir, events in archives.items():
            _write_to_inbox(arrived_between(events, start, end), input_dir)
        run_job()


def _write_to_inbox(events: DataFrame, input_dir: str) -> None:
    """Append files to an input directory, which a stream reads all at once or, if rate-limited, oldest first.

    When rate-limited, range-partition the files by arrival time and set their modification times in that order.
    """
    if not events.sparkSession.conf.get(FILES_PER_BATCH_SETTING, None):
        events.write.mode("append").parquet(input_dir)
        return
    fs = FileSystem(events.sparkSession, input_dir)

    def get_mtimes() -> dict[str, int]:
        paths = (
            f"{input_dir}/{name}"
            for name in fs.names_in(input_dir)
            if name.startswith("part-")
        )
        return {path: fs.modified_millis(path) for path in paths}

    mtimes_before = get_mtimes()
    events.repartitionByRange("arrived_at", F.hash(*events.columns)).write.mode(
        "append"
    ).parquet(input_dir)
    mtimes_after = get_mtimes()
    new_paths = sorted(
        mtimes_after.keys() - mtimes_before.keys(), key=lambda path: (len(path), path)
    )
    for millis, path in enumerate(new_paths, max(mtimes_after.values(), default=0) + 1):
        fs.set_modified_millis(path, millis)
