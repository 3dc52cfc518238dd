"""Instances that have fallen silent, reported while the stream of snapshots runs.

The state of an instance is its periods of regular snapshots: stretches in which no two
neighbours are further apart than the allowed hours. A silence is what lies between two periods, or
after the last one. A snapshot that arrives late widens a period or joins two, so the order of
arrival doesn't matter, and the state grows with an instance's silences, not with its snapshots.

Each change of an instance's silences is appended to a table. Its latest entry is the current one.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetlens.functions.timecols import EPOCH, ntz, ntz_from_epoch_micros
from fleetlens.params import DEFAULT_AS_OF
from fleetlens.plans.storage import utc_now
from fleetlens.sources.tables import SCHEMAS

SILENT_HOURS = 12
HOUR = 3_600_000_000  # microseconds
SILENCES = "array<struct<last_seen: long, seen_again: long>>"
STORED = f"url_id long, silences {SILENCES}, batch_id long, written timestamp_ntz"


def join_periods(periods: list[tuple[int, int]], most: int) -> list[tuple[int, int]]:
    """Join periods (first, last) that are at most that far apart."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(periods):
        if out and first - out[-1][1] <= most:
            out[-1] = out[-1][0], max(last, out[-1][1])
        else:
            out.append((first, last))
    return out


def micros(moment: datetime) -> int:
    return round((moment - EPOCH).total_seconds()) * 1_000_000


def start_silence_stream(
    spark: SparkSession, source: str, urls: DataFrame, silences_path: str, checkpoint: str, hours: int = SILENT_HOURS,
    as_of: datetime | None = None, files_per_batch: int = 100,
):
    """Start watching the snapshot files under ``source``; returns the StreamingQuery.

    With ``as_of`` the stream reads the files that are there and stops. Without it the stream goes on:
    the clock decides whether an instance is silent, and a timer per instance reports it even if
    nothing arrives.
    """
    enabled = urls.where("enabled").select(F.col("id").alias("url_id"))
    seen = spark.readStream.schema(SCHEMAS["snapshots"]).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    seen = seen.where((F.col("doctype") != "error") & F.col("created").isNotNull())
    if as_of:
        seen = seen.where(F.col("created") <= ntz(as_of))
    seen = seen.join(enabled, "url_id", "left_semi").select("url_id", F.timestamp_diff("MICROSECOND", ntz(EPOCH), "created").alias("at"))
    most = hours * HOUR

    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        firsts, lasts, reported = state.get if state.exists else ([], [], None)
        times = {int(t) for batch in batches for t in batch["at"]}
        periods = join_periods([*zip(firsts, lasts), *((t, t) for t in times)], most)
        now = micros(as_of or utc_now())
        silences = [{"last_seen": a[1], "seen_again": b[0]} for a, b in zip(periods, periods[1:])]
        if now - periods[-1][1] > most:
            silences.append({"last_seen": periods[-1][1], "seen_again": None})
        elif as_of is None:
            state.setTimeoutDuration((periods[-1][1] + most - now) // 1000 + 1)
        summary = repr(silences)
        state.update(([p[0] for p in periods], [p[1] for p in periods], summary))
        if summary != reported:
            yield pd.DataFrame({"url_id": [key[0]], "silences": [silences]})

    changes = seen.groupBy("url_id").applyInPandasWithState(
        watch, f"url_id long, silences {SILENCES}", "firsts array<long>, lasts array<long>, reported string", "update",
        GroupStateTimeout.NoTimeout if as_of else GroupStateTimeout.ProcessingTimeTimeout)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.select("*", F.lit(batch_id).cast("long").alias("batch_id"), ntz(utc_now()).alias("written")).write.mode("append").parquet(silences_path)

    writer = changes.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if as_of else writer.trigger(processingTime="1 minute")).start()


def current_silences(spark: SparkSession, silences_path: str, hours: int = SILENT_HOURS) -> DataFrame:
    """One row per silence: the snapshot before it, when it counted as one, and the snapshot after it.

    A batch that was repeated after a failure is stored twice; its later entry counts."""
    stored = spark.read.schema(STORED).parquet(silences_path)
    latest = stored.groupBy("url_id").agg(F.max_by("silences", F.struct("batch_id", "written")).alias("silences"))
    found = latest.select("url_id", F.inline("silences"))
    return found.select(
        "url_id", ntz_from_epoch_micros(F.col("last_seen")).alias("last_seen"),
        ntz_from_epoch_micros(F.col("last_seen") + hours * HOUR).alias("silent_at"),
        ntz_from_epoch_micros(F.col("seen_again")).alias("seen_again"))


def silent_instances_stream(
    spark: SparkSession, source: str, urls: DataFrame, silences_path: str, checkpoint: str, hours: int = SILENT_HOURS,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Read every snapshot file under ``source`` that is new and return the silences up to ``as_of``."""
    start_silence_stream(spark, source, urls, silences_path, checkpoint, hours, as_of).awaitTermination()
    return current_silences(spark, silences_path, hours)
