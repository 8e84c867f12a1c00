"""Live alarm jobs that keep what they know in tables.

A job takes the message log as a stream. Every micro-batch reads the tables that
the one before it left, applies the batch operators to the new messages, and
writes its alarms and the changed tables into a folder of its own. So other
jobs can read at any time what a live job knows, a nightly run can hand its
tables over to one, and a micro-batch that is repeated after a failure replaces
what it had written.

The trigger may cut the log anywhere: messages of an arrival batch (or tick) wait
until a message of a later one has come, and are then judged together. Copies of
a message are recognised by its log position, however late they come. A
message that is delivered after its batch was judged counts in the next one.

Lists are looked up for every micro-batch, see ``carewatch.sources.lists``. The
state tables hold one row for each card and block, or household, and are written
anew each time, so the trigger should be no shorter than a batch. For alarms
within seconds there are the keyed streams in this package.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carewatch.functions.jsontext import may_hold
from carewatch.functions.timecols import bucket
from carewatch.operators import decode, deliveries
from carewatch.operators import geofence as g
from carewatch.operators import inactivity as ia
from carewatch.sources.lists import Lists, periods
from carewatch.sources.versions import latest_path, read_latest, subfolders, versions, write_version

# Takes the messages and the state table, with first and last bucket; gives the tables to write, the state among them.
Step = Callable[[DataFrame, DataFrame, int, int], dict[str, DataFrame]]


@dataclass(frozen=True)
class TableJob:
    """A live job below the folder ``store``. ``start`` is its state table before the arrival bucket ``first``."""
    spark: SparkSession
    store: str
    interval_s: int
    first: int
    state: str
    start: DataFrame
    step: Step
    last: int | None = None
    #: Strings that every message of the job holds, see ``jsontext.may_hold``.
    named: tuple[tuple[str, ...], ...] = (("",),)

    def __call__(self, rows: DataFrame, micro_batch: int) -> None:
        name = f"{micro_batch:09d}"
        run, before = f"{self.store}/{name}", [r for r in self.runs() if r < name]
        first, state = self.first, self.start
        # The new rows belong to the stream's own session, and so must what is joined to them.
        session = rows.sparkSession
        at = bucket(F.col("arrival_ts"), self.interval_s)
        # Messages of other jobs tell the time and their position, so they stay, but their text is not parsed.
        text = F.when(may_hold(F.col("value"), self.named), F.col("value"))
        arrived = decode.classified_positions(rows.where(at >= self.first).withColumn("value", text)).drop("value")
        seen = deliveries.no_spans(self.spark)
        if before:
            old = f"{self.store}/{before[-1]}"
            first = read_latest(self.spark, f"{old}/progress").first().next
            seen, state = read_latest(self.spark, f"{old}/seen"), read_latest(self.spark, f"{old}/{self.state}")
            arrived = deliveries.unseen(arrived, read_latest(session, f"{old}/seen")).unionByName(
                read_latest(session, f"{old}/inbox").where(at >= first))
        inbox = self.spark.read.parquet(write_version(arrived, f"{run}/inbox"))
        newest = inbox.agg(F.max(at)).first()[0]
        closed = first - 1 if newest is None else max(first - 1, newest - 1)
        if self.last is not None:
            closed = min(closed, self.last)

        tables = {self.state: state}
        if closed >= first:
            ready = inbox.where(F.col("reason").isNull() & (at <= closed))
            tables = self.step(ready.select(*decode.DECODED_COLUMNS), state, first, closed)
        tables["seen"] = deliveries.with_positions(seen, inbox)
        with ThreadPoolExecutor(len(tables)) as pool:
            list(pool.map(lambda table: write_version(tables[table], f"{run}/{table}"), tables))
        progress = self.spark.createDataFrame([(first, closed + 1)], "first long, next long")
        write_version(progress.coalesce(1), f"{run}/progress")

    def runs(self) -> list[str]:
        """Folder names of the finished micro-batches, in order."""
        return [name for name in sorted(subfolders(self.spark, self.store)) if versions(self.spark, f"{self.store}/{name}/progress")]

    def written(self, table: str) -> DataFrame:
        """All rows that the finished micro-batches wrote to an output table."""
        runs = [f"{self.store}/{name}/{table}" for name in self.runs()]
        return self.spark.read.parquet(*[latest_path(self.spark, run) for run in runs if versions(self.spark, run)])

    def known(self) -> tuple[DataFrame, int]:
        """The state table as it is now, and the last bucket that it covers."""
        runs = self.runs()
        if not runs:
            return self.start, self.first - 1
        newest = f"{self.store}/{runs[-1]}"
        return read_latest(self.spark, f"{newest}/{self.state}"), read_latest(self.spark, f"{newest}/progress").first().next - 1

    def run(self, uplinks_stream: DataFrame, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
        """Start the job; by default a micro-batch begins as soon as there are messages."""
        return (uplinks_stream.writeStream.foreachBatch(self).option("checkpointLocation", checkpoint)
                .trigger(processingTime=processing_time or "0 seconds").start())


def _parts(messages: DataFrame, first: int, last: int, interval_s: int, *lists: Lists):
    """Messages and registries of each part of the buckets in which no list changes."""
    at = F.greatest(bucket(F.col("arrival_ts"), interval_s), F.lit(first))
    for start, end, registries in periods(first, last, interval_s, *lists):
        yield start, end, messages.where(at.between(start, end)), registries


def geofence_job(spark: SparkSession, store: str, cards: Lists, gateways: Lists, first_batch: int = 0,
                 positions: DataFrame | None = None, interval_s: int = g.BATCH_SECONDS) -> TableJob:
    """The geofence job from ``first_batch`` on, from the position table that holds before it.

    Writes ``alarms``, ``ignored`` (sightings that moved no position, with the
    reason) and ``positions``.
    """
    def step(messages: DataFrame, table: DataFrame, first: int, last: int) -> dict[str, DataFrame]:
        parts = [(g.card_sightings(part), *registries) for _, _, part, registries
                 in _parts(messages, first, last, interval_s, cards, gateways)]
        seen = reduce(DataFrame.unionByName, [g.zone_observations(*part, interval_s) for part in parts])
        seen = seen.withColumn("batch_id", F.greatest("batch_id", F.lit(first)))
        moved = spark.read.parquet(write_version(g.continued_positions(table, seen, first), f"{store}/moved/{first:012d}"))
        return {"alarms": g.geofence_alarms(g.crossing_bounds(g.zone_crossings(moved)), interval_s),
                "ignored": reduce(DataFrame.unionByName, [g.ignored_sightings(*part, moved) for part in parts]),
                "positions": g.merge_position_table(table, moved)}
    return TableJob(spark, f"{store}/runs", interval_s, first_batch, "positions",
                    g.empty_position_table(spark) if positions is None else positions, step, named=g.SIGHTING_TEXTS)


def inactivity_job(spark: SparkSession, store: str, devices: Lists, ticks: ia.TickRange,
                   households: DataFrame | None = None) -> TableJob:
    """The inactivity job over ``ticks``, from the household table that holds before them.

    Households are those of the device list in force. One that joins later is
    seeded at its first tick, and one that leaves is forgotten. Writes
    ``alarms``, ``counts`` (alarms of every tick, zeros included) and ``households``.
    """
    def step(messages: DataFrame, table: DataFrame, first: int, last: int) -> dict[str, DataFrame]:
        alarms = []
        for start, end, part, (registry,) in _parts(messages, first, last, ticks.interval_s, devices):
            now = replace(ticks, start=start, end=end)
            # Merged, as every micro-batch would otherwise send the device list through the driver.
            activity = ia.household_activity(ia.device_activity(part, ticks.interval_s), registry.hint("merge"))
            timeline = ia.continued_timeline(ia.enrolled(table, registry.select("household").distinct(), now), activity, now)
            table = ia.household_state(timeline, now)
            alarms.append(ia.inactivity_alarms(timeline, now))
        raised = reduce(DataFrame.unionByName, alarms)
        return {"alarms": raised, "counts": ia.alarm_counts(raised, replace(ticks, start=first, end=last)), "households": table}

    start = ia.seed_household_state(spark.createDataFrame([], "household string"), ticks) if households is None else households
    return TableJob(spark, f"{store}/runs", ticks.interval_s, ticks.start, "households", start, step, ticks.end, (ia.ACTIVITY_APPS,))


def live_households(job: TableJob, ticks: ia.TickRange) -> DataFrame:
    """The households that a running inactivity job counts as live, with their last activity and counters."""
    table, tick = job.known()
    return table.where(F.lit(tick) - F.col("last_active_tick") <= ticks.k).select(
        F.lit(tick).cast("bigint").alias("tick"), "household", "last_active_tick", "session_start", "mc_total", "hw_total")
