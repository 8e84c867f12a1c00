"""Registry lists that change while jobs run.

A list is published whole, with the time from which it holds. Jobs look the
lists up anew for every stretch of time that they work on, so a published list
takes effect without a restart, and messages from before keep the old one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carewatch.sources.versions import read_latest, subfolders, versions, write_version

# Gives the lists that hold from one time up to another (in epoch seconds): start and registry of each.
Lists = Callable[[int, int], list[tuple[int, DataFrame]]]


def unchanged(registry: DataFrame) -> Lists:
    """A list that never changes."""
    return lambda start_s, end_s: [(start_s, registry)]


def publish(lines: DataFrame, folder: str, since_s: int) -> None:
    """Publish a list's lines; they hold from ``since_s`` until the next list. Publishing for the same time corrects a list."""
    write_version(lines, f"{folder}/{since_s:012d}")


def published(spark: SparkSession, folder: str, parse: Callable[[DataFrame], DataFrame]) -> Lists:
    """The published lists below a folder, parsed. The first one also holds for all time before it."""
    def between(start_s: int, end_s: int) -> list[tuple[int, DataFrame]]:
        since = sorted(int(name) for name in subfolders(spark, folder) if versions(spark, f"{folder}/{name}"))
        if not since:
            raise FileNotFoundError(f"no list has been published below {folder}")
        before = [s for s in since if s <= start_s] or since[:1]
        holding = [(start_s, before[-1])] + [(s, s) for s in since if max(start_s, before[-1]) < s < end_s]
        return [(start, parse(read_latest(spark, f"{folder}/{s:012d}"))) for start, s in holding]
    return between


def periods(first: int, last: int, interval_s: int, *lists: Lists) -> list[tuple[int, int, list[DataFrame]]]:
    """Cut the arrival buckets ``first`` to ``last`` where a list changes: bounds and registries of each part.

    A list takes effect with the first whole bucket after its time.
    """
    found = [[(-(-start // interval_s), registry) for start, registry in one(first * interval_s, (last + 1) * interval_s)]
             for one in lists]
    starts = sorted({start for one in found for start, _ in one if start <= last})
    return [(start, end, [[registry for s, registry in one if s <= start][-1] for one in found])
            for start, end in zip(starts, [s - 1 for s in starts[1:]] + [last])]
