"""Parse the three registry files and quarantine the lines they drop.

Registries are kept as text lines. Each parser splits on commas (no quoting
or trimming, trailing empty fields removed) and keeps a line with enough
fields and, where one is needed, a plain integer. Repeated and conflicting
lines each give a row, as they would in a join against the raw file; ids are
never case-folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewatch.functions.text import field, n_fields, plain_int, split_fields

# Fields each registry needs, and the 1-based position of its integer field.
REGISTRY_SHAPES = {
    "device": (2, None),
    "card": (2, 2),
    "gateway": (4, 4),
}


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", split_fields(F.col("line")))


def _reason(registry: str) -> F.Column:
    need, int_pos = REGISTRY_SHAPES[registry]
    fields = F.col("fields")
    too_few = n_fields(fields) < need
    if int_pos is None:
        return F.when(too_few, F.lit("too_few_fields"))
    return (F.when(too_few, F.lit("too_few_fields"))
            .when(plain_int(field(fields, int_pos)).isNull(), F.lit("bad_integer")))


def device_lists(lists: dict[str, DataFrame]) -> DataFrame:
    """Union separate device-list files (line_id, line), tagging each with its
    sensor type, into the ``device_lines`` shape. No de-duplication: a device
    on two lists stays on both."""
    parts = [lines.select("line_id", F.lit(name).alias("list_name"), "line") for name, lines in lists.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def device_registry(device_lines: DataFrame) -> DataFrame:
    """line_id, device_id, household, sensor_type (the list name: mc or hw)."""
    return (_with_fields(device_lines)
            .where(_reason("device").isNull())
            .select("line_id",
                    field(F.col("fields"), 1).alias("device_id"),
                    field(F.col("fields"), 2).alias("household"),
                    F.col("list_name").alias("sensor_type")))


def card_registry(card_lines: DataFrame) -> DataFrame:
    """line_id, card_id, card_class (0 monitored person, 1 ordinary card)."""
    return (_with_fields(card_lines)
            .where(_reason("card").isNull())
            .select("line_id",
                    field(F.col("fields"), 1).alias("card_id"),
                    plain_int(field(F.col("fields"), 2)).alias("card_class")))


def gateway_registry(gateway_lines: DataFrame) -> DataFrame:
    """line_id, gateway_id, block, location, zone (0 inside the block, 1 outside)."""
    return (_with_fields(gateway_lines)
            .where(_reason("gateway").isNull())
            .select("line_id",
                    field(F.col("fields"), 1).alias("gateway_id"),
                    field(F.col("fields"), 2).alias("block"),
                    field(F.col("fields"), 3).alias("location"),
                    plain_int(field(F.col("fields"), 4)).alias("zone")))


def registry_rejects(device_lines: DataFrame | None, card_lines: DataFrame | None,
                     gateway_lines: DataFrame | None) -> DataFrame:
    """Lines the parsers drop: registry, line_id, line, reason.

    Pass None for a registry a job does not read.
    """
    parts = []
    for registry, lines in (("device", device_lines), ("card", card_lines), ("gateway", gateway_lines)):
        if lines is None:
            continue
        parts.append(_with_fields(lines)
                     .select(F.lit(registry).alias("registry"), "line_id", "line",
                             _reason(registry).alias("reason"))
                     .where(F.col("reason").isNotNull()))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def registry_conflicts(devices: DataFrame, cards: DataFrame, gateways: DataFrame) -> DataFrame:
    """Ids held by two or more kept lines: registry, id, n_rows, n_variants."""
    def conflicts(df: DataFrame, registry: str, id_col: str, value_cols: list[str]) -> DataFrame:
        return (df.groupBy(F.col(id_col).alias("id"))
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.count_distinct(F.struct(*value_cols)).alias("n_variants"))
                .where(F.col("n_rows") >= 2)
                .select(F.lit(registry).alias("registry"), "id", "n_rows", "n_variants"))
    return (conflicts(devices, "device", "device_id", ["household", "sensor_type"])
            .unionByName(conflicts(cards, "card", "card_id", ["card_class"]))
            .unionByName(conflicts(gateways, "gateway", "gateway_id", ["block", "location", "zone"])))


def household_roster(devices: DataFrame) -> DataFrame:
    """One row per registered household with its sensor types and zero counters.

    Columns: household, n_devices, sensor_types (sorted), counters
    (map of each type to 0). This seeds the inactivity state.
    """
    return (devices.groupBy("household")
            .agg(F.count(F.lit(1)).alias("n_devices"),
                 F.array_sort(F.collect_set("sensor_type")).alias("sensor_types"))
            .withColumn("counters", F.map_from_arrays(
                F.col("sensor_types"), F.transform("sensor_types", lambda _: F.lit(0).cast("bigint")))))
