"""Registry reports over a folder of tables (``device_lines``, ``card_lines``, ``gateway_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch.operators import registry as r
from carewatch.plans.inputs import inputs


def device_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Both device lists as one registry of device, household and sensor type."""
    return inputs(spark, folder).devices


def card_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The card list as card id and integer card class."""
    return inputs(spark, folder).cards


def gateway_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The card-reader list as gateway id, block, location and integer zone."""
    return inputs(spark, folder).gateways


def registry_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Registry lines the three parsers drop, with the reason."""
    src = inputs(spark, folder)
    return r.registry_rejects(src.device_lines, src.card_lines, src.gateway_lines)


def registry_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Registry ids held by two or more kept lines."""
    src = inputs(spark, folder)
    return r.registry_conflicts(src.devices, src.cards, src.gateways)


def household_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Registered households with their sensor types and zeroed counters."""
    return inputs(spark, folder).roster


def load_registries(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Parse, validate and write the three registries and their rejects; report counts.

    Writes ``device_registry``, ``card_registry``, ``gateway_registry`` and
    ``registry_rejects`` below ``out_dir``, each as a new version, so a
    reload replaces what readers see. Returns per registry: n_lines,
    n_kept, n_rejected, n_keys, read back from the written tables.
    """
    from carewatch.sources.versions import write_version
    src = inputs(spark, folder)
    out = out_dir.rstrip("/")
    parsed = {"device": (src.devices, "device_id", src.device_lines),
              "card": (src.cards, "card_id", src.card_lines),
              "gateway": (src.gateways, "gateway_id", src.gateway_lines)}
    written = {name: write_version(table, f"{out}/{name}_registry") for name, (table, _, _) in parsed.items()}
    rejects = spark.read.parquet(write_version(
        r.registry_rejects(src.device_lines, src.card_lines, src.gateway_lines), f"{out}/registry_rejects"))
    reports = []
    for name, (_, id_col, lines) in parsed.items():
        kept = spark.read.parquet(written[name])
        kept_stats = kept.agg(F.count(F.lit(1)).alias("n_kept"), F.count_distinct(id_col).alias("n_keys"))
        n_lines = lines.agg(F.count(F.lit(1)).alias("n_lines"))
        n_rej = rejects.where(F.col("registry") == name).agg(F.count(F.lit(1)).alias("n_rejected"))
        reports.append(n_lines.unionByName(kept_stats, allowMissingColumns=True)
                       .unionByName(n_rej, allowMissingColumns=True)
                       .agg(F.lit(name).alias("registry"),
                            *[F.max(c).cast("bigint").alias(c) for c in ("n_lines", "n_kept", "n_rejected", "n_keys")]))
    out_df = reports[0]
    for part in reports[1:]:
        out_df = out_df.unionByName(part)
    return out_df


def registry_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all three registries into a fresh folder of the shared space."""
    from carewatch.session import fresh_subdir
    return load_registries(spark, folder, fresh_subdir(spark, "registry-load"))
