"""The erasure job: write every stored table anew without the people who withdrew their consent."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from carewatch.operators import erasure
from carewatch.sources.versions import write_version


def erase_cards(erased: DataFrame, store: str, uplinks: DataFrame, card_lines: DataFrame, positions: DataFrame,
                alarms: DataFrame) -> dict[str, str]:
    """Write the four tables without the erased cards below ``store``; returns the folder of each.

    Old files stay where they are. Whoever keeps them has to delete them, as only that completes the erasure.
    """
    tables = {"uplinks": erasure.erased_messages(uplinks, erased), "card_lines": erasure.erased_card_lines(card_lines, erased),
              "positions": erasure.erased_positions(positions, erased), "alarms": erasure.erased_alarms(alarms, erased)}
    with ThreadPoolExecutor(len(tables)) as pool:
        return dict(zip(tables, pool.map(lambda name: write_version(tables[name], f"{store}/{name}"), tables)))
