"""Province names for orders and reports.

The lookup is a many-to-one left outer equi-join on ``province_code``: an
unknown code (including 0 for a missing province) keeps its row with a NULL
name, and no row is ever repeated because the dictionary has one row per
code. The dictionary is broadcast only after its row count has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chargewise.settings import DEFAULT_SETTINGS, ChargeSettings
from chargewise.sources.dictionary import for_join


def with_province_name(rows: DataFrame, dictionary: DataFrame,
                       settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Adds province_name to rows keyed by province_code."""
    return rows.join(for_join(dictionary, settings.broadcast_max_rows), "province_code", "left")
