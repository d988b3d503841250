"""Mending rejected notifications whose faults don't hide what the order was.

* A fee with thousands commas is read without them. Any other bad or missing fee becomes 0.00 on a failed order,
  as only successes bring in money; on a success it can't be mended.
* A province that isn't a whole number counts as missing, so as 0.
* Without a usable notification time, the order counts in the hour of its request, which the request id begins with.

A payload that isn't an object, or names no service, can't be mended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.functions.text import strict_decimal
from chargewise.functions.times import hour_bucket
from chargewise.operators.validate import ACCEPTED, REJECT_REASONS

# One to three digits, then groups of a comma and three digits, with an optional sign and decimals.
_WITH_COMMAS = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?\z"
_HOPELESS = ["malformed_json", "missing_service"]
MENDED = ["hour", "province_code", "fee", "is_success"]


def with_mended_orders(classified: DataFrame) -> DataFrame:
    """Classified records with ``recovered``: whether all faults of a rejected one could be mended.

    ``hour``, ``province_code``, ``fee`` and ``is_success`` then hold the mended order. They are NULL for records
    that are neither accepted nor recovered.
    """
    text, notify, request = F.col("fee_text"), F.col("notify_time"), F.col("request_id")
    plain = F.when(text.rlike(_WITH_COMMAS), strict_decimal(F.replace(text, F.lit(","))))
    fee = F.coalesce("fee", plain, F.when(~F.col("is_success"), F.lit(0).cast("decimal(18,2)")))
    hour = (F.when(F.length(notify) >= 10, hour_bucket(notify))
            .when(F.length(request) >= 10, hour_bucket(request)))
    rejected = F.col("disposition").isin(REJECT_REASONS)
    mended = ~F.col("disposition").isin(_HOPELESS) & fee.isNotNull() & hour.isNotNull()
    rows = classified.select("*", (rejected & mended).alias("recovered"), fee.alias("mended_fee"), hour.alias("mended_hour"))
    counts = F.col("recovered") | (F.col("disposition") == ACCEPTED)
    orders = {"hour": "mended_hour", "province_code": "province_code", "fee": "mended_fee", "is_success": "is_success"}
    return (rows.withColumns({name: F.when(counts, F.col(source)) for name, source in orders.items()})
            .drop("mended_fee", "mended_hour"))
