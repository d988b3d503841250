"""Parameters of the top-up notification jobs.

Everything that names the wire format, the success rule or the published
counter keys lives here, so a deployment can change them without touching the
transforms.
"""

from __future__ import annotations

from dataclasses import dataclass

# Seconds in each unit that a trigger interval may be given in.
SECONDS = {"millisecond": 0.001, "second": 1, "minute": 60, "hour": 3600}


@dataclass(frozen=True)
class ChargeSettings:
    # Interface whose records are result notifications (matched ignoring case).
    service_name: str = "reChargeNotifyReq"
    # Result code of a successful top-up (compared character for character).
    success_code: str = "0000"
    # Prefix of every published counter key.
    key_prefix: str = "RTC:"
    # Consumer group whose read positions the live job saves.
    group_id: str = "charge-rt"
    # Micro-batch interval of the live job.
    trigger_interval: str = "3 seconds"
    # Intake cap: records per second per topic partition.
    max_rate_per_partition: int = 100
    # Placeholder stored for an unknown province name in relational tables.
    unknown_province_name: str = "UNKNOWN"
    # Dictionaries up to this many rows are broadcast to the join.
    broadcast_max_rows: int = 1_000_000
    # Micro-batches after which the live job gathers the folders of its versioned tables.
    compact_every: int = 200

    @property
    def max_records_per_partition_per_batch(self) -> int:
        """Records of one topic partition that one trigger interval may bring, one at least."""
        number, unit = self.trigger_interval.split()
        return max(1, int(self.max_rate_per_partition * float(number) * SECONDS[unit.rstrip("s")]))


DEFAULT_SETTINGS = ChargeSettings()
