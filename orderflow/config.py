"""Job parameters with their defaults.

The ingest job is configured by a handful of options: where messages come
from, where stored orders and dead letters go, and how the CSV export is
windowed and triggered. Fixed values of the original job (dedup horizon,
trigger delay, shard count, allowed lateness) are parameters here too.
"""

from __future__ import annotations

from dataclasses import dataclass, field

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US
SECOND_US = 1_000_000


@dataclass(frozen=True)
class ExportOptions:
    """How the CSV export cuts the order stream into files."""

    window_minutes: int = 1          # tumbling event-time window
    count_trigger: int = 10          # a pane closes once it holds this many rows
    delay_seconds: float = 10.0      # ... or this long after its first row arrived
    shards: int = 5                  # files per window and pane
    watermark_delay_seconds: float = 0.0
    allowed_lateness_seconds: float = 0.0
    lateness_bucket_us: int = HOUR_US  # batch replay of the watermark: arrival buckets

    @property
    def window_us(self) -> int:
        return self.window_minutes * MINUTE_US

    @property
    def delay_us(self) -> int:
        return int(round(self.delay_seconds * SECOND_US))


@dataclass(frozen=True)
class IngestOptions:
    """Everything one ingest run needs; sources and sinks are required."""

    source: str | None = None                # message table or stream folder
    order_table: str | None = None           # path of the SQL order table (parquet) or a JDBC URL
    dead_letters: str | None = None          # folder receiving failure documents
    csv_export: str | None = None            # root folder of the CSV export
    landing: str | None = None               # landing table shared by store and export
    id_attribute: str = "Order"
    dedup_horizon_minutes: float = 10.0
    export: ExportOptions = field(default_factory=ExportOptions)
    jdbc_table: str = '"OrderDetails"'
    jdbc_properties: dict | None = None

    def require(self, *names: str) -> None:
        """Raise before any data is read when a named source or sink is missing."""
        missing = [n for n in names if not getattr(self, n)]
        if missing:
            raise ValueError("missing required option(s): " + ", ".join(missing))

    def checked(self) -> IngestOptions:
        """These options, or an error that names all values that no job can run with."""
        export = self.export
        bad = {
            "window_minutes": export.window_minutes < 1,
            "shards": export.shards < 1,
            "delay_seconds": export.delay_seconds < 0,
            "allowed_lateness_seconds": export.allowed_lateness_seconds < 0,
            "dedup_horizon_minutes": self.dedup_horizon_minutes < 0,
            "id_attribute": not self.id_attribute,
        }
        if any(bad.values()):
            raise ValueError("options out of range: " + ", ".join(n for n, is_bad in bad.items() if is_bad))
        return self
