"""Structured Streaming ingest of landed encounter files and zip archives, exactly once."""

from martkit.streaming.ingest import (
    ArchiveStreamIngest,
    EncounterStreamIngest,
    daily_landing_volume,
)

__all__ = ["ArchiveStreamIngest", "EncounterStreamIngest", "daily_landing_volume"]
