"""Per-device sequence and movement queries over the stored activations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigia.operators import sequences, spatial
from vigia.schemas import RAW_COLUMNS
from vigia.session import use_utc
from vigia.sources.listing_pages import read_table


def _acts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "activations")


def activation_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's activations grouped into incidents split by over ten minutes of silence."""
    return sequences.incidents(_acts(spark, data_dir), 10)


def repeated_trigger_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device times with at least three distinct times in the five minutes up to them."""
    return sequences.burst_alerts(_acts(spark, data_dir), 3, 5)


def inter_activation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: times, gaps and the minimum, maximum, mean and lower-median gap."""
    return sequences.gap_statistics(_acts(spark, data_dir))


def device_daily_travel_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle kilometres per device and date between consecutive positions."""
    return sequences.daily_travel(_acts(spark, data_dir))


def implausible_speed_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive positions of a device implying over 200 km/h (or at the same time)."""
    return sequences.speed_jumps(_acts(spark, data_dir), 200.0)


def activation_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device dates far above the device's usual daily rows (mean plus three deviations)."""
    return sequences.spike_days(_acts(spark, data_dir), 3.0, 7)


def spatial_grid_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty busiest 0.01-degree map cells, ranked."""
    return spatial.grid_hotspots(_acts(spark, data_dir), 100, 50)


def device_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, gaps between consecutive times counted in log-scale bins."""
    return sequences.gap_histogram(_acts(spark, data_dir))


def device_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activations whose status word or camera state differs from the device's previous one."""
    return sequences.status_changes(_acts(spark, data_dir))


def fill_missing_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every activation with its own position or the latest earlier one of its device."""
    return sequences.fill_positions(_acts(spark, data_dir).select(*RAW_COLUMNS))
