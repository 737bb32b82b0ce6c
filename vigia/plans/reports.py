"""Report queries over the stored activations table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.operators import people, profiles, publish, quality, regions
from vigia.plans import jobs
from vigia import sinks
from vigia.schemas import RAW_COLUMNS
from vigia.session import use_utc
from vigia.sources.listing_pages import read_table

# Fixed instant of the inactivity report: the day after the stored history.
INACTIVITY_NOW = "2024-10-01 00:00:00"


def _acts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "activations")


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    boxes = read_table(spark, data_dir, "region_boxes")
    return regions.label_by_boxes(_acts(spark, data_dir), boxes)


def daily_activation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per activation date: rows, distinct phones and devices, photo, GPS and camera-on rows."""
    return profiles.daily_summary(_acts(spark, data_dir))


def hour_period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per hour of day with the day-period label and the share of all rows."""
    return profiles.hour_profile(_acts(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct devices per (weekday, hour) of dated activations."""
    return profiles.weekday_hour_heatmap(_acts(spark, data_dir))


def region_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct devices and photo rows per (date, built-in region label)."""
    return profiles.region_daily_counts(_acts(spark, data_dir))


def region_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct phones per (region-box label, day period)."""
    return profiles.region_period_counts(_labelled(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per phone: rows, first and last time, devices, photos, GPS fixes and name spellings."""
    return profiles.user_summary(_acts(spark, data_dir))


def device_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: rows, first and last time, phones, active-status and camera-on rows, GPS fixes."""
    return profiles.device_summary(_acts(spark, data_dir))


def top_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty devices with most rows, ranked, with their share of all rows."""
    return profiles.top_devices(_acts(spark, data_dir), 20)


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty phones with most rows, ranked, with their distinct devices."""
    return profiles.top_users(_acts(spark, data_dir), 20)


def camera_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct devices per raw camera text, with its derived label."""
    return profiles.camera_status_breakdown(_acts(spark, data_dir))


def latest_activation_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each phone's most recent dated record (ties by scrape time, then the other columns)."""
    return people.latest_per_phone(_acts(spark, data_dir))


def last_known_position_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's most recent record with a position, and its count of such rows."""
    return people.last_position_per_device(_acts(spark, data_dir))


def shared_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices seen with two or more phones, with the sorted phones."""
    return people.shared_devices(_acts(spark, data_dir))


def multi_device_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phones seen with two or more devices, with the sorted devices."""
    return people.multi_device_users(_acts(spark, data_dir))


def name_variants_per_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phones with several exact name spellings and the count left after normalising them."""
    return people.name_variants(_acts(spark, data_dir))


def inactive_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices silent for over thirty days before the fixed instant, with the days silent."""
    return people.inactive_devices(_acts(spark, data_dir), people.fixed_instant(INACTIVITY_NOW))


def new_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phones whose first activation falls on each date, with the running total."""
    return people.new_users_per_day(_acts(spark, data_dir))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phones grouped by week of first activation, with how many are active each later week."""
    return people.weekly_retention(_acts(spark, data_dir))


def rolling_7day_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date in the active span: distinct phones that day and over the last seven days."""
    return people.rolling_active_users(_acts(spark, data_dir), 7)


def home_region_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each phone's most frequent region-box label among its positioned rows."""
    return people.home_region(_labelled(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each of fourteen data-quality checks, with the total."""
    return quality.quality_report(_acts(spark, data_dir))


def quarantine_invalid_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid rows to a clean table and failing rows, with their reasons,
    to a quarantine table; return every row with its reasons."""
    tagged = quality.with_reasons(_acts(spark, data_dir))
    valid = F.size("reasons") == 0
    sinks.overwrite_table(tagged.where(valid).select(*RAW_COLUMNS), "activations_clean",
                          database=jobs.DATABASE)
    sinks.overwrite_table(tagged.where(~valid), "activations_quarantine", database=jobs.DATABASE)
    clean = spark.table(f"{jobs.DATABASE}.activations_clean").withColumn(
        "reasons", F.array().cast("array<string>"))
    return clean.unionByName(spark.table(f"{jobs.DATABASE}.activations_quarantine"))


def duplicate_activation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contents stored more than once, with copies and first and last sighting."""
    return quality.duplicate_groups(_acts(spark, data_dir))


def deduplicate_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per distinct activation with its earliest sighting."""
    sinks.overwrite_table(quality.deduplicate(_acts(spark, data_dir)), "activations_dedup",
                          database=jobs.DATABASE)
    return spark.table(f"{jobs.DATABASE}.activations_dedup")


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activations scraped over a day after they happened, with the delay in minutes."""
    return quality.late_arrivals(_acts(spark, data_dir))


def future_dated_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activations dated after their scrape time, with the minutes ahead."""
    return quality.future_dated(_acts(spark, data_dir))


def shared_photo_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Photo URLs attached to two or more distinct activations."""
    return quality.shared_photo_urls(_acts(spark, data_dir))


def photo_host_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Photo rows and distinct URLs per host."""
    return quality.photo_hosts(_acts(spark, data_dir))


def ingest_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scrape date: rows and the minimum, maximum and mean delay from activation to scrape."""
    return quality.ingest_delays(_acts(spark, data_dir))


def unparsed_phone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names still holding a phone missed for a space after the area code, with the phone."""
    return quality.unparsed_phone_names(_acts(spark, data_dir))


def publishable_activity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activations per map cell, as fine as ten people behind every cell allow."""
    return publish.activity_map(_acts(spark, data_dir))
