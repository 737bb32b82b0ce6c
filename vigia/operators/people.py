"""Per-person and per-device views: latest records, shared devices, cohorts."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.functions import calendar, geo
from vigia.schemas import RAW_COLUMNS

c = F.col


def latest_per_phone(acts: DataFrame) -> DataFrame:
    """Each phone's most recent dated record: greatest time, then greatest
    ingest time, then the other columns in table order, descending with NULL
    last.  A partial max per task keeps a hot phone cheap."""
    order = ["data_hora", "ingested_at"] + [x for x in RAW_COLUMNS
                                            if x not in ("data_hora", "ingested_at", "cliente_fone")]
    best = F.max(F.struct(*[c(x) for x in order]))
    latest = (acts.where(c("cliente_fone").isNotNull() & c("data_hora").isNotNull())
              .groupBy("cliente_fone").agg(best.alias("_best")))
    return latest.select(*[c("cliente_fone") if x == "cliente_fone" else c("_best")[x].alias(x)
                           for x in RAW_COLUMNS])


def last_position_per_device(acts: DataFrame) -> DataFrame:
    """Each device's most recent positioned record and its positioned-row count."""
    pos = acts.where(c("mac_hardware").isNotNull() & c("data_hora").isNotNull()
                     & geo.has_position(c("latitude"), c("longitude")))
    rank = F.struct(c("data_hora"), c("ingested_at"), -c("latitude"), -c("longitude"),
                    c("cliente_fone"))
    value = F.struct("data_hora", "latitude", "longitude", "cliente_fone")
    best = pos.groupBy("mac_hardware").agg(F.max_by(value, rank).alias("_v"),
                                           F.count(F.lit(1)).alias("positioned_rows"))
    return best.select("mac_hardware", c("_v.data_hora").alias("data_hora"),
                       c("_v.latitude").alias("latitude"), c("_v.longitude").alias("longitude"),
                       c("_v.cliente_fone").alias("cliente_fone"), "positioned_rows")


def _linked(acts: DataFrame, key: str, other: str, list_col: str, n_col: str) -> DataFrame:
    # Distinct pairs first (combined in each task), so a key's list holds each
    # partner once and the grouped list is the output itself.
    pairs = (acts.where(c(key).isNotNull() & c(other).isNotNull())
             .groupBy(key, other).agg(F.count(F.lit(1)).alias("_n")))
    grouped = pairs.groupBy(key).agg(
        F.sort_array(F.collect_list(other)).alias(list_col),
        F.count(F.lit(1)).alias(n_col),
        F.sum("_n").alias("activations"))
    return grouped.where(c(n_col) >= 2)


def shared_devices(acts: DataFrame) -> DataFrame:
    """Devices seen with at least two phones."""
    return _linked(acts, "mac_hardware", "cliente_fone", "phones", "n_phones")


def multi_device_users(acts: DataFrame) -> DataFrame:
    """Phones seen with at least two devices."""
    return _linked(acts, "cliente_fone", "mac_hardware", "devices", "n_devices")


def inactive_devices(acts: DataFrame, now, days: int = 30) -> DataFrame:
    """Devices whose last dated activation is over ``days`` days before ``now``."""
    per = acts.where(c("mac_hardware").isNotNull()).groupBy("mac_hardware").agg(
        F.max("data_hora").alias("last_seen"), F.count(F.lit(1)).alias("activations"))
    silent_us = F.unix_micros(now) - F.unix_micros(c("last_seen"))
    return (per.where(c("last_seen") < now - F.make_dt_interval(F.lit(days)))
            .select("mac_hardware", "last_seen",
                    F.floor(silent_us / F.lit(86_400_000_000)).cast("int").alias("days_silent"),
                    "activations"))


def first_seen_per_phone(acts: DataFrame) -> DataFrame:
    return (acts.where(c("cliente_fone").isNotNull() & c("data_hora").isNotNull())
            .groupBy("cliente_fone").agg(F.min("data_hora").alias("first_seen")))


def new_users_per_day(acts: DataFrame) -> DataFrame:
    """Phones whose first activation falls on each date, and the running total.
    The running total is over dates, one row each."""
    per_day = (first_seen_per_phone(acts)
               .groupBy(calendar.event_date(c("first_seen")).alias("data_only"))
               .agg(F.count(F.lit(1)).alias("new_users")))
    w = Window.orderBy("data_only").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("cumulative_users", F.sum("new_users").over(w))


def weekly_retention(acts: DataFrame) -> DataFrame:
    """Cohorts by week of first activation and their activity in later weeks.

    Works on distinct (phone, week) pairs, at most one per week per phone.
    """
    weeks = (acts.where(c("cliente_fone").isNotNull() & c("data_hora").isNotNull())
             .select("cliente_fone", calendar.week_start(c("data_hora")).alias("week"))
             .distinct())
    by_phone = Window.partitionBy("cliente_fone")
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(by_phone))
    offsets = cohorts.select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
    active = offsets.groupBy("cohort_week", "week_offset").agg(
        F.count(F.lit(1)).alias("active_users"))
    sizes = active.where(c("week_offset") == 0).select(
        "cohort_week", c("active_users").alias("cohort_size"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_size", "active_users")


def rolling_active_users(acts: DataFrame, days: int = 7) -> DataFrame:
    """Distinct phones active on each date and within the ``days`` dates
    ending on it, for every date from the first to the last active one.

    Each distinct (phone, date) covers the dates up to ``days - 1`` later but
    stops before the phone's next active date, so the covered dates are
    disjoint and are counted without a distinct step.
    """
    active = (acts.where(c("cliente_fone").isNotNull() & c("data_hora").isNotNull())
              .select("cliente_fone", calendar.event_date(c("data_hora")).alias("d"))
              .distinct())
    nxt = F.lead("d").over(Window.partitionBy("cliente_fone").orderBy("d"))
    last_cover = F.date_add(c("d"), days - 1)
    covered = active.select(
        "cliente_fone", "d",
        F.when(nxt.isNull(), last_cover)
        .otherwise(F.least(last_cover, F.date_sub(nxt, 1))).alias("until"))
    window_users = (covered.select(F.explode(F.sequence("d", "until")).alias("data_only"))
                    .groupBy("data_only").agg(F.count(F.lit(1)).alias("active_7d")))
    daily = active.groupBy(c("d").alias("data_only")).agg(F.count(F.lit(1)).alias("daily_users"))
    span = active.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    dates = span.select(F.explode(F.sequence("lo", "hi")).alias("data_only"))
    return (dates.join(daily, "data_only", "left").join(window_users, "data_only", "left")
            .select("data_only",
                    F.coalesce("daily_users", F.lit(0)).alias("daily_users"),
                    F.coalesce("active_7d", F.lit(0)).alias("active_7d")))


def home_region(labelled: DataFrame) -> DataFrame:
    """Each phone's most frequent region among positioned rows (ties by label)."""
    rows = labelled.where(c("cliente_fone").isNotNull() & (c("regiao") != geo.NO_SIGNAL))
    counts = rows.groupBy("cliente_fone", "regiao").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("cliente_fone").orderBy(c("n").desc(), c("regiao").asc())
    ranked = counts.select("*", F.row_number().over(w).alias("_rk"),
                           F.sum("n").over(Window.partitionBy("cliente_fone")).alias("positioned_rows"))
    return ranked.where(c("_rk") == 1).select(
        "cliente_fone", c("regiao").alias("home_region"), c("n").alias("home_rows"),
        "positioned_rows")


def normalized_name(name):
    """NFC, Unicode lower case, whitespace runs to one space, ends trimmed."""
    if name is None:
        return None
    text = unicodedata.normalize("NFC", name).lower()
    return re.sub(r"\s+", " ", text).strip()


@F.pandas_udf(T.StringType())
def _normalized_names(names):
    return names.map(normalized_name)


def name_variants(acts: DataFrame) -> DataFrame:
    """Phones recorded under two or more exact names, with the number of
    distinct names left after normalising case, spacing and accent form.

    Names are normalised once per distinct (phone, name) pair, in Arrow
    batches.
    """
    pairs = (acts.where(c("cliente_fone").isNotNull())
             .select("cliente_fone", "cliente_nome").distinct())
    normal = pairs.withColumn("_norm", _normalized_names(c("cliente_nome")))
    grouped = normal.groupBy("cliente_fone").agg(
        F.sort_array(F.collect_list("cliente_nome")).alias("names"),
        F.count(F.lit(1)).alias("n_names"),
        F.count_distinct("_norm").alias("n_normalized"))
    return grouped.where(c("n_names") >= 2)


def fixed_instant(value: dt.datetime | str):
    return F.lit(value).cast("timestamp")
