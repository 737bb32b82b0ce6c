"""Counts and profiles of stored activations by day, hour, region, person and device.

All of these are single grouped aggregations: Spark combines partial counts in
each task before the shuffle, so a key holding a large share of the rows (the
test device, a popular day) costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigia.functions import calendar, geo, labels

c = F.col


def rows() -> F.Column:
    return F.count(F.lit(1))


def with_gps() -> F.Column:
    return F.count_if(geo.has_position(c("latitude"), c("longitude")))


def camera_on() -> F.Column:
    return F.count_if(c("status_cam") == "ON")


def daily_summary(acts: DataFrame) -> DataFrame:
    """Per date of activation (NULL date for unknown times): volume, distinct
    people and devices, photos, GPS fixes and camera-on rows."""
    return acts.groupBy(calendar.event_date(c("data_hora")).alias("data_only")).agg(
        rows().alias("activations"),
        F.count_distinct(c("cliente_fone")).alias("distinct_phones"),
        F.count_distinct(c("mac_hardware")).alias("distinct_devices"),
        F.count(c("imagem_url")).alias("with_photo"),
        with_gps().alias("with_gps"),
        camera_on().alias("camera_on"),
    )


def share_of(count_col: str, acts: DataFrame) -> F.Column:
    """``count_col`` over the number of rows of ``acts`` (a scalar subquery)."""
    total = acts.agg(rows())
    return c(count_col) / total.scalar()


def hour_profile(acts: DataFrame) -> DataFrame:
    """Rows per hour of day with its day-period label and share of all rows."""
    hour = calendar.event_hour(c("data_hora"))
    counts = acts.groupBy(hour.alias("hora")).agg(rows().alias("activations"))
    return counts.select(
        "hora", calendar.day_period_of_hour(c("hora")).alias("periodo_dia"),
        "activations", share_of("activations", acts).alias("share"))


def weekday_hour_heatmap(acts: DataFrame) -> DataFrame:
    """Rows and distinct devices per (weekday, hour), unknown times left out."""
    dated = acts.where(c("data_hora").isNotNull())
    counts = dated.groupBy(
        F.dayofweek(c("data_hora")).alias("dia_num"),
        calendar.event_hour(c("data_hora")).alias("hora"),
    ).agg(rows().alias("activations"),
          F.count_distinct(c("mac_hardware")).alias("distinct_devices"))
    return counts.select("dia_num", calendar.weekday_name_of_number(c("dia_num")).alias("dia_semana"),
                         "hora", "activations", "distinct_devices")


def region_daily_counts(acts: DataFrame) -> DataFrame:
    """Rows per (date, built-in region label)."""
    return acts.groupBy(
        calendar.event_date(c("data_hora")).alias("data_only"),
        geo.region_label(c("latitude"), c("longitude")).alias("regiao"),
    ).agg(rows().alias("activations"),
          F.count_distinct(c("mac_hardware")).alias("distinct_devices"),
          F.count(c("imagem_url")).alias("with_photo"))


def region_period_counts(labelled: DataFrame) -> DataFrame:
    """Rows and distinct phones per (region label, day period); ``labelled``
    holds a ``regiao`` column."""
    return labelled.groupBy(
        "regiao", calendar.day_period(c("data_hora")).alias("periodo_dia"),
    ).agg(rows().alias("activations"),
          F.count_distinct(c("cliente_fone")).alias("distinct_phones"))


def user_summary(acts: DataFrame) -> DataFrame:
    """Profile of every phone."""
    return acts.where(c("cliente_fone").isNotNull()).groupBy("cliente_fone").agg(
        rows().alias("activations"),
        F.min("data_hora").alias("first_seen"),
        F.max("data_hora").alias("last_seen"),
        F.count_distinct(c("mac_hardware")).alias("distinct_devices"),
        F.count(c("imagem_url")).alias("with_photo"),
        with_gps().alias("with_gps"),
        F.count_distinct(c("cliente_nome")).alias("distinct_names"),
    )


def device_summary(acts: DataFrame) -> DataFrame:
    """Profile of every device."""
    return acts.where(c("mac_hardware").isNotNull()).groupBy("mac_hardware").agg(
        rows().alias("activations"),
        F.min("data_hora").alias("first_seen"),
        F.max("data_hora").alias("last_seen"),
        F.count_distinct(c("cliente_fone")).alias("distinct_phones"),
        F.count_if(c("mac_status") == "ativo").alias("active_rows"),
        camera_on().alias("camera_on"),
        with_gps().alias("with_gps"),
    )


def ranked_top(counts: DataFrame, key: str, n: int, by: str = "activations") -> DataFrame:
    """The first ``n`` rows by ``by`` descending, then ``key`` ascending, with
    ``rank`` 1..n.  Planned as a top-k; the ranking window sees only n rows."""
    top = counts.orderBy(c(by).desc(), c(key).asc()).limit(n)
    w = Window.orderBy(c(by).desc(), c(key).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_devices(acts: DataFrame, n: int = 20) -> DataFrame:
    counts = (acts.where(c("mac_hardware").isNotNull())
              .groupBy("mac_hardware").agg(rows().alias("activations")))
    top = ranked_top(counts, "mac_hardware", n)
    return top.select("rank", "mac_hardware", "activations",
                      share_of("activations", acts).alias("share"))


def top_users(acts: DataFrame, n: int = 20) -> DataFrame:
    counts = (acts.where(c("cliente_fone").isNotNull()).groupBy("cliente_fone")
              .agg(rows().alias("activations"),
                   F.count_distinct(c("mac_hardware")).alias("distinct_devices")))
    return ranked_top(counts, "cliente_fone", n).select(
        "rank", "cliente_fone", "activations", "distinct_devices")


def camera_status_breakdown(acts: DataFrame) -> DataFrame:
    counts = acts.groupBy("status_cam").agg(
        rows().alias("activations"),
        F.count_distinct(c("mac_hardware")).alias("distinct_devices"))
    return counts.select("status_cam", labels.camera_label(c("status_cam")).alias("status_cam_descricao"),
                         "activations", "distinct_devices")
