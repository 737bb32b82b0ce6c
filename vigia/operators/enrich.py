"""Raw activations to enriched activations: ids, calendar, age, position, labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions import calendar, geo, labels
from vigia.operators import ids
from vigia.schemas import ENRICHED_COLUMNS, RAW_COLUMNS


def with_record_ids(raw: DataFrame, partitions: int | None = None) -> DataFrame:
    """``id_registro``: 1..N by activation time, NULL first, ties broken by the
    other raw columns in table order, each ascending with NULL first."""
    return ids.record_ids(raw, RAW_COLUMNS, "id_registro", partitions)


def with_user_ids(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """``id_usuario``: dense rank of the phone, NULL phones sharing id 1."""
    return ids.attach_key_ids(df, "cliente_fone", "id_usuario", partitions)


def enriched_projection(numbered: DataFrame, now: Column,
                        region: Column | None = None) -> DataFrame:
    """Pass the raw columns through and add the derived ones, in stored order.

    ``numbered`` already holds ``id_registro`` and ``id_usuario``.  ``region``
    overrides the built-in region rule.
    """
    ts, lat, lon = F.col("data_hora"), F.col("latitude"), F.col("longitude")
    derived = {
        "data_only": calendar.event_date(ts),
        "hora": calendar.event_hour(ts),
        "periodo_dia": calendar.day_period(ts),
        "dia_semana": calendar.weekday_name(ts),
        "fim_de_semana": calendar.weekend_flag(ts),
        "minutos_atras": calendar.minutes_ago(ts, now),
        "gps_valido": geo.gps_valid(lat, lon),
        "regiao": region if region is not None else geo.region_label(lat, lon),
        "link_maps": geo.maps_link(lat, lon),
        "status_cam_descricao": labels.camera_label(F.col("status_cam")),
        "dispositivo_ativo": labels.device_active(F.col("mac_status")),
    }
    return numbered.select(*[derived[c].alias(c) if c in derived else F.col(c)
                             for c in ENRICHED_COLUMNS])


def enrich(raw: DataFrame, now: Column, region: Column | None = None,
           partitions: int | None = None) -> DataFrame:
    """The enriched activation table for ``raw``, one row per raw row."""
    numbered = with_user_ids(with_record_ids(raw.select(*RAW_COLUMNS), partitions), partitions)
    return enriched_projection(numbered, now, region)
