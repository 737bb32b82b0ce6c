"""From parsed listing rows to raw activation records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions import fields
from vigia.schemas import RAW_COLUMNS, RAW_SCHEMA


def instant(now: dt.datetime | str | None) -> Column:
    """A fixed instant, or the query's current timestamp when ``now`` is None."""
    if now is None:
        return F.current_timestamp()
    return F.lit(now).cast("timestamp")


def raw_projection(rows: DataFrame, ingested_at: Column | None = None,
                   whole_word_status: bool = False,
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """One raw activation record per listing row, duplicates kept.

    ``rows`` needs ``cells`` and ``url`` (the page URL, base of relative photo
    paths).  ``ingested_at`` defaults to the query's current timestamp; the
    columns named in ``extra`` are kept after the ten raw columns.
    """
    cells = F.col("cells")
    person = fields.cell_text(cells, 1, " ")
    device = fields.cell_text(cells, 2, " ")
    href = fields.map_href(cells)
    lat, lon = fields.no_signal_to_null(fields.coordinate(href, 0),
                                        fields.coordinate(href, 1))
    staged = rows.select(
        fields.event_time(fields.cell_text(cells, 0, "")).alias("data_hora"),
        person.alias("_person"),
        fields.phone(person).alias("cliente_fone"),
        fields.mac_address(device).alias("mac_hardware"),
        fields.device_status(device, whole_word_status).alias("mac_status"),
        fields.camera_status(fields.cell_text(cells, 3, "")).alias("status_cam"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        fields.absolute_url(fields.photo_src(cells), F.col("url")).alias("imagem_url"),
        (ingested_at if ingested_at is not None else F.current_timestamp()).alias("ingested_at"),
        *extra,
    )
    named = staged.withColumn(
        "cliente_nome", fields.person_name(F.col("_person"), F.col("cliente_fone")))
    return named.select(*RAW_COLUMNS, *extra)


def conform_raw_schema(df: DataFrame) -> DataFrame:
    """Give records the raw names, types and order; missing columns are NULL."""
    return df.to(RAW_SCHEMA)
