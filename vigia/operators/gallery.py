"""Latest photo activations as gallery cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigia.functions import cards, geo
from vigia.operators import selected
from vigia.schemas import CARD_COLUMNS, GALLERY_COLUMNS

GALLERY_TITLE = "Registros de acionamento com foto"


def latest_first() -> list:
    """Newest first: time descending with NULL last, then record id descending."""
    return [F.col("data_hora").desc_nulls_last(), F.col("id_registro").desc()]


def photo_filter(enriched: DataFrame) -> DataFrame:
    """Rows with a photo URL; an empty string counts as present."""
    return enriched.where(F.col("imagem_url").isNotNull())


def latest_k(df: DataFrame, limit: int = 12) -> DataFrame:
    """The ``limit`` newest rows: time descending with NULL last, then record
    id descending.  Planned as a top-k, without a full sort."""
    return df.orderBy(*latest_first()).limit(limit)


def gallery_projection(df: DataFrame) -> DataFrame:
    return df.select(*GALLERY_COLUMNS)


def latest_photos(enriched: DataFrame, limit: int = 12) -> DataFrame:
    """The sixteen gallery columns of the newest ``limit`` photo activations."""
    return gallery_projection(latest_k(photo_filter(enriched), limit))


def latest_photos_per_group(enriched: DataFrame, group: str = "regiao",
                            limit: int = 3, rank_col: str = "region_rank") -> DataFrame:
    """The newest ``limit`` photo activations of every ``group`` value.

    A row-number filter over a grouped window is planned with a partial
    per-task limit before the shuffle, so a group holding most rows sends only
    ``limit`` rows per task.
    """
    w = Window.partitionBy(group).orderBy(*latest_first())
    ranked = photo_filter(enriched).select(*GALLERY_COLUMNS, F.row_number().over(w).alias(rank_col))
    return ranked.where(F.col(rank_col) <= limit)


def latest_photos_from_raw(raw: DataFrame, now, limit: int = 12) -> DataFrame:
    """:func:`latest_photos` of the enrichment of ``raw``, enriching only the
    selected rows: a top-k pass picks them, then their ids are counted."""
    top = photo_filter(raw).orderBy(*selected.newest_first_raw()).limit(limit)
    picked = selected.encode_times(top).collect()
    return latest_photos(selected.enrich_rows(raw, picked, now), limit)


def latest_photos_per_region_from_raw(raw: DataFrame, now, limit: int = 3,
                                      rank_col: str = "region_rank") -> DataFrame:
    """:func:`latest_photos_per_group` by the built-in region rule, enriching
    only the at most ``limit`` rows picked per region label."""
    region = geo.region_label(F.col("latitude"), F.col("longitude"))
    w = Window.partitionBy("_region").orderBy(*selected.newest_first_raw())
    ranked = (photo_filter(raw).withColumn("_region", region)
              .withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= limit))
    picked = selected.encode_times(ranked.drop("_region", "_rk")).collect()
    return latest_photos_per_group(selected.enrich_rows(raw, picked, now), "regiao", limit, rank_col)


def with_card_fields(gallery: DataFrame, show_zero_age: bool = False) -> DataFrame:
    """Add badges, labels and the escaped card fragment to gallery rows."""
    c = F.col
    return gallery.select(
        *GALLERY_COLUMNS,
        cards.gps_badge(c("gps_valido")).alias("gps_badge"),
        cards.camera_badge(c("status_cam_descricao")).alias("camera_badge"),
        cards.weekend_badge(c("fim_de_semana")).alias("weekend_badge"),
        cards.age_label(c("minutos_atras"), show_zero_age).alias("age_label"),
        cards.map_label(c("link_maps")).alias("map_label"),
        cards.card_html(show_zero_age).alias("card_html"),
    ).select(*CARD_COLUMNS)


def photo_cards(enriched: DataFrame, limit: int = 12) -> DataFrame:
    """Cards of the newest ``limit`` photo activations."""
    return with_card_fields(latest_photos(enriched, limit))


def all_photo_cards(enriched: DataFrame) -> DataFrame:
    """Cards of every photo activation, for bulk export."""
    return with_card_fields(gallery_projection(photo_filter(enriched)))


def gallery_document(card_rows: DataFrame, title: str = GALLERY_TITLE) -> DataFrame:
    """One row: the cards, newest first, inside one titled container.

    Meant for the bounded output of :func:`photo_cards`; no cards give an
    empty container.
    """
    ordered = F.sort_array(F.collect_list(F.struct(
        F.col("data_hora").isNotNull().alias("dated"), F.col("data_hora"),
        F.col("id_registro"), F.col("card_html"))), asc=False)
    body = F.array_join(F.transform(ordered, lambda s: s["card_html"]), "")
    doc = F.concat(
        F.lit('<section class="galeria-doc"><h2>'), cards.html_escape(F.lit(title)),
        F.lit('</h2><div class="galeria">'), body, F.lit("</div></section>"))
    return card_rows.agg(F.count(F.lit(1)).alias("n_cards"), doc.alias("html"))
