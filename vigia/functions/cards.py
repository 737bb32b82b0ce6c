"""Display fields of a photo card, as Column expressions.

Cards carry real values, HTML-escaped; NULL values render as empty text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigia.functions.calendar import YES
from vigia.functions.labels import CAMERA_ON

GREEN, YELLOW, RED = "badge-verde", "badge-amarelo", "badge-vermelho"
OPEN_MAP = "Abrir no Maps"
NO_SIGNAL = "Sem sinal GPS"
UNKNOWN_AGE = "?"

# Characters escaped in HTML text and attribute values, ampersand first.
HTML_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")]


def html_escape(c: Column) -> Column:
    """Escape for HTML text or a quoted attribute; NULL becomes ''."""
    out = F.coalesce(c.cast("string"), F.lit(""))
    for raw, escaped in HTML_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out


def gps_badge(gps_valido: Column) -> Column:
    return F.when(gps_valido == YES, F.lit(GREEN)).otherwise(F.lit(RED))


def camera_badge(status_cam_descricao: Column) -> Column:
    return F.when(status_cam_descricao == CAMERA_ON, F.lit(GREEN)).otherwise(F.lit(RED))


def weekend_badge(fim_de_semana: Column) -> Column:
    return F.when(fim_de_semana == YES, F.lit(YELLOW)).otherwise(F.lit(GREEN))


def age_label(minutos_atras: Column, show_zero: bool = False) -> Column:
    """Age in whole minutes; '?' when unknown and, by default, when zero."""
    known = minutos_atras.isNotNull() if show_zero else (minutos_atras != 0)
    return F.when(known, minutos_atras.cast("long").cast("string")).otherwise(F.lit(UNKNOWN_AGE))


def map_label(link_maps: Column) -> Column:
    return F.when(link_maps != "", F.lit(OPEN_MAP)).otherwise(F.lit(NO_SIGNAL))


def _fact(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"<dt>{name}</dt><dd>"), value, F.lit("</dd>"))


def _mark(colour: Column, value: Column) -> Column:
    return F.concat(F.lit("<mark class='"), colour, F.lit("'>"), html_escape(value), F.lit("</mark>"))


def card_html(show_zero_age: bool = False) -> Column:
    """One card fragment from the gallery columns of the current row: the photo
    captioned with the name, then a list of named facts."""
    c, text = F.col, lambda name: html_escape(F.col(name))
    place = F.when(c("link_maps") != "", F.concat(
        F.lit("<a rel='noopener' href='"), text("link_maps"), F.lit(f"'>{OPEN_MAP}</a>"))).otherwise(F.lit(NO_SIGNAL))
    facts = (
        _fact("Telefone", text("cliente_fone")),
        _fact("Quando", F.concat_ws(", ", text("dia_semana"), text("periodo_dia"),
                                    html_escape(F.date_format("data_hora", "dd/MM/yyyy HH:mm:ss")))),
        _fact("Idade (min)", html_escape(age_label(c("minutos_atras"), show_zero_age))),
        _fact("Onde", F.concat(text("regiao"), F.lit(" "), place)),
        _fact("Sinal", _mark(gps_badge(c("gps_valido")), c("gps_valido"))),
        _fact("Imagem", _mark(camera_badge(c("status_cam_descricao")), c("status_cam_descricao"))),
        _fact("Fim de semana", _mark(weekend_badge(c("fim_de_semana")), c("fim_de_semana"))),
    )
    return F.concat(
        F.lit("<article data-record='"), text("id_registro"), F.lit("' data-user='"), text("id_usuario"),
        F.lit("'><figure><img loading='lazy' src='"), text("imagem_url"), F.lit("'><figcaption>"), text("cliente_nome"),
        F.lit(" ("), text("id_usuario"), F.lit("/"), text("id_registro"), F.lit(")</figcaption></figure><dl>"),
        *facts, F.lit("</dl></article>"))
