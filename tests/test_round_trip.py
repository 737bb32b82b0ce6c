"""Render stored activations as listing pages, parse them back, compare.

Pages are built with Spark string functions from the stored rows (escaped,
with the listing layout); the parse must return every rendered field.  Rows
whose name holds text that the phone pattern would read as a phone are left
out, since such a name cannot be rendered unambiguously.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vigia.operators.ingest import instant, raw_projection
from vigia.sources.listing_pages import data_rows, parse_pages, read_table

BASE = "https://site.example/"
c = F.col


def _esc(col):
    out = F.coalesce(col, F.lit(""))
    for raw, escaped in [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")]:
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out


def _rendered(spark, data_dir):
    acts = read_table(spark, data_dir, "activations")
    clean = acts.where(
        c("data_hora").isNotNull() & c("cliente_fone").isNotNull() & c("mac_hardware").isNotNull()
        & ~c("cliente_nome").rlike(r"\(") & (F.trim(c("cliente_nome")) == c("cliente_nome"))
        & (c("cliente_nome") != "") & ~c("status_cam").rlike(r"^\s|\s$")
        & ~((c("latitude") == 0) & (c("longitude") == 0))
        # A longitude alone, or a value printed in exponent form, has no listing form.
        & ~(c("latitude").isNull() & c("longitude").isNotNull())
        & ~F.coalesce(c("latitude").cast("string").contains("E"), F.lit(False))
        & ~F.coalesce(c("longitude").cast("string").contains("E"), F.lit(False)))
    numbered = clean.withColumn("rid", F.monotonically_increasing_id())
    when = F.date_format("data_hora", "dd/MM/yyyy HH:mm:ss")
    position = F.concat_ws(",", c("latitude").cast("string"), c("longitude").cast("string"))
    link = F.when(c("latitude").isNotNull(),
                  F.concat(F.lit('<a href="https://maps.example/?q='), position,
                           F.lit('">mapa</a>'))).otherwise(F.lit("-"))
    photo = F.when(c("imagem_url").isNotNull(),
                   F.concat(F.lit('<img src="'), _esc(c("imagem_url")), F.lit('">'))).otherwise(F.lit("sem foto"))
    status = F.when(c("mac_status") == "ativo", F.lit("Ativo")).otherwise(F.lit("Inativo"))
    cells = [when,
             F.concat(F.lit("<b>"), _esc(c("cliente_nome")), F.lit("</b><br>"), _esc(c("cliente_fone"))),
             F.concat(F.lower(c("mac_hardware")), F.lit(' <span class="st">'), status, F.lit("</span>")),
             _esc(c("status_cam")), link, photo]
    row = F.concat(F.lit("<tr>"), *[F.concat(F.lit("<td>"), x, F.lit("</td>")) for x in cells], F.lit("</tr>"))
    pages = (numbered.groupBy((c("rid") % 40).alias("page_id"))
             .agg(F.array_join(F.sort_array(F.collect_list(F.struct("rid", row.alias("r"))))["r"], "\n")
                  .alias("body"))
             .select("page_id", F.lit(BASE).alias("url"),
                     F.concat(F.lit("<html><body><table><tr><th>Data</th></tr>"), c("body"),
                              F.lit("</table></body></html>")).alias("html")))
    return numbered, pages


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_render_then_parse_returns_the_rows(spark, request, which):
    source, pages = _rendered(spark, request.getfixturevalue(which))
    parsed = raw_projection(data_rows(parse_pages(pages)), instant("2025-01-01 00:00:00"))
    fields = ["data_hora", "cliente_nome", "cliente_fone", "mac_hardware", "status_cam",
              "latitude", "longitude", "imagem_url"]
    key = lambda r: tuple((v is None, str(v)) for v in r)
    got = sorted((tuple(r[f] for f in fields) for r in parsed.collect()), key=key)
    want = sorted((tuple(r[f] for f in fields) for r in source.collect()), key=key)
    assert len(got) == len(want) > 100
    assert got == want
    # Listed 'Inativo' reads as active under the stored rule.
    assert {r["mac_status"] for r in parsed.collect()} == {"ativo"}
