"""Enrichment fields, gap-free ids and gallery cards on small made-up rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from vigia.operators import enrich, gallery, ids
from vigia.operators.ingest import instant
from vigia.schemas import ENRICHED_COLUMNS, RAW_SCHEMA

NOW = "2024-01-06 19:00:00"


def raw(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(RAW_SCHEMA.fieldNames())
        base.update({"cliente_nome": "x", "mac_status": "ativo", "status_cam": "ON",
                     "ingested_at": dt.datetime(2024, 1, 6, 19)})
        base.update(r)
        full.append(tuple(base[f] for f in RAW_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, RAW_SCHEMA)


def enriched(spark, rows):
    return [r.asDict() for r in enrich.enrich(raw(spark, rows), instant(NOW))
            .orderBy("id_registro").collect()]


def t(h, m=0, s=0, day=6):
    return dt.datetime(2024, 1, day, h, m, s)


def test_columns_in_stored_order(spark):
    out = enrich.enrich(raw(spark, [{}]), instant(NOW))
    assert out.columns == ENRICHED_COLUMNS


def test_day_periods(spark):
    times = [t(5, 59, 59), t(6), t(11, 59, 59), t(12), t(17, 59, 59), t(18)]
    got = [r["periodo_dia"] for r in enriched(spark, [{"data_hora": x} for x in times])]
    assert got == ["Madrugada", "Manhã", "Manhã", "Tarde", "Tarde", "Noite"]


def test_weekdays_and_weekend(spark):
    rows = enriched(spark, [{"data_hora": t(12, day=d)} for d in (5, 6, 7, 8)])
    assert [r["dia_semana"] for r in rows] == ["Sexta-feira", "Sábado", "Domingo", "Segunda-feira"]
    assert [r["fim_de_semana"] for r in rows] == ["Não", "Sim", "Sim", "Não"]


def test_null_time(spark):
    r = enriched(spark, [{"data_hora": None}, {"data_hora": t(1)}])[0]
    assert r["id_registro"] == 1 and r["data_hora"] is None
    assert (r["periodo_dia"], r["fim_de_semana"]) == ("Madrugada", "Não")
    assert (r["data_only"], r["hora"], r["dia_semana"], r["minutos_atras"]) == (None,) * 4


def test_ages_round_half_away_from_zero(spark):
    now = dt.datetime(2024, 1, 6, 19)
    ages = [29, 90, 150, -90]
    rows = enriched(spark, [{"data_hora": now - dt.timedelta(seconds=a)} for a in ages])
    got = sorted(r["minutos_atras"] for r in rows)
    assert got == sorted([0.0, 2.0, 3.0, -2.0])


def test_user_ids_with_null_phones(spark):
    rows = enriched(spark, [{"cliente_fone": p, "data_hora": t(i)}
                            for i, p in enumerate(["b", None, None, "a"])])
    assert [r["id_usuario"] for r in rows] == [3, 1, 1, 2]


def test_labels(spark):
    rows = enriched(spark, [{"status_cam": s, "mac_status": m, "data_hora": t(i)}
                            for i, (s, m) in enumerate([("OFF", "inativo"), ("on", "Ativo"),
                                                        ("", None), (None, "ativo"), ("ON", "ativo")])])
    assert [r["status_cam_descricao"] for r in rows] == ["Câmera desligada"] * 4 + ["Câmera ativa"]
    assert [r["dispositivo_ativo"] for r in rows] == ["Não", "Não", "Não", "Sim", "Sim"]


def test_region_gps_and_link(spark):
    rows = enriched(spark, [
        {"latitude": -23.525, "longitude": -46.185, "data_hora": t(1)},
        {"latitude": -23.5251, "longitude": -46.195, "data_hora": t(2)},
        {"latitude": 0.0, "longitude": None, "data_hora": t(3)},
    ])
    assert [r["regiao"] for r in rows] == ["Cotia - Centro", "Região não mapeada", "Sem sinal GPS"]
    assert [r["gps_valido"] for r in rows] == ["Sim", "Sim", "Não"]
    assert rows[0]["link_maps"] == "https://www.google.com/maps?q=-23.525,-46.185"
    assert rows[2]["link_maps"] is None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["a", "b", None]),
                          st.integers(1, 4)), min_size=0, max_size=40),
       st.integers(1, 7))
def test_ids_equal_global_windows(spark, rows, partitions):
    # Few distinct values, so ties and NULLs are frequent; any partitioning.
    df = spark.createDataFrame([(None if a == 0 else a, b, c) for a, b, c in rows],
                               "a int, b string, c int")
    numbered = ids.record_ids(df, ["a", "b", "c"], "rid", partitions)
    # NULL sorts first, as in the ordering being numbered.
    got = sorted((r["a"] is not None, r["a"] or 0, r["b"] is not None, r["b"] or "", r["c"], r["rid"])
                 for r in numbered.collect())
    assert [g[-1] for g in got] == list(range(1, len(rows) + 1))
    dense = ids.attach_key_ids(df, "b", "uid", partitions)
    w = Window.orderBy(F.col("b").asc_nulls_first())
    want = df.withColumn("uid", F.dense_rank().over(w))
    key = lambda r: (r["a"] is None, r["a"] or 0, r["b"] is None, r["b"] or "", r["c"], r["uid"])
    assert sorted(map(key, dense.collect())) == sorted(map(key, want.collect()))


def cards(spark, rows, limit=12):
    return [r.asDict() for r in gallery.photo_cards(
        enrich.enrich(raw(spark, rows), instant(NOW)), limit).collect()]


def test_gallery_excludes_rows_without_photo_and_sorts_null_time_last(spark):
    rows = cards(spark, [
        {"data_hora": t(18), "imagem_url": None},
        {"data_hora": t(17), "imagem_url": "a.jpg"},
        {"data_hora": None, "imagem_url": "b.jpg"},
        {"data_hora": t(16), "imagem_url": ""},
    ], limit=2)
    assert [r["imagem_url"] for r in rows] == ["a.jpg", ""]
    assert cards(spark, [{"data_hora": t(1), "imagem_url": "a.jpg"}], limit=0) == []


def test_card_labels_and_escaping(spark):
    now = dt.datetime(2024, 1, 6, 19)
    rows = cards(spark, [
        {"data_hora": now - dt.timedelta(minutes=5), "imagem_url": "a.jpg",
         "cliente_nome": "<Ana & \"Bia\">", "latitude": -23.515, "longitude": -46.195},
        {"data_hora": now + dt.timedelta(minutes=2), "imagem_url": "b.jpg"},
        {"data_hora": now, "imagem_url": "c.jpg"},
        {"data_hora": None, "imagem_url": "d.jpg"},
    ])
    by_url = {r["imagem_url"]: r for r in rows}
    assert [by_url[u]["age_label"] for u in ("a.jpg", "b.jpg", "c.jpg", "d.jpg")] == ["5", "-2", "?", "?"]
    a = by_url["a.jpg"]
    assert "&lt;Ana &amp; &quot;Bia&quot;&gt;" in a["card_html"] and "<Ana" not in a["card_html"]
    assert (a["gps_badge"], a["map_label"]) == ("badge-verde", "Abrir no Maps")
    assert (by_url["b.jpg"]["gps_badge"], by_url["b.jpg"]["map_label"]) == ("badge-vermelho", "Sem sinal GPS")
    assert "null" not in by_url["d.jpg"]["card_html"]
    assert "src='a.jpg'" in a["card_html"] and "href='https://www.google.com/maps?q=" in a["card_html"]
    assert "class='badge-verde'>Sim" in a["card_html"] and "<dd>5</dd>" in a["card_html"]


def test_gallery_document_orders_newest_first_and_handles_no_cards(spark):
    en = enrich.enrich(raw(spark, [{"data_hora": t(10), "imagem_url": "old.jpg"},
                                   {"data_hora": t(11), "imagem_url": "new.jpg"}]), instant(NOW))
    doc = gallery.gallery_document(gallery.photo_cards(en, 12)).first()
    assert doc["n_cards"] == 2 and doc["html"].index("new.jpg") < doc["html"].index("old.jpg")
    empty = gallery.gallery_document(gallery.photo_cards(en, 0)).first()
    assert empty["n_cards"] == 0 and '<div class="galeria"></div>' in empty["html"]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([None, 1, 2]), st.sampled_from(["a", "b", None]),
                          st.sampled_from(["x.jpg", "", None])), min_size=0, max_size=25),
       st.integers(0, 6))
def test_selected_row_ids_equal_full_enrichment(spark, rows, limit):
    # Few distinct values, so identical rows and ties on time are common.
    df = raw(spark, [{"data_hora": None if h is None else t(h), "cliente_fone": p, "imagem_url": u}
                     for h, p, u in rows])
    fast = gallery.latest_photos_from_raw(df, instant(NOW), limit).collect()
    full = gallery.latest_photos(enrich.enrich(df, instant(NOW)), limit).collect()
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(fast, key=key) == sorted(full, key=key)
