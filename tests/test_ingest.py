"""Listing pages to raw records: table structure, cell fields and the ingest job.

Every page, name, phone and device below is made up for the tests.
"""

from __future__ import annotations

import cProfile
import datetime as dt
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vigia.operators.ingest import instant
from vigia.sources.listing_pages import data_rows, parse_pages

BASE = "https://h.example/p/"
HEADER = "<tr><th>When</th><th>Who</th><th>Device</th><th>Camera</th><th>Where</th><th>Photo</th></tr>"


def row(when="06/01/2024 18:30:00", who="<b>Ana Lima</b><br>(00)90000-0001",
        device="0a-1b-2c-3d-4e-5f <span>Ativo</span>", camera="on",
        where='<a href="https://maps.example/?q=-23.515,-46.195">map</a>',
        photo='<img src="/fotos/1.jpg">', extra=None):
    cells = [when, who, device, camera] + ([extra] if extra is not None else []) + [where, photo]
    return "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"


def page(*rows, header=HEADER):
    return f"<html><body><table>{header}{''.join(rows)}</table></body></html>"


def ingest_rows(spark, htmls, whole_word=False):
    pages = spark.createDataFrame(
        [(i + 1, BASE, h) for i, h in enumerate(htmls)], "page_id long, url string, html string")
    parsed = parse_pages(pages)
    from vigia.operators.ingest import raw_projection
    out = raw_projection(data_rows(parsed), instant("2024-01-06 19:00:00"), whole_word)
    return [r.asDict() for r in out.collect()]


def one(spark, html, whole_word=False):
    rows = ingest_rows(spark, [html], whole_word)
    assert len(rows) == 1, rows
    return rows[0]


# -- table structure -------------------------------------------------------

def test_basic_row_matches_documented_example(spark):
    r = one(spark, page(row()))
    assert r == {
        "data_hora": dt.datetime(2024, 1, 6, 18, 30), "cliente_nome": "Ana Lima",
        "cliente_fone": "(00)90000-0001", "mac_hardware": "0A-1B-2C-3D-4E-5F",
        "mac_status": "ativo", "status_cam": "ON", "latitude": -23.515, "longitude": -46.195,
        "imagem_url": "https://h.example/p/fotos/1.jpg",
        "ingested_at": dt.datetime(2024, 1, 6, 19, 0)}


def test_only_first_table_and_first_row_dropped(spark):
    html = page(row(who="A (00)1-1")) + page(row(who="B (00)2-2"))
    assert [r["cliente_nome"] for r in ingest_rows(spark, [html])] == ["A"]
    # The first row is dropped even when it holds data.
    assert ingest_rows(spark, [page(row(), header="")]) == []


def test_short_rows_and_th_cells_do_not_count(spark):
    short = "<tr><td>a</td><td>b</td><td>c</td><td>d</td><td>e</td><th>f</th></tr>"
    assert ingest_rows(spark, [page(short)]) == []


def test_identical_rows_are_both_kept(spark):
    assert len(ingest_rows(spark, [page(row(), row())])) == 2


def test_pages_without_table_give_no_rows(spark):
    assert ingest_rows(spark, ["<html><p>erro</p></html>", "", None]) == []


def test_unclosed_cells_rows_and_upper_case_tags(spark):
    html = ("<TABLE><TR><TH>x</TH></TR>"
            "<TR><TD>06/01/2024 18:30:00<TD><B>Ana</B><BR>(00)90000-0001<TD>0a-1b-2c-3d-4e-5f ativo"
            "<TD>ON<TD><A HREF='https://maps.example/?q=-23.5,-46.2'>m</A><TD><IMG SRC='x.jpg'>"
            "<TR><TD>07/01/2024 10:00:00<TD>Bia<TD>-<TD>OFF<TD>-<TD>-</TABLE>")
    rows = ingest_rows(spark, [html])
    assert [r["cliente_nome"] for r in rows] == ["Ana", "Bia"]
    assert rows[0]["imagem_url"] == "https://h.example/p/x.jpg"
    assert rows[0]["latitude"] == -23.5


def test_entities_scripts_and_comments(spark):
    who = "<b>Jo&atilde;o&nbsp;</b><!-- note --><script>var t='<td>x</td>';</script><br>(00)90000-0002"
    r = one(spark, page(row(who=who)))
    assert r["cliente_nome"] == "João"
    assert r["cliente_fone"] == "(00)90000-0002"


def test_legend_table_first_means_no_listing_rows(spark):
    legend = "<table><tr><td>ON</td><td>ligada</td></tr></table>"
    html = f"<html>{legend}{page(row())}</html>"
    assert ingest_rows(spark, [html]) == []


# -- cell fields -------------------------------------------------------------

@pytest.mark.parametrize("text, expected", [
    ("05/03/2024 07:08:09", dt.datetime(2024, 3, 5, 7, 8, 9)),
    ("5/3/2024 7:8:9", dt.datetime(2024, 3, 5, 7, 8, 9)),
    ("05/03/2024  07:08:09", dt.datetime(2024, 3, 5, 7, 8, 9)),
    ("05/03/2024&nbsp;07:08:09", dt.datetime(2024, 3, 5, 7, 8, 9)),
    ("31/02/2024 10:00:00", None),
    ("05/03/24 07:08:09", None),
    ("05/03/2024 24:00:00", None),
    ("2024-03-05 07:08:09", None),
    ("05/03/2024 07:08:09 x", None),
    ("sem data", None),
    ("", None),
    ("06/01/2024<br>18:30:00", None),
])
def test_event_time(spark, text, expected):
    assert one(spark, page(row(when=text)))["data_hora"] == expected


@pytest.mark.parametrize("who, phone, name", [
    ("Ana (00)90000-0001", "(00)90000-0001", "Ana"),
    ("Ana (00) 90000-0001", None, "Ana (00) 90000-0001"),
    ("Ana (00)90000-0001 Lima", "(00)90000-0001", "Ana  Lima"),
    ("(00)90000-0001", "(00)90000-0001", ""),
    ("Ana (00)11 (00)11", "(00)11", "Ana"),
    ("Ana (00)1", None, "Ana (00)1"),
])
def test_phone_and_name(spark, who, phone, name):
    r = one(spark, page(row(who=who)))
    assert (r["cliente_fone"], r["cliente_nome"]) == (phone, name)


@pytest.mark.parametrize("device, mac, status, whole", [
    ("0a-1b-2c-3d-4e-5f Ativo", "0A-1B-2C-3D-4E-5F", "ativo", "ativo"),
    ("0a-1b-2c-3d-4e-5f INATIVO", "0A-1B-2C-3D-4E-5F", "ativo", "inativo"),
    ("0a:1b:2c:3d:4e:5f ativo", None, "ativo", "ativo"),
    ("0a-1b-2c-3d-4e-5f-60", "0A-1B-2C-3D-4E-5F", "inativo", "inativo"),
    ("", None, "inativo", "inativo"),
])
def test_device_fields(spark, device, mac, status, whole):
    r = one(spark, page(row(device=device)))
    assert (r["mac_hardware"], r["mac_status"]) == (mac, status)
    assert one(spark, page(row(device=device)), whole_word=True)["mac_status"] == whole


@pytest.mark.parametrize("where, lat, lon", [
    ('<a href="?q=-23.525,-46.185">m</a>', -23.525, -46.185),
    ('<a href="?q=-0.0,0.000">m</a>', None, None),
    ('<a href="?q=0,0">m</a>', None, None),
    ('<a href="">m</a>', None, None),
    ('<a>m</a>', None, None),
    ('<a href="?q=0.0,-46.5">m</a>', 0.0, -46.5),
    ('<a href="?q=0.0">m</a>', 0.0, None),
    ('<a href="?q=-23,-46.5">m</a>', -46.5, None),
    ('<a href="/v1.2/?q=-23.5,-46.2">m</a>', 1.2, -23.5),
    ('<a href="?q=123.4,567.8">m</a>', 123.4, 567.8),
])
def test_coordinates(spark, where, lat, lon):
    r = one(spark, page(row(where=where)))
    assert (r["latitude"], r["longitude"]) == (lat, lon)


def test_map_link_cell_five_wins_even_without_coordinates(spark):
    html = page(row(extra='<a href="?q=1.5,2.5">a</a>', where='<a href="/foto/grande">b</a>'))
    r = one(spark, html)
    assert (r["latitude"], r["longitude"]) == (None, None)
    html = page(row(extra='<a href="?q=1.5,2.5">a</a>', where='sem mapa'))
    # Seven cells: cell 4 holds the anchor, cell 5 none, so cell 4 is used.
    assert one(spark, html)["latitude"] == 1.5


@pytest.mark.parametrize("src, expected", [
    ("https://c.example/a.jpg", "https://c.example/a.jpg"),
    ("httpx.jpg", "httpx.jpg"),
    ("/f/a.jpg", "https://h.example/p/f/a.jpg"),
    ("//c.example/a.jpg", "https://h.example/p/c.example/a.jpg"),
    ("../a.jpg", "https://h.example/p/../a.jpg"),
    ("HTTP://c.example/a.jpg", "https://h.example/p/HTTP://c.example/a.jpg"),
    ("", None),
])
def test_photo_url(spark, src, expected):
    assert one(spark, page(row(photo=f'<img src="{src}">')))["imagem_url"] == expected


def test_photo_only_from_last_cell(spark):
    html = page(row(extra="obs", where='<img src="a.jpg">', photo="sem foto"))
    assert one(spark, html)["imagem_url"] is None
    assert one(spark, page(row(photo='<a href="g.jpg"><img src="a.jpg"></a>')))["imagem_url"] \
        == "https://h.example/p/a.jpg"


# -- ingest job ----------------------------------------------------------------

def _pages_df(spark, htmls):
    return spark.createDataFrame([(i + 1, BASE, h) for i, h in enumerate(htmls)],
                                 "page_id long, url string, html string")


def test_parse_summaries_report_every_page(spark):
    parsed = parse_pages(_pages_df(spark, [page(row()), "<p>x</p>", None]))
    summary = {r["page_id"]: (r["has_table"], r["data_rows"])
               for r in parsed.where(F.col("row_idx").isNull()).collect()}
    assert summary == {1: (True, 1), 2: (False, 0), 3: (False, 0)}


def test_python_whitespace_separators_count_as_space(spark):
    # U+001C..U+001F are whitespace to str.strip() and to the time format.
    r = one(spark, page(row(when="05/03/2024\x1f07:08:09", who="Ana\x1c(00)90000-0001")))
    assert r["data_hora"] == dt.datetime(2024, 3, 5, 7, 8, 9)
    assert (r["cliente_nome"], r["cliente_fone"]) == ("Ana", "(00)90000-0001")
