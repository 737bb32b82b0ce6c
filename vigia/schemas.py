"""Column names, types and orders shared by every stage."""

from pyspark.sql import types as T

# Raw activation record, one per listing row, in stored order.
RAW_SCHEMA = T.StructType([
    T.StructField("data_hora", T.TimestampType(), True),
    T.StructField("cliente_nome", T.StringType(), True),
    T.StructField("cliente_fone", T.StringType(), True),
    T.StructField("mac_hardware", T.StringType(), True),
    T.StructField("mac_status", T.StringType(), True),
    T.StructField("status_cam", T.StringType(), True),
    T.StructField("latitude", T.DoubleType(), True),
    T.StructField("longitude", T.DoubleType(), True),
    T.StructField("imagem_url", T.StringType(), True),
    T.StructField("ingested_at", T.TimestampType(), True),
])

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# What makes two sightings the same activation: everything but the scrape time.
CONTENT_COLUMNS = [c for c in RAW_COLUMNS if c != "ingested_at"]

# What tells an activation apart where its device status may have been misread.
SIGHTING_COLUMNS = [c for c in CONTENT_COLUMNS if c != "mac_status"]

# Enriched activation, in stored order.
ENRICHED_COLUMNS = [
    "id_registro", "id_usuario", "data_hora", "data_only", "hora",
    "cliente_nome", "cliente_fone", "mac_hardware", "mac_status", "status_cam",
    "periodo_dia", "dia_semana", "fim_de_semana", "minutos_atras",
    "latitude", "longitude", "gps_valido", "regiao", "link_maps",
    "status_cam_descricao", "dispositivo_ativo", "imagem_url", "ingested_at",
]

# The sixteen columns a gallery card is built from.
GALLERY_COLUMNS = [
    "id_registro", "id_usuario", "cliente_nome", "cliente_fone", "data_hora",
    "hora", "periodo_dia", "dia_semana", "fim_de_semana", "regiao",
    "gps_valido", "link_maps", "status_cam_descricao", "dispositivo_ativo",
    "minutos_atras", "imagem_url",
]

CARD_COLUMNS = GALLERY_COLUMNS + [
    "gps_badge", "camera_badge", "weekend_badge", "age_label", "map_label",
    "card_html",
]

# One parsed table cell: its text nodes (entities decoded, stripped, empties
# dropped), the href of its first anchor and the src of its first image.
# href/src are NULL without an anchor/image and '' when the attribute is absent.
CELL_TYPE = T.StructType([
    T.StructField("texts", T.ArrayType(T.StringType(), False), False),
    T.StructField("href", T.StringType(), True),
    T.StructField("src", T.StringType(), True),
])

# Output of the page parser.  Each page yields one summary record (row_idx
# NULL) and one record per data row of its first table with at least
# ``min_cells`` td cells.
PARSED_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType(), True),
    T.StructField("has_table", T.BooleanType(), False),
    T.StructField("data_rows", T.IntegerType(), False),
    T.StructField("row_idx", T.IntegerType(), True),
    T.StructField("n_cells", T.IntegerType(), True),
    T.StructField("cells", T.ArrayType(CELL_TYPE, False), True),
])
