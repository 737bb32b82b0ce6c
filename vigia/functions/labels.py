"""Status labels derived from raw camera and device status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigia.functions.calendar import NO, YES

CAMERA_ON, CAMERA_OFF = "Câmera ativa", "Câmera desligada"


def camera_label(status_cam: Column) -> Column:
    """'Câmera ativa' only for exactly 'ON'; anything else, NULL too, is off."""
    return F.when(status_cam == "ON", F.lit(CAMERA_ON)).otherwise(F.lit(CAMERA_OFF))


def device_active(mac_status: Column) -> Column:
    """'Sim' only for exactly 'ativo'; anything else, NULL too, 'Não'."""
    return F.when(mac_status == "ativo", F.lit(YES)).otherwise(F.lit(NO))
