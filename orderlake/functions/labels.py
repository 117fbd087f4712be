"""Display labels of order statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.text import _col

# Cleaned order status code to its display label; any other code is "Outro".
STATUS_LABELS = {
    "delivered": "Entregue",
    "shipped": "Enviado",
    "canceled": "Cancelado",
    "invoiced": "Faturado",
    "processing": "Processando",
    "unavailable": "Indisponível",
    "approved": "Aprovado",
    "created": "Criado",
}
OTHER_STATUS_LABEL = "Outro"


def status_label(c: str | Column, labels: dict[str, str] | None = None, default: str = OTHER_STATUS_LABEL) -> Column:
    """Label of a status code by exact match; unknown codes get the default."""
    labels = STATUS_LABELS if labels is None else labels
    col = _col(c)
    expr = None
    for code, label in labels.items():
        expr = F.when(col == code, label) if expr is None else expr.when(col == code, label)
    return F.lit(default) if expr is None else expr.otherwise(default)
