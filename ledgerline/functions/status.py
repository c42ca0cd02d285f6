"""The order-status vocabulary of the shop.

Status words are data values and stay in Portuguese.  Input is stripped and
lower-cased, then matched exactly: accents count, so ``concluido`` and a
decomposed ``concluído`` are not in the map, and neither are the canonical
outputs themselves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import normalize_email as _strip_lower

DELIVERED = "entregue"
IN_TRANSIT = "em transporte"
LATE = "atrasado"
UNKNOWN = "desconhecido"

# Raw status word (after strip and lower-case) -> canonical status.
STATUS_MAP = {
    "concluído": DELIVERED,
    "finalizado": DELIVERED,
    "pendente": IN_TRANSIT,
    "em trânsito": IN_TRANSIT,
    "encaminhado": IN_TRANSIT,
    "atrasado": LATE,
}


def status_key(c: Column | str) -> Column:
    """The lookup form of a raw status: stripped and lower-cased."""
    return _strip_lower(c)


def map_status(c: Column | str, mapping: dict[str, str] | None = None, default: str | None = None) -> Column:
    """Canonical status of a raw status text; ``default`` (null by default) on a miss."""
    mapping = STATUS_MAP if mapping is None else mapping
    key = status_key(c)
    expr = None
    for raw, canonical in mapping.items():
        expr = F.when(key == raw, F.lit(canonical)) if expr is None else expr.when(key == raw, F.lit(canonical))
    return expr.otherwise(F.lit(default))
