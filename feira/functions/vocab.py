"""Vocabularies of the marketplace data: statuses, segments, payment types, states.

All matching against these lists is exact: case and spaces count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses, grouped by revenue segment.
RECOGNISED_STATUSES = ("delivered",)
IN_TRANSIT_STATUSES = ("created", "approved", "processing", "invoiced", "shipped")
EXCLUDED_STATUSES = ("canceled", "unavailable")
ORDER_STATUSES = RECOGNISED_STATUSES + IN_TRANSIT_STATUSES + EXCLUDED_STATUSES

SEGMENTS = ("delivered", "in_transit", "excluded")

# Payment types.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")

# Brazilian states (27 codes) by region.
REGIONS = {
    "Norte": ("AC", "AP", "AM", "PA", "RO", "RR", "TO"),
    "Nordeste": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Centro-Oeste": ("DF", "GO", "MT", "MS"),
    "Sudeste": ("ES", "MG", "RJ", "SP"),
    "Sul": ("PR", "RS", "SC"),
}
STATES = tuple(s for codes in REGIONS.values() for s in codes)


def segment_of(status: Column) -> Column:
    """Revenue segment of an order status; NULL for any other status or NULL."""
    return (
        F.when(status.isin(*RECOGNISED_STATUSES), F.lit("delivered"))
        .when(status.isin(*IN_TRANSIT_STATUSES), F.lit("in_transit"))
        .when(status.isin(*EXCLUDED_STATUSES), F.lit("excluded"))
    )


def region_of(state: Column) -> Column:
    """Region of an exact state code; NULL for anything else."""
    pairs = []
    for region, codes in REGIONS.items():
        for code in codes:
            pairs += [F.lit(code), F.lit(region)]
    return F.create_map(*pairs)[state]
