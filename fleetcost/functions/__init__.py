"""Column expressions: text cleaning, numbers, months, ages and labels."""

from fleetcost.functions.ages import age_bucket, base_year, vehicle_age
from fleetcost.functions.months import billing_year, month_key
from fleetcost.functions.text import (
    brand_model,
    is_numeric,
    normalize_equipment_type,
    normalize_plate,
    parse_brl,
    round_half_even_1,
    to_decimal,
    to_double,
    trim_ws,
)

__all__ = [
    "age_bucket", "base_year", "vehicle_age", "billing_year", "month_key", "brand_model",
    "is_numeric", "normalize_equipment_type", "normalize_plate", "parse_brl",
    "round_half_even_1", "to_decimal", "to_double", "trim_ws",
]
