"""Column expressions used by the operators and plans."""

from martcraft.functions.money import (
    USD_RATES,
    cents_to_usd,
    convert_to_usd,
    divide_cents,
    read_price,
    round_cents,
    sum_cents,
    to_cents,
)
from martcraft.functions.parsing import (
    parse_event_time,
    parse_iso_date,
    parse_iso_datetime,
    strip_money_symbols,
)
from martcraft.functions.text import (
    blank_to_null,
    clean_email,
    fill_default,
    is_blank,
    trimmed_lower,
    trimmed_upper,
)

__all__ = [
    "USD_RATES",
    "blank_to_null",
    "cents_to_usd",
    "clean_email",
    "convert_to_usd",
    "divide_cents",
    "fill_default",
    "is_blank",
    "parse_event_time",
    "parse_iso_date",
    "parse_iso_datetime",
    "read_price",
    "round_cents",
    "strip_money_symbols",
    "sum_cents",
    "to_cents",
    "trimmed_lower",
    "trimmed_upper",
]
