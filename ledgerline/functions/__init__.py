"""Column functions: JSON parsing and validation, strict dates, money and name keys."""

from ledgerline.functions.dates import date_problem, month_start, strict_day
from ledgerline.functions.json_text import (
    is_json,
    is_missing_json,
    item_list_problem,
    item_object_keys,
    parse_item_list,
    parse_product_doc,
    product_doc_problem,
    strip_whitespace,
)
from ledgerline.functions.money import taxed_amount, total_units
from ledgerline.functions.names import name_key, name_key_text

__all__ = [
    "date_problem",
    "is_json",
    "is_missing_json",
    "item_list_problem",
    "item_object_keys",
    "month_start",
    "name_key",
    "name_key_text",
    "parse_item_list",
    "parse_product_doc",
    "product_doc_problem",
    "strict_day",
    "strip_whitespace",
    "taxed_amount",
    "total_units",
]
