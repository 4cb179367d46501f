"""Column expressions for JSON payloads held as text.

All of them are Spark built-ins evaluated in the JVM, so they stay inside
whole-stage code generation and never move rows through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ledgerline import schemas

# JSON allows space, tab, line feed and carriage return around a value.
_EDGE_WHITESPACE = r"^\s+|\s+$"
QUOTED_NON_NUMBER = r""":\s*(["'])[+-]?(?:NaN|Infinity|INF)\1"""


def _beyond(limit: str) -> str:
    """A pattern for whole numbers above ``limit``, digit by digit; numbers have no leading zeros in JSON."""
    higher = (f"{limit[:k]}[{int(d) + 1}-9][0-9]{{{len(limit) - k - 1}}}" for k, d in enumerate(limit) if d != "9")
    return "(?:" + "|".join((*higher, f"[1-9][0-9]{{{len(limit)}}}")) + ")"


# A value that an item's field can't hold: anything but a number, and for ids and
# quantities also a number with a point or exponent, or beyond 64 bits.
_NOT_A_NUMBER = r"""["'{\[tf]"""
_NOT_A_LONG = rf"-?[0-9]+[.eE]|[+-]?(?:NaN|Inf|INF)|{_beyond(str(2**63 - 1))}|-{_beyond(str(2**63))}"
MISFIT_VALUE = (
    rf"""((["'])(?:unit_price\2\s*:\s*(?={_NOT_A_NUMBER})"""
    rf"""|(?:product_id|quantity)\2\s*:\s*(?={_NOT_A_NUMBER}|{_NOT_A_LONG})))"""
)
BARE_NON_NUMBER = r"([:,\[]\s*)[+-]?(?:NaN|Infinity|INF)(?=\s*[,\]}])"
# JSON strings take double quotes only; the parser would accept single ones too.
STRICT_QUOTES = {"allowSingleQuotes": "false"}


def strip_whitespace(text: Column) -> Column:
    """Text with surrounding white space (including line breaks) removed."""
    return F.regexp_replace(text, _EDGE_WHITESPACE, "")


def is_missing_json(text: Column) -> Column:
    """True for SQL null, empty or blank text, and the JSON literal null."""
    core = strip_whitespace(text)
    return text.isNull() | (core == F.lit("")) | (core == F.lit("null"))


def is_json(text: Column) -> Column:
    """True when the text begins with a well-formed JSON value.

    An unquoted NaN or Infinity counts as a number, as it does for the item
    parser; a repeated key is allowed.
    """
    return F.get_json_object(F.regexp_replace(text, BARE_NON_NUMBER, "$1 0"), "$").isNotNull()


def first_char(text: Column) -> Column:
    """The first character after leading white space."""
    return F.substring(strip_whitespace(text), 1, 1)


def parse_item_list(text: Column, options: dict[str, str] | None = None) -> Column:
    """Parse an order's JSON item list into ARRAY<STRUCT<product_id, unit_price, quantity>>.

    Null for null, empty or broken text, JSON null, or JSON that is neither an
    object nor an array of objects and nulls.  A bare object becomes a
    one-element array.  Keys match exactly; ids and quantities need JSON
    integers; a quoted price gives null; an unquoted NaN gives NaN.  Single
    quotes, and text after the first complete value, are tolerated.  Of a
    repeated key the last value counts, also when it is of the wrong type.

    With the option ``mode=FAILFAST`` a field of the wrong type is an error too.
    """
    if (options or {}).get("mode", "").upper() == "FAILFAST":
        # the parser would take these quoted words for numbers
        return F.from_json(F.regexp_replace(text, QUOTED_NON_NUMBER, ": null"), schemas.ITEM_LIST, options)
    # The parser skips a value of the wrong type and so keeps an earlier one of that
    # key.  Such a value moves to a nameless key behind a null: "quantity":null,"":"x"
    return F.from_json(F.regexp_replace(text, MISFIT_VALUE, "$1null,$2$2:"), schemas.ITEM_LIST, options or {})


def parse_product_docs(text: Column, options: dict[str, str] | None = None) -> Column:
    """A catalog document as an array of one STRUCT<Id, Name, Category, Brand, Color, Material>.

    Id needs a JSON integer; a text field keeps a JSON string as is and keeps
    the JSON text of a number, boolean, object or array.  The struct is null for
    text that is not one JSON object.

    The parser ignores what follows the first complete value.  So the document
    is read as the first of two array elements: anything after it breaks the
    array, or gives it another number of elements.
    """
    pair = F.from_json(_beside_null(text), ArrayType(schemas.PRODUCT), STRICT_QUOTES | (options or {}))
    # the lambda names the parsed pair, which would otherwise be parsed for each use
    return F.transform(F.array(pair), lambda x: F.when(F.size(x) == 2, x[0]))


def parse_product_doc(text: Column, options: dict[str, str] | None = None) -> Column:
    """A catalog document as a STRUCT, see :func:`parse_product_docs`."""
    return parse_product_docs(text, options)[0]


def _beside_null(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(",null]"))


def is_json_only(text: Column) -> Column:
    """True when the text is one well-formed JSON value with nothing but white space around it."""
    return F.coalesce(F.json_array_length(_beside_null(text)) == 2, F.lit(False))


def item_list_problem(text: Column, items: Column) -> Column:
    """Why an item list yields no order lines, or null when it yields some.

    'missing'   null, empty or blank text, or JSON null
    'not_json'  text that is not JSON (truncated, broken)
    'bad_shape' JSON that is neither an object nor an array of objects and nulls
    'empty'     an empty array
    """
    return (
        F.when(items.isNotNull() & (F.size(items) > 0), F.lit(None).cast("string"))
        .when(items.isNotNull(), F.lit("empty"))
        .when(is_missing_json(text), F.lit("missing"))
        .when(~is_json(text), F.lit("not_json"))
        .otherwise(F.lit("bad_shape"))
    )


def product_doc_problem(text: Column, product: Column) -> Column:
    """Why a catalog document yields no usable Id, or null when it does.

    'missing'    null, empty or blank text, or JSON null
    'not_json'   text that is not JSON, or has more after its first value
    'not_object' JSON that is not an object (an array, a number)
    'no_id'      an object whose Id is absent, null, quoted or not a 64-bit integer
    """
    return (
        F.when(product.getField("Id").isNotNull(), F.lit(None).cast("string"))
        .when(is_missing_json(text), F.lit("missing"))
        .when(~is_json_only(text), F.lit("not_json"))
        .when(first_char(text) != F.lit("{"), F.lit("not_object"))
        .otherwise(F.lit("no_id"))
    )


def item_object_keys(text: Column, items: Column) -> Column:
    """Distinct keys of every object element of a parsed item list.

    Returns ARRAY<ARRAY<STRING>>, one inner array per object element; null
    elements are skipped and a bare object counts as one element.  Records
    whose item list does not parse give null.
    """
    as_maps = F.from_json(text, "array<map<string,string>>")
    bare = F.from_json(text, "map<string,string>")
    per_element = F.when(
        first_char(text) == F.lit("{"), F.array(F.map_keys(bare))
    ).otherwise(
        F.transform(F.filter(as_maps, lambda m: m.isNotNull()), lambda m: F.map_keys(m))
    )
    return F.when(items.isNotNull(), per_element)
