"""DuckDB SQL that restates the parsing rules, for checking the Spark operators.

These fragments read the raw tables (views named ``purchases``,
``product_docs`` and ``order_feed``) with DuckDB's own JSON functions, an
implementation independent of Spark's parser.  Query-level reference SQL is
built from them in the ``*_sql`` module beside each operator module.
"""

WS = "chr(32) || chr(9) || chr(10) || chr(13)"

# Typed order lines of every stored purchase record.  A record's item list
# counts only when it is a JSON object or an array of objects and nulls;
# ids and quantities need JSON integers within 64 bits, prices any number.
ITEM_LINES_CTES = f"""
_rec AS (
    SELECT *, trim(order_item_list, {WS}) AS _t FROM purchases
),
_rec_typed AS (
    SELECT *, CASE WHEN json_valid(_t) THEN json_type(_t) END AS _ty FROM _rec
),
_rec_elems AS (
    SELECT *,
           CASE WHEN _ty = 'OBJECT' THEN [_t::JSON]
                WHEN _ty = 'ARRAY' THEN json_extract(_t, '$[*]') END AS _el
    FROM _rec_typed
),
parsed_records AS (
    SELECT * EXCLUDE (_t, _ty, _el),
           CASE WHEN _el IS NOT NULL
                 AND len(list_filter(_el, lambda e: json_type(e) NOT IN ('OBJECT', 'NULL'))) = 0
                THEN _el END AS elems
    FROM _rec_elems
),
_raw_lines AS (
    SELECT purchase_id, client_name, seller_name, purchase_date, received_at,
           unnest(elems) AS _e
    FROM parsed_records WHERE elems IS NOT NULL
),
item_lines AS (
    SELECT purchase_id, client_name, seller_name, purchase_date, received_at,
           CASE WHEN json_type(_e, '$.product_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(_e, '$.product_id') AS BIGINT) END AS product_id,
           CASE WHEN json_type(_e, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(json_extract_string(_e, '$.unit_price') AS DOUBLE) END AS unit_price,
           CASE WHEN json_type(_e, '$.quantity') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(_e, '$.quantity') AS BIGINT) END AS quantity
    FROM _raw_lines
)"""


def _text_field(name: str) -> str:
    return (
        f"CASE WHEN _dty = 'OBJECT' THEN CASE json_type(_d, '$.{name}') "
        f"WHEN 'VARCHAR' THEN json_extract_string(_d, '$.{name}') WHEN 'NULL' THEN NULL "
        f"ELSE json_extract(_d, '$.{name}')::VARCHAR END END AS {name}"
    )


# One catalog row per stored document; documents that are not JSON objects
# give six nulls.
CATALOG_CTES = f"""
_docs AS (
    SELECT products, trim(products, {WS}) AS _d FROM product_docs
),
_docs_typed AS (
    SELECT *, CASE WHEN json_valid(_d) THEN json_type(_d) END AS _dty FROM _docs
),
catalog AS (
    SELECT CASE WHEN _dty = 'OBJECT' AND json_type(_d, '$.Id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(_d, '$.Id') AS BIGINT) END AS Id,
           {_text_field("Name")},
           {_text_field("Category")},
           {_text_field("Brand")},
           {_text_field("Color")},
           {_text_field("Material")},
           products, _dty
    FROM _docs_typed
),
catalog_ids AS (
    SELECT Id, count(*) AS n_docs FROM catalog WHERE Id IS NOT NULL GROUP BY Id
)"""

# Order lines joined to every catalog row of their product.
ENRICHED_CTES = f"""{ITEM_LINES_CTES},
{CATALOG_CTES},
enriched AS (
    SELECT l.*, c.Name, c.Category, c.Brand, c.Color, c.Material
    FROM item_lines l JOIN catalog c ON l.product_id = c.Id
)"""

# One record per purchase id: the first received (ties: smallest record).
DEDUP_CTES = """
dedup_purchases AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY purchase_id
            ORDER BY received_at, client_name NULLS FIRST, seller_name NULLS FIRST,
                     purchase_date NULLS FIRST, order_item_list NULLS FIRST) AS _rn
        FROM purchases)
    WHERE _rn = 1
)"""

# A purchase date counts only when it is exactly a valid yyyy-MM-dd day.
STRICT_DAY = (
    "CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(try_strptime(purchase_date, '%Y-%m-%d') AS DATE) END"
)
