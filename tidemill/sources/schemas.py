"""Declared schemas of the tables the jobs read. Nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, TS, DT = (
    T.StringType(),
    T.DoubleType(),
    T.LongType(),
    T.IntegerType(),
    T.TimestampNTZType(),
    T.DateType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # price feeds and their masters
    "order_data": _schema(
        ("ORDER_NO", S), ("WEB_NAME", S), ("MAT_NO", S), ("PRICE", D), ("ORDER_CDATE", TS),
        ("QUANTITY", D), ("AMOUNT", D), ("ONLINE", I), ("UPDATED_AT", TS),
    ),
    "md_sell_out": _schema(("mat_no", S), ("unit_price", D), ("sale_date", DT), ("qty", D), ("store_code", S)),
    "mtts_order": _schema(("order_no", S), ("mat_no", S), ("unit_price", D), ("order_cdate", TS), ("qty", D)),
    "stf_order": _schema(
        ("bill_no", S), ("bill_mat_no", S), ("bill_unit_price", D), ("bill_date", DT), ("bill_qty", D),
    ),
    "product_master": _schema(("SKU_ID", S), ("DIVISION_NAME", S), ("SHORTNAME", S)),
    "divisions": _schema(("DIVISION_NAME", S)),
    # baskets
    "order_lines": _schema(("ORDER_NO", S), ("ORDER_CDATE", TS), ("MATERIAL", S), ("QUANTITY", D)),
    "material_master": _schema(("MATERIAL", S), ("MATERIAL_REF", S), ("DESCRIPTION", S)),
    # production ledger
    "prod_ledger": _schema(("ID", L), ("PRODORDER", S), ("MATERIAL", S), ("QUANTITY", D)),
    # report workbooks held as cells
    "report_cells": _schema(
        ("doc_id", S), ("sheet", S), ("row_idx", I), ("col_idx", I), ("value", S), ("cell_type", S),
    ),
    # spreadsheet files
    "workbooks": _schema(("book_id", L), ("kind", S), ("file_name", S), ("content", T.BinaryType())),
    # stored web pages
    "sun_pages": _schema(("page_id", L), ("station_code", S), ("url", S), ("fetched_at", TS), ("html", S)),
    "place_pages": _schema(
        ("page_id", L), ("keyword", S), ("url", S), ("share_url", S), ("fetched_at", TS), ("html", S),
    ),
}

# Header-row sheets of the workbooks that users hand in.
ORDER_SHEET = _schema(("ORDER_NO", S), ("ORDER_CDATE", TS), ("MATERIAL", S), ("QUANTITY", D), ("REMARK", S))
MASTER_SHEET = _schema(("MATERIAL", S), ("MATERIAL_REF", S), ("DESCRIPTION", S), ("CHANGED", TS))
