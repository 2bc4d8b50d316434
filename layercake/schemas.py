"""Table schemas of the bronze and silver layers and of the daily sales extracts."""

from __future__ import annotations

from pyspark.sql import types as T

# Source tables in load order: CRM first, then ERP.
SOURCE_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)

BRONZE = {
    "crm_cust_info": T.StructType([
        T.StructField("cst_id", T.LongType()),
        T.StructField("cst_key", T.StringType()),
        T.StructField("cst_firstname", T.StringType()),
        T.StructField("cst_lastname", T.StringType()),
        T.StructField("cst_marital_status", T.StringType()),
        T.StructField("cst_gndr", T.StringType()),
        T.StructField("cst_create_date", T.DateType()),
    ]),
    "crm_prd_info": T.StructType([
        T.StructField("prd_id", T.LongType()),
        T.StructField("prd_key", T.StringType()),
        T.StructField("prd_nm", T.StringType()),
        T.StructField("prd_cost", T.IntegerType()),
        T.StructField("prd_line", T.StringType()),
        T.StructField("prd_start_dt", T.TimestampNTZType()),
        T.StructField("prd_end_dt", T.TimestampNTZType()),
    ]),
    "crm_sales_details": T.StructType([
        T.StructField("sls_ord_num", T.StringType()),
        T.StructField("sls_prd_key", T.StringType()),
        T.StructField("sls_cust_id", T.LongType()),
        T.StructField("sls_order_dt", T.IntegerType()),
        T.StructField("sls_ship_dt", T.IntegerType()),
        T.StructField("sls_due_dt", T.IntegerType()),
        T.StructField("sls_sales", T.IntegerType()),
        T.StructField("sls_quantity", T.IntegerType()),
        T.StructField("sls_price", T.IntegerType()),
    ]),
    "erp_cust_az12": T.StructType([
        T.StructField("cid", T.StringType()),
        T.StructField("bdate", T.DateType()),
        T.StructField("gen", T.StringType()),
    ]),
    "erp_loc_a101": T.StructType([
        T.StructField("cid", T.StringType()),
        T.StructField("cntry", T.StringType()),
    ]),
    "erp_px_cat_g1v2": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("cat", T.StringType()),
        T.StructField("subcat", T.StringType()),
        T.StructField("maintenance", T.StringType()),
    ]),
}

LOAD_TIME_COLUMN = "dwh_create_date"

SILVER_COLUMNS = {
    "crm_cust_info": [
        "cst_id", "cst_key", "cst_firstname", "cst_lastname",
        "cst_marital_status", "cst_gndr", "cst_create_date",
    ],
    "crm_prd_info": [
        "prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt",
    ],
    "crm_sales_details": [
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
        "sls_due_dt", "sls_sales", "sls_quantity", "sls_price",
    ],
    "erp_cust_az12": ["cid", "bdate", "gen"],
    "erp_loc_a101": ["cid", "cntry"],
    "erp_px_cat_g1v2": ["id", "cat", "subcat", "maintenance"],
}

# The nine sales columns of a daily extract file, in file order, and their types.
SALES_COLUMNS = SILVER_COLUMNS["crm_sales_details"]
SALES_STRING_COLUMNS = ("sls_ord_num", "sls_prd_key")
SALES_INTEGER_TYPES = {
    "sls_cust_id": "bigint",
    "sls_order_dt": "int",
    "sls_ship_dt": "int",
    "sls_due_dt": "int",
    "sls_sales": "int",
    "sls_quantity": "int",
    "sls_price": "int",
}

EXTRACT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def string_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
