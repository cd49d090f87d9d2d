"""Table schemas and code maps of the CRM and ERP extracts.

Only this module and the ``plans`` package know the source tables; the
operators work on any DataFrame.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CRM_CUST_INFO = _schema(
    ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
    ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D),
)
CRM_PRD_INFO = _schema(
    ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", L), ("prd_line", S),
    ("prd_start_dt", TS), ("prd_end_dt", TS),
)
CRM_SALES_DETAILS = _schema(
    ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", L),
    ("sls_ship_dt", L), ("sls_due_dt", L), ("sls_sales", L), ("sls_quantity", L), ("sls_price", L),
)
ERP_CUST_AZ12 = _schema(("cid", S), ("bdate", D), ("gen", S))
ERP_LOC_A101 = _schema(("cid", S), ("cntry", S))
ERP_PX_CAT_G1V2 = _schema(("id", S), ("cat", S), ("subcat", S), ("maintenace", S))

# Bronze tables in load order: CRM first, then ERP.
BRONZE_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": CRM_CUST_INFO,
    "crm_prd_info": CRM_PRD_INFO,
    "crm_sales_details": CRM_SALES_DETAILS,
    "erp_cust_az12": ERP_CUST_AZ12,
    "erp_loc_a101": ERP_LOC_A101,
    "erp_px_cat_g1v2": ERP_PX_CAT_G1V2,
}
BRONZE_TABLES = tuple(BRONZE_SCHEMAS)

# Code maps of the source systems (code after trimming and upper-casing -> label).
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# Spellings that standardise to one label (label -> trimmed, upper-cased spellings).
ERP_GENDER = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}
COUNTRY = {"United States": ["US", "USA", "UNITED STATES"], "Germany": ["DE"]}

# Prefix some ERP customer ids carry in front of the CRM customer number.
ERP_CUSTOMER_PREFIX = "NAS"

# Declared columns of every table that SQL users read, by layer and name.
_TYPES = {"string": S, "long": L, "date": D, "timestamp_ntz": TS, "boolean": T.BooleanType()}
_STAMP = "dwh_create_date timestamp_ntz"
_DECLARED = {
    ("silver", "crm_cust_info"): "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, "
                                 f"cst_gndr string, cst_create_date date, {_STAMP}",
    ("silver", "crm_prd_info"): "prd_id long, cat_id string, prd_key string, prd_nm string, prd_cost long, prd_line string, "
                                f"prd_start_dt date, prd_end_dt date, {_STAMP}",
    ("silver", "crm_sales_details"): "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_ship_dt date, "
                                     f"sls_due_dt date, sls_sales long, sls_quantity long, sls_price long, {_STAMP}",
    ("silver", "erp_cust_az12"): f"cid string, bdate date, gen string, {_STAMP}",
    ("silver", "erp_loc_a101"): f"cid string, cntry string, {_STAMP}",
    ("silver", "erp_px_cat_g1v2"): f"id string, cat string, subcat string, maintenance string, {_STAMP}",
    ("gold", "dim_customers"): "customer_key long, customer_id long, customer_number string, first_name string, last_name string, "
                               "country string, marital_status string, gender string, birthdate date, create_date date",
    ("gold", "dim_products"): "product_key long, product_id long, product_number string, product_name string, category_id string, "
                              "category string, subcategory string, maintenance string, cost long, product_line string, start_date date",
    ("gold", "fact_sales"): "order_number string, product_number string, customer_key long, order_date date, shipping_date date, "
                            "due_date date, sales_amount long, quantity long, price long, product_key long",
    ("history", "customer_versions"): "cst_id long, cst_key string, first_name string, last_name string, marital_status string, "
                                      "gender string, valid_from date, valid_to date, is_current boolean",
    ("history", "product_versions"): "product_number string, product_id long, product_name string, category_id string, category string, "
                                     "subcategory string, maintenance string, cost long, product_line string, valid_from date, "
                                     "valid_to date, is_current boolean",
    ("history", "sales"): "order_number string, order_date date, sales_amount long, quantity long, customer_id long, "
                          "customer_valid_from date, product_number string, product_valid_from date",
}
PUBLISHED_TABLES: dict[tuple[str, str], T.StructType] = (
    {("bronze", table): schema for table, schema in BRONZE_SCHEMAS.items()}
    | {name: _schema(*((column, _TYPES[kind]) for column, kind in map(str.split, columns.split(", ")))) for name, columns in _DECLARED.items()})
