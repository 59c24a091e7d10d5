"""Declared data model of the warehouse: layers, table schemas, lookup values and feeds.

Everything that names a table, a column or a code value lives here so that the operators
stay generic. Schemas are Spark DDL strings; every column is nullable and no key is
declared, because the source systems enforce none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
LAYERS = (BRONZE, SILVER, GOLD)

# Raw (bronze) tables, in load order, with their declared column types.
BRONZE_SCHEMAS: dict[str, str] = {
    "crm_cust_info": (
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE"
    ),
    "crm_prd_info": (
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ"
    ),
    "crm_sales_details": (
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
        "sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT"
    ),
    "erp_cust_az12": "cid STRING, bdate DATE, gen STRING",
    "erp_loc_a101": "cid STRING, cntry STRING",
    "erp_px_cat_g1v2": "id STRING, cat STRING, subcat STRING, maintenance STRING",
}

LOAD_STAMP = "dwh_create_date"

# Cleaned (silver) tables: same names, cleaned columns, each ending in the load stamp.
SILVER_SCHEMAS: dict[str, str] = {
    "crm_cust_info": (
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE, "
        "dwh_create_date TIMESTAMP_NTZ"
    ),
    "crm_prd_info": (
        "prd_id BIGINT, cat_id STRING, prd_key STRING, prd_nm STRING, prd_cost INT, "
        "prd_line STRING, prd_start_dt DATE, prd_end_dt DATE, dwh_create_date TIMESTAMP_NTZ"
    ),
    "crm_sales_details": (
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, "
        "sls_ship_dt DATE, sls_due_dt DATE, sls_sales INT, sls_quantity INT, sls_price INT, "
        "dwh_create_date TIMESTAMP_NTZ"
    ),
    "erp_cust_az12": "cid STRING, bdate DATE, gen STRING, dwh_create_date TIMESTAMP_NTZ",
    "erp_loc_a101": "cid STRING, cntry STRING, dwh_create_date TIMESTAMP_NTZ",
    "erp_px_cat_g1v2": (
        "id STRING, cat STRING, subcat STRING, maintenance STRING, dwh_create_date TIMESTAMP_NTZ"
    ),
}

RAW_TABLES = tuple(BRONZE_SCHEMAS)

# Longest text a declared string column may hold.
MAX_TEXT_LENGTH = 50

# Code lookups used by the cleaning jobs: trimmed, upper-cased code -> label.
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
CRM_GENDER_CODES = {"F": "Female", "M": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER_CODES = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# Country aliases, matched case-insensitively; any other country is kept as written.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}
UNKNOWN_LABEL = "n/a"

# Prefix some ERP systems put in front of the CRM customer key.
ERP_CUSTOMER_PREFIX = "NAS"

# Default reporting instant of a run: the close of the loaded data period. Every job
# that depends on "now" (load stamp, future-date rules, ages, recency) takes it as a
# parameter instead, so that reruns are reproducible.
DEFAULT_AS_OF = "2025-01-01 00:00:00"


@dataclass(frozen=True)
class Feed:
    """One delimited source extract and the bronze table it refreshes."""

    file_path: str
    table: str


# Source extracts in load order.
FEEDS: tuple[Feed, ...] = (
    Feed("crm/cust_info.csv", "crm_cust_info"),
    Feed("crm/prd_info.csv", "crm_prd_info"),
    Feed("crm/sales_details.csv", "crm_sales_details"),
    Feed("erp/CUST_AZ12.csv", "erp_cust_az12"),
    Feed("erp/LOC_A101.csv", "erp_loc_a101"),
    Feed("erp/PX_CAT_G1V2.csv", "erp_px_cat_g1v2"),
)

# Most rejected lines a feed may have before its load fails.
MAX_REJECTED_LINES = 10


def bronze_schema(table: str) -> T.StructType:
    return T.StructType.fromDDL(BRONZE_SCHEMAS[table])


def silver_schema(table: str) -> T.StructType:
    return T.StructType.fromDDL(SILVER_SCHEMAS[table])


def columns_of(ddl: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in ddl.split(",")]
