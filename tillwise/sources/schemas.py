"""Explicit schemas for the raw tables.

Schema inference is avoided because it needs an extra pass over the input and would read a cart as a struct
with one field per product.
"""

CATEGORIES = """
    category_id STRING, name STRING,
    subcategories ARRAY<STRUCT<subcategory_id: STRING, name: STRING, profit_margin: DOUBLE>>
"""

PRODUCTS = """
    product_id STRING, name STRING, category_id STRING, subcategory_id STRING,
    base_price DOUBLE, current_stock INT, is_active BOOLEAN,
    price_history ARRAY<STRUCT<price: DOUBLE, date: STRING>>, creation_date STRING
"""

USERS = """
    user_id STRING, geo_data STRUCT<city: STRING, state: STRING, country: STRING>,
    registration_date STRING, last_active STRING
"""

TRANSACTIONS = """
    transaction_id STRING, session_id STRING, user_id STRING, timestamp STRING,
    items ARRAY<STRUCT<product_id: STRING, quantity: INT, unit_price: DOUBLE, subtotal: DOUBLE>>,
    subtotal DOUBLE, discount DOUBLE, total DOUBLE, payment_method STRING, status STRING
"""

SESSIONS = """
    session_id STRING, user_id STRING, start_time STRING, end_time STRING, duration_seconds INT,
    geo_data STRUCT<city: STRING, state: STRING, country: STRING, ip_address: STRING>,
    device_profile STRUCT<type: STRING, os: STRING, browser: STRING>,
    viewed_products ARRAY<STRING>,
    page_views ARRAY<STRUCT<
        timestamp: STRING, page_type: STRING, product_id: STRING, category_id: STRING, view_duration: INT>>,
    cart_contents MAP<STRING, STRUCT<quantity: INT, price: DOUBLE>>,
    conversion_status STRING, referrer STRING
"""

REGION_NAMES = "state STRING, region_name STRING"

SESSION_FILES = "file_name STRING, content STRING"

SESSION_CELLS = "write_id BIGINT, row_key STRING, family STRING, qualifier STRING, cell_value STRING"

PAGE_EVENTS = """
    event_id BIGINT, session_id STRING, user_id STRING, event_time TIMESTAMP, received_at TIMESTAMP,
    event_type STRING, page_type STRING, product_id STRING, category_id STRING,
    quantity INT, price DOUBLE, discount_rate DOUBLE
"""

BY_TABLE = {
    "shop_categories": CATEGORIES,
    "shop_products": PRODUCTS,
    "shop_users": USERS,
    "shop_transactions": TRANSACTIONS,
    "shop_sessions": SESSIONS,
    "region_names": REGION_NAMES,
    "session_files": SESSION_FILES,
    "session_cells": SESSION_CELLS,
    "page_events": PAGE_EVENTS,
}
