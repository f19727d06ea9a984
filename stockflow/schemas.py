"""Explicit schemas of the retail tables.

Every scan names its schema so that no job infers types from files, and so that
a missing or renamed column fails at read time instead of deep inside a plan.
Ids are ``bigint``, money is ``decimal(18,2)``, quantities are ``int`` and times
are ``timestamp_ntz`` (wall-clock times without a zone).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()
LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STORES = _struct(("store_id", LONG), ("store_name", STR), ("store_type", STR))

CATEGORIES = _struct(("category_id", LONG), ("category_name", STR))

SUPPLIERS = _struct(
    ("supplier_id", LONG),
    ("supplier_name", STR),
    ("supplier_email", STR),
    ("supplier_phone", STR),
    ("supplier_address", STR),
    ("ssn", STR),
)

PRODUCTS = _struct(
    ("product_id", LONG),
    ("product_name", STR),
    ("barcode", STR),
    ("category_id", LONG),
    ("manufacturer", STR),
    ("unit_cost", MONEY),
    ("unit_price", MONEY),
    ("reorder_level", INT),
    ("is_deleted", BOOL),
)

CUSTOMERS = _struct(
    ("customer_id", LONG),
    ("full_name", STR),
    ("phone_number", STR),
    ("address", STR),
    ("loyalty_points", LONG),
    ("is_active", BOOL),
    ("created_at", TS),
    ("updated_at", TS),
)

EMPLOYEE = _struct(
    ("employee_id", LONG),
    ("store_id", LONG),
    ("hire_date", TS),
    ("employment_type", STR),
    ("shift", STR),
    ("position", STR),
    ("can_process_returns", BOOL),
    ("created_at", TS),
)

STAFF = _struct(
    ("user_id", LONG),
    ("user_name", STR),
    ("user_role", STR),
    ("user_email", STR),
    ("user_phone", STR),
    ("store_id", LONG),
    ("ssn", STR),
    ("is_active", BOOL),
    ("created_at", TS),
    ("employee", EMPLOYEE),
)

INVENTORY = _struct(
    ("inventory_id", LONG),
    ("product_id", LONG),
    ("store_id", LONG),
    ("quantity_on_hand", INT),
    ("quantity_stored", INT),
    ("last_updated", TS),
)

BATCHES = _struct(
    ("batch_id", LONG),
    ("product_id", LONG),
    ("store_id", LONG),
    ("batch_number", STR),
    ("production_date", TS),
    ("expiry_date", TS),
    ("received_quantity", INT),
    ("remaining_quantity", INT),
    ("supplier_invoice_id", LONG),
    ("received_date", TS),
    ("status", STR),
)

INVOICE_LINE = _struct(
    ("line_no", INT),
    ("product_id", LONG),
    ("quantity", INT),
    ("unit_price", MONEY),
    ("subtotal", MONEY),
    ("cost_at_sale", MONEY),
)

DELIVERY = _struct(
    ("delivery_id", LONG),
    ("status", STR),
    ("assigned_to_user_id", LONG),
    ("created_at", TS),
    ("updated_at", TS),
    ("estimated_delivery_date", TS),
    ("actual_delivery_date", TS),
)

INVOICES = _struct(
    ("invoice_id", LONG),
    ("invoice_number", STR),
    ("invoice_type", STR),
    ("invoice_date", TS),
    ("payment_method", STR),
    ("user_id", LONG),
    ("store_id", LONG),
    ("customer_id", LONG),
    ("supplier_id", LONG),
    ("total_amount", MONEY),
    ("total_tax", MONEY),
    ("lines", T.ArrayType(INVOICE_LINE, True)),
    ("delivery", DELIVERY),
)

LEDGER = _struct(
    ("transaction_id", LONG),
    ("transaction_type", STR),
    ("product_id", LONG),
    ("batch_id", LONG),
    ("quantity", INT),
    ("reference_id", LONG),
    ("created_by_id", LONG),
    ("created_at", TS),
    ("notes", STR),
)

ALERTS = _struct(
    ("alert_id", LONG),
    ("alert_type", STR),
    ("title", STR),
    ("message", STR),
    ("created_at", TS),
    ("is_read", BOOL),
    ("store_id", LONG),
    ("product_id", LONG),
    ("reference_id", LONG),
    ("created_by_user_id", LONG),
)

CART_LINE = _struct(
    ("line_no", INT),
    ("product_id", LONG),
    ("quantity", INT),
    ("unit_price", MONEY),
)

PRODUCT_FIELDS = _struct(
    ("product_name", STR),
    ("barcode", STR),
    ("category_id", LONG),
    ("manufacturer", STR),
    ("unit_cost", MONEY),
    ("unit_price", MONEY),
    ("reorder_level", INT),
)

PERSON_FIELDS = _struct(
    ("full_name", STR),
    ("phone_number", STR),
    ("address", STR),
    ("email", STR),
    ("ssn", STR),
)

ACCOUNT_FIELDS = _struct(
    ("user_name", STR),
    ("user_role", STR),
    ("user_email", STR),
    ("user_phone", STR),
    ("store_id", LONG),
    ("ssn", STR),
    ("is_active", BOOL),
    ("hire_date", TS),
    ("employment_type", STR),
    ("shift", STR),
    ("position", STR),
    ("can_process_returns", BOOL),
)

REQUESTS = _struct(
    ("seq", LONG),
    ("ts", TS),
    ("kind", STR),
    ("user_id", LONG),
    ("actor_role", STR),
    ("store_id", LONG),
    ("customer_id", LONG),
    ("supplier_id", LONG),
    ("invoice_id", LONG),
    ("product_id", LONG),
    ("target_id", LONG),
    ("quantity", INT),
    ("quantity_on_hand", INT),
    ("quantity_stored", INT),
    ("payment_method", STR),
    ("notes", STR),
    ("status", STR),
    ("cart", T.ArrayType(CART_LINE, True)),
    ("items_json", STR),
    ("product", PRODUCT_FIELDS),
    ("person", PERSON_FIELDS),
    ("account", ACCOUNT_FIELDS),
)

TABLES: dict[str, T.StructType] = {
    "stores": STORES,
    "categories": CATEGORIES,
    "suppliers": SUPPLIERS,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "staff": STAFF,
    "inventory": INVENTORY,
    "batches": BATCHES,
    "invoices": INVOICES,
    "inventory_transactions": LEDGER,
    "alerts": ALERTS,
    "requests": REQUESTS,
}
