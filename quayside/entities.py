"""The six retail entities: declared schema, business key and silver names.

The schema is declared once and serves the JSON landing, the bronze table
and the silver projection. Every column is nullable, keys included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

PRICE_TYPE = T.DecimalType(38, 9)

# How an extraction compares the change time with bronze's mark: "exact"
# compares the timestamp itself, "seconds" first cuts it to whole seconds.
EXACT = "exact"
SECONDS = "seconds"


@dataclass(frozen=True)
class Entity:
    name: str
    schema: T.StructType
    renames: tuple[tuple[str, str], ...]
    extract_style: str

    @property
    def key(self) -> str:
        return self.schema.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}"

    @property
    def silver_table(self) -> str:
        return f"silver_{self.name}"

    @property
    def silver_key(self) -> str:
        return self.renames[0][1]

    @property
    def tie_columns(self) -> list[str]:
        """Declared columns after the key, except updated_at, in order."""
        return [c for c in self.columns[1:] if c != "updated_at"]

    @property
    def bronze_schema(self) -> T.StructType:
        return T.StructType(
            self.schema.fields + [T.StructField("landed_at", T.TimestampType())]
        )


def _fields(*spec: tuple[str, T.DataType]) -> T.StructType:
    audit = [("created_at", T.TimestampType()), ("updated_at", T.TimestampType())]
    return T.StructType([T.StructField(n, t, True) for n, t in [*spec, *audit]])


_L, _S, _TS = T.LongType(), T.StringType(), T.TimestampType()

CATEGORIES = Entity(
    "categories",
    _fields(("CategoryID", _L), ("CategoryName", _S), ("Description", _S)),
    (
        ("CategoryID", "code_category"),
        ("CategoryName", "dsc_category_name"),
        ("Description", "dsc_category_description"),
    ),
    SECONDS,
)

CUSTOMERS = Entity(
    "customers",
    _fields(
        ("CustomerID", _L),
        ("CustomerName", _S),
        ("ContactName", _S),
        ("Address", _S),
        ("City", _S),
        ("PostalCode", _S),
        ("Country", _S),
    ),
    (
        ("CustomerID", "code_customer"),
        ("CustomerName", "dsc_customer_name"),
        ("ContactName", "dsc_customer_contact_name"),
        ("Address", "dsc_customer_address"),
        ("City", "dsc_customer_city"),
        ("PostalCode", "dsc_customer_zip_code_prefix"),
        ("Country", "dsc_customer_country"),
    ),
    EXACT,
)

PRODUCTS = Entity(
    "products",
    _fields(
        ("ProductID", _L),
        ("ProductName", _S),
        ("SupplierID", _L),
        ("CategoryID", _L),
        ("Unit", _S),
        ("Price", PRICE_TYPE),
    ),
    (
        ("ProductID", "code_product"),
        ("ProductName", "dsc_product_name"),
        ("CategoryID", "code_category"),
        ("Unit", "dsc_unit"),
        ("Price", "nmb_price"),
    ),
    EXACT,
)

SHIPPERS = Entity(
    "shippers",
    _fields(("ShipperID", _L), ("ShipperName", _S), ("Phone", _S)),
    (
        ("ShipperID", "code_shipper"),
        ("ShipperName", "dsc_shipper_name"),
        ("Phone", "dsc_shipper_phone"),
    ),
    SECONDS,
)

ORDERS = Entity(
    "orders",
    _fields(("OrderID", _L), ("CustomerID", _L), ("OrderDate", _TS), ("ShipperID", _L)),
    (
        ("OrderID", "code_order"),
        ("CustomerID", "code_customer"),
        ("ShipperID", "code_shipper"),
        ("OrderDate", "dsc_order_date"),
    ),
    SECONDS,
)

ORDER_DETAILS = Entity(
    "order_details",
    _fields(("OrderDetailID", _L), ("OrderID", _L), ("ProductID", _L), ("Quantity", _L)),
    (
        ("OrderDetailID", "code_order_detail"),
        ("OrderID", "code_order"),
        ("ProductID", "code_product"),
        ("Quantity", "mtr_quantity"),
    ),
    SECONDS,
)

ALL = (CATEGORIES, CUSTOMERS, PRODUCTS, SHIPPERS, ORDERS, ORDER_DETAILS)
BY_NAME = {e.name: e for e in ALL}
BY_BRONZE_TABLE = {e.bronze_table: e for e in ALL}
