"""The sales data model: table schemas, keys and column constraints."""

from typing import NamedTuple

# Schemas of the five star tables, parents before children. The first column is the primary key.
TABLES = {
    "regions": {"region_id": "bigint", "region_name": "string"},
    "customers": {
        "customer_id": "string",
        "customer_name": "string",
        "segment": "string",
    },
    "products": {
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "sub_category": "string",
    },
    "orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_date": "date",
        "ship_date": "date",
        "ship_mode": "string",
        "country": "string",
        "city": "string",
        "state": "string",
        "postal_code": "string",
        "region_id": "bigint",
    },
    "order_items": {
        "order_item_id": "bigint",
        "order_id": "string",
        "product_id": "string",
        "sales": "decimal(12,4)",
    },
}
PRIMARY_KEYS = {table: next(iter(columns)) for table, columns in TABLES.items()}

# Tables populated by a load. Regions is a pre-existing lookup table.
LOADED_TABLES = ("customers", "products", "orders", "order_items")


class ForeignKey(NamedTuple):
    child: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("order_items", "order_id", "orders"),
    ForeignKey("order_items", "product_id", "products"),
    ForeignKey("orders", "customer_id", "customers"),
    ForeignKey("orders", "region_id", "regions"),
)

# The 18 string fields of a denormalized order line, mapped to their CSV export headers.
CSV_HEADERS = {
    "row_id": "Row ID",
    "order_id": "Order ID",
    "order_date": "Order Date",
    "ship_date": "Ship Date",
    "ship_mode": "Ship Mode",
    "customer_id": "Customer ID",
    "customer_name": "Customer Name",
    "segment": "Segment",
    "country": "Country",
    "city": "City",
    "state": "State",
    "postal_code": "Postal Code",
    "region_name": "Region",
    "product_id": "Product ID",
    "category": "Category",
    "sub_category": "Sub-Category",
    "product_name": "Product Name",
    "sales": "Sales",
}
CELLS = tuple(CSV_HEADERS)

OPTIONAL_COLUMNS = ("postal_code",)
REQUIRED_CELLS = tuple(cell for cell in CELLS if cell not in OPTIONAL_COLUMNS)

# Strings that are treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

# Region lookup used when the caller does not provide one.
DEFAULT_REGIONS = {1: "Central", 2: "East", 3: "South", 4: "West"}

# Allowed values of the categorical columns.
ALLOWED_VALUES = {
    "segment": ("Consumer", "Corporate", "Home Office"),
    "category": ("Furniture", "Office Supplies", "Technology"),
    "ship_mode": ("Standard Class", "Second Class", "First Class", "Same Day"),
}

# Maximum lengths of the free-text columns, in code points.
MAX_LENGTHS = {
    "order_id": 20,
    "customer_id": 10,
    "customer_name": 100,
    "country": 50,
    "city": 100,
    "state": 50,
    "postal_code": 10,
    "product_id": 20,
    "sub_category": 50,
    "product_name": 255,
}

# Line ids must fit an unsigned 32-bit database column.
MAX_LINE_ID = 4_294_967_295


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
