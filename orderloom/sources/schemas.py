"""Schemas for all inputs, and the constraints enforced when loading the nine source tables."""

from __future__ import annotations

from dataclasses import dataclass

FILE_POSITION = "file_pos"
CATEGORY = "product_category_name_en"

_TIMESTAMP = "timestamp_ntz"
_MONEY = "decimal(10,2)"
_DEGREES = "decimal(10,7)"


@dataclass(frozen=True)
class Field:
    """A column of a raw export. If ``parent`` is set, it is a foreign key to the same-named column of that table."""

    name: str
    type: str
    required: bool = True
    max_length: int | None = None
    between: tuple[int, int] | None = None
    parent: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A source table definition. ``row_key`` lists the columns that identify a row in the raw export."""

    name: str
    row_key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def loaded_schema(self) -> str:
        """The DDL schema with misspelt column names corrected."""
        return ", ".join(
            f"{HEADER_FIXES.get(field.name, field.name)} {field.type}"
            for field in self.fields
        )

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]


def _text_field(
    name: str, max_length: int | None, required: bool = True, parent: str | None = None
) -> Field:
    return Field(name, "string", required, max_length, parent=parent)


def _id_field(name: str, parent: str | None = None) -> Field:
    return _text_field(name, 32, parent=parent)


# Maps misspelt column names in the raw export to their correct names.
HEADER_FIXES = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
}

# Primary keys for the two tables whose file position column does not exist in the database.
DATABASE_KEYS = {"geolocation": "geolocation_id", "order_reviews": "review_id"}

# Accepted values for the data quality tests.
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)
REVIEW_SCORES = (1, 2, 3, 4, 5)

_SOURCE_TABLES = (
    TableSpec(
        "category_translation",
        ("product_category_name",),
        (
            _text_field("product_category_name", 100),
            _text_field("product_category_name_english", 100),
        ),
    ),
    TableSpec(
        "products",
        ("product_id",),
        (
            _id_field("product_id"),
            _text_field(
                "product_category_name",
                100,
                required=False,
                parent="category_translation",
            ),
            Field("product_name_lenght", "smallint", required=False),
            Field("product_description_lenght", "int", required=False),
            Field("product_photos_qty", "smallint", required=False),
            Field("product_weight_g", "int", required=False),
            Field("product_length_cm", "int", required=False),
            Field("product_height_cm", "int", required=False),
            Field("product_width_cm", "int", required=False),
        ),
    ),
    TableSpec(
        "sellers",
        ("seller_id",),
        (
            _id_field("seller_id"),
            _text_field("seller_zip_code_prefix", 5),
            _text_field("seller_city", 100),
            _text_field("seller_state", 2),
        ),
    ),
    TableSpec(
        "customers",
        ("customer_id",),
        (
            _id_field("customer_id"),
            _id_field("customer_unique_id"),
            _text_field("customer_zip_code_prefix", 5),
            _text_field("customer_city", 100),
            _text_field("customer_state", 2),
        ),
    ),
    TableSpec(
        "geolocation",
        (FILE_POSITION,),
        (
            Field(FILE_POSITION, "bigint"),
            _text_field("geolocation_zip_code_prefix", 5),
            Field("geolocation_lat", _DEGREES),
            Field("geolocation_lng", _DEGREES),
            _text_field("geolocation_city", 100),
            _text_field("geolocation_state", 2),
        ),
    ),
    TableSpec(
        "orders",
        ("order_id",),
        (
            _id_field("order_id"),
            _id_field("customer_id", parent="customers"),
            _text_field("order_status", 20),
            Field("order_purchase_timestamp", _TIMESTAMP),
            Field("order_approved_at", _TIMESTAMP, required=False),
            Field("order_delivered_carrier_date", _TIMESTAMP, required=False),
            Field("order_delivered_customer_date", _TIMESTAMP, required=False),
            Field("order_estimated_delivery_date", _TIMESTAMP),
        ),
    ),
    TableSpec(
        "order_items",
        ("order_id", "order_item_id"),
        (
            _id_field("order_id", parent="orders"),
            Field("order_item_id", "smallint"),
            _id_field("product_id", parent="products"),
            _id_field("seller_id", parent="sellers"),
            Field("shipping_limit_date", _TIMESTAMP),
            Field("price", _MONEY),
            Field("freight_value", _MONEY),
        ),
    ),
    TableSpec(
        "order_payments",
        ("order_id", "payment_sequential"),
        (
            _id_field("order_id", parent="orders"),
            Field("payment_sequential", "smallint"),
            _text_field("payment_type", 20),
            Field("payment_installments", "smallint"),
            Field("payment_value", _MONEY),
        ),
    ),
    TableSpec(
        "order_reviews",
        (FILE_POSITION,),
        (
            Field(FILE_POSITION, "bigint"),
            _id_field("review_id"),
            _id_field("order_id", parent="orders"),
            Field("review_score", "smallint", between=(1, 5)),
            _text_field("review_comment_title", 255, required=False),
            _text_field("review_comment_message", None, required=False),
            Field("review_creation_date", _TIMESTAMP),
            Field("review_answer_timestamp", _TIMESTAMP, required=False),
        ),
    ),
)
SOURCE_TABLES = {spec.name: spec for spec in _SOURCE_TABLES}
# The seven foreign keys, as (child table, column, parent table).
FOREIGN_KEYS = tuple(
    (spec.name, field.name, field.parent)
    for spec in _SOURCE_TABLES
    for field in spec.foreign_keys
)

# Inputs without load constraints: the two service logs, warehouse metadata and embeddings.
OTHER_SCHEMAS = {
    "scoring_requests": f"request_id bigint, received_at {_TIMESTAMP}, endpoint string, payload string",
    "chat_questions": (
        f"question_id bigint, asked_at {_TIMESTAMP}, question string, reply array<struct<type: string, text: string>>"
    ),
    "catalog_nodes": (
        "node_id string, resource_type string, fqn array<string>, node_name string, schema_name string, "
        "description string, documented_columns array<struct<name: string, description: string>>, "
        "physical_columns array<struct<name: string, type: string>>"
    ),
    "embeddings": "vec_id bigint, embedding array<float>",
}

INPUT_SCHEMAS = {
    f"raw_{name}": spec.schema for name, spec in SOURCE_TABLES.items()
} | OTHER_SCHEMAS
