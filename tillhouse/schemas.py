"""Schema definitions for source records and raw tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(base: StructType, /, **columns: DataType) -> StructType:
    """Return ``base`` with columns appended. Existing columns take the new type and keep their position."""
    return build_schema(**{**{field.name: field.dataType for field in base}, **columns})


_LANDING_DAY_TYPES = {
    "year": IntegerType(),
    "month": IntegerType(),
    "day": IntegerType(),
}

# The date partition a row landed in. Most tables are partitioned by these columns.
LANDING_DAY_COLUMNS = tuple(_LANDING_DAY_TYPES)

SALE_SCHEMA = build_schema(
    transaction_id=TEXT,
    date=TEXT,
    customer_id=TEXT,
    product_id=TEXT,
    quantity=LongType(),
    unit_price=DoubleType(),
    total_amount=DoubleType(),
    region=TEXT,
    payment_method=TEXT,
)
FEED_SALE_SCHEMA = StructType(
    [*SALE_SCHEMA[:2], StructField("timestamp", TEXT), *SALE_SCHEMA[2:]]
)

_CONTACT_SCHEMA = build_schema(
    customer_id=TEXT, name=TEXT, email=TEXT, country=TEXT, signup_date=TEXT
)
CUSTOMER_SCHEMA = extend_schema(_CONTACT_SCHEMA, customer_tier=TEXT)
FEED_CUSTOMER_SCHEMA = extend_schema(_CONTACT_SCHEMA, created_at=TEXT)

PRODUCT_SCHEMA = build_schema(
    product_id=TEXT,
    name=TEXT,
    category=TEXT,
    price=DoubleType(),
    in_stock=BooleanType(),
    manufacturer=TEXT,
)

CLICK_SCHEMA = build_schema(event_id=TEXT, user_id=TEXT, page=TEXT, event_time=TEXT)

RAW_SALES_SCHEMA = extend_schema(SALE_SCHEMA, **_LANDING_DAY_TYPES)

# The schema contract for each landing source.
LANDING_SOURCE_SCHEMAS = {
    "sales": SALE_SCHEMA,
    "sales_feed": FEED_SALE_SCHEMA,
    "customers": CUSTOMER_SCHEMA,
    "products": PRODUCT_SCHEMA,
}

TABLE_SCHEMAS = {
    "raw_sales": RAW_SALES_SCHEMA,
    "legacy_sales": extend_schema(
        SALE_SCHEMA,
        date=TimestampNTZType(),
        till_no=IntegerType(),
        **_LANDING_DAY_TYPES,
    ),
    "landing_files": build_schema(
        object_key=TEXT, ingestion_time=TimestampType(), body=TEXT
    ),
    "customer_profiles": CUSTOMER_SCHEMA,
    "customer_feed": FEED_CUSTOMER_SCHEMA,
    "product_catalog": PRODUCT_SCHEMA,
    "referrals": build_schema(referrer_id=TEXT, referred_id=TEXT, referral_date=TEXT),
    "click_records": build_schema(
        sequence_no=LongType(), arrival_time=TimestampType(), payload=TEXT
    ),
    "segment_snapshots": build_schema(
        customer_id=TEXT, snapshot_date=DateType(), segment_label=TEXT
    ),
    "revenue_targets": build_schema(
        target_month=TEXT, region=TEXT, target_amount=DoubleType()
    ),
}
