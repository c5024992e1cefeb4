"""Schema definitions for the datasets that the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()


def struct_of(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


OBJECT_LISTING = struct_of(db_name=TEXT, table_name=TEXT, is_temporary=BooleanType())

DESCRIBE_ROWS = struct_of(
    db_name=TEXT,
    table_name=TEXT,
    described_at=TimestampType(),
    ordinal=IntegerType(),
    col_name=TEXT,
    data_type=TEXT,
    col_comment=TEXT,
    error=TEXT,
)

INVENTORY = struct_of(
    db_name=TEXT,
    table_name=TEXT,
    table_type=TEXT,
    table_location=TEXT,
    table_provider=TEXT,
    error=TEXT,
)

MAPPING = struct_of(
    source_catalog=TEXT,
    source_database=TEXT,
    source_table=TEXT,
    target_catalog=TEXT,
    target_database=TEXT,
    target_table=TEXT,
    table_type=TEXT,
    table_provider=TEXT,
    table_location=TEXT,
)

TABLE_DEFS = struct_of(source_name=TEXT, ddl=TEXT)

VIEW_DEFS = struct_of(view_name=TEXT, ddl=TEXT)

OUTCOMES = struct_of(
    source_table=TEXT,
    target_table=TEXT,
    table_location=TEXT,
    table_type=TEXT,
    table_provider=TEXT,
    command=TEXT,
    status=TEXT,
    description=TEXT,
)

MIGRATION_LOG = StructType(
    OUTCOMES.fields
    + struct_of(
        dry_run=BooleanType(), batch_id=LongType(), execution_time=TimestampType()
    ).fields
)

TARGET_OBJECTS = struct_of(
    target_name=TEXT,
    table_type=TEXT,
    table_provider=TEXT,
    table_location=TEXT,
    table_owner=TEXT,
    created_at=TimestampType(),
)

STORAGE_ROOTS = struct_of(root_url=TEXT, root_kind=TEXT, points_to=TEXT)

PAYLOAD = struct_of(
    record_id=LongType(),
    object_name=TEXT,
    account_id=LongType(),
    booked_at=TimestampType(),
    amount=DecimalType(18, 2),
    weight=DoubleType(),
    note=TEXT,
    tags=ArrayType(TEXT),
    origin=struct_of(app=TEXT, build_no=IntegerType()),
    site=TEXT,
)
