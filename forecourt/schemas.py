"""Schemas for the source tables and derived datasets.

Timestamps are timezone-naive and hold UTC values. Amounts are in dollars and mileage is in miles.
"""

from pyspark.sql.types import (
    BinaryType,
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
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
BOOLEAN = BooleanType()
BINARY = BinaryType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the nullable `columns`."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


ADVERTISEMENT = schema(
    id=LONG,
    price=LONG,
    vin=TEXT,
    manufacturer=TEXT,
    model=TEXT,
    year=INT,
    odometer=LONG,
    fuel=TEXT,
    transmission=TEXT,
    drive=TEXT,
    paint_color=TEXT,
    condition=TEXT,
    title_status=TEXT,
    image_url=TEXT,
    description=TEXT,
    posting_date=TIMESTAMP,
    region=TEXT,
    state=TEXT,
    lat=DOUBLE,
    long=DOUBLE,
)
RAW_LISTINGS = schema(ADVERTISEMENT, loaded_at=TIMESTAMP)

REVIEWS = schema(
    listing_id=LONG,
    approval_status=TEXT,
    corrected_vin=TEXT,
    corrected_make=TEXT,
    corrected_model=TEXT,
    corrected_listing_price=LONG,
    corrected_mileage=LONG,
    corrected_title_status=TEXT,
    review_notes=TEXT,
    reviewed_at=TIMESTAMP,
)

MANUFACTURERS = schema(manufacturer=TEXT)

CSV_RECORDS = schema(record_id=LONG, file_name=TEXT, record_no=LONG, csv_text=TEXT)

SCENARIOS = schema(
    scenario_id=LONG,
    down_payment=LONG,
    annual_rate=DOUBLE,
    term_months=INT,
    monthly_budget=DOUBLE,
)

SEARCHES = schema(
    search_id=LONG,
    make=TEXT,
    model=TEXT,
    min_price=LONG,
    max_price=LONG,
    max_mileage=LONG,
    state=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    radius_km=DOUBLE,
    scenario_id=LONG,
)

SOURCE_TABLES = {
    "raw_listings": RAW_LISTINGS,
    "listing_reviews": REVIEWS,
    "manufacturers": MANUFACTURERS,
    "listing_csv_records": CSV_RECORDS,
    "financing_scenarios": SCENARIOS,
    "saved_searches": SEARCHES,
}

LISTING = schema(
    listing_id=LONG,
    listing_price=LONG,
    vin=TEXT,
    make=TEXT,
    model=TEXT,
    year=INT,
    mileage=LONG,
    fuel_type=TEXT,
    transmission=TEXT,
    drivetrain=TEXT,
    exterior_color=TEXT,
    vehicle_condition=TEXT,
    title_status=TEXT,
    posting_date=TIMESTAMP,
    region=TEXT,
    state=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
)

GRADES = schema(
    model_quality_status=TEXT,
    price_quality_status=TEXT,
    price_quality_reason=TEXT,
    mileage_quality_status=TEXT,
)

ISSUE_FLAGS = schema(
    has_vin_issue=INT,
    has_make_issue=INT,
    has_model_issue=INT,
    has_price_issue=INT,
    has_mileage_issue=INT,
)

GRADED = schema(LISTING, GRADES, ISSUE_FLAGS)

# The listing history and the inventory share this schema.
ACCEPTED_LISTING = schema(LISTING, record_resolution=TEXT)
