"""Explicit schemas for the input tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INTEGER = LongType()
_REAL = DoubleType()


def _nullable_struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The 22 fields of an exported incident report, in CSV column order.
INCIDENT_SCHEMA = _nullable_struct(
    id=_INTEGER,
    case_number=_TEXT,
    date_text=_TEXT,
    block=_TEXT,
    iucr=_TEXT,
    primary_type=_TEXT,
    description=_TEXT,
    location_description=_TEXT,
    arrest=_TEXT,
    domestic=_TEXT,
    beat=_TEXT,
    district=_TEXT,
    ward=_TEXT,
    community_area=_TEXT,
    fbi_code=_TEXT,
    x_coordinate=_TEXT,
    y_coordinate=_TEXT,
    incident_year=_INTEGER,
    updated_on=_TEXT,
    latitude=_REAL,
    longitude=_REAL,
    location_text=_TEXT,
)
INCIDENT_COLUMNS = tuple(INCIDENT_SCHEMA.names)

# The calendar years that a full export covers.
EXPORT_YEARS = range(2001, 2023)

_BOUNDARY_TYPE = ArrayType(_nullable_struct(x=_INTEGER, y=_INTEGER))
_ENVELOPE_SCHEMA = _nullable_struct(
    update_id=_INTEGER, published_at=TimestampNTZType(), change_kind=_TEXT
)

DATASET_SCHEMAS = {
    "incidents": INCIDENT_SCHEMA,
    "incident_updates": StructType(_ENVELOPE_SCHEMA.fields + INCIDENT_SCHEMA.fields),
    "landing_lines": _nullable_struct(
        file_name=_TEXT, line_no=_INTEGER, line_text=_TEXT
    ),
    "offense_codes": _nullable_struct(
        iucr=_TEXT,
        primary_type=_TEXT,
        description=_TEXT,
        fbi_code=_TEXT,
        offense_group=_TEXT,
        harm_weight=_INTEGER,
    ),
    "beats": _nullable_struct(
        beat=_TEXT, district=_TEXT, officers=_INTEGER, boundary=_BOUNDARY_TYPE
    ),
    "community_areas": _nullable_struct(
        community_area=_TEXT, area_name=_TEXT, boundary=_BOUNDARY_TYPE
    ),
    "area_census": _nullable_struct(
        community_area=_TEXT, census_year=_INTEGER, residents=_INTEGER
    ),
    "facilities": _nullable_struct(
        facility_id=_INTEGER,
        facility_kind=_TEXT,
        facility_name=_TEXT,
        x=_INTEGER,
        y=_INTEGER,
    ),
}
