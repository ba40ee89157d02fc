"""Schemas for the raw feeds and the five star schema tables."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
MONEY = DecimalType(32, 2)
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def columns(*base_schemas: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named fields."""
    fields = [column for schema in base_schemas for column in schema]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in types.items()]
    )


def pick(schema: StructType, *names: str) -> StructType:
    """Select the named fields from ``schema`` in the given order."""
    return StructType([schema[name] for name in names])


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a stored table.

    ``required`` columns must be non-null; Parquet cannot enforce that, so data quality checks do.
    ``lineage`` columns are stored for internal use by jobs and hidden from SQL readers.

    Rows where the ``set_apart`` column is non-null are stored separately so they can be rewritten
    independently. Files are sorted by ``clustered_by`` to enable data skipping on selective
    lookups. ``companions`` are metadata tables that are truncated together with this table.
    """

    name: str
    schema: StructType
    required: tuple[str, ...] = ()
    lineage: StructType = field(default_factory=StructType)
    set_apart: str | None = None
    clustered_by: str | None = None
    companions: tuple[Table, ...] = ()

    @property
    def key(self) -> str:
        """The table's primary key, which is always its first column."""
        return self.schema.names[0]

    @property
    def stored_schema(self) -> StructType:
        return columns(self.schema, self.lineage)

    @cached_property
    def superseded(self) -> Table:
        """The tombstone table that identifies superseded rows by key and ``source`` segment."""
        return Table(
            f"{self.name}_superseded",
            columns(pick(self.schema, self.key), source=STRING),
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast ``df`` to the stored schema by name. Missing lineage columns are null."""
        input_cols = set(df.columns)
        missing = [name for name in self.schema.names if name not in input_cols]
        if missing:
            raise ValueError(f"rows for {self.name} lack the columns {missing}")
        return df.selectExpr(
            *(
                f"CAST({column.name if column.name in input_cols else 'NULL'}"
                f" AS {column.dataType.simpleString()}) AS {column.name}"
                for column in self.stored_schema
            )
        )


# Schema of each feed as delivered by the source system, with columns in file order.
FEED_SCHEMAS = {
    "hospitals": columns(
        provider_id=LONG,
        hospital_name=STRING,
        address=STRING,
        city=STRING,
        state=STRING,
        zip_code=STRING,
        phone=STRING,
        hospital_type=STRING,
        bed_count=LONG,
    ),
    "patients": columns(
        patient_id=STRING,
        age=LONG,
        gender=STRING,
        race=STRING,
        state=STRING,
        insurance_type=STRING,
    ),
    "diagnoses": columns(
        diagnosis_code=STRING,
        diagnosis_name=STRING,
        category=STRING,
        avg_los_days=DOUBLE,
    ),
    "claims": columns(
        claim_id=STRING,
        provider_id=LONG,
        patient_id=STRING,
        diagnosis_code=STRING,
        admit_date=DATE,
        discharge_date=DATE,
        length_of_stay=LONG,
        covered_charges=DOUBLE,
        avg_payment=DOUBLE,
        payer_type=STRING,
        compared_to_national=STRING,
        readmission_flag=LONG,
    ),
}
CLAIM_SCHEMA = FEED_SCHEMAS["claims"]

_POSITION_SCHEMA = columns(feed_pos=LONG)
UPDATE_METADATA_SCHEMA = columns(update_id=LONG, updated_at=TIMESTAMP)

# Parquet tables in a data directory. feed_pos is a row's unique, non-null position in its feed.
SOURCE_SCHEMAS = {
    "hospitals": columns(_POSITION_SCHEMA, FEED_SCHEMAS["hospitals"]),
    "patients": columns(_POSITION_SCHEMA, FEED_SCHEMAS["patients"]),
    "diagnoses": columns(_POSITION_SCHEMA, FEED_SCHEMAS["diagnoses"]),
    "claims": columns(_POSITION_SCHEMA, CLAIM_SCHEMA, submitted_at=TIMESTAMP),
    "claim_updates": columns(
        UPDATE_METADATA_SCHEMA, columns(update_kind=STRING), CLAIM_SCHEMA
    ),
    "patient_updates": columns(UPDATE_METADATA_SCHEMA, FEED_SCHEMAS["patients"]),
    "feed_lines": columns(
        line_id=LONG, feed=STRING, file_name=STRING, line_text=STRING
    ),
}

DIM_HOSPITALS = Table(
    "dim_hospitals",
    columns(columns(hospital_key=LONG), FEED_SCHEMAS["hospitals"]),
    required=("hospital_key", "provider_id", "hospital_name", "city", "state"),
)
DIM_PATIENTS = Table(
    "dim_patients",
    columns(
        patient_key=LONG,
        patient_id=STRING,
        age=LONG,
        age_group=STRING,
        gender=STRING,
        race=STRING,
        state=STRING,
        insurance_type=STRING,
    ),
    required=("patient_key", "patient_id"),
    lineage=UPDATE_METADATA_SCHEMA,
)
DIM_DIAGNOSES = Table(
    "dim_diagnoses",
    columns(columns(diagnosis_key=LONG), FEED_SCHEMAS["diagnoses"]),
    required=("diagnosis_key", "diagnosis_code", "diagnosis_name", "category"),
)
_CALENDAR_SCHEMA = columns(
    date_key=LONG,
    full_date=DATE,
    year=LONG,
    quarter=LONG,
    month=LONG,
    month_name=STRING,
    week=LONG,
    day_of_week=LONG,
    day_name=STRING,
    is_weekend=BOOLEAN,
)
DIM_DATE = Table("dim_date", _CALENDAR_SCHEMA, required=tuple(_CALENDAR_SCHEMA.names))


def define_applied_updates_table(name: str) -> Table:
    """Define a table that tracks the updates applied to a claims table, including voids."""
    return Table(
        name,
        columns(columns(claim_id=STRING), UPDATE_METADATA_SCHEMA),
        clustered_by="claim_id",
    )


FACT_UPDATES = define_applied_updates_table("fact_updates")
# Rows deleted from the fact table by updates. Their surrogate keys are never reused.
REMOVED_CLAIMS = Table("removed_claims", columns(claim_key=LONG, claim_id=STRING))
FACT_CLAIMS = Table(
    "fact_claims",
    columns(
        claim_key=LONG,
        claim_id=STRING,
        hospital_key=LONG,
        patient_key=LONG,
        diagnosis_key=LONG,
        admit_date_key=LONG,
        discharge_date_key=LONG,
        length_of_stay=LONG,
        covered_charges=DOUBLE,
        avg_payment=DOUBLE,
        payer_type=STRING,
        compared_to_national=STRING,
        readmission_flag=LONG,
    ),
    required=(
        "claim_key",
        "claim_id",
        "hospital_key",
        "patient_key",
        "diagnosis_key",
        "admit_date_key",
        "discharge_date_key",
    ),
    lineage=columns(feed_pos=LONG, unmatched_patient_id=STRING),
    set_apart="unmatched_patient_id",
    companions=(FACT_UPDATES, REMOVED_CLAIMS),
)

# In load order: the fact table comes after the dimensions it references.
STAR_TABLES = (DIM_HOSPITALS, DIM_PATIENTS, DIM_DIAGNOSES, DIM_DATE, FACT_CLAIMS)

# The source feed for each star schema table, and the natural key of each feed.
FEED_BY_TABLE = {
    DIM_HOSPITALS: "hospitals",
    DIM_PATIENTS: "patients",
    DIM_DIAGNOSES: "diagnoses",
    FACT_CLAIMS: "claims",
}
NATURAL_KEY_BY_FEED = {
    "hospitals": "provider_id",
    "patients": "patient_id",
    "diagnoses": "diagnosis_code",
    "claims": "claim_id",
}
FEED_DIMENSIONS = (DIM_HOSPITALS, DIM_PATIENTS, DIM_DIAGNOSES)

# The fact table's five foreign keys and the dimension each one references.
FOREIGN_KEYS = {
    "hospital_key": DIM_HOSPITALS,
    "patient_key": DIM_PATIENTS,
    "diagnosis_key": DIM_DIAGNOSES,
    "admit_date_key": DIM_DATE,
    "discharge_date_key": DIM_DATE,
}
