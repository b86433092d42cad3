"""Configuration shared by all operators: source table specs, the CDC feed and merge rules."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

STRING = "string"
STRINGS = "array<string>"
DATE = "date"
TIMESTAMP = "timestamp_ntz"
AMOUNT = "decimal(18,2)"
WHOLE_AMOUNT = "decimal(38,0)"
INTEGER = "bigint"
VARIANT = "variant"

STAGING_LAYER = "CDC_STAGING"
CONFORMED_LAYER = "CONFORMED"
ANALYTICS_LAYER = "ANALYTICS"

# Maps the CDC connector's operation codes to their stored names.
OP_NAMES = {"c": "INSERT", "u": "UPDATE", "d": "DELETE", "r": "SNAPSHOT"}


@dataclass(frozen=True)
class Field:
    """A typed column of a source table, with the constraints and the default that the source declares.

    A `promoted` column was added to the source later. Payloads always store it in plain format.
    """

    name: str
    type: str = STRING
    max_length: int | None = None
    required: bool = False
    default: str | None = None
    defaults_to_now: bool = False
    promoted: bool = False

    def __post_init__(self) -> None:
        if not (self.name.isascii() and self.name.isidentifier()):
            raise ValueError(
                f"A column name may hold only letters, digits and underscores: {self.name!r}"
            )


CREATED_AT = Field("created_at", TIMESTAMP, defaults_to_now=True)
UPDATED_AT = Field("updated_at", TIMESTAMP, defaults_to_now=True)

# CDC metadata fields added to a source row when it is published.
OP_CODE = Field("__op")
SOURCE_MILLIS = Field("__source_ts_ms", INTEGER)
DELETED_MARKER = Field("__deleted")
PIPELINE_TAG = Field("pipeline")
METADATA_FIELDS = (OP_CODE, SOURCE_MILLIS, DELETED_MARKER, PIPELINE_TAG)


def names(fields: Iterable[Field]) -> list[str]:
    """Return the column names of `fields`."""
    return [field.name for field in fields]


def to_ddl(fields: Iterable[Field]) -> str:
    """Format `fields` as a Spark DDL schema string."""
    return ", ".join(f"`{field.name}` {field.type}" for field in fields)


@dataclass(frozen=True)
class TableSpec:
    """A captured source table: one string key, its business columns, then `created_at` and `updated_at`."""

    name: str
    key_field: Field
    business: tuple[Field, ...]
    schema: str = "public"
    cluster_by: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The name of the key column."""
        return self.key_field.name

    @property
    def fields(self) -> tuple[Field, ...]:
        """All declared columns, in table order."""
        return (self.key_field, *self.business, CREATED_AT, UPDATED_AT)

    def pick(self, *columns: str) -> tuple[Field, ...]:
        """Return the declared fields for `columns`, in the given order."""
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[column] for column in columns)


# The captured tables, with the types, lengths and defaults that the source database declares.
CLAIMS = TableSpec(
    "claims",
    Field("claim_id", max_length=50, required=True),
    (
        Field("member_id", max_length=50, required=True),
        Field("provider_npi", max_length=20),
        Field("service_date", DATE),
        Field("discharge_date", DATE),
        Field("diagnosis_code", max_length=20),
        Field("procedure_code", max_length=20),
        Field("billed_amount", AMOUNT),
        Field("allowed_amount", AMOUNT),
        Field("paid_amount", AMOUNT),
        Field("claim_status", max_length=20, default="PENDING"),
        Field("claim_type", max_length=20),
        Field("plan_id", max_length=50),
    ),
    cluster_by=("service_date", "claim_type"),
)

MEMBERS = TableSpec(
    "members",
    Field("member_id", max_length=50, required=True),
    (
        Field("first_name", max_length=100),
        Field("last_name", max_length=100),
        Field("dob", DATE),
        Field("gender", max_length=10),
        Field("state", max_length=5),
        Field("plan_id", max_length=50),
        Field("effective_date", DATE),
    ),
)

PROVIDERS = TableSpec(
    "providers",
    Field("provider_npi", max_length=20, required=True),
    (
        Field("provider_name", max_length=200),
        Field("specialty", max_length=100),
        Field("network_flag", max_length=5, default="IN"),
        Field("state", max_length=5),
    ),
)


@dataclass(frozen=True)
class Feed:
    """The captured tables (the include list) and how their changes are published.

    Each table has the topic `<prefix>.<schema>.<table>` with `partitions` partitions, and every record is tagged
    with `tag`. With `wire_form`, payloads use the CDC connector's encoding for dates, timestamps and amounts.
    """

    tables: tuple[TableSpec, ...] = (CLAIMS, MEMBERS, PROVIDERS)
    prefix: str = "cdc"
    partitions: int = 4
    tag: str = "cdc-feed"
    wire_form: bool = False

    def __post_init__(self) -> None:
        staging_tables = [spec.name.upper() for spec in self.tables]
        if not staging_tables:
            raise ValueError("A feed needs at least one table")
        if len(set(staging_tables)) < len(staging_tables):
            raise ValueError(
                f"Tables of the same name would share a staging table: {staging_tables}"
            )

    def topic(self, spec: TableSpec) -> str:
        """Return the topic name for a table."""
        return f"{self.prefix}.{spec.schema}.{spec.name}"

    @property
    def topics(self) -> list[str]:
        """The topics of all tables."""
        return [self.topic(spec) for spec in self.tables]

    @property
    def keys(self) -> list[Field]:
        """The key fields of all tables."""
        return [spec.key_field for spec in self.tables]

    def only(self, *tables: TableSpec) -> Feed:
        """Return a copy restricted to `tables`, preferring this feed's own spec where a table name matches."""
        specs_by_name = {spec.name: spec for spec in self.tables}
        return replace(
            self, tables=tuple(specs_by_name.get(spec.name, spec) for spec in tables)
        )


FEED = Feed()


@dataclass(frozen=True)
class Rules:
    """Options that control how changes are merged.

    Attributes:
        by_arrival: Apply changes to staging in arrival order, hard-delete rows and keep each row's first capture
            time. Otherwise the latest source timestamp wins and deletes are kept as markers.
        revive: Clear the soft-delete flag when a row is recreated.
        audit_deletes: Record a soft delete's operation and source timestamp on the conformed row.
        restamp_matched: Update `ingested_at` on every matched conformed row, even if it is unchanged.
        whole_amounts: Store amounts in whole units in the dynamic table and the report.
    """

    by_arrival: bool = False
    revive: bool = True
    audit_deletes: bool = True
    restamp_matched: bool = False
    whole_amounts: bool = False


STANDARD = Rules()

# Reproduces a plain row-by-row warehouse MERGE. Use it to match an existing installation during a migration.
LEGACY = Rules(
    by_arrival=True,
    revive=False,
    audit_deletes=False,
    restamp_matched=True,
    whole_amounts=True,
)
