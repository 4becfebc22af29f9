"""The forum's data model: allowed values, the four entities and their constraints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from boardpulse.exceptions import SchemaMismatchError

# Logged event types, and the subset allowed for each role.
EVENT_TYPES = (
    "first_visit",
    "registration",
    "login",
    "logout",
    "create_topic",
    "view_topic",
    "delete_topic",
    "write_message",
)
MEMBER_EVENTS = (
    "login",
    "logout",
    "create_topic",
    "view_topic",
    "delete_topic",
    "write_message",
)
VISITOR_EVENTS = ("first_visit", "registration", "view_topic", "write_message")
AUTH_EVENTS = ("login", "logout")

# Allowed values for an event's target object type and server response.
OBJECT_TYPES = ("topic", "message")
SERVER_RESPONSES = ("success", "error")

TEXT = StringType()
TIME = TimestampNTZType()
DAY = DateType()
FLAG = BooleanType()
INTEGER = LongType()
REAL = DoubleType()


def build_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [column for schema in schemas for column in schema.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields of ``schema``."""
    return StructType([schema[name] for name in names])


def require_columns(actual: StructType, expected: StructType, context: str) -> None:
    """Raise an error listing any missing or mistyped columns. Extra columns are allowed."""
    actual_types = {column.name: column.dataType for column in actual.fields}
    errors = []
    for column in expected.fields:
        if column.name not in actual_types:
            errors.append(f"column {column.name} is missing")
        elif actual_types[column.name] != column.dataType:
            errors.append(
                f"column {column.name} is {actual_types[column.name].simpleString()}, "
                f"not {column.dataType.simpleString()}"
            )
    if errors:
        raise SchemaMismatchError(f"{context}: {'; '.join(errors)}")


# Metadata columns that the delivery queue prepends to every raw record.
ENVELOPE_SCHEMA = build_schema(record_no=INTEGER, batch_id=INTEGER, received_at=TIME)

# Optional partition or sort columns for the stored log. Both are derived from its timestamps.
LOG_LAYOUT_SCHEMA = build_schema(log_date=DAY, log_month=TEXT)

DELETION_REQUESTS_SCHEMA = build_schema(user_id=TEXT, requested_at=TIME)

# Daily report columns, in CSV output order.
REPORT_SCHEMA = build_schema(
    day=DAY,
    new_accounts=INTEGER,
    anon_messages_pct=REAL,
    total_messages=INTEGER,
    topics_growth_pct=REAL,
    avg_session_duration_sec=INTEGER,
    d1_retention_pct=REAL,
)


@dataclass(frozen=True, eq=False)
class Entity:
    """A forum record type and the constraints that its stored table must satisfy.

    Parquet does not enforce constraints, so audits and loads derive their checks from this class.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    time_column: str
    required: tuple[str, ...]
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    value_lists: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    json_columns: tuple[str, ...] = ()
    foreign_keys: Mapping[str, Entity] = field(default_factory=dict)
    # Foreign keys with ON DELETE SET NULL semantics. All others are ON DELETE RESTRICT.
    cleared_on_delete: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def id_columns(self) -> list[str]:
        """The columns expected to contain UUIDs."""
        return [name for name in self.columns if name == "id" or name.endswith("_id")]

    @property
    def stored_name(self) -> str:
        return f"forum_{self.name}"

    @property
    def incoming_name(self) -> str:
        return f"incoming_{self.name}"

    @property
    def incoming_schema(self) -> StructType:
        return build_schema(ENVELOPE_SCHEMA, self.schema)


USERS = Entity(
    name="users",
    schema=build_schema(user_id=TEXT, username=TEXT, email=TEXT, created_at=TIME),
    key=("user_id",),
    time_column="created_at",
    required=("user_id", "created_at"),
    max_lengths={"username": 50, "email": 100},
)

TOPICS = Entity(
    name="topics",
    schema=build_schema(
        id=TEXT, user_id=TEXT, title=TEXT, is_deleted=FLAG, created_at=TIME
    ),
    key=("id",),
    time_column="created_at",
    required=("id", "title"),
    foreign_keys={"user_id": USERS},
)

MESSAGES = Entity(
    name="messages",
    schema=build_schema(
        id=TEXT, topic_id=TEXT, user_id=TEXT, content=TEXT, created_at=TIME
    ),
    key=("id",),
    time_column="created_at",
    required=("id", "content"),
    foreign_keys={"topic_id": TOPICS, "user_id": USERS},
    cleared_on_delete=("user_id",),
)

LOGS = Entity(
    name="logs",
    schema=build_schema(
        user_id=TEXT,
        event_type=TEXT,
        object_type=TEXT,
        object_id=TEXT,
        server_response=TEXT,
        response_details=TEXT,
        log_time=TIME,
    ),
    key=("user_id", "log_time"),
    time_column="log_time",
    required=("user_id", "event_type", "server_response", "log_time"),
    value_lists={
        "event_type": EVENT_TYPES,
        "object_type": OBJECT_TYPES,
        "server_response": SERVER_RESPONSES,
    },
    json_columns=("response_details",),
    foreign_keys={"user_id": USERS},
)

ENTITIES = (LOGS, USERS, TOPICS, MESSAGES)

# Foreign key dependency order: parent tables are written before the tables that reference them.
ENTITY_LOAD_ORDER = (USERS, TOPICS, MESSAGES, LOGS)
