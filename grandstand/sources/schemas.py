"""Schema definitions for all input tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
SMALLINT = ShortType()
TEXT, INSTANT = StringType(), TimestampType()


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: columns in file order, unique key (if any) and nullable columns."""

    name: str
    columns: dict[str, DataType]
    key: str | None = None
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]


USERS = Table(
    "users",
    {
        "user_id": BIGINT,
        "signup_ts": INSTANT,
        "country": TEXT,
        "marketing_channel": TEXT,
        "fav_sport": TEXT,
    },
    key="user_id",
)

CONTENT = Table(
    "content",
    {
        "content_id": BIGINT,
        "content_title": TEXT,
        "publish_ts": INSTANT,
        "content_type": TEXT,
        "author_id": BIGINT,
        "content_url": TEXT,
    },
    key="content_id",
)

SESSIONS = Table(
    "sessions",
    {
        "session_id": TEXT,
        "user_id": BIGINT,
        "session_start_ts": INSTANT,
        "platform_type": TEXT,
        "country": TEXT,
        "state_province": TEXT,
        "city": TEXT,
    },
    key="session_id",
)

EVENTS = Table(
    "user_content_events",
    {
        "event_id": BIGINT,
        "user_id": BIGINT,
        "session_id": TEXT,
        "content_id": BIGINT,
        "event_ts": INSTANT,
        "event_type": TEXT,
        "time_spent_seconds": INT,
        "scroll_count": INT,
        "completion_pct": INT,
        "completed_flag": SMALLINT,
        "live_game_flag": SMALLINT,
        "major_tournament_flag": SMALLINT,
    },
    key="event_id",
)

CATEGORIES = Table(
    "categories",
    {
        "category_id": BIGINT,
        "category_name": TEXT,
        "category_level": TEXT,
        "parent_category_id": BIGINT,
        "category_desc": TEXT,
    },
    key="category_id",
    optional=("parent_category_id", "category_desc"),
)

TAGS = Table(
    "content_category",
    {
        "content_id": BIGINT,
        "category_id": BIGINT,
        "relationship_type": TEXT,
        "source": TEXT,
        "confidence_score": DecimalType(5, 3),
        "attribution_weight": DecimalType(6, 3),
    },
    optional=("confidence_score", "attribution_weight"),
)

# The six tables that make up one snapshot of the site.
RAW_TABLES = (USERS, CONTENT, SESSIONS, EVENTS, CATEGORIES, TAGS)


def _define_log_table(
    name: str, id_column: str, payload: dict[str, DataType], **envelope: DataType
) -> Table:
    """Define a log of unvalidated messages, with an ID assigned on receipt and a batch number."""
    columns = {id_column: BIGINT, "batch_no": INT, **envelope, **payload}
    return Table(name, columns, optional=tuple(payload))


EVENT_FEED = _define_log_table(
    "event_feed", "message_id", EVENTS.columns, received_ts=INSTANT
)

USER_CHANGES = _define_log_table(
    "user_changes",
    "change_id",
    {
        "user_id": BIGINT,
        "changed_ts": INSTANT,
        "country": TEXT,
        "marketing_channel": TEXT,
        "fav_sport": TEXT,
    },
)

CONTENT_UPDATES = _define_log_table(
    "content_updates",
    "update_id",
    {"content_id": BIGINT, "updated_ts": INSTANT} | CONTENT.columns,
)

LANDING_RECORDS = Table(
    "landing_records",
    {
        "record_id": BIGINT,
        "delivery_no": INT,
        "target_table": TEXT,
        "file_name": TEXT,
        "record_no": BIGINT,
        "csv_text": TEXT,
    },
    key="record_id",
)

SCREENED_EVENTS = Table("screened_events", EVENTS.columns, key="event_id")

SESSION_REVIEWS = Table(
    "session_reviews",
    {"review_id": BIGINT, "session_id": TEXT, "reviewed_ts": INSTANT, "verdict": TEXT},
    key="review_id",
    optional=("session_id", "verdict"),
)

_STRING_ARRAY = ArrayType(TEXT)

METRIC_REQUESTS = Table(
    "metric_requests",
    {
        "request_id": BIGINT,
        "title": TEXT,
        "measures": _STRING_ARRAY,
        "dimensions": _STRING_ARRAY,
        "filters": ArrayType(
            StructType().add("dimension", TEXT).add("allowed", _STRING_ARRAY)
        ),
        "grain": TEXT,
        "date_from": DateType(),
        "date_to": DateType(),
    },
    key="request_id",
    optional=("dimensions", "filters", "grain", "date_from", "date_to"),
)
