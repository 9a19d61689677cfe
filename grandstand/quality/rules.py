"""Data quality rules for the staging views and marts: 64 checks across 35 columns."""

from dataclasses import dataclass

from grandstand.models.fact import FACT_TABLE


@dataclass(frozen=True)
class Rule:
    """A not-null constraint on a column, with optional uniqueness and foreign key constraints."""

    table: str
    column: str
    unique: bool = False
    parent: "Rule | None" = None

    def __post_init__(self) -> None:
        if self.parent and (self.parent.parent or not self.parent.unique):
            raise ValueError(
                "A parent must be a unique key without a parent of its own"
            )

    @property
    def checks(self) -> list[str]:
        check_flags = {
            "not_null": True,
            "unique": self.unique,
            "relationships": self.parent,
        }
        return [check for check, enabled in check_flags.items() if enabled]


STG_USER_KEY_RULE = Rule("stg_users", "user_id", unique=True)
STG_CONTENT_KEY_RULE = Rule("stg_content", "content_id", unique=True)
STG_SESSION_KEY_RULE = Rule("stg_sessions", "session_id", unique=True)
STG_CATEGORY_KEY_RULE = Rule("stg_categories", "category_id", unique=True)

STAGING_RULES = (
    STG_USER_KEY_RULE,
    Rule("stg_users", "signup_ts"),
    STG_CONTENT_KEY_RULE,
    Rule("stg_content", "content_type"),
    STG_SESSION_KEY_RULE,
    Rule("stg_sessions", "user_id", parent=STG_USER_KEY_RULE),
    Rule("stg_user_content_events", "event_id", unique=True),
    Rule("stg_user_content_events", "user_id", parent=STG_USER_KEY_RULE),
    Rule("stg_user_content_events", "session_id", parent=STG_SESSION_KEY_RULE),
    Rule("stg_user_content_events", "content_id", parent=STG_CONTENT_KEY_RULE),
    STG_CATEGORY_KEY_RULE,
    Rule("stg_categories", "category_level"),
    Rule("stg_content_category", "content_id", parent=STG_CONTENT_KEY_RULE),
    Rule("stg_content_category", "category_id", parent=STG_CATEGORY_KEY_RULE),
)

CONTENT_KEY_RULE = Rule("content_dim", "content_id", unique=True)
CONTENT_TYPE_KEY_RULE = Rule("content_type_dim", "content_type_id", unique=True)
DATE_KEY_RULE = Rule("date_dim", "date_id", unique=True)
CATEGORY_KEY_RULE = Rule("category_dim", "category_id", unique=True)

MART_RULES = (
    Rule("user_dim", "user_sk", unique=True),
    Rule("user_dim", "user_id"),
    Rule("user_dim", "is_current"),
    CONTENT_KEY_RULE,
    Rule("content_dim", "content_type_id", parent=CONTENT_TYPE_KEY_RULE),
    CONTENT_TYPE_KEY_RULE,
    Rule("platform_dim", "platform_id", unique=True),
    Rule("geo_dim", "geo_id", unique=True),
    DATE_KEY_RULE,
    Rule("date_dim", "date", unique=True),
    CATEGORY_KEY_RULE,
    Rule("category_dim", "category_level"),
    Rule("content_category_bridge", "content_id", parent=CONTENT_KEY_RULE),
    Rule("content_category_bridge", "category_id", parent=CATEGORY_KEY_RULE),
    Rule("category_closure_bridge", "ancestor_category_id", parent=CATEGORY_KEY_RULE),
    Rule("category_closure_bridge", "descendant_category_id", parent=CATEGORY_KEY_RULE),
    Rule(FACT_TABLE, "content_session_id", unique=True),
    Rule(FACT_TABLE, "user_id", parent=STG_USER_KEY_RULE),
    Rule(FACT_TABLE, "session_id", parent=STG_SESSION_KEY_RULE),
    Rule(FACT_TABLE, "content_id", parent=STG_CONTENT_KEY_RULE),
    Rule(FACT_TABLE, "date_id", parent=DATE_KEY_RULE),
)

RULES = STAGING_RULES + MART_RULES
