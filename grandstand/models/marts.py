"""Registry of the ten star schema marts, keyed by name."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from grandstand.models import dimensions, users
from grandstand.models.fact import FACT_TABLE, build_interaction_fact
from grandstand.models.staging import view_name
from grandstand.models.star import Star
from grandstand.sources.schemas import RAW_TABLES


@dataclass(frozen=True)
class Mart:
    build: Callable[[Star], DataFrame]
    partition_by: str | None = None


MARTS = {
    FACT_TABLE: Mart(
        lambda star: build_interaction_fact(star.events), partition_by="date_id"
    ),
    "category_closure_bridge": Mart(lambda star: star.closure),
    "category_dim": Mart(lambda star: star.categories),
    "content_category_bridge": Mart(lambda star: star.tags),
    "content_dim": Mart(lambda star: dimensions.build_content_dim(star.content)),
    "content_type_dim": Mart(
        lambda star: dimensions.build_content_type_dim(star.content)
    ),
    "date_dim": Mart(
        lambda star: dimensions.build_date_dim(star.events, star.sessions)
    ),
    "geo_dim": Mart(lambda star: dimensions.geo_dim(star.sessions)),
    "platform_dim": Mart(lambda star: dimensions.build_platform_dim(star.sessions)),
    "user_dim": Mart(lambda star: users.user_dim(star.users)),
}

# Marts derived from events. The others need no refresh when only new events arrive.
EVENT_MARTS = (FACT_TABLE, "date_dim")

STAGING_VIEWS = {view_name(table): table for table in RAW_TABLES}

LAYERS = {
    "raw": [table.name for table in RAW_TABLES],
    "staging": list(STAGING_VIEWS),
    "marts": list(MARTS),
}


def build_all_models(star: Star) -> dict[str, DataFrame]:
    """Build the six staging views and ten marts from the raw tables, without writing them."""
    views = {name: star.staged(table) for name, table in STAGING_VIEWS.items()}
    return views | {name: mart.build(star) for name, mart in MARTS.items()}
