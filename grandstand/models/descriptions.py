"""Analyst-facing catalog descriptions for the raw tables and marts."""

from grandstand.models.fact import FACT_TABLE

DESCRIPTIONS = {
    "users": "One row per account, with its profile at signup.",
    "content": "One row per article, video or page, as delivered.",
    "sessions": "One row per session, with its user, platform and place.",
    "user_content_events": "One row per open, scroll, watch or completion of an item.",
    "categories": "Sports, leagues and teams as delivered, each naming its parent.",
    "content_category": "Tags from items to categories as delivered, repeats included.",
    FACT_TABLE: "Time, scrolls and progress per user, session and item, on the day of the first event.",
    "category_closure_bridge": "Every category with itself and each ancestor, and their distance.",
    "category_dim": "Sports, leagues and teams in one tree.",
    "content_category_bridge": "The categories of each item, with confidence and weight.",
    "content_dim": "The current title, type, author and path of each item.",
    "content_type_dim": "The content types in use, with readable labels.",
    "date_dim": "A calendar without gaps over all event and session days.",
    "geo_dim": "The countries, states and cities in which sessions took place.",
    "platform_dim": "The platforms on which sessions took place.",
    "user_dim": "The current version of each user's profile.",
}
