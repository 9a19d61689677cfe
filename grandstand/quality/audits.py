"""Audits of measures, timestamps, tags and the category tree, which key checks do not cover."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grandstand.functions.aggregates import sum_where, sum_columns
from grandstand.functions.dates import date_id
from grandstand.models.fact import GRAIN, compare_facts
from grandstand.models.hierarchy import build_ancestor_chains, roll_up
from grandstand.models.staging import EVENT_TYPES
from grandstand.models.star import Star
from grandstand.models.tags import EDITORIAL
from grandstand.operators.frames import join_null_safe
from grandstand.scratch import materialize

FLAG_COLUMNS = ("completed_flag", "live_game_flag", "major_tournament_flag")
CONFIDENCE_BANDS = 10

# Maps each rule to the session, item or user timestamp that an event must not precede.
EVENT_TS_LOWER_BOUNDS = {
    "before_session": "session_start_ts",
    "before_publish": "publish_ts",
    "before_signup": "signup_ts",
}


def audit_category_tree(categories: DataFrame) -> DataFrame:
    """Classify each ancestor chain as `rooted`, `missing_parent`, `in_cycle` or `below_cycle`.

    Categories with an acyclic chain also get their top-level category, depth and id path.
    """
    parent_links = categories.select(
        F.col("category_id").alias("top_id"),
        F.col("parent_category_id").alias("beyond_top"),
    )
    chains = build_ancestor_chains(categories).withColumn(
        "top_id", F.element_at("chain", -1)
    )
    top_parent_id = F.col("beyond_top")
    has_cycle = top_parent_id.isNotNull() & F.array_contains("chain", top_parent_id)
    status = (
        F.when(top_parent_id.isNull(), "rooted")
        .when(top_parent_id == F.col("category_id"), "in_cycle")
        .when(has_cycle, "below_cycle")
        .otherwise("missing_parent")
    )
    id_path = F.array_join(F.reverse("chain").cast("array<string>"), "/")
    return chains.join(parent_links, "top_id").select(
        "category_id",
        status.alias("status"),
        F.when(~has_cycle, F.col("top_id")).alias("top_category_id"),
        F.when(~has_cycle, F.array_size("chain") - 1).alias("depth"),
        F.when(~has_cycle, id_path).alias("id_path"),
    )


def audit_event_rules(star: Star) -> DataFrame:
    """Count the events that violate each validation rule per day. An event may violate several.

    A rule that depends on the session, item or user passes if that record is unknown. These
    lookups are joined to each interaction's daily time span rather than to every event. Only
    spans that straddle a lower bound are rechecked at event level.
    """
    row_level_rules = {
        "unknown_type": F.isnull("event_type")
        | ~F.col("event_type").isin(*EVENT_TYPES),
        "negative_measure": F.least("time_spent_seconds", "scroll_count") < 0,
        "bad_percentage": ~F.col("completion_pct").between(0, 100),
        "bad_flag": (F.least(*FLAG_COLUMNS) < 0) | (F.greatest(*FLAG_COLUMNS) > 1),
    }
    span_keys = [*GRAIN, "event_date"]
    spans = star.events.groupBy(*span_keys).agg(
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.count("*").alias("event_count"),
        *(
            F.count_if(is_violation).alias(rule)
            for rule, is_violation in row_level_rules.items()
        ),
    )
    sessions = star.sessions.select(
        "session_id", "session_start_ts", F.col("user_id").alias("owner_id")
    )
    spans = materialize(
        star.look_up(spans, "publish_ts", "signup_ts").join(
            sessions, "session_id", "left"
        )
    )
    lower_bounds = EVENT_TS_LOWER_BOUNDS.items()
    span_violations = spans.selectExpr(
        "event_date",
        "event_count",
        *row_level_rules,
        "if(user_id <> owner_id, event_count, 0) AS other_user",
        *(f"if(last_ts < {ts}, event_count, 0) AS {rule}" for rule, ts in lower_bounds),
    )
    straddles_bound = " OR ".join(
        f"first_ts < {ts} AND {ts} <= last_ts" for _, ts in lower_bounds
    )
    straddling_spans = materialize(spans.filter(straddles_bound))
    events_to_recheck = join_null_safe(
        star.events, straddling_spans, span_keys, "inner"
    )
    event_violations = events_to_recheck.selectExpr(
        "event_date",
        *(
            f"if(event_ts < {ts} AND {ts} <= last_ts, 1, 0) AS {rule}"
            for rule, ts in lower_bounds
        ),
    )
    return (
        span_violations.unionByName(event_violations, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(*sum_columns(*span_violations.columns[1:]))
    )


def reconcile_seconds(events: DataFrame) -> DataFrame:
    """Reconcile daily time spent between the events and the fact table.

    The fact table attributes an interaction to its first day, so
    `event_seconds = fact_seconds + carried_in - carried_out`.
    """
    seconds_by_date_pair = (
        events.groupBy(*GRAIN, "event_date")
        .agg(F.sum("time_spent_seconds").alias("seconds"))
        .withColumn("booked_date", F.min("event_date").over(Window.partitionBy(*GRAIN)))
        .groupBy("event_date", "booked_date")
        .agg(F.sum("seconds").alias("seconds"))
        .withColumn(
            "day", F.explode(F.array_distinct(F.array("event_date", "booked_date")))
        )
    )
    is_event_date = F.col("event_date") == F.col("day")
    is_fact_date = F.col("booked_date") == F.col("day")
    return seconds_by_date_pair.groupBy(date_id("day").alias("date_id")).agg(
        sum_where("seconds", is_event_date).alias("event_seconds"),
        sum_where("seconds", is_fact_date).alias("fact_seconds"),
        sum_where("seconds", ~is_fact_date).alias("carried_in"),
        sum_where("seconds", ~is_event_date).alias("carried_out"),
    )


def find_fact_drift(full_fact: DataFrame, incremental_fact: DataFrame) -> DataFrame:
    """Return full-refresh rows that are missing or different in the incremental fact table.

    Rows without a session have no key and are not compared.
    """
    has_session = F.isnotnull("session_id")
    diff = compare_facts(
        full_fact.filter(has_session), incremental_fact.filter(has_session)
    )
    is_missing = F.col("change_kind") == "removed"
    return diff.filter(F.col("change_kind").isin("removed", "changed")).select(
        "before.content_session_id",
        F.when(is_missing, "missing").otherwise("different").alias("drift_kind"),
        F.col("before.date_id").alias("full_date_id"),
        F.col("after.date_id").alias("incremental_date_id"),
        F.col("before.time_spent_seconds").alias("full_seconds"),
        F.col("after.time_spent_seconds").alias("incremental_seconds"),
    )


def compute_tag_agreement(tags: DataFrame, closure: DataFrame) -> DataFrame:
    """Compute how often other tags match an item's editorial tags, by source and confidence band.

    A tag is an exact match if an editorial tag has the same category, and a related match if one
    has the same category, an ancestor or a descendant. Both directions are resolved by rolling up
    to ancestors, which adds few rows, whereas a sport has hundreds of descendants.
    """
    tag_keys = ["content_id", "category_id"]
    valid_tags = roll_up(tags, closure.filter(F.col("depth") == 0))
    is_editorial = F.col("source").eqNullSafe(EDITORIAL)
    editorial_tags = valid_tags.filter(is_editorial).select(*tag_keys).distinct()
    band = F.floor(F.col("confidence_score") * CONFIDENCE_BANDS).cast("int")
    band = (
        F.when(band < 0, 0)
        .when(band >= CONFIDENCE_BANDS, CONFIDENCE_BANDS - 1)
        .otherwise(band)
    )
    candidate_tags = (
        valid_tags.filter(~is_editorial)
        .groupBy(*tag_keys, "source", band.alias("confidence_band"))
        .agg(F.count("*").alias("tags"))
        .join(editorial_tags, "content_id", "left_semi")
    )
    exact_or_descendant_matches = (
        roll_up(candidate_tags.select(*tag_keys), closure)
        .join(editorial_tags, tag_keys, "left_semi")
        .select(
            "content_id", F.col("descendant_category_id").alias("category_id"), "depth"
        )
    )
    distances = (
        exact_or_descendant_matches.unionByName(
            roll_up(editorial_tags, closure).select(*tag_keys, "depth")
        )
        .groupBy(*tag_keys)
        .agg(F.min("depth").alias("distance"))
    )
    return (
        candidate_tags.join(distances, tag_keys, "left")
        .groupBy("source", "confidence_band")
        .agg(
            F.sum("tags").alias("tag_count"),
            sum_where("tags", F.col("distance") == 0).alias("exact_matches"),
            sum_where("tags", F.isnotnull("distance")).alias("related_matches"),
        )
        .withColumn("agreement_rate", F.col("related_matches") / F.col("tag_count"))
    )
