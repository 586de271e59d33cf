"""Purchase conversion funnel for app sessions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import skew_safe_join
from cartlake.storage.scratch import checkpoint_reliably

# Maps each event type, in funnel order, to the output column holding its session count.
PURCHASE_STEPS = {
    "product_view": "viewed",
    "add_to_cart": "carted",
    "checkout": "checked_out",
    "purchase": "purchased",
}


def daily_funnel(
    events: DataFrame, steps: Mapping[str, str] = PURCHASE_STEPS
) -> DataFrame:
    """Count the sessions that reach each funnel step, grouped by the date of their first step.

    A session reaches a step at its earliest matching event at or after the previous step.
    Each step uses a join and a min aggregation to avoid collecting a session's events in one task.
    """
    funnel_events = events.select(
        "session_id", "event_type", "event_timestamp"
    ).dropna()
    funnel_events = checkpoint_reliably(
        funnel_events.filter(F.col("event_type").isin(*steps))
    )
    timestamp_col = F.col("event_timestamp")
    type_col = F.col("event_type")
    (first_event_type, previous_step), *remaining_steps = steps.items()
    first_step_events = funnel_events.filter(type_col == first_event_type)
    sessions = first_step_events.groupBy("session_id").agg(
        F.min(timestamp_col).alias(previous_step)
    )
    for event_type, step in remaining_steps:
        # Include first-step events so that the inner join retains sessions that drop off.
        joined = skew_safe_join(
            funnel_events.filter(type_col.isin(first_event_type, event_type)),
            sessions,
            "session_id",
        )
        reached_at = F.min(
            F.when(
                (type_col == event_type) & (timestamp_col >= F.col(previous_step)),
                timestamp_col,
            )
        )
        sessions = joined.groupBy(*sessions.columns).agg(reached_at.alias(step))
        previous_step = step
    sessions_by_date = sessions.groupBy(
        F.to_date(steps[first_event_type]).alias("funnel_date")
    )
    return sessions_by_date.agg(*(F.count(step).alias(step) for step in steps.values()))
