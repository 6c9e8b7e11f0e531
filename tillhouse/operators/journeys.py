"""Clickstream sessionization and page transition metrics.

A window partitioned by user would put a crawler's or a reseller's whole history into one task.
To avoid that skew, clicks are sorted only within each user and hour. The hourly aggregates are
then sorted per user to carry sessions and previous pages across hour boundaries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.functions import money

_CLICK_FIELDS = ("event_id", "user_id", "page", "event_time")
_USER_HOUR_KEYS = ["user_id", "hour"]


def deduplicate_clicks(parsed_df: DataFrame) -> DataFrame:
    """Return the first complete record of each event, with its Unix timestamp as ``second``."""
    second = F.unix_seconds("event_time").alias("second")
    return (
        parsed_df.dropna(subset=list(_CLICK_FIELDS))
        .groupBy("event_id")
        .agg(F.min(F.struct("sequence_no", "user_id", "page", second)).alias("first"))
        .select("first.*")
    )


def sessionize_clicks(clicks_df: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split ``deduplicate_clicks`` output into sessions at inactivity gaps over ``gap_minutes``.

    Each click gets ``visit`` (the session start in Unix seconds) and ``is_exit``. All but the first
    click of a session also get ``previous_page`` and the ``seconds`` since the previous click.
    """

    def is_session_boundary(earlier: Column, later: Column) -> Column:
        return F.coalesce(later - earlier > 60 * gap_minutes, F.lit(True))

    second = F.col("second")
    click = F.struct("second", "sequence_no", "page")
    hour_window = Window.partitionBy(*_USER_HOUR_KEYS).orderBy("second", "sequence_no")
    starts_session = F.col("before").isNotNull() & is_session_boundary(
        F.col("before.second"), second
    )
    ordered_df = storage.checkpoint(
        clicks_df.withColumn("hour", F.floor(second / 3600))
        .withColumns(
            {
                "before": F.lag(click).over(hour_window),
                "after": F.lead(second).over(hour_window),
            }
        )
        .withColumn("resumed", F.max(F.when(starts_session, second)).over(hour_window))
    )

    user_window = Window.partitionBy("user_id").orderBy("hour")
    new_start = F.when(
        is_session_boundary(F.col("hour_before.second"), F.col("first")), F.col("first")
    )
    prior_hours_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_start = F.max(F.coalesce("last_resumed", new_start)).over(prior_hours_window)
    hour_boundaries_df = (
        ordered_df.groupBy(*_USER_HOUR_KEYS)
        .agg(
            F.min(second).alias("first"),
            F.max(click).alias("last"),
            F.max("resumed").alias("last_resumed"),
        )
        .withColumn("hour_before", F.lag("last").over(user_window))
        .withColumn("hour_after", F.lead("first").over(user_window))
        .select(
            *_USER_HOUR_KEYS,
            "hour_before",
            "hour_after",
            F.coalesce(new_start, prior_start).alias("open")
        )
    )

    previous_click = F.coalesce("before", "hour_before")
    is_same_session = ~is_session_boundary(previous_click["second"], second)
    return ordered_df.join(hour_boundaries_df, _USER_HOUR_KEYS).select(
        "user_id",
        "page",
        F.coalesce("resumed", "open").alias("visit"),
        is_session_boundary(second, F.coalesce("after", "hour_after")).alias("is_exit"),
        F.when(is_same_session, previous_click["page"]).alias("previous_page"),
        F.when(is_same_session, second - previous_click["second"]).alias("seconds"),
    )


def aggregate_page_transitions(sessions_df: DataFrame) -> DataFrame:
    """Compute transition, session and user counts, share and mean dwell time per page pair.

    Entries have a null ``from_page`` and exits a null ``to_page``. Aggregating by session, then by
    user and then by transition gives both distinct counts without expanding the rows.
    """
    page_columns = ["from_page", "to_page"]
    transitions_df = sessions_df.selectExpr(
        "user_id",
        "visit",
        """stack(2, previous_page, page, seconds, true, page, NULL, NULL, is_exit)
           AS (from_page, to_page, seconds, happens)""",
    ).filter("happens")
    seconds = F.sum("seconds")
    transition_count = F.sum("moves")
    from_page_total = F.sum(transition_count).over(Window.partitionBy("from_page"))
    return (
        transitions_df.groupBy(*page_columns, "user_id", "visit")
        .agg(F.count("*").alias("moves"), seconds.alias("seconds"))
        .groupBy(*page_columns, "user_id")
        .agg(
            transition_count.alias("moves"),
            F.count("*").alias("visits"),
            seconds.alias("seconds"),
        )
        .groupBy(*page_columns)
        .agg(
            transition_count.alias("move_count"),
            F.sum("visits").alias("visit_count"),
            F.count("*").alias("user_count"),
            money.percentage(transition_count, from_page_total).alias("pct_of_from"),
            money.ratio(seconds, transition_count).alias("mean_seconds"),
        )
    )
