"""Temporal operators over each key's state history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.operators.ordering import with_sequence_columns
from dealhouse.operators.skew import materialize_if_large


def collapse_consecutive_states(
    states_df: DataFrame, key: str, time_column: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Collapse a key's consecutive states with equal ``tracked_columns`` into runs, using null-safe equality.

    ``states_df`` must have one row per key and timestamp. Returns one row per run with the key, the tracked columns,
    ``run_number``, ``valid_from``, ``valid_to`` and ``next_run`` (a struct of the next run's tracked columns).
    ``valid_to`` and ``next_run`` are null for the last run.
    """
    tracked_struct = F.struct(*tracked_columns)
    sequenced_df = with_sequence_columns(
        materialize_if_large(
            states_df.select(key, time_column, *tracked_columns), "states"
        ),
        key,
        time_column,
        tracked_struct,
    )
    run_starts_df = sequenced_df.filter(
        ~tracked_struct.eqNullSafe(F.col("previous"))
    ).select(key, time_column, *tracked_columns)
    return with_sequence_columns(
        materialize_if_large(run_starts_df, "runs"),
        key,
        time_column,
        F.struct(time_column, *tracked_columns),
    ).select(
        key,
        *tracked_columns,
        F.col("position").alias("run_number"),
        F.col(time_column).alias("valid_from"),
        F.col("following")[time_column].alias("valid_to"),
        F.col("following").dropFields(time_column).alias("next_run"),
    )


def as_of_join(
    events_df: DataFrame,
    states_df: DataFrame,
    key: str,
    time_column: str,
    id_column: str,
    are_stored: bool = False,
) -> DataFrame:
    """Join each event to its key's latest state at or before the event time. Unmatched events get nulls.

    Both inputs need ``key`` and ``time_column``, and ``states_df`` must be unique on that pair.
    ``id_column`` identifies events. The inputs are unioned into one timeline and the states are forward-filled,
    so each event matches at most one state. Set ``are_stored`` when both inputs are already materialized and cheap
    to rescan, to skip materializing the timeline.
    """
    state_columns = [
        name for name in states_df.columns if name not in (key, time_column)
    ]
    # State rows have a null _event, so they sort before events with the same timestamp.
    state_structs_df = states_df.dropna(subset=[key, time_column]).select(
        key, time_column, F.struct(*state_columns).alias("_state")
    )
    timeline_df = events_df.withColumn("_event", F.struct(id_column)).unionByName(
        state_structs_df, allowMissingColumns=True
    )
    if not are_stored:
        timeline_df = materialize_if_large(timeline_df, "timeline")
    forward_filled_df = with_sequence_columns(
        timeline_df, key, [time_column, "_event"], "_state"
    )
    return forward_filled_df.filter("_event IS NOT NULL").select(
        *events_df.columns, "previous.*"
    )
