"""Streaming totals of open deals per sales rep and stage, computed from deal changes.

A deal whose owner or stage changes must be retracted from its previous group, which a plain streaming aggregation
cannot do. Instead, one table stores the latest state of each deal, and each micro-batch applies the delta between
the old and new states to a separate totals table.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dealhouse.functions.columns import alias_expressions
from dealhouse.functions.numbers import total
from dealhouse.operators.ordering import get_latest_per_key
from dealhouse.operators.skew import join_null_safe
from dealhouse.sources.scratch import materialized
from dealhouse.sources.tables import Table
from dealhouse.streaming.sinks import start_stream

_GROUP_KEYS = ["owner_user_id", "stage_name"]


@dataclass(frozen=True)
class OpenDealTotals:
    """Maintains the ``totals`` table and its backing ``states`` table. Input rows use the raw table's schema."""

    totals: Table
    states: Table

    def create(self, deals: DataFrame) -> None:
        """Initialize each table from the stored deals if it does not already exist."""
        if not self.states.exists():
            self.states.replace(
                _to_deal_states(deals),
                partition_by="trunc(recency.last_modified_date, 'month')",
            )
        if not self.totals.exists():
            self.totals.replace(
                _aggregate_deltas(_compute_deltas(self.states.read(), "state", 1)),
                bookmarks={"batch": -1},
            )

    def follow(
        self, changes: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that applies deal changes to the totals."""
        return start_stream(changes, self.totals, self.apply, trigger_interval)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch, ignoring changes older than the deal's stored state.

        The totals are committed first, together with the batch ID, and the states second. If the query fails between
        the two writes, the replayed batch finds its ID already committed and writes only the states.
        """
        with (
            materialized(
                get_latest_per_key(_to_deal_states(changes), "id", "recency"), "changes"
            ) as latest_states,
            materialized(self._moves(latest_states), "moves") as transitions,
        ):
            if self.totals.version().bookmarks["batch"] < batch_id:
                deltas = _aggregate_deltas(
                    _compute_deltas(transitions, "state", 1).union(
                        _compute_deltas(transitions, "old_state", -1)
                    )
                )
                affected_totals = join_null_safe(
                    self.totals.read(),
                    deltas.select(*_GROUP_KEYS),
                    _GROUP_KEYS,
                    "left_semi",
                )
                with materialized(
                    _aggregate_deltas(affected_totals.union(deltas)), "totals"
                ) as updated_totals:
                    self.totals.upsert(
                        updated_totals, _GROUP_KEYS, bookmarks={"batch": batch_id}
                    )
            self.states.upsert(transitions, "id")

    def read(self) -> DataFrame:
        """Return the totals for groups with at least one open deal."""
        return self.totals.read().filter("open_deals > 0")

    def _moves(self, latest_states: DataFrame) -> DataFrame:
        """Return states that are new or newer than the stored ones, each with the ``old_state`` it replaces."""
        stored_states = self.states.read().selectExpr(
            "id", "state AS old_state", "recency AS old_recency"
        )
        return latest_states.join(stored_states, "id", "left").filter(
            "old_recency IS NULL OR recency > old_recency"
        )


def _to_deal_states(deals: DataFrame) -> DataFrame:
    return deals.selectExpr(
        "id",
        "struct(owner_id, stage_name, amount, is_closed) AS state",
        "struct(last_modified_date, load_order) AS recency",
    )


def _compute_deltas(df: DataFrame, state_column: str, sign: int) -> DataFrame:
    return df.filter(f"NOT {state_column}.is_closed").selectExpr(
        f"{state_column}.owner_id AS owner_user_id",
        f"{state_column}.stage_name",
        f"{sign}L AS open_deals",
        f"{sign} * {state_column}.amount AS open_value",
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*_GROUP_KEYS).agg(
        *alias_expressions(open_deals="sum(open_deals)", open_value=total("open_value"))
    )
