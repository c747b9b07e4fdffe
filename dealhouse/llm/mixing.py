"""Corpus sampling to meet target token shares along several dimensions at once, using only built-in functions.

Documents are aggregated into cells, one per combination of dimension values (e.g. source, language and topic).
Iterative proportional fitting, or raking (Deming and Stephan, 1940), scales the cells' sampling rates to each
dimension's targets in turn until they converge. Each document is then sampled at its cell's rate.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.functions.columns import ColumnLike, all_of, as_column, alias_expressions
from dealhouse.llm.documents import pack_row, unpack_with_results
from dealhouse.llm.workspace import Workspace, workspace
from dealhouse.operators.skew import join_skew_aware
from dealhouse.sources.scratch import materialize

_log = logging.getLogger(__name__)

_WORDS = r"regexp_extract_all(coalesce(text, ''), '\\S+', 0)"
WORD_COUNT = f"size({_WORDS})"

# Fit up to this many cells in one task to avoid shuffles. Larger inputs run the same steps across the cluster.
_CELLS_PER_TASK = 100_000
_SWEEPS_PER_CHECK = 5
# Cap the weights, which would otherwise diverge for an infeasible target.
_MAX_WEIGHT = 1e30
# Warn if the expected token count falls short of the budget by more than this fraction.
_SHORTFALL = 0.01


@dataclass(frozen=True)
class MixtureTarget:
    """The shares of tokens wanted for the values of ``dimension``, a column or expression. Null is a value too.

    ``weights`` gives them in proportion, by the value as text; other values get nothing. Without weights, shares
    follow the tokens that each value has, to the power ``exponent``: 1 keeps the corpus's mix and 0 makes it even.
    """

    dimension: ColumnLike
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def weight(self, value: Column, tokens: Column) -> Column:
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        if not all(weight >= 0 for weight in self.weights.values()):
            raise ValueError("weights must not be negative")
        cases = (
            F.when(value.eqNullSafe(name), float(weight))
            for name, weight in self.weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))


@dataclass(frozen=True)
class Mixture:
    """Sample ``share`` of the corpus's ``tokens`` to meet ``targets``, with at most ``max_copies`` of each document.

    A value with too few tokens for its target is included in full, and the shortfall is redistributed to the others
    where possible. Fitting stops once no rate changes by more than the relative ``tolerance``, or with a warning after
    ``max_sweeps``. A warning is also logged if the fitted rates fall short of ``share``.
    """

    targets: tuple[MixtureTarget, ...]
    share: float
    max_copies: int = 1
    tokens: ColumnLike = WORD_COUNT
    seed: int = 0
    tolerance: float = 1e-3
    max_sweeps: int = 100

    def draw(self, documents: DataFrame) -> DataFrame:
        """Add ``cell`` (dimension values as strings), ``n_tokens``, ``rate`` (expected copies) and sampled ``copies``.

        Sampling uses a hash of the seed, id and text, so it is deterministic across runs and duplicate rows. A row
        with no tokens gets its cell's rate; a cell with no tokens has rate 0. Texts are read twice, and are not
        shuffled as long as the cells can be broadcast.
        """
        return unpack_with_results(
            self._draw(documents), "cell", "n_tokens", "rate", "copies"
        )

    def sample(self, documents: DataFrame) -> DataFrame:
        """Return the sampled rows unchanged, with one row per sampled copy."""
        return unpack_with_results(
            self._draw(documents).select(
                "row", F.explode(F.array_repeat(F.lit(0), "copies"))
            )
        )

    def fit(self, cells: DataFrame) -> DataFrame:
        """Fit the sampling ``rate`` of each ``cell`` with a positive ``tokens`` count."""
        with workspace(cells.sparkSession, "mixing") as work:
            cells = work.store(cells.filter("tokens > 0"))
            num_cells, total_tokens = cells.selectExpr(
                "count(*)", "double(coalesce(sum(tokens), 0))"
            ).first()
            budget = self.share * total_tokens
            if num_cells <= _CELLS_PER_TASK:
                state = work.store(self._rake_in_one_task(cells.coalesce(1), budget))
            else:
                state = self._rake_by_joins(cells, budget, work)
            if not state.filter(self._moves("rate")).isEmpty():
                _log.warning(
                    "the rates still move after %d sweeps; the targets may conflict",
                    self.max_sweeps,
                )
            expected_tokens = state.selectExpr(
                "coalesce(sum(rate * tokens), 0)"
            ).first()[0]
            if expected_tokens < (1 - _SHORTFALL) * budget:
                _log.warning(
                    "the targets and max_copies allow only %.0f of the %.0f tokens wanted",
                    expected_tokens,
                    budget,
                )
            return materialize(state.select("cell", "rate"), "rates")

    def _draw(self, documents: DataFrame) -> DataFrame:
        cell = F.array(
            *(as_column(target.dimension).cast("string") for target in self.targets)
        )
        tokens = F.greatest(as_column(self.tokens).cast("bigint"), F.lit(0))
        uniform_hash = f"shiftrightunsigned(xxhash64({self.seed}L, CAST(doc_id AS bigint), text), 11) / {2**53}"
        rows = documents.select(
            pack_row(),
            *alias_expressions(cell=cell, n_tokens=tokens, luck=uniform_hash),
        )
        rates = self.fit(
            rows.groupBy("cell").agg(*alias_expressions(tokens="sum(n_tokens)"))
        )
        with_rates = join_skew_aware(rows, rates, "cell", "luck").fillna({"rate": 0.0})
        return with_rates.withColumn(
            "copies",
            F.expr("CAST(floor(rate) + IF(luck < rate - floor(rate), 1, 0) AS int)"),
        )

    def _goals(self, cells: DataFrame, budget: float) -> list[Column]:
        """For each dimension, the tokens wanted for the value of a ``cell``, given that value's tokens as ``margin``.

        A dimension's goals add up to the ``budget`` if each counts only as far as its value can supply it.
        """
        weights = (
            target.weight(F.col("cell")[index], F.col("tokens"))
            for index, target in enumerate(self.targets)
        )
        is_eligible = all_of([F.lit(True), *(weight > 0 for weight in weights)])
        available_tokens = F.sum(
            F.when(is_eligible, F.col("tokens") * float(self.max_copies)).otherwise(0.0)
        )
        goals = []
        for index, target in enumerate(self.targets):
            marginals = cells.groupBy(F.col("cell")[index].alias("value")).agg(
                *alias_expressions(margin="sum(tokens)", supply=available_tokens)
            )
            values = marginals.select(
                "supply", target.weight(F.col("value"), F.col("margin")).alias("weight")
            )
            scale = _tokens_per_weight(
                values.filter("supply > 0 AND weight > 0"), budget
            )
            goals.append(scale * target.weight(F.col("cell")[index], F.col("margin")))
        return goals

    def _rake_in_one_task(self, cells: DataFrame, budget: float) -> DataFrame:
        """Rake an array of weights and return the cells with their final ``rate`` and previous ``earlier_rate``.

        The loop is one expression, so the plan that Spark compiles and keeps in memory does not grow with the sweeps.
        """
        marginals_sql = f"""transform(dimension.places, places -> aggregate(
            places, 0D, (margin, place) -> margin + {self._rate("weights[place]")} * cells[place].tokens
        ))"""
        scaled_sql = _scaled_weight_sql(
            "weights[place]", "dimension.goals[value]", "margins[value]"
        )
        step_sql = f"transform(array({marginals_sql}), margins -> transform(dimension.value_at, (value, place) -> {scaled_sql}))[0]"
        unconverged_sql = f"zip_with(state.weight, state.earlier_rate, (now, earlier_rate) -> {self._moves(self._rate('now'))})"
        max_checks = math.ceil(self.max_sweeps / _SWEEPS_PER_CHECK)
        raking_sql = f"""aggregate(
            array_repeat(flatten(array_repeat(dimensions, {_SWEEPS_PER_CHECK})), {max_checks}),
            named_struct(
                'weight', array_repeat(double('{self.share}'), size(cells)),
                'earlier_rate', CAST(array() AS array<double>)
            ),
            (state, steps) -> IF(
                forall({unconverged_sql}, moves -> moves IS FALSE),
                state,
                named_struct(
                    'weight', aggregate(steps, state.weight, (weights, dimension) -> {step_sql}),
                    'earlier_rate', transform(state.weight, weight -> {self._rate("weight")})
                )
            )
        )"""
        return (
            _as_arrays(cells, self._goals(cells, budget))
            .selectExpr("cells", f"{raking_sql} AS raked")
            .selectExpr(
                "inline(arrays_zip(cells, raked.weight, raked.earlier_rate)) AS (own, weight, earlier_rate)"
            )
            .selectExpr("own.*", f"{self._rate('weight')} AS rate", "earlier_rate")
        )

    def _rake_by_joins(
        self, cells: DataFrame, budget: float, work: Workspace
    ) -> DataFrame:
        """Run the steps of :meth:`_rake_in_one_task` on any number of cells, with an aggregation and join per step."""
        state = cells.withColumn("weight", F.lit(float(self.share)))
        rate = F.expr(self._rate("weight"))
        for index, goal in enumerate(self._goals(cells, budget)):
            state = _with_marginal_total(
                state, index, F.col("tokens"), work
            ).withColumn(f"goal_{index}", goal)
        for _ in range(0, self.max_sweeps, _SWEEPS_PER_CHECK):
            state = state.withColumn("earlier_rate", rate)
            for index in [*range(len(self.targets))] * _SWEEPS_PER_CHECK:
                scaled_weight = F.expr(
                    _scaled_weight_sql("weight", f"goal_{index}", "margin")
                )
                state = _with_marginal_total(
                    state, index, rate * F.col("tokens"), work
                ).withColumn("weight", scaled_weight)
            state = work.store(state.withColumn("rate", rate))
            if state.filter(self._moves("rate")).isEmpty():
                break
        return state

    def _rate(self, weight: str) -> str:
        return f"least({weight}, double('{self.max_copies}'))"

    def _moves(self, rate: str) -> str:
        return f"abs({rate} - earlier_rate) > {self.tolerance} * ({rate} + {self.tolerance})"


def _scaled_weight_sql(weight: str, goal: str, margin: str) -> str:
    return f"least(coalesce(try_divide({weight} * {goal}, {margin}), 0), {_MAX_WEIGHT})"


def _with_marginal_total(
    cells: DataFrame, dimension: int, amount: Column, work: Workspace
) -> DataFrame:
    """Set each cell's ``margin`` to the sum of ``amount`` over all cells with the same value in ``dimension``."""
    # Wrapping the value in a single-element array makes the join key null-safe.
    cells = work.store(
        cells.drop("margin").withColumn("value", F.slice("cell", dimension + 1, 1))
    )
    return join_skew_aware(
        cells,
        cells.groupBy("value").agg(F.sum(amount).alias("margin")),
        "value",
        "cell",
    )


def _as_arrays(cells: DataFrame, goals: list[Column]) -> DataFrame:
    """Aggregate the cells into a single row with sorted ``cells`` and ``dimensions`` arrays.

    Each dimension holds the target token count (``goals``) and cell indices (``places``) for each of its values, and a
    mapping from cell index to value index (``value_at``).
    """
    cell_array = cells.selectExpr(
        "sort_array(collect_list(struct(cell, tokens))) AS cells"
    )
    exploded = cell_array.selectExpr("posexplode(cells) AS (place, own)").selectExpr(
        "place",
        "own.*",
        f"posexplode(slice(own.cell, 1, {len(goals)})) AS (position, value)",
    )
    aggregations = alias_expressions(
        cell="first(cell)",
        margin="sum(tokens)",
        places="sort_array(collect_list(place))",
    )
    goal = F.array(*goals).cast("array<double>")[F.col("position")]
    values = (
        exploded.groupBy("position", "value")
        .agg(*aggregations)
        .withColumn("goal", goal)
    )
    groups = values.groupBy("position").agg(
        *alias_expressions(groups="sort_array(collect_list(struct(places, goal)))")
    )
    pairs_sql = "transform(groups.places, (places, at) -> transform(places, place -> struct(place, at AS value)))"
    fields_sql = f"position, groups.goal AS goals, groups.places AS places, sort_array(flatten({pairs_sql})).value AS value_at"
    combined = cell_array.unionByName(
        groups.selectExpr(f"struct({fields_sql}) AS dimension"),
        allowMissingColumns=True,
    )
    return combined.coalesce(1).agg(
        *alias_expressions(
            cells="first(cells, true)", dimensions="sort_array(collect_list(dimension))"
        )
    )


def _tokens_per_weight(values: DataFrame, budget: float) -> float:
    """Find by water-filling the scale at which ``min(scale * weight, supply)`` sums to ``budget`` over all values.

    Each pass caps saturated values at their ``supply`` and redistributes the remaining budget over the others, until
    no more values saturate.
    """
    scale = 0.0
    while True:
        is_saturated = F.col("supply") <= scale * F.col("weight")
        aggregations = F.sum(F.when(is_saturated, F.col("supply"))), F.sum(
            F.when(~is_saturated, F.col("weight"))
        )
        saturated_tokens, remaining_weight = values.agg(*aggregations).first()
        if (
            not remaining_weight
            or (next_scale := (budget - (saturated_tokens or 0)) / remaining_weight)
            <= scale
        ):
            return scale
        scale = next_scale


def keyword_topic(num_topics: int, min_bytes: int = 7) -> str:
    """Return SQL for a zero-based proxy topic id, for corpora without topic labels.

    The id is the hash bucket of the text's most frequent word of at least ``min_bytes`` bytes, so texts on the same
    subject tend to share a bucket. It is null if the text has no word that long.
    """
    hashes_sql = f"sort_array(transform(filter({_WORDS}, word -> octet_length(word) >= {min_bytes}), word -> hash(word)))"
    # In the sorted array, a word becomes the new mode if it also appears best.times positions earlier.
    mode_sql = """aggregate(
        transform(ordered, (word, place) -> place),
        named_struct('word', CAST(NULL AS int), 'times', 0),
        (best, place) -> IF(
            ordered[place] = ordered[place - best.times],
            named_struct('word', ordered[place], 'times', best.times + 1),
            best
        )
    ).word"""
    return (
        f"pmod(transform(array({hashes_sql}), ordered -> {mode_sql})[0], {num_topics})"
    )
