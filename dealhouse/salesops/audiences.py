"""Sample each campaign's audience from the pools of contacts and unconverted leads.

Each pool is randomly ordered and numbered once. Each campaign then samples it using a random offset and a random
stride coprime to the pool size, which selects people with equal probability and without replacement. The cost scales
with the number of people sampled and avoids a cross join of campaigns and people.
"""

import random
from collections.abc import Mapping
from decimal import Decimal
from itertools import islice
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.hashing import draw
from dealhouse.operators.frames import union_all
from dealhouse.operators.ordering import assign_row_numbers
from dealhouse.operators.skew import get_shuffle_partitions
from dealhouse.salesops.assignment import DEFAULT_SEED
from dealhouse.session import run_concurrently

# Fraction of targeted people who become members, by campaign type, with an extra factor for unfinished campaigns.
REACH_BY_TYPE = {"Email": Decimal("1"), "Webinar": Decimal("0.5")}
DEFAULT_REACH = Decimal("0.3")
UNFINISHED_REACH = Decimal("0.5")

# Fraction of each audience sampled from contacts; the remainder comes from leads.
CONTACT_SHARE = Decimal("0.7")

_SLOTS_PER_BLOCK = 10_000


def sample_audiences(
    campaigns: DataFrame,
    contacts: DataFrame,
    leads: DataFrame,
    seed: int = DEFAULT_SEED,
    num_strides: int = 256,
) -> DataFrame:
    """Return one row per campaign, ``member_kind`` and ``slot``, with its ``quota`` and sampled ``person_id``.

    Each campaign samples the randomly ordered pools from its own offset, using one of ``num_strides`` random strides.
    """
    pools = [
        contacts.selectExpr("contact_id AS person_id"),
        leads.filter("is_converted IS NOT TRUE").selectExpr("lead_id AS person_id"),
    ]
    random_order = [F.xxhash64(F.lit(seed), "person_id"), "person_id"]
    (contact_pool, contact_count), (lead_pool, lead_count) = run_concurrently(
        campaigns.sparkSession,
        lambda pool: assign_row_numbers(pool, random_order, "pick"),
        pools,
    )
    quotas = campaigns.select(
        "campaign_id",
        F.least(audience_size(), F.lit(contact_count + lead_count)).alias("quota"),
    )
    contact_quota = F.floor(F.col("quota") * CONTACT_SHARE).cast("bigint")
    return union_all(
        [
            _fill_slots(
                quotas,
                contact_quota,
                contact_pool,
                contact_count,
                "contact",
                seed,
                num_strides,
            ),
            _fill_slots(
                quotas,
                F.col("quota") - contact_quota,
                lead_pool,
                lead_count,
                "lead",
                seed,
                num_strides,
            ),
        ]
    )


def audience_size(reach_by_type: Mapping[str, Decimal] = REACH_BY_TYPE) -> Column:
    """Compute a campaign's target member count from ``number_sent``, status and type, rounding down at each step."""
    status_factor = F.when(F.col("campaign_status") == "Completed", 1).otherwise(
        UNFINISHED_REACH
    )
    type_factors = (
        F.when(F.col("campaign_type") == campaign_type, reach)
        for campaign_type, reach in reach_by_type.items()
    )
    targeted_count = F.floor(F.greatest("number_sent", F.lit(0)) * status_factor)
    return F.floor(
        targeted_count * F.coalesce(*type_factors, F.lit(DEFAULT_REACH))
    ).cast("bigint")


def _fill_slots(
    quotas: DataFrame,
    sample_size: Column,
    pool: DataFrame,
    pool_size: int,
    kind: str,
    seed: int,
    num_strides: int,
) -> DataFrame:
    strides = F.expr(
        f"array({', '.join(map(str, _generate_coprime_strides(pool_size, seed, num_strides)))})"
    )
    sampling_params = quotas.withColumns(
        {
            "slots": F.least(sample_size, F.lit(pool_size)),
            "start": draw(pool_size, seed, f"{kind} start", "campaign_id"),
            "stride": strides[draw(num_strides, seed, f"{kind} stride", "campaign_id")],
        }
    ).filter("slots > 0")
    # Repartition slots in blocks so that a very large campaign is spread across tasks.
    slots = (
        sampling_params.selectExpr(
            "*", f"explode(sequence(1, slots, {_SLOTS_PER_BLOCK})) AS block"
        )
        .repartition(get_shuffle_partitions(sampling_params), "campaign_id", "block")
        .selectExpr(
            "*",
            f"explode(sequence(block, least(block + {_SLOTS_PER_BLOCK - 1}, slots))) AS slot",
        )
        .selectExpr(
            "campaign_id",
            "slot",
            "quota",
            f"try_mod(start + slot * stride, {pool_size}) + 1 AS pick",
        )
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would otherwise broadcast the slots.
    sampled = slots.join(pool.hint("merge"), "pick")
    return sampled.selectExpr(
        "campaign_id", f"'{kind}' AS member_kind", "slot", "quota", "person_id"
    )


def _generate_coprime_strides(pool_size: int, seed: int, num_strides: int) -> list[int]:
    """Generate random strides coprime to the pool size, so each covers the whole pool before repeating.

    Strides are capped so that ``slot * stride`` fits in a signed 64-bit integer.
    """
    size = max(pool_size, 1)
    rng = random.Random(seed)
    candidates = iter(lambda: rng.randint(1, min(size, 2**62 // size)), None)
    return list(
        islice((stride for stride in candidates if gcd(stride, size) == 1), num_strides)
    )
