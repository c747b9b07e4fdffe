"""Feature engineering for the scoring models. Inputs are staging models.

Features must be known before the outcome: a deal's stage or a member's status would cause target leakage.
"""

from pyspark.sql import DataFrame

from dealhouse.functions.columns import alias_expressions
from dealhouse.models.intermediate import aggregate_deal_metrics
from dealhouse.operators.frames import fill_nulls_with_zero
from dealhouse.operators.skew import join_skew_aware
from dealhouse.scoring.propensity import Propensity

DEAL_WIN = Propensity(
    key="opportunity_id",
    outcome="actual_won",
    categories=("opportunity_type", "lead_source", "industry"),
    magnitudes=("amount",),
    entity="owner_user_id",
)
LEAD_CONVERSION = Propensity(
    key="lead_id",
    outcome="actual_converted",
    categories=("lead_rating", "lead_source", "industry"),
    magnitudes=("number_of_employees", "annual_revenue"),
)
CAMPAIGN_RESPONSE = Propensity(
    key="campaign_member_id",
    outcome="actual_responded",
    categories=("campaign_type", "member_kind", "type_and_kind"),
    entity="person_id",
)

ACCOUNT_FEATURES = ("employee_count", "deal_count", "contact_count", "won_revenue")


def build_deal_features(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the account's industry and the outcome label to each deal. Only closed deals are labeled."""
    with_industry = join_skew_aware(
        deals, accounts.select("account_id", "industry"), "account_id", "opportunity_id"
    )
    return with_industry.selectExpr("*", "IF(is_closed, is_won, NULL) AS actual_won")


def build_lead_features(leads: DataFrame) -> DataFrame:
    return leads.withColumnRenamed("is_converted", "actual_converted")


def build_member_features(members: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add campaign type and its interaction with member kind, since its effect differs for contacts and leads."""
    with_type = join_skew_aware(
        members,
        campaigns.select("campaign_id", "campaign_type"),
        "campaign_id",
        "campaign_member_id",
    )
    return with_type.selectExpr(
        "*",
        "has_responded AS actual_responded",
        "coalesce(contact_id, lead_id) AS person_id",
        "IF(contact_id IS NULL, 'lead', 'contact') AS member_kind",
    ).selectExpr("*", "campaign_type || '/' || member_kind AS type_and_kind")


def build_account_features(
    accounts: DataFrame, deals: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Compute size and buying activity features for each account."""
    contact_counts = contacts.groupBy("account_id").agg(
        *alias_expressions(contact_count="count(*)")
    )
    features = (
        accounts.join(aggregate_deal_metrics(deals), "account_id", "left")
        .join(contact_counts, "account_id", "left")
        .selectExpr(
            "account_id",
            "number_of_employees AS employee_count",
            "total_opportunities AS deal_count",
            "contact_count",
            "won_opportunity_value AS won_revenue",
        )
    )
    return fill_nulls_with_zero(features, ACCOUNT_FEATURES)
