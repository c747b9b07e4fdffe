"""Data quality check definitions for the warehouse."""

from dealhouse.models import rules
from dealhouse.quality.checks import (
    AcceptedValues,
    Check,
    Relationship,
    RowRule,
    Unique,
    not_null,
)
from dealhouse.quality.thresholds import Threshold
from dealhouse.sources.objects import RAW_TABLES

KEYS = {
    **dict.fromkeys(RAW_TABLES, "id"),
    "opportunities_enhanced": "opportunity_id",
    "contacts_enriched": "contact_id",
    "campaign_performance": "campaign_id",
    "dim_accounts": "account_id",
    "dim_contacts": "contact_id",
    "dim_products": "product_id",
    "dim_date": "date_day",
    "dim_campaigns": "campaign_id",
    "fct_opportunities": "opportunity_id",
    "fct_campaign_members": "campaign_member_id",
}

REQUIRED_COLUMNS = (
    not_null("raw_campaign_members", "campaign_id"),
    not_null("raw_opportunities", "account_id"),
    not_null("raw_opportunity_line_items", "opportunity_id"),
    not_null("dim_accounts", "account_name"),
    not_null("dim_contacts", "last_name"),
    not_null("dim_products", "product_name"),
    not_null("dim_campaigns", "campaign_name"),
    not_null("fct_opportunities", "account_id"),
    not_null("fct_opportunities", "amount"),
    not_null("fct_campaign_members", "campaign_id"),
)

RELATIONSHIPS = (
    Relationship("raw_accounts", "owner_id", parent="raw_users"),
    Relationship("raw_contacts", "account_id", parent="raw_accounts"),
    Relationship("raw_opportunities", "account_id", parent="raw_accounts"),
    Relationship("raw_campaign_members", "campaign_id", parent="raw_campaigns"),
    Relationship("raw_pricebook_entries", "product2_id", parent="raw_products"),
    Relationship(
        "raw_opportunity_line_items", "opportunity_id", parent="raw_opportunities"
    ),
)

DEAL_RULES = (
    Relationship(
        "fct_opportunities",
        "account_id",
        "dim_accounts",
        "account_id",
        required=True,
        name="valid_account",
    ),
    RowRule("fct_opportunities", "amount", "negative_amount", offends="amount < 0"),
    RowRule(
        "fct_opportunities",
        "amount",
        "won_amount",
        offends="is_won AND coalesce(amount, 0) <= 0",
    ),
)
CAMPAIGN_RULES = (
    RowRule(
        "dim_campaigns",
        "response_rate",
        "rate_range",
        offends="response_rate NOT BETWEEN 0 AND 100",
    ),
)

# Checks run by the nightly job.
CHECKS: tuple[Check, ...] = (
    *(Unique(table, key) for table, key in KEYS.items()),
    *(not_null(table, key) for table, key in KEYS.items()),
    *REQUIRED_COLUMNS,
    *RELATIONSHIPS,
    Unique("dim_contacts", "email"),
    *DEAL_RULES,
    *CAMPAIGN_RULES,
)

# The remaining checks are non-blocking: they run in separate reports and never fail a job.
PICKLIST_CHECKS = (
    AcceptedValues("raw_opportunities", "stage_name", rules.STAGES),
    AcceptedValues("raw_tasks", "type", rules.TASK_TYPES),
    AcceptedValues("raw_tasks", "status", rules.TASK_STATUSES),
    AcceptedValues("raw_campaign_members", "status", rules.MEMBER_STATUSES),
)

IDENTIFYING_COLUMNS = {
    "raw_contacts": ("email", "phone"),
    "raw_leads": ("email", "phone"),
    "raw_accounts": ("name",),
}

FACT_SOURCES = ("raw_opportunities", "raw_tasks", "raw_campaign_members")

THRESHOLDS = (
    Threshold(
        "closed_amount_missing",
        not_null("raw_opportunities", "amount"),
        scope="is_closed",
    ),
    Threshold(
        "email_repeated",
        Unique("raw_contacts", "email"),
        measure="sum(n_records)",
        warn_if="> 10",
        error_if="> 1000",
    ),
    Threshold(
        "call_contact_missing",
        not_null("raw_tasks", "who_id"),
        scope="type = 'Call'",
        limit=500,
        warn_if="> 100",
        error_if=">= 500",
    ),
    Threshold(
        "member_person",
        RowRule(
            "raw_campaign_members",
            "lead_id",
            "one_person",
            offends="(lead_id IS NULL) = (contact_id IS NULL)",
        ),
    ),
)
