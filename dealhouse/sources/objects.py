"""Schemas of the eleven CRM objects: column names, data types and extract field mappings."""

from collections.abc import Mapping
from dataclasses import dataclass

from dealhouse.functions.numbers import MONEY

TEXT = "string"
INT = "int"
BOOLEAN = "boolean"
DATE = "date"
TIMESTAMP = "timestamp_ntz"

# Sort key that orders records across all deliveries. Structs compare field by field, so the maximum is the latest.
LOAD_ORDER_TYPE = (
    "struct<delivered_at:timestamp_ntz,file_name:string,file_id:bigint,position:int>"
)

# Partition expression for loaded tables. It separates cold rows from those that are still being updated.
LOAD_MONTH = "trunc(loaded_at, 'month')"


def field_name(column: str) -> str:
    """Return the extract field name for a column, e.g. ``Product2Id`` for ``product2_id``."""
    return "".join(word.capitalize() for word in column.split("_"))


@dataclass(frozen=True)
class CrmObject:
    """A CRM record type with primary key ``id``. Exactly one of the ``exactly_one_of`` columns must be populated.

    ``partition_by`` is None for small reference tables that do not grow with the business, such as users and products.
    """

    name: str
    columns: Mapping[str, str]
    exactly_one_of: tuple[str, ...] = ()
    partition_by: str | None = LOAD_MONTH

    @property
    def table_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def fields(self) -> dict[str, str]:
        """Mapping of extract field names to data types."""
        return {
            field_name(column): data_type for column, data_type in self.columns.items()
        }

    @property
    def table_columns(self) -> list[str]:
        """The columns that models read from the raw table."""
        return [*self.columns, "loaded_at"]

    @property
    def schema(self) -> str:
        """DDL schema of the raw table. The last three columns are null for rows not loaded from an extract.

        ``load_number`` is the table version that loaded the row, and ``raw_data`` is its source JSON.
        """
        columns_ddl = ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )
        return f"{columns_ddl}, loaded_at {TIMESTAMP}, load_order {LOAD_ORDER_TYPE}, load_number int, raw_data string"


USERS = CrmObject(
    "users",
    {
        "id": TEXT,
        "name": TEXT,
        "email": TEXT,
        "username": TEXT,
        "department": TEXT,
        "user_role_id": TEXT,
        "manager_id": TEXT,
        "is_active": BOOLEAN,
        "created_date": TIMESTAMP,
    },
    partition_by=None,
)

ACCOUNTS = CrmObject(
    "accounts",
    {
        "id": TEXT,
        "name": TEXT,
        "industry": TEXT,
        "type": TEXT,
        "number_of_employees": INT,
        "annual_revenue": MONEY,
        "billing_street": TEXT,
        "billing_city": TEXT,
        "billing_state": TEXT,
        "billing_postal_code": TEXT,
        "billing_country": TEXT,
        "owner_id": TEXT,
        "created_date": TIMESTAMP,
        "last_modified_date": TIMESTAMP,
    },
)

CONTACTS = CrmObject(
    "contacts",
    {
        "id": TEXT,
        "account_id": TEXT,
        "first_name": TEXT,
        "last_name": TEXT,
        "email": TEXT,
        "phone": TEXT,
        "title": TEXT,
        "department": TEXT,
        "lead_source": TEXT,
        "owner_id": TEXT,
        "created_date": TIMESTAMP,
    },
)

LEADS = CrmObject(
    "leads",
    {
        "id": TEXT,
        "last_name": TEXT,
        "first_name": TEXT,
        "company": TEXT,
        "title": TEXT,
        "email": TEXT,
        "phone": TEXT,
        "status": TEXT,
        "rating": TEXT,
        "lead_source": TEXT,
        "industry": TEXT,
        "annual_revenue": MONEY,
        "number_of_employees": INT,
        "street": TEXT,
        "city": TEXT,
        "state": TEXT,
        "postal_code": TEXT,
        "country": TEXT,
        "description": TEXT,
        "owner_id": TEXT,
        "is_converted": BOOLEAN,
        "converted_account_id": TEXT,
        "converted_contact_id": TEXT,
        "converted_opportunity_id": TEXT,
        "converted_date": DATE,
        "created_date": TIMESTAMP,
        "last_modified_date": TIMESTAMP,
        "is_deleted": BOOLEAN,
    },
)

CAMPAIGNS = CrmObject(
    "campaigns",
    {
        "id": TEXT,
        "name": TEXT,
        "type": TEXT,
        "status": TEXT,
        "start_date": DATE,
        "end_date": DATE,
        "is_active": BOOLEAN,
        "description": TEXT,
        "budgeted_cost": MONEY,
        "actual_cost": MONEY,
        "expected_revenue": MONEY,
        "number_sent": INT,
        "parent_id": TEXT,
        "owner_id": TEXT,
        "created_date": TIMESTAMP,
        "last_modified_date": TIMESTAMP,
        "is_deleted": BOOLEAN,
    },
)

CAMPAIGN_MEMBERS = CrmObject(
    "campaign_members",
    {
        "id": TEXT,
        "campaign_id": TEXT,
        "lead_id": TEXT,
        "contact_id": TEXT,
        "status": TEXT,
        "has_responded": BOOLEAN,
        "created_date": TIMESTAMP,
        "last_modified_date": TIMESTAMP,
    },
    exactly_one_of=("lead_id", "contact_id"),
)

PRODUCTS = CrmObject(
    "products",
    {
        "id": TEXT,
        "name": TEXT,
        "product_code": TEXT,
        "family": TEXT,
        "description": TEXT,
        "is_active": BOOLEAN,
        "created_date": TIMESTAMP,
    },
    partition_by=None,
)

PRICEBOOK_ENTRIES = CrmObject(
    "pricebook_entries",
    {
        "id": TEXT,
        "product2_id": TEXT,
        "unit_price": MONEY,
        "is_active": BOOLEAN,
    },
    partition_by=None,
)

OPPORTUNITIES = CrmObject(
    "opportunities",
    {
        "id": TEXT,
        "account_id": TEXT,
        "name": TEXT,
        "stage_name": TEXT,
        "amount": MONEY,
        "probability": INT,
        "close_date": DATE,
        "type": TEXT,
        "lead_source": TEXT,
        "owner_id": TEXT,
        "is_closed": BOOLEAN,
        "is_won": BOOLEAN,
        "created_date": TIMESTAMP,
        "last_modified_date": TIMESTAMP,
    },
)

OPPORTUNITY_LINE_ITEMS = CrmObject(
    "opportunity_line_items",
    {
        "id": TEXT,
        "opportunity_id": TEXT,
        "product2_id": TEXT,
        "quantity": INT,
        "unit_price": MONEY,
        "total_price": MONEY,
    },
)

TASKS = CrmObject(
    "tasks",
    {
        "id": TEXT,
        "who_id": TEXT,
        "what_id": TEXT,
        "owner_id": TEXT,
        "subject": TEXT,
        "status": TEXT,
        "priority": TEXT,
        "type": TEXT,
        "activity_date": DATE,
        "description": TEXT,
        "call_duration_in_seconds": INT,
        "created_date": TIMESTAMP,
    },
)

OBJECTS = (
    USERS,
    ACCOUNTS,
    CONTACTS,
    LEADS,
    CAMPAIGNS,
    CAMPAIGN_MEMBERS,
    PRODUCTS,
    PRICEBOOK_ENTRIES,
    OPPORTUNITIES,
    OPPORTUNITY_LINE_ITEMS,
    TASKS,
)
OBJECTS_BY_NAME = {crm_object.name: crm_object for crm_object in OBJECTS}
RAW_TABLES = {crm_object.table_name: crm_object for crm_object in OBJECTS}
