"""Change-tracking settings for the account and contact history tables."""

from datetime import datetime

ACCOUNT_TRACKED_COLUMNS = ("industry", "account_type", "billing_state")
CONTACT_CHECK_COLUMNS = ("account_id", "email", "title", "department")

# Sentinel valid_to for current contact versions, for tools that cannot filter on null.
FAR_FUTURE = datetime(2099, 12, 31)
