"""What the text of each warehouse column is searched as when a free-text input is looked up.

Columns that aren't listed are never searched. A match counts by its role, as scored in ``resolve.ROLE_BONUS``.
"""

from __future__ import annotations

_PERSON = {"first_name": "personName", "last_name": "personName", "email": "email"}
_LEAD = {"lead_id": "id", **_PERSON, "company": "accountName", "converted_opp_id": "id", "converted_account_id": "accountId"}
_ACCOUNT = {"account_id": "accountId", "account_name": "accountName"}
_DEAL = {"opp_id": "id", "opp_name": "opportunityName", **_ACCOUNT}

SEARCH_ROLES: dict[str, dict[str, str]] = {
    "dim_accounts": {"account_id": "accountId", "name": "accountName"},
    "fct_opportunities": {**_DEAL, "attributed_lead_id": "id"},
    "fct_calls": _DEAL,
    "fct_funnel": {**_LEAD, "email_clicks": "email"},
    "fct_product_usage": _ACCOUNT,
    "stg_accounts": {"account_id": "accountId", "name": "accountName"},
    "stg_opportunities": {"opp_id": "id", "account_id": "accountId"},
    "stg_stage_history": {"opp_id": "id"},
    "stg_contacts": {"contact_id": "id", "account_id": "accountId", **_PERSON},
    "stg_contact_roles": {"contact_role_id": "id", "contact_id": "id", "opp_id": "id"},
    "stg_leads": _LEAD,
    "stg_calls": {"opp_id": "id"},
    "stg_lead_activities": {"lead_id": "id"},
    "stg_product_users": {"account_id": "accountId", "email": "email"},
    "stg_product_events": {"account_id": "accountId"},
}


def search_role(table: str, column: str) -> str | None:
    """The search role of a column, or null if it isn't searched."""
    return SEARCH_ROLES.get(table, {}).get(column)
