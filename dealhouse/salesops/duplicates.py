"""Identify duplicate contacts and leads by matching on email and phone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.columns import alias_expressions
from dealhouse.functions.text import ascii_lower, extract_digits
from dealhouse.operators.components import connected_components
from dealhouse.operators.skew import join_skew_aware
from dealhouse.sources.scratch import materialize

MIN_PHONE_DIGITS = 7

# An email or phone shared by more records than this is treated as a placeholder or switchboard number and ignored.
MAX_RECORDS_PER_MATCH_KEY = 20


def cluster_duplicate_people(
    contacts: DataFrame,
    leads: DataFrame,
    max_records_per_key: int = MAX_RECORDS_PER_MATCH_KEY,
) -> DataFrame:
    """Return each contact and lead with its ``group_id`` (the minimum ID in its cluster) and ``group_size``.

    Records that share an email or phone belong to the same cluster. Matching is transitive.
    """
    people = union_contacts_and_leads(contacts, leads, "email", "phone")
    components = materialize(
        find_person_components(extract_match_keys(people, max_records_per_key)),
        "people",
    )
    clusters = components.groupBy("component").agg(
        *alias_expressions(group_id="min(node.id)", group_size="count(*)")
    )
    return people.join(
        join_skew_aware(components, clusters, "component", "node"), "node", "left"
    ).selectExpr(
        "node.type AS record_type",
        "node.id AS record_id",
        "coalesce(group_id, node.id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def union_contacts_and_leads(
    contacts: DataFrame, leads: DataFrame, *columns: str
) -> DataFrame:
    """Union contacts and leads, selecting ``columns`` and a ``node`` struct of each record's ``id`` and ``type``."""
    contact_nodes = contacts.selectExpr(
        "struct(contact_id AS id, 'contact' AS type) AS node", *columns
    )
    return contact_nodes.unionByName(
        leads.selectExpr("struct(lead_id AS id, 'lead' AS type) AS node", *columns)
    )


def extract_match_keys(people: DataFrame, max_records_per_key: int) -> DataFrame:
    """Return one row per ``node`` and valid match key, excluding keys shared by too many records.

    ``hub`` is the minimum node that shares the key, and ``is_email`` distinguishes email keys from phone keys.
    """
    email = ascii_lower("trim(email)")
    phone = extract_digits("phone")
    # Email keys contain an @ and phone keys contain only digits, so they never collide.
    keys = F.array(
        F.when(email.contains("@"), email),
        F.when(F.length(phone) >= MIN_PHONE_DIGITS, phone),
    )
    node_keys = people.select("node", F.explode(keys).alias("key")).filter(
        "key IS NOT NULL"
    )
    hubs = (
        node_keys.groupBy("key")
        .agg(*alias_expressions(hub="min(node)", holders="count(*)"))
        .filter(f"holders <= {max_records_per_key}")
    )
    return join_skew_aware(node_keys, hubs, "key", "node", "inner").select(
        "node", "hub", *alias_expressions(is_email="contains(key, '@')")
    )


def find_person_components(keys: DataFrame) -> DataFrame:
    """Find the connected ``component`` of each ``node`` that shares a match key.

    Linking each node to its key's hub avoids generating all pairwise edges.
    """
    return connected_components(keys.select("node", "hub"))
