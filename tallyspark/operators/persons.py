"""Customers who hold several customer numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import WHITESPACE_CLASS, strip_whitespace
from tallyspark.operators.components import connected_components
from tallyspark.operators.customers import identified
from tallyspark.session import stored


def email_key(name: str = "email") -> Column:
    """An e-mail address as it is compared; NULL if it has no '@'."""
    address = F.lower(strip_whitespace(F.col(name)))
    return F.when(F.contains(address, F.lit("@")), address)


def _phone_key() -> Column:
    """Digits of a phone number with the name; NULL if either is missing."""
    digits = F.regexp_replace("phone", "[^0-9]", "")
    name = F.regexp_replace(strip_whitespace(F.lower("customer_name")), f"{WHITESPACE_CLASS}+", " ")
    return F.when((digits != "") & (name != ""), F.concat_ws(" ", digits, name))


def resolve_customers(records: DataFrame) -> DataFrame:
    """The person behind every customer number, named by their smallest number.

    Two numbers belong together if they share an e-mail address, or a phone number
    and a name, directly or through further numbers.  All numbers of one address or
    phone are tied to the smallest of them, so a contact that thousands share gives
    thousands of links, not millions.

    ``records`` has ``customer_id, customer_name, email, phone``; no contact detail is
    returned."""
    known = identified(records.where("customer_id IS NOT NULL"))
    contacts = stored(
        known.select(
            "customer_id", F.posexplode(F.array(email_key(), _phone_key())).alias("kind", "contact")
        ).distinct(),
        "customer-contacts",
    )
    smallest = contacts.where("contact IS NOT NULL").groupBy("kind", "contact").agg(F.min("customer_id").alias("b"))
    links = contacts.join(smallest, ["kind", "contact"]).select(F.col("customer_id").alias("a"), "b")
    persons = connected_components(links)
    found = (
        contacts.select("customer_id")
        .distinct()
        .join(persons, F.col("customer_id") == F.col("id"), "left")
        .select("customer_id", F.coalesce("component", "customer_id").alias("person_id"))
    )
    sizes = found.groupBy("person_id").agg(F.count("*").alias("person_ids"))
    return found.join(sizes, "person_id").select("customer_id", "person_id", "person_ids")
