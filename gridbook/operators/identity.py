"""Order customers that are one party: groups linked by shared numbers and e-mail addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.functions.components import connected_components
from gridbook.session import stored

IDENTIFIERS = ("cust_id", "cust_num", "personal_tax_num", "business_tax_num")


def customer_identity_groups(ord_customers: DataFrame, ord_contacts: DataFrame) -> DataFrame:
    """The group (its lowest ord_cust_id), group size and number of master customers of every order customer.

    Customers that share an identifier or a contact's e-mail address match, and matches carry on through chains of any length.
    Text compares without outer spaces and case; blank values match nothing.  Each value links its customers to
    the lowest of them, so a value on very many rows gives one link a row and never all pairs.
    """
    value = lambda c: F.lower(F.trim(F.col(c).cast("string")))
    own = ord_customers.select("ord_cust_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("kind"), value(c).alias("value")) for c in IDENTIFIERS])).alias("id"))
    emails = ord_contacts.join(ord_customers.select("ord_cust_id"), "ord_cust_id", "left_semi").select("ord_cust_id", F.explode(F.array(*[
        F.struct(F.lit("email").alias("kind"), value(c).alias("value")) for c in ("email1", "email2")])).alias("id"))
    held = stored(own.unionByName(emails).select("ord_cust_id", "id.*").where(F.col("value") != "").distinct(), "identifiers")
    lowest = held.groupBy("kind", "value").agg(F.min("ord_cust_id").alias("lowest"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    links = held.join(lowest, ["kind", "value"]).select(F.col("ord_cust_id").alias("a"), F.col("lowest").alias("b"))
    found = connected_components(links).withColumnRenamed("node", "ord_cust_id")
    grouped = ord_customers.select("ord_cust_id", "cust_id").join(found, "ord_cust_id", "left").select(
        "ord_cust_id", "cust_id", F.coalesce("component", "ord_cust_id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"), F.count_distinct("cust_id").alias("master_count"))
    return grouped.join(sizes, "group_id").select("ord_cust_id", "group_id", "group_size", "master_count")
