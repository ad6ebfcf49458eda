"""Recipient directory and delivery outbox.

The directory pairs every store branch name and every employee code with a
messaging phone; the outbox holds one message per recipient with a JSON
payload for the messaging service, and tells whether a card exists for the
recipient's key so that a sender can skip dead links.  Sending itself is
left to the messaging client.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from storepulse.functions.text import card_key_for_store, phone_text


def recipient_directory(store_master: DataFrame, employees: DataFrame,
                        fallback_phone: str | None = None) -> DataFrame:
    """One phone per recipient key: (card_key, kind, phone).

    ``employees`` is the employee master (one row per code, see
    :func:`storepulse.operators.masters.employee_master`).  A store key
    shared by several master rows takes the phone of the latest row; an
    employee key equal to a store key replaces it.
    """
    fallback = F.lit(fallback_phone).cast("string")
    stores = store_master.select(
        card_key_for_store(F.col("branch"), F.col("storecode")).alias("card_key"),
        F.lit("store").alias("kind"),
        F.coalesce(phone_text(F.col("phonenumber")), fallback).alias("phone"),
        F.struct(F.lit(0).alias("priority"), F.col("row_seq").alias("seq")).alias("rank"))
    emps = employees.select(
        F.col("empcode").cast("string").alias("card_key"), F.lit("employee").alias("kind"),
        F.coalesce(F.col("latest_wtspnumber"), fallback).alias("phone"),
        F.struct(F.lit(1).alias("priority"), F.lit(0).cast("long").alias("seq")).alias("rank"))
    both = stores.unionByName(emps)
    picked = both.groupBy("card_key").agg(
        F.max_by(F.struct("kind", "phone"), F.col("rank")).alias("r"))
    return picked.select("card_key", "r.kind", "r.phone")


def message_payload(card_key, phone, campaign: str, base_url: str, ext: str):
    """The JSON message of one recipient; NULL phones stay JSON null."""
    file_name = F.concat(card_key, F.lit(ext))
    body = F.struct(
        F.lit(campaign).alias("campaignName"), phone.alias("destination"), phone.alias("userName"),
        F.struct(F.concat(F.lit(base_url + "/"), file_name).alias("url"),
                 file_name.alias("filename")).alias("media"))
    return F.to_json(body, {"ignoreNullFields": "false"})


def undelivered_cards(directory: DataFrame, store_keys: DataFrame, employee_keys: DataFrame) -> DataFrame:
    """Cards that reach nobody: (card_key, kind, store, reason).

    ``no_recipient`` when the directory has no such key of that kind,
    ``no_phone`` when its recipient has no phone.
    """
    cards = (store_keys.select("card_key", F.lit("store").alias("kind"), "store")
             .unionByName(employee_keys.select("card_key", F.lit("employee").alias("kind"), "store")))
    listed = directory.select("card_key", "kind", "phone", F.lit(True).alias("listed"))
    return cards.join(listed, ["card_key", "kind"], "left").where(F.col("phone").isNull()).select(
        "card_key", "kind", "store", F.when(F.col("listed"), "no_phone").otherwise("no_recipient").alias("reason"))


def delivery_outbox(directory: DataFrame, store_keys: DataFrame, employee_keys: DataFrame,
                    campaign: str, base_url: str, ext: str = ".png") -> DataFrame:
    """One message row per recipient: (card_key, kind, phone, has_card, payload)."""
    cards = (store_keys.select("card_key", F.lit("store").alias("kind"))
             .unionByName(employee_keys.select("card_key", F.lit("employee").alias("kind")))
             .withColumn("has_card", F.lit(True)))
    joined = directory.join(cards, ["card_key", "kind"], "left")
    return joined.select(
        "card_key", "kind", "phone", F.coalesce(F.col("has_card"), F.lit(False)).alias("has_card"),
        message_payload(F.col("card_key"), F.col("phone"), campaign, base_url, ext).alias("payload"))
