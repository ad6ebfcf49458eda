"""Sending card messages once: a record of what was sent, and what a run still has to send.

A card is due when its recipient has a phone.  It is sent unless the last
message for that date and card went to the same phone with the same figures.
Each run's messages, with their payload, are added to the record and
published by one marker; a messaging client sends published runs only.  So a run
that stops has sent nothing and can be repeated, and a run repeated after
its marker finds nothing left to send.  The record is only ever added to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from storepulse.config import ReportParams
from storepulse.operators import cards
from storepulse.plans.daily_run import both_scorecards, outbox_for
from storepulse.sources.snapshots import SnapshotStore
from storepulse.sources.warehouse import Warehouse

KIND = "card_messages"
COLUMNS = "card_key string, kind string, phone string, card string, payload string, reason string"


def card_digests(store_scorecard: DataFrame, employee_scorecard: DataFrame) -> DataFrame:
    """A digest of the scorecard row behind each card: (card_key, kind, card)."""
    def digests(rows: DataFrame, kind: str) -> DataFrame:
        row = F.to_json(F.struct(*[c for c in rows.columns if c != "card_key"]), {"ignoreNullFields": "false"})
        return rows.select("card_key", F.lit(kind).alias("kind"), F.sha2(row, 256).alias("card"))

    return digests(cards.store_card_rows(store_scorecard), "store").unionByName(
        digests(cards.employee_card_rows(employee_scorecard), "employee"))


def unsent_messages(outbox: DataFrame, digests: DataFrame, record: DataFrame) -> DataFrame:
    """Messages that are due and new or changed since the record's latest for their card.

    ``record`` holds earlier messages of the same date with the ``run`` that sent
    each; run ids sort by time.
    """
    due = outbox.where("has_card AND phone IS NOT NULL").join(digests, ["card_key", "kind"])
    last = record.groupBy("card_key", "kind").agg(
        F.max_by(F.struct("phone", "card"), "run").alias("last"))
    return (due.join(last, ["card_key", "kind"], "left")
            .where("last IS NULL OR last.phone <> phone OR last.card <> card")
            .select("card_key", "kind", "phone", "card", "payload",
                    F.when(F.col("last").isNull(), "first").otherwise("changed").alias("reason")))


def send_card_messages(wh: Warehouse, params: ReportParams, store: SnapshotStore) -> DataFrame:
    """Records the messages that are still to be sent for a report date, and returns them."""
    scorecards = both_scorecards(wh, params)
    record = store.read_record(KIND, params.report_date, COLUMNS)
    messages = unsent_messages(outbox_for(wh, *scorecards, params), card_digests(*scorecards), record)
    return store.publish(KIND, messages, params.report_date, adds=True)
