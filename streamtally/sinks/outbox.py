"""Notification outboxes of the failed-login job.

Every update on the alert route becomes an alert row with its message, and
every update on the e-mail route an e-mail row with sender, recipient,
subject and body.  Rows are identified by (key, time_window, count), so a
replayed micro-batch appends rows that readers and the delivery step
recognise as already present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.messages import (
    DEFAULT_CHANNEL, DEFAULT_RECIPIENT, EMAIL_SENDER, alert_text, email_body, email_subject,
)
from streamtally.sources.tables import read_stored

NOTIFICATION_KEY = ["key", "time_window", "count"]
OUTBOXES = {
    "updates": "key string, time_window long, count long, route string, batch_id long",
    "alerts": "key string, time_window long, count long, message string, batch_id long",
    "emails": "key string, time_window long, count long, sender string, recipient string, subject string,"
              " body string, batch_id long",
}


def alert_rows(updates: DataFrame, channel: str = DEFAULT_CHANNEL) -> DataFrame:
    """Alert outbox rows for the updates routed to ``alert``."""
    return (updates.where(F.col("route") == F.lit("alert"))
            .select("key", "time_window", "count",
                    alert_text(F.col("key"), F.col("count"), channel).alias("message")))


def email_rows(updates: DataFrame, recipient: str = DEFAULT_RECIPIENT) -> DataFrame:
    """E-mail outbox rows for the updates routed to ``email``."""
    return (updates.where(F.col("route") == F.lit("email"))
            .select("key", "time_window", "count",
                    F.lit(EMAIL_SENDER).alias("sender"), F.lit(recipient).alias("recipient"),
                    email_subject(F.col("count")).alias("subject"),
                    email_body(F.col("key"), F.col("count")).alias("body")))


def append_outboxes(updates: DataFrame, batch_id: int, out_dir: str,
                    channel: str = DEFAULT_CHANNEL, recipient: str = DEFAULT_RECIPIENT) -> None:
    """Append a micro-batch of routed updates to the update log and both outboxes.

    The batch is persisted once so the three writes do not recompute it.
    """
    updates = updates.withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
    try:
        updates.write.mode("append").partitionBy("batch_id").parquet(f"{out_dir}/updates")
        (alert_rows(updates, channel).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy("batch_id").parquet(f"{out_dir}/alerts"))
        (email_rows(updates, recipient).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy("batch_id").parquet(f"{out_dir}/emails"))
    finally:
        updates.unpersist()


def read_outbox(spark, out_dir: str, name: str, batch_id: int | None = None) -> DataFrame:
    """An outbox (``updates``, ``alerts`` or ``emails``), or what one
    micro-batch added to it, with replayed rows once."""
    if batch_id is None:
        rows = read_stored(spark, f"{out_dir}/{name}", OUTBOXES[name])
    else:
        own = OUTBOXES[name].removesuffix(", batch_id long")
        rows = read_stored(spark, f"{out_dir}/{name}/batch_id={batch_id}", own).withColumn("batch_id", F.lit(batch_id))
    return rows.dropDuplicates(NOTIFICATION_KEY)
