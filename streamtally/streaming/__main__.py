"""Run a streaming job from the command line.

    python -m streamtally.streaming tokenizer --topic-prefix P --source-dir DIR \\
        --words-dir OUT --checkpoint CK
    python -m streamtally.streaming word-count --bootstrap-servers HOST:9092 \\
        --topic-prefix P --updates-dir OUT --checkpoint CK --window "10 seconds"
    python -m streamtally.streaming text-word-count ...
    python -m streamtally.streaming failed-logins --out-dir OUT --checkpoint CK \\
        --needle "login failed" --window-ms 10000 --alert-above 1 --email-above 0 --notify

    python -m streamtally.streaming text-feed --source-dir INBOX --topic-dir LINES --checkpoint CK

``text-feed`` publishes the lines of text files as they appear in an inbox; the
tokenizer can read them with ``--source-dir LINES --no-dedupe``.

Input of the other jobs is a Kafka topic (``--bootstrap-servers``; topic ``<prefix><name>``) or
a folder of topic-dump Parquet files (``--source-dir``).  ``--resume-offsets``
points at a consumer-offsets table and ``--group`` names the group, so a
first run on Kafka starts at the group's committed positions; once the
checkpoint exists, it decides where the job continues.  ``--once`` drains
the available input and stops.
"""

from __future__ import annotations

import argparse
import logging
import os

from streamtally.session import build_session
from streamtally.sinks.delivery import smtp_channel
from streamtally.sources.files import stream_text_files
from streamtally.sources.topics import stream_kafka, stream_topic_dump
from streamtally.streaming import jobs

TOPIC_OF = {"tokenizer": "textlines", "word-count": "words", "text-word-count": "textlines",
            "failed-logins": "loglines", "text-feed": "textlines"}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m streamtally.streaming")
    p.add_argument("job", choices=sorted(TOPIC_OF))
    p.add_argument("--topic-prefix", default="")
    p.add_argument("--bootstrap-servers")
    p.add_argument("--source-dir")
    p.add_argument("--file-glob")
    p.add_argument("--max-files-per-trigger", type=int)
    p.add_argument("--max-offsets-per-trigger", type=int)
    p.add_argument("--resume-offsets", help="consumer-offsets Parquet table")
    p.add_argument("--group", help="consumer group whose commits to resume from")
    p.add_argument("--partitions", type=int, default=0,
                   help="partitions of the topic; those without a commit are read from their start")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--words-dir", help="tokenizer output as a word topic dump; "
                                       "without it, words go to the Kafka topic <prefix>words")
    p.add_argument("--topic-dir", help="text-feed output as a text-line topic dump")
    p.add_argument("--no-dedupe", action="store_true",
                   help="the dump was written by these jobs and holds no record twice")
    p.add_argument("--totals-dir", help="totals from which word-count starts after its checkpoint is lost")
    p.add_argument("--updates-dir", help="word-count update log")
    p.add_argument("--out-dir", help="failed-login updates and outboxes")
    p.add_argument("--window", default="10 seconds")
    p.add_argument("--window-ms", type=int, default=10_000)
    p.add_argument("--late-after", help="watermark delay; omit to never drop late records")
    p.add_argument("--processing-time", action="store_true",
                   help="window records by the consumer's clock, not their own timestamp")
    p.add_argument("--needle", default="login failed")
    p.add_argument("--alert-above", type=int, default=1)
    p.add_argument("--email-above", type=int, default=0)
    p.add_argument("--channel", default="on-call")
    p.add_argument("--recipient", default="security@example.com")
    p.add_argument("--notify", action="store_true",
                   help="deliver failed-login notifications while the job runs")
    p.add_argument("--smtp-host", help="mail server; without it, e-mail texts go to the log")
    p.add_argument("--smtp-port", type=int, default=587)
    p.add_argument("--smtp-user", help="its password is read from SMTP_PASSWORD")
    p.add_argument("--trigger", default="1 second", help="processing-time trigger interval")
    p.add_argument("--once", action="store_true", help="drain available input, then stop")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session(f"streamtally-{args.job}")
    topic = f"{args.topic_prefix}{TOPIC_OF[args.job]}"
    trigger = {"availableNow": True} if args.once else {"processingTime": args.trigger}
    if args.job == "text-feed":
        files = stream_text_files(spark, args.source_dir, args.max_files_per_trigger)
        jobs.start_text_feed(files, args.topic_dir, args.checkpoint, topic, trigger).awaitTermination()
        return
    if args.bootstrap_servers:
        starting = "earliest"
        if args.resume_offsets and args.group:
            from streamtally.operators.offsets import committed_positions, starting_offsets_json
            positions = committed_positions(spark.read.parquet(args.resume_offsets), args.group, topic)
            starting = starting_offsets_json(positions, topic, args.partitions)
        opts = {}
        if args.max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(args.max_offsets_per_trigger)
        source = stream_kafka(spark, args.bootstrap_servers, topic, starting, opts)
        dedupe = False
    else:
        source = stream_topic_dump(spark, args.source_dir, args.file_glob, args.max_files_per_trigger)
        dedupe = not args.no_dedupe
    prefix = args.topic_prefix
    if args.job == "tokenizer":
        to_kafka = args.bootstrap_servers if not args.words_dir else None
        q = jobs.start_tokenizer(source, args.words_dir, args.checkpoint, prefix, trigger, dedupe,
                                 to_kafka, args.late_after)
    elif args.job == "word-count":
        q = jobs.start_word_count(source, args.updates_dir, args.checkpoint, prefix, args.window,
                                  args.late_after, trigger, dedupe, args.processing_time, args.totals_dir)
    elif args.job == "text-word-count":
        q = jobs.start_text_word_count(source, args.updates_dir, args.checkpoint, prefix,
                                       args.window, args.late_after, trigger, dedupe,
                                       args.processing_time)
    else:
        mail = (smtp_channel(args.smtp_host, args.smtp_port, args.smtp_user, os.environ.get("SMTP_PASSWORD"))
                if args.smtp_host else None)
        q = jobs.start_failed_logins(source, args.out_dir, args.checkpoint, prefix, args.needle,
                                     args.window_ms, args.alert_above, args.email_above,
                                     args.channel, args.recipient, trigger, dedupe,
                                     args.processing_time, args.late_after, args.notify, mail)
    q.awaitTermination()


if __name__ == "__main__":
    main()
