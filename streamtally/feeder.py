"""Publish text files or events to a message topic from the command line.

    python -m streamtally.feeder lines /data/books --topic-dir /data/topics/textlines
    python -m streamtally.feeder events /data/events.parquet --topic-prefix prod. \\
        --bootstrap-servers broker:9092

``lines`` publishes the stripped lines of text files, blank ones left out;
``events`` renders a Parquet table of events as log lines.  Messages have no
key.  They go to a Kafka topic, acknowledged by all replicas, or to a file
dump, behind the records that are there.  The number of messages is printed.
"""

from __future__ import annotations

import argparse

from streamtally.plans.feeds import feed_events, feed_text_files
from streamtally.session import build_session
from streamtally.sources.files import read_text_files


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="python -m streamtally.feeder")
    p.add_argument("what", choices=["lines", "events"])
    p.add_argument("paths", nargs="+", help="text files and folders of them, or a table of events")
    p.add_argument("--topic", help="default: textlines for lines, loglines for events")
    p.add_argument("--topic-prefix", default="")
    where = p.add_mutually_exclusive_group(required=True)
    where.add_argument("--bootstrap-servers")
    where.add_argument("--topic-dir", help="folder of a file dump")
    args = p.parse_args(argv)
    spark = build_session("streamtally-feeder")
    topic = args.topic_prefix + (args.topic or {"lines": "textlines", "events": "loglines"}[args.what])
    if args.what == "lines":
        published = feed_text_files(read_text_files(spark, args.paths), args.topic_dir, topic, args.bootstrap_servers)
    else:
        published = feed_events(spark.read.parquet(*args.paths), args.topic_dir, topic, args.bootstrap_servers)
    print(f"{published} messages published to {topic}")
    return published


if __name__ == "__main__":
    main()
