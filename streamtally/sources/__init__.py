"""Readers for message topics, text files and stored tables."""

from streamtally.sources.topics import (
    TOPIC_SCHEMA,
    read_kafka,
    read_topic_dump,
    stream_kafka,
    stream_topic_dump,
)
from streamtally.sources.tables import read_table, table_path
from streamtally.sources.files import read_text_files, stream_text_lines

__all__ = [
    "TOPIC_SCHEMA", "read_kafka", "read_topic_dump", "stream_kafka", "stream_topic_dump",
    "read_table", "table_path", "read_text_files", "stream_text_lines",
]
