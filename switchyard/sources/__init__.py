"""Sources: landing files, topic records and reference files, as bronze DataFrames."""

from switchyard.sources.landing import (
    land_json,
    land_semistructured,
    landing_lines,
    landing_lines_stream,
    load_reference,
)
from switchyard.sources.topic import land_topic, read_topic_stream, topic_records

__all__ = [
    "land_json",
    "land_semistructured",
    "land_topic",
    "landing_lines",
    "landing_lines_stream",
    "load_reference",
    "read_topic_stream",
    "topic_records",
]
