"""Readers and writers: declared-schema table loads, workbooks, publishing."""

from tallyspark.sources.tables import (
    load_catalogue,
    load_city_regions,
    load_feed,
    load_sources,
    normalize_header,
    read_declared,
)

__all__ = [
    "load_catalogue",
    "load_city_regions",
    "load_feed",
    "load_sources",
    "normalize_header",
    "read_declared",
]
