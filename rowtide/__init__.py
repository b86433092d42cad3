"""Change-data-capture processing and claims analytics on Apache Spark."""

from rowtide.model import (
    CLAIMS,
    FEED,
    LEGACY,
    MEMBERS,
    PROVIDERS,
    STANDARD,
    Feed,
    Field,
    Rules,
    TableSpec,
)

__all__ = [
    "CLAIMS",
    "FEED",
    "LEGACY",
    "MEMBERS",
    "PROVIDERS",
    "STANDARD",
    "Feed",
    "Field",
    "Rules",
    "TableSpec",
]
