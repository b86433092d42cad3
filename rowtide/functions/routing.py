"""Expressions for routing a change event: its operation, source table, topic partition and staging table."""

from rowtide.functions.sql import case_when, literal
from rowtide.model import OP_NAMES, STAGING_LAYER, Feed


def op_name(op_code: str, deleted_flag: str = "NULL") -> str:
    """Map a case-sensitive `op_code` to its operation name.

    A null code with `deleted_flag` set to "true" maps to DELETE. Any other unrecognized code defaults to INSERT.
    """
    default_op = (
        f"IF({op_code} IS NULL AND {deleted_flag} = 'true', 'DELETE', 'INSERT')"
    )
    return case_when(
        op_code, {code: literal(name) for code, name in OP_NAMES.items()}, default_op
    )


def topic_to_table(topic: str, feed: Feed) -> str:
    """Map `topic` to its source table, or null if the topic is not in the feed."""
    return case_when(
        topic, {feed.topic(spec): literal(spec.name) for spec in feed.tables}
    )


def staging_table_name(topic_or_table: str) -> str:
    """Build the staging table name from the upper-cased last dot-separated segment of a topic or source table."""
    return (
        f"concat('{STAGING_LAYER}.', upper(substring_index({topic_or_table}, '.', -1)))"
    )


def partition_for_key(key: str, num_partitions: int) -> str:
    """Hash `key` to a topic partition. Partitioning by key alone keeps each row's changes in order."""
    return f"int(pmod(xxhash64({key}), {num_partitions}))"
