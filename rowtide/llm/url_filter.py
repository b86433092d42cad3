"""URL allowlists and blocklists, matched with an equi-join regardless of list size.

Each URL is expanded into expressions that combine a host suffix with a path prefix. These are joined to the rules on
the first four bytes of their SHA-256, matches are verified against the full digest, and the longest rule wins.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    translate,
    unhex,
)

from rowtide.llm.columns import salt, unpack_row_struct, pack_row_struct
from rowtide.operators.skew import SaltedJoin

ALLOW, BLOCK = "allow", "block"

# Rule lists up to this size are broadcast. Larger ones are shuffled, with the most frequent expressions salted.
MAX_BROADCAST_BYTES = 32 << 20
_RULE_OVERHEAD_BYTES = 128

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _add_hash_prefix(
    df: DataFrame, expression: Column, digest_col: str, prefix_bytes: int
) -> DataFrame:
    df = df.withColumn(digest_col, unhex(sha2(expression, 256)))
    return df.withColumn("hash_prefix", substring(digest_col, 1, prefix_bytes))


def _parse_rules(rules: DataFrame) -> DataFrame:
    rules = rules.filter(col("verdict").isin(ALLOW, BLOCK))
    host = _lower_ascii(substring_index("rule", "/", 1))
    path = regexp_extract("rule", "(?s)/.*", 0)
    return rules.select(host.alias("host"), path.alias("path"), "verdict").filter(
        "host <> ''"
    )


def _expand_url_expressions(
    urls: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Explode each URL into one row per host `suffix` and path `prefix`, skipping sizes that no rule could match."""
    labels = F.filter(
        lit(label_counts).cast("array<int>"),
        lambda count: count <= size(split("host", r"\.")),
    )
    lengths = F.filter(
        lit(path_lengths).cast("array<int>"), lambda length: length <= F.length("path")
    )
    exploded = urls.withColumn("labels", explode(labels)).withColumn(
        "length", explode(lengths)
    )
    return exploded.selectExpr(
        "*",
        "substring_index(host, '.', -labels) AS suffix",
        "left(path, length) AS prefix",
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add the URL's `host` and `path` and the winning `rule` and `verdict` to `pages`, which has `page_id` and `url`.

    `rules` has a `rule` such as `example.net/en/` and its `verdict`, allow or block; rows without a host or a valid
    verdict are ignored. A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule wins, with ties going to a block and then to the longer host. If no rule matches, `rule` is null and
    the verdict is `default`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased; the path runs from
    there to `?` or `#`. Both are empty for a null URL or one without `://`. Every row gets a verdict, including
    duplicates.
    """
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    join_keys = ["host", "path", "salt"]
    packed = pack_row_struct(
        pages, host=_lower_ascii(host), path=path, salt=salt(pages, "page_id")
    )

    rules = _parse_rules(rules)
    label_counts, path_lengths, rule_bytes = rules.agg(
        collect_set(size(split("host", r"\."))),
        collect_set(F.length("path")),
        F.sum(octet_length("host") + octet_length("path") + _RULE_OVERHEAD_BYTES),
    ).first()
    rules = rules.selectExpr(
        "host || path AS rule", "length(host) AS host_length", "verdict"
    )
    hashed_rules = _add_hash_prefix(rules, col("rule"), "rule_digest", prefix_bytes)
    expanded = _expand_url_expressions(
        packed.select(join_keys), label_counts, path_lengths
    )
    expressions = _add_hash_prefix(
        expanded, concat("suffix", "prefix"), "digest", prefix_bytes
    )

    if (rule_bytes or 0) <= max_broadcast_bytes:
        candidates = expressions.join(broadcast(hashed_rules), "hash_prefix")
    else:
        candidates = SaltedJoin(expressions, "hash_prefix").join(
            expressions, hashed_rules, ", ".join(join_keys), "inner"
        )
    precedence = struct(
        F.length("rule"), col("verdict") == BLOCK, "host_length", "rule", "verdict"
    )
    best_matches = (
        candidates.filter("digest = rule_digest")
        .groupBy(join_keys)
        .agg(F.max(precedence).alias("winner"))
    )
    result_cols = {
        "rule": col("winner.rule"),
        "verdict": coalesce("winner.verdict", lit(default)),
    }
    return unpack_row_struct(
        packed.join(best_matches, join_keys, "left").withColumns(result_cols),
        "host",
        "path",
        "rule",
        "verdict",
    )
