"""Text corpus preprocessing for language model training: filter, deduplicate, redact, tokenize, pack and shard.

The rest of rowtide does not depend on this package. Its operators take and return DataFrames, and `jobs` applies each
of them to a directory of tables. Documents have the columns `doc_id` and `text`. Operators that pass rows through
preserve all other columns, regardless of name, and overwrite only their documented output columns.
"""
