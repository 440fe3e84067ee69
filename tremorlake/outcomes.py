"""Statuses, write operations and the per-dataset outcome of a run."""

from typing import NamedTuple

# Only `ok` means data was written. An `empty` or `failed` dataset leaves its table and cursor unchanged.
OK, EMPTY, FAILED = "ok", "empty", "failed"

# Write operations.
CREATE = "create"
OVERWRITE = "overwrite"
REPLACE_PARTITIONS = "replace_partitions"
APPEND = "append"
DELETE_INSERT = "delete_insert"
MERGE = "merge"
REWRITE = "rewrite"
COMPACT = "compact"
REPAIR = "repair"
DEDUPLICATE = "deduplicate"

OUTCOME_SCHEMA = "entity string, run_at bigint, operation string, status string, row_count bigint, last_value bigint"


class Outcome(NamedTuple):
    """The result of one run for one dataset. `row_count` counts rows written; `last_value` is the saved cursor."""

    entity: str
    run_at: int
    operation: str
    status: str
    row_count: int = 0
    last_value: int | None = None
