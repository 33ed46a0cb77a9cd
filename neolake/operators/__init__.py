"""Reusable DataFrame operators for the jobs. Each stays parallel under heavy key skew."""

from neolake.operators.as_of import as_of_join
from neolake.operators.joins import (
    WHOLE_KEY,
    join_on,
    key_bytes,
    lookup,
    mark_stored,
    narrow_to,
    new_rows,
    repeated_rows,
    summarize_keys,
    unseen_first_copies,
    unseen_groups,
    whole_key,
)
from neolake.operators.merging import merge
from neolake.operators.pick import (
    first_per_key,
    leading_rows,
    newest_per_key,
    table_order,
)
from neolake.operators.running import with_preceding

__all__ = [
    "WHOLE_KEY",
    "as_of_join",
    "first_per_key",
    "join_on",
    "key_bytes",
    "leading_rows",
    "lookup",
    "mark_stored",
    "merge",
    "narrow_to",
    "new_rows",
    "newest_per_key",
    "repeated_rows",
    "summarize_keys",
    "table_order",
    "unseen_first_copies",
    "unseen_groups",
    "whole_key",
    "with_preceding",
]
