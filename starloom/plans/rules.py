"""Configuration options for a load."""

from dataclasses import dataclass
from enum import StrEnum

from starloom.operators.keys import KeyGenerator, interleaved_keys


class ConflictPolicy(StrEnum):
    """How to handle conflicting records for the same dimension member within a batch."""

    KEEP_ALL = "keep_all"
    PICK_ONE = "pick_one"
    FAIL = "fail"


class BatchRejectedError(ValueError):
    """Raised when a batch violates an enforced load rule. Nothing from the step is committed."""


@dataclass(frozen=True)
class LoadRules:
    """Options that control how a load handles invalid or ambiguous data.

    on_conflict: by default all variants become current, and the member's sales are quarantined as
        conflicting. `PICK_ONE` keeps only the most frequent variant.
    null_safe: match existing cities with a null postal code, instead of reinserting them on every load.
    strict: fail the fact step on an unparseable value or a conflicting row id, instead of quarantining it.
    new_keys: the surrogate key generator for new versions; see `starloom.operators.keys`.
    lines_per_record: the maximum number of lines per record. Above 1, quoted fields may contain line breaks.
    skip_hidden: treat staged names starting with a dot or an underscore as incomplete uploads, and list
        them without loading them.
    """

    on_conflict: ConflictPolicy = ConflictPolicy.KEEP_ALL
    null_safe: bool = False
    strict: bool = False
    new_keys: KeyGenerator = interleaved_keys
    lines_per_record: int = 1
    skip_hidden: bool = False


DEFAULT_RULES = LoadRules()
