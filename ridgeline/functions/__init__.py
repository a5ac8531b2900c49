"""Column expressions shared by the jobs."""

from ridgeline.functions.columns import (
    blank_to_null,
    typed_select,
    digits_after,
    extract_or_null,
    is_all_digits,
    norm,
    numeric_key,
    strict_concat,
    try_cast,
    yn,
)

__all__ = [
    "blank_to_null",
    "typed_select",
    "digits_after",
    "extract_or_null",
    "is_all_digits",
    "norm",
    "numeric_key",
    "strict_concat",
    "try_cast",
    "yn",
]
