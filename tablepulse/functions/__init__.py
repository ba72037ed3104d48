"""Type-dispatched cell expressions shared by every operator."""

from tablepulse.functions.cells import (
    as_double,
    grouping_form,
    is_compat_numeric,
    is_numeric,
    is_orderable,
    kind,
    missing,
    order_form,
    text_form,
    text_length,
    value_key,
)

__all__ = [
    "as_double",
    "grouping_form",
    "is_compat_numeric",
    "is_numeric",
    "is_orderable",
    "kind",
    "missing",
    "order_form",
    "text_form",
    "text_length",
    "value_key",
]
