"""Column expressions shared by the crash analyses (all built-in Spark functions)."""

from crashlens.functions.predicates import (
    damage_above,
    is_integer_text,
    is_placeholder,
    known_value,
    licensed_class,
    licence_type_in,
    strictly_licensed_class,
)

__all__ = [
    "damage_above",
    "is_integer_text",
    "is_placeholder",
    "known_value",
    "licensed_class",
    "licence_type_in",
    "strictly_licensed_class",
]
