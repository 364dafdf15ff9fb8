"""Column expressions shared by the parsers and operators."""

from tallyflow.functions.text import (
    blank_to_null,
    digits_mod,
    java_split,
    java_trim,
    parent_path,
)

__all__ = ["blank_to_null", "digits_mod", "java_split", "java_trim", "parent_path"]
