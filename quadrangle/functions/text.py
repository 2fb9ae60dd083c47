"""String predicates and cleaning helpers. Whitespace and case are preserved unless documented otherwise."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    lpad,
    replace,
    try_element_at,
    when,
)

CPF_DIGITS = 11
CPF_PUNCTUATION = ".- "


def is_filled(text: Column) -> Column:
    """Return true if the string is neither null nor empty."""
    return text.isNotNull() & (text != "")


def not_blank(text: Column) -> Column:
    """Return false only for the empty string. Null and whitespace-only values return true."""
    return ~text.eqNullSafe("")


def key_to_string(key: Column) -> Column:
    """Cast a join key to a decimal string, for systems that store it as text. Nulls are preserved."""
    return key.cast("string")


def key_from_string(text: Column) -> Column:
    """Parse a canonical decimal string as a long. Return null for other formats, such as ``0101`` or ``101.0``."""
    parsed_key = text.try_cast("long")
    return when(key_to_string(parsed_key) == text, parsed_key)


def recode_values(text: Column, mapping: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``mapping``, leaving all others unchanged."""
    if not mapping:
        return text
    replacements = create_map(*map(lit, chain.from_iterable(mapping.items())))
    return coalesce(try_element_at(replacements, text), text)


def clean_cpf(text: Column) -> Column:
    """Normalize a taxpayer id (CPF) to 11 digits. Return null for malformed input or the all-zero placeholder."""
    digits = reduce(replace, map(lit, CPF_PUNCTUATION), text)
    return when(
        digits.rlike(rf"\A(?!0+\z)[0-9]{{1,{CPF_DIGITS}}}\z"),
        lpad(digits, CPF_DIGITS, "0"),
    )
