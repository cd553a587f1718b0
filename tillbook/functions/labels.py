"""Normalization of the product labels printed by tills."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only spaces. Tabs and line breaks are not blank."""
    return text.isNull() | (F.trim(text) == "")


def product_name(label: Column) -> Column:
    """Trim and lowercase a label for comparison across tills. Blank labels become null."""
    return F.when(~is_blank(label), F.lower(F.trim(label)))
