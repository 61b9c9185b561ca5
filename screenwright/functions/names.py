"""File-name parsing.

A landed file is named ``<business>_<product>_<tag>.txt``; the pattern below
is the naming rule of the landing folder (groups: business, product, tag).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Naming rule for landed files: business, product and free tag, ending in .txt.
FILE_NAME_PATTERN = r"^([^_]*)_([^_]*)_(.*)[.]txt$"


def file_name(path: Column) -> Column:
    """The text after the last '/' of a path (the whole path when it has none)."""
    return F.substring_index(path, "/", -1)


def name_matches(name: Column) -> Column:
    return name.rlike(FILE_NAME_PATTERN)


def name_part(name: Column, group: int) -> Column:
    """Group ``group`` of the naming rule, null when the name does not follow it."""
    return F.when(name_matches(name), F.regexp_extract(name, FILE_NAME_PATTERN, group))


def business_of(path: Column) -> Column:
    return name_part(file_name(path), 1)


def product_of(path: Column) -> Column:
    return name_part(file_name(path), 2)
