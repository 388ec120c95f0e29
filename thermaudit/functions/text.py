"""String columns: equipment names and paths, name normalisation, sticker text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PATH_SEPARATOR = " > "

# Equipment whose type name contains this word (case-sensitive) is a motor; all
# other equipment, NULL types included, is a panel.
MOTOR_WORD = "двигатель"
MOTOR, PANEL = "MOTOR", "PANEL"


def first_digit_run(text: Column) -> Column:
    """The first run of ASCII digits 0-9 in `text`, NULL when there is none."""
    return F.regexp_substr(text, F.lit("[0-9]+"))


def full_equipment_name(facility: Column, path: Column) -> Column:
    """facility > path; NULL if either part is NULL."""
    return F.concat(facility, F.lit(PATH_SEPARATOR), path)


def equipment_class(type_name: Column) -> Column:
    """'MOTOR' when the type name contains the motor word, else 'PANEL'."""
    return F.when(type_name.contains(MOTOR_WORD), F.lit(MOTOR)).otherwise(F.lit(PANEL))


def folder_name(path: Column, name: Column) -> Column:
    """The folder of an equipment node: its path without ' > name', with ' >' shown as ' -'.

    Every occurrence of ' > name' is removed, prefixes of longer segments included,
    exactly as a literal replace does; NULL when the path or the name is NULL.
    """
    trimmed = F.replace(path, F.concat(F.lit(PATH_SEPARATOR), name), F.lit(""))
    return F.replace(trimmed, F.lit(" >"), F.lit(" -"))


def path_segments(full_name: Column) -> Column:
    """The hierarchy levels of a ' > '-joined name, in order; NULL for NULL."""
    return F.split(full_name, F.lit(" > "))


# White space for name normalisation: ASCII white space and Unicode separators.
WHITE_SPACE_RUN = r"[\s\p{Z}]+"


def normalized_name(text: Column) -> Column:
    """White-space runs made one space, ends trimmed, Unicode lower-cased."""
    return F.lower(F.trim(F.regexp_replace(text, WHITE_SPACE_RUN, " ")))


def truthy_number(c: Column) -> Column:
    """True when a number is present and not zero, as a template's truth test reads it."""
    return F.coalesce(c != 0, F.lit(False))


def truthy_text(c: Column) -> Column:
    """True when a text is present and not empty."""
    return F.coalesce(c != F.lit(""), F.lit(False))
