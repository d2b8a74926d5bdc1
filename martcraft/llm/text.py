"""Text expressions shared by the corpus operators, all evaluated inside Spark."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space that separates words and pads lines: tab to carriage return, and space.
WHITE_SPACE = "\t\n\x0b\x0c\r "


def filled(text: Column) -> Column:
    """The text, or an empty one for NULL."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """The text with only A-Z lower-cased; letters outside ASCII keep their case.

    ``lower`` does this quickly for texts of ASCII alone; the others need a
    character map.
    """
    only_ascii = F.octet_length(text) == F.char_length(text)
    mapped = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(only_ascii, F.lower(text)).otherwise(mapped)


def lines_of(text: Column) -> Column:
    """The text's lines, split at each line feed; an empty or NULL text has one empty line."""
    return F.split(filled(text), "\n", -1)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept from training: the CRC32 of its id, as text, falls in ``fold``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold
