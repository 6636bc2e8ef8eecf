"""Text cleaning expressions.

``clean_text`` is the silver form and runs entirely inside the JVM.
``clean_text_entities`` is the thorough form: it first decodes HTML character
references, which Spark has no built-in for, through an Arrow-batched pandas
UDF, and then applies the same built-in regular expressions.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Markup: '<', one or more characters other than '>', then '>'.
TAG_PATTERN = r"<[^>]+>"
# Java's \s is exactly ASCII white space: space, tab, LF, VT, FF, CR.
ASCII_SPACE_RUN = r"\s+"
# (?U) widens \s to Unicode white space, no-break space included.
UNICODE_SPACE_RUN = r"(?U)\s+"
NON_SPACE_RUN = r"\S+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: Column | str) -> Column:
    """Silver cleaning: tags become a space, ASCII white-space runs one space,
    trimmed, Unicode lower case.  Entities are kept; NULL stays NULL."""
    t = F.regexp_replace(_col(text), TAG_PATTERN, " ")
    t = F.regexp_replace(t, ASCII_SPACE_RUN, " ")
    return F.lower(F.trim(t))


NUMERIC_REFERENCE = re.compile(r"&#(?:[xX]0*([0-9a-fA-F]+)|0*([0-9]+));?")


def _plain_number(reference: re.Match) -> str:
    """The character of a reference that ``html.unescape`` drops although HTML5
    decodes it (a control or non-character), or that it can't read for its length."""
    digits = reference[1] or reference[2]
    if len(digits) > 7:
        return "\ufffd"
    number = int(digits, 16 if reference[1] else 10)
    control = 0 < number < 0x20 and number != 0x0D or number == 0x7F
    unassigned = 0xFDD0 <= number <= 0xFDEF or (number & 0xFFFE == 0xFFFE and number <= 0x10FFFF)
    return chr(number) if control or unassigned else reference[0]


def decoded(text: str) -> str:
    """``text`` with its character references decoded as HTML5 does in text."""
    return html.unescape(NUMERIC_REFERENCE.sub(_plain_number, text))


@F.pandas_udf(T.StringType())
def decode_html_entities(text: pd.Series) -> pd.Series:
    """Decode named, decimal and hex character references as HTML5 does."""
    return text.map(lambda s: decoded(s) if isinstance(s, str) and "&" in s else s)


def clean_text_entities(text: Column | str, lowercase: bool = True) -> Column:
    """Thorough cleaning: decode entities first, then strip tags, collapse
    Unicode white space, trim and (optionally) lower-case.  NULL gives ''."""
    t = decode_html_entities(_col(text))
    t = F.regexp_replace(t, TAG_PATTERN, " ")
    t = F.regexp_replace(t, UNICODE_SPACE_RUN, " ")
    t = F.trim(t)
    if lowercase:
        t = F.lower(t)
    return F.coalesce(t, F.lit(""))


def usable_text(text: Column | str) -> Column:
    """True when thorough cleaning leaves something; false for NULL."""
    return clean_text_entities(text) != F.lit("")


def word_count(text: Column | str) -> Column:
    """Runs of non-ASCII-white-space characters; 0 for NULL or ''."""
    return F.coalesce(F.regexp_count(_col(text), F.lit(NON_SPACE_RUN)), F.lit(0)).cast("int")


def review_length(text: Column | str) -> Column:
    """Number of Unicode code points; NULL for NULL."""
    return F.char_length(_col(text)).cast("int")


# Text that is nothing but markup and ASCII white space: exactly the text
# that silver cleaning turns into ''.  The repetition is possessive, so the
# match needs no stack however long the run is.
ONLY_MARKUP_AND_SPACE = r"\A(?:\s|<[^>]+>)*+\z"


def text_digest(text: Column | str) -> Column:
    """The first 16 bytes of a text's SHA-256.  Different texts with equal digests are
    beyond practical reach, so texts can be compared by it at a fixed small width."""
    return F.substring(F.unhex(F.sha2(_col(text).cast("binary"), 256)), 1, 16)


def cleans_to_empty(text: Column | str) -> Column:
    """True when ``clean_text`` would give '' (one anchored match instead of
    the full cleaning); NULL for NULL."""
    return _col(text).rlike(ONLY_MARKUP_AND_SPACE)


def is_blank_spaces(text: Column | str) -> Column:
    """True for NULL, '' or text made only of U+0020 spaces."""
    c = _col(text)
    return c.isNull() | (F.trim(c) == F.lit(""))
