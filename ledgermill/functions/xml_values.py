"""Render XML from templates. Concatenation is several times faster than ``to_xml``, which creates a writer per row."""

import re
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.functions.logic import ColumnOrName

# Characters that are illegal in XML 1.0, even when escaped.
INVALID_XML_CHAR_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;", "\n": "&#10;"}


def escape_xml(text: ColumnOrName) -> Column:
    """Escape ``text`` as single-line element content, replacing each illegal XML character with a space."""
    result = F.regexp_replace(text, INVALID_XML_CHAR_PATTERN, " ")
    for character, entity in _ESCAPES.items():
        result = F.replace(result, F.lit(character), F.lit(entity))
    return result


def render_template(template: str, **values: ColumnOrName) -> Column:
    """Substitute ``{name}`` placeholders from ``values``, falling back to the column of the same name.

    Newlines and indentation are stripped. Any null value yields an empty string, which omits optional elements.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(re.sub(r"\n *", "", template)):
        parts.append(F.lit(literal))
        if name:
            parts.append(values.get(name, name))
    return F.coalesce(F.concat(*parts), F.lit(""))
