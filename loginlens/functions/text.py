"""Text cleaning, version stripping and ASN parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A version starts at the first white-space character that is followed by a
# digit and runs to the end of the text ("Mac OS X 10.15.6" -> "Mac OS X").
VERSION_PATTERN = r"(?s)\s\d.*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim surrounding space characters and turn empty text into null.

    This is what the login exports' staging step does to every string: case,
    inner white space (tabs included) and Unicode are kept as they are.
    """
    trimmed = F.trim(_col(c))
    return F.when(trimmed != "", trimmed)


def strip_version(c: Column | str) -> Column:
    """Cut a browser or OS name from its first white space followed by a digit.

    ``Opera 12 Mini`` gives ``Opera``, ``360 Browser 10.0`` gives ``360 Browser``
    (a leading digit is not preceded by white space), a tab counts as white
    space, and a name without a version, or null, is returned unchanged.
    """
    return F.regexp_replace(_col(c), VERSION_PATTERN, "")


def parse_asn(c: Column | str) -> Column:
    """Parse registry ASN text such as ``AS64512`` or ``AS 64515`` into a bigint.

    One leading upper-case ``AS`` and the spaces around the number are removed;
    what is left must be decimal digits that fit a bigint, otherwise the
    result is null (``as64514`` and ``AS64516?`` give null).
    """
    rest = F.trim(F.regexp_replace(clean_text(c), "^AS", ""))
    return F.when(rest.rlike("^[0-9]+$"), rest.try_cast("bigint"))
