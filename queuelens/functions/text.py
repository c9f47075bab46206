"""Normalise and tokenise customer messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return ~F.coalesce(text, F.lit("")).rlike(r"(?U)\S")


def unescape_line_feeds(text: Column | str) -> Column:
    """Replace the literal backslash-n found in some exports with a line feed. Null becomes an empty string."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("\\n"), F.lit("\n"))


def to_single_line(message: Column | str) -> Column:
    """Replace line feeds with spaces and trim leading and trailing whitespace."""
    return F.btrim(
        F.replace(unescape_line_feeds(message), F.lit("\n"), F.lit(" ")),
        F.lit(_WHITE_SPACE),
    )


def prepare_message(message: Column | str, max_chars: int) -> Column:
    """Normalise a message for both the language model and the classifier, truncating it to cap labelling cost."""
    return F.substring(to_single_line(message), 1, max_chars)


def tokenize(text: Column | str) -> Column:
    """Extract lower-cased tokens of two or more letters, numbers or underscores, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}_]{2,}"), 0)
