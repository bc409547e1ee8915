"""Column expressions for post text, all evaluated in the JVM.

White space follows Python's ``str.isspace``: Unicode space separators (Zs),
``\\t \\n \\v \\f \\r``, the separators ``\\x1c-\\x1f``, ``\\x85``, ``\\u2028`` and
``\\u2029``.  Spark's ``trim`` removes only the space character and a plain
``\\s`` misses the no-break space, hence the explicit class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as a Java regex character class body.
WS_CLASS = r"\t\n\x0B\f\r\x1C-\x1F\x85\u2028\u2029\p{Zs}"
WS = f"[{WS_CLASS}]"
NON_WS = f"[^{WS_CLASS}]"

# The 32 ASCII punctuation characters, in code point order.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space from both ends."""
    return F.regexp_replace(_col(c), f"^{WS}+|{WS}+$", "")


def is_blank(c: Column | str) -> Column:
    """True when the string is empty after stripping white space (null stays null)."""
    return F.length(strip_ws(c)) == 0


def split_ws(c: Column | str) -> Column:
    """Tokens separated by runs of white space, without empty tokens."""
    return F.regexp_extract_all(_col(c), F.lit(f"{NON_WS}+"), 0)


def lowercase(c: Column | str) -> Column:
    """Unicode default lower-case mapping, character by character.

    Java lower-cases a capital sigma by its place in the word, so it is mapped first.
    """
    return F.lower(F.translate(_col(c), "Σ", "σ"))


def remove_punctuation(c: Column | str) -> Column:
    """Delete the 32 ASCII punctuation marks; any other punctuation stays."""
    return F.regexp_replace(_col(c), r"\p{Punct}", "")


# Web addresses.  A URL begins at a word boundary with a scheme (``name:`` then
# slashes or an address character), with ``www`` and up to three digits and a dot,
# or with a dotted host, a 2-4 letter suffix and a slash.  It continues with runs of
# characters other than white space, parentheses and angle brackets, or with
# parenthesised groups nested at most two deep, and it ends with a group or with a
# character that is not white space and not closing punctuation.  At least one run or
# group comes before the end, so a lone group after the start is no URL.  Runs and
# groups alternate in the pattern, so that the regex engine never recurses once per
# character and cannot backtrack exponentially on long tokens.
_URL_CHAR = "[^" + WS_CLASS + "()<>]"
_URL_INNER = r"\(" + _URL_CHAR + r"++\)"
_URL_GROUP = r"\((?:" + _URL_CHAR + r"++|" + _URL_INNER + r")*+\)"
_URL_END = "[^" + WS_CLASS + r"`!()\[\]{};:'\".,<>?«»“”‘’]"
_URL_START = (
    r"(?:[a-z][\p{L}\p{N}_-]+:(?:/{1,3}|[a-z0-9%])"
    r"|www\d{0,3}[.]"
    r"|[a-z0-9.\-]+[.][a-z]{2,4}/)"
)
URL_PATTERN = (
    r"(?i)\b" + _URL_START
    + r"(?:(?:" + _URL_CHAR + r"+" + _URL_GROUP + r"|" + _URL_GROUP + _URL_CHAR + r"*" + _URL_GROUP + r")"
    + r"(?:" + _URL_CHAR + r"*" + _URL_GROUP + r")*(?:" + _URL_CHAR + r"*" + _URL_END + r")?"
    + r"|" + _URL_GROUP + _URL_CHAR + r"*" + _URL_END + r"|" + _URL_CHAR + r"+" + _URL_END + r")"
)


def url_pattern_re2() -> str:
    """The same URL pattern for RE2-based engines (no possessive quantifiers).

    Inside a parenthesised group a run can never give characters back usefully,
    so dropping the possessive marks does not change what is matched.
    """
    return (
        URL_PATTERN.replace("++", "+").replace("*+", "*")
        .replace("\\u2028", "\\x{2028}").replace("\\u2029", "\\x{2029}")
    )


def remove_urls(c: Column | str) -> Column:
    """Delete web addresses, keeping bare domain names and trailing punctuation."""
    return F.regexp_replace(_col(c), URL_PATTERN, "")


# A word for dictionary replacement: letters, digits, '_' and the ASCII apostrophe.
WORD_RUN = r"[\p{L}\p{N}_']+"
WORD_OR_GAP = r"[\p{L}\p{N}_']+|[^\p{L}\p{N}_']+"


def look_up(tokens: Column, words: dict[str, str]) -> Column:
    """``tokens`` with every one that is a key of ``words`` replaced by its value."""
    if not words:
        return tokens
    keys = list(words)
    mapping = F.map_from_arrays(F.array(*map(F.lit, keys)), F.array(*map(F.lit, words.values())))
    # IN is a hash lookup, while a map is searched entry by entry: only known words reach it.
    return F.transform(
        tokens, lambda p: F.when(p.isin(keys), F.coalesce(F.try_element_at(mapping, p), p)).otherwise(p))


def word_pieces(c: Column | str) -> Column:
    """The text cut into alternating word and non-word runs, which joined give the text again."""
    return F.regexp_extract_all(_col(c), F.lit(f"({WORD_OR_GAP})"), 1)


def replace_words(c: Column | str, words: dict[str, str]) -> Column:
    """Replace every whole word that is a key of ``words`` in one pass, so replacements are never replaced again."""
    if not words:
        return _col(c)
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(look_up(word_pieces(c), words), ""))
