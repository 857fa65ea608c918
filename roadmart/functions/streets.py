"""Column expressions that clean free-typed street and borough names.

All functions return native Spark column expressions, so cleaning runs inside
whole-stage code generation over whole tables.  Character classes are
Unicode-aware: letters and digits of any script are kept, and every Unicode
blank (tabs, non-breaking spaces, ...) counts as white space.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.functions import rules

# Unicode white space, plus the ASCII information separators that Python's
# str.isspace() also treats as blanks.
_WS = r"\s\x{1C}-\x{1F}"
_STRIP = rf"(?U)^[{_WS}]+|[{_WS}]+\z"
# Plain letters and digits come first, as they are the quickest to tell.
_NOT_WORD_OR_SPACE = rf"(?U)[^A-Z 0-9\p{{L}}\p{{N}}_{_WS}]"
# Blanks that aren't just one space.
_WS_RUN = rf"(?U)[{_WS}]{{2,}}|[{_WS}&&[^ ]]"
_DIGITS = r"\p{Nd}"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_as_col(c), _STRIP, "")


def literal_map(mapping: Mapping[str, str]) -> Column:
    """A literal ``map<string,string>`` column built from a Python mapping."""
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def replace_last_word(c: Column, mapping: Mapping[str, str]) -> Column:
    """Replace the text after the last space (or the whole value) via ``mapping``.

    One lookup replaces the chain of anchored ``\\bWORD\\b$`` substitutions:
    the value at this point only holds word characters and single spaces, so
    the last regex word is exactly the text after the last space.
    """
    last = F.substring_index(c, " ", -1)
    prefix = F.substring(c, F.lit(1), F.length(c) - F.length(last))
    return F.coalesce(F.concat(prefix, F.try_element_at(literal_map(mapping), last)), c)


def normalize_street_text(c: Column | str) -> Column:
    """Stage 1: null or exactly 'NA' become ''; trim, upper-case, drop
    punctuation, collapse blank runs to one space, trim again."""
    c = _as_col(c)
    s = F.when(c.isNull() | (c == "NA"), F.lit("")).otherwise(c)
    s = F.regexp_replace(F.upper(s), _NOT_WORD_OR_SPACE, "")
    return F.trim(F.regexp_replace(s, _WS_RUN, " "))


def expand_direction(s: Column, whole_word: bool = False) -> Column:
    """Stage 2: a leading N, S, E or W (plus one optional space) becomes the
    full compass word.

    By default there is no word boundary, so 'NORTHERN' becomes
    'NORTH ORTHERN', as the established cleaning rules do; ``whole_word=True`` only
    expands a standalone letter.
    """
    after = F.substr(s, F.lit(2))
    named = F.concat(F.try_element_at(literal_map(rules.STREET_DIRECTIONS), F.left(s, F.lit(1))), F.lit(" "),
                     F.when(F.startswith(after, F.lit(" ")), F.substr(s, F.lit(3))).otherwise(after))
    if whole_word:
        named = F.when((after == "") | F.startswith(after, F.lit(" ")), named)
    return F.coalesce(named, s)


def drop_house_numbers(s: Column) -> Column:
    """Stage 4: drop ordinal endings after digits, leading house numbers and
    trailing digits, then trim.  Names without a digit are only trimmed."""
    name = s
    s = F.regexp_replace(s, rf"(?<={_DIGITS})(ST|ND|RD|TH)(?= |\z)", "")
    s = F.regexp_replace(s, rf"^{_DIGITS}+ +({_DIGITS}+.*)", "$1")
    s = F.regexp_replace(s, rf"{_DIGITS}+\z", "")
    s = F.regexp_replace(s, rf"^{_DIGITS}+ ({_DIGITS}+)", "$1")
    return F.trim(F.when(name.rlike(_DIGITS), s).otherwise(name))


def with_clean_street(df: DataFrame, source: str, out: str = "street", spelling: bool = False,
                      whole_word_directions: bool = False) -> DataFrame:
    """Add ``out``: ``source`` normalized into one spelling (never null).

    Stages: normalize text, expand a leading compass letter, expand the
    suffix abbreviation of the last word, drop house numbers; with
    ``spelling``, then correct a misspelt last word.  Each stage that reads
    its input more than once gets its own projection, so the expression tree
    stays linear and inside generated code.
    """
    df = df.withColumn("_street_0", normalize_street_text(source))
    df = df.withColumn("_street_1", expand_direction(F.col("_street_0"), whole_word_directions))
    df = df.withColumn("_street_2", replace_last_word(F.col("_street_1"), rules.STREET_SUFFIXES))
    df = df.withColumn(out, drop_house_numbers(F.col("_street_2")))
    if spelling:
        df = df.withColumn("_street_3", F.col(out))
        df = df.withColumn(out, correct_street_spelling("_street_3"))
    return df.drop("_street_0", "_street_1", "_street_2", "_street_3")


def correct_street_spelling(c: Column | str, table: Mapping[str, str] = rules.STREET_SPELLING) -> Column:
    """Replace a misspelt last word of a cleaned street name, once."""
    return replace_last_word(_as_col(c), table)


def blank_numeric_street(c: Column | str) -> Column:
    """'' for a value made only of decimal digits; anything else unchanged."""
    c = _as_col(c)
    return F.when(c.rlike(rf"^{_DIGITS}+\z"), F.lit("")).otherwise(c)


def normalize_borough(c: Column | str) -> Column:
    """Trim Unicode blanks and upper-case; null stays null."""
    return F.upper(strip_blanks(_as_col(c)))
