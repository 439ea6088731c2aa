"""Column expressions over listing text: tokens, prices and amenity lists.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation (or, for the array lambdas, in the JVM without Python).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that the tokenizer turns into a space before splitting.
TOKEN_BREAK_PATTERN = r'[,.!?:)(/"]'

# A price once '$' and ',' are removed: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text) -> Column:
    """Word tokens of a description, the way every keyword job sees them.

    Null counts as empty text. The text is lower-cased with full Unicode case
    mapping, each of , . ! ? : ) ( / " becomes a space, the result is split on
    U+0020 only and empty pieces are dropped. Tabs, newlines, no-break spaces,
    '-', ';', apostrophes and digits stay inside tokens.
    """
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    spaced = F.regexp_replace(lowered, TOKEN_BREAK_PATTERN, " ")
    return F.array_remove(F.split(spaced, " ", -1), "")


def price_value(price) -> Column:
    """Price text without '$' and ',' read as a double; null when unreadable."""
    stripped = F.regexp_replace(_col(price), r"[$,]", "")
    return F.when(stripped.rlike(DECIMAL_PATTERN), stripped.cast("double"))


def has_price(price) -> Column:
    return price_value(price).isNotNull()


def amenity_text(amenities) -> Column:
    """Amenity text with every '{', '}' and '"' removed; null stays null."""
    return F.regexp_replace(_col(amenities), r'[{}"]', "")


def amenity_list(amenities) -> Column:
    """Amenity entries: braces and quotes removed, split at every comma.

    Trailing empty entries are dropped, so an all-comma text gives [] while an
    empty text gives ['']. Entries are not trimmed, case-folded or de-duplicated.
    """
    text = amenity_text(F.coalesce(_col(amenities), F.lit("")))
    return F.when(text.rlike("^,+$"), F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(text, ",+$", ""), ",", -1)
    )


def shared_entries(candidate, anchor) -> Column:
    """Entries of ``candidate`` that ``anchor`` holds, in order, repeats kept."""
    anchor_col = _col(anchor)
    return F.filter(_col(candidate), lambda x: F.array_contains(anchor_col, x))


def common_count(candidate, anchor) -> Column:
    """How many of the candidate's entries the anchor has; repeats count again."""
    return F.size(shared_entries(candidate, anchor))


def common_amenities(candidate, anchor) -> Column:
    """Shared entries joined by ', ', '' when there are none."""
    return F.array_join(shared_entries(candidate, anchor), ", ")
