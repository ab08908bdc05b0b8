"""Text expressions: title normalisation, Brazilian price text, listing ids in links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII punctuation characters removed from titles: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
ASCII_PUNCT_CLASS = r"[!-/:-@\[-`{-~]"


def normalize_name(col: Column | str) -> Column:
    """Lower-case, delete ASCII punctuation, collapse white space, trim; accents stay."""
    c = F.col(col) if isinstance(col, str) else col
    no_punct = F.regexp_replace(F.lower(c), ASCII_PUNCT_CLASS, "")
    return F.trim(F.regexp_replace(no_punct, r"(?U)\s+", " "))


def parse_offer_price(col: Column | str) -> Column:
    """Price text such as 'R$ 1.234,56', 'R$ 10,00/mês' or 'R$ 50,00 + impostos' as a double.

    Lower-case, drop 'r$' and every '.', turn ',' into '.', trim; then the first rule that
    applies: '/mês' is removed and the value multiplied by 12 (a monthly instalment); text
    after '+' is dropped; ' usado' is removed. Anything that is then not a plain decimal is null.
    """
    c = F.col(col) if isinstance(col, str) else col
    base = F.trim(F.regexp_replace(F.replace(F.replace(F.lower(c), F.lit("r$"), F.lit("")), F.lit("."), F.lit("")), ",", "."))
    monthly = base.contains("/mês")
    stripped = (
        F.when(monthly, F.trim(F.replace(base, F.lit("/mês"), F.lit(""))))
        .when(base.contains("+"), F.trim(F.substring_index(base, "+", 1)))
        .when(base.contains(" usado"), F.trim(F.replace(base, F.lit(" usado"), F.lit(""))))
        .otherwise(base)
    )
    number = F.when(stripped.rlike(r"^[0-9]+(\.[0-9]+)?$"), stripped.try_cast("double"))
    return F.when(monthly, number * F.lit(12.0)).otherwise(number)


def listing_id_from_link(col: Column | str) -> Column:
    """First 'MLB-<digits>' in a link (case-sensitive), hyphen removed; null when there is none."""
    c = F.col(col) if isinstance(col, str) else col
    found = F.regexp_extract(c, r"(MLB-[0-9]+)", 1)
    return F.when(found != "", F.replace(found, F.lit("-"), F.lit("")))
