"""Contact-field rules used by the lead score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cutover.functions.keys import as_col

# Free-mail providers: an address whose lower case contains '@<provider>.' is personal.
PERSONAL_EMAIL = (
    r"@(gmail|googlemail|hotmail|yahoo|outlook|live|icloud|msn|aol|protonmail"
    r"|uol|bol|terra|ig|r7|globo|zipmail|oi\.com|superig|ibest)\."
)

# Words in a deal title that mark it as a placeholder rather than a real lead.
PLACEHOLDER_TITLE_WORDS = ["negócio", "negocio", "lead"]


def email_type(c) -> Column:
    """'none' for NULL or empty, 'personal' for free-mail providers, else 'corporate'."""
    c = as_col(c)
    return (
        F.when(c.isNull() | (c == ""), F.lit("none"))
        .when(F.lower(c).rlike(PERSONAL_EMAIL), F.lit("personal"))
        .otherwise(F.lit("corporate"))
    )


def normalized_phone(c) -> Column:
    """Drop one leading '55' or '+55', then every non-digit."""
    c = as_col(c)
    return F.regexp_replace(F.regexp_replace(c, r"^\+?55", ""), r"[^0-9]", "")


def phone_valid(c) -> Column:
    """True when the normalised phone has 10 or 11 digits; NULL counts as false."""
    n = F.length(normalized_phone(c))
    return F.coalesce((n == 10) | (n == 11), F.lit(False))


def json_array_size(c) -> Column:
    """Elements of a JSON array held as text; 0 for NULL or anything not an array."""
    return F.coalesce(F.json_array_length(as_col(c)), F.lit(0))


def title_is_real(c) -> Column:
    """Title present and free of placeholder words, ignoring case (Unicode)."""
    c = as_col(c)
    has_word = None
    for word in PLACEHOLDER_TITLE_WORDS:
        term = c.ilike(f"%{word}%")
        has_word = term if has_word is None else (has_word | term)
    return c.isNotNull() & ~has_word
