"""Unicode-aware text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
MOBILE_DIGITS = 10

_UNCASED_CHAR_PATTERN = r"([^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}])"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace; plain `trim` only removes U+0020.

    Trimming a character set is slow, so strings with visible ASCII at both ends skip that step.
    """
    text = text.cast("string")
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(F.lit(b"!"), F.lit(b"~"))
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def title_case(text: Column) -> Column:
    """Capitalise every run of cased letters: "o'neil mary-JANE" becomes "O'Neil Mary-Jane".

    `initcap` starts a word only after a space, so each uncased character is lent one.
    """
    padded = F.regexp_replace(text, _UNCASED_CHAR_PATTERN, "$1 ")
    return F.regexp_replace(F.initcap(padded), _UNCASED_CHAR_PATTERN + " ", "$1")


def digits_only(text: Column) -> Column:
    """Keep only Unicode decimal digits, without converting them to ASCII."""
    text = text.cast("string")
    return F.when(text.rlike(r"^\d*+\z"), text).otherwise(
        F.regexp_replace(text, r"\P{Nd}+", "")
    )


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words, returning 0 for an empty string."""
    return F.regexp_count(text, F.lit(r"\P{IsWhite_Space}+"))


def local_number(digits: Column) -> Column:
    """Return a mobile number without its country code or leading zero, or null if too short."""
    return F.when(
        F.length(digits) >= MOBILE_DIGITS, F.right(digits, F.lit(MOBILE_DIGITS))
    )
