"""Helpers for normalizing codes and names and parsing charge descriptions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quaybook.functions.columns import ColumnOrName, as_column

PARSED_NUMBER_TYPE = DecimalType(14, 4)

_FIRST_NUMBER_PATTERN = r"""(?x) \A [^0-9]*+ (
    (?: [0-9] ,*+ ){1,10}+                   # up to ten digits, with any commas among them
    (?: \. [0-9]{1,4}+ | (?! \. [0-9] ) )    # up to four decimals, or none
) (?! [0-9] )"""


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters only. Most codes have no lowercase letters and skip the slow ``translate`` call."""
    text = as_column(text)
    return F.when(
        text.rlike("[a-z]"), F.translate(text, ascii_lowercase, ascii_uppercase)
    ).otherwise(text)


def has_digit(text: ColumnOrName) -> Column:
    """Check whether the text contains an ASCII digit, which rules out placeholders such as ``TBA``."""
    return as_column(text).rlike("[0-9]")


def normalize_code(code: ColumnOrName) -> Column:
    """Normalize a code to emulate a database collation that ignores case and trailing spaces."""
    return ascii_upper(F.rtrim(code))


def normalize_invoice_number(number: ColumnOrName) -> Column:
    """Reduce an invoice number to uppercase ASCII letters and digits so formatting variants compare equal."""
    return F.array_join(
        F.regexp_extract_all(ascii_upper(number), F.lit("[A-Z0-9]+"), 0), ""
    )


def normalize_company_name(name: ColumnOrName) -> Column:
    """Remove spaces, periods and commas from a company name and uppercase its ASCII letters."""
    return F.translate(name, ascii_lowercase + " .,", ascii_uppercase)


def _substring_between(text: ColumnOrName, opening: str, closing: str) -> Column:
    """Return the trimmed text between each delimiter's first occurrence, or null unless in order and non-adjacent."""
    start = F.instr(text, opening)
    end = F.instr(text, closing)
    return F.when(
        (start > 0) & (end > start + 1),
        F.trim(F.substr(text, start + 1, end - start - 1)),
    )


def extract_item_name(description: ColumnOrName) -> Column:
    """Extract the untrimmed ``name`` from ``name - quantity @ price/unit``, or the whole text if it has no dash."""
    return F.substring_index(description, "-", 1)


def extract_quantity(description: ColumnOrName) -> Column:
    """Extract ``quantity`` from ``name - quantity @ price/unit``."""
    return _substring_between(description, "-", "@")


def extract_unit_price(description: ColumnOrName) -> Column:
    """Extract ``price`` from ``name - quantity @ price/unit``. A slash in the name (``B/L FEE``) yields null."""
    return _substring_between(description, "@", "/")


def extract_first_number(text: ColumnOrName) -> Column:
    """Parse the first number in the text, ignoring its sign and commas: 1050 for ``USD 1,050.00``.

    Returns null if there is no number, or if it has more than ten integer digits or four decimal places.
    """
    number_text = F.get(F.regexp_extract_all(text, F.lit(_FIRST_NUMBER_PATTERN)), 0)
    return F.replace(number_text, F.lit(",")).cast(PARSED_NUMBER_TYPE)
