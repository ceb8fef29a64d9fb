"""Field parsing for price files: line splitting, missing-value detection and type conversion.

Fields are comma-delimited, enclosing double quotes are stripped, and whitespace is not trimmed.
"""

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard price file header, with the data type of each column.
HEADER_TYPES = {
    "date": "date",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "bigint",
    "Name": "string",
}
TICKER_HEADER = "Name"

# Tokens treated as missing values. The ticker column is exempt because NA can be a valid ticker.
MISSING_TOKENS = ("NA", "N/A", "NaN", "NULL")

# Optional price formats: '+5'; '.5' and '5.'; '1e-05'.
NUMBER_FORMS = ("plus", "bare-point", "exponent")

_DATE_PARTS = {
    "yyyy": r"(?<year>\d{4})",
    "MM": r"(?<month>\d\d)",
    "M": r"(?<month>\d\d?)",
    "dd": r"(?<day>\d\d)",
    "d": r"(?<day>\d\d?)",
}
_QUOTED_FIELD = r'(?<![^,])"([^",]*)"(?![^,])'


@dataclass(frozen=True)
class ParseOptions:
    """Formats to accept in addition to dates like 2016-01-31, prices like 12 and -0.5, and `MISSING_TOKENS`.

    Attributes:
        date_patterns: Patterns such as 'dd/MM/yyyy' or 'M/d/yyyy'. The first that yields a valid date is used.
        number_forms: A subset of `NUMBER_FORMS`.
    """

    date_patterns: tuple[str, ...] = ()
    number_forms: tuple[str, ...] = ()
    missing_tokens: tuple[str, ...] = ()

    def __post_init__(self):
        if unknown := set(self.number_forms).difference(NUMBER_FORMS):
            raise ValueError(
                f"Unknown number forms {sorted(unknown)}; known are {', '.join(NUMBER_FORMS)}."
            )
        for pattern in self.date_patterns:
            if sorted(
                part[0] for part in re.findall("|".join(_DATE_PARTS), pattern)
            ) != ["M", "d", "y"]:
                raise ValueError(
                    f"The date pattern {pattern!r} must hold a year, a month and a day, once each."
                )

    def is_missing(self, field: Column, is_ticker_column: Column | bool) -> Column:
        """Return whether a field's value is missing. The field is null if the line has too few fields."""
        is_missing_token = field.isin(*MISSING_TOKENS, *self.missing_tokens)
        return (
            field.isNull()
            | (field == "")
            | (is_missing_token & ~F.lit(is_ticker_column))
        )

    def parse(self, field: Column, data_type: str) -> Column:
        """Parse a field as `data_type`, or return null if invalid. A plain cast would accept ' 1', '1d' or '2016'."""
        if data_type == "string":
            return F.nullif(field, F.lit(""))
        if self.missing_tokens:
            field = F.when(~field.isin(*self.missing_tokens), field)
        if data_type == "date":
            iso_date = F.when(
                field.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"), field.try_cast("date")
            )
            return F.coalesce(
                iso_date,
                *(_parse_date(field, pattern) for pattern in self.date_patterns),
            )
        if data_type == "bigint":
            return F.when(field.rlike(r"^[+-]?+\d++\z"), field.try_cast("bigint"))
        price = F.when(field.rlike(self._price_pattern), field.try_cast("double"))
        return (
            F.when(F.abs(price) < math.inf, price)
            if "exponent" in self.number_forms
            else price
        )

    @property
    def _price_pattern(self) -> str:
        sign = "[+-]" if "plus" in self.number_forms else "-"
        digits = (
            r"\d++\.?+\d*+|\.\d++"
            if "bare-point" in self.number_forms
            else r"\d++(?:\.\d++)?+"
        )
        exponent = r"(?:[eE][+-]?+\d++)?+" if "exponent" in self.number_forms else ""
        return rf"^{sign}?+(?:{digits}){exponent}\z"


DEFAULT_PARSE_OPTIONS = ParseOptions()

# Also accepts formats commonly exported by spreadsheets and scripts.
LENIENT_PARSE_OPTIONS = ParseOptions(
    ("yyyy/MM/dd", "MM/dd/yyyy", "dd/MM/yyyy"),
    NUMBER_FORMS,
    ("null", "nan", "n/a", "None", "#N/A"),
)


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip their enclosing quotes."""
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_FIELD, "$1")
    ).otherwise(line)
    return F.split(unquoted, ",")


def _parse_date(field: Column, pattern: str) -> Column:
    parts = re.split(f"({'|'.join(_DATE_PARTS)})", pattern)
    date_regex = (
        "^"
        + "".join(_DATE_PARTS.get(part) or re.escape(part) for part in parts)
        + r"\z"
    )
    normalized = F.regexp_replace(field, date_regex, "${year}-${month}-${day}")
    return F.when(
        field.rlike(date_regex) & ~normalized.startswith("0000"),
        normalized.try_cast("date"),
    )
