"""Helpers for testing queries on small inputs with hand-computed expected results."""

from collections import Counter
from collections.abc import Iterable
from datetime import date, timedelta
from itertools import accumulate
from math import exp

from tests.building import MONDAY


def day(offset: int) -> date:
    """Return the date offset days after Monday, 4 January 2016."""
    return MONDAY + timedelta(offset)


def mean(
    year_week: str = "20160101",
    name: str = "A",
    volume: str = "10",
    price: float | None = 1.0,
) -> tuple:
    """Build a fact row with all four OHLC means set to price."""
    return (year_week, name, volume, price, price, price, price, None)


def closes_from_log_returns(log_returns: Iterable[float]) -> list[float]:
    return [exp(total) for total in accumulate(log_returns, initial=0)]


def rows(*records: Iterable) -> Counter:
    """Return a multiset of rows, with floats rounded to seven decimals to tolerate floating-point error."""
    return Counter(
        tuple(round(value, 7) if isinstance(value, float) else value for value in row)
        for row in records
    )
