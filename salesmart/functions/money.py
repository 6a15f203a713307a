"""Money parsing: decimal amounts from the raw price and freight text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain number: optional sign, digits with an optional '.' fraction (or a leading '.'),
# an optional exponent, and optional surrounding spaces. '139,90', 'R$ 5,90', 'NaN'
# or 'Infinity' do not match.
NUMBER_PATTERN = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"

MONEY_TYPE = "decimal(18,2)"


def parse_money(c: Column, money_type: str = MONEY_TYPE) -> Column:
    """The amount as a decimal rounded half away from zero, or NULL.

    Text that is not a plain number, NULL, and values too large for ``money_type``
    (10^16 and above for ``decimal(18,2)``) give NULL. Decimals keep sums exact, so totals
    do not depend on how the rows are partitioned.
    """
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast(money_type))


def line_total(price: Column, freight: Column, money_type: str = MONEY_TYPE) -> Column:
    """Price plus freight, each parsed with :func:`parse_money`; a missing part counts as 0."""
    zero = F.lit(0).cast(money_type)
    return F.coalesce(parse_money(price, money_type), zero) + F.coalesce(
        parse_money(freight, money_type), zero
    )
