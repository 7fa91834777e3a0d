"""Edge weights as whole numbers, so that sums and gains compare exactly.

Weights are counted in units of the last decimal place that any of them needs. Whole
numbers add up to the same total in any order, and the sign of a difference of two
products can be told without rounding. Doubles hold them while they are small. Products too
long for a double are kept as two parts in long integers, those of longer factors as
decimals, and those too long for a decimal as three parts of 18 digits. The choice changes
the speed, never the result.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"
# Whole numbers below this are exact as doubles, and products of two below its root.
EXACT_DOUBLE = 2.0**53
EXACT_FACTOR = 9.4e7
# Bits of the lower half of a factor below EXACT_DOUBLE.
HALF = 27
# Products of two decimals below this fit a decimal.
DECIMAL_FACTOR = 10**18
# Most digits of the total weight in units.
MOST_DIGITS = 35


def _digits(weight: Column) -> tuple[Column, Column, Column]:
    """Of a double as it is written: whole digits, decimals without closing zeros, and
    the power of ten behind them."""
    text = weight.cast("string")
    power = F.coalesce(F.regexp_extract(text, r"E(-?\d+)", 1).try_cast("int"), F.lit(0))
    return F.regexp_extract(text, r"^(\d+)", 1), F.regexp_extract(text, r"\.(\d*[1-9])", 1), power


@dataclass(frozen=True)
class Units:
    """Weights in steps of ``10**-places``, held as ``amount`` (a Spark type)."""

    places: int = 0
    amount: str = "double"

    def count(self, weight: Column) -> Column:
        """A weight in units."""
        if self.amount == "double":
            return F.rint(weight * 10.0**self.places) if self.places else weight
        whole, decimals, power = _digits(weight)
        shift = F.lit(self.places) + power - F.length(decimals)
        powers = F.array(*[F.lit(Decimal(10**k)).cast(WHOLE) for k in range(MOST_DIGITS + 1)])
        digits, scale = F.concat(whole, decimals).cast(WHOLE), F.get(powers, F.abs(shift))
        # Digits beyond the last place that fits are cut; see weight_units.
        cut = F.when(scale.isNull(), F.lit(0)).otherwise((digits - F.pmod(digits, scale)) / scale).cast(WHOLE)
        return F.when(digits == 0, digits).when(shift >= 0, digits * scale).otherwise(cut)

    def real(self, amount: Column | str) -> Column:
        """An amount of units as a weight."""
        c = F.col(amount) if isinstance(amount, str) else amount
        return c.cast("double") / 10.0**self.places if self.places else c.cast("double")

    @property
    def plain(self) -> bool:
        """Whether weights are their own number of units."""
        return not self.places and self.amount == "double"


def weight_units(edges: DataFrame) -> Units:
    """Units that write every weight of ``edges`` in full.

    Weights may differ by a factor of about 10**18 whatever their digits. Where they
    differ by more than that, digits beyond the 35th of the total weight are cut.
    """
    w = F.col("weight")
    fails = [F.max(F.rint(w * 10.0**p) / 10.0**p != w).alias(f"p{p}") for p in range(10)]
    row = edges.agg(F.coalesce(F.sum(w), F.lit(0.0)).alias("total"), *fails).first()
    places = next((p for p in range(10) if not row[f"p{p}"] and row["total"] * 10.0**p < EXACT_DOUBLE / 4), None)
    if places is not None:
        return Units(places)
    _, decimals, power = _digits(w)
    places = edges.agg(F.max(F.length(decimals) - power)).first()[0]
    before = max(0, Decimal(2 * row["total"]).adjusted() + 2)
    return Units(min(max(places, 0), MOST_DIGITS - before), WHOLE)


def _difference_of_longs(a: Column, b: Column, c: Column, d: Column) -> Column:
    """``a * b - c * d`` of longs below ``EXACT_DOUBLE`` as ``high * 2**54 + low``, with ``low``
    from 0 to ``2**54``."""
    def split(x: Column) -> tuple[Column, Column]:
        return F.shiftright(x, HALF), x.bitwiseAND(F.lit(2**HALF - 1))

    (ah, al), (bh, bl), (ch, cl), (dh, dl) = map(split, (a, b, c, d))
    carry, low = split(al * bl - cl * dl)
    carry, middle = split(ah * bl + al * bh - ch * dl - cl * dh + carry)
    return F.struct((ah * bh - ch * dh + carry).alias("high"), (middle * 2**HALF + low).alias("low"))


@dataclass(frozen=True)
class Products:
    """Exact differences of products, for factors up to ``largest`` units."""

    largest: float

    @property
    def kind(self) -> str:
        if self.largest < EXACT_FACTOR:
            return "double"
        return "longs" if self.largest < EXACT_DOUBLE else "decimal" if self.largest < DECIMAL_FACTOR else "parts"

    def difference(self, a: Column, b: Column, c: Column, d: Column) -> Column:
        """``a * b - c * d`` in a form that sorts as the number does."""
        if self.kind == "double":
            return a * b - c * d
        if self.kind == "longs":
            return _difference_of_longs(*(x.cast("long") for x in (a, b, c, d)))
        a, b, c, d = (x.cast(WHOLE) for x in (a, b, c, d))
        if self.kind == "decimal":
            return (a * b - c * d).cast(WHOLE)
        step = F.lit(Decimal(DECIMAL_FACTOR)).cast(WHOLE)

        def split(x: Column) -> tuple[Column, Column]:
            low = F.pmod(x, step)
            return ((x - low) / step).cast(WHOLE), low.cast(WHOLE)

        (ah, al), (bh, bl), (ch, cl), (dh, dl) = map(split, (a, b, c, d))
        carry, low = split((al * bl - cl * dl).cast(WHOLE))
        carry, middle = split((ah * bl + al * bh - ch * dl - cl * dh + carry).cast(WHOLE))
        return F.struct((ah * bh - ch * dh + carry).cast(WHOLE).alias("high"), middle.alias("middle"), low.alias("low"))

    def positive(self, difference: Column) -> Column:
        if self.kind == "longs":
            high, low = difference["high"], difference["low"]
            return (high > 0) | ((high == 0) & (low > 0))
        if self.kind != "parts":
            return difference > 0
        high, middle, low = (difference[k] for k in ("high", "middle", "low"))
        return (high > 0) | ((high == 0) & ((middle > 0) | (low > 0)))

    def zero(self) -> Column:
        if self.kind == "longs":
            return F.struct(F.lit(0).cast("long").alias("high"), F.lit(0).cast("long").alias("low"))
        none = F.lit(0).cast(WHOLE)
        if self.kind == "parts":
            return F.struct(none.alias("high"), none.alias("middle"), none.alias("low"))
        return none if self.kind == "decimal" else F.lit(0.0)

    def rounded(self, difference: Column) -> Column:
        """The difference as a double."""
        if self.kind == "longs":
            high, low = (difference[k].cast(WHOLE) for k in ("high", "low"))
            return (high * F.lit(Decimal(2 ** (2 * HALF))).cast(WHOLE) + low).cast("double")
        if self.kind != "parts":
            return difference.cast("double")
        high, middle, low = (difference[k].cast("double") for k in ("high", "middle", "low"))
        return high * 1e36 + middle * 1e18 + low
