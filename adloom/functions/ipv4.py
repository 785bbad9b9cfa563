"""IPv4 conversions between dotted text, signed integers and 0..2^32-1 longs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DOTTED = rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"
_INTEGER = r"^-?[0-9]+$"
_TWO_POW_32 = 4294967296


def dotted_to_long(text: Column) -> Column:
    """``a.b.c.d`` with four decimal parts 0-255 as a long; otherwise null."""
    parts = F.split(text, r"\.")
    octets = [F.get(parts, i).try_cast("int") for i in range(4)]
    value = (
        octets[0].cast("long") * 16777216
        + octets[1].cast("long") * 65536
        + octets[2].cast("long") * 256
        + octets[3].cast("long")
    )
    return F.when(text.rlike(_DOTTED), value)


def integer_to_long(text: Column) -> Column:
    """A decimal integer reduced to its low 32 bits (so signed values map too)."""
    # Decimals are slow, so only numbers that may not fit a long use them.
    short = F.octet_length(text) <= 18
    low = F.when(short, F.pmod(text.try_cast("long"), F.lit(_TWO_POW_32))).otherwise(
        F.pmod(text.try_cast("decimal(38,0)"), F.lit(_TWO_POW_32)).cast("long")
    )
    return F.when(text.rlike(_INTEGER), low)


def ip_text_to_long(text: Column) -> Column:
    """Either form of an address as a long, or null when it is neither."""
    return F.coalesce(dotted_to_long(text), integer_to_long(text))


def long_to_dotted(value: Column) -> Column:
    """Dotted form, without leading zeros, of a 0..2^32-1 address."""
    octets = [F.shiftright(value, shift).bitwiseAND(255).cast("string") for shift in (24, 16, 8, 0)]
    return F.when(value.isNotNull(), F.concat_ws(".", *octets))
