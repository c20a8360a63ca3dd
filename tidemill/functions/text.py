"""Text column helpers: item labels, header keys, address and phone cleaning, URL coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it (tabs, newlines, no-break and wide spaces).
_WS = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}\x{85}]"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, tabs included (``trim`` only removes spaces)."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def item_label(description: Column, sku: Column, qty: Column) -> Column:
    """``<description> (<sku>)_ [<qty truncated toward zero>]``."""
    return F.concat(description, F.lit(" ("), sku, F.lit(")_ ["), qty.cast("long").cast("string"), F.lit("]"))


def remove_all(c: Column, *texts: str) -> Column:
    """Remove every occurrence of each literal text."""
    for t in texts:
        c = F.replace(c, F.lit(t), F.lit(""))
    return c



def clean_address(label: Column) -> Column:
    """Address from a button label: every ``ที่อยู่: `` removed, outer white space stripped."""
    return strip_ws(remove_all(label, "ที่อยู่: "))


def clean_phone(label: Column) -> Column:
    """Phone from a button label: ``โทรศัพท์:`` and every space removed, outer white space stripped."""
    return strip_ws(remove_all(label, "โทรศัพท์:", " "))


def last_token(c: Column, sep: str = " ") -> Column:
    """Text after the last ``sep`` (the whole text when there is none)."""
    return F.substring_index(c, sep, -1)


def postcode(address: Column) -> Column:
    """The address's last space-separated token when it is five decimal digits of any script, else ''."""
    tok = last_token(address, " ")
    return F.when(tok.rlike(r"^\p{Nd}{5}$"), tok).otherwise(F.lit(""))


def url_coordinates(url: Column) -> tuple[Column, Column]:
    """Latitude and longitude: the first two ``,``-separated parts after the first ``@``.

    NULL when there is no ``@``, fewer than two parts, or a part is not a number.
    """
    parts = F.split(F.substring(url, F.instr(url, "@") + 1, 1 << 30), ",")
    number = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
    p0, p1 = F.get(parts, 0), F.get(parts, 1)
    has_at = F.instr(url, "@") > 0
    lat = F.when(has_at & p0.rlike(number) & p1.rlike(number), p0.cast("double"))
    lon = F.when(has_at & p0.rlike(number) & p1.rlike(number), p1.cast("double"))
    return lat, lon
