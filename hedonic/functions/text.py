"""Column functions for cleaning categorical and numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Storey labels that collapse onto the standard storey bands (label -> band).
STOREY_BANDS = {
    "01 to 03": "01 to 06", "01 to 05": "01 to 06", "04 to 06": "01 to 06",
    "07 to 09": "06 to 10",
    "10 to 12": "10 to 15", "11 to 15": "10 to 15", "13 to 15": "10 to 15",
    "16 to 18": "16 to 21", "16 to 20": "16 to 21", "19 to 21": "16 to 21",
    "22 to 24": "21 to 25",
    "25 to 27": "25 to 30", "26 to 30": "25 to 30", "28 to 30": "25 to 30",
    "31 to 33": "31 to 36", "31 to 35": "31 to 36", "34 to 36": "31 to 36",
    "37 to 39": "36 to 40",
    "40 to 42": "40 to 45", "43 to 45": "40 to 45",
    "46 to 48": "46 to 51", "49 to 51": "46 to 51",
}

# Cell texts that mean "no value" in delivered sheets.
SENTINELS = ("-", "", "na", "none", "n.a.")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_town(c) -> Column:
    """Trimmed, lower-case town name."""
    return F.lower(F.trim(_col(c)))


def clean_flat_type(c) -> Column:
    """Trimmed, lower-case flat type; '1-room' .. '5-room' become '1 room' .. '5 room'."""
    return F.regexp_replace(F.lower(F.trim(_col(c))), r"^([1-5])-room$", "$1 room")


def storey_band(c) -> Column:
    """Standard storey band of a storey label; unlisted labels pass through."""
    mapping = F.create_map(*[F.lit(x) for kv in STOREY_BANDS.items() for x in kv])
    col = _col(c)
    return F.coalesce(F.try_element_at(mapping, col), col)


def null_sentinels(c, sentinels=SENTINELS) -> Column:
    """Null for sentinel texts (exact match after trimming blanks), else the text."""
    col = _col(c)
    return F.when(~F.trim(col).isin(*sentinels), col)


def parse_number(c, keep_sign: bool = True) -> Column:
    """Read a number from dirty text: drop everything but digits and '.', keep a leading '-'.

    Text that leaves no valid number (sentinels, blanks, stray words) is null.
    """
    col = F.trim(_col(c))
    digits = F.regexp_replace(col, r"[^0-9.]", "")
    text = F.when(col.startswith("-"), F.concat(F.lit("-"), digits)).otherwise(digits) if keep_sign else digits
    return F.when(F.length(digits) > 0, text.try_cast("double"))


def count_char(c, ch: str) -> Column:
    """Number of occurrences of one character."""
    col = _col(c)
    return (F.length(col) - F.length(F.regexp_replace(col, ch, ""))).cast("int")
