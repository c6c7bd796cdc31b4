"""Column expressions for clocks, prices, durations and white space.

All of them are built-in Spark expressions, so they run inside whole-stage codegen.
Junk text never raises: every conversion goes through a ``try_`` function and yields
NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railprice.schema import PRICE_TYPE

CLOCK = r"\d{2}:\d{2}"
# Compact duration printed by the operator site, such as 2h35.
COMPACT_DURATION = r"(\d+)h(\d+)"
# Spanish durations: "2 horas 5 minutos", "3 horas", "45 minutos".
SPANISH_HOURS_MINUTES = r"(\d+) horas? (\d+) minutos?"
SPANISH_HOURS = r"(\d+) horas?"
SPANISH_MINUTES = r"(\d+) minutos?"
# Euro amounts in operator price text: a decimal comma first, else a whole amount,
# with an optional space or no-break space before the euro sign.
EURO_WITH_DECIMALS = r"\d[\d.]*,\d+[ \u00a0]*€"
EURO_WHOLE = r"\d[\d.]*[ \u00a0]*€"
# Text the operator site puts before the carrier name in a logo's alt attribute.
LOGO_ALT_PREFIX = "Imagen de Tren. Tipo de tren "
# Exact carrier labels the reseller prints for the operator's brands, and their
# names in the operator's own listings.
RESELLER_CARRIER_RECODE = {"Renfe Avlo": "AVLO", "Renfe Ave": "AVE", "Renfe": "Alvia"}
# Carriers whose own booking site is Ouigo or Renfe (upper case).
OFFICIAL_SITE_OF_CARRIER = {
    "OUIGO": "Ouigo",
    "AVE": "Renfe", "AVLO": "Renfe", "ALVIA": "Renfe", "INTERCITY": "Renfe",
    "MD": "Renfe", "AVANT": "Renfe",
}


# Unicode white space (the White_Space property): ASCII blanks, next line, no-break
# space, ogham space mark, the general-punctuation spaces, separators and ideographic
# space.
UNICODE_SPACES = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
                  + "\u2028\u2029\u202f\u205f\u3000")


def utrim(c: Column) -> Column:
    """Trim Unicode white space (including no-break spaces) from both ends."""
    return F.btrim(c, F.lit(UNICODE_SPACES))


def null_if_missing(c: Column) -> Column:
    """Empty text and the missing-value markers ``NA`` and ``N/A`` become NULL."""
    return F.when(c.isin("", "NA", "N/A"), F.lit(None).cast("string")).otherwise(c)


def regex_first(c: Column, pattern: str) -> Column:
    """First match of ``pattern`` in ``c``, NULL when there is none."""
    return F.regexp_substr(c, F.lit(pattern))


def regex_group(c: Column, pattern: str, group: int) -> Column:
    """Capture group of the first match, NULL when nothing matches."""
    return F.when(F.regexp_like(c, F.lit(pattern)), F.regexp_extract(c, pattern, group))


def leading_clock(c: Column) -> Column:
    """The HH:MM clock that opens the text, else NULL."""
    return regex_first(c, "^" + CLOCK)


def is_clock(c: Column) -> Column:
    """True when the whole text is an HH:MM clock."""
    return F.regexp_like(c, F.lit("^" + CLOCK + "$"))


def last_clock_of_several(c: Column) -> Column:
    """The last HH:MM clock in the text when it holds at least two, else NULL."""
    clocks = F.regexp_extract_all(c, F.lit(CLOCK), F.lit(0))
    return F.when(F.size(clocks) > 1, F.element_at(clocks, -1))


def clock_minutes(c: Column) -> Column:
    """Minutes since midnight of an HH:MM text (NULL for anything else)."""
    return F.when(
        is_clock(c),
        F.substring(c, 1, 2).cast("int") * 60 + F.substring(c, 4, 2).cast("int"),
    )


def clock_hour(c: Column) -> Column:
    return F.try_to_number(F.substring(c, 1, 2), F.lit("99")).cast("int")


def parse_price(c: Column) -> Column:
    """Euro text to a decimal: keep digits, dots and commas, drop thousands dots,
    turn the decimal comma into a dot. Anything unreadable becomes NULL."""
    digits = F.regexp_replace(c, r"[^0-9.,]", "")
    no_thousands = F.regexp_replace(digits, r"\.(?=\d{3})", "")
    dotted = F.translate(no_thousands, ",", ".")
    return F.when(dotted != "", dotted.try_cast(PRICE_TYPE)).cast(PRICE_TYPE)


def euro_amount(c: Column) -> Column:
    """First euro amount in operator price text (decimal comma preferred)."""
    return F.coalesce(regex_first(c, EURO_WITH_DECIMALS), regex_first(c, EURO_WHOLE))


def duration_label(hours: Column, minutes: Column) -> Column:
    """``<h>h<mm>`` label of a duration, NULL when the hours are unknown."""
    return F.when(hours.isNotNull() & minutes.isNotNull(),
                  F.format_string("%dh%02d", hours, minutes))


def compact_duration(text: Column) -> tuple[Column, Column]:
    """(duration_raw, duration_min_clean) from the first ``2h35`` in the text."""
    m = regex_first(text, COMPACT_DURATION)
    hours = F.regexp_extract(m, COMPACT_DURATION, 1).try_cast("int")
    minutes = F.regexp_extract(m, COMPACT_DURATION, 2).try_cast("int")
    raw = duration_label(hours, minutes)
    return raw, F.when(raw.isNotNull(), hours * 60 + minutes)


def spanish_duration(text: Column) -> tuple[Column, Column]:
    """(duration_raw, duration_min_clean) from Spanish duration text.

    Tries hours and minutes, then hours only, then minutes only; when none matches
    both are NULL.
    """
    hm = regex_first(text, SPANISH_HOURS_MINUTES)
    h_only = regex_first(text, SPANISH_HOURS)
    m_only = regex_first(text, SPANISH_MINUTES)
    hours = F.coalesce(
        F.regexp_extract(hm, SPANISH_HOURS_MINUTES, 1).try_cast("int"),
        F.regexp_extract(h_only, SPANISH_HOURS, 1).try_cast("int"),
        F.when(m_only.isNotNull(), F.lit(0)),
    )
    minutes = F.coalesce(
        F.regexp_extract(hm, SPANISH_HOURS_MINUTES, 2).try_cast("int"),
        F.when(h_only.isNotNull(), F.lit(0)),
        F.regexp_extract(m_only, SPANISH_MINUTES, 1).try_cast("int"),
    )
    raw = duration_label(hours, minutes)
    return raw, F.when(raw.isNotNull(), hours * 60 + minutes)


def station_city(c: Column) -> Column:
    """A station label reduced to its city: cut at the first hyphen, trimmed."""
    return utrim(F.regexp_replace(c, r"(?s)-.*$", ""))


def strip_all_stations_suffix(c: Column) -> Column:
    """Remove the reseller's trailing `` Todas`` (all stations) from a city."""
    return F.regexp_replace(c, r" Todas$", "")


def recode_reseller_carrier(c: Column) -> Column:
    """Exact, case-sensitive recode of the reseller's carrier labels."""
    out = c
    for label, name in RESELLER_CARRIER_RECODE.items():
        out = F.when(c == label, F.lit(name)).otherwise(out)
    return out


def logo_carrier(alt: Column) -> Column:
    """Carrier name from a logo's alt text: the fixed prefix removed, trimmed."""
    return utrim(F.replace(alt, F.lit(LOGO_ALT_PREFIX), F.lit("")))


def official_site(carrier_upper: Column) -> Column:
    """The operator booking site selling a carrier, NULL for other carriers."""
    out = F.lit(None).cast("string")
    for carrier, site in OFFICIAL_SITE_OF_CARRIER.items():
        out = F.when(carrier_upper == carrier, F.lit(site)).otherwise(out)
    return out


def split_lines(c: Column) -> Column:
    """Split text on ``\\n`` or ``\\r\\n``, keeping empty lines so positions hold."""
    return F.split(c, r"\r?\n", -1)
