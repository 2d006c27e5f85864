"""Column expressions used across the jobs.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-width characters found in reports and pages, and their ASCII forms:
# the ten digits, the round letter R, the colon and the ideographic space.
FULL_WIDTH = "０１２３４５６７８９Ｒ：　"
ASCII_FORM = "0123456789R: "

# Wind direction relative to the venue heading, in steps of 1/16 of a turn:
# even steps 0, 2, ..., 14 name south, south-west, west, north-west, north,
# north-east, east and south-east. A wind code of 17 means calm.
WIND_LABELS = ["南", "南西", "西", "北西", "北", "北東", "東", "南東"]
CALM_CODE = 17
CALM_LABEL = "無風"

# Scores and grid thresholds are compared at 9 decimals so that a last-bit
# difference between engines never flips a bet.
PASS_DECIMALS = 9


def fold_width(col: Column) -> Column:
    """Fold full-width digits, R, colon and U+3000 to ASCII, one char for one."""
    return F.translate(col, FULL_WIDTH, ASCII_FORM)


def no_spaces(col: Column) -> Column:
    """Remove ASCII spaces and ideographic spaces (U+3000) anywhere in the text."""
    return F.regexp_replace(col, "[ 　 \t]", "")


def race_code(race_date: Column, venue: Column, round_: Column) -> Column:
    """The 13-character race key: yyyyMMdd, 3-letter venue, 2-digit round."""
    return F.concat(F.date_format(race_date, "yyyyMMdd"), venue,
                    F.lpad(round_.cast("string"), 2, "0"))


def race_ts_from(race_date: Column, round_: Column) -> Column:
    """Synthetic race time: midnight of the race day plus *round* hours.

    The order it gives lets earlier rounds of the same day count as history.
    """
    return F.timestamp_add("HOUR", round_, race_date.cast("timestamp_ntz"))


def race_url(base: str, round_: Column, venue_no: Column, race_date: Column,
             pad_round: bool = True) -> Column:
    """Page address ``base?rno=R&jcd=NN&hd=yyyyMMdd`` for one race."""
    rno = F.lpad(round_.cast("string"), 2, "0") if pad_round else round_.cast("string")
    return F.concat(F.lit(base), F.lit("?rno="), rno,
                    F.lit("&jcd="), F.lpad(venue_no.cast("string"), 2, "0"),
                    F.lit("&hd="), F.date_format(race_date, "yyyyMMdd"))


def race_seconds(text: Column) -> Column:
    """Race time ``m.ss.t`` to seconds (``1.49.3`` is 109.3); blank gives NULL."""
    parts = F.split(F.trim(text), r"\.")
    m = parts.getItem(0).try_cast("int")
    s = parts.getItem(1).try_cast("int")
    t = parts.getItem(2).try_cast("int")
    return F.when(F.size(parts) == 3, m * 60 + s + t / 10.0)


def meet_slot(ch: Column) -> Column:
    """One meet-result character: a digit is a finishing place, anything else NULL."""
    return F.when(ch.rlike("^[0-9]$"), ch.cast("int"))


def wind_direction(wind_code: Column, heading: Column) -> Column:
    """Wind direction label from the wind code and the venue heading.

    ``(wind - heading) mod 16`` uses ``pmod`` because ``%`` can be negative.
    Odd differences have no label and give NULL; the calm code gives 無風.
    """
    d = F.pmod(wind_code - heading, F.lit(16))
    labels = F.array(*[F.lit(x) for x in WIND_LABELS])
    return (F.when(wind_code == CALM_CODE, F.lit(CALM_LABEL))
            .when(d % 2 == 0, F.element_at(labels, (d / 2).cast("int") + 1)))


def ticket_string(*legs: Column) -> Column:
    """Join ticket legs with '-', e.g. 2-1-4."""
    return F.concat_ws("-", *[c.cast("string") for c in legs])


def passes(z: Column, threshold: Column) -> Column:
    """Bet rule: ``round(z, 9) >= round(t, 9)``; a NULL score never passes."""
    return F.coalesce(F.round(z, PASS_DECIMALS) >= F.round(threshold, PASS_DECIMALS), F.lit(False))
