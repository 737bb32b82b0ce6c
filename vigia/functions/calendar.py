"""Calendar fields of an activation time, as Column expressions.

Label values are Portuguese because the stored tables hold them that way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day periods by hour: 6-11, 12-17, 18-23; hours 0-5 and unknown hours fall to
# the last label.
MORNING, AFTERNOON, NIGHT, SMALL_HOURS = "Manhã", "Tarde", "Noite", "Madrugada"

# Weekday names from Sunday (Spark's dayofweek 1) to Saturday (7).
WEEKDAY_NAMES = ["Domingo", "Segunda-feira", "Terça-feira", "Quarta-feira",
                 "Quinta-feira", "Sexta-feira", "Sábado"]

YES, NO = "Sim", "Não"


def event_date(ts: Column) -> Column:
    return F.to_date(ts)


def event_hour(ts: Column) -> Column:
    return F.hour(ts)


def day_period_of_hour(hour: Column) -> Column:
    return (F.when((hour >= 6) & (hour < 12), F.lit(MORNING))
            .when((hour >= 12) & (hour < 18), F.lit(AFTERNOON))
            .when((hour >= 18) & (hour < 24), F.lit(NIGHT))
            .otherwise(F.lit(SMALL_HOURS)))


def day_period(ts: Column) -> Column:
    """'Manhã', 'Tarde', 'Noite', else (NULL time too) 'Madrugada'."""
    return day_period_of_hour(F.hour(ts))


def weekday_name_of_number(day: Column) -> Column:
    return F.try_element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), day)


def weekday_name(ts: Column) -> Column:
    """Portuguese weekday name; NULL time gives NULL."""
    return weekday_name_of_number(F.dayofweek(ts))


def weekend_flag(ts: Column) -> Column:
    """'Sim' on Saturday and Sunday; other days and NULL 'Não'."""
    return F.when(F.dayofweek(ts).isin(1, 7), F.lit(YES)).otherwise(F.lit(NO))


def minutes_ago(ts: Column, now: Column) -> Column:
    """Whole epoch seconds from ``ts`` to ``now`` over 60, halves away from zero."""
    seconds = F.unix_timestamp(now) - F.unix_timestamp(ts)
    return F.round(seconds / F.lit(60.0), 0)


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded down (microsecond exact)."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(60_000_000)).cast("long")


def week_start(d: Column) -> Column:
    """Monday of the week holding date ``d``."""
    return F.date_trunc("week", d).cast("date")
