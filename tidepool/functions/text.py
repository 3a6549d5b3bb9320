"""Text renderings: tab-separated rows and alert lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert text of the fraud job: a warning sign (U+26A0 U+FE0F), one space,
# then the account id in plain decimal.
ALERT_PREFIX = "⚠️ FRAUD ALERT for accountId="


def alert_text(account_id: Column) -> Column:
    """The alert line for an account id."""
    return F.concat(F.lit(ALERT_PREFIX), account_id.cast("string"))


def _tsv_field(c: Column) -> Column:
    # TSV escaping: backslash, tab and newline are written as \\ \t \n;
    # NULL is written as \N so that it cannot be mistaken for text.
    text = c.cast("string")
    escaped = F.replace(F.replace(F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")),
                                            F.lit("\t"), F.lit("\\t")),
                                  F.lit("\n"), F.lit("\\n")),
                        F.lit("\r"), F.lit("\\r"))
    return F.coalesce(escaped, F.lit("\\N"))


def tsv_line(event_date: Column, *numbers: Column) -> Column:
    """One TSV line (without its newline) for a stored row.

    The date is written as yyyy-MM-dd and integers in plain ASCII decimal,
    in the column order of the destination's insert statement.
    """
    fields = [_tsv_field(event_date.cast("string"))]
    fields += [_tsv_field(n) for n in numbers]
    return F.concat_ws("\t", *fields)
