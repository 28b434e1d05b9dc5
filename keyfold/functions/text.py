"""Readable renderings of records, as built-in string expressions.

Text fields are copied exactly: nothing is trimmed, case-folded or
normalised. Unset message fields arrive as '' (and 0 / false) from the codec.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad_right(c: Column, width: int) -> Column:
    """Pads with spaces to at least ``width`` characters; longer text is kept whole.

    ``rpad`` alone would cut longer text, which a minimum width must not do.
    """
    return F.when(F.char_length(c) >= width, c).otherwise(F.rpad(c, width, " "))


def or_default(c: Column, default: str) -> Column:
    """``c`` unless it is null or empty, else ``default``."""
    return F.when(F.coalesce(F.char_length(c), F.lit(0)) > 0, c).otherwise(F.lit(default))


def person_line(person: Column) -> Column:
    """'first middle last - City, State'; an unset middle name leaves two spaces."""
    home = person.getField("home")

    def part(c: Column) -> Column:
        return F.coalesce(c, F.lit(""))

    return F.concat(
        part(person.getField("first_name")), F.lit(" "),
        part(person.getField("middle_name")), F.lit(" "),
        part(person.getField("last_name")), F.lit(" - "),
        part(home.getField("City")), F.lit(", "),
        part(home.getField("State")),
    )


def transaction_line(transaction: Column) -> Column:
    """'from -> to : $D.CC for description', with '?', '??', '???' for empty parts.

    Cents are zero-padded to two characters, sign included, so 5 prints '05'
    and -5 prints '-5'. An absent amount prints '$0.00'.
    """
    amount = transaction.getField("amount")
    d = F.coalesce(amount.getField("dollars"), F.lit(0))
    c = F.coalesce(amount.getField("cents"), F.lit(0))
    return F.concat(
        or_default(transaction.getField("from"), "?"), F.lit(" -> "),
        or_default(transaction.getField("to"), "??"), F.lit(" : $"),
        F.format_string("%d.%02d", d, c), F.lit(" for "),
        or_default(transaction.getField("description"), "???"),
    )


def object_fields(name: Column, val1: Column, val2: Column, enabled: Column) -> Column:
    """'name|val1|val2|enabled' with integers in decimal and booleans as true/false."""
    return F.concat_ws("|", name, val1.cast("string"), val2.cast("string"), enabled.cast("string"))


def store_entry(key: Column, fields: Column) -> Column:
    """'key => fields', the way a store scan prints one entry."""
    return F.concat(key, F.lit(" => "), fields)


def consumed_line(topic: Column, key: Column, value: Column) -> Column:
    """'Consumed event from topic T: key = K value = V'; K padded to 10, null as 'null'."""
    k = pad_right(F.coalesce(key, F.lit("null")), 10)
    v = F.coalesce(value, F.lit("null"))
    return F.concat(F.lit("Consumed event from topic "), topic, F.lit(": key = "), k, F.lit(" value = "), v)
