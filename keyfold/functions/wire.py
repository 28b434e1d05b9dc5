"""proto3 encoding as built-in Column expressions.

Writing the wire format needs no parser: a varint is the value's 7-bit groups
(low first) with a continuation bit, a string is its UTF-8 length as a varint
followed by the bytes, and fields at their default value are omitted. Built
from shifts, masks and ``concat``, encoding stays in the JVM instead of passing
rows through Python. A varint is one expression applied to each of its groups:
written out group by group, a message of a few fields becomes more generated
code than the JVM compiles. Inputs are referenced several times, so apply these
to plain columns rather than to large computed expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VARINT, LENGTH_DELIMITED = 0, 2
EVERY_BYTE = bytearray(range(256))


def _empty() -> Column:
    return F.lit(bytearray())


def _keep_if(data: Column, keep: Column) -> Column:
    """``data`` when ``keep`` holds, else empty bytes, without a conditional.

    Spark only shares a repeated subexpression between evaluations that
    always run; inside a ``when`` branch every copy of an input would be
    generated again. Cutting to length zero keeps all references unconditional.
    """
    return F.substring(data, F.lit(1), F.coalesce(keep, F.lit(False)).cast("int") * F.lit(2**31 - 1))


def null_unless(present: Column, data: Column) -> Column:
    """``data`` where ``present`` holds, else null; ``data`` stays outside any conditional."""
    marker = F.when(F.coalesce(present, F.lit(False)), _empty()).otherwise(F.lit(None).cast("binary"))
    return F.concat(marker, data)


def varint(value: Column, max_bytes: int = 10) -> Column:
    """Varint bytes of a bigint read as unsigned 64-bit (so a negative int32 takes ten bytes).

    ``max_bytes`` may be lowered for values known to be small, such as byte
    lengths (five bytes cover any int), which leaves fewer groups to look at.
    """
    shifts = F.array(*[F.lit(7 * i) for i in range(max_bytes)])

    def rest(v: Column, shift: Column) -> Column:
        return F.call_function("shiftrightunsigned", v, shift)

    def with_group(v: Column, done: Column, shift: Column) -> Column:
        group = rest(v, shift)
        more = (F.shiftrightunsigned(group, 7) != 0).cast("int") * F.lit(0x80)
        byte = group.bitwiseAND(F.lit(0x7F)).bitwiseOR(more).cast("int")
        return F.concat(done, F.substring(F.lit(EVERY_BYTE), byte + 1, F.lit(1)))

    def encoded(v: Column) -> Column:
        used = F.filter(shifts, lambda shift: (shift == 0) | (rest(v, shift) != 0))
        return F.aggregate(used, _empty(), lambda done, shift: with_group(v, done, shift))

    # An array of one value, so that the value is computed once and not at each use.
    return F.transform(F.array(value.cast("bigint")), encoded)[0]


def tag(number: int, wire_type: int) -> Column:
    key = (number << 3) | wire_type
    out = []
    while True:
        low = key & 0x7F
        key >>= 7
        out.append(low | (0x80 if key else 0))
        if not key:
            break
    return F.lit(bytearray(out))


def int_field(number: int, value: Column) -> Column:
    """An int32/bool field; omitted when zero or null."""
    v = F.coalesce(value.cast("bigint"), F.lit(0))
    return _keep_if(F.concat(tag(number, VARINT), varint(v)), v != 0)


def bool_field(number: int, value: Column) -> Column:
    return int_field(number, F.coalesce(value, F.lit(False)).cast("int"))


def bytes_field(number: int, data: Column) -> Column:
    """A length-delimited field; omitted when empty or null."""
    d = F.coalesce(data, _empty())
    n = F.length(d)
    return _keep_if(F.concat(tag(number, LENGTH_DELIMITED), varint(n, 5), d), n > 0)


def string_field(number: int, text: Column) -> Column:
    return bytes_field(number, F.encode(F.coalesce(text, F.lit("")), "UTF-8"))


def message_field(number: int, body: Column, present: Column) -> Column:
    """A nested message: written whenever it is set, even with an empty body."""
    b = F.coalesce(body, _empty())
    return _keep_if(F.concat(tag(number, LENGTH_DELIMITED), varint(F.length(b), 5), b), present)


def test_object(name: Column, val1: Column, val2: Column, enabled: Column) -> Column:
    """TestObject body: name 1, val1 2, val2 3, enabled 4."""
    return F.concat(string_field(1, name), int_field(2, val1), int_field(3, val2), bool_field(4, enabled))


def enabled_object(name: Column, enabled: Column) -> Column:
    """EnabledObject body: name 1, enabled 2."""
    return F.concat(string_field(1, name), bool_field(2, enabled))


def location(home: Column) -> Column:
    """Location body: City 1, State 2."""
    return F.concat(string_field(1, home.getField("City")), string_field(2, home.getField("State")))


def decimal(amount: Column) -> Column:
    """Decimal body: dollars 1, cents 2."""
    return F.concat(int_field(1, amount.getField("dollars")), int_field(2, amount.getField("cents")))


def person(p: Column, home_body: Column | None = None) -> Column:
    """Person body: first, middle, last name 1-3, home Location 4.

    Pass ``home_body`` (a column holding ``location(home)``) when encoding
    many rows, so the nested body is computed once instead of inlined at
    every use.
    """
    home = p.getField("home")
    body = location(home) if home_body is None else home_body
    return F.concat(
        string_field(1, p.getField("first_name")),
        string_field(2, p.getField("middle_name")),
        string_field(3, p.getField("last_name")),
        message_field(4, body, home.isNotNull()),
    )


def transaction(t: Column, amount_body: Column | None = None) -> Column:
    """Transaction body: id 1, from 2, to 3, amount Decimal 4, description 5 (see ``person`` on nesting)."""
    amount = t.getField("amount")
    body = decimal(amount) if amount_body is None else amount_body
    return F.concat(
        int_field(1, t.getField("id")),
        string_field(2, t.getField("from")),
        string_field(3, t.getField("to")),
        message_field(4, body, amount.isNotNull()),
        string_field(5, t.getField("description")),
    )
