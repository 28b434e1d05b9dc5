"""Protobuf bodies of the log payloads, decoded in Arrow batches.

Spark's own ``from_protobuf`` needs a connector jar, so the bodies are parsed
by the installed ``protobuf`` runtime inside Arrow UDFs: Spark hands each
Python worker a column batch, the worker parses every body with compiled
(upb) message classes and returns typed Arrow columns. Frame headers, joins and
everything else stay in the JVM.

Message classes are built from descriptors declared here, so no generated code
or ``protoc`` is needed on the executors. Decoding is by field number only, so
two messages with the same fields in different packages decode alike. Writing
bodies needs no parser and stays in the JVM (``keyfold.functions.wire``).
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# proto3 field types used by the messages (FieldDescriptorProto.Type values).
_STRING, _INT32, _BOOL, _MESSAGE = 9, 5, 8, 11

# The six message types carried by the logs, fields in field-number order.
MESSAGES: dict[str, list[tuple[str, int, str | None]]] = {
    "Location": [("City", _STRING, None), ("State", _STRING, None)],
    "Person": [
        ("first_name", _STRING, None),
        ("middle_name", _STRING, None),
        ("last_name", _STRING, None),
        ("home", _MESSAGE, "Location"),
    ],
    "Decimal": [("dollars", _INT32, None), ("cents", _INT32, None)],
    "Transaction": [
        ("id", _INT32, None),
        ("from", _STRING, None),
        ("to", _STRING, None),
        ("amount", _MESSAGE, "Decimal"),
        ("description", _STRING, None),
    ],
    "TestObject": [
        ("name", _STRING, None),
        ("val1", _INT32, None),
        ("val2", _INT32, None),
        ("enabled", _BOOL, None),
    ],
    "EnabledObject": [("name", _STRING, None), ("enabled", _BOOL, None)],
}

LOCATION_TYPE = T.StructType([T.StructField("City", T.StringType()), T.StructField("State", T.StringType())])
PERSON_TYPE = T.StructType(
    [
        T.StructField("first_name", T.StringType()),
        T.StructField("middle_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("home", LOCATION_TYPE),
    ]
)
DECIMAL_TYPE = T.StructType([T.StructField("dollars", T.IntegerType()), T.StructField("cents", T.IntegerType())])
TRANSACTION_TYPE = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("from", T.StringType()),
        T.StructField("to", T.StringType()),
        T.StructField("amount", DECIMAL_TYPE),
        T.StructField("description", T.StringType()),
    ]
)
TEST_OBJECT_TYPE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("val1", T.IntegerType()),
        T.StructField("val2", T.IntegerType()),
        T.StructField("enabled", T.BooleanType()),
    ]
)

# Decoded TestObject: ok is false when the body is not a complete parse.
OBJECT_DECODE_TYPE = T.StructType([T.StructField("ok", T.BooleanType())] + TEST_OBJECT_TYPE.fields)
# Decoded mixed payload: only the struct named by the record type is filled.
MIXED_DECODE_TYPE = T.StructType(
    [
        T.StructField("ok", T.BooleanType()),
        T.StructField("person", PERSON_TYPE),
        T.StructField("transaction", TRANSACTION_TYPE),
    ]
)

def _file_proto():
    from google.protobuf import descriptor_pb2

    fdp = descriptor_pb2.FileDescriptorProto(name="keyfold_payloads.proto", package="keyfold", syntax="proto3")
    for msg_name, fields in MESSAGES.items():
        m = fdp.message_type.add(name=msg_name)
        for number, (field_name, ftype, ref) in enumerate(fields, start=1):
            f = m.field.add(name=field_name, number=number, type=ftype, label=1)
            if ref:
                f.type_name = f".keyfold.{ref}"
    return fdp


def message_class(name: str):
    """Compiled message class for one of ``MESSAGES``.

    The descriptors are added to the process's default pool once; the runtime
    caches the class per descriptor, so nothing here holds state that would
    travel with the pickled codec.
    """
    from google.protobuf import descriptor_pool, message_factory

    pool = descriptor_pool.Default()
    try:
        desc = pool.FindMessageTypeByName(f"keyfold.{name}")
    except KeyError:
        pool.Add(_file_proto())
        desc = pool.FindMessageTypeByName(f"keyfold.{name}")
    return message_factory.GetMessageClass(desc)


def _parse(msg, body: bytes) -> bool:
    try:
        msg.ParseFromString(body)
        return True
    except Exception:
        return False


def _decode_objects(bodies: pa.Array) -> pa.Array:
    msg = message_class("TestObject")()
    ok, name, val1, val2, enabled, null = [], [], [], [], [], []
    for b in bodies.to_pylist():
        if b is None:
            null.append(True)
            ok.append(None), name.append(None), val1.append(None), val2.append(None), enabled.append(None)
            continue
        null.append(False)
        if _parse(msg, b):
            ok.append(True), name.append(msg.name), val1.append(msg.val1), val2.append(msg.val2)
            enabled.append(msg.enabled)
        else:
            ok.append(False), name.append(None), val1.append(None), val2.append(None), enabled.append(None)
    return pa.StructArray.from_arrays(
        [
            pa.array(ok, pa.bool_()),
            pa.array(name, pa.string()),
            pa.array(val1, pa.int32()),
            pa.array(val2, pa.int32()),
            pa.array(enabled, pa.bool_()),
        ],
        names=["ok", "name", "val1", "val2", "enabled"],
        mask=pa.array(null, pa.bool_()),
    )


def _decode_mixed(record_types: pa.Array, bodies: pa.Array) -> pa.Array:
    msgs = {n: message_class(n)() for n in MESSAGES}
    n_rows = len(bodies)
    ok, null = [], []
    p_mask, p_first, p_middle, p_last, p_city, p_state = [], [], [], [], [], []
    t_mask, t_id, t_from, t_to, t_dollars, t_cents, t_desc = [], [], [], [], [], [], []
    for rt, b in zip(record_types.to_pylist(), bodies.to_pylist()):
        msg = msgs.get(rt) if b is not None else None
        parsed = msg is not None and _parse(msg, b)
        null.append(msg is None)
        ok.append(parsed if msg is not None else None)
        is_person = parsed and rt == "Person"
        is_trans = parsed and rt == "Transaction"
        p_mask.append(not is_person)
        if is_person:
            home = msg.home
            p_first.append(msg.first_name), p_middle.append(msg.middle_name), p_last.append(msg.last_name)
            p_city.append(home.City), p_state.append(home.State)
        else:
            p_first.append(None), p_middle.append(None), p_last.append(None), p_city.append(None), p_state.append(None)
        t_mask.append(not is_trans)
        if is_trans:
            amount = msg.amount
            t_id.append(msg.id), t_from.append(getattr(msg, "from")), t_to.append(msg.to)
            t_dollars.append(amount.dollars), t_cents.append(amount.cents), t_desc.append(msg.description)
        else:
            t_id.append(None), t_from.append(None), t_to.append(None)
            t_dollars.append(None), t_cents.append(None), t_desc.append(None)
    s = pa.string()
    home = pa.StructArray.from_arrays([pa.array(p_city, s), pa.array(p_state, s)], names=["City", "State"])
    person = pa.StructArray.from_arrays(
        [pa.array(p_first, s), pa.array(p_middle, s), pa.array(p_last, s), home],
        names=["first_name", "middle_name", "last_name", "home"],
        mask=pa.array(p_mask, pa.bool_()),
    )
    amount = pa.StructArray.from_arrays(
        [pa.array(t_dollars, pa.int32()), pa.array(t_cents, pa.int32())], names=["dollars", "cents"]
    )
    transaction = pa.StructArray.from_arrays(
        [pa.array(t_id, pa.int32()), pa.array(t_from, s), pa.array(t_to, s), amount, pa.array(t_desc, s)],
        names=["id", "from", "to", "amount", "description"],
        mask=pa.array(t_mask, pa.bool_()),
    )
    assert len(person) == n_rows
    return pa.StructArray.from_arrays(
        [pa.array(ok, pa.bool_()), person, transaction],
        names=["ok", "person", "transaction"],
        mask=pa.array(null, pa.bool_()),
    )


# The codec travels to executors by value, so workers need only pyarrow and
# protobuf installed, not this package.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))

# Marked nondeterministic only so that the optimizer never copies a decode
# call into a pushed-down filter, which would parse every body twice.
_decode_objects_udf = F.arrow_udf(_decode_objects, OBJECT_DECODE_TYPE).asNondeterministic()
_decode_mixed_udf = F.arrow_udf(_decode_mixed, MIXED_DECODE_TYPE).asNondeterministic()


def decode_test_object(body: Column) -> Column:
    """struct<ok, name, val1, val2, enabled> of a TestObject body; null body gives null."""
    return _decode_objects_udf(body)


def decode_mixed(record_type: Column, body: Column) -> Column:
    """struct<ok, person, transaction> of a body of ``record_type``.

    Any known message type is checked for a complete parse; only Person and
    Transaction bodies fill their struct. A null body or an unknown type gives
    null.
    """
    return _decode_mixed_udf(record_type, body)
