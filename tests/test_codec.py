"""Frames and Protobuf bodies: known bytes, defaults, and every kind of reject."""

from pyspark.sql import functions as F

from keyfold.functions import frames, wire
from keyfold.functions.protobuf import decode_mixed, decode_test_object
from keyfold.operators.decode import decode_objects

# Known proto3 bodies of the payload messages.
TEST_OBJECT = bytes.fromhex("0a05626f782d37107d189a032001")  # box-7, 125, 410, true
ENABLED_OBJECT = bytes.fromhex("0a05626f782d37")  # box-7, false
PERSON = bytes.fromhex("0a04596172611a04486f6c74220a0a044c756e641202534b")  # Yara, no middle, Holt, Lund SK
TRANSACTION = bytes.fromhex("1204596172611a0354656f220508d40210072a044c616d70")  # Yara -> Teo $340.07 Lamp
NEG_DECIMAL_DOLLARS = bytes.fromhex("08ffffffffffffffffff01")  # dollars -1


def test_encode_matches_known_bytes(spark):
    df = spark.createDataFrame([("box-7", 125, 410, True)], "name string, val1 int, val2 int, enabled boolean")
    row = df.select(
        wire.test_object(F.col("name"), F.col("val1"), F.col("val2"), F.col("enabled")).alias("t"),
        wire.enabled_object(F.col("name"), F.lit(False)).alias("e"),
    ).first()
    assert bytes(row.t) == TEST_OBJECT
    assert bytes(row.e) == ENABLED_OBJECT


def test_encode_person_and_transaction(spark):
    df = spark.createDataFrame(
        [(("Yara", "", "Holt", ("Lund", "SK")), (0, "Yara", "Teo", (340, 7), "Lamp"))],
        "p struct<first_name:string,middle_name:string,last_name:string,home:struct<City:string,State:string>>, "
        "t struct<id:int,from:string,to:string,amount:struct<dollars:int,cents:int>,description:string>",
    )
    row = df.select(wire.person(F.col("p")).alias("p"), wire.transaction(F.col("t")).alias("t")).first()
    assert bytes(row.p) == PERSON
    assert bytes(row.t) == TRANSACTION


def test_all_defaults_is_an_empty_live_body(spark):
    df = spark.createDataFrame([("", 0, 0, False)], "name string, val1 int, val2 int, enabled boolean")
    body = df.select(wire.test_object(F.col("name"), F.col("val1"), F.col("val2"), F.col("enabled"))).first()[0]
    assert bytes(body) == b""
    dec = spark.createDataFrame([(bytearray(b""),)], "b binary").select(decode_test_object(F.col("b")).alias("d"))
    d = dec.first().d
    assert (d.ok, d.name, d.val1, d.val2, d.enabled) == (True, "", 0, 0, False)


def test_negative_int32_takes_ten_bytes(spark):
    df = spark.createDataFrame([("", -1, 0, False)], "name string, val1 int, val2 int, enabled boolean")
    body = df.select(wire.test_object(F.col("name"), F.col("val1"), F.col("val2"), F.col("enabled"))).first()[0]
    assert bytes(body) == bytes.fromhex("10ffffffffffffffffff01")
    dec = spark.createDataFrame([(bytearray(body),)], "b binary").select(decode_test_object(F.col("b")).alias("d"))
    assert dec.first().d.val1 == -1


def test_decode_mixed_by_type(spark):
    df = spark.createDataFrame(
        [("Person", bytearray(PERSON)), ("Transaction", bytearray(TRANSACTION)),
         ("Decimal", bytearray(NEG_DECIMAL_DOLLARS)), ("Transaction", bytearray(TRANSACTION[:-2])),
         (None, None)],
        "t string, b binary",
    )
    rows = df.select(decode_mixed(F.col("t"), F.col("b")).alias("d")).collect()
    p, t, dec, cut, none = [r.d for r in rows]
    assert p.ok and p.person.first_name == "Yara" and p.person.middle_name == "" and p.person.home.City == "Lund"
    assert p.transaction is None
    assert t.ok and t.transaction["from"] == "Yara" and t.transaction.amount.dollars == 340
    assert t.transaction.amount.cents == 7
    assert dec.ok and dec.person is None and dec.transaction is None
    assert cut.ok is False
    assert none is None


def _framed(schema_id: int, body: bytes) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big") + b"\x00" + body


def test_frame_header(spark):
    df = spark.createDataFrame([(bytearray(_framed(258, b"")),), (bytearray(b"\x01\x00"),), (None,)], "v binary")
    rows = df.select(frames.schema_id("v").alias("s"), frames.frame_ok("v").alias("ok")).collect()
    assert rows[0].s == 258 and rows[0].ok
    assert rows[1].s is None and not rows[1].ok
    assert rows[2].s is None
    built = spark.range(1).select(frames.frame(258, F.lit(bytearray(b"\x01\x02"))).alias("f")).first().f
    assert bytes(built) == bytes.fromhex("000000010200") + b"\x01\x02"


def test_reject_reasons_in_order(spark, small):
    from keyfold.sources.side_tables import read_registry

    # Values made up for the test: one of each verdict.
    values = [
        _framed(201, TEST_OBJECT),            # valid
        _framed(202, TEST_OBJECT),            # valid, second schema of the same message
        b"\x01" + _framed(201, TEST_OBJECT)[1:],  # wrong magic byte
        b"\x00\x00\x00",                      # too short
        _framed(201, b"")[:5] + b"\x01" + TEST_OBJECT,  # message index not 00
        _framed(999, TEST_OBJECT),            # unknown schema id
        _framed(103, PERSON),                 # another record type
        _framed(201, TEST_OBJECT[:-1]),       # body cut inside a field
        _framed(201, TEST_OBJECT[:7]),        # body cut between fields: still parses
        _framed(201, b""),                    # empty body: all defaults
        None,                                 # delete
    ]
    rows = [(bytearray(b"k"), None if v is None else bytearray(v), "object-updates", 0, i, None)
            for i, v in enumerate(values)]
    log = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                      "timestamp timestamp")
    out = decode_objects(log, read_registry(spark, small)).orderBy("offset").collect()
    assert [r.reject_reason for r in out] == [
        None, None, "bad_frame", "bad_frame", "bad_frame", "unknown_schema", "wrong_type", "bad_body",
        None, None, None,
    ]
    assert out[8].name == "box-7" and out[8].val1 == 0
    assert out[9].name == "" and out[9].enabled is False and not out[9].is_delete
    assert out[10].is_delete and out[10].name is None
