"""The JVM-side proto3 writer agrees byte for byte with the protobuf runtime."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyfold.functions import wire
from keyfold.functions.protobuf import message_class

INT32 = st.integers(min_value=-(2**31), max_value=2**31 - 1)
TEXT = st.text(max_size=300)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(TEXT, INT32, INT32, st.booleans()), min_size=1, max_size=40))
def test_test_object_and_enabled_object(spark, rows):
    df = spark.createDataFrame(rows, "name string, val1 int, val2 int, enabled boolean")
    out = df.select(
        wire.test_object(F.col("name"), F.col("val1"), F.col("val2"), F.col("enabled")).alias("t"),
        wire.enabled_object(F.col("name"), F.col("enabled")).alias("e"),
    ).collect()
    t_cls, e_cls = message_class("TestObject"), message_class("EnabledObject")
    for (name, v1, v2, en), r in zip(rows, out):
        assert bytes(r.t) == t_cls(name=name, val1=v1, val2=v2, enabled=en).SerializeToString()
        assert bytes(r.e) == e_cls(name=name, enabled=en).SerializeToString()


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT, st.one_of(st.none(), st.tuples(TEXT, TEXT)), INT32,
                          st.one_of(st.none(), st.tuples(INT32, INT32))), min_size=1, max_size=30))
def test_person_and_transaction(spark, rows):
    data = [((a, b, a, home), (i, a, b, amount, b)) for a, b, home, i, amount in rows]
    df = spark.createDataFrame(
        data,
        "p struct<first_name:string,middle_name:string,last_name:string,home:struct<City:string,State:string>>, "
        "t struct<id:int,from:string,to:string,amount:struct<dollars:int,cents:int>,description:string>",
    )
    out = df.select(wire.person(F.col("p")).alias("p"), wire.transaction(F.col("t")).alias("t")).collect()
    p_cls, t_cls = message_class("Person"), message_class("Transaction")
    for (a, b, home, i, amount), r in zip(rows, out):
        p = p_cls(first_name=a, middle_name=b, last_name=a)
        if home is not None:
            p.home.SetInParent()
            p.home.City, p.home.State = home
        t = t_cls(id=i, to=b, description=b)
        setattr(t, "from", a)
        if amount is not None:
            t.amount.SetInParent()
            t.amount.dollars, t.amount.cents = amount
        assert bytes(r.p) == p.SerializeToString()
        assert bytes(r.t) == t.SerializeToString()
