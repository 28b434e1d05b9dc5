"""A slow, independent re-implementation: plain Python over the Parquet files.

Used by the tests to check the Spark jobs record by record. It parses the
Protobuf wire format by hand instead of using the codec under test.
"""

from __future__ import annotations

import pyarrow.parquet as pq

def load(path: str, table: str) -> list[dict]:
    return pq.read_table(f"{path}/{table}.parquet").to_pylist()


def distinct(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        ident = (r["topic"], r["partition"], r["offset"])
        if ident not in seen:
            seen.add(ident)
            out.append(r)
    return out


def registry(path: str) -> dict[int, str]:
    return {r["schema_id"]: r["record_type"] for r in load(path, "schema_registry")}


def text(b: bytes | None) -> str | None:
    return None if b is None else b.decode("utf-8", errors="replace")


class Malformed(Exception):
    pass


def _varint(buf: bytes, i: int) -> tuple[int, int]:
    shift = result = 0
    while True:
        if i >= len(buf) or shift > 63:
            raise Malformed()
        b = buf[i]
        i += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, i
        shift += 7


def fields(buf: bytes) -> dict[int, list[tuple[int, object]]]:
    """Field number -> [(wire type, raw value)], or Malformed."""
    out: dict[int, list] = {}
    i = 0
    while i < len(buf):
        tag, i = _varint(buf, i)
        num, wire = tag >> 3, tag & 7
        if num == 0:
            raise Malformed()
        if wire == 0:
            v, i = _varint(buf, i)
        elif wire == 1:
            if i + 8 > len(buf):
                raise Malformed()
            v, i = buf[i:i + 8], i + 8
        elif wire == 2:
            n, i = _varint(buf, i)
            if i + n > len(buf):
                raise Malformed()
            v, i = buf[i:i + n], i + n
        elif wire == 5:
            if i + 4 > len(buf):
                raise Malformed()
            v, i = buf[i:i + 4], i + 4
        else:
            raise Malformed()
        out.setdefault(num, []).append((wire, v))
    return out


def _int32(v: int) -> int:
    v &= 0xFFFFFFFF
    return v - (1 << 32) if v >= 1 << 31 else v


def _get(f, num, wire, default):
    vals = [v for w, v in f.get(num, []) if w == wire]
    return vals[-1] if vals else default


def _str(f, num) -> str:
    return _get(f, num, 2, b"").decode("utf-8")


def _msg(f, num) -> dict:
    merged: dict = {}
    for w, v in f.get(num, []):
        if w == 2:
            for k, lst in fields(v).items():
                merged.setdefault(k, []).extend(lst)
    return merged


def parse(record_type: str, body: bytes) -> dict:
    """Decoded message as a dict (unset fields as defaults); Malformed if not a complete parse."""
    try:
        f = fields(body)
        if record_type == "TestObject":
            return {"name": _str(f, 1), "val1": _int32(_get(f, 2, 0, 0)), "val2": _int32(_get(f, 3, 0, 0)),
                    "enabled": _get(f, 4, 0, 0) != 0}
        if record_type == "EnabledObject":
            return {"name": _str(f, 1), "enabled": _get(f, 2, 0, 0) != 0}
        if record_type == "Person":
            home = _msg(f, 4)
            return {"first_name": _str(f, 1), "middle_name": _str(f, 2), "last_name": _str(f, 3),
                    "home": {"City": _str(home, 1), "State": _str(home, 2)}}
        if record_type == "Transaction":
            amount = _msg(f, 4)
            return {"id": _int32(_get(f, 1, 0, 0)), "from": _str(f, 2), "to": _str(f, 3),
                    "amount": {"dollars": _int32(_get(amount, 1, 0, 0)), "cents": _int32(_get(amount, 2, 0, 0))},
                    "description": _str(f, 5)}
        if record_type == "Location":
            return {"City": _str(f, 1), "State": _str(f, 2)}
        if record_type == "Decimal":
            return {"dollars": _int32(_get(f, 1, 0, 0)), "cents": _int32(_get(f, 2, 0, 0))}
    except (Malformed, UnicodeDecodeError) as e:
        raise Malformed() from e
    raise KeyError(record_type)


def frame_verdict(value: bytes | None, reg: dict[int, str], expected: tuple[str, ...] | None):
    """(status, record_type, decoded) of one value; status as the validation report names it."""
    if value is None:
        return "null_value", None, None
    if len(value) < 6 or value[0] != 0 or value[5] != 0:
        return "bad_frame", None, None
    sid = int.from_bytes(value[1:5], "big", signed=True)
    rt = reg.get(sid)
    if rt is None:
        return "unknown_schema", None, None
    if expected is not None and rt not in expected:
        return "wrong_type", rt, None
    try:
        return "ok", rt, parse(rt, value[6:])
    except Malformed:
        return "bad_body", rt, None


def route(rows: list[dict], reg: dict[int, str], threshold: int = 200) -> dict[tuple, tuple]:
    """(partition, offset) -> (outcome, branch, key text, reason) for each distinct record."""
    out = {}
    for r in distinct(rows):
        k = text(r["key"])
        pos = (r["partition"], r["offset"])
        if k is None:
            out[pos] = ("rejected", None, None, "null_key")
            continue
        branch = "ids" if k.startswith("ID") else "transactions" if k.startswith("Tr") else "Unknown"
        if branch != "transactions":
            out[pos] = ("ids", branch, k, None)
            continue
        status, rt, dec = frame_verdict(r["value"], reg, None)
        if status == "null_value":
            out[pos] = ("rejected", branch, k, "null_value")
        elif status != "ok":
            out[pos] = ("rejected", branch, k, "bad_payload")
        elif rt != "Transaction":
            out[pos] = ("rejected", branch, k, "wrong_type")
        elif dec["amount"]["dollars"] > threshold:
            out[pos] = ("transactions", branch, k, None)
        else:
            out[pos] = ("dropped", branch, k, None)
    return out


def object_changes(rows: list[dict], reg: dict[int, str]) -> list[dict]:
    """Accepted records of the object log, in no particular order."""
    out = []
    for r in distinct(rows):
        if r["key"] is None:
            continue
        status, rt, dec = frame_verdict(r["value"], reg, ("TestObject",))
        if status not in ("ok", "null_value"):
            continue
        out.append({"key": text(r["key"]), "partition": r["partition"], "offset": r["offset"],
                    "timestamp": r["timestamp"], "is_delete": r["value"] is None, **(dec or {})})
    return out


def latest_by_key(changes: list[dict]) -> dict[str, dict]:
    best: dict[str, dict] = {}
    for c in changes:
        cur = best.get(c["key"])
        if cur is None or (c["offset"], c["partition"]) > (cur["offset"], cur["partition"]):
            best[c["key"]] = c
    return {k: v for k, v in best.items() if not v["is_delete"]}
