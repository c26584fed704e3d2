"""Nested binary records: a parent with repeated children, stored as protobuf bytes.

The message types are declared here (``Record`` with ``id`` and repeated
``Person`` children holding ``name``, ``id`` and optional ``email``).
Encoding and decoding run batch-wise in Arrow through ``mapInArrow``; the
stored table and every projection of it stay ordinary DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PERSON = T.StructType([T.StructField("name", T.StringType()), T.StructField("id", T.IntegerType()),
                       T.StructField("email", T.StringType())])
RECORD = T.StructType([T.StructField("id", T.LongType()), T.StructField("person", T.ArrayType(PERSON))])
ENCODED = T.StructType([T.StructField("id", T.LongType()), T.StructField("payload", T.BinaryType())])


def _message_class():
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fd = descriptor_pb2.FileDescriptorProto(name="clickweave_records.proto", package="clickweave",
                                            syntax="proto2")
    person = fd.message_type.add(name="Person")
    person.field.add(name="name", number=1, type=9, label=1)
    person.field.add(name="id", number=2, type=5, label=1)
    person.field.add(name="email", number=3, type=9, label=1)
    record = fd.message_type.add(name="Record")
    record.field.add(name="id", number=1, type=3, label=1)
    record.field.add(name="person", number=2, type=11, label=3, type_name=".clickweave.Person")
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fd)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("clickweave.Record"))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cls = _message_class()
    for batch in batches:
        ids, payloads = [], []
        for row in batch.to_pylist():
            msg = cls(id=row["id"])
            for p in row["person"] or []:
                child = msg.person.add()
                if p.get("name") is not None:
                    child.name = p["name"]
                if p.get("id") is not None:
                    child.id = p["id"]
                if p.get("email") is not None:
                    child.email = p["email"]
            ids.append(row["id"])
            payloads.append(msg.SerializeToString())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(payloads, pa.binary())],
                                         names=["id", "payload"])


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cls = _message_class()
    for batch in batches:
        out = []
        for payload in batch.column("payload").to_pylist():
            msg = cls.FromString(payload)
            out.append({"id": msg.id if msg.HasField("id") else None,
                        "person": [{"name": p.name if p.HasField("name") else None,
                                    "id": p.id if p.HasField("id") else None,
                                    "email": p.email if p.HasField("email") else None} for p in msg.person]})
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
            ("id", pa.int64()),
            ("person", pa.list_(pa.struct([("name", pa.string()), ("id", pa.int32()), ("email", pa.string())])))]))


def _ship_by_value() -> None:
    # Python workers may not have this package installed; send the codec with the task.
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def encode_records(df: DataFrame) -> DataFrame:
    """``(id, person)`` records → ``(id, payload)`` protobuf bytes."""
    _ship_by_value()
    return df.select("id", "person").mapInArrow(_encode, ENCODED)


def decode_records(df: DataFrame) -> DataFrame:
    """``payload`` protobuf bytes → ``(id, person)`` records."""
    _ship_by_value()
    return df.select("payload").mapInArrow(_decode, RECORD)
