"""Message encoding and the Kafka envelope mapping."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from scorestream import schemas
from scorestream.operators import messages
from scorestream.streaming.source import kafka_to_envelope

UUID_SHAPE = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def test_encoded_messages_have_unique_ids_and_utc_text(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # Made-up stored events, one of them twice, one at epoch 0, one before 1970.
        rows = [("u1", "A", 3, 1772409658811, " x"), ("u1", "A", 3, 1772409658811, " x"), (" u2", "b", -1, 0, ""),
                ("u3", "C", 5, -1500, "y")]
        events = spark.createDataFrame(rows, schemas.GAME_EVENTS)
        out = messages.encode_event_messages(events, run_token=42).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    ids = [r.event_id for r in out]
    assert len(set(ids)) == 4 and all(UUID_SHAPE.match(i) for i in ids)
    by_ts = {r.attributes["timestamp"]: r for r in out}
    assert by_ts["1772409658811"].value.startswith("u1,A,3, 1772409658811, 2026-03-02 00:00:58.000,")
    assert by_ts["0"].value == f" u2,b,-1, 0, 1970-01-01 00:00:00.000,{by_ts['0'].event_id}"
    assert by_ts["-1500"].value.startswith("u3,C,5, -1500, 1969-12-31 23:59:58.000,")
    assert all(r.attributes["unique_id"] == r.event_id + "_event" and len(r.attributes) == 2 for r in out)


def test_kafka_records_map_onto_the_envelope(spark):
    # Made-up Kafka records: full headers, no headers, and an extra header.
    when = dt.datetime(2026, 3, 2, 0, 4, 16, tzinfo=dt.timezone.utc)
    schema = (
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int, headers array<struct<key:string,value:binary>>"
    )
    rows = [
        (None, b"u,T,1, 5, t,e1", "scores", 0, 7, when, 0, [("timestamp", b"1772409856351"), ("unique_id", b"e1_event"), ("source", b"web")]),
        (None, b"u,T,2, 5, t,e2", "scores", 1, 8, when, 0, None),
    ]
    envelope = kafka_to_envelope(spark.createDataFrame(rows, schema))
    assert envelope.schema.names == schemas.SCORE_MESSAGES.names
    got = {r.message_id: r for r in envelope.collect()}
    assert got["scores/0/7"].attributes == {"timestamp": "1772409856351", "unique_id": "e1_event"}
    assert got["scores/1/8"].attributes is None
    timed = messages.read_event_messages(envelope).filter(F.col("event_time").isNotNull())
    assert [r.message_id for r in timed.collect()] == ["scores/0/7"]


def test_encoded_stored_events_have_one_unique_id_each(spark, small_dir):
    from scorestream.plans import queries
    from scorestream.sources import tables

    encoded = queries.encode_event_messages(spark, small_dir)
    assert encoded.count() == encoded.select("event_id").distinct().count() == tables.game_events(spark, small_dir).count()
