"""Message encoding, decoding, the keep filter and rejection reasons."""

import json

from pyspark.sql import functions as F

from compare import data_dir
from txnflow.layouts import RAW_FIELDS
from txnflow.operators.messages import decode_messages, encode_messages, rejection_reason, valid_messages
from txnflow.plans import messages as plans
from txnflow.sources.tables import raw_transactions


def test_decode_inverts_encode_on_the_raw_file(spark):
    raw = raw_transactions(spark, data_dir("odd")).select(*[F.col(f"`{f}`") for f in RAW_FIELDS])
    encoded = encode_messages(raw)
    as_topic = encoded.select(F.col("message_key").cast("binary").alias("key"),
                              F.col("message_value").cast("binary").alias("value"))
    decoded = decode_messages(as_topic, keep=[]).select(*[F.col(f"`{f}`") for f in RAW_FIELDS])
    assert decoded.exceptAll(raw).count() == 0 and raw.exceptAll(decoded).count() == 0


def test_encode_keeps_every_field_as_text(spark):
    # made-up row for the test, with a null and Unicode text
    row = tuple(f"v{i}" for i in range(13)) + (None, "Có")
    df = spark.createDataFrame([row], ", ".join(f"`{f}` string" for f in RAW_FIELDS))
    msg = encode_messages(df).first()
    obj = json.loads(msg["message_value"])
    assert list(obj) == RAW_FIELDS and obj["Errors?"] is None and obj["Is Fraud?"] == "Có"
    assert msg["message_key"] == "v1"


def test_encode_requires_all_fields(spark):
    df = spark.createDataFrame([("1",)], "User string")
    try:
        encode_messages(df)
    except ValueError as err:
        assert "Card" in str(err)
    else:
        raise AssertionError("missing columns were accepted")


def test_decode_odd_values(spark):
    # made-up messages: malformed JSON, numbers, a key in other case, null value
    values = [b'{"User": 10025, "Card": 1, "is fraud?": "No"}', b'{"User": ', None,
              b'{"User": "1", "Card": "2", "Year": "2024", "Month": "1", "Day": "7", "Time": "06:21",'
              b' "Errors?": "", "Is Fraud?": "No", "extra": 1}']
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    rows = decode_messages(df, keep=[]).select("User", "Card", "`Is Fraud?`", rejection_reason().alias("r")).collect()
    assert [tuple(r) for r in rows] == [("10025", "1", None, "fraud"), (None, None, None, "undecodable"),
                                         (None, None, None, "undecodable"), ("1", "2", "No", None)]


def test_keep_filter_is_exact(spark):
    base = {f: "x" for f in RAW_FIELDS}
    base.update({"Errors?": "", "Is Fraud?": "No"})
    variants = [dict(base), dict(base, **{"Is Fraud?": "no"}), dict(base, **{"Is Fraud?": "No "}),
                dict(base, **{"Errors?": " "}), dict(base, **{"Errors?": None}), dict(base, Year=""),
                dict(base, Time=None)]
    df = spark.createDataFrame([tuple(v[f] for f in RAW_FIELDS) for v in variants],
                               ", ".join(f"`{f}` string" for f in RAW_FIELDS))
    kept = valid_messages(df.withColumn("i", F.monotonically_increasing_id())).count()
    assert kept == 2


def test_rejections_account_for_every_dropped_message(spark):
    folder = data_dir("sf0.01")
    total = spark.read.parquet(f"{folder}/card_messages.parquet").count()
    valid = plans.valid_card_messages(spark, folder).count()
    rejected = plans.rejected_message_reasons(spark, folder).agg(F.sum("n_messages")).first()[0]
    assert rejected == total - valid


def test_error_types_count_each_message_once(spark):
    # made-up error lists for the test
    values = [b'{"Errors?": "Bad PIN,Bad PIN", "Is Fraud?": "Yes"}', b'{"Errors?": " Bad CVV , ,Bad PIN"}',
              b'{"Errors?": "None"}']
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    from txnflow.functions import error_flag, fraud_flag
    from txnflow.functions.numbers import strip_ws
    decoded = decode_messages(df, keep=[]).filter(error_flag(F.col("`Errors?`")) == 1)
    parts = F.array_distinct(F.filter(F.transform(F.split(F.col("`Errors?`"), ",", -1), strip_ws),
                                      lambda p: p != ""))
    got = (decoded.select(F.explode(parts).alias("t"), fraud_flag(F.col("`Is Fraud?`")).alias("f"))
           .groupBy("t").agg(F.count(F.lit(1)), F.sum("f")).orderBy("t").collect())
    assert [tuple(r) for r in got] == [("Bad CVV", 1, 0), ("Bad PIN", 2, 1)]
