"""Change-stream messages: routing, decoding, unwrapping and applying.

Messages have the broker's columns (topic, key, value, partition, offset,
timestamp) whether they come from a topic, files or a table, so the same
transforms serve batch and streaming DataFrames. Values are parsed with
`from_json` against declared schemas; money fields of change envelopes are
decoded with column arithmetic (no Python on the rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F, types as T

from shoplake import schemas
from shoplake.functions.columns import connect_decimal, is_valid_json

SALES_TOPIC = "shopdb.retail.sales"
INVENTORY_TOPIC = "shopdb.retail.inventory"
RAW_SALES_TOPIC = "pos.sales.raw"
SCHEMA_TOPIC = "shopdb.schema_history"
CAPTURED_TOPICS = (SALES_TOPIC, INVENTORY_TOPIC)
MESSAGE_ID = ["topic", "partition", "offset"]

# Row image of a sales change as sent: money as base64 text, time as epoch ms.
_WIRE_SALES_ROW = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.StringType()),
        T.StructField("total_amount", T.StringType()),
        T.StructField("transaction_date", T.LongType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("channel", T.StringType()),
    ]
)
_ENVELOPE = T.StructType(
    [
        T.StructField(
            "payload",
            T.StructType(
                [
                    T.StructField("before", _WIRE_SALES_ROW),
                    T.StructField("after", _WIRE_SALES_ROW),
                    T.StructField("op", T.StringType()),
                    T.StructField("ts_ms", T.LongType()),
                ]
            ),
        )
    ]
)
# Bare producer rows: money as JSON numbers, time as ISO text without zone.
_BARE_SALES_ROW = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", schemas.MONEY),
        T.StructField("total_amount", schemas.MONEY),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("channel", T.StringType()),
    ]
)
_INVENTORY_ROW = T.StructType(
    [
        T.StructField("inventory_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("last_updated", T.LongType()),
        T.StructField("min_stock_level", T.IntegerType()),
        T.StructField("max_stock_level", T.IntegerType()),
    ]
)
_SCHEMA_CHANGE = T.StructType(
    [
        T.StructField(
            "payload",
            T.StructType(
                [
                    T.StructField("source", T.StructType([T.StructField("server", T.StringType())])),
                    T.StructField("databaseName", T.StringType()),
                    T.StructField("ddl", T.StringType()),
                    T.StructField("ts_ms", T.LongType()),
                ]
            ),
        )
    ]
)


def route(messages: DataFrame, topics: Sequence[str] = CAPTURED_TOPICS) -> DataFrame:
    """Messages of the given topics, unchanged (tombstones and bad values included)."""
    return messages.where(F.col("topic").isin(*topics))


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); redeliveries are identical copies."""
    return messages.dropDuplicates(MESSAGE_ID)


def topic_monitor(messages: DataFrame) -> DataFrame:
    """What arrived per topic and partition, what is missing, repeated or unreadable, and how recent it is.

    Each message counts once however often it was delivered; `redelivered`
    counts the copies beyond the first. The offsets missing between the first
    and the last follow from their number, so none has to be generated. Values
    are judged before anything is shuffled and then left behind.
    """
    flags = message_flags(messages).select(*MESSAGE_ID, "timestamp", "is_tombstone", "is_malformed")
    each = flags.groupBy(*MESSAGE_ID).agg(
        F.count("*").alias("copies"), F.max("timestamp").alias("timestamp"),
        F.max("is_tombstone").alias("is_tombstone"), F.max("is_malformed").alias("is_malformed"),
    )
    first, last, n = F.min("offset"), F.max("offset"), F.count("*")
    return each.groupBy("topic", "partition").agg(
        n.alias("messages"),
        (F.sum("copies") - n).alias("redelivered"),
        first.alias("first_offset"),
        last.alias("last_offset"),
        (last - first + 1 - n).alias("missing_offsets"),
        F.count_if("is_tombstone").alias("tombstones"),
        F.count_if("is_malformed").alias("invalid_values"),
        F.max("timestamp").alias("last_message_time"),
    )


def message_flags(messages: DataFrame) -> DataFrame:
    """Add is_tombstone (NULL value) and is_malformed (value present but not JSON)."""
    return messages.withColumns(
        {
            "is_tombstone": F.col("value").isNull(),
            "is_malformed": F.col("value").isNotNull() & ~is_valid_json("value"),
        }
    )


_CORRUPT = "_corrupt_value"


def parse_value(messages: DataFrame, schema: T.StructType) -> DataFrame:
    """Parse each value once into `_parsed` and add is_tombstone and is_malformed.

    The parser records values it cannot read in a corrupt-record field, but
    not what follows an object it can read. Only rows with either sign are checked again for plain JSON validity, so a valid
    value whose field types differ from `schema` is not called malformed.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(_CORRUPT, T.StringType())])
    parsed = F.from_json(F.col("value"), with_corrupt, {"columnNameOfCorruptRecord": _CORRUPT})
    out = messages.withColumn("_parsed", parsed)
    suspicious = F.col("value").isNotNull() & (
        F.col("_parsed").isNull() | F.col(f"_parsed.{_CORRUPT}").isNotNull()
        | ~F.col("value").rlike(r"\}\s*$") | F.col("value").rlike(r"\}\s*[^\s,\]\}]")
    )
    malformed = F.when(suspicious, ~is_valid_json("value")).otherwise(F.lit(False))
    return out.withColumns({"is_tombstone": F.col("value").isNull(), "is_malformed": malformed}).withColumn(
        "_parsed", F.when(~F.col("is_malformed"), F.col("_parsed"))
    )


def key_field(field: str) -> F.Column:
    """A field of the message key's payload."""
    return F.get_json_object(F.col("key"), f"$.payload.{field}")


def _sales_image(row: F.Column) -> list[F.Column]:
    """Typed sales columns from a wire row image."""
    return [
        row["transaction_id"].alias("transaction_id"),
        row["store_id"].alias("store_id"),
        row["product_id"].alias("product_id"),
        row["customer_id"].alias("customer_id"),
        row["quantity"].alias("quantity"),
        connect_decimal(row["unit_price"]).alias("unit_price"),
        connect_decimal(row["total_amount"]).alias("total_amount"),
        F.timestamp_millis(row["transaction_date"]).alias("transaction_date"),
        row["payment_method"].alias("payment_method"),
        row["channel"].alias("channel"),
    ]


def decode_sales_envelopes(messages: DataFrame) -> DataFrame:
    """Sales change envelopes as (message columns, op, flags, typed after-image).

    The key's transaction_id is kept as `key_id`; for tombstones and deletes
    it is the only identifier.
    """
    parsed = parse_value(messages, _ENVELOPE).select(
        "topic", "partition", "offset", "timestamp", "is_tombstone", "is_malformed",
        key_field("transaction_id").alias("key_id"), F.col("_parsed").alias("_env"),
    )
    after = F.col("_env.payload.after")
    return parsed.select(
        "topic", "partition", "offset", "timestamp", "is_tombstone", "is_malformed", "key_id",
        F.col("_env.payload.op").alias("op"),
        *_sales_image(after),
    )


def decode_bare_sales(messages: DataFrame) -> DataFrame:
    """Bare producer JSON rows as typed sales columns (ISO time read as UTC)."""
    parsed = parse_value(messages, _BARE_SALES_ROW).select(
        "topic", "partition", "offset", "timestamp", "is_tombstone", "is_malformed",
        F.col("_parsed").alias("_r"),
    )
    r = F.col("_r")
    return parsed.select(
        "topic", "partition", "offset", "timestamp", "is_tombstone", "is_malformed",
        F.lit(None).cast("string").alias("key_id"),
        F.lit(None).cast("string").alias("op"),
        r["transaction_id"].alias("transaction_id"),
        r["store_id"].alias("store_id"),
        r["product_id"].alias("product_id"),
        r["customer_id"].alias("customer_id"),
        r["quantity"].alias("quantity"),
        r["unit_price"].alias("unit_price"),
        r["total_amount"].alias("total_amount"),
        F.try_to_timestamp(r["transaction_date"]).alias("transaction_date"),
        r["payment_method"].alias("payment_method"),
        r["channel"].alias("channel"),
    )


DECODED_COLUMNS = [
    "topic", "partition", "offset", "message_time", "op", "is_tombstone", "is_malformed",
    *schemas.CDC_SALES.fieldNames(),
]


def decode_sales_messages(messages: DataFrame) -> DataFrame:
    """Both sales message shapes as one typed table with op and message flags.

    transaction_id comes from the key when there is one, else from the row.
    """
    env = decode_sales_envelopes(messages.where(F.col("topic") == SALES_TOPIC))
    bare = decode_bare_sales(messages.where(F.col("topic") == RAW_SALES_TOPIC))
    both = env.unionByName(bare)
    return both.withColumns(
        {
            "transaction_id": F.coalesce("key_id", "transaction_id"),
            "message_time": F.col("timestamp"),
        }
    ).select(*DECODED_COLUMNS)


UNWRAPPED_COLUMNS = [*schemas.CDC_SALES.fieldNames(), "is_tombstone", "partition", "offset"]


def unwrap(decoded: DataFrame) -> DataFrame:
    """Flat after-images of inserts, snapshot reads and updates; deletes give no
    row; tombstones give a key-only row flagged is_tombstone. Bad values drop."""
    image_cols = schemas.CDC_SALES.fieldNames()
    kept = decoded.where(
        ~F.col("is_malformed") & (F.col("is_tombstone") | F.col("op").isin("c", "r", "u"))
    )
    return kept.select(
        F.when(F.col("is_tombstone"), F.col("key_id"))
        .otherwise(F.col("transaction_id"))
        .alias("transaction_id"),
        *[c for c in image_cols if c != "transaction_id"],
        "is_tombstone", "partition", "offset",
    ).select(*UNWRAPPED_COLUMNS)


def landed_sales(messages: DataFrame) -> DataFrame:
    """Sales rows as they land from change messages, each once, with the message's time as `landed_at`."""
    decoded = decode_sales_envelopes(dedup_messages(messages.where(F.col("topic") == SALES_TOPIC)))
    rows = decoded.where(~F.col("is_malformed") & ~F.col("is_tombstone") & F.col("op").isin("c", "r", "u"))
    return rows.select(*schemas.CDC_SALES.fieldNames(), F.col("timestamp").alias("landed_at"))


def sales_changes(messages: DataFrame) -> DataFrame:
    """Per sales message: key, ordering (partition, offset), delete flag and image.

    A tombstone or op d deletes the key; op c, r or u sets its row. Bad values
    are dropped as if absent.
    """
    dec = decode_sales_envelopes(messages.where(F.col("topic") == SALES_TOPIC))
    return dec.where(~F.col("is_malformed")).select(
        F.col("key_id").alias("transaction_id"),
        "partition", "offset",
        (F.col("is_tombstone") | (F.col("op") == "d")).alias("_deleted"),
        F.col("op"),
        *[c for c in schemas.CDC_SALES.fieldNames() if c != "transaction_id"],
    ).where(F.col("_deleted") | F.col("op").isin("c", "r", "u")).drop("op")


def inventory_changes(messages: DataFrame) -> DataFrame:
    """Per inventory message: key, ordering, delete flag and the flat row."""
    flagged = parse_value(
        messages.where(F.col("topic") == INVENTORY_TOPIC), T.StructType([T.StructField("payload", _INVENTORY_ROW)])
    )
    row = F.col("_parsed.payload")
    return flagged.where(~F.col("is_malformed")).select(
        key_field("inventory_id").alias("inventory_id"),
        "partition", "offset",
        F.col("is_tombstone").alias("_deleted"),
        row["product_id"].alias("product_id"),
        row["store_id"].alias("store_id"),
        row["quantity"].alias("quantity"),
        F.timestamp_millis(row["last_updated"]).alias("last_updated"),
        row["min_stock_level"].alias("min_stock_level"),
        row["max_stock_level"].alias("max_stock_level"),
    )


def last_change_per_key(changes: DataFrame, key: str) -> DataFrame:
    """The change with the highest offset per key (a key always maps to one
    partition, so offsets of one key are comparable). Partial aggregation
    collapses repeated changes of a hot key before the shuffle."""
    rest = [c for c in changes.columns if c not in (key, "offset")]
    return (
        changes.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct("offset", *rest)).alias("_w"))
        .select(key, "_w.*")
        .select(*changes.columns)
    )


def apply_changes(state: DataFrame | None, changes: DataFrame, key: str) -> DataFrame:
    """Merge changes into a keyed state table that remembers deletes.

    The state keeps the winning offset and a delete marker per key, so a
    replayed or redelivered older message never overrides a newer one and a
    deleted key is not brought back by an older insert.
    """
    latest = last_change_per_key(changes, key)
    if state is None:
        return latest
    touched = latest.select(key)
    keep = state.join(touched, key, "left_anti")
    contest = state.join(touched, key, "left_semi").unionByName(latest)
    return keep.unionByName(last_change_per_key(contest, key))


def current_rows(state: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The live rows of a change-state table."""
    return state.where(~F.col("_deleted")).select(*columns)


SCHEMA_CHANGE_COLUMNS = ["partition", "offset", "source_server", "database_name", "ddl", "event_time"]


def schema_changes(messages: DataFrame) -> DataFrame:
    """Source DDL statements from the schema-history topic (valid JSON only)."""
    flagged = parse_value(messages.where(F.col("topic") == SCHEMA_TOPIC), _SCHEMA_CHANGE)
    p = F.col("_parsed.payload")
    return flagged.where(~F.col("is_malformed") & ~F.col("is_tombstone")).select(
        "partition", "offset",
        p["source"]["server"].alias("source_server"),
        p["databaseName"].alias("database_name"),
        p["ddl"].alias("ddl"),
        F.timestamp_millis(p["ts_ms"]).alias("event_time"),
    )


POS_COLUMNS = [*schemas.SALES_COLUMNS, "partition", "offset", "message_time"]


def pos_sales(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows of the bare producer topic, and the unparseable messages."""
    dec = decode_bare_sales(messages.where(F.col("topic") == RAW_SALES_TOPIC)).withColumn(
        "message_time", F.col("timestamp")
    )
    good = dec.where(~F.col("is_malformed") & ~F.col("is_tombstone")).select(*POS_COLUMNS)
    flagged = parse_value(messages.where(F.col("topic") == RAW_SALES_TOPIC), _BARE_SALES_ROW)
    bad = flagged.where(F.col("is_malformed") | F.col("is_tombstone")).select(*messages.columns)
    return good, bad


def sales_json_messages(sales: DataFrame, topic: str = RAW_SALES_TOPIC) -> DataFrame:
    """Unkeyed JSON messages of sales rows: nine fields, NULLs written as null,
    money as JSON numbers, time as zone-less ISO text in UTC."""
    fields = [
        F.col("transaction_id"), F.col("store_id"), F.col("product_id"), F.col("customer_id"),
        F.col("quantity"), F.col("unit_price"), F.col("total_amount"),
        F.date_format("transaction_date", "yyyy-MM-dd'T'HH:mm:ss").alias("transaction_date"),
        F.col("payment_method"),
    ]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return sales.select(
        F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"), value.alias("value")
    )
