"""Landed bus feeds: order, price and position messages as tables.

A landed feed has one row per stored bus record: ``topic, bus_partition, bus_offset, bus_time,
value`` (plus ``msg_key`` on some feeds). The landing is at-least-once, so a record can be stored
more than once with identical columns; :func:`distinct_records` keeps one. A producer resend is a
new record (new offset) and is kept.

Validation parses each message once as VARIANT and keeps, per record, ``accepted`` and a
``reason`` (null when accepted) alongside the typed columns, so the same pass feeds both the
quarantine table and the typed table. The work is split into stacked projections (parse, pick
fields, classify, check) so that every JSON parse and every field lookup runs once per record;
Catalyst keeps such projections apart because their expressions are reused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import variant_checks as vc

RECORD_ID = ["topic", "bus_partition", "bus_offset"]

FEED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("bus_partition", T.IntegerType()),
    T.StructField("bus_offset", T.LongType()),
    T.StructField("bus_time", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])
# The position feed carries no message key.
POSITION_FEED_SCHEMA = T.StructType([f for f in FEED_SCHEMA.fields if f.name != "msg_key"])

# Wire field names of an order message and of a flat allocation element.
ORDER_FIELDS = ["timestamp", "eos", "orderId", "cusip", "assetType", "buySell", "bidOffer",
                "currency", "quantity", "orderTime", "allocations"]
ALLOCATION_FIELDS = ["account", "subAccount", "orderId", "orderSize", "quantity"]
# The nested allocation form: {"subAccount": {account, subAccount, benchmark, composedKey},
# "quantity": n}.
NESTED_ALLOCATION_FIELDS = ["subAccount", "quantity"]
NESTED_ACCOUNT_FIELDS = ["account", "subAccount", "benchmark", "composedKey"]
# Wire field names of a price tick.
PRICE_FIELDS = ["timestamp", "eos", "id", "cusip", "price", "effectiveDateTime"]
# Wire field names of a published position (the wide netting record).
POSITION_FIELDS = ["timestamp", "eos", "orderId", "cusip", "assetType", "buySell", "bidOffer",
                   "currency", "quantity", "orderTime", "account", "subAccount"]
SIDES = ["BUY", "SELL"]

# Topics of the position feed and the level each carries.
POSITION_LEVELS = {"positionsBySymbol": "symbol", "positionsByAct": "account"}

ALLOCATION_STRUCT = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("sub_account", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_size", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
])
ALLOCATION_TYPE = T.ArrayType(ALLOCATION_STRUCT)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_feed_stream(spark: SparkSession, path: str, schema: T.StructType = FEED_SCHEMA,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed feed folder (parquet files, in any sub-folders) as a stream with an explicit
    schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per bus record: stored copies (same topic, partition and offset) count once."""
    return feed.dropDuplicates(RECORD_ID)


# ---------------------------------------------------------------------------------------------
# Staged parsing
# ---------------------------------------------------------------------------------------------

def _parse_stage(records: DataFrame, fields: list[str]) -> DataFrame:
    """Parse once, then pick every wire field once: ``_v`` (the message), ``_keys`` (its field
    names) and one VARIANT column ``_f_<field>`` per wire field.

    A table is dealt out by record id first. Its deduplication needs that anyway, and the parse
    then runs in many tasks, however few files or row groups the table has."""
    parsed = records.repartition(*RECORD_ID).withColumn("_alone", vc.parse_before(F.col("value"), F.col("bus_offset"))).select(
        "*", F.try_variant_get("_alone", "$[0]", "variant").alias("_v"),
        vc.only_one_before(F.col("_alone"), F.col("bus_offset")).alias("_complete")).drop("_alone")
    v = F.col("_v")
    return parsed.select(
        "*",
        F.map_keys(vc.as_object(v)).alias("_keys"),
        *[vc.field(v, name).alias(f"_f_{name}") for name in fields])


def _kind_stage(df: DataFrame, fields: list[str]) -> DataFrame:
    """Adds ``_k_<field>``: the JSON kind of each picked field."""
    return df.select("*", *[vc.kind(F.col(f"_f_{name}")).alias(f"_k_{name}") for name in fields])


def _f(name: str) -> Column:
    return F.col(f"_f_{name}")


def _k(name: str) -> Column:
    return F.col(f"_k_{name}")


def _absent(name: str) -> Column:
    return _f(name).isNull() | (_k(name) == F.lit("VOID"))


def _is_text(name: str) -> Column:
    return _k(name) == F.lit("STRING")


def _text_or_null(name: str) -> Column:
    return _absent(name) | _is_text(name)


def _text_value(name: str) -> Column:
    return F.when(_is_text(name), vc.text(_f(name)))


def _numeric_text(name: str) -> Column:
    k = _k(name)
    is_number = ((k == F.lit("STRING")) | (k == F.lit("BIGINT")) | k.startswith("DECIMAL")
                 | (k == F.lit("DOUBLE")))
    return F.when(is_number, F.trim(vc.text(_f(name))))


def _integer(name: str, spark_type: str) -> Column:
    """Whole numbers are read as they are, others (such as quoted ones) by their text."""
    t = _numeric_text(name)
    whole = F.try_variant_get(_f(name), "$", "bigint").try_cast(spark_type)
    return F.when(_k(name) == F.lit("BIGINT"), whole).when(t.rlike(vc.INT_TEXT), t.try_cast(spark_type))


def _integer_ok(name: str, spark_type: str) -> Column:
    return _absent(name) | _integer(name, spark_type).isNotNull()


def _integer_or_zero(name: str, spark_type: str) -> Column:
    return F.coalesce(_integer(name, spark_type), F.lit(0).cast(spark_type))


def _decimal(name: str) -> Column:
    return vc.decimal_from_text(_numeric_text(name))


def _boolean_ok(name: str) -> Column:
    return _absent(name) | (_k(name) == F.lit("BOOLEAN"))


def _unknown_fields_check(keys: Column, known: list[str]) -> tuple[Column, Column]:
    extra = F.array_except(keys, F.array(*[F.lit(k) for k in known]))
    return (F.size(extra) == 0, F.concat(F.lit("unknown field(s): "), F.array_join(extra, ", ")))


def _message_checks() -> list:
    value = F.col("value")
    return [
        (value.isNotNull(), "value is null"),
        (F.trim(value) != F.lit(""), "value is empty"),
        (F.col("_v").isNotNull(), "value is not valid JSON (truncated or malformed)"),
        (F.col("_keys").isNotNull(), "value is not a JSON object"),
        (F.col("_complete"), "text follows the JSON object"),
    ]


def _with_verdict(df: DataFrame, reason: Column, typed: list[Column], copies: bool = False
                  ) -> DataFrame:
    """The verdict and typed columns of every stored row, then one row per bus record.

    Stored copies are identical, so they get identical verdicts and deduplicating after the
    parse is the same as before it. Doing it after puts the deduplicating aggregate between the
    parse and any later filter on ``accepted``, so the optimizer cannot inline the parse into that
    filter.
    ``copies`` keeps stored copies, for results that they don't change.
    """
    out = df.select("topic", "bus_partition", "bus_offset", "bus_time", "value",
                    reason.alias("reason"), *typed)
    out = out.withColumn("accepted", F.col("reason").isNull())
    return out if copies else distinct_records(out)


# ---------------------------------------------------------------------------------------------
# Orders
# ---------------------------------------------------------------------------------------------

# JSON kinds (as ``schema_of_variant`` spells them) that a field may hold.
_TEXT_KINDS = "(?:STRING|VOID)"
_INTEGER_KINDS = r"(?:BIGINT|STRING|VOID|DECIMAL\([0-9]+,0\))"
_FLAT_FIELD = f"(?:(?:account|orderId|orderSize|subAccount): {_TEXT_KINDS}|quantity: {_INTEGER_KINDS})"
_NESTED_ACCOUNT_FIELD = f"(?:(?:account|benchmark|composedKey|subAccount): {_TEXT_KINDS})"
# The type of a valid flat element and of a valid nested element. Field names come sorted.
FLAT_ELEMENT_TYPE = f"^OBJECT<(?:{_FLAT_FIELD}(?:, {_FLAT_FIELD})*)?>$"
NESTED_ELEMENT_TYPE = (f"^OBJECT<(?:quantity: {_INTEGER_KINDS}, )?subAccount: "
                       f"OBJECT<(?:{_NESTED_ACCOUNT_FIELD}(?:, {_NESTED_ACCOUNT_FIELD})*)?>>$")
_FLAT_TEXT = ("struct<account:string,subAccount:string,orderId:string,orderSize:string,"
              "quantity:string>")
_NESTED_TEXT = "struct<account:string,subAccount:string>"
# The common type of allocations that are all flat, with text or null and whole numbers.
_PLAIN_FIELD = f"(?:(?:account|orderId|orderSize|subAccount): {_TEXT_KINDS}|quantity: BIGINT)"
PLAIN_ARRAY_TYPE = f"^ARRAY<OBJECT<{_PLAIN_FIELD}(?:, {_PLAIN_FIELD})*>>$"
_PLAIN_ARRAY = "array<struct<account:string,subAccount:string,orderId:string,orderSize:string,quantity:bigint>>"


def _with_plain_allocations(df: DataFrame) -> DataFrame:
    """Adds ``_plain``: the typed allocations, read in one lookup, if all are flat and each has a
    32-bit quantity. It is null for any other message, whose allocations are examined one by one."""
    read = df.withColumn("_read", F.when(_k("allocations").rlike(PLAIN_ARRAY_TYPE), F.try_variant_get(_f("allocations"), "$", _PLAIN_ARRAY)))
    # A null allocation has no quantity either.
    fits = F.forall("_read", lambda a: F.coalesce(a["quantity"].between(-2**31, 2**31 - 1), F.lit(False)))
    return read.withColumn("_plain", F.when(fits, F.col("_read").cast(ALLOCATION_TYPE))).drop("_read")


def _allocation_info(e: Column) -> Column:
    """What validation and typing need from one allocation element, in three lookups: its JSON
    type, its fields as text, and (for the nested form) the inner account object as text."""
    element_type = vc.kind(e)
    is_nested = element_type.rlike("^OBJECT<(?:quantity: [^,]*, )?subAccount: OBJECT<")
    return F.struct(
        element_type.alias("type"),
        is_nested.alias("nested"),
        F.try_variant_get(e, "$", _FLAT_TEXT).alias("flat"),
        F.when(is_nested, F.try_variant_get(e, "$.subAccount", _NESTED_TEXT)).alias("inner"),
    )


def _quantity_of(info: Column) -> Column:
    t = F.trim(info["flat"]["quantity"])
    return F.when(t.rlike(vc.INT_TEXT), t.try_cast("int"))


def _allocation_reason(info: Column, allow_nested: bool) -> Column:
    quantity_text = info["flat"]["quantity"]
    quantity_ok = quantity_text.isNull() | _quantity_of(info).isNotNull()
    bad_type = F.concat(F.lit("allocation has unknown fields or wrong types: "), info["type"])
    if allow_nested:
        nested = F.when(~info["type"].rlike(NESTED_ELEMENT_TYPE), bad_type)
    else:
        nested = F.lit("allocation uses the nested subAccount object")
    return (F.when(~info["type"].startswith("OBJECT<"), F.lit("allocation is not a JSON object"))
            .when(info["nested"], F.coalesce(nested, F.when(
                ~quantity_ok, F.lit("allocation quantity is not a 32-bit integer"))))
            .when(~info["type"].rlike(FLAT_ELEMENT_TYPE), bad_type)
            .when(~quantity_ok, F.lit("allocation quantity is not a 32-bit integer")))


def _allocation_row(info: Column) -> Column:
    flat, inner, nested = info["flat"], info["inner"], info["nested"]
    none = F.lit(None).cast("string")
    return F.struct(
        F.when(nested, inner["account"]).otherwise(flat["account"]).alias("account"),
        F.when(nested, inner["subAccount"]).otherwise(flat["subAccount"]).alias("sub_account"),
        F.when(nested, none).otherwise(flat["orderId"]).alias("order_id"),
        F.when(nested, none).otherwise(flat["orderSize"]).alias("order_size"),
        F.coalesce(_quantity_of(info), F.lit(0)).alias("quantity"),
    )


def order_records(feed: DataFrame, allow_nested: bool = False, copies: bool = False) -> DataFrame:
    """Every distinct order bus record with its verdict and typed order columns.

    Accepted: one complete JSON object with only order fields; allocation elements with only
    allocation fields (or, with ``allow_nested``, the nested subAccount form); text fields hold
    text or null; numbers may be quoted; quantities fit 32 bits, times 64 bits, bidOffer
    decimal(24,16) exactly; buySell null, BUY or SELL (case matters); cusip non-null text;
    allocations an array, possibly empty. Missing or null numbers read as 0.
    """
    staged = _with_plain_allocations(_kind_stage(_parse_stage(feed, ORDER_FIELDS), ORDER_FIELDS))
    staged = staged.withColumn(
        "_alloc", F.when(F.col("_plain").isNull(), F.transform(vc.as_array(_f("allocations")), _allocation_info)))
    staged = staged.withColumn(
        "_alloc_reason", F.try_element_at(
            F.array_compact(F.transform("_alloc", lambda i: _allocation_reason(i, allow_nested))),
            F.lit(1)))
    side = _text_value("buySell")
    checks = _message_checks() + [
        _unknown_fields_check(F.col("_keys"), ORDER_FIELDS),
        (_is_text("cusip"), "cusip is missing, null or not text"),
        (_absent("buySell") | (_is_text("buySell") & side.isin(*SIDES)),
         "buySell is not BUY, SELL or null"),
        *[(_text_or_null(f), f"{f} is not text") for f in ["orderId", "assetType", "currency"]],
        (_integer_ok("quantity", "int"), "quantity is not a 32-bit integer"),
        (_integer_ok("timestamp", "bigint"), "timestamp is not a 64-bit integer"),
        (_integer_ok("orderTime", "bigint"), "orderTime is not a 64-bit integer"),
        (_absent("bidOffer") | _decimal("bidOffer").isNotNull(),
         "bidOffer does not fit decimal(24,16)"),
        (_boolean_ok("eos"), "eos is not a boolean"),
        (F.col("_plain").isNotNull() | F.col("_alloc").isNotNull(), "allocations is missing, null or not an array"),
        (F.col("_alloc_reason").isNull(), F.col("_alloc_reason")),
    ]
    return _with_verdict(staged, vc.first_reason(*checks), [
        _text_value("orderId").alias("order_id"),
        _text_value("cusip").alias("cusip"),
        _text_value("assetType").alias("asset_type"),
        side.alias("buy_sell"),
        _decimal("bidOffer").alias("bid_offer"),
        _text_value("currency").alias("currency"),
        _integer_or_zero("quantity", "int").alias("quantity"),
        _integer_or_zero("orderTime", "bigint").alias("order_time"),
        _integer_or_zero("timestamp", "bigint").alias("event_time"),
        F.coalesce("_plain", F.transform("_alloc", _allocation_row).cast(ALLOCATION_TYPE)).alias("allocations"),
    ], copies)


ORDER_COLUMNS = ["bus_partition", "bus_offset", "bus_time", "order_id", "cusip", "asset_type",
                 "buy_sell", "bid_offer", "currency", "quantity", "order_time", "event_time",
                 "allocations"]


def accepted_orders(feed: DataFrame, allow_nested: bool = False) -> DataFrame:
    """Typed orders: one row per accepted, distinct order bus record."""
    return (order_records(feed, allow_nested).where("accepted")
            .select("topic", *ORDER_COLUMNS))


def verdicts(records: DataFrame) -> DataFrame:
    """The verdict of every distinct bus record."""
    return records.select("bus_partition", "bus_offset", "accepted", "reason")


def rejected(records: DataFrame) -> DataFrame:
    """Quarantine rows: the rejected record, its message and the reason."""
    return records.where(~F.col("accepted")).select(
        "topic", "bus_partition", "bus_offset", "bus_time", "value", "reason")


# ---------------------------------------------------------------------------------------------
# Prices
# ---------------------------------------------------------------------------------------------

def price_records(feed: DataFrame, copies: bool = False) -> DataFrame:
    """Every distinct price bus record with its verdict and typed tick columns.

    Accepted: one complete JSON object with only tick fields; text fields text or null; cusip
    non-null text; price a non-null number (possibly quoted, possibly negative) with at most 16
    places and 8 integer digits; times 64-bit. Missing times read as 0.
    """
    staged = _kind_stage(_parse_stage(feed, PRICE_FIELDS), PRICE_FIELDS)
    checks = _message_checks() + [
        _unknown_fields_check(F.col("_keys"), PRICE_FIELDS),
        (_is_text("cusip"), "cusip is missing, null or not text"),
        (_text_or_null("id"), "id is not text"),
        (~_absent("price"), "price is missing or null"),
        (_decimal("price").isNotNull(), "price does not fit decimal(24,16)"),
        (_integer_ok("timestamp", "bigint"), "timestamp is not a 64-bit integer"),
        (_integer_ok("effectiveDateTime", "bigint"),
         "effectiveDateTime is not a 64-bit integer"),
        (_boolean_ok("eos"), "eos is not a boolean"),
    ]
    return _with_verdict(staged, vc.first_reason(*checks), [
        _text_value("id").alias("price_id"),
        _text_value("cusip").alias("cusip"),
        _decimal("price").alias("price"),
        _integer_or_zero("timestamp", "bigint").alias("event_time"),
        _integer_or_zero("effectiveDateTime", "bigint").alias("effective_time"),
    ], copies)


PRICE_COLUMNS = ["bus_partition", "bus_offset", "bus_time", "price_id", "cusip", "price",
                 "event_time", "effective_time"]


def accepted_prices(feed: DataFrame) -> DataFrame:
    """Typed ticks: one row per accepted, distinct price bus record (resends and ticks in the
    same millisecond stay)."""
    return price_records(feed).where("accepted").select("topic", *PRICE_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Published positions
# ---------------------------------------------------------------------------------------------

def position_level(topic: Column) -> Column:
    """'symbol' for the security-level topic, 'account' for the account-level one."""
    expr = None
    for name, level in POSITION_LEVELS.items():
        expr = (F.when(topic == F.lit(name), F.lit(level)) if expr is None
                else expr.when(topic == F.lit(name), F.lit(level)))
    return expr


def position_records(feed: DataFrame, copies: bool = False) -> DataFrame:
    """Every distinct position bus record with its verdict and typed columns.

    Accepted: one complete JSON object with only the wide position fields, a non-null text cusip
    and a 64-bit integer quantity (missing reads as 0).
    """
    staged = _kind_stage(_parse_stage(feed, POSITION_FIELDS), POSITION_FIELDS)
    checks = _message_checks() + [
        _unknown_fields_check(F.col("_keys"), POSITION_FIELDS),
        (_is_text("cusip"), "cusip is missing, null or not text"),
        (_integer_ok("quantity", "bigint"), "quantity is not a 64-bit integer"),
    ]
    return _with_verdict(staged, vc.first_reason(*checks), [
        position_level(F.col("topic")).alias("level"),
        _text_value("cusip").alias("cusip"),
        _text_value("account").alias("account"),
        _text_value("subAccount").alias("sub_account"),
        _integer_or_zero("quantity", "bigint").alias("quantity"),
        _integer_or_zero("timestamp", "bigint").alias("event_time"),
    ], copies)


POSITION_COLUMNS = ["bus_partition", "bus_offset", "bus_time", "level", "cusip", "account",
                    "sub_account", "quantity", "event_time"]


def accepted_positions(feed: DataFrame) -> DataFrame:
    """Typed published positions of both levels, one row per accepted, distinct record."""
    return position_records(feed).where("accepted").select("topic", *POSITION_COLUMNS)
