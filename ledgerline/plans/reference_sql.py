"""Reference SQL for the batch jobs, in the DuckDB dialect, over views named after the landed
tables (``order_feed``, ``price_feed``, ``position_feed``, ``bill_yields``, ``position_limits``).

These queries state each result a second, independent way: row by row with window functions
where the Spark jobs use bucketed scans, partial aggregates and tagged unions. Tests run both
and compare. DuckDB reads JSON numbers as doubles, so exact decimals are taken from the message
text with a pattern instead.
"""

from __future__ import annotations

ORDER_FIELDS = ["timestamp", "eos", "orderId", "cusip", "assetType", "buySell", "bidOffer",
                "currency", "quantity", "orderTime", "allocations"]
ALLOCATION_FIELDS = ["account", "subAccount", "orderId", "orderSize", "quantity"]
PRICE_FIELDS = ["timestamp", "eos", "id", "cusip", "price", "effectiveDateTime"]
POSITION_FIELDS = ["timestamp", "eos", "orderId", "cusip", "assetType", "buySell", "bidOffer",
                   "currency", "quantity", "orderTime", "account", "subAccount"]


def _list(names: list[str]) -> str:
    return "[" + ", ".join(f"'{n}'" for n in names) + "]"


def _type(doc: str, field: str) -> str:
    return f"coalesce(json_type({doc}, '$.{field}'), 'NULL')"


def _only_fields(doc: str, names: list[str]) -> str:
    return (f"len(list_filter(json_keys({doc}), lambda k: NOT list_contains({_list(names)}, k)))"
            " = 0")


def _text_or_null(doc: str, field: str) -> str:
    return f"{_type(doc, field)} IN ('NULL', 'VARCHAR')"


def _int_text(doc: str, field: str) -> str:
    return f"trim(json_extract_string({doc}, '$.{field}'))"


def _int_ok(doc: str, field: str, sql_type: str) -> str:
    t = _int_text(doc, field)
    return (f"({_type(doc, field)} = 'NULL' OR ({_type(doc, field)} IN "
            f"('BIGINT', 'UBIGINT', 'VARCHAR') AND regexp_full_match({t}, '[+-]?[0-9]+') "
            f"AND TRY_CAST({t} AS {sql_type}) IS NOT NULL))")


def _int_value(doc: str, field: str, sql_type: str) -> str:
    return (f"coalesce(CASE WHEN regexp_full_match({_int_text(doc, field)}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({_int_text(doc, field)} AS {sql_type}) END, 0)")


def _text(doc: str, field: str) -> str:
    return (f"CASE WHEN json_type({doc}, '$.{field}') = 'VARCHAR' "
            f"THEN json_extract_string({doc}, '$.{field}') END")


def _decimal_text(field: str) -> str:
    """Exact text of a top-level number (quoted or not) from the raw message."""
    return (f"regexp_extract(value, '\"{field}\"\\s*:\\s*\"?\\s*([+-]?[0-9]+(\\.[0-9]+)?)', 1)")


def _decimal_ok(field: str, nullable: bool) -> str:
    t = _decimal_text(field)
    fits = f"regexp_full_match({t}, '[+-]?[0-9]{{1,8}}(\\.[0-9]{{1,16}})?')"
    kind = _type("doc", field)
    number = f"{kind} IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'VARCHAR') AND {fits}"
    return f"({kind} = 'NULL' OR ({number}))" if nullable else f"({number})"


def _object_ok() -> str:
    return ("doc IS NOT NULL AND trim(value) <> '' AND json_type(doc) = 'OBJECT' "
            "AND right(rtrim(value), 1) = '}'")


_ALLOCATION_OK = (
    "json_type(e) = 'OBJECT' AND " + _only_fields("e", ALLOCATION_FIELDS) + " AND "
    + " AND ".join(_text_or_null("e", f) for f in ["account", "subAccount", "orderId",
                                                   "orderSize"])
    + " AND " + _int_ok("e", "quantity", "INTEGER"))

ORDER_REASON = f"""CASE
    WHEN NOT coalesce({_object_ok()}, false) THEN 'not one complete JSON object'
    WHEN NOT {_only_fields('doc', ORDER_FIELDS)} THEN 'unknown field'
    WHEN {_type('doc', 'cusip')} <> 'VARCHAR' THEN 'cusip is not text'
    WHEN NOT ({_type('doc', 'buySell')} = 'NULL' OR ({_type('doc', 'buySell')} = 'VARCHAR'
          AND json_extract_string(doc, '$.buySell') IN ('BUY', 'SELL'))) THEN 'bad buySell'
    WHEN NOT ({_text_or_null('doc', 'orderId')} AND {_text_or_null('doc', 'assetType')}
          AND {_text_or_null('doc', 'currency')}) THEN 'text field is not text'
    WHEN NOT {_int_ok('doc', 'quantity', 'INTEGER')} THEN 'bad quantity'
    WHEN NOT {_int_ok('doc', 'timestamp', 'BIGINT')} THEN 'bad timestamp'
    WHEN NOT {_int_ok('doc', 'orderTime', 'BIGINT')} THEN 'bad orderTime'
    WHEN NOT {_decimal_ok('bidOffer', True)} THEN 'bad bidOffer'
    WHEN {_type('doc', 'eos')} NOT IN ('NULL', 'BOOLEAN') THEN 'bad eos'
    WHEN {_type('doc', 'allocations')} <> 'ARRAY' THEN 'allocations is not an array'
    WHEN len(list_filter(json_extract(doc, '$.allocations[*]'),
                         lambda e: NOT coalesce({_ALLOCATION_OK}, false))) > 0
         THEN 'bad allocation'
  END"""

_ALLOCATION_ROW = ("{'account': " + _text("e", "account") + ", 'sub_account': "
                   + _text("e", "subAccount") + ", 'order_id': " + _text("e", "orderId")
                   + ", 'order_size': " + _text("e", "orderSize") + ", 'quantity': "
                   + _int_value("e", "quantity", "INTEGER") + "}")

# Accepted orders (one row per distinct bus record) and their signed legs.
ORDERS_CTE = f"""order_rec AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS doc FROM (
    SELECT DISTINCT topic, bus_partition, bus_offset, bus_time, value FROM order_feed)
), order_verdict AS (
  SELECT *, {ORDER_REASON} AS reason FROM order_rec
), orders AS (
  SELECT bus_partition, bus_offset, bus_time,
         {_text('doc', 'orderId')} AS order_id, {_text('doc', 'cusip')} AS cusip,
         {_text('doc', 'assetType')} AS asset_type, {_text('doc', 'buySell')} AS buy_sell,
         CAST(nullif({_decimal_text('bidOffer')}, '') AS DECIMAL(24,16)) AS bid_offer,
         {_text('doc', 'currency')} AS currency,
         {_int_value('doc', 'quantity', 'INTEGER')} AS quantity,
         {_int_value('doc', 'orderTime', 'BIGINT')} AS order_time,
         {_int_value('doc', 'timestamp', 'BIGINT')} AS event_time,
         list_transform(json_extract(doc, '$.allocations[*]'), lambda e: {_ALLOCATION_ROW})
           AS allocations,
         (epoch_us(bus_time) // 1000) - 5000 AS t
  FROM order_verdict WHERE reason IS NULL
), leg_index AS (
  SELECT *, unnest(range(len(allocations))) AS i FROM orders
), legs AS (
  SELECT bus_partition, bus_offset, CAST(i AS INTEGER) AS leg_no, order_id, cusip,
         allocations[i + 1].account AS account, allocations[i + 1].sub_account AS sub_account,
         CAST(allocations[i + 1].quantity AS BIGINT)
           * CASE WHEN buy_sell = 'BUY' THEN 1 ELSE -1 END AS quantity,
         t AS event_time, event_time AS payload_time
  FROM leg_index
)"""

PRICE_REASON = f"""CASE
    WHEN NOT coalesce({_object_ok()}, false) THEN 'not one complete JSON object'
    WHEN NOT {_only_fields('doc', PRICE_FIELDS)} THEN 'unknown field'
    WHEN {_type('doc', 'cusip')} <> 'VARCHAR' THEN 'cusip is not text'
    WHEN NOT {_text_or_null('doc', 'id')} THEN 'id is not text'
    WHEN NOT {_decimal_ok('price', False)} THEN 'bad price'
    WHEN NOT {_int_ok('doc', 'timestamp', 'BIGINT')} THEN 'bad timestamp'
    WHEN NOT {_int_ok('doc', 'effectiveDateTime', 'BIGINT')} THEN 'bad effectiveDateTime'
    WHEN {_type('doc', 'eos')} NOT IN ('NULL', 'BOOLEAN') THEN 'bad eos'
  END"""

TICKS_CTE = f"""price_rec AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS doc FROM (
    SELECT DISTINCT topic, bus_partition, bus_offset, bus_time, value FROM price_feed)
), price_verdict AS (
  SELECT *, {PRICE_REASON} AS reason FROM price_rec
), ticks AS (
  SELECT bus_partition, bus_offset, bus_time, {_text('doc', 'id')} AS price_id,
         {_text('doc', 'cusip')} AS cusip,
         CAST({_decimal_text('price')} AS DECIMAL(24,16)) AS price,
         {_int_value('doc', 'timestamp', 'BIGINT')} AS event_time,
         {_int_value('doc', 'effectiveDateTime', 'BIGINT')} AS effective_time,
         (epoch_us(bus_time) // 1000) - 5000 AS tick_time, epoch_us(bus_time) AS t_us
  FROM price_verdict WHERE reason IS NULL
)"""

POSITION_REASON = f"""CASE
    WHEN NOT coalesce({_object_ok()}, false) THEN 'not one complete JSON object'
    WHEN NOT {_only_fields('doc', POSITION_FIELDS)} THEN 'unknown field'
    WHEN {_type('doc', 'cusip')} <> 'VARCHAR' THEN 'cusip is not text'
    WHEN NOT {_int_ok('doc', 'quantity', 'BIGINT')} THEN 'bad quantity'
  END"""

POSITIONS_CTE = f"""position_rec AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS doc FROM (
    SELECT DISTINCT topic, bus_partition, bus_offset, bus_time, value FROM position_feed)
), position_verdict AS (
  SELECT *, {POSITION_REASON} AS reason FROM position_rec
), positions AS (
  SELECT bus_partition, bus_offset, bus_time,
         CASE topic WHEN 'positionsBySymbol' THEN 'symbol' WHEN 'positionsByAct' THEN 'account'
         END AS level,
         {_text('doc', 'cusip')} AS cusip, {_text('doc', 'account')} AS account,
         {_text('doc', 'subAccount')} AS sub_account,
         {_int_value('doc', 'quantity', 'BIGINT')} AS quantity,
         {_int_value('doc', 'timestamp', 'BIGINT')} AS event_time,
         epoch_us(bus_time) AS t_us
  FROM position_verdict WHERE reason IS NULL
)"""


def _window_end(t: str, size_ms: int) -> str:
    return f"({t} - ((({t}) % {size_ms}) + {size_ms}) % {size_ms} + {size_ms})"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


LEG_COLUMNS = ("bus_partition, bus_offset, leg_no, order_id, cusip, account, sub_account, "
               "quantity, event_time")

VALIDATE_ORDER_FEED_SQL = _with(ORDERS_CTE) + """SELECT bus_partition, bus_offset,
  reason IS NULL AS accepted, reason FROM order_verdict"""

VALIDATE_PRICE_FEED_SQL = _with(TICKS_CTE) + """SELECT bus_partition, bus_offset,
  reason IS NULL AS accepted, reason FROM price_verdict"""

INGEST_ORDERS_SQL = _with(ORDERS_CTE) + """SELECT bus_partition, bus_offset, bus_time, order_id,
  cusip, asset_type, buy_sell, bid_offer, currency, quantity, order_time, event_time, allocations
FROM orders"""

INGEST_PRICES_SQL = _with(TICKS_CTE) + """SELECT bus_partition, bus_offset, bus_time, price_id,
  cusip, price, event_time, effective_time FROM ticks"""

INGEST_POSITIONS_SQL = _with(POSITIONS_CTE) + """SELECT bus_partition, bus_offset, bus_time,
  level, cusip, account, sub_account, quantity, event_time FROM positions"""

SIGNED_ALLOCATIONS_SQL = _with(ORDERS_CTE) + f"SELECT {LEG_COLUMNS} FROM legs"

ACCOUNT_LEGS_SQL = _with(ORDERS_CTE) + f"""SELECT {LEG_COLUMNS} FROM legs
WHERE account = 'ACC16' AND sub_account = 'S18'"""

COMPLETE_LEGS_SQL = _with(ORDERS_CTE) + f"""SELECT {LEG_COLUMNS} FROM legs
WHERE cusip IS NOT NULL AND account IS NOT NULL AND sub_account IS NOT NULL"""


def _positions_sql(time_col: str) -> str:
    return _with(ORDERS_CTE) + f"""SELECT 'symbol' AS level, cusip, NULL::VARCHAR AS account,
  NULL::VARCHAR AS sub_account, {_window_end(time_col, 60000)} AS window_end,
  CAST(sum(quantity) AS BIGINT) AS quantity
FROM legs GROUP BY ALL
UNION ALL
SELECT 'account', cusip, account, sub_account, {_window_end(time_col, 180000)},
  CAST(sum(quantity) AS BIGINT)
FROM legs GROUP BY ALL"""


ORDERS_TO_POSITIONS_SQL = _positions_sql("event_time")
POSITIONS_BY_PAYLOAD_TIME_SQL = _positions_sql("payload_time")

SECURITY_FLOW_10MIN_SQL = _with(ORDERS_CTE) + f"""SELECT cusip,
  {_window_end('event_time', 600000)} AS window_end, CAST(sum(quantity) AS BIGINT) AS quantity
FROM legs GROUP BY ALL"""


def _net_flow_sql(size_ms: int) -> str:
    return _with(ORDERS_CTE) + f"""SELECT {_window_end('event_time', size_ms)} AS window_end,
  CAST(sum(quantity) AS BIGINT) AS quantity FROM legs GROUP BY ALL"""


NET_FLOW_1MIN_SQL = _net_flow_sql(60000)
NET_FLOW_5MIN_SQL = _net_flow_sql(300000)

KEYED_WINDOW_TOTALS_5MIN_SQL = _with(ORDERS_CTE) + f"""SELECT cusip, account, sub_account,
  {_window_end('event_time', 300000)} AS window_end, CAST(sum(quantity) AS BIGINT) AS quantity
FROM legs GROUP BY ALL"""


def _largest_sql(inner_ms: int, outer_ms: int) -> str:
    return _with(ORDERS_CTE) + f""", totals AS (
  SELECT cusip, account, sub_account, {_window_end('event_time', inner_ms)} AS window_end,
         CAST(sum(quantity) AS BIGINT) AS quantity
  FROM legs GROUP BY ALL
), ranked AS (
  SELECT *, {_window_end('window_end - 1', outer_ms)} AS outer_end FROM totals
)
SELECT outer_end, cusip, account, sub_account, window_end, quantity FROM ranked
QUALIFY row_number() OVER (PARTITION BY outer_end ORDER BY quantity DESC, window_end,
  cusip NULLS FIRST, account NULLS FIRST, sub_account NULLS FIRST) = 1"""


HOURLY_LARGEST_POSITION_SQL = _largest_sql(300000, 3600000)
HALF_MINUTE_LARGEST_POSITION_SQL = _largest_sql(30000, 30000)

LARGEST_POSITION_SUBACCOUNT_KEY_SQL = _with(ORDERS_CTE) + f""", totals AS (
  SELECT coalesce(cusip, 'null') || '|' || coalesce(sub_account, 'null') || '|'
           || coalesce(sub_account, 'null') AS position_key,
         {_window_end('event_time', 300000)} AS window_end,
         CAST(sum(quantity) AS BIGINT) AS quantity
  FROM legs GROUP BY ALL
)
SELECT {_window_end('window_end - 1', 3600000)} AS outer_end, position_key, window_end, quantity
FROM totals
QUALIFY row_number() OVER (PARTITION BY {_window_end('window_end - 1', 3600000)}
  ORDER BY quantity DESC, window_end, position_key) = 1"""

CARRY_FIRST_SQL = _with(ORDERS_CTE) + f"""SELECT cusip,
  {_window_end('event_time', 60000)} AS window_end, CAST(sum(quantity) AS BIGINT) AS quantity,
  arg_min({{'a': account, 's': sub_account}},
          (event_time, bus_partition, bus_offset, leg_no)).a AS account,
  arg_min({{'a': account, 's': sub_account}},
          (event_time, bus_partition, bus_offset, leg_no)).s AS sub_account
FROM legs GROUP BY cusip, 2"""

RUNNING_POSITION_BY_SECURITY_SQL = _with(ORDERS_CTE) + """SELECT bus_partition, bus_offset,
  leg_no, cusip, event_time, quantity,
  CAST(sum(quantity) OVER (PARTITION BY cusip ORDER BY event_time, bus_partition, bus_offset,
    leg_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS position
FROM legs"""

RUNNING_POSITION_BY_ACCOUNT_SQL = _with(ORDERS_CTE) + """SELECT bus_partition, bus_offset,
  leg_no, cusip, account, sub_account, event_time, quantity,
  CAST(sum(quantity) OVER (PARTITION BY cusip, account, sub_account ORDER BY event_time,
    bus_partition, bus_offset, leg_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS BIGINT) AS position
FROM legs"""


def _settled_sql(keys: str, gap_ms: int) -> str:
    return _with(ORDERS_CTE) + f""", per_time AS (
  SELECT {keys}, event_time, sum(quantity) AS q FROM legs GROUP BY ALL
), scanned AS (
  SELECT *, sum(q) OVER (PARTITION BY {keys} ORDER BY event_time) AS total,
         lead(event_time) OVER (PARTITION BY {keys} ORDER BY event_time) AS next_time
  FROM per_time
)
SELECT {keys}, event_time + {gap_ms} AS emit_time, CAST(total AS BIGINT) AS quantity
FROM scanned WHERE next_time IS NULL OR next_time - event_time > {gap_ms}"""


SETTLED_BY_SECURITY_SQL = _settled_sql("cusip", 5000)
SETTLED_BY_ACCOUNT_SQL = _settled_sql("cusip, account, sub_account", 50000)

HOURLY_ORDER_BATCHES_SQL = _with(ORDERS_CTE) + f"""SELECT cusip,
  {_window_end('t', 3600000)} AS window_end, count(*) AS order_count,
  list(order_id ORDER BY t, bus_partition, bus_offset) AS order_ids
FROM orders GROUP BY ALL"""

DUPLICATE_ORDERS_SQL = _with(ORDERS_CTE) + """SELECT order_id, count(*) AS copies,
  min(bus_time) AS first_arrival, max(bus_time) AS last_arrival
FROM orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2"""

LATE_ORDERS_SQL = _with(ORDERS_CTE) + """SELECT bus_partition, bus_offset, order_id, cusip,
  event_time, (epoch_us(bus_time) // 1000) AS arrival_time, (epoch_us(bus_time) // 1000) - event_time AS lateness_ms
FROM orders WHERE (epoch_us(bus_time) // 1000) - event_time > 55000"""

ORDER_QUANTITY_BREAKS_SQL = _with(ORDERS_CTE) + """SELECT bus_partition, bus_offset, order_id,
  cusip, quantity AS order_quantity,
  CAST(coalesce(list_sum(list_transform(allocations, lambda a: CAST(a.quantity AS BIGINT))), 0)
    AS BIGINT) AS allocated_quantity
FROM orders
WHERE quantity <> coalesce(list_sum(list_transform(allocations,
  lambda a: CAST(a.quantity AS BIGINT))), 0)"""

LANDING_COMPLETENESS_SQL = """WITH rows_ AS (
  SELECT topic, bus_partition, bus_offset FROM order_feed
  UNION ALL SELECT topic, bus_partition, bus_offset FROM price_feed
  UNION ALL SELECT topic, bus_partition, bus_offset FROM position_feed
)
SELECT topic, bus_partition, min(bus_offset) AS min_offset, max(bus_offset) AS max_offset,
  count(DISTINCT bus_offset) AS records, count(*) AS stored_rows,
  max(bus_offset) - min(bus_offset) + 1 - count(DISTINCT bus_offset) AS missing,
  count(*) - count(DISTINCT bus_offset) AS repeated
FROM rows_ GROUP BY ALL"""

REJECTED_RECORD_COUNTS_SQL = _with(ORDERS_CTE, TICKS_CTE, POSITIONS_CTE) + """, v AS (
  SELECT topic, bus_time, reason FROM order_verdict
  UNION ALL SELECT topic, bus_time, reason FROM price_verdict
  UNION ALL SELECT topic, bus_time, reason FROM position_verdict
)
SELECT topic, date_trunc('hour', bus_time) AS hour_start, count(*) AS records,
  count(reason) AS rejected
FROM v GROUP BY ALL"""

LATEST_PRICES_SQL = _with(TICKS_CTE) + """SELECT cusip,
  arg_max({'i': price_id}, (bus_time, bus_partition, bus_offset)).i AS price_id,
  arg_max(price, (bus_time, bus_partition, bus_offset)) AS price,
  arg_max(tick_time, (bus_time, bus_partition, bus_offset)) AS price_time
FROM ticks GROUP BY cusip"""

LATEST_ACCOUNT_POSITIONS_SQL = _with(POSITIONS_CTE) + """SELECT cusip, account, sub_account,
  arg_max(quantity, (bus_time, bus_partition, bus_offset)) AS quantity,
  arg_max(event_time, (bus_time, bus_partition, bus_offset)) AS position_time
FROM positions WHERE level = 'account' GROUP BY ALL"""

# Positions and ticks in one arrival-ordered stream per cusip.
_EVENTS_CTE = """events AS (
  SELECT cusip, t_us, 0 AS side, bus_partition, bus_offset, price, tick_time,
         NULL::VARCHAR AS level, NULL::VARCHAR AS account, NULL::VARCHAR AS sub_account,
         NULL::BIGINT AS quantity, NULL::BIGINT AS position_time, event_time AS t_event
  FROM ticks
  UNION ALL
  SELECT cusip, t_us, 1, bus_partition, bus_offset, NULL, NULL, level, account, sub_account,
         quantity, event_time, event_time
  FROM positions
)"""


def _valued_sql(order_time: str, price_time: str) -> str:
    return _with(TICKS_CTE, POSITIONS_CTE, _EVENTS_CTE) + f""", scanned AS (
  SELECT *,
    last_value(price IGNORE NULLS) OVER w AS last_price,
    last_value({price_time} IGNORE NULLS) OVER w AS last_price_time
  FROM events
  WINDOW w AS (PARTITION BY cusip ORDER BY {order_time}, side, bus_partition, bus_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT bus_partition, bus_offset, level, cusip, account, sub_account, quantity,
  last_price AS price, CAST(last_price * quantity AS DECIMAL(38,16)) AS market_value,
  position_time, last_price_time AS price_time
FROM scanned WHERE side = 1 AND last_price IS NOT NULL"""


POSITIONS_TO_MARKET_VALUES_SQL = _valued_sql("t_us", "tick_time")
VALUE_BY_EVENT_TIME_SQL = _valued_sql("t_event", "CASE WHEN side = 0 THEN t_event END")

UNVALUED_POSITIONS_SQL = _with(TICKS_CTE, POSITIONS_CTE, _EVENTS_CTE) + """, scanned AS (
  SELECT *, count(price) OVER (PARTITION BY cusip ORDER BY t_us, side, bus_partition,
    bus_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ticks_before
  FROM events
)
SELECT bus_partition, bus_offset, level, cusip, account, sub_account, quantity, position_time
FROM scanned WHERE side = 1 AND ticks_before = 0"""


def _revalue_sql(level: str) -> str:
    return _with(TICKS_CTE, POSITIONS_CTE) + f""", p AS (
  SELECT * FROM positions WHERE level = '{level}'
), events AS (
  SELECT cusip, t_us, 0 AS side, bus_partition, bus_offset, price, NULL::BIGINT AS quantity,
         NULL::VARCHAR AS account, NULL::VARCHAR AS sub_account, NULL::BIGINT AS position_time
  FROM ticks
  UNION ALL
  SELECT cusip, t_us, 1, bus_partition, bus_offset, NULL, quantity, account, sub_account,
         event_time FROM p
), scanned AS (
  SELECT *,
    last_value(CASE WHEN side = 1 THEN {{'q': quantity, 'a': account, 's': sub_account,
      'pt': position_time}} END IGNORE NULLS) OVER (PARTITION BY cusip ORDER BY t_us, side,
      bus_partition, bus_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pos
  FROM events
)"""


REVALUE_ON_TICK_SQL = _revalue_sql("symbol") + """
SELECT bus_partition, bus_offset, cusip, pos.q AS quantity, price,
  CAST(price * pos.q AS DECIMAL(38,16)) AS market_value, pos.pt AS position_time
FROM scanned WHERE side = 0 AND pos IS NOT NULL"""


def _first_arrival_sql(level: str) -> str:
    return _revalue_sql(level) + """, priced AS (
  SELECT *, last_value(price IGNORE NULLS) OVER (PARTITION BY cusip ORDER BY t_us, side,
    bus_partition, bus_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_price,
    first_value(side) OVER (PARTITION BY cusip ORDER BY t_us, side, bus_partition, bus_offset
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_side
  FROM scanned
)
SELECT 'position' AS trigger, bus_partition, bus_offset, cusip, account, sub_account, quantity,
  last_price AS price, CAST(last_price * quantity AS DECIMAL(38,16)) AS market_value
FROM priced WHERE first_side = 0 AND side = 1 AND last_price IS NOT NULL
UNION ALL
SELECT 'tick', bus_partition, bus_offset, cusip, pos.a, pos.s, pos.q, price,
  CAST(price * pos.q AS DECIMAL(38,16))
FROM priced WHERE first_side = 1 AND side = 0 AND pos IS NOT NULL"""


VALUE_FIRST_ARRIVAL_SQL = ("SELECT trigger, bus_partition, bus_offset, cusip, quantity, price, "
                           "market_value FROM (" + _first_arrival_sql("symbol") + ")")
VALUE_ACCOUNTS_FIRST_ARRIVAL_SQL = _first_arrival_sql("account")

REVALUE_ACCOUNTS_ON_TICK_SQL = _with(TICKS_CTE, POSITIONS_CTE) + """, p AS (
  SELECT *, lead(t_us) OVER (PARTITION BY cusip, account, sub_account
    ORDER BY t_us, bus_partition, bus_offset) AS until_t
  FROM positions WHERE level = 'account'
)
SELECT k.bus_partition, k.bus_offset, k.cusip, p.account, p.sub_account, p.quantity, k.price,
  CAST(k.price * p.quantity AS DECIMAL(38,16)) AS market_value
FROM ticks k JOIN p ON k.cusip = p.cusip AND p.t_us < k.t_us
  AND (p.until_t IS NULL OR k.t_us <= p.until_t)"""

ORDERS_TO_VALUATIONS_SQL = _with(TICKS_CTE) + """, pos AS (
""" + ORDERS_TO_POSITIONS_SQL + """
), matched AS (
  SELECT p.level, p.cusip, p.account, p.sub_account, p.window_end, p.quantity,
         arg_max(k.price, (k.tick_time, k.bus_partition, k.bus_offset)) AS price,
         max(k.tick_time) AS price_time
  FROM pos p JOIN ticks k ON p.cusip = k.cusip AND k.tick_time <= p.window_end - 1
  GROUP BY ALL
)
SELECT level, cusip, account, sub_account, window_end, quantity, price,
  CAST(price * quantity AS DECIMAL(38,16)) AS market_value, price_time FROM matched"""

SECURITY_EXPOSURE_LATEST_SQL = _with(ORDERS_CTE, TICKS_CTE) + """, latest AS (
  SELECT cusip, arg_max(price, (bus_time, bus_partition, bus_offset)) AS price
  FROM ticks GROUP BY cusip
), held AS (
  SELECT cusip, CAST(sum(quantity) AS BIGINT) AS quantity FROM legs GROUP BY cusip
)
SELECT h.cusip, h.quantity, l.price, CAST(l.price * h.quantity AS DECIMAL(38,16)) AS market_value
FROM held h LEFT JOIN latest l ON h.cusip = l.cusip"""

ACCOUNT_EXPOSURE_LATEST_SQL = _with(ORDERS_CTE, TICKS_CTE) + """, latest AS (
  SELECT cusip, arg_max(price, (bus_time, bus_partition, bus_offset)) AS price
  FROM ticks GROUP BY cusip
), held AS (
  SELECT cusip, account, sub_account, CAST(sum(quantity) AS BIGINT) AS quantity
  FROM legs GROUP BY ALL
)
SELECT h.cusip, h.account, h.sub_account, h.quantity, l.price,
  CAST(l.price * h.quantity AS DECIMAL(38,16)) AS market_value
FROM held h LEFT JOIN latest l ON h.cusip = l.cusip"""

_HOLDINGS_CTE = """daily AS (
  SELECT cusip, account, sub_account,
         CAST(to_timestamp(event_time / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS d,
         sum(quantity) AS q
  FROM legs GROUP BY ALL
), bounds AS (
  SELECT max(d) AS last_day FROM daily
), keys AS (
  SELECT cusip, account, sub_account, min(d) AS first_day FROM daily GROUP BY ALL
), days AS (
  SELECT cusip, account, sub_account,
         CAST(unnest(generate_series(first_day, (SELECT last_day FROM bounds),
           INTERVAL 1 DAY)) AS DATE) AS as_of_date
  FROM keys
), holdings AS (
  SELECT x.as_of_date, x.cusip, x.account, x.sub_account,
         CAST(sum(coalesce(y.q, 0)) OVER (PARTITION BY x.cusip, x.account, x.sub_account
           ORDER BY x.as_of_date) AS BIGINT) AS quantity
  FROM days x LEFT JOIN daily y ON x.cusip IS NOT DISTINCT FROM y.cusip
    AND x.account IS NOT DISTINCT FROM y.account
    AND x.sub_account IS NOT DISTINCT FROM y.sub_account AND x.as_of_date = y.d
)"""

END_OF_DAY_HOLDINGS_SQL = _with(ORDERS_CTE, _HOLDINGS_CTE) + """SELECT as_of_date, cusip,
  account, sub_account, quantity FROM holdings"""

END_OF_DAY_VALUATION_SQL = _with(ORDERS_CTE, TICKS_CTE, _HOLDINGS_CTE) + """, priced AS (
  SELECT h.*, (SELECT arg_max(k.price, (k.tick_time, k.bus_partition, k.bus_offset))
               FROM ticks k WHERE k.cusip = h.cusip
                 AND k.tick_time < epoch_ms(CAST(h.as_of_date + 1 AS TIMESTAMP))) AS price
  FROM holdings h
)
SELECT as_of_date, cusip, account, sub_account, quantity, price,
  CAST(price * quantity AS DECIMAL(38,16)) AS market_value FROM priced"""

STALE_PRICES_SQL = """SELECT DISTINCT cusip, window_end, price, price_time,
  window_end - price_time AS age_ms
FROM (""" + ORDERS_TO_VALUATIONS_SQL + """) WHERE window_end - price_time > 900000"""

PRICE_BARS_1MIN_SQL = _with(TICKS_CTE) + f"""SELECT cusip,
  {_window_end('tick_time', 60000)} AS window_end,
  arg_min(price, (tick_time, bus_partition, bus_offset)) AS open, max(price) AS high,
  min(price) AS low, arg_max(price, (tick_time, bus_partition, bus_offset)) AS close,
  count(*) AS ticks
FROM ticks GROUP BY ALL"""

INTRADAY_EXPOSURE_LIMITS_SQL = _with(ORDERS_CTE) + f""", moved AS (
  SELECT *, sum(quantity) OVER (PARTITION BY cusip, account ORDER BY event_time, bus_partition,
      bus_offset, leg_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS position,
    (SELECT arg_max({{'m': p.max_quantity}}, (p.set_at, p.limit_id)).m FROM position_limits p
     WHERE p.account = legs.account AND epoch_us(p.set_at) <= legs.event_time * 1000)
      AS max_quantity
  FROM legs
), judged AS (
  SELECT *, coalesce(abs(position) > max_quantity, false) AS is_over FROM moved
), crossed AS (
  SELECT *, is_over AND NOT coalesce(lag(is_over) OVER (PARTITION BY cusip, account
    ORDER BY event_time, bus_partition, bus_offset, leg_no), false) AS crossing FROM judged
), ranked AS (
  SELECT *, {_window_end('event_time', 180000)} AS window_end,
    (event_time, bus_partition, bus_offset, leg_no) AS o
  FROM crossed WHERE crossing
)
SELECT cusip, account, window_end, count(*) AS crossings, min(event_time) AS crossed_at,
  CAST(arg_min(position, o) AS BIGINT) AS position, arg_min(max_quantity, o) AS max_quantity
FROM ranked GROUP BY cusip, account, window_end"""

HOURLY_ACCOUNT_VALUE_SQL = _with(ORDERS_CTE, TICKS_CTE) + f""", hours AS (
  SELECT DISTINCT {_window_end('event_time', 3600000)} AS window_end FROM legs
), held AS (
  SELECT h.window_end, l.account, l.cusip, CAST(sum(l.quantity) AS BIGINT) AS quantity
  FROM hours h JOIN legs l ON l.event_time < h.window_end GROUP BY ALL
), prices AS (
  SELECT h.window_end, k.cusip,
         arg_max(k.price, (k.tick_time, k.bus_partition, k.bus_offset)) AS price
  FROM hours h JOIN ticks k ON k.tick_time < h.window_end GROUP BY ALL
), valued AS (
  SELECT window_end, account, quantity, price,
         coalesce(CAST(price * quantity AS DECIMAL(38,16)), 0) AS v
  FROM held LEFT JOIN prices USING (window_end, cusip)
)
SELECT window_end, account, sum(v) AS net_value, sum(abs(v)) AS gross_value,
  count(*) FILTER (price IS NULL AND quantity <> 0) AS unpriced
FROM valued GROUP BY window_end, account"""

DAILY_PROFIT_AND_LOSS_SQL = "WITH closing AS (" + END_OF_DAY_VALUATION_SQL + "), " + _with(
    ORDERS_CTE, TICKS_CTE)[5:] + """, trades AS (
  SELECT cusip, account, sub_account, quantity,
    CAST(to_timestamp(event_time / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS as_of_date,
    (SELECT arg_max(k.price, (k.tick_time, k.bus_partition, k.bus_offset)) FROM ticks k
     WHERE k.cusip = legs.cusip AND k.tick_time <= legs.event_time) AS price
  FROM legs
), traded AS (
  SELECT cusip, account, sub_account, as_of_date, CASE WHEN count(price) = count(*)
    THEN sum(CAST(price * quantity AS DECIMAL(38,16))) END AS v
  FROM trades GROUP BY ALL
), parts AS (
  SELECT c.as_of_date, c.cusip, c.account, c.sub_account,
    CASE WHEN b.as_of_date IS NULL THEN 0 ELSE b.market_value END AS opening_value,
    CASE WHEN t.as_of_date IS NULL THEN 0 ELSE t.v END AS traded_value,
    c.market_value AS closing_value
  FROM closing c
  LEFT JOIN closing b ON b.cusip = c.cusip AND b.account IS NOT DISTINCT FROM c.account
    AND b.sub_account IS NOT DISTINCT FROM c.sub_account AND b.as_of_date = c.as_of_date - 1
  LEFT JOIN traded t ON t.cusip = c.cusip AND t.account IS NOT DISTINCT FROM c.account
    AND t.sub_account IS NOT DISTINCT FROM c.sub_account AND t.as_of_date = c.as_of_date
)
SELECT *, closing_value - opening_value - traded_value AS profit FROM parts"""

RECONCILE_PUBLISHED_POSITIONS_SQL = _with(POSITIONS_CTE) + """, computed AS (
""" + ORDERS_TO_POSITIONS_SQL + """
), published AS (
  SELECT cusip, account, sub_account, event_time + 1 AS window_end,
         arg_max(quantity, (bus_time, bus_partition, bus_offset)) AS quantity
  FROM positions WHERE level = 'account' GROUP BY ALL
)
SELECT coalesce(p.cusip, c.cusip) AS cusip,
  CASE WHEN p.window_end IS NULL THEN c.account ELSE p.account END AS account,
  CASE WHEN p.window_end IS NULL THEN c.sub_account ELSE p.sub_account END AS sub_account,
  coalesce(p.window_end, c.window_end) AS window_end,
  p.quantity AS published_quantity, c.quantity AS computed_quantity
FROM published p FULL JOIN (SELECT * FROM computed WHERE level = 'account') c
  ON p.cusip IS NOT DISTINCT FROM c.cusip AND p.account IS NOT DISTINCT FROM c.account
  AND p.sub_account IS NOT DISTINCT FROM c.sub_account AND p.window_end = c.window_end
WHERE p.quantity IS DISTINCT FROM c.quantity"""

VALUATION_RESTATEMENTS_SQL = _with(ORDERS_CTE, TICKS_CTE) + f""", timed AS (
  SELECT l.*, epoch_us(o.bus_time) // 1000 AS arrival
  FROM legs l JOIN orders o USING (bus_partition, bus_offset)
), leveled AS (
  SELECT 'symbol' AS level, cusip, NULL::VARCHAR AS account, NULL::VARCHAR AS sub_account,
    {_window_end('payload_time', 60000)} AS window_end, quantity, arrival FROM timed
  UNION ALL
  SELECT 'account', cusip, account, sub_account, {_window_end('payload_time', 180000)}, quantity, arrival FROM timed
), totals AS (
  SELECT level, cusip, account, sub_account, window_end, CAST(sum(quantity) AS BIGINT) AS final_quantity,
    CAST(sum(quantity) FILTER (arrival <= window_end + 60000) AS BIGINT) AS published_quantity
  FROM leveled GROUP BY ALL
), prices AS (
  SELECT e.cusip, e.window_end, arg_max(k.price, (k.event_time, k.bus_partition, k.bus_offset)) AS final_price,
    arg_max(k.price, (k.event_time, k.bus_partition, k.bus_offset)) FILTER (k.t_us // 1000 <= e.window_end + 60000) AS published_price
  FROM (SELECT DISTINCT cusip, window_end FROM totals) e JOIN ticks k ON k.cusip = e.cusip AND k.event_time < e.window_end
  GROUP BY ALL
), found AS (
  SELECT t.*, p.final_price, CASE WHEN t.published_quantity IS NOT NULL THEN p.published_price END AS published_price
  FROM totals t LEFT JOIN prices p USING (cusip, window_end)
)
SELECT level, cusip, account, sub_account, window_end, published_quantity, final_quantity, published_price, final_price,
  CAST(published_price * published_quantity AS DECIMAL(38,16)) AS published_value,
  CAST(final_price * final_quantity AS DECIMAL(38,16)) AS final_value
FROM found WHERE published_quantity IS DISTINCT FROM final_quantity OR published_price IS DISTINCT FROM final_price"""

_QUOTES_CTE = """quotes AS (
  SELECT series, quote_date,
    arg_max({'open': open, 'high': high, 'low': low, 'close': close, 'loaded_at': loaded_at},
            (loaded_at, close IS NOT NULL, close, open IS NOT NULL, open, high IS NOT NULL,
             high, low IS NOT NULL, low)) AS q
  FROM bill_yields GROUP BY ALL
), current_quotes AS (
  SELECT series, quote_date, q.open AS open, q.high AS high, q.low AS low, q.close AS close,
         q.loaded_at AS loaded_at FROM quotes
), prices AS (
  SELECT series, quote_date, close AS yield, 100.0 * (1.0 - close / 100.0 * 91.0 / 360.0) AS price
  FROM current_quotes WHERE close IS NOT NULL
), returns AS (
  SELECT series, date_trunc('month', quote_date) AS month, quote_date,
         price / lag(price) OVER (PARTITION BY series, date_trunc('month', quote_date)
           ORDER BY quote_date) - 1 AS daily_return
  FROM prices
  QUALIFY lag(price) OVER (PARTITION BY series, date_trunc('month', quote_date)
           ORDER BY quote_date) IS NOT NULL
)"""

INGEST_BILL_YIELDS_SQL = _with(_QUOTES_CTE) + """SELECT series, quote_date, open, high, low,
  close, loaded_at FROM current_quotes"""

BILL_PRICE_STREAM_SQL = _with(_QUOTES_CTE) + "SELECT series, quote_date, yield, price FROM prices"

BILL_RETURN_REPORT_SQL = _with(_QUOTES_CTE) + """, stats AS (
  SELECT *, avg(daily_return) OVER m AS mean, count(*) OVER m AS n,
         row_number() OVER (PARTITION BY series, month ORDER BY quote_date DESC) AS from_end
  FROM returns WINDOW m AS (PARTITION BY series, month)
), dev AS (
  SELECT *, sum((daily_return - mean) ^ 2) OVER (PARTITION BY series, month) AS sum_sq
  FROM stats
)
SELECT series, quote_date, daily_return,
  CASE WHEN from_end = 1 THEN mean ELSE 0 END AS month_mean,
  CASE WHEN from_end = 1 THEN 100 * sqrt(252 * sum_sq / n) ELSE 0 END AS month_volatility
FROM dev"""

MONTHLY_RETURN_STATS_LAST20_SQL = _with(_QUOTES_CTE) + """, stats AS (
  SELECT *, avg(daily_return) OVER (PARTITION BY series, month) AS mean,
         row_number() OVER (PARTITION BY series, month ORDER BY quote_date DESC) AS from_end
  FROM returns
)
SELECT series, CAST(month AS DATE) AS month, max(quote_date) AS last_date,
  avg(daily_return) AS mean_return,
  100 * sqrt(252 * sum(CASE WHEN from_end <= 20 THEN (daily_return - mean) ^ 2 END)
    / count(CASE WHEN from_end <= 20 THEN 1 END)) AS volatility
FROM stats GROUP BY series, month"""

# Every reference query by the name of the result it states.
BY_RESULT = {
    "validate_order_feed": VALIDATE_ORDER_FEED_SQL,
    "validate_price_feed": VALIDATE_PRICE_FEED_SQL,
    "ingest_orders": INGEST_ORDERS_SQL,
    "ingest_prices": INGEST_PRICES_SQL,
    "ingest_positions": INGEST_POSITIONS_SQL,
    "orders_to_signed_allocations": SIGNED_ALLOCATIONS_SQL,
    "account_legs": ACCOUNT_LEGS_SQL,
    "drop_incomplete_legs": COMPLETE_LEGS_SQL,
    "orders_to_positions": ORDERS_TO_POSITIONS_SQL,
    "positions_by_payload_time": POSITIONS_BY_PAYLOAD_TIME_SQL,
    "security_flow_10min": SECURITY_FLOW_10MIN_SQL,
    "net_flow_1min": NET_FLOW_1MIN_SQL,
    "net_flow_5min": NET_FLOW_5MIN_SQL,
    "keyed_window_totals_5min": KEYED_WINDOW_TOTALS_5MIN_SQL,
    "hourly_largest_position": HOURLY_LARGEST_POSITION_SQL,
    "half_minute_largest_position": HALF_MINUTE_LARGEST_POSITION_SQL,
    "largest_position_subaccount_key": LARGEST_POSITION_SUBACCOUNT_KEY_SQL,
    "positions_by_symbol_carry_first": CARRY_FIRST_SQL,
    "running_position_by_security": RUNNING_POSITION_BY_SECURITY_SQL,
    "running_position_by_account": RUNNING_POSITION_BY_ACCOUNT_SQL,
    "orders_to_settled_positions": SETTLED_BY_SECURITY_SQL,
    "settled_by_account": SETTLED_BY_ACCOUNT_SQL,
    "hourly_order_batches": HOURLY_ORDER_BATCHES_SQL,
    "duplicate_orders": DUPLICATE_ORDERS_SQL,
    "late_orders": LATE_ORDERS_SQL,
    "order_quantity_breaks": ORDER_QUANTITY_BREAKS_SQL,
    "landing_completeness": LANDING_COMPLETENESS_SQL,
    "rejected_record_counts": REJECTED_RECORD_COUNTS_SQL,
    "latest_prices": LATEST_PRICES_SQL,
    "latest_account_positions": LATEST_ACCOUNT_POSITIONS_SQL,
    "orders_to_valuations": ORDERS_TO_VALUATIONS_SQL,
    "positions_to_market_values": POSITIONS_TO_MARKET_VALUES_SQL,
    "value_by_event_time": VALUE_BY_EVENT_TIME_SQL,
    "unvalued_positions": UNVALUED_POSITIONS_SQL,
    "revalue_on_tick": REVALUE_ON_TICK_SQL,
    "revalue_accounts_on_tick": REVALUE_ACCOUNTS_ON_TICK_SQL,
    "value_first_arrival": VALUE_FIRST_ARRIVAL_SQL,
    "value_accounts_first_arrival": VALUE_ACCOUNTS_FIRST_ARRIVAL_SQL,
    "security_exposure_latest": SECURITY_EXPOSURE_LATEST_SQL,
    "account_exposure_latest": ACCOUNT_EXPOSURE_LATEST_SQL,
    "end_of_day_holdings": END_OF_DAY_HOLDINGS_SQL,
    "end_of_day_valuation": END_OF_DAY_VALUATION_SQL,
    "reconcile_published_positions": RECONCILE_PUBLISHED_POSITIONS_SQL,
    "ingest_bill_yields": INGEST_BILL_YIELDS_SQL,
    "bill_price_stream": BILL_PRICE_STREAM_SQL,
    "bill_return_report": BILL_RETURN_REPORT_SQL,
    "monthly_return_stats_last20": MONTHLY_RETURN_STATS_LAST20_SQL,
    "daily_profit_and_loss": DAILY_PROFIT_AND_LOSS_SQL,
    "hourly_account_value": HOURLY_ACCOUNT_VALUE_SQL,
    "intraday_exposure_limits": INTRADAY_EXPOSURE_LIMITS_SQL,
    "price_bars_1min": PRICE_BARS_1MIN_SQL,
    "valuation_restatements": VALUATION_RESTATEMENTS_SQL,
    "stale_prices": STALE_PRICES_SQL,
}
