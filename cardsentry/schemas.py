"""Declared schemas, labels and fixed values of the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# Open-ended validity of a terminal version, and the text limit of the warehouse.
OPEN_END_TEXT = "2999-12-31 23:59:59"
TEXT_LIMIT = 128

# Alert labels written to the report's event_type column.
LABEL_PASSPORT = "invalid passport"
LABEL_ACCOUNT = "invalid account"
LABEL_CITY = "suspicious location"
LABEL_REJECTS = "suspicious sum"

# The operation result counted by the rejection rule.
REJECT = "REJECT"

S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CLIENTS = _struct(
    ("client_id", S), ("last_name", S), ("first_name", S), ("patronymic", S),
    ("date_of_birth", D), ("passport_num", S), ("passport_valid_to", D),
    ("phone", S), ("create_dt", D), ("update_dt", D),
)
ACCOUNTS = _struct(("account", S), ("valid_to", D), ("client", S), ("create_dt", D), ("update_dt", D))
CARDS = _struct(("card_num", S), ("account", S), ("create_dt", D), ("update_dt", D))
TERMINAL_SNAPSHOTS = _struct(
    ("snapshot_date", D), ("terminal_id", S), ("terminal_type", S),
    ("terminal_city", S), ("terminal_address", S),
)
BLACKLIST = _struct(("date", D), ("passport", S), ("batch_date", D))
TRANSACTIONS = _struct(
    ("transaction_id", S), ("transaction_date", TS), ("amount", S), ("card_num", S),
    ("oper_type", S), ("oper_result", S), ("terminal", S), ("batch_date", D),
)

# Warehouse outputs.
TERMINAL_COLUMNS = ["terminal_id", "terminal_type", "terminal_city", "terminal_address"]
TERMINAL_ATTRIBUTES = ["terminal_type", "terminal_city", "terminal_address"]
HISTORY = _struct(
    ("terminal_id", S), ("terminal_type", S), ("terminal_city", S), ("terminal_address", S),
    ("start_dttm", TS), ("end_dttm", TS), ("deleted_flg", T.IntegerType()),
)
HISTORY_COLUMNS = [f.name for f in HISTORY.fields]
REPORT = _struct(
    ("event_dt", D), ("passport", S), ("fio", S), ("phone", S), ("event_type", S), ("report_dt", D),
)
REPORT_COLUMNS = [f.name for f in REPORT.fields]
STRICT_REPORT = _struct(
    ("transaction_id", S), ("event_ts", TS), ("event_dt", D), ("passport", S), ("fio", S),
    ("phone", S), ("event_type", S), ("report_dt", D),
)
STRICT_REPORT_COLUMNS = [f.name for f in STRICT_REPORT.fields]
BLACKLIST_FACT = _struct(("date_bl", D), ("passport_num", S), ("batch_date", D))

SOURCE_TABLES = {
    "bank_clients": CLIENTS,
    "accounts": ACCOUNTS,
    "cards": CARDS,
    "terminal_snapshots": TERMINAL_SNAPSHOTS,
    "passport_blacklist": BLACKLIST,
    "card_transactions": TRANSACTIONS,
}


def text_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
