"""Declared schemas of the raw, vault, stage, store and rollup tables.

Times are zone-less (``timestamp_ntz``), money is ``decimal(20,8)``, rollup totals are
``decimal(30,8)`` (the type Spark gives a sum of money). Ids are lower-case UUID text.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(20, 8)
TOTAL = T.DecimalType(30, 8)
GAP = T.DecimalType(20, 4)
TS = T.TimestampNTZType()
S = T.StringType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USERS = _schema(("uid", S), ("registration_date", TS), ("country", S))
LOGINS = _schema(("user_uid", S), ("login", S), ("account_type", S))
OPERATIONS = _schema(("operation_type", S), ("operation_date", TS), ("login", S), ("amount", MONEY))
ORDERS = _schema(("login", S), ("order_close_date", TS))

LEDGER = _schema(("id", S), ("operation_type", S), ("operation_date", TS), ("user_id", S),
                 ("amount", MONEY), ("load_dttm", TS))
ROLLUP = _schema(("user_id", S), ("operation_date", T.DateType()), ("type", S),
                 ("total_amount", TOTAL), ("update_dttm", TS))

DIFF = T.StructType([
    T.StructField("operation_type", T.ArrayType(S), True),
    T.StructField("operation_date", T.ArrayType(TS), True),
    T.StructField("amount", T.ArrayType(MONEY), True),
])
RESULT = _schema(("id", S), ("operation_type", S), ("operation_date", TS), ("user_id", S),
                 ("amount", MONEY), ("tolerance", GAP), ("diff", DIFF), ("load_dttm", TS))

# Raw table names as delivered, with their schemas.
SCHEMAS = {
    "tb_users": USERS,
    "tb_logins": LOGINS,
    "tb_operations": OPERATIONS,
    "tb_orders": ORDERS,
    "tb_operations_source": LEDGER,
    "tb_operations_target": LEDGER,
    "tb_operations_ods": LEDGER,
    "tb_operations_agg": ROLLUP,
}

# Columns the reconciliation compares; user_id and load_dttm are carried, not compared.
COMPARED = ("operation_type", "operation_date", "amount")

# The seven vault tables as written.
_AUDIT = (("source", S), ("load_dttm", TS), ("update_dttm", TS))
VAULT = {
    "h_users": _schema(("user_hash_key", S), ("uid", S), ("load_dttm", TS), ("source", S)),
    "h_logins": _schema(("login_hash_key", S), ("login", S), ("load_dttm", TS), ("source", S)),
    "l_user_login": _schema(("l_hash_key", S), ("user_hash_key", S), ("login_hash_key", S), ("load_dttm", TS),
                            ("source", S)),
    "s_users": _schema(("user_hash_key", S), ("registration_date", TS), ("country", S), *_AUDIT),
    "s_logins": _schema(("login_hash_key", S), ("account_type", S), *_AUDIT),
    "s_operations": _schema(("login_hash_key", S), ("operation_type", S), ("operation_date", TS), ("amount", MONEY),
                            *_AUDIT),
    "s_orders": _schema(("login_hash_key", S), ("order_close_date", TS), *_AUDIT),
}
