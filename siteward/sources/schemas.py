"""Declared schemas of the platform's source tables and of the tables this library writes.

Every source table is read against one of these declarations, so a file with a missing
column or a changed type fails before any work starts.  Archive and log tables keep the
column order of the live tables they copy, because rows are appended by position.
"""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


S, L, I, TS = StringType(), LongType(), IntegerType(), TimestampNTZType()

SITE = _schema(
    ("site_id", S, False), ("title", S, True), ("type", S, True), ("published", I, True),
    ("createdon", TS, True), ("modifiedon", TS, True),
)
REALM = _schema(("realm_key", L, False), ("realm_id", S, False))
REALM_ROLE = _schema(("role_key", L, False), ("role_name", S, False))
REALM_FUNCTION = _schema(("function_key", L, False), ("function_name", S, False))
REALM_RL_FN = _schema(("realm_key", L, False), ("role_key", L, False), ("function_key", L, False))
REALM_RL_GR = _schema(
    ("realm_key", L, False), ("user_id", S, False), ("role_key", L, False),
    ("active", S, True), ("provided", S, True),
)
SITE_USER = _schema(("site_id", S, False), ("user_id", S, False), ("permission", L, False))
USER_ID_MAP = _schema(("user_id", S, False), ("eid", S, False))
SITE_PAGE = _schema(
    ("page_id", S, False), ("site_id", S, False), ("title", S, True), ("layout", I, True),
    ("site_order", I, True), ("popup", I, True),
)
SITE_TOOL = _schema(
    ("tool_id", S, False), ("page_id", S, False), ("site_id", S, False), ("registration", S, False),
    ("page_order", I, True), ("title", S, True), ("layout_hints", S, True),
)
SITE_TOOL_PROPERTY = _schema(("site_id", S, False), ("tool_id", S, False), ("name", S, False), ("value", S, False))
PROBE_RESPONSE = _schema(("probe_id", L, False), ("captured_at", TS, False), ("response", S, False))

SOURCE_TABLES: dict[str, StructType] = {
    "site": SITE,
    "realm": REALM,
    "realm_role": REALM_ROLE,
    "realm_function": REALM_FUNCTION,
    "realm_rl_fn": REALM_RL_FN,
    "realm_rl_gr": REALM_RL_GR,
    "site_user": SITE_USER,
    "user_id_map": USER_ID_MAP,
    "site_page": SITE_PAGE,
    "site_tool": SITE_TOOL,
    "site_tool_property": SITE_TOOL_PROPERTY,
    "probe_response": PROBE_RESPONSE,
}

# Tables written by the workflows.  The grant archive allows NULL flags; the roster archive's
# user_id column holds the member's login.
ARCHIVE_SITE_USER = _schema(("site_id", S, False), ("user_id", S, False), ("permission", L, False))
ARCHIVE_REALM_RL_GR = REALM_RL_GR
ARCHIVE_ROSTER = _schema(("site_id", S, False), ("user_id", S, False), ("role_name", S, False))
ACTION_LOG = _schema(("action_time", TS, True), ("site_id", S, True), ("action_taken", S, True))

# Inputs that come from systems outside the platform database.
SITE_ALIAS = _schema(("site_id", S, False), ("alias", S, True))
SITE_RESOURCE = _schema(("site_id", S, False), ("size_bytes", L, True))
SITE_MESSAGE = _schema(("site_id", S, False), ("message_id", L, True))
MIGRATION = _schema(("site_id", S, False), ("bulk_migration_name", S, True), ("status", S, True))
SITE_DELETE_CHOICE = _schema(("site_id", S, False), ("user_id", S, True), ("consent_time", TS, True))

# Tables from outside the platform database that the inventory and listing reports accept.
OUTSIDE_TABLES: dict[str, StructType] = {
    "site_alias": SITE_ALIAS,
    "site_resource": SITE_RESOURCE,
    "site_message": SITE_MESSAGE,
    "migration": MIGRATION,
    "site_delete_choice": SITE_DELETE_CHOICE,
}
