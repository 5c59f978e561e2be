"""Keyed items with typed attributes, and the JSON request payloads that carry them.

An item is ``map<string, struct<S: string, N: string>>``: attribute name to a
tag pair in which exactly one of ``S`` (text) or ``N`` (a number written as
text) is set. Items live in a table ``(customer_id STRING, item ITEM)``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ITEM_TYPE = "map<string,struct<S:string,N:string>>"
ITEM_SCHEMA = f"customer_id string, item {ITEM_TYPE}"

# Batch-write payload: table name → list of put or delete entries.
WRITE_BODY_TYPE = (
    "map<string,array<struct<"
    f"PutRequest:struct<Item:{ITEM_TYPE}>,"
    f"DeleteRequest:struct<Key:{ITEM_TYPE}>>>>"
)

# Batch-get payload: table name → the keys to fetch.
GET_BODY_TYPE = f"map<string,struct<Keys:array<{ITEM_TYPE}>>>"

KEY = "customer_id"


def attr_s(item: Column, name: str) -> Column:
    """Text value of attribute ``name``; null when absent or tagged N."""
    return item[name]["S"]


def attr_n(item: Column, name: str) -> Column:
    """Number text of attribute ``name``; null when absent or tagged S."""
    return item[name]["N"]


# Sign, digits and exponent of a number written as text.
NUMBER_TEXT = r"^\s*([+-]?)([0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE]([+-]?[0-9]{1,17}))?\s*$"


def number_at_least(text: Column, minimum: int | str) -> Column:
    """Whether number text is at least ``minimum``, compared exactly whatever its length.

    False for null and for text that is no number.
    """
    least = Decimal(minimum).normalize()
    sign, digits, exponent = least.as_tuple()
    digits = "".join(map(str, digits))
    written = F.regexp_extract(text, NUMBER_TEXT, 2)
    whole = F.substring_index(written, ".", 1)
    # All digits from the first that isn't zero to the last, and how many of them come before the point.
    significant = F.regexp_replace(F.regexp_replace(written, r"\.", ""), "^0+", "")
    leading = F.length(F.regexp_extract(F.regexp_replace(written, r"\.", ""), "^0*", 0))
    shift = F.coalesce(F.regexp_extract(text, NUMBER_TEXT, 3).try_cast("bigint"), F.lit(0))
    place = F.struct((F.length(whole) - leading + shift).alias("places"), F.rtrim(significant, F.lit("0")).alias("digits"))
    bound = F.struct(F.lit(len(digits) + exponent).cast("bigint").alias("places"), F.lit(digits).alias("digits"))
    zero = significant == ""
    negative = (F.regexp_extract(text, NUMBER_TEXT, 1) == "-") & ~zero
    if least > 0:
        enough = ~negative & ~zero & (place >= bound)
    elif least == 0:
        enough = ~negative
    else:
        enough = ~negative | (place <= bound)
    return F.coalesce(text.rlike(NUMBER_TEXT) & enough, F.lit(False))


def write_entries(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flatten batch-write requests into one row per put or delete entry.

    Returns ``(entries, rejects)``. Entries are ``(request_id, file_name,
    table_name, position, kind, customer_id, item)`` with ``position`` the
    0-based index in the table's list. Rejects are the requests whose body
    does not parse, as ``(request_id, file_name, reason)``. One task parses
    one request body; scale comes from the number of requests.
    """
    writes = requests.where(F.col("op") == "batch_write").withColumn(
        "_doc", F.from_json(F.col("body"), WRITE_BODY_TYPE)
    )
    rejects = writes.where(F.col("_doc").isNull()).select(
        "request_id", "file_name", F.lit("body is not a valid batch-write payload").alias("reason")
    )
    tables = writes.where(F.col("_doc").isNotNull()).select(
        "request_id", "file_name", F.explode("_doc").alias("table_name", "_entries")
    )
    entries = tables.select(
        "request_id",
        "file_name",
        "table_name",
        F.posexplode("_entries").alias("position", "_e"),
    )
    put = F.col("_e.PutRequest")
    delete = F.col("_e.DeleteRequest")
    return (
        entries.select(
            "request_id",
            "file_name",
            "table_name",
            F.col("position").cast("int").alias("position"),
            F.when(put.isNotNull(), F.lit("put")).when(delete.isNotNull(), F.lit("delete")).alias("kind"),
            F.coalesce(attr_s(put["Item"], KEY), attr_s(delete["Key"], KEY)).alias(KEY),
            put["Item"].alias("item"),
        ),
        rejects,
    )


def requested_keys(requests: DataFrame, table_name: str) -> DataFrame:
    """``(request_id, customer_id)`` for each distinct key of each valid batch-get
    request to ``table_name``."""
    gets = requests.where(F.col("op") == "batch_get").withColumn(
        "_doc", F.from_json(F.col("body"), GET_BODY_TYPE)
    )
    keys = gets.where(F.col("_doc").isNotNull()).select(
        "request_id", F.explode(F.col("_doc")[table_name]["Keys"]).alias("_k")
    )
    return keys.select("request_id", attr_s(F.col("_k"), KEY).alias(KEY)).where(
        F.col(KEY).isNotNull()
    ).distinct()


def final_items(entries: DataFrame) -> DataFrame:
    """The store after applying entries in ``(request_id, position)`` order.

    The last entry per key wins: a put sets the whole item, a delete removes
    the key. ``max_by`` is a partial aggregate, so a hot key is reduced in
    each task before the shuffle.
    """
    valid = entries.where(F.col(KEY).isNotNull() & F.col("kind").isNotNull())
    last = valid.groupBy(KEY).agg(
        F.max_by(F.struct("kind", "item"), F.struct("request_id", "position")).alias("_last")
    )
    return last.where(F.col("_last.kind") == "put").select(KEY, F.col("_last.item").alias("item"))
