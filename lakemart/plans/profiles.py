"""The keyed profile store: built from batch-write requests, served by key,
scanned by attribute filters, counted, flattened and indexed by city.

Stores are Parquet tables bucketed and sorted by ``customer_id``: a key lookup
reads one bucket, and joins on the key need no shuffle of the store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.dates import in_range
from lakemart.session import Workspace
from lakemart.sources import catalog
from lakemart.sources.items import (
    KEY,
    attr_n,
    attr_s,
    final_items,
    number_at_least,
    requested_keys,
    write_entries,
)
from lakemart.sources.tables import read_input

STORE_TABLES = ("profile_store", "profile_archive")
STORE_BUCKETS = 64

# Example lookups: the city scanned for, the minimum age, the key fetched and
# the signup window [start, end).
EXAMPLE_CITY = "Varnholm"
EXAMPLE_MIN_AGE = 25
EXAMPLE_KEY = "1"
SIGNUP_WINDOW = ("2024-01-01 00:00:00", "2025-01-01 00:00:00")

SIGNUP_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def signup_instant(item: Column) -> Column:
    """``signup_ts`` (tagged S, ``yyyy-MM-ddTHH:mm:ssZ``) as a UTC timestamp, else null."""
    text = attr_s(item, "signup_ts")
    return F.when(
        text.rlike(SIGNUP_TEXT), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))
    )


def age_at_least(item: Column, minimum: int) -> Column:
    """Age tagged N with a numeric value of at least ``minimum`` (numbers, not text)."""
    return number_at_least(attr_n(item, "age"), minimum)


def city_is(item: Column, city: str) -> Column:
    """City tagged S and exactly equal to ``city``."""
    return F.coalesce(attr_s(item, "city") == F.lit(city), F.lit(False))


def flatten(items: DataFrame) -> DataFrame:
    """Items as typed columns: names and city as text, age as INT, signup as TIMESTAMP,
    score as DOUBLE; a wrong tag or format gives null."""
    item = F.col("item")
    age_text = attr_n(item, "age")
    return items.select(
        KEY,
        attr_s(item, "customer_name").alias("customer_name"),
        F.when(age_text.rlike(r"^-?[0-9]+$"), age_text.try_cast("int")).alias("age"),
        attr_s(item, "city").alias("city"),
        signup_instant(item).alias("signup_ts"),
        attr_n(item, "score").try_cast("double").alias("score"),
    )


def purchases(items: DataFrame, fact: DataFrame) -> DataFrame:
    """What each profiled customer has bought; a profile without order lines stays.

    A profile belongs to the client whose id, written as a plain number, is its
    key. Order lines are reduced to one row per client before the join.
    """
    clients = (
        fact.where("client_id IS NOT NULL")
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("net_amount").cast("decimal(24,2)").alias("net_total"),
        )
        .withColumn(KEY, F.col("client_id").cast("string"))
    )
    return items.join(clients, KEY, "left").select(
        KEY,
        attr_s(F.col("item"), "customer_name").alias("customer_name"),
        attr_s(F.col("item"), "city").alias("city"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        "net_total",
    )


class ProfileStores:
    """The item stores of one workspace, bucketed by key."""

    def __init__(self, spark: SparkSession, ws: Workspace, buckets: int = STORE_BUCKETS):
        self.spark = spark
        self.ws = ws
        self.buckets = buckets

    def table(self, name: str) -> str:
        return self.ws.table(name)

    def load(self, requests: DataFrame) -> DataFrame:
        """Build every store from all batch-write requests; returns the rejected requests.

        Each store is written to a fresh folder as a bucketed table, so
        loading again from the same requests gives the same stores.
        """
        entries, rejects = write_entries(requests)
        # Parse every request body once: the entries are written aside and
        # each store is built from that copy.
        staged = self.ws.fresh_path("profile_entries")
        entries.write.mode("errorifexists").parquet(staged)
        entries = self.spark.read.parquet(staged)
        for name in STORE_TABLES:
            items = final_items(entries.where(F.col("table_name") == name))
            # Hash-partitioning on the key with the bucket count uses the same
            # hash as bucketing, so each task writes exactly one bucket file.
            items = items.repartition(self.buckets, KEY)
            if catalog.table_exists(self.spark, self.table(name)):
                # The old store stays in place until the new one is complete.
                catalog.replace_table_state(self.spark, self.table(name), items, self.ws.fresh_path(name))
                continue
            (
                items.write.option("path", self.ws.fresh_path(name))
                .bucketBy(self.buckets, KEY)
                .sortBy(KEY)
                .saveAsTable(self.table(name))
            )
        path = self.ws.fresh_path("profile_rejects")
        rejects.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def store(self, name: str = "profile_store") -> DataFrame:
        return self.spark.table(self.table(name))

    def get(self, key: str, name: str = "profile_store") -> DataFrame:
        """The item stored under exactly ``key``; reads only that key's bucket.

        Spark skips bucket pruning for a lone filter unless bucketed scans are
        always used, so the plan is made with the automatic choice off, and
        the session's own setting is restored.
        """
        setting = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
        before = self.spark.conf.get(setting)
        self.spark.conf.set(setting, "false")
        try:
            found = self.store(name).where(F.col(KEY) == F.lit(key))
            found._jdf.queryExecution().executedPlan()
        finally:
            self.spark.conf.set(setting, before)
        return found

    def _found(self, keys: DataFrame, name: str) -> DataFrame:
        """The items of the distinct requested keys.

        Every key is looked up once in its bucket and the result is written
        aside, so the join with the requests can split a key that very many ask for.
        """
        path = self.ws.fresh_path("found")
        keys.select(KEY).distinct().join(self.store(name), KEY, "inner").write.parquet(path)
        return self.spark.read.parquet(path)

    def batch_get(self, keys: DataFrame, name: str = "profile_store") -> DataFrame:
        """Items for ``(request_id, customer_id)`` keys; misses are omitted."""
        return keys.join(self._found(keys, name), KEY, "inner").select("request_id", KEY, "item")

    def hit_miss(self, keys: DataFrame, name: str = "profile_store") -> DataFrame:
        """Every requested key with ``found`` telling whether the store holds it."""
        present = self._found(keys, name).select(KEY, F.lit(True).alias("found"))
        return keys.join(present, KEY, "left").select(
            "request_id", KEY, F.coalesce(F.col("found"), F.lit(False)).alias("found")
        )

    def scan(self, predicate: Column | None = None, name: str = "profile_store") -> DataFrame:
        items = self.store(name)
        return items if predicate is None else items.where(predicate)

    def count(self, predicate: Column, name: str = "profile_store") -> DataFrame:
        """Total items and items matching ``predicate``, without returning items."""
        return self.store(name).agg(
            F.count(F.lit(1)).alias("item_count"), F.count_if(predicate).alias("matching_count")
        )

    def land_flat(self, name: str = "profile_store") -> DataFrame:
        """Flatten the store and land it as a lake table for SQL use."""
        table = self.table(f"{name}_flat")
        (
            flatten(self.store(name))
            .write.mode("overwrite")
            .option("path", self.ws.path("lake", f"{name}_flat"))
            .saveAsTable(table)
        )
        return self.spark.table(table)

    def city_index(self, name: str = "profile_store") -> DataFrame:
        """A secondary index ``(city, customer_id)`` of items with a text city,
        stored range-partitioned and sorted by city so a city's keys sit together."""
        table = self.table(f"{name}_by_city")
        index = self.store(name).select(
            attr_s(F.col("item"), "city").alias("city"), KEY
        ).where(F.col("city").isNotNull())
        (
            index.repartitionByRange("city", KEY)
            .sortWithinPartitions("city", KEY)
            .write.mode("overwrite")
            .option("path", self.ws.path("index", f"{name}_by_city"))
            .saveAsTable(table)
        )
        return self.spark.table(table)


    def lookup_by_city(self, city: str, name: str = "profile_store") -> DataFrame:
        """Items whose city is exactly ``city``, found through the city index.

        The index is stored clustered by city, so the city filter reads only
        the row groups holding that city; the keys found are then joined to
        the key-bucketed store.
        """
        index = self.spark.table(self.table(f"{name}_by_city")).where(F.col("city") == F.lit(city))
        return index.select(KEY).join(self.store(name), KEY, "inner").select(KEY, "item")


def _stores(spark: SparkSession, base: str) -> ProfileStores:
    stores = ProfileStores(spark, Workspace.create(spark, "profiles"))
    stores.load(read_input(spark, base, "item_requests"))
    return stores


# Jobs over the input tables under ``base``.


def profile_read_requests(spark: SparkSession, base: str) -> DataFrame:
    """Batch-write request entries, one row per put or delete; rejects are stored."""
    ws = Workspace.create(spark, "requests")
    entries, rejects = write_entries(read_input(spark, base, "item_requests"))
    rejects.write.mode("overwrite").option("path", ws.path("request_rejects")).saveAsTable(
        ws.table("request_rejects")
    )
    return entries


def profile_store_load(spark: SparkSession, base: str) -> DataFrame:
    """The profile store built from all batch-write requests."""
    return _stores(spark, base).store()


def profile_batch_get(spark: SparkSession, base: str) -> DataFrame:
    """Items for the keys of every batch-get request, misses omitted."""
    stores = _stores(spark, base)
    keys = requested_keys(read_input(spark, base, "item_requests"), "profile_store")
    return stores.batch_get(keys)


def profile_hit_miss(spark: SparkSession, base: str) -> DataFrame:
    """Every requested key with whether the store holds it."""
    stores = _stores(spark, base)
    keys = requested_keys(read_input(spark, base, "item_requests"), "profile_store")
    return stores.hit_miss(keys)


def profile_scan_city(spark: SparkSession, base: str) -> DataFrame:
    """Items whose city is exactly the example city."""
    return _stores(spark, base).scan(city_is(F.col("item"), EXAMPLE_CITY))


def profile_scan_age_ge(spark: SparkSession, base: str) -> DataFrame:
    """Items whose numeric age is at least the example minimum."""
    return _stores(spark, base).scan(age_at_least(F.col("item"), EXAMPLE_MIN_AGE))


def profile_query_key(spark: SparkSession, base: str) -> DataFrame:
    """The item stored under the example key, read from its bucket."""
    return _stores(spark, base).get(EXAMPLE_KEY)


def profile_count(spark: SparkSession, base: str) -> DataFrame:
    """Item count and count matching the age filter."""
    return _stores(spark, base).count(age_at_least(F.col("item"), EXAMPLE_MIN_AGE))


def profile_flatten(spark: SparkSession, base: str) -> DataFrame:
    """Items as typed columns, landed as a lake table."""
    return _stores(spark, base).land_flat()


def profile_city_index(spark: SparkSession, base: str) -> DataFrame:
    """The city index of the store, stored clustered by city."""
    return _stores(spark, base).city_index()


def profile_city_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Items of the example city fetched through the stored city index."""
    stores = _stores(spark, base)
    stores.city_index()
    return stores.lookup_by_city(EXAMPLE_CITY)


def profile_signup_window(spark: SparkSession, base: str) -> DataFrame:
    """Items whose signup falls in the example window."""
    items = _stores(spark, base).store()
    signup = signup_instant(F.col("item"))
    return items.select(KEY, signup.alias("signup_ts")).where(
        in_range(F.col("signup_ts"), *SIGNUP_WINDOW)
    )


def profile_sales(spark: SparkSession, base: str) -> DataFrame:
    """The profile store combined with the order lines: what each profiled customer has bought."""
    return purchases(_stores(spark, base).store(), read_input(spark, base, "order_lines"))
