"""Customer master maintenance: applying the change feed, version history and
households linked through shared e-mail addresses.

Changes are ordered by ``change_id`` (a later change has a higher id);
``exported_at`` is not used, since the export clock may run out of order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_lake.functions.text import normalized_email
from retail_lake.operators.dedup import latest_per_key
from retail_lake.operators.graph import connected_components
from retail_lake.schemas import CUSTOMER_COLUMNS

DELETE = "delete"

# Change ids per block when finding the next version of a customer: versions
# are numbered within (customer, block) and blocks are chained per customer,
# so no window ever holds all versions of one customer.
VERSION_BLOCK = 1 << 16


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id (a change sent twice counts once)."""
    cols = ["change_id", *CUSTOMER_COLUMNS, "change_type"]
    return changes.select(*cols).dropDuplicates(["change_id"])


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per customer, the change with the highest change_id (top row per key, limited per task)."""
    cols = ["customer_id", "change_id"] + [c for c in CUSTOMER_COLUMNS if c != "customer_id"] + ["change_type"]
    return latest_per_key(changes.select(*cols), "customer_id", "change_id")


def merge_changes(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Current state of every customer after applying the change feed.

    The latest change per customer decides: an upsert replaces (or inserts)
    the row, a delete removes it; customers without changes keep their row.
    """
    latest = latest_changes(changes)
    untouched = customers.select(*CUSTOMER_COLUMNS).join(latest.select("customer_id"), "customer_id", "left_anti")
    upserts = latest.where(F.col("change_type") != DELETE).select(*CUSTOMER_COLUMNS)
    return untouched.unionByName(upserts)


def version_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``customer_id, change, column_name, old_value, new_value`` between two versions of the customer table.

    One row for each customer that was added or removed, and one for each changed field of the
    others, with both values as text.
    """
    fields = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]
    before, after = (side.select("customer_id", F.struct(*fields).alias(name)) for side, name in ((old, "old"), (new, "new")))
    none = F.lit(None).cast("string")

    def entry(change: str, column: Column = none, old_value: Column = none, new_value: Column = none) -> Column:
        return F.struct(F.lit(change).alias("change"), column.alias("column_name"), old_value.alias("old_value"), new_value.alias("new_value"))

    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")),
               entry("changed", F.lit(c), F.col(f"old.{c}").cast("string"), F.col(f"new.{c}").cast("string"))) for c in fields]))
    found = (F.when(F.col("old").isNull(), F.array(entry("added"))).when(F.col("new").isNull(), F.array(entry("removed"))).otherwise(changed))
    return before.join(after, "customer_id", "full").select("customer_id", F.inline(found))


def _next_in_sequence(versions: DataFrame, key: str, seq: str, block_size: int) -> DataFrame:
    """Add ``next_seq``: the following ``seq`` value of the same ``key`` (NULL for the last)."""
    block = F.floor(F.col(seq) / F.lit(block_size)).cast("long")
    v = versions.withColumn("_block", block)
    in_block = v.withColumn("_next", F.lead(seq).over(Window.partitionBy(key, "_block").orderBy(seq)))
    firsts = v.groupBy(key, "_block").agg(F.min(seq).alias("_first"))
    chained = firsts.select(key, "_block",
                            F.lead("_first").over(Window.partitionBy(key).orderBy("_block")).alias("_next_block"))
    return (in_block.join(chained, [key, "_block"], "left")
            .withColumn("next_seq", F.coalesce(F.col("_next"), F.col("_next_block")))
            .drop("_block", "_next", "_next_block"))


def version_history(customers: DataFrame, changes: DataFrame, block_size: int = VERSION_BLOCK) -> DataFrame:
    """Slowly changing history: each customer version with the change interval it was valid in.

    The master row is version 0; every distinct change starts a version at its
    change_id.  ``to_change`` is the next version's start (NULL for the
    current one).  Deletes end the version before them and produce no row.
    """
    base = customers.select(*CUSTOMER_COLUMNS, F.lit(0).cast("long").alias("from_change"),
                            F.lit(False).alias("_deleted"))
    changed = distinct_changes(changes).select(
        *CUSTOMER_COLUMNS, F.col("change_id").cast("long").alias("from_change"),
        (F.col("change_type") == DELETE).alias("_deleted"))
    versions = _next_in_sequence(base.unionByName(changed), "customer_id", "from_change", block_size)
    return (versions.where(~F.col("_deleted"))
            .select(*CUSTOMER_COLUMNS, "from_change", F.col("next_seq").alias("to_change"),
                    F.col("next_seq").isNull().alias("is_current")))


def email_links(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct (customer_id, email) links; NULL, empty and '@'-less addresses make none."""
    def links(df):
        return df.select("customer_id", normalized_email(F.col("email")).alias("email"))
    both = links(customers).unionByName(links(changes))
    return both.where(F.col("email").contains("@") & F.col("customer_id").isNotNull()).distinct()


def households(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Connected components of customers linked by shared e-mails.

    Every customer of an address is linked to the smallest id that uses it, so an
    address shared by very many customers costs one partial row per task.  The
    household is named by the smallest customer id of the component.
    """
    nodes = (customers.select("customer_id").unionByName(changes.select("customer_id"))
             .where(F.col("customer_id").isNotNull()).distinct())
    links = email_links(customers, changes)
    shared = links.groupBy("email").agg(F.min("customer_id").alias("smallest"), F.count("*").alias("n")).where("n > 1")
    components = connected_components(links.join(shared, "email").select("customer_id", "smallest"))
    labels = (nodes.join(components.withColumnRenamed("node", "customer_id"), "customer_id", "left")
              .select("customer_id", F.coalesce("component", "customer_id").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("household_size"))
    return (labels.join(sizes, "label")
            .select("customer_id", F.col("label").alias("household_id"), "household_size"))


_CHANGES = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY exported_at) AS k
                FROM shopper_updates) AS u WHERE k = 1)"""

_CUSTOMER_COLS = ("customer_id, first_name, last_name, email, age, gender, city, registration_date, "
                  "customer_segment, loyalty_member, is_active")

# Expected results as DuckDB SQL: the latest change per customer decides.
MERGE_CHANGES_SQL = f"""
WITH c AS {_CHANGES},
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY change_id DESC) AS r FROM c) AS x
      WHERE r = 1)
SELECT {_CUSTOMER_COLS} FROM shoppers s WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.customer_id = s.customer_id)
UNION ALL
SELECT {_CUSTOMER_COLS} FROM l WHERE change_type <> 'delete'
"""

_FIELDS = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]

VERSION_CHANGES_SQL = f"""
WITH old AS (SELECT * FROM shoppers), new AS ({MERGE_CHANGES_SQL})
SELECT customer_id, 'added' AS change, NULL AS column_name, NULL AS old_value, NULL AS new_value FROM new ANTI JOIN old USING (customer_id)
UNION ALL SELECT customer_id, 'removed', NULL, NULL, NULL FROM old ANTI JOIN new USING (customer_id)
{" ".join(f"""UNION ALL SELECT customer_id, 'changed', '{c}', CAST(old.{c} AS VARCHAR), CAST(new.{c} AS VARCHAR)
FROM old JOIN new USING (customer_id) WHERE old.{c} IS DISTINCT FROM new.{c}""" for c in _FIELDS)}
"""

VERSION_HISTORY_SQL = f"""
WITH c AS {_CHANGES},
v AS (SELECT {_CUSTOMER_COLS}, CAST(0 AS BIGINT) AS from_change, false AS deleted FROM shoppers
      UNION ALL
      SELECT {_CUSTOMER_COLS}, change_id, change_type = 'delete' FROM c),
n AS (SELECT *, lead(from_change) OVER (PARTITION BY customer_id ORDER BY from_change) AS to_change FROM v)
SELECT {_CUSTOMER_COLS}, from_change, to_change, to_change IS NULL AS is_current FROM n WHERE NOT deleted
"""
