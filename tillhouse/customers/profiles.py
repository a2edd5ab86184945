"""Customer profiles: partial updates and change detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.hashing import row_hash_input
from tillhouse.functions.text import concat_matching_names
from tillhouse.operators.changes import CHANGE_ORDER, get_active_images, get_row_images
from tillhouse.operators.columns import with_audit_columns
from tillhouse.operators.joins import join_skewed
from tillhouse.operators.sequences import with_window_columns, forward_fill, lag
from tillhouse.sources.feeds import CUSTOMERS
from tillhouse.sources.shop import Shop
from tillhouse.warehouse.silver import CUSTOMER_HASH_COLUMNS

# Maps each string field's raw name, which reports use, to its standardized column name.
PROFILE_COLUMNS = {
    field.raw: field.standard
    for field in CUSTOMERS.own_fields[1:]
    if field.data_type == "string"
}
EDITABLE_COLUMNS = (
    "cust_email",
    "cust_phone",
    "cust_address",
    "cust_city",
    "state",
    "zipcode",
)


def apply_edits(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """Build a raw update row per edit, with the full profile after it and all earlier edits.

    A null in an edit leaves the field unchanged; an empty string overwrites it.
    """
    filled_columns = {
        f"edited_{name}": forward_fill(F.col(name)) for name in EDITABLE_COLUMNS
    }
    keyed_edits = edits.filter(F.col("customer_id").isNotNull())
    cumulative_edits = with_window_columns(
        keyed_edits, "customer_id", ["edited_at", "edit_id"], **filled_columns
    )
    profiles = join_skewed(
        cumulative_edits.drop(*EDITABLE_COLUMNS), customers, "customer_id"
    ).withColumns(
        {name: F.coalesce(f"edited_{name}", name) for name in EDITABLE_COLUMNS}
    )
    raw_updates = with_audit_columns(
        CUSTOMERS.as_raw(profiles), "U", F.col("edited_at"), "profile_edit"
    )
    return raw_updates.select(
        "edit_id", *[field.raw for field in CUSTOMERS.sent_fields]
    )


def find_field_changes(feed: DataFrame) -> DataFrame:
    """Return one row per field that changed between consecutive versions of a customer.

    ``hash_changed`` indicates whether comparing row hashes would have detected the update.
    """
    profile = F.struct(*PROFILE_COLUMNS.values()).alias("new")
    profiles = get_row_images(feed, "customer_id").select(
        "customer_id", *CHANGE_ORDER, profile
    )
    version_pairs = with_window_columns(
        profiles, "customer_id", CHANGE_ORDER, old=lag(F.col("new"))
    )
    old, new = F.col("old"), F.col("new")
    fields = [
        F.struct(
            F.lit(field).alias("field"),
            old[name].alias("old_value"),
            new[name].alias("new_value"),
        )
        for field, name in PROFILE_COLUMNS.items()
    ]
    old_hash_input, new_hash_input = (
        row_hash_input(*map(row.getField, CUSTOMER_HASH_COLUMNS)) for row in (old, new)
    )
    updates = version_pairs.filter(old.isNotNull()).withColumn(
        "hash_changed", old_hash_input != new_hash_input
    )
    changed_at = F.col("updated_at").alias("changed_at")
    unpivoted = updates.select(
        "customer_id", "seq", changed_at, F.inline(F.array(*fields)), "hash_changed"
    )
    return unpivoted.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def diff_snapshots(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return the net inserts, updates and deletes between two snapshots of active customers."""

    def to_profile_struct(snapshot: DataFrame, name: str) -> DataFrame:
        return snapshot.select(
            "customer_id", F.struct("seq", *PROFILE_COLUMNS.values()).alias(name)
        )

    before, after = F.col("before"), F.col("after")
    changed_fields = concat_matching_names(
        {
            field: ~before[name].eqNullSafe(after[name])
            for field, name in PROFILE_COLUMNS.items()
        }
    )
    net_op = (
        F.when(before.isNull(), "I")
        .when(after.isNull(), "D")
        .when(changed_fields != "", "U")
    )
    joined = to_profile_struct(old_snapshot, "before").join(
        to_profile_struct(new_snapshot, "after"), "customer_id", "full"
    )
    return joined.select(
        "customer_id",
        net_op.alias("net_op"),
        F.when(before.isNotNull() & after.isNotNull(), changed_fields).alias(
            "changed_fields"
        ),
        before["seq"].alias("old_seq"),
        after["seq"].alias("new_seq"),
    ).filter(F.col("net_op").isNotNull())


def profile_patch_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer feed update rows from the pending profile edits."""
    shop = Shop(spark, data_dir)
    return apply_edits(shop.live_customers(), shop.profile_edits())


def customer_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all field-level changes in the customer feed."""
    return find_field_changes(Shop(spark, data_dir).sent(CUSTOMERS))


def customer_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the current customer snapshot against the snapshot after the first load."""
    shop = Shop(spark, data_dir)
    first_day = shop.load_days(CUSTOMERS)[:1]
    first_load = shop.sent(CUSTOMERS).filter(F.col("process_date").isin(first_day))
    return diff_snapshots(
        get_active_images(first_load, "customer_id"), shop.live_customers()
    )
