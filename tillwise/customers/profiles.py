"""The user profile table, the jobs that each update a subset of its fields, and the segment report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.clickstream.sessions import newest_sessions, deduplicate_sessions
from tillwise.customers.segments import TAGS, tag_buyers
from tillwise.functions.money import TOTAL_TYPE, cast_decimals_to_double, safe_ratio
from tillwise.functions.times import instant
from tillwise.operators.ranking import top_n_rows
from tillwise.sales.categories import read_sold_lines
from tillwise.sales.orders import read_completed_orders
from tillwise.sources.charts import Chart
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import read_table
from tillwise.sources.warehouse import Warehouse

USERS_TABLE = "users"

PURCHASE_FIELDS = [
    "total_spent",
    "total_purchases",
    "avg_order_value",
    "first_purchase_date",
    "last_purchase_date",
]

SEGMENT_CHART = Chart(
    "chart_segments",
    "segment STRING, label STRING, user_count BIGINT, avg_spend DOUBLE, size_rank INT",
    ["size_rank"],
)

# Maps each lifetime_summary field to its data type and its default value for users with no activity.
_SUMMARY_DEFAULTS = {
    "total_sessions": ("long", 0),
    "total_purchases": ("long", 0),
    "total_spent": (TOTAL_TYPE, 0),
    "avg_order_value": ("double", 0),
    "preferred_category": ("string", None),
    "first_purchase_date": ("timestamp", None),
    "last_purchase_date": ("timestamp", None),
    "last_session_start": ("timestamp", None),
}
_ARRAY_COLUMNS = ["segmentation_tags", "recent_sessions"]


def parse_users(raw_users: DataFrame) -> DataFrame:
    """Parse ``registration_date`` and ``last_active`` as timestamps."""
    return raw_users.withColumns(
        {name: instant(name) for name in ("registration_date", "last_active")}
    )


def build_default_profiles(raw_users: DataFrame) -> DataFrame:
    """Build user profiles with a default lifetime summary, no tags and no recent sessions."""
    summary = [
        F.lit(default).cast(data_type).alias(name)
        for name, (data_type, default) in _SUMMARY_DEFAULTS.items()
    ]
    arrays = {name: F.array().cast("array<string>") for name in _ARRAY_COLUMNS}
    return parse_users(raw_users).withColumns(
        {"lifetime_summary": F.struct(*summary), **arrays}
    )


def merge_into_profiles(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite the summary fields and array columns present in ``updates``, which must have one row per user.

    For users with no update, those fields are reset to their defaults. Other fields are unchanged, and users
    missing from ``profiles`` are not inserted.
    """
    summary = F.col("lifetime_summary")
    for name, (data_type, default) in _SUMMARY_DEFAULTS.items():
        if name in updates.columns:
            summary = summary.withField(
                name, F.coalesce(f"update.{name}", F.lit(default)).cast(data_type)
            )
    arrays = {
        name: F.coalesce(f"update.{name}", F.array())
        for name in _ARRAY_COLUMNS
        if name in updates.columns
    }
    joined = profiles.join(
        updates.select("user_id", F.struct("*").alias("update")), "user_id", "left"
    )
    return joined.withColumns({"lifetime_summary": summary, **arrays}).drop("update")


def store_profiles(warehouse: Warehouse, profiles: DataFrame) -> DataFrame:
    """Overwrite the users table."""
    return warehouse.write(USERS_TABLE, profiles, sort_by=["user_id"])


def load_profiles(
    warehouse: Warehouse, raw_users: DataFrame, completed_orders: DataFrame
) -> DataFrame:
    """Write default profiles, then merge in the buyers' lifetime values and tags."""
    buyers = tag_buyers(completed_orders)
    default_profiles = store_profiles(warehouse, build_default_profiles(raw_users))
    return store_profiles(warehouse, merge_into_profiles(default_profiles, buyers))


def summarize_browsing(sessions: DataFrame, recent_limit: int = 5) -> DataFrame:
    """Return each user's session count, latest start time and most recent session IDs, newest first."""
    session_starts = deduplicate_sessions(
        sessions, instant("start_time").alias("start_time")
    )
    totals = session_starts.groupBy("user_id").agg(
        F.count("*").alias("total_sessions"),
        F.max("start_time").alias("last_session_start"),
    )
    sorted_ids = F.sort_array(F.collect_list(F.struct("recency_rank", "session_id")))[
        "session_id"
    ]
    latest_sessions = (
        newest_sessions(session_starts, recent_limit)
        .groupBy("user_id")
        .agg(sorted_ids.alias("recent_sessions"))
    )
    return totals.join(latest_sessions, "user_id", "left")


def get_preferred_categories(order_lines: DataFrame) -> DataFrame:
    """Return the category with the most order lines for each buyer.

    Ties are broken by ascending category name. Lines for unknown products are excluded.
    """
    counts = (
        order_lines.dropna(subset=["category_name"])
        .groupBy("user_id", "category_name")
        .count()
    )
    return counts.groupBy("user_id").agg(
        F.min(F.struct(-F.col("count"), "category_name"))["category_name"].alias(
            "preferred_category"
        ),
        F.max("count").alias("category_lines"),
        F.sum("count").alias("total_lines"),
    )


def compute_segment_sizes(profiles: DataFrame) -> DataFrame:
    """Compute the user count and average lifetime spend per segment, largest segment first.

    Each buyer is counted under both of their tags.
    """
    members = profiles.select(
        F.explode("segmentation_tags").alias("segment"), "lifetime_summary.total_spent"
    )
    sizes = members.groupBy("segment").agg(
        F.count("*").alias("user_count"),
        safe_ratio(F.sum("total_spent"), F.count("*")).alias("avg_spend"),
    )
    labels = F.map_from_arrays(
        F.lit(list(TAGS)), F.lit([tag.replace("_", " ").title() for tag in TAGS])
    )
    labelled_segments = sizes.withColumn("label", labels[F.col("segment")])
    return top_n_rows(
        labelled_segments, len(TAGS), "user_count", ["segment"], "size_rank"
    )


def report_segments(warehouse: Warehouse) -> DataFrame:
    """Write the segment chart's data from the stored profiles."""
    if not warehouse.has(USERS_TABLE):
        return SEGMENT_CHART.skip(warehouse, "the user table is missing")
    tagged_profiles = warehouse.read(USERS_TABLE).filter(
        F.size("segmentation_tags") > 0
    )
    if tagged_profiles.isEmpty():
        return SEGMENT_CHART.skip(warehouse, "no user has a tag")
    return SEGMENT_CHART.write(warehouse, compute_segment_sizes(tagged_profiles))


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse user timestamps and flatten ``geo_data`` for tools that do not support nested data."""
    users = parse_users(read_table(spark, data_dir, "shop_users"))
    return users.select("user_id", "geo_data.*", "registration_date", "last_active")


def load_customer_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the users table, including each customer's lifetime value and segment tags.

    Returns every registered user; those with no purchases have zero totals and no tags.
    """
    users = read_table(spark, data_dir, "shop_users")
    completed_orders = read_completed_orders(spark, data_dir)
    profiles = load_profiles(Warehouse(spark, output_dir), users, completed_orders)
    purchase_columns = [f"lifetime_summary.{name}" for name in PURCHASE_FIELDS]
    flattened = profiles.select(
        "user_id",
        "registration_date",
        "last_active",
        *purchase_columns,
        "segmentation_tags",
    )
    return cast_decimals_to_double(flattened)


def segment_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return chart data with the customer count and average spend per segment.

    Loads the users table first if it is missing; existing profiles are not modified.
    """
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.has(USERS_TABLE):
        load_profiles(
            warehouse,
            read_table(spark, data_dir, "shop_users"),
            read_completed_orders(spark, data_dir),
        )
    return report_segments(warehouse)


def user_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each stored profile with the user's session count, latest session start and recent sessions.

    Writes default profiles first if the users table is missing. Returns the browsing fields of every registered user.
    """
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.has(USERS_TABLE):
        store_profiles(
            warehouse, build_default_profiles(read_table(spark, data_dir, "shop_users"))
        )
    browsing_summary = summarize_browsing(read_table(spark, data_dir, "shop_sessions"))
    profiles = store_profiles(
        warehouse, merge_into_profiles(warehouse.read(USERS_TABLE), browsing_summary)
    )
    return profiles.select(
        "user_id",
        "lifetime_summary.total_sessions",
        "lifetime_summary.last_session_start",
        "recent_sessions",
    )


def preferred_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each buyer's preferred category by order line count, for targeting offers.

    Also merges the result into the users table if it exists.
    """
    warehouse = Warehouse(spark, output_dir)
    preferred_categories = get_preferred_categories(read_sold_lines(spark, data_dir))
    if warehouse.has(USERS_TABLE):
        preferred_categories = materialize(preferred_categories)
        store_profiles(
            warehouse,
            merge_into_profiles(warehouse.read(USERS_TABLE), preferred_categories),
        )
    return preferred_categories
