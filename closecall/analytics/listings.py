"""Eligibility, deduplication and revision history of landed market listings.

Every `listings` argument holds rows from `closecall.sources.pages.scan_market_pages`.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
)

from closecall.analytics.search import has_status
from closecall.functions.conditions import all_of, in_time_range, first_matching_label
from closecall.functions.literals import explode_values
from closecall.functions.times import HOUR, elapsed_micros, timestamp_literal
from closecall.operators.merge import latest_per_key
from closecall.operators.ordered import (
    with_even_slices,
    max_before,
    min_after,
    sum_after,
    sum_before,
    with_running_aggregates,
)

# Sort order of a ticker's listings; the last one is the current version.
VERSION_ORDER = ("fetched_at", "updated_time", "page_id", "element_no")

# A change in any of these columns makes a listing a revision rather than a duplicate.
TRACKED_COLUMNS = ("status", "result", "volume")


def is_eligible_listing(settled_from: datetime | None = None) -> Column:
    """Return a predicate for valid listings of settled, traded, non-combination markets."""
    return all_of(
        isnull("problem"),
        has_status("settled"),
        ~col("is_mve"),
        col("volume") != 0,
        in_time_range("settlement_ts", settled_from),
    )


def get_latest_listings(listings: DataFrame) -> DataFrame:
    """Return the latest listing for each ticker."""
    return latest_per_key(listings, ["ticker"], VERSION_ORDER)


def find_markets_missed_by_sync(
    listings: DataFrame, markets: DataFrame, sync_from: datetime
) -> DataFrame:
    """Find markets `missing` or `outdated` in the store that a sync from `sync_from` would skip."""
    eligible = listings.filter(is_eligible_listing()).select(
        "ticker", *VERSION_ORDER, *TRACKED_COLUMNS, "settlement_ts"
    )
    skipped = get_latest_listings(eligible).filter(
        isnull("settlement_ts") | (col("settlement_ts") < timestamp_literal(sync_from))
    )
    stored = markets.select("ticker", struct(*TRACKED_COLUMNS).alias("stored"))
    finding = first_matching_label(
        {
            "missing": isnull("stored"),
            "outdated": col("stored") != struct(*TRACKED_COLUMNS),
        }
    )
    return (
        skipped.join(stored, "ticker", "left")
        .select(
            "ticker",
            finding.alias("finding"),
            "settlement_ts",
            col("result").alias("landed_result"),
            col("stored.result").alias("stored_result"),
        )
        .filter(isnotnull("finding"))
    )


def compute_overlap_coverage(
    listings: DataFrame, overlap_hours: Sequence[int]
) -> DataFrame:
    """Compute the share of settled markets that each sync overlap window is guaranteed to cover.

    A market is covered if a valid listing landed within the overlap after its stated settlement
    time. Whether any other market is picked up depends on the timing of the syncs.
    """
    delays = (
        listings.filter(is_eligible_listing())
        .groupBy("ticker")
        .agg(F.min(elapsed_micros("settlement_ts", "fetched_at")).alias("delay"))
    )
    is_covered = col("delay") <= col("overlap_hours") * HOUR
    return (
        delays.withColumn("overlap_hours", explode_values(overlap_hours, "int"))
        .groupBy("overlap_hours")
        .agg(count("*").alias("n_markets"), count_if(is_covered).alias("n_caught"))
        .withColumn("caught_share", col("n_caught") / col("n_markets"))
    )


def build_revision_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per ticker, versioned on changes to status, result or volume."""
    order_by = [*VERSION_ORDER]
    states = listings.filter(isnotnull("ticker")).select(
        "ticker", *order_by, struct(*TRACKED_COLUMNS).alias("state")
    )
    with_previous = with_running_aggregates(
        with_even_slices(states, ["ticker", *order_by]),
        ["ticker"],
        order_by,
        previous=max_before(struct(*order_by, "state")),
        n_later=sum_after(lit(1)),
    )
    versions = with_running_aggregates(
        with_previous.filter(~col("state").eqNullSafe(col("previous.state"))),
        ["ticker"],
        order_by,
        n_earlier_versions=sum_before(lit(1)),
        next_version=min_after(struct(*order_by, "n_later")),
    )
    next_n_later = coalesce("next_version.n_later", lit(-1))
    return versions.select(
        "ticker",
        (col("n_earlier_versions") + 1).cast("int").alias("version_no"),
        "state.*",
        (col("n_later") - next_n_later).alias("n_seen"),
        col("fetched_at").alias("valid_from"),
        col("next_version.fetched_at").alias("valid_to"),
    )
