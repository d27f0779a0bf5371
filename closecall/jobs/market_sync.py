"""Market sync job: upsert newly settled, traded markets from landed listing pages.

The checkpoint is written after the markets. A run interrupted between the two writes is retried
from the previous lower bound, which is safe because the upsert is idempotent.

Each run decodes only pages that are new or contain a settlement at or after the lower bound.
"""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, unix_micros, when

from closecall.analytics.listings import get_latest_listings, is_eligible_listing
from closecall.functions.literals import create_literal_df
from closecall.functions.times import from_micros, timestamp_literal, utc
from closecall.operators.integrity import require_valid
from closecall.operators.merge import build_upsert_rows
from closecall.operators.totals import collect_totals
from closecall.schemas import EXCHANGE_MARKET_COLUMNS, MARKET_PAGES, MARKETS
from closecall.session import cached, meanwhile
from closecall.sources.page_index import summarise_market_pages, select_pages_to_decode
from closecall.sources.pages import scan_market_pages
from closecall.sources.store import Store

log = logging.getLogger(__name__)

CHECKPOINT_KEY = "markets_last_sync"

# Lookback window for the first run, and how far before the checkpoint later runs start.
FIRST_RUN_LOOKBACK = timedelta(hours=48)
OVERLAP = timedelta(hours=6)


@dataclass(frozen=True)
class Checkpoint:
    """State of the last completed sync: its listing count, as a string, and its run timestamp."""

    value: str | None = None
    updated: datetime | None = None

    def lower_bound(self, now: datetime) -> datetime:
        """Return the earliest settlement time included in a sync that runs at `now`."""
        return (
            utc(now) - FIRST_RUN_LOOKBACK
            if self.updated is None
            else self.updated - OVERLAP
        )


@dataclass(frozen=True)
class MarketLoadResult:
    """Metrics for one load. `n_offered` counts valid listings, including duplicates."""

    lower_bound: datetime
    n_offered: int
    n_inserted: int
    n_quarantined: int


@dataclass(frozen=True)
class MarketSyncResult:
    """Load metrics and post-sync market counts by status, in descending order of count."""

    load: MarketLoadResult
    markets_by_status: dict[str, int]


def read_checkpoint(metadata: DataFrame) -> Checkpoint:
    """Read the checkpoint from the metadata table. It is empty before the first sync."""
    row = (
        metadata.filter(col("sync_key") == CHECKPOINT_KEY)
        .select("sync_value", unix_micros("updated").alias("micros"))
        .first()
    )
    if row is None:
        return Checkpoint()
    return Checkpoint(
        row.sync_value, None if row.micros is None else from_micros(row.micros)
    )


def advance_checkpoint(
    store: Store, load_result: MarketLoadResult, now: datetime
) -> None:
    """Upsert the checkpoint unless the load found no listings. Other metadata keys are preserved."""
    if not load_result.n_offered:
        return
    record = {
        "sync_key": CHECKPOINT_KEY,
        "sync_value": str(load_result.n_offered),
        "updated": utc(now),
    }
    schema = "sync_key string, sync_value string, updated timestamp"
    store.metadata.upsert(create_literal_df(store.spark, [record], schema))


def upsert_markets(store: Store, latest_listings: DataFrame) -> int:
    """Validate and upsert one listing per ticker; return the number of new tickers.

    Exchange-provided columns are overwritten, even with nulls. Series, category and the sync
    marker keep their stored values.
    """
    incoming = latest_listings.select(*EXCHANGE_MARKET_COLUMNS)
    with cached(
        build_upsert_rows(store.markets.read(), incoming, MARKETS.key)
    ) as changes:
        n_inserted = require_valid(changes, MARKETS, counted="is_new")
        store.markets.upsert(changes)
    return n_inserted


def _extract_relevant_listings(pages: DataFrame, lower_bound: datetime) -> DataFrame:
    """Return rejects and eligible listings; `listing` is set only if settled since `lower_bound`."""
    scanned = scan_market_pages(pages).filter(
        isnotnull("problem") | is_eligible_listing()
    )
    listing_struct = when(is_eligible_listing(lower_bound), struct("*")).alias(
        "listing"
    )
    return scanned.select(
        "page_id",
        "element_no",
        "fetched_at",
        "problem",
        "settlement_ts",
        listing_struct,
    )


def load_markets(
    store: Store, pages: DataFrame, now: datetime, since: datetime | None = None
) -> MarketLoadResult:
    """Load markets from landed pages into the store without advancing the checkpoint."""
    store.create_missing()
    lower_bound = (
        utc(since) if since else read_checkpoint(store.metadata.read()).lower_bound(now)
    )
    index = store.market_page_index
    pages = select_pages_to_decode(
        pages, index, again=col("newest_settlement") >= timestamp_literal(lower_bound)
    )
    with cached(_extract_relevant_listings(pages, lower_bound)) as listings:
        rejects = store.new_rejects(MARKET_PAGES, listings)
        incoming = listings.filter(isnotnull("listing")).select("listing.*")
        new_page_ids = index.absent(pages.select("page_id"))
        n_quarantined, n_incoming, n_new_pages = collect_totals(
            rejects, incoming, new_page_ids
        )

        def write_rejects_and_index() -> None:
            # Quarantine rejects first, because an indexed page may never be decoded again.
            if n_quarantined:
                store.quarantine.append(rejects)
            if n_new_pages:
                summaries = summarise_market_pages(
                    pages, listings.filter(isnull("problem"))
                )
                index.append(index.absent(summaries))

        with meanwhile(store.spark, write_rejects_and_index):
            n_inserted = (
                upsert_markets(store, get_latest_listings(incoming))
                if n_incoming
                else 0
            )
    return MarketLoadResult(lower_bound, n_incoming, n_inserted, n_quarantined)


def sync_markets(
    store: Store, pages: DataFrame, now: datetime, since: datetime | None = None
) -> MarketSyncResult:
    """Load markets and advance the checkpoint. `since` overrides it, e.g. to load all history."""
    load_result = load_markets(store, pages, now, since)
    advance_checkpoint(store, load_result, now)
    status_counts = store.markets.read().groupBy("status").count().collect()
    result = MarketSyncResult(
        load_result,
        dict(sorted(status_counts, key=lambda row: (-row["count"], row.status))),
    )
    log.info("%s", result)
    return result
