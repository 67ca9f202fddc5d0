"""Full rebuild of a store from the chain feed and the landed lookups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from swapmill import schemas
from swapmill.plans.refresh import daily_refresh
from swapmill.plans.setup import init_store
from swapmill.plans.validate import validate_store
from swapmill.sources.feed import FeedScope
from swapmill.sources.tables import Dataset
from swapmill.store import Store
from swapmill.streaming.feed import index_swaps


def rebuild_from_feed(
    store: Store, dataset: Dataset, scope: FeedScope, run_time: datetime
) -> DataFrame:
    """Initialize, index, refresh, export and validate the store. Returns the validation report.

    Every stage skips completed work, so repeating the call resumes an interrupted rebuild.
    """
    init_store(store, run_time, dataset.optional(schemas.TOKEN_PRICES))
    index_swaps(
        store, dataset.path(schemas.POOL_EVENTS), scope, dataset.pools, run_time
    )
    daily_refresh(store, dataset, run_time)
    return validate_store(store, dataset.pools, run_time)
