"""Job that delivers a distributor's own sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tapledger.operators.transactions import transaction_feed
from tapledger.plans import upstream
from tapledger.plans.run import Run
from tapledger.sources.client_tables import ClientStore


def deliver_transactions(run: Run, store: ClientStore | None = None) -> DataFrame:
    """Append the run's months to the client's transaction table, and to its copy in ``store`` if provided.

    Months already loaded are skipped unless ``run.replace`` is set, so reruns do not create duplicates.
    """
    items = run.tables["item_master"]
    distributor = run.settings.feed_distributor
    feed = run.publish(
        "transaction_feed",
        lambda: transaction_feed(upstream.tagged_lines(run), items, distributor),
    )
    if store:
        table = store.table("transactions", "wr_dt")
        for month in run.months:
            if run.replace or not table.has(month):
                table.load(run.read("transaction_feed", [month]), month)
    return feed
