"""Exactly-once request processing across reruns and redeliveries.

Every job that processes a feed appends one outcome per request to a journal table, in the same
commit as the request's effect. A request is therefore in the journal if and only if it has been
processed. A feed's first column is its id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bursar.ledger import Change
from bursar.plans.frames import semi_join
from bursar.plans.workspace import materialize, scratch_scope
from bursar.sources.store import Snapshot

RequestHandler = Callable[[Snapshot, DataFrame], Change]


def get_outcomes(ledger: Snapshot, journal: str, requests: DataFrame) -> DataFrame:
    """Return the journal entries for these requests, regardless of which run wrote them."""
    return semi_join(ledger[journal], requests, requests.columns[0])


def get_unprocessed_requests(
    ledger: Snapshot, journal: str, requests: DataFrame
) -> DataFrame:
    """Return the requests that are not in the journal, skipping journal files outside their id range."""
    id_column = requests.columns[0]
    in_range = col(id_column).between(
        *requests.agg(F.min(id_column), F.max(id_column)).first()
    )
    processed_ids = ledger[journal].select(id_column).filter(in_range)
    return (
        requests
        if processed_ids.isEmpty()
        else materialize(requests.join(processed_ids, id_column, "left_anti"))
    )


def post_idempotently(
    ledger: Snapshot, journal: str, requests: DataFrame, handler: RequestHandler
) -> Snapshot:
    """Apply ``handler`` to the requests that are not yet in the journal and commit its changes."""
    with scratch_scope(ledger.spark):
        if journal in ledger:
            requests = get_unprocessed_requests(ledger, journal, requests)
            if requests.isEmpty():
                return ledger
        return ledger.commit(handler(ledger, requests))
