"""Expose the typed transaction table written by the ingest job to downstream jobs.

Text parsing dominates the cost of most analyses. Reading the typed table avoids it and scans only
the columns an analysis needs.
"""

from pyspark.sql import DataFrame

from tallyline.sources.layouts import TRANSACTIONS
from tallyline.sources.parsing import parse
from tallyline.storage.locations import Location
from tallyline.storage.tables import StoredTable

INGESTED_FOLDER_KEY = "spark.tallyline.ingested"


def get_transaction_table(ingest_dir: Location) -> StoredTable:
    """Return the typed transaction table in the ingest job's output directory.

    Input arrives grouped by month, so the partitioned write needs no shuffle.
    """
    return StoredTable(
        ingest_dir / TRANSACTIONS.name, partition_by="month", rebalance=False
    )


def read_ingested_transactions(source: Location) -> DataFrame | None:
    """Read well-formed transactions as of the last ingest, or None if no directory is configured.

    Header rows quarantined during ingestion are added back so results match those from raw lines.
    Raises ``ValueError`` if the table was ingested from a directory other than ``source``.
    """
    ingest_dir = source.spark.conf.get(INGESTED_FOLDER_KEY, None)
    if not ingest_dir:
        return None
    table = get_transaction_table(Location(source.spark, ingest_dir))
    transactions = table.read().drop("month")
    if table.progress != source.uri:
        raise ValueError(
            f"{ingest_dir} was ingested from {table.progress}, not from {source.uri}"
        )
    headers = parse(table.quarantine().read().filter("reason = 'header'"), TRANSACTIONS)
    return transactions.union(headers.select(*transactions.columns))
