"""Export of the five document collections for bulk import into a document store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docshift.operators import checks as C
from docshift.operators import documents as D
from docshift.sources import documents as out


def export_collections(
    spark: SparkSession,
    users: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    reviews: DataFrame,
    events: DataFrame,
    target: str,
) -> DataFrame:
    """Build users, products, reviews, events and order_items_analytics, validate them,
    reconcile embedded counts with the sources and write each collection as JSON Lines
    under ``target/<collection>`` (replacing earlier output).

    Documents that take joins to build are built once: what follows reads them from the
    written files.  Events are checked as built, which reads only the checked columns.

    The reconciled counts are written to ``target/_counts`` and the lost source rows to
    ``target/_lost_rows``.
    Returns one row per collection: lines written and validator violations.
    """
    written, documents = {}, {}

    def write(name: str, docs: DataFrame) -> None:
        written[name] = out.write_json_lines(docs, f"{target}/{name}")
        documents[name] = out.read_json_lines(docs, f"{target}/{name}")

    write("users", D.user_documents(users, orders, lines, products))
    write("products", D.product_documents(products, reviews))
    write("reviews", D.review_documents(reviews, products, users))
    documents["events"] = D.event_documents(events)
    written["events"] = out.write_event_json_lines(documents["events"], f"{target}/events")
    write("order_items_analytics", D.flatten_order_items(documents["users"]))

    summary, lost = C.reconcile_counts(users, orders, lines, documents["users"])
    summary.write.mode("overwrite").parquet(f"{target}/_counts")
    lost.write.mode("overwrite").parquet(f"{target}/_lost_rows")

    # Counted now, at most one row per collection, as a later export may replace the files.
    violations = dict(C.validate_collections(documents).groupBy("collection").count().collect())
    return spark.createDataFrame(
        [(name, count, violations.get(name, 0)) for name, count in written.items()],
        "collection string, documents bigint, violations bigint",
    )
