"""Score model requests as they arrive (replaces a per-request endpoint).

Stateless: each request is scored on its own with the saved model version,
joined to the model versions resolved once at start (a static table), and
appended through the exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import model


def start_scoring(
    requests: DataFrame,
    versions: DataFrame,
    fitted,
    layout: model.FeatureLayout,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    scored = model.score_requests(requests, versions, fitted, layout)
    writer = (
        scored.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
