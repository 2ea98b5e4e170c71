"""Jobs that serve forecast requests by scoring uploaded price files with the production models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.labels import map_label
from barcast.models.registry import ModelRegistry
from barcast.operators import uploads
from barcast.session import cached
from barcast.sinks.workspace import Workspace
from barcast.sources.uploads import read_uploads


def upload_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    upload_dir: str | None = None,
) -> DataFrame:
    """Scale each uploaded series, score its sliding windows with the production model, and store the forecast prices.

    Rejected uploads are recorded with the reason. Uploads that already have forecasts are not scored again.
    """
    workspace = Workspace(spark, out_dir)
    models = ModelRegistry(workspace, data_dir).latest("production")
    forecasts_ledger = workspace.ledger("upload_forecasts")
    pending_uploads = forecasts_ledger.unseen(
        read_uploads(spark, data_dir, upload_dir), ["upload_id"]
    )
    with cached(uploads.validate_uploads(pending_uploads, models)) as validated_uploads:
        workspace.ledger("upload_refusals").append_new(
            uploads.refusals(validated_uploads), ["upload_id"]
        )
        forecasts_ledger.append(uploads.forecast_rows(validated_uploads))
    return forecasts_ledger.read().drop("received_at")


def upload_responses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    upload_dir: str | None = None,
) -> DataFrame:
    """Write a JSON response for each request, containing its ordered forecasts or a rejection message."""
    workspace = Workspace(spark, out_dir)
    models = ModelRegistry(workspace, data_dir).latest("production")
    responses = uploads.validate_uploads(
        read_uploads(spark, data_dir, upload_dir), models
    ).select(
        "upload_id",
        "status",
        F.transform(uploads.forecast_list(), lambda forecast: F.array(forecast)).alias(
            "predictions"
        ),
        map_label(F.col("status"), uploads.REJECTION_MESSAGES).alias("message"),
    )
    stored_responses = workspace.table("upload_responses").write(
        responses, file_format="json"
    )
    return stored_responses.select(
        "upload_id",
        "status",
        F.coalesce(F.array_size("predictions"), F.lit(0))
        .cast("long")
        .alias("forecast_count"),
        F.flatten("predictions").alias("forecasts"),
    )


def upload_flatten(
    spark: SparkSession, data_dir: str, upload_dir: str | None = None
) -> DataFrame:
    """Flatten each uploaded matrix into one ordered series, and flag non-numeric cells."""
    return uploads.flatten_cells(read_uploads(spark, data_dir, upload_dir))
