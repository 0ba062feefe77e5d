"""The media table: registration of uploaded files, listing, deletion.

An upload batch (one row per stored file: filename, originalName, mimeType,
size, uploadedBy, tags, uploaded_at) becomes media rows with a generated
id, the public path under /uploads/ and the table defaults.  Files above
the upload limit are refused into a quarantine instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.functions.common import containing
from epiflow.operators.paging import DEFAULT_LIMIT, DEFAULT_PAGE, page_of

MEDIA_COLUMNS = ["id", "filename", "originalName", "mimeType", "size", "path", "uploadedBy", "tags",
                 "createdAt", "updatedAt"]
MAX_UPLOAD_BYTES = 25 * 1024 * 1024
UPLOAD_PATH = "/uploads/"
NEW_ID_PREFIX = "med_"


def media_register(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new media rows, refused uploads with a reason).  Files of unknown size
    are refused too.  The id is derived
    from the stored file name, which is unique per stored file, so a re-run
    of the same batch yields the same rows."""
    fits = F.coalesce(F.col("size") <= MAX_UPLOAD_BYTES, F.lit(False))
    rows = uploads.where(fits).select(
        F.concat(F.lit(NEW_ID_PREFIX), F.substring(F.sha2(F.col("filename"), 256), 1, 24)).alias("id"),
        "filename", "originalName", "mimeType", F.col("size").cast("int").alias("size"),
        F.concat(F.lit(UPLOAD_PATH), F.col("filename")).alias("path"),
        "uploadedBy",
        F.coalesce(F.col("tags"), F.array().cast("array<string>")).alias("tags"),
        F.col("uploaded_at").alias("createdAt"), F.col("uploaded_at").alias("updatedAt"),
    )
    refused = uploads.where(~fits).select(
        "filename", "originalName", "size",
        F.when(F.col("size").isNull(), "size unknown").otherwise("file larger than 25 MiB").alias("reason"))
    return rows, refused


def media_page(media: DataFrame, search: str | None = None, page: int = DEFAULT_PAGE,
               limit: int = DEFAULT_LIMIT) -> DataFrame:
    rows = media.select(*MEDIA_COLUMNS)
    if search:
        rows = rows.where(F.col("originalName").ilike(containing(search)))
    return page_of(rows, [F.col("createdAt").desc(), F.col("id").asc()], page, limit)


def media_delete(media: DataFrame, delete_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(remaining media, requested ids that match nothing)."""
    named = delete_ids.select(F.col("id")).distinct()
    remaining = media.select(*MEDIA_COLUMNS).join(named, "id", "left_anti")
    found = media.select("id").join(named, "id", "left_semi")
    missing = named.join(found, "id", "left_anti")
    return remaining, missing


REQUIRED = ["filename", "originalName", "mimeType", "size", "uploadedBy"]


def media_requests_apply(lines: DataFrame, media: DataFrame, run: str) -> dict[str, DataFrame]:
    """``table``: the media after all logged uploads and deletions, with ref (the stored
    id, or 'new:' and the request_id) and the id to store; ``refused`` uploads with a
    reason; ``not_found``: deletions of rows that did not exist then.

    New ids are random UUIDs.  They are drawn from ``run``, a random text of the
    job, and the request, so a task that is repeated draws the same ones."""
    uploads, deletions = (lines.where(F.col("action") == action) for action in ("upload", "delete"))
    missing = F.concat_ws(", ", *[F.when(F.col(c).isNull(), c) for c in REQUIRED])
    reason = F.when(missing != "", F.concat(F.lit("missing: "), missing)).when(F.col("size") > MAX_UPLOAD_BYTES, "file larger than 25 MiB")
    judged = uploads.withColumn("reason", reason)
    drawn = F.sha2(F.concat(F.lit(run), F.lit(":"), F.col("request_id")), 256)
    # version 4, variant 1
    uuid = F.concat_ws("-", F.substring(drawn, 1, 8), F.substring(drawn, 9, 4), F.concat(F.lit("4"), F.substring(drawn, 13, 3)),
                       F.concat(F.substring(F.lit("89ab"), F.ascii(F.substring(drawn, 16, 1)) % 4 + 1, F.lit(1)), F.substring(drawn, 17, 3)),
                       F.substring(drawn, 20, 12))
    tags = F.coalesce("tags", F.array().cast("array<string>")).alias("tags")
    added = judged.where("reason is null").select(
        F.concat(F.lit("new:"), F.col("request_id")).alias("ref"), uuid.alias("id"), "filename", "originalName", "mimeType",
        F.col("size").cast("int").alias("size"), F.concat(F.lit(UPLOAD_PATH), F.col("filename")).alias("path"), "uploadedBy", tags,
        F.col("received_at").alias("createdAt"), F.col("received_at").alias("updatedAt"))
    named = deletions.select(F.col("media_id").alias("id")).distinct()
    found = media.select("id").join(named, "id", "left_semi")
    # the first deletion of a stored row removes it, all others find nothing
    removing = deletions.join(found.withColumnRenamed("id", "media_id"), "media_id", "left_semi").groupBy("media_id").agg(F.min("request_id").alias("request_id"))
    kept = media.join(found, "id", "left_anti").select(F.col("id").alias("ref"), *[tags if c == "tags" else F.col(c) for c in MEDIA_COLUMNS])
    return {
        "table": kept.unionByName(added),
        "refused": judged.where("reason is not null").select("request_id", "received_at", *REQUIRED, "reason"),
        "not_found": deletions.join(removing, "request_id", "left_anti").select("request_id", "received_at", "media_id"),
    }
