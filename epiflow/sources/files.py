"""Inventory of stored upload files as an upload batch for the media table.

Spark's ``binaryFile`` source lists the files with their path, length and
modification time; the ``content`` column is never selected, so no file is
read, only listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# File extensions and the MIME types the upload route records for them.
MIME_TYPES = {
    "jpg": "image/jpeg", "jpeg": "image/jpeg", "png": "image/png", "gif": "image/gif",
    "webp": "image/webp", "pdf": "application/pdf", "csv": "text/csv", "txt": "text/plain",
    "json": "application/json",
    "xlsx": "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet",
    "docx": "application/vnd.openxmlformats-officedocument.wordprocessingml.document",
}
DEFAULT_MIME_TYPE = "application/octet-stream"


def upload_inventory(spark: SparkSession, folder: str, uploaded_by: str | None = None,
                     pattern: str = "*") -> DataFrame:
    """One upload row per stored file under ``folder``: filename and original
    name (the stored name), MIME type from the extension, size in bytes,
    uploader, no tags, uploaded_at = the file's modification time."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder)
             .select("path", "length", "modificationTime"))
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    ext = F.lower(F.regexp_extract(name, r"\.([^.]+)$", 1))
    mime = F.element_at(F.create_map(*[F.lit(x) for kv in MIME_TYPES.items() for x in kv]), ext)
    return files.select(
        name.alias("filename"), name.alias("originalName"),
        F.coalesce(mime, F.lit(DEFAULT_MIME_TYPE)).alias("mimeType"),
        F.col("length").alias("size"),
        F.lit(uploaded_by).cast("string").alias("uploadedBy"),
        F.lit(None).cast("array<string>").alias("tags"),
        F.col("modificationTime").alias("uploaded_at"),
    )
