"""Downloads that leave out what is already held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.sources import fetch, storage, versioned
from statsync.sources.tables import new_work_dir

KEPT_SCHEMA = "url string, etag string, md5 string"


def download_changed(spark: SparkSession, requests: DataFrame, table_root: str, transport: fetch.Transport | None = None,
                     contact: str | None = None) -> DataFrame:
    """Request every row of requests (request_id, url, requested_at) and return the outcomes, with the new contents.

    The tag and MD5 of each URL's last transferred version are kept under
    table_root, so a later run on unchanged sources transfers nothing.  Failed
    and empty answers leave them as they are.
    """
    kept = versioned.read_current(spark, table_root, KEPT_SCHEMA)
    answers = fetch.fetch_changed(requests, kept, transport, contact)
    outcomes = versioned.write_once(answers, storage.join(new_work_dir(spark, "changed-files"), "outcomes"))
    new = outcomes.where("outcome = 'transferred'").select("request_id", "url", "etag", "md5")
    if not new.isEmpty():
        order = requests.select("request_id", "requested_at")
        last = new.join(order, "request_id").groupBy("url").agg(F.max(F.struct("requested_at", "request_id", "etag", "md5")).alias("v"))
        last = last.select("url", "v.etag", "v.md5")
        versioned.publish(kept.join(last.select("url"), "url", "left_anti").unionByName(last), table_root)
    return outcomes
