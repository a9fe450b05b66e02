"""Web pages as WARC archives: writing them, and reading them back in parallel.

Archives are plain WARC/1.0 files. A payload that another record already holds
is written once; the others are revisit records that refer to it.

A reader that starts inside a file cannot tell a record's first line from the
same bytes within a payload. So every task reports each place that looks like
a record, with the place where that record says the next one begins. Pointer
jumping from the start of the file then keeps exactly the places that are
reachable, which are the real records.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navwright.llm.tables import broadcast_if_small, read_corpus, stored
from navwright.session import work_path

MAGIC = "WARC/1.0\r\n"
#: Payloads of fewer bytes are always written in full.
LEAST_SHARED_BYTES = 1000
DATE = "1970-01-01T00:00:00Z"
_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def write_archives(pages: DataFrame, path: str, least_shared_bytes: int = LEAST_SHARED_BYTES, date: str = DATE) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as one WARC record a row into the new folder ``path``.

    A null page is an empty payload. Of equal payloads of at least
    ``least_shared_bytes``, the page with the largest id is the response and
    the others revisit it; rows that repeat that id are responses too, and so
    are pages without an id. Control characters in a url become blanks.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"\p{Cntrl}", " ").alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    shared = stored(rows.where(F.col("size") >= least_shared_bytes).groupBy("digest").agg(
        F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "shared-payloads")
    revisits = F.coalesce(F.col("holder") != F.col("page_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(_END))
    block = F.when(revisits, http).otherwise(F.concat(http, "payload"))
    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(revisits, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: " + date + "\r\nWARC-Target-URI: "), "url",
        F.when(revisits, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("holder").cast("string"),
                                  F.lit(">\r\nWARC-Profile: " + _PROFILE))).otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(_END), block, F.lit("\r\n\r"))
    rows.join(broadcast_if_small(shared), "digest", "left").select(record.alias("value")).write.text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives' bytes between record marks, in file order by ``block`` and ``seq``."""
    return spark.read.text(path, lineSep=MAGIC).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"), "value")


def _field(head: str, name: str) -> F.Column:
    return F.regexp_extract(head, rf"(?im)^{name}: *(?:<urn:page:|sha1:)?([^>\r\n]*)", 1)


def _parsed(pieces: DataFrame) -> DataFrame:
    """What each piece says if it is a record: ``reach`` bytes to the next one, its fields and its payload's digest."""
    after = lambda data, head: f"substring({data}, octet_length({head}) + 5)"
    return pieces.withColumn("head", F.substring_index("value", _END, 1)).withColumn(
        "content", _field("head", "Content-Length").try_cast("long")).withColumn(
        "body", F.expr("substring(cast(value as binary), octet_length(head) + 5, cast(least(content, 2147483647) as int))"),
    ).withColumn("http", F.substring_index(F.col("body").cast("string"), _END, 1)).select(
        "file", "block", "seq", F.octet_length("value").cast("long").alias("size"),
        F.expr(f"octet_length(head) + 4 + content + 4 + {len(MAGIC)}").alias("reach"),
        (F.octet_length("body") == F.col("content")).alias("whole"),
        _field("head", "WARC-Record-ID").alias("page_id"), _field("head", "WARC-Type").alias("record_type"),
        _field("head", "WARC-Refers-To").alias("refers_to"), _field("head", "WARC-Payload-Digest").alias("stated_digest"),
        _field("http", "Content-Length").try_cast("long").alias("payload_bytes"),
        F.sha1(F.expr(after("body", "http"))).alias("payload_digest"))


def reachable(starts: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which of the ascending ``starts`` a chain of ``successors`` from offset 0 visits, by pointer jumping."""
    n = len(starts)
    at = np.searchsorted(starts, successors)
    jump = np.append(np.where((at < n) & (starts[np.minimum(at, n - 1)] == successors), at, n), n)
    seen = np.append(starts == 0, False)
    for _ in range(n.bit_length() + 1):
        seen[jump[seen]] = True
        jump = jump[jump]
    return seen[:n]


def _chained(part: pd.DataFrame) -> pd.DataFrame:
    """The pieces of one archive with the offset of the real record that each belongs to."""
    part = part.sort_values(["block", "seq"], ignore_index=True)
    starts = np.concatenate([[0], np.cumsum(part["size"].to_numpy() + len(MAGIC))[:-1]]) - len(MAGIC)
    real = reachable(starts, starts + part["reach"].fillna(-1).to_numpy().astype(np.int64))
    part["owner"] = np.maximum.accumulate(np.where(real, starts, -1))
    part["real"] = real
    return part[["file", "block", "seq", "owner", "real"]]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives in ``path``: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    Files may be split between tasks anywhere. The digest is computed from the
    payload that was read; for a revisit it is the one of the payload it refers
    to. A record mark inside a payload is data. Bytes after a record with a
    wrong length are not reached. An empty folder gives no rows.
    """
    found = stored(_parsed(_pieces(spark, path)), "record-marks")
    chained = stored(found.select("file", "block", "seq", "size", "reach").groupBy("file").applyInPandas(
        _chained, "file string, block long, seq long, owner long, real boolean"), "record-chains")
    key = ["file", "block", "seq"]
    records = found.join(chained.where("real"), key)
    whole = records.where("whole or record_type = 'revisit'")
    broken = records.where("not whole and record_type <> 'revisit'").select("file", "owner")
    parts = chained.join(broken, ["file", "owner"])
    if parts.isEmpty():
        return _columns(whole)
    joined = _pieces(spark, path).join(parts, key).groupBy("file", "owner").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "seq", "value"))), lambda p: p["value"]),
                     MAGIC).alias("value")).select("file", F.lit(0).alias("block"), F.lit(0).alias("seq"), "value")
    return _columns(whole).unionByName(_columns(_parsed(joined)))


def _columns(records: DataFrame) -> DataFrame:
    revisit = F.col("record_type") == "revisit"
    return records.select(
        F.col("page_id").try_cast("long").alias("page_id"), "payload_bytes",
        F.when(revisit, F.col("stated_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", F.when(revisit, F.col("refers_to").try_cast("long")).alias("refers_to"))


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write every page as a WARC record and read the archives back."""
    path = work_path(spark, "corpus", f"archives-{uuid.uuid4().hex}")
    write_archives(read_corpus(spark, root, "pages"), path)
    return read_archives(spark, path)
