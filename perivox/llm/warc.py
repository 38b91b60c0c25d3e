"""Web archives without repeated payloads.

``resolve_revisits`` shuffles only record headers by payload digest to find
the first record of every payload.  ``write_archives`` then writes WARC 1.1
files in which later records are revisits that refer to the first one, and
``read_archives`` reads them back.  Records are written and split by Spark's
text source, so files of any size are read in parallel and no file has to fit
in memory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perivox.llm.columns import let

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BREAK = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of the payload in upper-case base32, as WARC headers carry it.

    Five hexadecimal digits are 20 bits, or four characters of base32.
    """
    def base32(digits: Column) -> Column:
        characters = []
        for group in range(8):
            bits = F.conv(F.substring(digits, 5 * group + 1, 5), 16, 10).cast("int")
            for shift in (15, 10, 5, 0):
                at = F.shiftright(bits, shift).bitwiseAND(F.lit(31)) + 1
                characters.append(F.substring(F.lit(BASE32), at, F.lit(1)))
        return F.concat(*characters)

    return let(F.sha1(payload), base32)


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """Records whose payload an earlier record has, with the id they refer to.

    ``headers`` has ``record`` and ``digest``.  The record with the smallest
    id is the original; ids that are null always refer to another if the
    group has one.  Digests seen once leave the plan before the join, and
    popular ones are combined before their shuffle.
    """
    originals = (headers.groupBy("digest")
                 .agg(F.min("record").alias("refers_to"), F.count("*").alias("n"))
                 .where("n > 1").drop("n"))
    return (headers.join(originals, "digest")
            .where(~F.col("record").eqNullSafe(F.col("refers_to")))
            .dropDuplicates(["record", "digest"]))


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id",
                   url_column: str = "url", payload_column: str = "html",
                   min_revisit_bytes: int = 0) -> str:
    """Write one record per row to ``folder`` and return the archive's id.

    Null payloads are written as empty ones and null addresses as ``about:blank``.
    Payloads under ``min_revisit_bytes`` are always stored in full.  Each file
    is one gzip stream of records.
    """
    archive = str(uuid.uuid4())
    payload = F.coalesce(F.col(payload_column), F.lit(""))
    rows = pages.select(F.col(id_column).alias("record"), F.col(url_column).alias("url"),
                        payload.alias("payload"), payload_digest(payload).alias("digest"))
    headers = rows.where(F.octet_length("payload") >= min_revisit_bytes).select("record", "digest")
    known = resolve_revisits(headers).select(
        F.col("record").alias("known"), F.col("digest").alias("known_digest"), "refers_to",
        F.lit(True).alias("revisit"))
    joined = rows.join(known, F.col("record").eqNullSafe(F.col("known"))
                       & (F.col("digest") == F.col("known_digest")), "left")
    revisit, size = F.col("revisit").isNotNull(), F.octet_length("payload").cast("string")
    name = lambda column: F.coalesce(F.col(column).cast("string"), F.lit("none"))
    record = F.concat(
        F.lit(_opening(archive)),
        F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{BREAK}WARC-Record-ID: <urn:record:"), name("record"),
        F.lit(f">{BREAK}WARC-Date: "),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                      "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit(f"{BREAK}WARC-Target-URI: "),
        F.coalesce(F.translate("url", BREAK, ""), F.lit("about:blank")),
        F.lit(f"{BREAK}WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"{BREAK}WARC-Profile: {PROFILE}{BREAK}WARC-Refers-To: <urn:record:"),
                                 name("refers_to"), F.lit(">"))).otherwise(""),
        F.lit(f"{BREAK}Payload-Length: "), size,
        F.lit(f"{BREAK}Content-Type: text/html{BREAK}Content-Length: "),
        F.when(revisit, "0").otherwise(size), F.lit(BREAK * 2),
        F.when(revisit, "").otherwise(F.col("payload")))
    (joined.select(record.alias("value")).write
     .option("lineSep", BREAK * 2).option("compression", "gzip").text(folder))
    return archive


def read_archives(spark: SparkSession, folder: str, archive: str) -> DataFrame:
    """Every record of the files: headers and payload, as strings and numbers.

    Records are split at the version line together with the archive's own id,
    which no payload can know.
    """
    text = (spark.read.schema("value string").option("lineSep", _opening(archive)).text(folder)
            .where("value != ''"))
    head = F.substring_index("value", BREAK * 2, 1)
    record = text.select(head.alias("head"), F.expr(
        "substring(value, length(substring_index(value, '\\r\\n\\r\\n', 1)) + 5)").alias("rest"))
    field = lambda name: F.regexp_extract("head", rf"(?m)^{name}: (.*?)\r?$", 1)
    identity = lambda name: F.nullif(F.regexp_extract(
        "head", rf"(?m)^{name}: <urn:record:(.*?)>\r?$", 1), F.lit(""))
    return record.select(
        F.nullif(identity("WARC-Record-ID"), F.lit("none")).alias("record"),
        field("WARC-Type").alias("record_type"),
        F.nullif(identity("WARC-Refers-To"), F.lit("none")).alias("refers_to"),
        field("WARC-Target-URI").alias("url"),
        F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        field("Payload-Length").cast("long").alias("payload_bytes"),
        field("Content-Length").cast("long").alias("content_bytes"),
        F.expr(f"substring(rest, 1, length(rest) - {2 * len(BREAK)})").alias("payload"))


def _opening(archive: str) -> str:
    return f"WARC/1.1{BREAK}WARC-Warcinfo-ID: <urn:uuid:{archive}>{BREAK}"
