"""A content-addressed web archive: each payload stored once, record headers kept apart.

``store_archive`` writes two tables under a folder: ``payloads`` (digest, payload) and ``headers``
(one WARC/1.1 header block per record). ``read_archive`` joins them back into whole records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenkit.session import run_folder
from burdenkit.sources.tables import read_table

#: Payloads below this many bytes are always stored as responses: a revisit record would save nothing.
LEAST_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NEWLINE = "\r\n"


def _field(name: str, value) -> F.Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit(NEWLINE))


def _record_id(page_id) -> F.Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def store_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) into a new ``folder``.

    The payload is the html in UTF-8; NULL is an empty payload. Of records with equal payloads of at
    least 100 bytes, those with the smallest page_id are responses and the others revisits that refer
    to it. A NULL page_id counts as larger than any other; repeated rows give repeated records. Line
    breaks in an url are percent-encoded, since a header line can't hold them.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    # two texts under one digest would show as two payloads here, and the write fails rather than lose one
    same = F.min("payload") == F.max("payload")
    stored = records.groupBy("digest").agg(
        F.min("page_id").alias("first_page"),
        F.when(same, F.min("payload")).otherwise(F.raise_error("two payloads share a digest")).alias("payload"))
    stored.write.parquet(f"{folder}/payloads")
    firsts = spark_read(pages, f"{folder}/payloads").select("digest", "first_page")

    size = F.octet_length("payload").cast("bigint")
    sized = records.select("page_id", "url", "digest", size.alias("size")).join(firsts, "digest")
    revisit = ((F.col("size") >= LEAST_REVISIT_BYTES) & F.col("first_page").isNotNull()
               & ~F.col("page_id").eqNullSafe(F.col("first_page")))
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = F.concat(
        F.lit("WARC/1.1" + NEWLINE),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_id(F.col("page_id"))),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", url),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat(_field("WARC-Profile", F.lit(REVISIT_PROFILE)),
                                 _field("WARC-Refers-To", _record_id(F.col("first_page"))))).otherwise(""),
        _field("Content-Type", F.lit("text/html; charset=utf-8")),
        _field("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("size")).cast("string")))
    sized.select("page_id", "digest", header.cast("binary").alias("header")).write.parquet(f"{folder}/headers")


def spark_read(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.parquet(path)


def header_value(header, name: str) -> F.Column:
    """The value of one header line, NULL if the block lacks it."""
    value = F.regexp_extract(header, rf"(?m)^{name}: ([^\r\n]*)", 1)
    return F.when(F.contains(header, F.lit(f"{NEWLINE}{name}: ")), value)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: page_id, header (exact bytes), payload and its checked digest.

    Revisits get the payload that they refer to. A payload that no longer has the digest under which
    it is stored raises an error.
    """
    payloads = spark.read.parquet(f"{folder}/payloads").select("digest", "payload")
    checked = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error("a stored payload does not match its digest"))
    headers = spark.read.parquet(f"{folder}/headers")
    return headers.join(payloads, "digest").withColumn("payload", checked)


def warc_bytes(record_header, payload) -> F.Column:
    """A record as it stands in a .warc file; revisits carry no payload of their own."""
    text = record_header.cast("string")
    own = F.when(header_value(text, "WARC-Type") == "revisit", F.lit(b"")).otherwise(payload)
    blank = F.lit(NEWLINE.encode())
    return F.concat(record_header, blank, own, blank, blank)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all stored pages, read the archive back, and list what each record holds."""
    folder = run_folder(spark, "warc")
    store_archive(read_table(spark, data_dir, "pages"), folder)
    header = F.col("header").cast("string")
    refers = F.regexp_extract(F.coalesce(header_value(header, "WARC-Refers-To"), F.lit("")), r"<urn:page:(-?\d+)>", 1)
    return read_archive(spark, folder).select(
        "page_id", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), header_value(header, "WARC-Type").alias("record_type"),
        F.when(refers != "", refers.cast("bigint")).alias("refers_to"))
