"""A content-addressed archive of web captures: payloads once, record headers apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 as WARC headers write it: 32 upper-case base-32 characters."""
    digits = (F.lpad(F.conv(F.substring(F.sha1(payload), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8))
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def write_archive(captures: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``captures (record_id, url, payload binary)`` in the folder ``path``.

    ``path/payloads`` holds each different payload once under its SHA-256 digest.
    ``path/headers`` holds every record's exact header bytes and that digest. Of
    the records with equal payloads the one with the largest record_id is the
    response, and the others are revisits that refer to it.

    A NULL payload is empty. Rows without record_id or url are archived with
    those values left blank. Exact repeats of a response are responses too.
    """
    payload = F.coalesce("payload", F.lit(b""))
    keyed = captures.select(F.col("record_id").cast("bigint"), "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    keyed.select("digest", "payload").dropDuplicates(["digest"]).write.option("compression", "zstd").parquet(f"{path}/payloads")

    records = keyed.select("record_id", "url", "digest", sha1_base32(payload).alias("sha1"), F.octet_length("payload").alias("length"))
    responses = records.groupBy("digest").agg(F.max("record_id").alias("response_id"))
    revisits = F.coalesce(F.col("record_id") != F.col("response_id"), F.col("response_id").isNotNull())
    lines = [
        F.lit("WARC/1.1"),
        F.when(revisits, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: <urn:record:"), F.coalesce(F.col("record_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "sha1"),
        F.when(revisits, F.concat(F.lit("WARC-Refers-To: <urn:record:"), F.col("response_id"), F.lit(f">\r\nWARC-Profile: {_REVISIT_PROFILE}"))),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.when(revisits, 0).otherwise(F.col("length"))),
    ]
    header = F.encode(F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n")), "UTF-8")
    records.join(responses, "digest").select("record_id", "digest", header.alias("header")).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive, put together again from headers and payloads.

    Columns: record_id, ``header`` (text), ``record`` (the exact bytes of the WARC
    record; a revisit has no block of its own) and ``payload`` (what was captured,
    for revisits too). A payload that is missing or no longer has its digest stops
    the job instead of passing as the original.
    """
    headers, payloads = (spark.read.parquet(f"{path}/{name}") for name in ("headers", "payloads"))
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("archived payload missing or damaged: "), "digest")).cast("binary")
    )
    header = F.decode("header", "UTF-8")
    block = F.when(header.contains("\r\nWARC-Type: revisit\r\n"), F.lit(b"")).otherwise(F.col("payload"))
    checked = headers.join(payloads, "digest", "left").withColumn("payload", intact)
    return checked.select("record_id", header.alias("header"), F.concat("header", block, F.lit(b"\r\n\r\n")).alias("record"), "payload")


def header_value(name: str, header: str = "header") -> Column:
    """The value of a named field in a record's header; NULL where it has none."""
    return F.nullif(F.regexp_extract(header, rf"\r\n{name}: ([^\r\n]*)", 1), F.lit(""))
