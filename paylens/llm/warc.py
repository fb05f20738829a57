"""Write web pages as WARC archives and read archives back in parallel, without trusting their magic bytes.

A reader that starts in the middle of an archive finds records by the magic that
begins them, but a page may contain the same bytes. So each candidate names the
offset at which its successor must begin, by its Content-Length, and only the
candidates on the chain from the start of the file are records. The chain is
followed by pointer jumping, which doubles the reach of every pointer per step.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm.storage import stored

MAGIC = "WARC/1.1\r\n"
BLANK_LINE = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a payload in upper-case base32, as WARC headers carry it."""
    digits = F.sha1(payload)
    # 10 hexadecimal digits are 8 of base 32, which conv() writes with 0-9 and A-V.
    parts = [F.lpad(F.conv(F.substring(digits, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(
    pages: DataFrame, folder: str, least_revisit_bytes: int = 0, key: str = "page_id", url: str = "url", html: str = "html"
) -> None:
    """Write one record per page into archives in a new folder.

    Of pages with equal payloads of at least `least_revisit_bytes`, the one with the largest
    id is a response record and the others are revisits, which refer to it and hold no
    payload; rows that repeat its id are responses too. A missing page has an empty payload.
    """
    payload = F.coalesce(F.col(html).cast("string"), F.lit(""))
    rows = pages.select(
        F.col(key).cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce(F.col(url).cast("string"), F.lit("")), r"[\x00-\x20]", "").alias("url"),
        base32_sha1(payload).alias("digest"),
        payload.alias("payload"),
    )
    digests = rows.select("page_id", "url", "digest", F.octet_length("payload").alias("bytes"))
    digests = stored(digests.where(F.col("bytes") >= least_revisit_bytes).drop("bytes"), "payload-digests")
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
    shared = stored(shared.where("n > 1").drop("n"), "shared-payloads")
    revisits = digests.join(shared, "digest").where(~F.col("page_id").eqNullSafe(F.col("original")))
    revisits = stored(revisits, "revisits")
    seen = revisits.select(F.col("page_id").alias("seen_id"), F.col("digest").alias("seen_digest")).distinct()
    responses = rows.join(
        seen, F.col("page_id").eqNullSafe(F.col("seen_id")) & (F.col("digest") == F.col("seen_digest")), "left_anti"
    )

    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def record(kind: str, length: Column, block: Column, *more: Column) -> Column:
        page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
        lines = [
            F.lit(f"{MAGIC}WARC-Type: {kind}\r\nWARC-Date: {date}\r\nWARC-Record-ID: <urn:page:"),
            page,
            F.lit(">\r\nWARC-Target-URI: "),
            F.col("url"),
            F.lit("\r\nWARC-Payload-Digest: sha1:"),
            F.col("digest"),
            *more,
            F.lit("\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
            length.cast("string"),
            F.lit(BLANK_LINE),
            block,
        ]
        return F.concat(*lines).alias("record")

    original = F.concat(
        F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: <urn:page:"), F.col("original").cast("string"), F.lit(">")
    )
    records = responses.select(record("response", F.octet_length("payload"), F.col("payload"))).unionByName(
        revisits.select(record("revisit", F.lit(0), F.lit(""), original))
    )
    # A record ends with a blank line, which is what parts the rows of a text file here.
    records.write.option("lineSep", BLANK_LINE).text(folder)


def _header(name: str) -> Column:
    found = F.regexp_extract("header", rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def chained(candidates: DataFrame) -> DataFrame:
    """(file, start) of the candidates on the chain from the start of each file.

    `candidates` holds (file, start, next). Candidates that simply follow one another are
    joined into runs first, so jumping starts from few pointers however long a file is.
    """
    in_file = Window.partitionBy("file").orderBy("start")
    rows = candidates.withColumn("follows", F.coalesce(F.lag("next").over(in_file) == F.col("start"), F.lit(False)))
    jumps = candidates.withColumn("after", F.lead("start").over(in_file)).where("next > after")
    targets = jumps.select("file", F.col("next").alias("start"), F.lit(True).alias("target")).distinct()
    rows = rows.join(targets, ["file", "start"], "left")
    head = F.when(~F.col("follows") | F.col("target").isNotNull(), F.col("start"))
    rows = stored(rows.select("file", "start", "next", F.max(head).over(in_file).alias("head")), "record-runs")
    runs = rows.groupBy("file", "head").agg(F.max_by("next", "start").alias("next"))
    hops = runs.join(runs.select("file", F.col("head").alias("next")), ["file", "next"], "left_semi")
    hops = stored(hops.select("file", "head", "next"), "record-hops")
    reached = stored(runs.where("head = 0").select("file", "head"), "reached-runs")
    while True:
        new = reached.join(hops, ["file", "head"]).select("file", F.col("next").alias("head"))
        new = stored(new.join(reached, ["file", "head"], "left_anti"), "reached-runs")
        if new.isEmpty():
            return rows.join(reached, ["file", "head"], "left_semi").select("file", "start")
        reached = stored(reached.unionByName(new), "reached-runs")
        further = hops.select("file", F.col("head").alias("next"), F.col("next").alias("further"))
        hops = stored(hops.join(further, ["file", "next"]).select("file", "head", F.col("further").alias("next")), "record-hops")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in a folder: (file, type, page_id, url, digest, refers_to, payload).

    page_id and refers_to are null where a record has no such page. Bytes that only look like a record, a record cut off by the end
    of its file, and whatever follows a break in the chain are left out.
    """
    header = F.substring_index("value", BLANK_LINE, 1)
    pieces = spark.read.option("lineSep", MAGIC).text(folder).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.octet_length("value").cast("long").alias("size"),
        header.alias("header"),
        F.col("value").cast("binary").alias("value"),
    )
    length = F.expr("try_cast(length_text as long)")
    pieces = pieces.withColumn("length_text", _header("Content-Length")).withColumn("length", length).drop("length_text")
    pieces = stored(pieces.withColumn("header_size", F.octet_length("header").cast("long")), "archive-pieces", "zstd")

    # A piece is what stands between two magics; its own magic comes right before it.
    before = Window.partitionBy("file").orderBy("block", "place").rowsBetween(Window.unboundedPreceding, -1)
    magic, blank = len(MAGIC), len(BLANK_LINE)
    places = pieces.select("file", "block", "place", "size", "header_size", "length").withColumn(
        "start", F.coalesce(F.sum(F.col("size") + magic).over(before), F.lit(0)) - magic
    )
    places = places.withColumn("end", F.col("start") + magic + F.col("size"))
    places = places.withColumn("next", F.col("start") + magic + F.col("header_size") + F.col("length") + 2 * blank)
    places = stored(places, "record-candidates")
    records = chained(places.where("start >= 0").select("file", "start", "next")).withColumn("is_record", F.lit(True))

    # A piece belongs to the last record that starts at or before it.
    so_far = Window.partitionBy("file").orderBy("start")
    owned = places.join(records, ["file", "start"], "left")
    owner = F.when(F.col("is_record"), F.struct("start", "next", "end", "header_size", "length"))
    owned = owned.withColumn("record", F.last(owner, ignorenulls=True).over(so_far))
    odd = owned.where("record is null or record.next != record.end")
    odd = stored(odd.select("file", "block", "place", "start", "record"), "odd-pieces")

    key = ["file", "block", "place"]
    whole = pieces.join(odd, key, "left_anti").where("length is not null")
    payload = F.expr(f"substring(value, cast(header_size + {blank + 1} as int), cast(length as int))")

    held = odd.where("record is not null and start < record.next").join(pieces.select(*key, "value"), key)
    held = held.groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("start", "value"))).alias("parts"))
    joined = F.aggregate(
        "parts", F.lit(b""), lambda text, part: F.concat(text, F.lit(MAGIC.encode()), part["value"])
    )
    held = held.select("file", "record.*", joined.alias("value")).where("start + octet_length(value) >= next")
    from_header = f"substring(value, cast({magic} + header_size + {blank + 1} as int), cast(length as int))"
    held = held.select(
        "file",
        F.expr(f"cast(substring(value, {magic + 1}, cast(header_size as int)) as string)").alias("header"),
        F.expr(from_header).alias("payload"),
    )

    def page(name: str) -> Column:
        return F.regexp_extract(_header(name), r"<urn:page:(-?\d+)>", 1)

    found = whole.select("file", "header", payload.alias("payload")).unionByName(held)
    found = found.withColumn("id_text", page("WARC-Record-ID")).withColumn("refers_text", page("WARC-Refers-To"))
    return found.select(
        "file",
        _header("WARC-Type").alias("type"),
        F.expr("try_cast(id_text as long)").alias("page_id"),
        _header("WARC-Target-URI").alias("url"),
        F.regexp_replace(_header("WARC-Payload-Digest"), "^sha1:", "").alias("digest"),
        F.expr("try_cast(refers_text as long)").alias("refers_to"),
        "payload",
    )


def page_records(archive: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) per record of `read_archives`.

    Size and digest are those of the full payload: a revisit has them from the response it refers to.
    """
    records = stored(
        archive.select(
            "page_id",
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            base32_sha1(F.col("payload")).alias("payload_digest"),
            F.col("type").alias("record_type"),
            "refers_to",
            "digest",
        ),
        "archive-records",
    )
    responses = records.where("record_type = 'response'").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    originals = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", F.col("payload_digest").alias("digest"))
    revisits = records.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to", "digest")
    revisits = revisits.join(originals.distinct(), ["refers_to", "digest"], "left")
    return responses.unionByName(revisits.withColumnRenamed("digest", "payload_digest"))
