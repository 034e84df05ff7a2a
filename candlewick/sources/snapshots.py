"""Raw JSON snapshot downloads: names, screening, parsing and landing.

A snapshot file is named ``{coin}_{YYYY-MM-DD}.json`` and holds a JSON array
of ``[timestamp_ms, open, high, low, close]`` rows.  Coin ids may contain
underscores, so the date is taken from the end of the name.  Bodies are
parsed with built-in JSON functions: ``try_parse_json`` tells broken JSON
from valid JSON of the wrong shape, and ``from_json`` into
``array<array<string>>`` keeps every scalar's text so prices can be coerced
leniently (numbers and numeric strings; anything else becomes NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.sources import store

NAME_PATTERN = r"^(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$"
ROW_WIDTH = 5
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
PRICE_FIELDS = ["open", "high", "low", "close"]


def read_snapshot_folder(spark, folder: str) -> DataFrame:
    """Downloaded ``*.json`` files of a folder as rows of (file_name, body, size_bytes, landed_at).

    Each file is read whole as one text value.  File scans skip zero-length
    files, so names, sizes and times come from the folder listing (metadata
    only, as Spark's own file index does) and an empty file gets an empty body.
    """
    import datetime as dt

    from candlewick.schema import SNAPSHOT_FILE_SCHEMA

    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    listing = [
        (st.getPath().getName(), st.getLen(),
         dt.datetime.fromtimestamp(st.getModificationTime() / 1000, tz=dt.timezone.utc))
        for st in fs.listStatus(path) if st.isFile() and st.getPath().getName().endswith(".json")
    ]
    names = spark.createDataFrame(listing, "file_name string, size_bytes bigint, landed_at timestamp")
    texts = (spark.read.option("wholetext", True).option("pathGlobFilter", "*.json").text(folder)
             .select(_plain_name(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)).alias("file_name"),
                     F.col("value").alias("body")))
    joined = names.join(texts, "file_name", "left")
    lost = F.when(F.col("size_bytes") > 0, F.raise_error(F.concat(F.lit("no text read for "), "file_name"))).otherwise("")
    out = joined.select("file_name", F.coalesce("body", lost).alias("body"), "size_bytes", "landed_at")
    return out.select(*[F.col(f.name).cast(f.dataType) for f in SNAPSHOT_FILE_SCHEMA.fields])


def _plain_name(encoded: Column) -> Column:
    """A file name from its URL-encoded form, in which a plus sign stands for itself."""
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def parse_file_names(files: DataFrame) -> DataFrame:
    """Adds coin and snapshot_date from the file name; both NULL when the name does not fit."""
    name = F.col("file_name")
    matched = name.rlike(NAME_PATTERN)
    day = F.try_to_date(F.regexp_extract(name, NAME_PATTERN, 2), "yyyy-MM-dd")
    return files.select(
        "*",
        F.when(matched & day.isNotNull(), F.regexp_extract(name, NAME_PATTERN, 1)).alias("coin"),
        F.when(matched, day).alias("snapshot_date"),
    )


def named_files(files: DataFrame) -> DataFrame:
    """Files whose names parse, with their coin and date."""
    return parse_file_names(files).filter(F.col("snapshot_date").isNotNull())


def newest_date(files: DataFrame):
    """Greatest fetch date over all parsable names (reads names only); None when none parses."""
    return named_files(files.select("file_name")).agg(F.max("snapshot_date")).first()[0]


def latest_snapshot_files(files: DataFrame) -> DataFrame:
    """Files of the newest fetch date over all coins; bodies are not read."""
    named = named_files(files.select("file_name"))
    newest = newest_date(files)
    if newest is None:
        return named.select("file_name", "coin", "snapshot_date").limit(0)
    return named.filter(F.col("snapshot_date") == F.lit(newest)).select("file_name", "coin", "snapshot_date")


def to_number(text: Column) -> Column:
    """A finite double from a JSON scalar's text, else NULL; only decimal notation counts as a number."""
    d = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def to_whole_number(text: Column) -> Column:
    """A whole number from a JSON scalar's text (written as an integer or an integral double)."""
    direct = text.try_cast("bigint")
    d = to_number(text)
    integral = F.when((d == F.floor(d)) & (F.abs(d) < F.lit(9.2e18)), d.cast("bigint"))
    return F.coalesce(direct, integral)


def _rows(body: Column) -> Column:
    return F.from_json(body, "array<array<string>>")


def _is_json(body: Column) -> Column:
    """Whether a body is one JSON value and nothing more.

    As a member of an object it must leave that object with exactly its own name
    and the one that follows it. The second name is a hash of the body, so no
    body can close the object early and hold that name itself.
    """
    after = F.concat(F.lit("k"), F.sha2(body, 256))
    wrapped = F.concat(F.lit('{"v":'), body, F.lit(',"'), after, F.lit('":1}'))
    names = F.json_object_keys(wrapped)
    return F.try_parse_json(wrapped).isNotNull() & F.coalesce(names == F.array(F.lit("v"), after), F.lit(False))


def screen_reason(body: Column, rows: Column) -> Column:
    """First failed check: zero_bytes, not_json, not_array, empty, wrong_width, no_price.

    ``rows`` is the body parsed by :func:`parsed_files`; it is referenced, not
    re-parsed, by every check.
    """
    widest = F.array_max(F.transform(rows, lambda r: F.size(r)))
    any_null_row = F.exists(rows, lambda r: r.isNull())
    any_price = F.exists(
        rows, lambda r: F.exists(F.slice(r, 2, ROW_WIDTH - 1), lambda v: to_number(v).isNotNull())
    )
    return (
        F.when(F.coalesce(F.length(body), F.lit(0)) == 0, "zero_bytes")
        .when(~_is_json(body), "not_json")
        .when(rows.isNull() | any_null_row, "not_array")
        .when(F.size(rows) == 0, "empty")
        .when(widest != ROW_WIDTH, "wrong_width")
        .when(~any_price, "no_price")
    )


def parsed_files(files: DataFrame) -> DataFrame:
    """Named files with the body parsed once (``_rows``) and the screening reason."""
    named = named_files(files).withColumn("_rows", _rows(F.col("body")))
    return named.withColumn("reason", screen_reason(F.col("body"), F.col("_rows")))


def screen_files(files: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Every file with a parsable name, accepted or rejected with the first failing reason."""
    parsed = parsed_files(files) if parsed is None else parsed
    return parsed.select(
        "file_name", "coin", "snapshot_date",
        F.col("reason").isNull().alias("accepted"), "reason",
        F.when(_is_json(F.col("body")), F.coalesce(F.json_array_length("body"), F.lit(0))).otherwise(0)
        .cast("bigint").alias("candle_rows"),
    )


def accepted_files(files: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Files that pass screening, with coin, date, body and the parsed rows."""
    parsed = parsed_files(files) if parsed is None else parsed
    return parsed.filter(F.col("reason").isNull())


def parse_candles(accepted: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One candle row per element of each accepted body; bad values become NULL, rows stay.

    ``keep`` names columns of the file to repeat on its candles.
    """
    rows = F.col("_rows") if "_rows" in accepted.columns else _rows(F.col("body"))
    exploded = accepted.select("coin", "snapshot_date", *keep, F.posexplode(rows).alias("seq", "_row"))
    r = F.col("_row")
    return exploded.select(
        "coin", "snapshot_date", *keep, F.col("seq").cast("bigint").alias("seq"),
        to_whole_number(F.get(r, 0)).alias("timestamp_ms"),
        *[to_number(F.get(r, i + 1)).alias(p) for i, p in enumerate(PRICE_FIELDS)],
    )


def land_snapshots(files: DataFrame, path: str) -> str:
    """Land raw files laid out by fetch date and coin; a rerun replaces only its own dates."""
    named = named_files(files).select("file_name", "body", "size_bytes", "landed_at", "snapshot_date", "coin")
    return store.write_partitions(named.repartition("snapshot_date", "coin"), path, ["snapshot_date", "coin"], replace_depth=1)
