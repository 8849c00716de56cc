"""Raw CSV exports that arrive as whole files: read faithfully, unusable files and records set aside."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triageflow.functions.text import null_tokens, plain_path
from triageflow.session import cut_lineage, ship_package, use_all_cores

EXPORT_COLUMNS = ("image_id", "image_path", "diagnosis_1", "diagnosis", "patient_id", "age_approx", "sex",
                  "anatom_site_general", "attribution", "copyright_license")
# An export needs one column of each pair.
NEEDED = (("diagnosis_1", "diagnosis"), ("image_id", "image_path"))

# One value and what ends it: quoted (with doubled quotes, commas and line breaks inside) or plain.
_VALUE = re.compile(r'(?:"([^"]*+(?:""[^"]*+)*+)"([^,\n]*+)|(?!")([^,\n]*+))(,|\n|\Z)')
# Records that leave a task at once.
RECORDS_OUT = 10_000


class UnusableFile(ValueError):
    """A file that gives no rows; the message is the reason."""


def records(text: str) -> Iterator[list[str]]:
    """The records of a comma-separated text, blank lines left out; fails where it ends inside quotes."""
    at, values, blank = 0, [], True
    while found := _VALUE.match(text, at):
        quoted, rest, plain, end = found.groups()
        tail = rest if plain is None else plain
        if end == "\n":
            tail = tail.removesuffix("\r")
        values.append(tail if quoted is None else quoted.replace('""', '"') + tail)
        blank = blank and quoted is None and not tail.strip()
        if end != ",":
            if len(values) > 1 or not blank:
                yield values
            values, blank = [], True
        at = found.end()
        if not end:
            return
    raise UnusableFile("ends inside quotes")


def read_export(content: bytes | None) -> tuple[list[str], list[list[str]]]:
    """Column names and records of one file; fails with the reason if the file is unusable."""
    try:
        lines = list(records((content or b"").decode("utf-8-sig")))
    except UnicodeDecodeError:
        raise UnusableFile("not UTF-8") from None
    names = lines[0] if lines else []
    for pair in NEEDED:
        if not set(pair) & set(names):
            raise UnusableFile(f"lacks {pair[0]} and {pair[1]}")
    return names, lines[1:]


def read_export_files(files: DataFrame) -> DataFrame:
    """(path, record_no, problem, n_values, columns of an export) of every record of every file.

    ``record_no`` counts a file's records from 1. A record with more values than the file has columns
    has ``problem`` set and no values; an unusable file is one row without a number. Missing values
    are null; all others stay as they are.
    """
    ship_package(files.sparkSession)
    empty = (None,) * len(EXPORT_COLUMNS)

    def rows(path: str, content: bytes | None) -> Iterator[tuple]:
        try:
            names, found = read_export(content)
        except UnusableFile as problem:
            yield path, None, str(problem), None, *empty
            return
        places = [names.index(c) if c in names else len(names) for c in EXPORT_COLUMNS]
        for number, values in enumerate(found, 1):
            if len(values) > len(names):
                yield path, number, "too many values", len(values), *empty
            else:
                yield path, number, None, len(values), *[values[i] if i < len(values) else None for i in places]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = (row for pdf in batches for file in zip(pdf["path"], pdf["content"], strict=True) for row in rows(*file))
        while part := list(islice(found, RECORDS_OUT)):
            out = pd.DataFrame(part, columns=["path", "record_no", "problem", "n_values", *EXPORT_COLUMNS], dtype=object)
            yield out.astype({"record_no": "Int32", "n_values": "Int32"})

    read = use_all_cores(files.select("path", "content")).mapInPandas(
        run, "path string, record_no int, problem string, n_values int, " + ", ".join(f"{c} string" for c in EXPORT_COLUMNS))
    return read.select("path", "record_no", "problem", "n_values", *[null_tokens(F.col(c)).alias(c) for c in EXPORT_COLUMNS])


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Rows as ``read_export_files`` gives, of every CSV file below ``folder`` that isn't empty.

    A large file is read by several tasks, each with its own lines. Files that can't be cut at
    line ends, as a quoted value holds one, are read whole, and so are unusable ones, for their reason.
    """
    ship_package(spark)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, number = None, 0
        for pdf in batches:
            out = []
            for path, block, line in zip(pdf["path"], pdf["block"], pdf["line"], strict=True):
                if place != (path, block):
                    place, number = (path, block), 0
                    line = line.removeprefix("\ufeff") if line and not block else line
                try:
                    if line is None:
                        raise UnusableFile("not UTF-8")
                    for values in records(line + "\n"):
                        number += 1
                        out.append((path, block, number, values))
                except UnusableFile:
                    out.append((path, block, None, None))
            yield pd.DataFrame(out, columns=["path", "block", "number", "values"], dtype=object).astype({"block": "int64", "number": "Int32"})

    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder).select(
        plain_path(F.col("_metadata.file_path")).alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.when(F.is_valid_utf8("value"), F.col("value")).alias("line"))
    parsed = cut_lineage(lines.mapInPandas(parse, "path string, block long, number int, values array<string>"))

    blocks = parsed.groupBy("path", "block").agg(
        F.max("number").alias("n"), F.max(F.when(F.col("number") == 1, F.col("values"))).alias("first"), F.bool_or(F.col("number").isNull()).alias("open"))
    in_file = Window.partitionBy("path").orderBy("block")
    blocks = blocks.select(
        "path", "block", F.coalesce(F.sum("n").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.first("first", ignorenulls=True).over(in_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("names"),
        F.bool_or("open").over(Window.partitionBy("path")).alias("open"))
    needed = [F.arrays_overlap("names", F.array(*map(F.lit, pair))) for pair in NEEDED]
    blocks = cut_lineage(blocks.withColumn("whole", F.col("open") | ~F.coalesce(needed[0] & needed[1], F.lit(False))))

    rows = parsed.join(blocks.where("not whole"), ["path", "block"]).withColumn("record_no", (F.col("before") + F.col("number") - 1).cast("int"))
    too_many = F.size("values") > F.size("names")
    value = lambda c: F.when(~too_many & F.array_contains("names", c), F.get("values", F.array_position("names", c).cast("int") - 1))
    split = rows.where("record_no > 0").select("path", "record_no", F.when(too_many, "too many values").alias("problem"), F.size("values").alias("n_values"),
                                               *[null_tokens(value(c)).alias(c) for c in EXPORT_COLUMNS])
    whole = blocks.where("whole").select("path").distinct()
    if whole.isEmpty():
        return split
    contents = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    contents = contents.select(F.regexp_replace("path", "^([a-z0-9]+):/+", "$1:/").alias("path"), "content")
    return split.union(read_export_files(contents.join(whole, "path", "left_semi")))
