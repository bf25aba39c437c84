"""Reading text members of a folder of zip archives in parallel.

Spark lists the archives; a task opens each of its archives once and streams the
lines of the members whose names match a glob, in chunks, so neither an archive
nor a member is ever held whole.

Rating records are ``user_id::item_id::rating::ts`` and are parsed with
the same rules as delivered rating lines; catalog records are
``item_id::title::genres``, where the title may itself contain ``::``.
"""

from __future__ import annotations

import fnmatch
import io
import sys
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.lines import PARSED_FIELDS, rating_fields, record_texts, reject_reason, strip_blanks
from plover.session import ship_by_value

LINES_SCHEMA = "archive string, member string, line_no long, line string"
CHUNK_CHARACTERS = 2_000_000


def _open(path: str):
    """A seekable file in a folder that tasks see, or in another store that Arrow reads, such as HDFS or S3."""
    from pyarrow.fs import FileSystem

    if path.startswith("file:"):
        return open("/" + path.removeprefix("file:").lstrip("/"), "rb")
    files, name = FileSystem.from_uri(path)
    return files.open_input_file(name)


def _member_lines(patterns: list[str]):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            with _open(path) as file, zipfile.ZipFile(file) as archive:
                for name in archive.namelist():
                    if not any(fnmatch.fnmatch(name, p) for p in patterns):
                        continue
                    with archive.open(name) as member:
                        text, start = io.TextIOWrapper(member, "utf-8", "replace", newline="\n"), 1
                        while part := text.read(CHUNK_CHARACTERS) + text.readline():
                            lines = pa.array(part.removesuffix("\n").split("\n"), pa.string())
                            end = start + len(lines)
                            columns = {"archive": pa.repeat(path, len(lines)), "member": pa.repeat(name, len(lines))}
                            yield pa.RecordBatch.from_pydict(columns | {"line_no": pa.array(range(start, end), pa.int64()), "line": lines})
                            start = end

    return extract


def member_lines(spark: SparkSession, folder: str, *member_globs: str, archive_glob: str = "*.zip") -> DataFrame:
    """(archive, member, line_no, line) for every line of every member that matches one of the globs."""
    ship_by_value(sys.modules[__name__])
    files = spark.read.format("binaryFile").option("pathGlobFilter", archive_glob).load(folder)
    return files.select("path").mapInArrow(_member_lines(list(member_globs)), LINES_SCHEMA)


CATALOG_RECORD = r"^([0-9]+)::(.*)::([^:]*)$"


def catalog_fields() -> dict[str, Column]:
    """Typed catalog fields of a line; reason 'fields' when the record does not match."""
    text = strip_blanks(F.col("line"))
    ok = text.rlike(CATALOG_RECORD)
    part = {name: F.when(ok, F.regexp_extract(text, CATALOG_RECORD, i)) for i, name in enumerate(("item_id", "title", "genres"), 1)}
    return part | {"item_id": part["item_id"].try_cast("bigint"), "reason": F.when(~ok, F.lit("fields"))}


def catalog_rows(lines: DataFrame) -> DataFrame:
    """(archive, member, line_no, item_id, title, genres, reason) per catalog line."""
    return lines.select("archive", "member", "line_no", *[c.alias(n) for n, c in catalog_fields().items()])


def scan_zip_archives(spark: SparkSession, folder: str, ratings_member: str = "*ratings.dat", catalog_member: str = "*movies.dat") -> DataFrame:
    """Typed rating and catalog rows from every archive in folder, tagged by kind, in one pass.

    Columns: kind ('rating' or 'catalog'), archive, member, line_no, user_id,
    item_id, rating, ts, title, genres, reason.
    """
    lines = member_lines(spark, folder, ratings_member, catalog_member)
    lines = lines.withColumn("is_rating", F.col("member").rlike(fnmatch.translate(ratings_member)))
    # One step after the other: in a single one, each column would split and convert the line anew.
    lines = lines.withColumn("texts", F.when(F.col("is_rating"), record_texts(F.col("line"))))
    lines = lines.withColumns(rating_fields(F.col("texts")))
    is_rating, catalog = F.col("is_rating"), catalog_fields()
    rating = {name: F.col(name) for name in PARSED_FIELDS}
    rating["reason"] = reject_reason(F.col("texts"), rating)

    def field(name: str) -> Column:
        if name not in catalog:
            return rating[name]
        return F.when(is_rating, rating.get(name)).otherwise(catalog[name]).alias(name)

    names = ["user_id", "item_id", "rating", "ts", "title", "genres", "reason"]
    kind = F.when(is_rating, "rating").otherwise("catalog").alias("kind")
    return lines.select(kind, "archive", "member", "line_no", *map(field, names))
