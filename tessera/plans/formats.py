"""Delimited-text layouts of the project's data, written with Spark's writers and read back
with declared schemas, plus the line parsers the original jobs used.

Every job writes under a fresh folder (given, or under the shared checkpoint folder) and returns
what it read back, so the result shows exactly what a reader of those files gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import strip_non_ascii
from tessera.session import scratch_path
from tessera.sources import tables
from tessera.sources.text import (
    join_fields,
    parse_positional,
    read_delimited,
    read_header_csv,
    read_lines,
    with_line_position,
    write_delimited,
    write_lines,
    write_table,
)

RATINGS_TAB_SCHEMA = "user_id bigint, item_id bigint, rating int, ts bigint"
RATINGS_COLONS_SCHEMA = "user_id bigint, item_id bigint, rating double, ts bigint"
TITLES_SCHEMA = "item_id bigint, title string"
NAMES_SCHEMA = "node_id bigint, name string"


def _base(spark: SparkSession, output_path: str | None, label: str) -> str:
    return output_path or scratch_path(spark, label)


# ---------------------------------------------------------------- ratings, tab and '::'

def write_ratings_text(ratings: DataFrame, path: str, sep: str) -> None:
    """``user sep item sep rating sep ts`` lines in seq order; nulls are empty fields."""
    write_delimited(ratings.orderBy("seq").select("user_id", "item_id", "rating", "ts"), path, sep=sep)


def ratings_text_roundtrip(spark: SparkSession, ratings: DataFrame, base_path: str) -> DataFrame:
    """Writes the ratings as tab- and '::'-separated text, reads both back with declared schemas,
    and pairs the lines by position."""
    tab_path, colon_path = f"{base_path}/tab", f"{base_path}/colons"
    write_ratings_text(ratings, tab_path, "\t")
    write_ratings_text(ratings, colon_path, "::")
    tab = with_line_position(read_delimited(spark, tab_path, RATINGS_TAB_SCHEMA, "\t"))
    colons = with_line_position(read_delimited(spark, colon_path, RATINGS_COLONS_SCHEMA, "::")).select(
        "pos", F.col("rating").alias("rating_d")
    )
    return tab.join(colons, "pos").select("user_id", "item_id", "rating", "rating_d", "ts")


def ratings_text_roundtrip_job(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    return ratings_text_roundtrip(spark, tables.ratings(spark, tables_dir), _base(spark, output_path, "ratings-text"))


RATINGS_TEXT_ROUNDTRIP_SQL = """
SELECT user_id, item_id, rating, CAST(rating AS DOUBLE) AS rating_d, ts FROM ratings
"""


# ---------------------------------------------------------------- catalogue, pipe-separated Latin-1

def write_catalogue_latin1(movies: DataFrame, path: str) -> None:
    """``item|title|release|video release|url|genres`` lines in ISO-8859-1; characters outside it
    are written as '?', genres are joined by commas."""
    rows = movies.select(
        "item_id", "title", "release_date", "video_release_date", "url",
        F.concat_ws(",", "genres").alias("genres"),
    )
    write_delimited(rows, path, sep="|", encoding="ISO-8859-1")


def read_titles_latin1(spark: SparkSession, path: str) -> DataFrame:
    """Only the id and title of pipe-separated ISO-8859-1 catalogue lines."""
    return read_delimited(spark, path, TITLES_SCHEMA, "|", encoding="ISO-8859-1")


def titles_latin1_roundtrip_job(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    path = _base(spark, output_path, "catalogue-latin1")
    write_catalogue_latin1(tables.movies(spark, tables_dir), path)
    return read_titles_latin1(spark, path)


def ascii_titles(movies: DataFrame) -> DataFrame:
    """Titles with every character above U+007F deleted, nothing else changed."""
    return movies.select("item_id", strip_non_ascii(F.col("title")).alias("title"))


ASCII_TITLES_SQL = r"""
SELECT item_id, regexp_replace(title, '[^\x00-\x7F]', '', 'g') AS title FROM movies
"""


def ascii_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ascii_titles(tables.movies(spark, tables_dir))


# ---------------------------------------------------------------- node names, space-separated

def name_lines(names: DataFrame) -> DataFrame:
    """``id "name"`` lines; inner quotes doubled, a null name as an empty field."""
    quoted = F.concat(F.lit('"'), F.regexp_replace("name", '"', '""'), F.lit('"'))
    return names.select(F.concat_ws(" ", F.col("node_id").cast("string"), F.coalesce(quoted, F.lit(""))).alias("value"))


def read_space_names(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, NAMES_SCHEMA, " ", null="\x00")


def names_space_roundtrip_job(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    path = _base(spark, output_path, "node-names")
    write_lines(name_lines(tables.node_names(spark, tables_dir)), path)
    return read_space_names(spark, path)


NAMES_SQL = "SELECT node_id, name FROM node_names"


# ---------------------------------------------------------------- roster with a header

def members_header_csv_job(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Writes the roster as comma-separated text under an ``id,name,age,friends`` header and reads
    it back with header names and inferred types, returned with the roster's column types."""
    path = _base(spark, output_path, "roster-csv")
    write_delimited(tables.members(spark, tables_dir).select("id", "name", "age", "friends"), path, sep=",", header=True)
    back = read_header_csv(spark, path)
    return back.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("name").cast("string").alias("name"),
        F.col("age").cast("int").alias("age"),
        F.col("friends").cast("int").alias("friends"),
    )


MEMBERS_SQL = "SELECT id, CASE WHEN name = '' THEN NULL ELSE name END AS name, age, friends FROM members"


# ---------------------------------------------------------------- roster without a header

# Field positions of a header-less roster line: id, name, age, friends.
ROSTER_FIELDS = {0: ("id", "bigint"), 1: ("name", "string"), 2: ("age", "int"), 3: ("friends", "int")}


def read_roster_lines(spark: SparkSession, path: str) -> DataFrame:
    """Header-less ``id,name,age,friends`` lines parsed by position (names must hold no comma);
    a field that does not parse becomes null."""
    return parse_positional(read_lines(spark, path), ROSTER_FIELDS).select("id", "name", "age", "friends")


# ---------------------------------------------------------------- readings, positional

READING_COLUMNS = ["station_id", "obs_date", "element", "value", "m_flag", "q_flag", "s_flag", "obs_time"]


def reading_lines(readings: DataFrame) -> DataFrame:
    """Comma-joined reading lines with nulls as empty fields and no quoting."""
    return readings.select(join_fields([F.col(c) for c in READING_COLUMNS], ",").alias("value"))


# Positions of the fields the reading parsers take: station, entry type and value in tenths.
READING_FIELDS = {0: ("station_id", "string"), 2: ("entry_type", "string"), 3: ("tenths_c", "double")}


def readings_positional_parse_job(
    spark: SparkSession, tables_dir: str, output_path: str | None = None, reject_path: str | None = None
) -> DataFrame:
    """Writes the readings as comma lines, parses them back by position, and writes the lines whose
    value field does not parse to ``reject_path``."""
    path = _base(spark, output_path, "reading-lines")
    write_lines(reading_lines(tables.station_readings(spark, tables_dir)), path)
    parsed = parse_positional(read_lines(spark, path), READING_FIELDS)
    write_table(parsed.where(~F.col("ok")).select(F.col("value").alias("line")), _base(spark, reject_path, "reading-rejects"))
    return parsed.where(F.col("ok")).select("station_id", "entry_type", "tenths_c")


READINGS_POSITIONAL_PARSE_SQL = """
SELECT station_id, element AS entry_type, CAST(value AS DOUBLE) AS tenths_c FROM station_readings WHERE value IS NOT NULL
"""
