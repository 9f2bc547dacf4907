"""Favourite colours: ``user:colour`` records turned into per-colour user counts.

A record is used when its value holds ``:``; the first two fields are the user
and the colour.  The counting job keeps each user's latest choice of green,
blue or red and counts users per colour, so a user who changes leaves their old
colour (an emptied colour stays at 0).  The alternative job keeps every
upper-cased colour per user with no allow-list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.fields import field, has_two_fields
from keyflow.functions.text import fold_lower, fold_upper
from keyflow.operators.changelogs import regroup_count_changelog, table_changelog
from keyflow.operators.scans import carry_last
from keyflow.operators.segments import Segments
from keyflow.operators.tables import latest_by_key, regroup_count
from keyflow.plans.common import log_segments, output_dir
from keyflow.sources.logs import midpoint_cutoff, read_records, read_table, up_to
from keyflow.sources.sinks import write_keyed_log, write_table

# The colours a favourite may be.
ALLOWED_COLOURS = ("green", "blue", "red")

# The jobs of this module that take (spark, folder).
JOBS = (
    "favourite_colour_counts",
    "favourite_colour_changelog",
    "latest_colour_by_user",
    "latest_colour_changelog",
    "colour_input_rejects",
    "colour_choices_through_log",
    "colour_counts_as_of",
    "colour_moves",
)


def colour_records(spark: SparkSession, sf_dir: str, copies: bool = False) -> DataFrame:
    """``(seq, value)``, one row per colour record.

    ``copies=True`` keeps copies of a record (rows sharing ``seq``) and skips
    the shuffle that removes them, for results a copy cannot change: the
    latest choice per user and the set of colours ever chosen.
    """
    if copies:
        return read_table(spark, sf_dir, "colour_inputs", ["seq", "value"])
    return read_records(spark, sf_dir, "colour_inputs", ("seq", "value"))


def parsed_choices(records: DataFrame) -> DataFrame:
    """``(seq, user, colour)`` of records with a delimiter and two fields, both lower-cased."""
    used = records.where(F.col("value").contains(":") & has_two_fields("value"))
    return used.select("seq", fold_lower(field("value", 0)).alias("user"),
                       fold_lower(field("value", 1)).alias("colour"))


def valid_choices(records: DataFrame) -> DataFrame:
    """Parsed choices whose colour is on the allow-list."""
    return parsed_choices(records).where(F.col("colour").isin(*ALLOWED_COLOURS))


def upper_choices(records: DataFrame) -> DataFrame:
    """``(seq, user, colour)`` of the whole value upper-cased then split; every colour kept."""
    upper = records.where(F.col("value").contains(":")).select("seq", fold_upper("value").alias("v"))
    return (upper.where(has_two_fields("v"))
            .select("seq", field("v", 0).alias("user"), field("v", 1).alias("colour")))


def input_rejects(records: DataFrame) -> DataFrame:
    """Records that cannot be parsed: null value, or a delimiter without a second field."""
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(F.col("value").contains(":") & ~has_two_fields("value"), F.lit("missing_colour")))
    return records.select("seq", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


def counts_from_choices(choices: DataFrame) -> DataFrame:
    """Users per colour by each user's latest choice; colours ever chosen stay, at 0 when emptied.

    The set of colours ever chosen is bounded by the allow-list, so it is safe
    to broadcast.
    """
    latest = latest_by_key(choices, "user", ["colour"])
    return regroup_count(latest, "colour", ever=choices.select("colour"))


def colour_changelog(choices: DataFrame, segments: Segments | None = None) -> DataFrame:
    """``(seq, step, colour, count)``: old colour lowered (step 0), new colour raised (step 1)."""
    return regroup_count_changelog(choices, "user", "colour", "seq", segments)


def favourite_colour_counts(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Per-colour user counts of ``colour_inputs``; writes the count table and the rejects."""
    folder = output_dir(spark, "favourite_colour_counts", out)
    write_table(input_rejects(colour_records(spark, sf_dir)), f"{folder}/rejects")
    counts = counts_from_choices(valid_choices(colour_records(spark, sf_dir, copies=True)))
    return write_table(counts, f"{folder}/counts")


def favourite_colour_changelog(spark: SparkSession, sf_dir: str, segments: int | None = None) -> DataFrame:
    """Every colour count change caused by a valid choice, in arrival order."""
    records = colour_records(spark, sf_dir)
    return colour_changelog(valid_choices(records), log_segments(spark, sf_dir, ["colour_inputs"], segments))


def latest_colour_by_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each user's latest upper-cased colour (no allow-list)."""
    choices = upper_choices(colour_records(spark, sf_dir, copies=True))
    return latest_by_key(choices, "user", ["colour"]).select("user", "colour")


def latest_colour_changelog(spark: SparkSession, sf_dir: str, segments: int | None = None) -> DataFrame:
    """Every upsert of the user-to-colour table with the colour it replaced."""
    records = colour_records(spark, sf_dir)
    log = table_changelog(upper_choices(records), "user", "colour", "seq",
                          log_segments(spark, sf_dir, ["colour_inputs"], segments),
                          old="old_colour")
    return log.select("seq", "user", "colour", "old_colour")


def colour_input_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Colour records that pass the delimiter filter but cannot be parsed."""
    return input_rejects(colour_records(spark, sf_dir))


def colour_choices_through_log(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Valid choices written to an intermediate log keyed by user, read back as the latest-choice table."""
    folder = output_dir(spark, "colour_choices_log", out)
    log = write_keyed_log(valid_choices(colour_records(spark, sf_dir)), f"{folder}/choices", "user")
    return latest_by_key(log, "user", ["colour"]).select("user", "colour", "seq")


def colour_moves(spark: SparkSession, sf_dir: str, segments: int | None = None) -> DataFrame:
    """Per (from_colour, to_colour): how many valid choices moved a user from one colour to the next.

    Every valid choice of a user who already had a colour is a move from the
    previous colour (choosing the same colour again moves a user to itself).
    The previous colour per user is a segmented scan, so a busy user spreads.
    """
    records = colour_records(spark, sf_dir)
    prev = carry_last(valid_choices(records), ["user"], ["seq"], F.col("colour"), "from_colour", inclusive=False,
                      segments=log_segments(spark, sf_dir, ["colour_inputs"], segments))
    return (prev.where(F.col("from_colour").isNotNull())
            .groupBy("from_colour", F.col("colour").alias("to_colour")).agg(F.count(F.lit(1)).alias("moves")))


def colour_counts_as_of(spark: SparkSession, sf_dir: str, cutoff: int | None = None) -> DataFrame:
    """Users per colour as the counts stood at an arrival point (default: the log's midpoint)."""
    records = colour_records(spark, sf_dir, copies=True)
    if cutoff is None:
        cutoff = midpoint_cutoff(records)
    return counts_from_choices(valid_choices(up_to(records, cutoff)))


# ---- SQL stating each job's result (DuckDB dialect) over the raw tables, used to check the jobs ---------------

_VALID_CHOICES = """
WITH r AS (SELECT DISTINCT seq, value FROM colour_inputs),
c AS (SELECT seq, lower(split_part(value, ':', 1)) AS usr, lower(split_part(value, ':', 2)) AS colour
      FROM r WHERE value LIKE '%:%' AND regexp_matches(value, ':[^:]')),
v AS (SELECT * FROM c WHERE colour IN ('green', 'blue', 'red'))
"""

FAVOURITE_COLOUR_COUNTS_SQL = _VALID_CHOICES + """,
l AS (SELECT usr, colour FROM v QUALIFY row_number() OVER (PARTITION BY usr ORDER BY seq DESC) = 1)
SELECT e.colour, count(l.usr) AS count FROM (SELECT DISTINCT colour FROM v) e LEFT JOIN l ON e.colour = l.colour
GROUP BY e.colour
"""

COLOUR_COUNTS_AS_OF_SQL = FAVOURITE_COLOUR_COUNTS_SQL.replace(
    "WITH r AS (SELECT DISTINCT seq, value FROM colour_inputs)",
    "WITH r AS (SELECT DISTINCT seq, value FROM colour_inputs WHERE seq <= "
    "(SELECT min(seq) + (max(seq) - min(seq)) // 2 FROM colour_inputs))")

FAVOURITE_COLOUR_CHANGELOG_SQL = _VALID_CHOICES + """,
x AS (SELECT seq, usr, colour, lag(colour) OVER (PARTITION BY usr ORDER BY seq) AS old FROM v),
d AS (SELECT seq, 0 AS step, old AS colour, -1 AS delta FROM x WHERE old IS NOT NULL
      UNION ALL SELECT seq, 1 AS step, colour, 1 AS delta FROM x)
SELECT seq, CAST(step AS INTEGER) AS step, colour,
       CAST(sum(delta) OVER (PARTITION BY colour ORDER BY seq, step ROWS UNBOUNDED PRECEDING) AS BIGINT) AS count
FROM d
"""

_UPPER_CHOICES = """
WITH r AS (SELECT DISTINCT seq, upper(value) AS v FROM colour_inputs WHERE value LIKE '%:%'),
c AS (SELECT seq, split_part(v, ':', 1) AS usr, split_part(v, ':', 2) AS colour FROM r
      WHERE regexp_matches(v, ':[^:]'))
"""

LATEST_COLOUR_BY_USER_SQL = _UPPER_CHOICES + """
SELECT usr AS "user", colour FROM c QUALIFY row_number() OVER (PARTITION BY usr ORDER BY seq DESC) = 1
"""

LATEST_COLOUR_CHANGELOG_SQL = _UPPER_CHOICES + """
SELECT seq, usr AS "user", colour, lag(colour) OVER (PARTITION BY usr ORDER BY seq) AS old_colour FROM c
"""

COLOUR_INPUT_REJECTS_SQL = """
SELECT seq, value, CASE WHEN value IS NULL THEN 'null_value' ELSE 'missing_colour' END AS reason
FROM (SELECT DISTINCT seq, value FROM colour_inputs)
WHERE value IS NULL OR (value LIKE '%:%' AND NOT regexp_matches(value, ':[^:]'))
"""

COLOUR_CHOICES_THROUGH_LOG_SQL = _VALID_CHOICES + """
SELECT usr AS "user", colour, seq FROM v QUALIFY row_number() OVER (PARTITION BY usr ORDER BY seq DESC) = 1
"""

COLOUR_MOVES_SQL = _VALID_CHOICES + """,
x AS (SELECT colour, lag(colour) OVER (PARTITION BY usr ORDER BY seq) AS old FROM v)
SELECT old AS from_colour, colour AS to_colour, count(*) AS moves FROM x WHERE old IS NOT NULL GROUP BY 1, 2
"""
