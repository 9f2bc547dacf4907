"""Streaming forms of the jobs, with durable state and exactly-once outputs.

The ``*_query`` builders take a streaming DataFrame of log records (a table
followed where it lies, see ``follow_table``, or a topic read from its start), a
checkpoint folder and an output folder, and return the ``DataStreamWriter`` to
start with any trigger.  State lives in Spark's state store under the
checkpoint, and every output is exactly-once: rows that are never revised go
through Spark's file sink, updates of a table through ``ChangelogSink``.

Where a result depends on the order of arrival, each micro-batch must hold
later records than the one before, as the batches of a topic do for each key.
The ``(spark, folder)`` jobs of such results deliver a stored log slice by slice
(``LogReplay``), stopping and restarting from the checkpoint after each.  The
others follow the stored log itself.

Copies of a record (rows sharing ``seq``) are dropped with a streaming
deduplication keyed on ``seq``.  No watermark is set: late records must still
count, so that state lives as long as the query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from keyflow.functions.instants import epoch_floor, millis_to_iso
from keyflow.functions.render import enriched_text
from keyflow.operators.records import distinct_records, drop_redelivered
from keyflow.plans import balances, colours, words
from keyflow.plans.common import output_dir
from keyflow.sources.logs import LOG_COLUMNS, follow_table, read_table
from keyflow.sources.replay import LogReplay, aligned
from keyflow.streaming.keyed import ENRICHED, GroupChanges, LiveProfiles, RunningTotals, durable_state, with_state
from keyflow.streaming.sinks import ChangelogSink, current_rows, read_changelog

# The streaming jobs of this module that take (spark, folder).
JOBS = (
    "word_count_stream",
    "word_count_changelog_stream",
    "account_balance_stream",
    "account_balance_changelog_stream",
    "overdraft_alerts_stream",
    "transaction_count_by_name_stream",
    "drop_redelivered_transactions_stream",
    "favourite_colour_counts_stream",
    "favourite_colour_changelog_stream",
    "colour_choices_through_log_stream",
    "latest_colour_by_user_stream",
    "latest_profiles_stream",
    "enrich_purchases_stream",
    "enrich_purchases_refreshing_table",
    "hold_purchases_until_known_stream",
    "shopping_sessions_stream",
)

RECORD = "seq long, key string, value string"


def run_to_end(writer: DataStreamWriter, *, sliced: bool = False) -> None:
    """Run a query until it has processed everything available.

    Each partition of a query's state is stored anew with every micro-batch,
    which takes as long as thousands of rows.  A log that comes in slices has
    small batches, so its state gets two partitions for each core at most.
    """
    spark = writer._spark  # the active session may be a copy that an earlier query made for foreachBatch
    with durable_state(spark, 2 * spark.sparkContext.defaultParallelism if sliced else None):
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()


def _by_slice(replays: list[LogReplay], legs: list[Callable[[], DataStreamWriter]]) -> None:
    """Feed every log slice by slice, restarting the queries from their checkpoints after each."""
    for i in range(replays[0].slices):
        for replay in replays:
            replay.append(i, i + 1)
        for build in legs:
            run_to_end(build(), sliced=True)


def _update_sink(df: DataFrame, checkpoint: str, path: str) -> DataStreamWriter:
    return (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(ChangelogSink(path)))


def _append_files(df: DataFrame, checkpoint: str, path: str, *by: str) -> DataStreamWriter:
    writer = df.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint).option("path", path)
    return writer.partitionBy(*by) if by else writer


# ---- words ------------------------------------------------------------------------------------

def word_count_query(lines: DataFrame, checkpoint: str, out: str) -> DataStreamWriter:
    """Word counts of a stream of ``(seq, value)`` lines, published as a changelog under ``out``."""
    return _update_sink(words.count_words(distinct_records(lines)), checkpoint, out)


def word_count_changelog_query(lines: DataFrame, checkpoint: str, out: str) -> DataStreamWriter:
    """One ``(seq, pos, word, count)`` row per token, in files under ``out``."""
    said = words.tokens(distinct_records(lines)).select("seq", "pos", "word", F.lit(1).cast("long").alias("one"))
    counted = RunningTotals(["seq", "pos"], {"count": ("sum", "one")}, ["seq", "pos", "word", "count"])
    return _append_files(with_state(said, "word", counted, "seq long, pos int, word string, count long"), checkpoint, out)


def word_count_stream(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Word counts of ``text_lines`` kept current as a stream; published as a changelog."""
    work = output_dir(spark, "word_count_stream", out)
    run_to_end(word_count_query(follow_table(spark, sf_dir, "text_lines", "seq long, value string"), f"{work}/checkpoint", f"{work}/changelog"))
    return current_rows(read_changelog(spark, f"{work}/changelog"), "word", ["count"])


def _replay(spark: SparkSession, sf_dir: str, name: str, work: str, slices: int | None) -> LogReplay:
    return LogReplay(read_table(spark, sf_dir, name, ["seq", "key", "value"]), f"{work}/source", slices)


def word_count_changelog_stream(spark: SparkSession, sf_dir: str, slices: int | None = None,
                                out: str | None = None) -> DataFrame:
    """One running count per token of ``text_lines``, emitted as a stream."""
    work = output_dir(spark, "word_count_changelog_stream", out)
    replay = _replay(spark, sf_dir, "text_lines", work, slices)
    _by_slice([replay], [lambda: word_count_changelog_query(replay.stream(spark), f"{work}/checkpoint", f"{work}/rows")])
    return spark.read.parquet(f"{work}/rows")


# ---- transactions -----------------------------------------------------------------------------

PARSED = "seq long, key string, amount long, time_ms long, value string, reason string, usable boolean"


def parsed_transactions_query(txns: DataFrame, checkpoint: str, out: str) -> DataStreamWriter:
    """Parse a stream of ``(seq, key, value)`` transactions once, into files under ``out``.

    Rows with ``usable = false`` are rejects, with their raw value and the reason.
    """
    parsed = balances.parse_transactions(distinct_records(txns))
    value = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    return _append_files(parsed.select("seq", "key", "amount", "time_ms", value, "reason", F.col("reason").isNull().alias("usable")),
                         checkpoint, out, "usable")


def balance_query(parsed: DataFrame, checkpoint: str, out: str) -> DataStreamWriter:
    """Account balances of a stream of parsed transactions, as a changelog."""
    agg = (parsed.where("usable").groupBy("key").agg(F.count(F.lit(1)).alias("count"), F.sum("amount").alias("balance"),
                                                     F.max("time_ms").alias("time_ms"))
           .select("key", "count", "balance", millis_to_iso(epoch_floor("time_ms")).alias("time")))
    return _update_sink(agg, checkpoint, out)


def _after_each(txns: DataFrame, totals: dict[str, tuple[str, str]]) -> DataFrame:
    """Valid transactions of a stream with their account's totals right after each."""
    valid = (balances.parse_transactions(distinct_records(txns)).where(F.col("reason").isNull())
             .select("seq", "key", "amount", "time_ms", F.lit(1).cast("long").alias("one")))
    columns = ["seq", "key", "amount", *totals]
    return with_state(valid, "key", RunningTotals(["seq"], totals, columns),
                      "seq long, key string, amount long, " + ", ".join(f"`{name}` long" for name in totals))


def balance_changelog_query(txns: DataFrame, checkpoint: str, out: str) -> DataStreamWriter:
    """One balance row per valid transaction, in files under ``out``."""
    run = _after_each(txns, {"count": ("sum", "one"), "balance": ("sum", "amount"), "max_ms": ("max", "time_ms")})
    return _append_files(run.select("key", "seq", "count", "balance", millis_to_iso(epoch_floor("max_ms")).alias("time")), checkpoint, out)


def overdraft_query(txns: DataFrame, checkpoint: str, out: str) -> DataStreamWriter:
    """One ``(seq, key, amount, balance)`` alert each time a balance falls below zero, in files under ``out``."""
    fell = (F.col("balance") < 0) & (F.col("balance") - F.col("amount") >= 0)
    return _append_files(_after_each(txns, {"balance": ("sum", "amount")}).where(fell), checkpoint, out)


def name_count_query(records: DataFrame, checkpoint: str, out: str) -> DataStreamWriter:
    """Per-name counts of a stream of unkeyed ``(seq, value)`` transactions, as a changelog."""
    named = balances.names_of(distinct_records(records))
    return _update_sink(named.groupBy("name").agg(F.count(F.lit(1)).alias("count")), checkpoint, out)


def account_balance_stream(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Balances of ``bank_txns`` kept current as a stream.

    One query parses the log, once, and sets rejects aside; a second follows
    what the first has written.
    """
    work = output_dir(spark, "account_balance_stream", out)
    run_to_end(parsed_transactions_query(follow_table(spark, sf_dir, "bank_txns", RECORD), f"{work}/checkpoint-parsed", f"{work}/parsed"))
    parsed = spark.readStream.schema(PARSED).parquet(f"{work}/parsed")
    run_to_end(balance_query(parsed, f"{work}/checkpoint", f"{work}/changelog"))
    return current_rows(read_changelog(spark, f"{work}/changelog"), "key", ["count", "balance", "time"])


def account_balance_changelog_stream(spark: SparkSession, sf_dir: str, slices: int | None = None,
                                     out: str | None = None) -> DataFrame:
    """One balance row per valid transaction of ``bank_txns``, emitted as a stream."""
    work = output_dir(spark, "account_balance_changelog_stream", out)
    replay = _replay(spark, sf_dir, "bank_txns", work, slices)
    _by_slice([replay], [lambda: balance_changelog_query(replay.stream(spark), f"{work}/checkpoint", f"{work}/rows")])
    return spark.read.parquet(f"{work}/rows")


def overdraft_alerts_stream(spark: SparkSession, sf_dir: str, slices: int | None = None,
                            out: str | None = None) -> DataFrame:
    """An alert for each transaction of ``bank_txns`` that takes its account from zero or more to below zero."""
    work = output_dir(spark, "overdraft_alerts_stream", out)
    replay = _replay(spark, sf_dir, "bank_txns", work, slices)
    _by_slice([replay], [lambda: overdraft_query(replay.stream(spark), f"{work}/checkpoint", f"{work}/rows")])
    return spark.read.parquet(f"{work}/rows")


def transaction_count_by_name_stream(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Per-name counts of ``unkeyed_txns`` kept current as a stream."""
    work = output_dir(spark, "transaction_count_by_name_stream", out)
    run_to_end(name_count_query(follow_table(spark, sf_dir, "unkeyed_txns", "seq long, value string"), f"{work}/checkpoint", f"{work}/changelog"))
    return current_rows(read_changelog(spark, f"{work}/changelog"), "name", ["count"])


def drop_redelivered_transactions_stream(spark: SparkSession, sf_dir: str, slices: int | None = None,
                                         out: str | None = None) -> DataFrame:
    """``bank_txns`` without producer retries, as a stream that forgets sends after a while."""
    work = output_dir(spark, "drop_redelivered_transactions_stream", out)
    replay = LogReplay(read_table(spark, sf_dir, "bank_txns", LOG_COLUMNS), f"{work}/source", slices)
    _by_slice([replay], [lambda: _append_files(drop_redelivered(replay.stream(spark)), f"{work}/checkpoint", f"{work}/rows")])
    return spark.read.parquet(f"{work}/rows")


# ---- colours ----------------------------------------------------------------------------------

CHOICE = "seq long, user string, colour string"
CHANGE = "seq long, step int, colour string, delta long"


def choices_log_query(records: DataFrame, checkpoint: str, out: str, buckets: int = 16) -> DataStreamWriter:
    """Append each valid choice of a stream of ``(seq, value)`` records to a log, laid out by user in ``buckets`` folders."""
    choices = colours.valid_choices(distinct_records(records)).select("seq", "user", "colour")
    return _append_files(choices.withColumn("bucket", F.pmod(F.xxhash64("user"), F.lit(buckets)).cast("int")), checkpoint, out, "bucket")


def choices_log(spark: SparkSession, path: str) -> DataFrame:
    """The log of choices as a stream, from its start."""
    return spark.readStream.schema(f"{CHOICE}, bucket int").parquet(path).drop("bucket")


def colour_count_query(choices: DataFrame, checkpoint: str, out: str) -> DataStreamWriter:
    """Users per colour of a stream of choices, as a changelog; counts may fall to 0."""
    changes = with_state(choices, "user", GroupChanges("colour"), CHANGE)
    return _update_sink(changes.groupBy("colour").agg(F.sum("delta").alias("count")), checkpoint, out)


def colour_changes_query(records: DataFrame, checkpoint: str, out: str) -> DataStreamWriter:
    """Append the count changes that each valid choice of a stream of records causes to a log."""
    choices = colours.valid_choices(distinct_records(records)).select("seq", "user", "colour")
    return _append_files(with_state(choices, "user", GroupChanges("colour"), CHANGE), checkpoint, out)


def colour_changelog_query(changes: DataFrame, checkpoint: str, out: str) -> DataStreamWriter:
    """``(seq, step, colour, count)`` for each change of a colour's count, in files under ``out``."""
    counted = RunningTotals(["seq", "step"], {"count": ("sum", "delta")}, ["seq", "step", "colour", "count"])
    return _append_files(with_state(changes, "colour", counted, "seq long, step int, colour string, count long"), checkpoint, out)


def latest_choice_query(choices: DataFrame, checkpoint: str, out: str) -> DataStreamWriter:
    """Each user's latest choice of a stream of choices, as a changelog."""
    table = (choices.groupBy("user").agg(F.max(F.struct("seq", "colour")).alias("l"))
             .select("user", F.col("l.colour").alias("colour"), F.col("l.seq").alias("seq")))
    return _update_sink(table, checkpoint, out)


def favourite_colour_counts_stream(spark: SparkSession, sf_dir: str, slices: int | None = None,
                                   out: str | None = None) -> DataFrame:
    """Per-colour user counts of ``colour_inputs`` kept current as a stream; counts can fall to 0."""
    work = output_dir(spark, "favourite_colour_counts_stream", out)
    replay = _replay(spark, sf_dir, "colour_inputs", work, slices)
    _by_slice([replay], [lambda: choices_log_query(replay.stream(spark), f"{work}/checkpoint-choices", f"{work}/choices"),
                         lambda: colour_count_query(choices_log(spark, f"{work}/choices"), f"{work}/checkpoint", f"{work}/changelog")])
    return current_rows(read_changelog(spark, f"{work}/changelog"), "colour", ["count"])


def favourite_colour_changelog_stream(spark: SparkSession, sf_dir: str, slices: int | None = None,
                                      out: str | None = None) -> DataFrame:
    """Every colour count change of ``colour_inputs`` (falls included), emitted as a stream."""
    work = output_dir(spark, "favourite_colour_changelog_stream", out)
    replay = _replay(spark, sf_dir, "colour_inputs", work, slices)
    changes = lambda: spark.readStream.schema(CHANGE).parquet(f"{work}/changes")
    _by_slice([replay], [lambda: colour_changes_query(replay.stream(spark), f"{work}/checkpoint-changes", f"{work}/changes"),
                         lambda: colour_changelog_query(changes(), f"{work}/checkpoint", f"{work}/rows")])
    return spark.read.parquet(f"{work}/rows")


def colour_choices_through_log_stream(spark: SparkSession, sf_dir: str, slices: int | None = None,
                                      out: str | None = None) -> DataFrame:
    """Each user's latest valid choice, by two streams with a log between them.

    The first goes on while the second rests, which then catches up.
    """
    work = output_dir(spark, "colour_choices_through_log_stream", out)
    replay = _replay(spark, sf_dir, "colour_inputs", work, slices)
    for i in range(replay.slices):
        replay.append(i, i + 1)
        run_to_end(choices_log_query(replay.stream(spark), f"{work}/checkpoint-choices", f"{work}/choices"), sliced=True)
        if i % 2 or i + 1 == replay.slices:
            run_to_end(latest_choice_query(choices_log(spark, f"{work}/choices"), f"{work}/checkpoint", f"{work}/changelog"), sliced=True)
    return current_rows(read_changelog(spark, f"{work}/changelog"), "user", ["colour", "seq"])


def latest_colour_query(records: DataFrame, checkpoint: str, out: str) -> DataStreamWriter:
    """Each user's latest upper-cased colour, as a changelog."""
    return latest_choice_query(colours.upper_choices(records), checkpoint, out)  # a copy can't change a latest value


def latest_colour_by_user_stream(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Each user's latest upper-cased colour kept current as a stream."""
    work = output_dir(spark, "latest_colour_by_user_stream", out)
    run_to_end(latest_colour_query(follow_table(spark, sf_dir, "colour_inputs", "seq long, value string"), f"{work}/checkpoint", f"{work}/changelog"))
    return current_rows(read_changelog(spark, f"{work}/changelog"), "user", ["colour"])


# ---- profiles and purchases -------------------------------------------------------------------

def latest_profiles_query(updates: DataFrame, checkpoint: str, out: str) -> DataStreamWriter:
    """The current user table as a changelog; deletes are published as null values."""
    live = updates.where(F.col("key").isNotNull())  # a copy can't change a latest value
    table = (live.groupBy("key").agg(F.max(F.struct("seq", "value")).alias("l"))
             .select("key", F.col("l.value").alias("value"), F.col("l.seq").alias("seq")))
    return _update_sink(table, checkpoint, out)


def latest_profiles_stream(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """The current user table kept as a stream; deletes are published as null values."""
    work = output_dir(spark, "latest_profiles_stream", out)
    run_to_end(latest_profiles_query(follow_table(spark, sf_dir, "user_profiles", RECORD), f"{work}/checkpoint", f"{work}/changelog"))
    rows = current_rows(read_changelog(spark, f"{work}/changelog"), "key", ["value", "seq"])
    return rows.where(F.col("value").isNotNull())


def _usable(purchases: DataFrame) -> DataFrame:
    return distinct_records(purchases).where(F.col("key").isNotNull() & F.col("value").isNotNull())


def _merged(updates: DataFrame, purchases: DataFrame) -> DataFrame:
    """Profile records (kind 0) and purchases (kind 1) as one stream."""
    profiles = distinct_records(updates).where(F.col("key").isNotNull())
    return profiles.select("key", "seq", F.lit(0).alias("kind"), "value").union(_usable(purchases).select("key", "seq", F.lit(1).alias("kind"), "value"))


def enrichment_query(updates: DataFrame, purchases: DataFrame, checkpoint: str, out: str) -> DataStreamWriter:
    """Purchases matched with the profile version applied before them: ``(output, seq, key, value)`` in files under ``out``.

    Both streams hold ``(seq, key, value)`` records.  Matches are written to
    ``output=inner`` and all purchases to ``output=left``, in one write.
    """
    known = F.col("profile_seq").isNotNull()
    text = lambda left: enriched_text(F.col("purchase"), F.col("profile"), known, left)
    outputs = F.array(F.when(known, F.struct(F.lit("inner").alias("output"), text(False).alias("value"))),
                      F.struct(F.lit("left").alias("output"), text(True).alias("value")))
    matched = with_state(_merged(updates, purchases), "key", LiveProfiles(), ENRICHED)
    return _append_files(matched.select("seq", "key", F.explode(F.array_compact(outputs)).alias("o")).select("o.output", "seq", "key", "o.value"),
                         checkpoint, out, "output")


def waiting_purchases_query(updates: DataFrame, purchases: DataFrame, checkpoint: str, out: str) -> DataStreamWriter:
    """Purchases matched with their user's live profile or else the next one, in files under ``out``."""
    return _append_files(with_state(_merged(updates, purchases), "key", LiveProfiles(wait=True), ENRICHED), checkpoint, out)


def _replayed_together(spark: SparkSession, sf_dir: str, work: str, slices: int | None) -> tuple[LogReplay, LogReplay]:
    """Profile records and purchases, cut at the same places."""
    logs = [read_table(spark, sf_dir, n, ["seq", "key", "value"]) for n in ("user_profiles", "user_purchases")]
    cut = aligned(logs, slices)
    return LogReplay(logs[0], f"{work}/profiles", slices, cut), LogReplay(logs[1], f"{work}/purchases", slices, cut)


def enrich_purchases_stream(spark: SparkSession, sf_dir: str, slices: int | None = None,
                            out: str | None = None) -> DataFrame:
    """Purchases matched with the profile version applied before them; inner and left outputs from one read."""
    work = output_dir(spark, "enrich_purchases_stream", out)
    profiles, purchases = _replayed_together(spark, sf_dir, work, slices)
    _by_slice([profiles, purchases], [lambda: enrichment_query(profiles.stream(spark), purchases.stream(spark), f"{work}/checkpoint", f"{work}/outputs")])
    return spark.read.parquet(f"{work}/outputs").select("output", "seq", "key", "value")


def hold_purchases_until_known_stream(spark: SparkSession, sf_dir: str, slices: int | None = None,
                                      out: str | None = None) -> DataFrame:
    """Purchases with their user's profile; those of unknown users are held until a profile arrives."""
    work = output_dir(spark, "hold_purchases_until_known_stream", out)
    profiles, purchases = _replayed_together(spark, sf_dir, work, slices)
    _by_slice([profiles, purchases], [lambda: waiting_purchases_query(profiles.stream(spark), purchases.stream(spark), f"{work}/checkpoint", f"{work}/rows")])
    return spark.read.parquet(f"{work}/rows")


class RefreshingLookup:
    """``foreachBatch`` writer joining purchases to a user table that another query publishes, as it is by then."""

    def __init__(self, table: str, out: ChangelogSink):
        self.table = table
        self.out = out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        try:
            users = current_rows(read_changelog(batch.sparkSession, self.table), "key", ["value"])
        except AnalysisException:  # nothing is published yet
            users = batch.sparkSession.createDataFrame([], "key string, value string")
        self.out(batch.join(users.withColumnRenamed("value", "profile"), "key", "left").select("seq", "key", "purchase", "profile"), batch_id)


def refreshing_lookup_query(purchases: DataFrame, table: str, checkpoint: str, out: str) -> DataStreamWriter:
    """Join each micro-batch of purchases to the user table published under ``table``."""
    used = _usable(purchases).select("seq", "key", F.col("value").alias("purchase"))
    return (used.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(RefreshingLookup(table, ChangelogSink(out))))


def enrich_purchases_refreshing_table(spark: SparkSession, sf_dir: str, slices: int | None = None,
                                      out: str | None = None) -> DataFrame:
    """Purchases enriched against a profile table that a separate query keeps current.

    One query publishes the user table from ``user_profiles``; another follows
    ``user_purchases`` and joins each micro-batch to the table as published by
    then.  A purchase sees the table as refreshed up to its slice.
    """
    work = output_dir(spark, "enrich_refreshing", out)
    profiles, purchases = _replayed_together(spark, sf_dir, work, slices)
    _by_slice([profiles, purchases], [
        lambda: latest_profiles_query(profiles.stream(spark), f"{work}/checkpoint-table", f"{work}/table"),
        lambda: refreshing_lookup_query(purchases.stream(spark), f"{work}/table", f"{work}/checkpoint-enrich", f"{work}/enriched")])
    return read_changelog(spark, f"{work}/enriched").select("seq", "key", "purchase", "profile")


def sessions_query(purchases: DataFrame, checkpoint: str, out: str, *, pause: str = "30 minutes", late: str = "3 days 1 millisecond") -> DataStreamWriter:
    """``(key, started, ended, purchases)`` of each shopping session of a stream of ``(seq, ts, key, value)``, once it is complete.

    A purchase more than ``pause`` after the buyer's one before starts a new
    session.  A session is published, and its state dropped, when no purchase
    that is up to ``late`` behind the newest can join it; later ones are left
    out.  Copies of a record are remembered for as long.
    """
    used = purchases.where("key is not null and value is not null").withWatermark("ts", late).dropDuplicatesWithinWatermark(["seq"])
    sessions = used.groupBy("key", F.session_window("ts", pause)).agg(
        F.min("ts").alias("started"), F.max("ts").alias("ended"), F.count(F.lit(1)).alias("purchases"))
    return _append_files(sessions.select("key", "started", "ended", "purchases"), checkpoint, out)


def shopping_sessions_stream(spark: SparkSession, sf_dir: str, slices: int | None = None, out: str | None = None) -> DataFrame:
    """Each buyer's shopping sessions in ``user_purchases``, published once they are complete."""
    work = output_dir(spark, "shopping_sessions_stream", out)
    replay = LogReplay(read_table(spark, sf_dir, "user_purchases", ["seq", "ts", "key", "value"]), f"{work}/source", slices)
    _by_slice([replay], [lambda: sessions_query(replay.stream(spark), f"{work}/checkpoint", f"{work}/rows")])
    return spark.read.parquet(f"{work}/rows")
