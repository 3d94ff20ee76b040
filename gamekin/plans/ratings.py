"""Refresh rating counts from stored review service responses.

Responses contain cumulative totals, so the latest valid one is authoritative, ordered by ``fetched_at`` and then
``response_id``. Results are unaffected by arrival order and duplicate deliveries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekin.functions.ratings import positive_share
from gamekin.functions.responses import COUNT_FIELDS, response_status, summary_counts
from gamekin.operators.joins import skew_aware_join
from gamekin.operators.ordering import fill_from_adjacent_rows, with_range_slices
from gamekin.operators.ranking import latest_per_group
from gamekin.operators.stacking import union_all
from gamekin.sources.workspace import checkpoint, create_local_table

STATUSES = ("ok", "no_reviews", "malformed", "not_fetched")
_RATING_TOTAL_FIELDS = {
    "positive_ratings": "total_positive",
    "negative_ratings": "total_negative",
}


def classify_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into a ``status`` and, if ``'ok'``, its three counts. Malformed bodies never raise."""
    # Filters are not pushed down through a generator, so each body is parsed once regardless of the downstream query.
    counts = F.inline(F.array(summary_counts(F.col("body"))))
    parsed = responses.select("response_id", "appid", "fetched_at", counts)
    status = response_status(*map(F.col, COUNT_FIELDS))
    valid_counts = (
        F.when(status == "ok", F.col(name)).alias(name) for name in COUNT_FIELDS
    )
    return parsed.select(
        "response_id", "appid", "fetched_at", status.alias("status"), *valid_counts
    )


def summarize_fetch_activity(classified: DataFrame) -> DataFrame:
    """Aggregate responses into one row per fetched game. Also supports streaming input.

    ``last`` is the latest response, ``last_ok`` the latest with status ``'ok'`` and ``last_answer`` the latest that is
    not malformed. ``last_malformed_at`` is the time of the latest malformed response.
    """
    status = F.col("status")
    order_cols = ("fetched_at", "response_id")
    return classified.groupBy("appid").agg(
        F.max(F.struct(*order_cols, "status")).alias("last"),
        F.max(
            F.when(
                status == "ok", F.struct(*order_cols, *_RATING_TOTAL_FIELDS.values())
            )
        ).alias("last_ok"),
        F.max(F.when(status != "malformed", F.struct(*order_cols))).alias(
            "last_answer"
        ),
        F.max(F.when(status == "malformed", F.col("fetched_at"))).alias(
            "last_malformed_at"
        ),
    )


def refresh_ratings(
    games: DataFrame, activity: DataFrame, how: str = "left"
) -> DataFrame:
    """Update each game's rating counts from its latest valid response. An inner join keeps only fetched games."""
    updated_counts = {
        name: F.coalesce(f"last_ok.{total}", name)
        for name, total in _RATING_TOTAL_FIELDS.items()
    }
    return (
        games.join(activity.select("appid", "last_ok"), "appid", how)
        .withColumns(updated_counts)
        .select(*games.columns)
    )


def skipped_games(games: DataFrame, activity: DataFrame) -> DataFrame:
    """Return the catalog games whose latest response is malformed, with that response's ``fetched_at``."""
    return _filter_failing_games(games, activity).select("appid", "last.fetched_at")


def refresh_report(games: DataFrame, classified: DataFrame) -> DataFrame:
    """Count catalog games by latest status and their distinct responses by status, for each of ``STATUSES``."""
    per_status = (
        classified.select("appid", "status", "fetched_at", "response_id")
        .distinct()
        .groupBy("appid", "status")
        .agg(
            F.count("*").alias("responses"),
            F.max(F.struct("fetched_at", "response_id")).alias("stamp"),
        )
    )
    per_game = per_status.groupBy("appid").agg(
        F.max_by("status", "stamp").alias("latest"),
        F.collect_list(F.struct("status", "responses")).alias("statuses"),
    )
    game_statuses = (
        games.select("appid")
        .join(per_game, "appid", "left")
        .select("latest", F.inline_outer("statuses"))
    )
    status_counts = game_statuses.groupBy(
        F.coalesce("status", F.lit("not_fetched")).alias("status")
    ).agg(
        F.count_if(F.col("status").eqNullSafe(F.col("latest"))).alias("game_count"),
        F.sum("responses").alias("responses"),
    )
    return (
        create_local_table(games.sparkSession, zip(STATUSES), "status string")
        .join(status_counts, "status", "left")
        .fillna(0)
    )


def refetch_queue(games: DataFrame, classified: DataFrame) -> DataFrame:
    """Return unfetched and currently failing games, with the count and start time of their consecutive failures."""
    responses = checkpoint(classified)
    activity = checkpoint(summarize_fetch_activity(responses))
    failing_games = _filter_failing_games(games, activity).select(
        "appid", "last_answer", "last_ok"
    )
    failures = (
        responses.filter(F.col("status") == "malformed")
        .select("appid", "fetched_at", "response_id")
        .distinct()
    )
    in_streak = F.col("last_answer").isNull() | (
        F.struct("fetched_at", "response_id") > F.col("last_answer")
    )
    streaks = (
        skew_aware_join(failures, failing_games, "appid")
        .filter(in_streak)
        .groupBy("appid")
    )
    retries = streaks.agg(
        F.lit("malformed").alias("reason"),
        F.count("*").alias("failures"),
        F.min("fetched_at").alias("failing_since"),
        F.max("last_ok.fetched_at").alias("last_ok_at"),
    )
    unfetched = games.join(activity, "appid", "left_anti")
    return union_all(
        [
            retries,
            unfetched.selectExpr("appid", "'not_fetched' AS reason", "0L AS failures"),
        ]
    )


def rating_history(games: DataFrame, classified: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each game's counts. ``valid_to`` is exclusive, and null for the current row."""
    snapshots = with_range_slices(
        _valid_rating_snapshots(classified, games), ["appid", "fetched_at"]
    )
    with_previous = fill_from_adjacent_rows(
        snapshots, "appid", ["fetched_at"], F.struct(*_RATING_TOTAL_FIELDS), "previous"
    )
    changes = checkpoint(
        with_previous.filter(
            ~F.struct(*_RATING_TOTAL_FIELDS).eqNullSafe(F.col("previous"))
        ).drop("previous")
    )
    periods = fill_from_adjacent_rows(
        changes, "appid", ["fetched_at"], F.col("fetched_at"), "valid_to", backward=True
    )
    return periods.select(
        "appid",
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
        *_RATING_TOTAL_FIELDS,
    )


def ratings_as_of(
    requests: DataFrame, games: DataFrame, classified: DataFrame
) -> DataFrame:
    """Return point-in-time counts for each ``(query_no, requested_at, appid)``, falling back to the catalog counts.

    The as-of join unions requests and snapshots into one timeline per game and forward-fills the counts, which avoids
    joining each request to every snapshot of its game.
    """
    requests = requests.select("query_no", "requested_at", "appid")
    requested_games = checkpoint(
        games.select("appid", *_RATING_TOTAL_FIELDS).join(
            requests.select("appid").distinct(), "appid"
        )
    )
    snapshots = _valid_rating_snapshots(classified, requested_games).select(
        "appid",
        F.col("fetched_at").alias("time"),
        F.struct("fetched_at", *_RATING_TOTAL_FIELDS).alias("reading"),
    )
    request_events = skew_aware_join(
        requests, requested_games, "appid"
    ).withColumnRenamed("requested_at", "time")
    # Snapshots have a null query_no, so they sort before requests with the same timestamp.
    order_cols = ["time", "query_no"]
    timeline = with_range_slices(
        snapshots.unionByName(request_events, allowMissingColumns=True),
        ["appid", *order_cols],
    )
    filled_requests = fill_from_adjacent_rows(
        timeline, "appid", order_cols, F.col("reading"), "known"
    ).filter(F.col("query_no").isNotNull())
    counts = (
        F.coalesce(f"known.{name}", name).alias(name) for name in _RATING_TOTAL_FIELDS
    )
    result = filled_requests.select(
        "query_no",
        F.col("time").alias("requested_at"),
        "appid",
        "known.fetched_at",
        *counts,
    )
    return result.withColumn("rating_percentage", positive_share())


def _filter_failing_games(games: DataFrame, activity: DataFrame) -> DataFrame:
    return activity.filter(F.col("last.status") == "malformed").join(
        games, "appid", "left_semi"
    )


def _valid_rating_snapshots(classified: DataFrame, games: DataFrame) -> DataFrame:
    """Return valid rating counts for the given games, deduplicated to one row per game and ``fetched_at``."""
    totals = (F.col(total).alias(name) for name, total in _RATING_TOTAL_FIELDS.items())
    valid_responses = classified.filter(F.col("status") == "ok").select(
        "appid", "fetched_at", "response_id", *totals
    )
    matched = skew_aware_join(
        checkpoint(valid_responses), games.select("appid"), "appid"
    )
    return latest_per_group(matched, ["appid", "fetched_at"], ["response_id"]).drop(
        "response_id"
    )
