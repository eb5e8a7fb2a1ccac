"""Box-score cleaning: repeated deliveries, blank text, clock minutes, absences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.clock import clock_to_minutes
from matchform.functions.text import blank_strings_to_null, nan_to_null

# Stored box-score columns, in stored order (fetched_at, the arrival instant, follows them).
BOX_SCORE_COLUMNS = [
    "date", "season", "status", "home_team_id", "home_team", "visitor_team_id", "visitor_team",
    "home_score", "visitor_score", "player_id", "player_first_name", "player_last_name", "team",
    "minutes", "fgm", "fga", "fg_pct", "fg3m", "fg3a", "fg3_pct", "ftm", "fta", "ft_pct",
    "oreb", "dreb", "reb", "ast", "stl", "blk", "turnover", "pf", "pts",
]

# A player plays at most one game per date, so these four columns identify a box-score line;
# de-duplicating on all four lets the later join on the same keys reuse the shuffle.
LINE_KEYS = ["player_id", "date", "home_team_id", "visitor_team_id"]


def first_of_copies(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each value of ``keys``.

    For wide rows that a join or window needs in the order of ``keys`` anyway: it copies no column into an
    aggregate, as dropping duplicates does, and sorts once for all.
    """
    copies = Window.partitionBy(*keys).orderBy(keys[-1])
    return rows.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def distinct_lines(box: DataFrame) -> DataFrame:
    """One row per (date, player_id): a line delivered more than once counts once."""
    return first_of_copies(box, LINE_KEYS)


def with_minutes(box: DataFrame, source: str = "minutes", target: str = "minutes") -> DataFrame:
    """Replace (or add) ``target`` with the numeric minutes parsed from clock text ``source``."""
    return box.withColumn(target, clock_to_minutes(F.col(source)))


def clock_minutes(box: DataFrame) -> DataFrame:
    """Every stored row (repeats included) with its clock text and its minutes."""
    return box.select(
        "date", "player_id", F.col("minutes").alias("minutes_text"),
        clock_to_minutes(F.col("minutes")).alias("minutes"),
    )


def clean_box_scores(box: DataFrame) -> DataFrame:
    """Stored box scores made usable: one row per line, blank text NULL, minutes numeric."""
    lines = distinct_lines(box)
    lines = blank_strings_to_null(lines, [c for c in _string_columns(lines) if c != "minutes"])
    return with_minutes(lines).select(*BOX_SCORE_COLUMNS)


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]


def season_mean_minutes(lines: DataFrame) -> DataFrame:
    """Games and mean minutes per (season, player), zero-minute games included.

    A plain grouped aggregate: partial sums are combined map-side, so a prolific
    player or a crowded season never lands whole on one task.
    """
    return lines.groupBy("season", "player_id").agg(
        F.count(F.lit(1)).alias("games"), F.avg("minutes").alias("mean_minutes")
    )


def flag_absences(lines: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Add ``season_mean_minutes`` and ``is_absent``.

    A zero-minute line is an absence when the player's mean minutes over the
    whole season (later games and zero games included) is strictly above
    ``threshold``; otherwise it was a coach's decision.
    """
    season = Window.partitionBy("player_id", "season")
    return lines.withColumn("season_mean_minutes", F.avg("minutes").over(season)).withColumn(
        "is_absent", (F.col("minutes") == 0) & (F.col("season_mean_minutes") > F.lit(threshold))
    )


def absence_hindsight(flagged: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Lines whose absence flag depends on games that came later.

    ``absent_by_then`` judges a line as :func:`flag_absences` does, but by the player's mean minutes
    over the season's earlier dates only (NULL before the first). Lines where the two differ remain.
    """
    day = F.datediff("date", F.lit("1970-01-01"))
    earlier = Window.partitionBy("player_id", "season").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    known = flagged.withColumn("earlier_mean_minutes", F.avg("minutes").over(earlier)).withColumn(
        "absent_by_then", F.coalesce((F.col("minutes") == 0) & (F.col("earlier_mean_minutes") > threshold), F.lit(False))
    )
    return known.where("is_absent <> absent_by_then").select(
        "date", "season", "player_id", "season_mean_minutes", "earlier_mean_minutes", "is_absent", "absent_by_then"
    )


def score_reconciliation(box: DataFrame) -> DataFrame:
    """Game sides whose players' points don't add up to the final score.

    A line belongs to the side whose name its ``team`` has, whatever white space surrounds either; a
    side without lines has 0 points. The final score is the largest on any line of the game; sides
    without one are left out. ``missing_points`` is negative if the players have too many. One
    grouped pass per game yields both sides.
    """

    def name(column: str):
        return F.regexp_replace(column, r"^\s+|\s+$", "")

    is_home = F.coalesce(name("team") == name("home_team"), F.lit(False))
    is_away = ~is_home & F.coalesce(name("team") == name("visitor_team"), F.lit(False))
    sums = []
    for side, mine, score in (("home", is_home, "home_score"), ("away", is_away, "visitor_score")):
        sums.append(
            F.struct(
                F.lit(side).alias("side"),
                F.count_if(mine).alias("players"),
                F.coalesce(F.sum(F.when(mine, F.col("pts"))), F.lit(0)).cast("long").alias("player_points"),
                F.max(score).alias("final_score"),
            )
        )
    games = distinct_lines(box).groupBy("date", "home_team_id", "visitor_team_id").agg(F.array(*sums).alias("sides"))
    return games.select("date", "home_team_id", "visitor_team_id", F.inline("sides")).where(
        "final_score IS NOT NULL AND player_points <> final_score"
    ).withColumn("missing_points", (F.col("final_score") - F.col("player_points")).cast("int"))


def absence_spells(flagged: DataFrame) -> DataFrame:
    """Each run of games a player missed in a row within a season, and the date of the return.

    Only games with a line of the player count. ``returned`` is NULL if the season has no later line.
    """
    season = Window.partitionBy("player_id", "season").orderBy("date")
    absent = F.coalesce("is_absent", F.lit(False))
    # absences with as many appearances before them belong to one spell
    lines = flagged.withColumns({"_played": F.count_if(~absent).over(season), "_next": F.lead("date").over(season)})
    return lines.where(absent).groupBy("player_id", "season", "_played").agg(
        F.min("date").alias("first_missed"),
        F.max("date").alias("last_missed"),
        F.count("*").alias("games_missed"),
        F.max_by("_next", "date").alias("returned"),
    ).drop("_played")


#: Numbers of a box-score line that a later delivery may correct.
CORRECTABLE = ["home_score", "visitor_score", *BOX_SCORE_COLUMNS[BOX_SCORE_COLUMNS.index("fgm"):]]


def settled_numbers(landed: DataFrame) -> DataFrame:
    """Per (date, player_id), each correctable number that all landed lines with a value agree on, else NULL."""
    known = landed.dropna(subset=["date", "player_id"]).select("date", "player_id", *[nan_to_null(F.col(c)).alias(c) for c in CORRECTABLE])
    return known.groupBy("date", "player_id").agg(
        *[F.when(F.min(c) == F.max(c), F.min(c)).alias(c) for c in CORRECTABLE]
    )


def corrections(box: DataFrame, settled: DataFrame) -> DataFrame:
    """One row per stored number that differs from its settled value. A missing number differs from any."""
    new = settled.withColumnsRenamed({c: f"_new_{c}" for c in CORRECTABLE})
    lines = box.select("date", "player_id", *CORRECTABLE).join(new, ["date", "player_id"])
    fields = [
        F.struct(
            F.lit(c).alias("field"),
            nan_to_null(F.col(c)).cast("double").alias("stored_value"),
            F.col(f"_new_{c}").cast("double").alias("landed_value"),
        )
        for c in CORRECTABLE
    ]
    differs = "landed_value IS NOT NULL AND NOT (stored_value <=> landed_value)"
    return lines.select("date", "player_id", F.inline(F.array(*fields))).where(differs).distinct()


def corrected(box: DataFrame, settled: DataFrame) -> DataFrame:
    """``box`` with every settled number in place of the stored one; all other values stay as they are."""
    new = settled.select("date", "player_id", F.struct(*CORRECTABLE).alias("_new"))
    lines = box.join(new, ["date", "player_id"], "left")
    return lines.withColumns({c: F.coalesce(F.col(f"_new.{c}"), F.col(c)) for c in CORRECTABLE}).select(*box.columns)
