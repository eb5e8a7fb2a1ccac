"""Where games were played, and how far teams travelled between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.geo import add_geodesic_miles
from matchform.session import broadcast_if_small


def apply_aliases(df: DataFrame, column: str, aliases: DataFrame) -> DataFrame:
    """Replace whole-value city aliases in ``column``; other values pass through.

    The alias table is a small fixed lookup, broadcast when its size allows.
    """
    lookup = broadcast_if_small(aliases.select(F.col("alias").alias("_alias"), F.col("city").alias("_alias_city")))
    joined = df.join(lookup, df[column] == lookup["_alias"], "left")
    return joined.withColumn(column, F.coalesce(F.col("_alias_city"), F.col(column))).drop("_alias", "_alias_city")


def game_cities(games: DataFrame, aliases: DataFrame) -> DataFrame:
    """(id, game_city): each snapshot game's home city after alias replacement."""
    cities = games.select("id", F.col("home_team_city").alias("game_city"))
    return apply_aliases(cities, "game_city", aliases)


def add_game_venue(team_game: DataFrame, games: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``game_city``: from the games snapshot, imputed where the snapshot has no city.

    A home row without a city takes its team's first known home city (by season,
    date, game id); an away row without one then takes the home row's city.
    """
    cities = game_cities(games, aliases).withColumnRenamed("id", "_gid")
    tg = team_game.join(cities, team_game["game_id"] == cities["_gid"], "left").drop("_gid")
    home_rows = tg.where(F.col("is_home_game") & F.col("game_city").isNotNull())
    home_city = home_rows.groupBy("team_id").agg(
        F.min_by("game_city", F.struct("season", "date", "game_id")).alias("_home_city")
    )
    tg = tg.join(home_city, "team_id", "left").withColumn(
        "game_city",
        F.when(F.col("is_home_game") & F.col("game_city").isNull(), F.col("_home_city")).otherwise(
            F.col("game_city")
        ),
    )
    game = Window.partitionBy("game_id")
    home_of_game = F.max(F.when(F.col("is_home_game"), F.col("game_city"))).over(game)
    return tg.withColumn(
        "game_city",
        F.when(~F.col("is_home_game") & F.col("game_city").isNull(), home_of_game).otherwise(F.col("game_city")),
    ).drop("_home_city")


def city_distances(coords: DataFrame) -> DataFrame:
    """Every pair of distinct known cities (city_a < city_b) with ellipsoidal miles.

    ``miles_rounded`` rounds half to even.
    """
    a = coords.select(F.col("city").alias("city_a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"))
    b = coords.select(F.col("city").alias("city_b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"))
    pairs = a.join(b, F.col("city_a") < F.col("city_b"))
    pairs = add_geodesic_miles(pairs, "lat_a", "lon_a", "lat_b", "lon_b", "miles")
    return pairs.select(
        "city_a", "city_b", "miles", F.bround(F.col("miles"), 0).cast("int").alias("miles_rounded")
    )


def add_trip_miles(df: DataFrame, start: str, end: str, coords: DataFrame) -> DataFrame:
    """Add ``miles`` between the cities in two columns; NULL if either is unknown or has no coordinates.

    Only trips that were made are measured. The coordinate table is broadcast when its size allows.
    """
    columns = df.columns
    for column, suffix in ((start, "1"), (end, "2")):
        place = coords.select(F.col("city").alias(column), F.col("lat").alias(f"_lat{suffix}"), F.col("lon").alias(f"_lon{suffix}"))
        df = df.join(broadcast_if_small(place), column, "left")
    return add_geodesic_miles(df, "_lat1", "_lon1", "_lat2", "_lon2", "miles").select(*columns, "miles")


def add_travel_distance(venues: DataFrame, coords: DataFrame) -> DataFrame:
    """Add ``travel_distance``: rounded miles from the previous game's city within (team, season).

    0 when both cities are equal; NULL on the first game of a season or when
    either city is unknown or lacks coordinates.
    """
    w = Window.partitionBy("team_id", "season").orderBy("date", "game_id")
    with_prev = venues.withColumn("_prev_city", F.lag("game_city").over(w))
    measured = add_trip_miles(with_prev, "_prev_city", "game_city", coords)
    return measured.withColumn("travel_distance", F.bround("miles", 0).cast("int")).drop("_prev_city", "miles")


def schedule_strain(games: DataFrame, aliases: DataFrame, coords: DataFrame) -> DataFrame:
    """Per team and season: games, games on the day after another, miles between listed cities, unknown trips.

    Played and scheduled games count, each for both of its teams. Two equal cities are 0 miles apart,
    with or without coordinates; any other trip with an unknown end adds no miles and counts as unknown.
    """
    cities = apply_aliases(games.withColumnRenamed("home_team_city", "city"), "city", aliases)
    sides = cities.select(
        "season", "date", "id", "city", F.explode(F.array("home_team_id", "visitor_team_id")).alias("team_id")
    )
    team = Window.partitionBy("season", "team_id").orderBy("date", "id")
    trips = sides.withColumns({"_from": F.lag("city").over(team), "_before": F.lag("date").over(team)})
    measured = add_trip_miles(trips, "_from", "city", coords)
    moved = F.col("_before").isNotNull() & ~F.coalesce(F.col("_from") == F.col("city"), F.lit(False))
    return measured.groupBy("season", "team_id").agg(
        F.count("*").alias("games"),
        F.count_if(F.datediff("date", "_before") == 1).alias("back_to_backs"),
        F.coalesce(F.sum(F.when(moved, F.col("miles"))), F.lit(0.0)).alias("miles"),
        F.count_if(moved & F.col("miles").isNull()).alias("unknown_trips"),
    )


def unmapped_venues(games: DataFrame, aliases: DataFrame, coords: DataFrame) -> DataFrame:
    """Game cities (after aliasing) without coordinates, with the number of games at each."""
    cities = game_cities(games, aliases).where(F.col("game_city").isNotNull())
    missing = cities.join(broadcast_if_small(coords.select(F.col("city").alias("game_city"))), "game_city", "left_anti")
    return missing.groupBy(F.col("game_city").alias("city")).agg(F.count(F.lit(1)).alias("games"))
