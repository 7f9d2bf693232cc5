"""Suggestions for missing listing values. These are for review only and are never applied."""

from pyspark.sql import DataFrame

from forecourt.functions.geo import distance_km, is_valid_coordinate
from forecourt.functions.sql import with_sql_columns, aliased_columns, struct
from forecourt.functions.text import normalize_key, words
from forecourt.scale.joins import skew_safe_join, broadcast_if_small
from forecourt.scale.ordered import ROW_NUMBER, with_window_measures
from forecourt.scale.quantiles import describe_by_group
from forecourt.scale.ranking import latest_per_key
from forecourt.sources.scratch import materialize

VIN_LENGTH = 17


def unresolved_make_prefixes(repaired: DataFrame, staged: DataFrame) -> DataFrame:
    """Rank the first words of models that still lack a make as candidates for the make list.

    `supplied_rows` counts how often sellers entered the same word as a make.
    """
    unresolved_counts = (
        repaired.filter("make IS NULL AND model_quality_status = 'accepted'")
        .filter("contains(trim(model), ' ')")
        .groupBy(
            *aliased_columns(first_word="upper(substring_index(trim(model), ' ', 1))")
        )
        .agg(*aliased_columns(unresolved_rows="count(*)"))
    )
    supplied_counts = staged.groupBy(
        *aliased_columns(first_word=normalize_key("make"))
    ).count()
    candidates = unresolved_counts.join(
        supplied_counts, "first_word", "left"
    ).selectExpr(
        "first_word",
        "unresolved_rows",
        "coalesce(count, 0) AS supplied_rows",
        "-unresolved_rows AS most_first",
    )
    ranked = with_window_measures(
        candidates, [], ["most_first", "first_word"], place=ROW_NUMBER
    )
    return ranked.drop("most_first")


def misspelled_make_suggestions(
    repaired: DataFrame, manufacturers: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest known make for each model without one by fuzzy-matching its first words.

    Edit distance is capped at both `max_distance` and a third of the make's length. An edit changes
    the length by at most one, so makes are joined only to prefixes of a compatible length.
    """
    makes = with_sql_columns(
        broadcast_if_small(manufacturers).selectExpr(
            "trim(manufacturer) AS suggested_make"
        ),
        name=f"array_join({words('lower(suggested_make)')}, ' ')",
        word_count=f"array_size({words('suggested_make')})",
    ).filter("word_count > 0")
    makes_by_length = with_sql_columns(
        with_sql_columns(
            makes, allowed=f"least({max_distance}, int(length(name) DIV 3))"
        ),
        size="explode(sequence(length(name) - allowed, length(name) + allowed))",
    )

    models = (
        repaired.filter("make IS NULL")
        .groupBy("model")
        .agg(*aliased_columns(listings="count(*)"))
    )
    prefixes = (
        models.withColumn("most_words", makes.selectExpr("max(word_count)").scalar())
        .selectExpr(
            "model",
            "listings",
            f"slice({words('lower(model)')}, 1, most_words) AS words",
        )
        .selectExpr("*", "posexplode(words) AS (position, word)")
        .selectExpr(
            "model",
            "listings",
            "position + 1 AS word_count",
            "array_join(slice(words, 1, position + 1), ' ') AS opening",
        )
    )
    candidates = with_sql_columns(
        with_sql_columns(prefixes, size="length(opening)").join(
            makes_by_length, ["word_count", "size"]
        ),
        distance=f"levenshtein(opening, name, {max_distance})",
    )
    return (
        candidates.filter("distance BETWEEN 0 AND allowed")
        .groupBy("model", "listings")
        .agg(
            *aliased_columns(
                best="min(struct(distance, -length(name), suggested_make))"
            )
        )
        .select("model", "best.suggested_make", "best.distance", "listings")
    )


def find_missing_vin_candidates(graded: DataFrame) -> DataFrame:
    """For listings without a VIN, count the VINs that match on year, mileage, make and model.

    A VIN is suggested only if it is the sole match. To avoid a pairwise join, listings and VINs are
    both grouped by their set of match keys (`look`). Each distinct listing set is counted once: the
    VINs of its most common key, plus the VIN groups that match only its other keys.
    """
    eligible = graded.filter(
        "listing_id IS NOT NULL AND make IS NOT NULL AND year IS NOT NULL"
        " AND model_quality_status = 'accepted' AND mileage_quality_status = 'accepted'"
    )
    match_key = f"struct(year, mileage, {normalize_key('make')} AS make, {normalize_key('model')} AS model)"
    keyed_listings = materialize(
        with_sql_columns(eligible, vin="nullif(trim(vin), '')")
        .selectExpr(
            f"{match_key} AS look",
            "vin",
            "if(vin IS NULL, listing_id, NULL) AS listing_id",
        )
        .distinct()
    )
    known_vins = keyed_listings.select("look", "vin").filter(
        f"length(vin) = {VIN_LENGTH} AND vin != repeat(left(vin, 1), {VIN_LENGTH})"
    )
    vin_counts = known_vins.groupBy("look").agg(
        *aliased_columns(vins="count(*)", any_vin="min(vin)")
    )
    listings_without_vin = materialize(
        skew_safe_join(
            keyed_listings.filter("vin IS NULL").drop("vin"), vin_counts, ["look"]
        )
    )

    listing_fingerprints = materialize(
        _fingerprint_attribute_sets(listings_without_vin, "listing_id")
    )
    representatives = listing_fingerprints.groupBy("looks").agg(
        *aliased_columns(listing_id="min(listing_id)")
    )
    lookup_keys = materialize(
        skew_safe_join(listings_without_vin, representatives, ["listing_id"])
    )
    most_common_keys = latest_per_key(
        lookup_keys, ["looks"], ["vins", "look", "any_vin"]
    )
    key_pairs = skew_safe_join(
        lookup_keys,
        most_common_keys.selectExpr("looks", "look AS main_look"),
        ["looks"],
    )

    vin_groups = (
        _fingerprint_attribute_sets(known_vins, "vin")
        .groupBy("looks")
        .agg(*aliased_columns(vin="min(vin)", n="count(*)"))
    )
    vin_groups_by_key = skew_safe_join(known_vins, vin_groups.drop("looks"), ["vin"])
    additional_counts = (
        key_pairs.filter("look != main_look")
        .join(vin_groups_by_key, "look")
        .selectExpr("looks", "main_look AS look", "vin", "n")
        .distinct()
        .join(vin_groups_by_key, ["look", "vin"], "left_anti")
        .groupBy("looks")
        .agg(*aliased_columns(further_vins="sum(n)"))
    )
    candidate_counts = with_sql_columns(
        most_common_keys.join(additional_counts, "looks", "left"),
        candidates="vins + coalesce(further_vins, 0)",
    )
    return skew_safe_join(listing_fingerprints, candidate_counts, ["looks"]).selectExpr(
        "listing_id", "candidates", "if(candidates = 1, any_vin, NULL) AS suggested_vin"
    )


def suggest_coordinates(vehicles: DataFrame, max_distance_km: float = 300) -> DataFrame:
    """Suggest a location for each vehicle whose coordinates are missing, invalid or (0, 0).

    A market's centre is the median of its valid coordinates. If swapping latitude and longitude
    puts the vehicle near it, the `basis` is 'swapped'; otherwise it falls back to 'market_centre'.
    """
    market_keys = ["state", "region"]
    has_valid_coords = (
        f"({is_valid_coordinate()} AND (latitude != 0 OR longitude != 0)) IS TRUE"
    )
    locations = materialize(
        vehicles.select("vin", "listing_id", *market_keys, "latitude", "longitude")
    )
    valid_locations = locations.filter(has_valid_coords).dropna(subset=market_keys)
    unpivoted = valid_locations.unpivot(
        market_keys, ["latitude", "longitude"], "axis", "at"
    )
    centres = (
        describe_by_group(unpivoted, [*market_keys, "axis"], "at", {"middle": 0.5})
        .groupBy(*market_keys)
        .agg(
            *aliased_columns(
                centre_lat="min_by(middle, axis)", centre_long="max_by(middle, axis)"
            )
        )
    )
    swapped_columns = ("longitude", "latitude")
    is_near = f"{distance_km(*swapped_columns, 'centre_lat', 'centre_long')} <= {max_distance_km}"
    invalid_locations = skew_safe_join(
        locations.filter(f"NOT {has_valid_coords}"), centres, market_keys
    )
    return with_sql_columns(
        invalid_locations,
        swapped=f"{is_valid_coordinate(*swapped_columns)} AND {is_near}",
    ).selectExpr(
        *locations.columns,
        "if(swapped, 'swapped', 'market_centre') AS basis",
        "if(swapped, longitude, centre_lat) AS suggested_latitude",
        "if(swapped, latitude, centre_long) AS suggested_longitude",
    )


def _fingerprint_attribute_sets(df: DataFrame, id_column: str) -> DataFrame:
    """Hash the match keys per `id_column` into a 128-bit fingerprint without collecting them."""
    hash_exprs = (f"bit_xor(xxhash64({seed}, look)) AS half_{seed}" for seed in (1, 2))
    return df.groupBy(id_column).agg(*aliased_columns(looks=struct(hash_exprs)))
