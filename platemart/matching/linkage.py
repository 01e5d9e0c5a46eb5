"""Record linkage between listings that miss the exact lookup and their most likely stored restaurant.

Name, address and url are first canonicalised to remove differences in punctuation, abbreviations, unit
numbers and tracking parameters. A link then requires two of the three to match, which avoids false matches
between two outlets of a chain or two neighbours in one building:

====================  ================================================  ===========================
Match type            Matches on                                        Handles
====================  ================================================  ===========================
``page``              the page, and the name up to two typos            moves, typos
``address``           the address, and the name up to two typos         changed urls, typos
``page_and_address``  the page and the address, regardless of name      renamings, missing names
``district``          the district, and a name that only one stored     moves with a changed url,
                      address has                                       typos in the address
====================  ================================================  ===========================

Members with the same blocking key are deduplicated to the latest one before the candidate join, so a listing
has only a few candidates however large its chain is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    array_union,
    coalesce,
    col,
    concat,
    count,
    desc,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    trim,
    when,
    xxhash64,
)

from platemart.functions.predicates import all_not_null
from platemart.functions.text import empty_to_null, normalised
from platemart.model import LISTINGS, RESTAURANT
from platemart.operators.anti_joins import not_exists
from platemart.operators.edit_distance import MAX_EDITS, find_close_pairs
from platemart.operators.joins import skew_join
from platemart.operators.keys import with_surrogate_ids
from platemart.operators.ranking import top_per_group
from platemart.operators.sizing import repartition_if_small, materialize_for_broadcast
from platemart.sources.data_folder import DataFolder
from platemart.sources.scratch import materialize, materialize_all

# Street address abbreviations and their expansions.
ADDRESS_ABBREVIATIONS = {
    "ave": "avenue",
    "blvd": "boulevard",
    "hwy": "highway",
    "ln": "lane",
    "mkt": "market",
    "qtr": "quarter",
    "rd": "road",
    "sq": "square",
    "st": "street",
}
_PUNCTUATION_PATTERN = r"[^\p{L}\p{M}\p{N}]++"
_ADDRESS_SEPARATOR_PATTERN = rf"{_PUNCTUATION_PATTERN}(?:(?:floor|shop|stall|suite|unit) [0-9]+[a-z]?{_PUNCTUATION_PATTERN})*+"
_NAME_SEPARATOR_PATTERN = rf"{_PUNCTUATION_PATTERN}(?:and )?"
_URL_STRIP_PATTERN = r"(?s)\Ahttps?://(?:www\.)?|/?[?#].*\z|/\z"
# Short names can differ by a letter without being typos, so require this many letters per edit.
_LETTERS_PER_TYPO = 4
# Each field's weight in the match score. The weights sum to 1.
_NAME_WEIGHT = 0.3
_ADDRESS_WEIGHT = 0.3
_PAGE_WEIGHT = 0.4
# Ordered from strongest to weakest.
_MATCH_TYPES = ["page_and_address", "page", "address", "district"]
_MATCH_COLUMNS = ("name", "address", "url")
_CANDIDATE_KEY_COLUMNS = ("anchor", "spelling")


def link_lookup_misses(listings: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return one row per distinct name, address and url that misses the exact restaurant lookup.

    Each row has its ``listings`` count and its best match: ``restaurant_id``, the member's ``matched_name``,
    ``matched_address`` and ``matched_url``, the match type in ``evidence``, and a ``score`` up to 1. The match
    columns are null for a restaurant that appears to be new.
    """
    listings = listings.select(*_MATCH_COLUMNS)
    unmatched = not_exists(
        listings,
        RESTAURANT.listing_key(),
        restaurants,
        RESTAURANT.member_key(),
        skewed=True,
    )
    miss_counts = unmatched.groupBy(*_MATCH_COLUMNS).agg(count("*").alias("listings"))
    canonical = _canonical_fields().alias("form")
    misses, members = materialize_all(
        with_surrogate_ids(miss_counts.select("*", canonical), "miss_id"),
        repartition_if_small(restaurants).select(
            RESTAURANT.id, *_MATCH_COLUMNS, canonical
        ),
    )

    candidates = materialize(_find_candidates(misses, members))
    matched_columns = [f"matched_{field}" for field in _MATCH_COLUMNS]
    enriched = skew_join(
        candidates,
        members.toDF(RESTAURANT.id, *matched_columns, "matched_form"),
        [RESTAURANT.id],
    )
    score = when(
        isnotnull(RESTAURANT.id), _match_score(col("form"), col("matched_form"))
    )
    scored = misses.join(enriched, "miss_id", "left").withColumn("score", score)
    best_matches = top_per_group(
        scored, ["miss_id"], [desc("score"), desc(RESTAURANT.id)], 1
    )
    match_type = get(lit(_MATCH_TYPES), "evidence").alias("evidence")
    return best_matches.select(
        *miss_counts.columns, RESTAURANT.id, *matched_columns, match_type, "score"
    )


def match_restaurants_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link listings that miss the exact lookup to stored restaurants, despite typos, moves and changed urls."""
    data = DataFolder(spark, data_dir)
    return link_lookup_misses(data.read(LISTINGS), data.read(RESTAURANT.table))


def _canonical_fields() -> Column:
    """Build a struct of the canonical ``name``, ``address``, ``district`` and ``page``. Empty values become null."""

    def normalise_address(text: Column) -> Column:
        words = regexp_replace(
            concat(lit(" "), lower(text), lit(" ")), _ADDRESS_SEPARATOR_PATTERN, " "
        )
        for abbreviation, expansion in ADDRESS_ABBREVIATIONS.items():
            words = replace(words, lit(f" {abbreviation} "), lit(f" {expansion} "))
        return trim(words)

    fields = {
        "name": regexp_replace(lower("name"), _NAME_SEPARATOR_PATTERN, ""),
        "address": normalise_address(col("address")),
        "district": normalise_address(substring_index("address", ",", -2)),
        "page": regexp_replace(normalised("url"), _URL_STRIP_PATTERN, ""),
    }
    return struct(
        *(empty_to_null(value).alias(field) for field, value in fields.items())
    )


def _find_candidates(misses: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``(miss_id, restaurant_id, evidence)`` for each candidate pair, keeping its strongest match type."""
    miss_keys = misses.select(
        "miss_id", inline(array(*_blocking_keys(), _district_blocking_key()))
    ).dropna()
    member_keys = materialize(_latest_member_per_blocking_key(members, miss_keys))
    candidates = skew_join(
        _expand_spelling_variants(miss_keys, member_keys),
        member_keys,
        _CANDIDATE_KEY_COLUMNS,
        key_source=miss_keys,
    )
    return candidates.groupBy("miss_id", RESTAURANT.id).agg(
        F.min("evidence").alias("evidence")
    )


def _blocking_key(match_type: str, fields: list[str], spelling: Column) -> Column:
    """Build a blocking key: the match type's rank, an ``anchor`` hash of the exact-match fields, and a ``spelling``."""
    parts = [col("form")[field] for field in fields]
    anchor = when(all_not_null(*parts), xxhash64(lit(match_type), *parts))
    rank = lit(_MATCH_TYPES.index(match_type))
    return struct(
        rank.alias("evidence"), anchor.alias("anchor"), spelling.alias("spelling")
    )


def _blocking_keys() -> list[Column]:
    return [
        _blocking_key("page_and_address", ["page", "address"], lit("")),
        _blocking_key("page", ["page"], col("form.name")),
        _blocking_key("address", ["address"], col("form.name")),
    ]


def _district_blocking_key() -> Column:
    return _blocking_key("district", ["district", "name"], lit(""))


def _latest_member_per_blocking_key(
    members: DataFrame, miss_keys: DataFrame
) -> DataFrame:
    """Return the latest ``restaurant_id`` per ``(anchor, spelling)``, for the anchors in ``miss_keys``."""
    latest_id = F.max(RESTAURANT.id).alias(RESTAURANT.id)
    address_hash = xxhash64("form.address")
    by_blocking_key = members.select(
        RESTAURANT.id, inline(array(*_blocking_keys()))
    ).dropna()
    by_unique_name = (
        members.filter(all_not_null("form.name", "form.address"))
        .groupBy("form.name")
        .agg(
            F.max(_district_blocking_key()["anchor"]).alias("anchor"),
            (F.min(address_hash) == F.max(address_hash)).alias("unique"),
            latest_id,
        )
        .filter(col("unique"))
        .select("anchor", lit("").alias("spelling"), RESTAURANT.id)
    )
    member_keys = by_blocking_key.drop("evidence").unionByName(by_unique_name)
    anchors = materialize_for_broadcast(miss_keys.select("anchor").distinct())
    return (
        skew_join(
            member_keys, anchors, ["anchor"], "left_semi", key_source=by_blocking_key
        )
        .groupBy(*_CANDIDATE_KEY_COLUMNS)
        .agg(latest_id)
    )


def _expand_spelling_variants(
    miss_keys: DataFrame, member_keys: DataFrame
) -> DataFrame:
    """Extend ``miss_keys`` with a row for every known spelling that shares an anchor and is one or two typos away."""
    spellings = (
        miss_keys.select(*_CANDIDATE_KEY_COLUMNS)
        .unionByName(member_keys.select(*_CANDIDATE_KEY_COLUMNS))
        .filter(col("spelling") != "")
    )
    min_length = least(length("text_a"), length("text_b"))
    typos = find_close_pairs(spellings, *_CANDIDATE_KEY_COLUMNS).filter(
        col("distance") * _LETTERS_PER_TYPO <= min_length
    )
    typos = materialize(typos.drop("distance"))
    symmetric_pairs = typos.toDF(*_CANDIDATE_KEY_COLUMNS, "corrected").unionByName(
        typos.toDF("anchor", "corrected", "spelling")
    )
    corrected = skew_join(
        miss_keys, symmetric_pairs, _CANDIDATE_KEY_COLUMNS
    ).withColumn("spelling", col("corrected"))
    return miss_keys.unionByName(corrected.drop("corrected"))


def _match_score(listing: Column, member: Column) -> Column:
    """Compute the weighted similarity of two canonical records. A field that is null in either contributes 0."""
    distance = levenshtein(listing["name"], member["name"], MAX_EDITS)
    name_score = when(
        distance >= 0,
        1 - distance / greatest(length(listing["name"]), length(member["name"])),
    )
    tokens = [split(record["address"], " ") for record in (listing, member)]
    address_score = array_size(array_intersect(*tokens)) / array_size(
        array_union(*tokens)
    )
    page_score = (listing["page"] == member["page"]).cast("int")
    weighted_scores = (
        name_score * _NAME_WEIGHT,
        address_score * _ADDRESS_WEIGHT,
        page_score * _PAGE_WEIGHT,
    )
    return F.round(sum(coalesce(score, lit(0.0)) for score in weighted_scores), 4)
