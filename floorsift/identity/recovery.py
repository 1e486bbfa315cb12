"""Recover missing UPRNs so that deduplication does not collapse the records that lack one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from floorsift.functions.text import (
    normalize_address,
    normalize_postcode,
    is_real_uprn,
    place,
)
from floorsift.operators.dedup import deduplicate_by_key
from floorsift.operators.joins import skew_join
from floorsift.operators.near_texts import fuzzy_match_texts
from floorsift.sources.tables import read_table
from floorsift.workspace import materialize

_SPELLING_KEY = ["block", "text"]
_WORD_WITH_DIGIT_PATTERN = r"(?<![^ ])[^ \d]*+\d[^ ]*+"


def recover_missing_uprns(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each record without a valid UPRN, return the most frequent UPRN at the same address."""
    records = read_table(spark, data_dir, "property_rows").select(
        "row_id", "uprn", place("address", "postcode").alias("place")
    )
    uprn_lookup = (
        records.filter(is_real_uprn("uprn"))
        .groupBy("place", "uprn")
        .agg(count("*").alias("rows"))
        .groupBy("place")
        .agg(
            F.min(struct(-col("rows"), "uprn"))["uprn"].alias("recovered_uprn"),
            F.max("rows").alias("support"),
            count("*").alias("candidate_count"),
        )
    )
    without_uprn = materialize(records.filter(~is_real_uprn("uprn")).drop("uprn"))
    matched = skew_join(
        without_uprn, uprn_lookup, ["place"], spread_by=["row_id"], how="left"
    )
    return matched.drop("place").fillna(0)


def match_misspelt_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a UPRN for records whose address is one or two edits from an address that has one.

    The blocking key is the postcode plus every word containing a digit, since "flat 1" is not a
    typo for "flat 7". Matching runs on distinct spellings; the records are joined back at the end.
    """
    numeric_tokens = array_join(
        regexp_extract_all("text", lit(_WORD_WITH_DIGIT_PATTERN), 0), " "
    )
    records = materialize(
        read_table(spark, data_dir, "property_rows")
        .withColumn("text", normalize_address("address"))
        .select(
            "row_id",
            when(is_real_uprn("uprn"), col("uprn")).alias("uprn"),
            concat(normalize_postcode("postcode"), lit(" "), numeric_tokens).alias(
                "block"
            ),
            "text",
        )
    ).filter(isnotnull("block"))
    with_uprn = records.filter(isnotnull("uprn"))
    without_uprn = records.filter(isnull("uprn"))
    spellings = materialize(
        records.groupBy(*_SPELLING_KEY).agg((count("uprn") > 0).alias("known"))
    )
    unknown = spellings.filter(~col("known"))
    known = spellings.filter("known")
    matches = materialize(
        fuzzy_match_texts(unknown.select(*_SPELLING_KEY), known.select(*_SPELLING_KEY))
    )
    # Identify each neighbour set by an order-independent 128-bit hash, without collecting the set.
    hash_parts = (
        bit_xor(xxhash64(lit(seed), "block", "known_text")) for seed in range(2)
    )
    by_distance = matches.groupBy(*_SPELLING_KEY, "edits").agg(
        concat_ws(":", *hash_parts).alias("set_id")
    )
    nearest = materialize(deduplicate_by_key(by_distance, _SPELLING_KEY, ["edits"]))
    candidate_uprns = _collect_neighbour_ids(nearest, matches, with_uprn)
    suggestions = skew_join(nearest, candidate_uprns, ["set_id"], spread_by=["text"])
    return skew_join(
        without_uprn, suggestions, _SPELLING_KEY, spread_by=["row_id"]
    ).select("row_id", "suggested_uprn", "edits", "candidate_count")


def _collect_neighbour_ids(
    nearest: DataFrame, matches: DataFrame, with_uprn: DataFrame
) -> DataFrame:
    """Aggregate candidate UPRNs once per distinct neighbour set, rather than per misspelling."""
    representatives = deduplicate_by_key(nearest, ["set_id"], ["text"])
    set_members = skew_join(
        matches, representatives, [*_SPELLING_KEY, "edits"], spread_by=["known_text"]
    )
    neighbours = set_members.select("set_id", "block", col("known_text").alias("text"))
    return (
        skew_join(
            with_uprn, materialize(neighbours), _SPELLING_KEY, spread_by=["row_id"]
        )
        .groupBy("set_id")
        .agg(
            F.min("uprn").alias("suggested_uprn"),
            count_distinct("uprn").alias("candidate_count"),
        )
    )
