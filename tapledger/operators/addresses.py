"""Resolve free-text invoice addresses to buildings in the national register."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    array_min,
    col,
    concat_ws,
    count,
    create_map,
    desc,
    explode,
    get,
    lit,
    lpad,
    size,
    transform,
    when,
    zeroifnull,
)

from tapledger.functions.address_text import (
    format_house_number,
    parcel,
    search_text,
    words,
)
from tapledger.functions.text import null_to_empty, trim_text
from tapledger.operators.ranking import first_per_key
from tapledger.operators.scaling import prepare_lookup, materialize, union_by_name
from tapledger.sources.address_search import AddressSearchClient

# Sort keys for selecting the latest search per address.
SEARCH_ORDER_COLUMNS = ["searched_ts", "search_id"]

_CITY_KEY = ["sd_nm", "sgg_nm"]
_ROAD_KEY = ["rd_nm", "road_no"]
_LOT_KEY = ["bjd_nm", "jibeon"]


def build_search_queue(invoice_lines: DataFrame) -> DataFrame:
    """Return the distinct supplier and buyer addresses (``src_adrs``) with their search text."""
    addresses = invoice_lines.select(
        explode(array(trim_text("sup_addr"), trim_text("byr_addr"))).alias("src_adrs")
    )
    return (
        addresses.filter(col("src_adrs") != "")
        .distinct()
        .withColumn("search_text", search_text("src_adrs"))
    )


def get_latest_searches(searches: DataFrame) -> DataFrame:
    """Return the latest search for each address."""
    return first_per_key(
        searches, ["src_adrs"], [desc(name) for name in SEARCH_ORDER_COLUMNS]
    )


def _with_trimmed_address(searches: DataFrame) -> DataFrame:
    return searches.withColumn("src_adrs", trim_text("src_adrs")).filter(
        col("src_adrs") != ""
    )


def _query_search_service(queries: DataFrame, client: AddressSearchClient) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [client.hits(text) for text in batch["search_text"].to_pylist()]
            yield batch.append_column("hits", pa.array(hits, pa.list_(pa.string())))

    partitioned = queries.repartition(client.connections, "search_text")
    # Materialize eagerly so that downstream actions do not call the service again.
    return materialize(
        partitioned.mapInArrow(search_batches, "search_text string, hits array<string>")
    )


def look_up_addresses(
    queue: DataFrame, search_log: DataFrame, client: AddressSearchClient | None
) -> DataFrame:
    """Look up building numbers (``hits``) in the external service for each address from :func:`build_search_queue`.

    The service is slow, so addresses in ``search_log`` reuse their latest non-null result (``status``
    'logged') and each remaining search text is queried once ('searched' or 'failed'). Without a client,
    the remaining addresses stay 'pending'.
    """
    cache = get_latest_searches(
        _with_trimmed_address(search_log).filter(col("hits").isNotNull())
    ).select("src_adrs", "hits")
    cached = queue.join(cache, "src_adrs").withColumn("status", lit("logged"))
    uncached = queue.join(cache, "src_adrs", "anti")
    if client is None:
        return union_by_name(cached, uncached.withColumn("status", lit("pending")))
    searched = uncached.join(
        prepare_lookup(
            _query_search_service(uncached.select("search_text").distinct(), client)
        ),
        "search_text",
    )
    return union_by_name(
        cached,
        searched.withColumn(
            "status", when(col("hits").isNull(), "failed").otherwise("searched")
        ),
    )


def get_resolved_searches(searches: DataFrame) -> DataFrame:
    """Return the searches whose hits all belong to one parcel, using the first hit as the building."""
    cleaned = _with_trimmed_address(searches).withColumn(
        "hits", F.filter("hits", lambda hit: hit != "")
    )
    first_hit = get("hits", 0)
    return cleaned.filter(
        parcel(array_min("hits")) == parcel(array_max("hits"))
    ).select(
        "src_adrs",
        first_hit.alias("bd_mng_no"),
        parcel(first_hit).alias("pnu"),
        size("hits").alias("hit_cnt"),
        "search_id",
        "searched_ts",
    )


def address_dictionary(searches: DataFrame) -> DataFrame:
    """Map each address to a building using its latest resolved search. Later failed searches are ignored."""
    return get_latest_searches(get_resolved_searches(searches))


def get_latest_buildings(buildings: DataFrame) -> DataFrame:
    """Return the latest register record for each building, with formatted lot number, road number and full address."""
    latest = first_per_key(
        buildings, ["bd_mng_no"], [desc("updt_time"), desc("idx")]
    ).select(
        "bd_mng_no",
        parcel("bd_mng_no").alias("pnu"),
        "sd_nm",
        null_to_empty("sgg_nm").alias("sgg_nm"),
        "bjd_nm",
        format_house_number("jibn_ma_no", "jibn_sb_no").alias("jibeon"),
        "rd_nm",
        format_house_number("bd_ma_no", "bd_sb_no").alias("road_no"),
        lpad("zip_cd", 5, "0").alias("post_cd"),
    )
    return latest.withColumn(
        "com_addr", concat_ws(",", *_CITY_KEY, *_LOT_KEY, *_ROAD_KEY, "post_cd")
    )


def match_with_register(queue: DataFrame, register: DataFrame) -> DataFrame:
    """Match addresses from :func:`build_search_queue` to candidate buildings from :func:`get_latest_buildings`.

    A candidate must match the address's province and city, and either its road and number or its
    neighbourhood and lot must appear as a bigram (two consecutive words) in the address. The address
    resolves if all candidates share a parcel.

    Addresses are never joined to individual buildings. Buildings that match any bigram are
    pre-aggregated by road address, by lot and by both. Candidates are then counted by
    inclusion-exclusion: road matches plus lot matches minus their overlap.
    """
    addresses = materialize(
        queue.select("src_adrs", words("search_text").alias("words"))
    )
    bigrams = array_distinct(
        transform("words", lambda _, index: F.slice("words", index + 1, 2))
    )
    address_bigrams = addresses.withColumn("pair", explode(bigrams))

    match_keys = create_map(
        lit("road"), array(*_ROAD_KEY), lit("lot"), array(*_LOT_KEY)
    )
    location_stats = materialize(
        register.select("*", explode(match_keys).alias("way", "pair"))
        .join(
            prepare_lookup(materialize(address_bigrams.select("pair").distinct())),
            "pair",
            "semi",
        )
        .groupBy(*_CITY_KEY, *_ROAD_KEY, *_LOT_KEY, "way", "pair")
        .agg(
            count("*").alias("cnt"),
            F.min("bd_mng_no").alias("least"),
            F.max("bd_mng_no").alias("greatest"),
        )
    )
    agg_exprs = [
        F.sum("cnt").alias("cnt"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    ]
    bigram_stats = location_stats.groupBy(*_CITY_KEY, "way", "pair").agg(*agg_exprs)

    in_province = col("sd_nm").startswith(get("words", 0))
    in_city = size(array_except(words("sgg_nm", " "), "words")) == 0
    matches = materialize(
        address_bigrams.join(prepare_lookup(bigram_stats), "pair")
        .filter(in_province & in_city)
        .drop("words")
    )

    def select_matches(match_type: str, key_columns: list[str]) -> DataFrame:
        key_exprs = (
            col("pair")[index].alias(name) for index, name in enumerate(key_columns)
        )
        return matches.filter(col("way") == match_type).select(
            "src_adrs", *_CITY_KEY, *key_exprs
        )

    overlap_correction = (
        select_matches("road", _ROAD_KEY)
        .join(select_matches("lot", _LOT_KEY), ["src_adrs", *_CITY_KEY])
        .join(
            prepare_lookup(location_stats.filter(col("way") == "road")),
            [*_CITY_KEY, *_ROAD_KEY, *_LOT_KEY],
        )
        .select("src_adrs", (-col("cnt")).alias("cnt"))
    )
    candidates = (
        union_by_name(addresses.select("src_adrs"), matches, overlap_correction)
        .groupBy("src_adrs")
        .agg(*agg_exprs)
    )
    return candidates.select(
        "src_adrs",
        zeroifnull("cnt").alias("candidate_cnt"),
        when(parcel("least") == parcel("greatest"), col("least")).alias("bd_mng_no"),
    )
