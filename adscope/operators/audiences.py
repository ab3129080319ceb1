"""Device audiences of the three measurable sources, and the v1 universe.

A device is measurable when its TV reported hardware, it was served an ad on
owned inventory, or it opened an app.  Each source yields an audience (a set
of device ids) for a period and country; the universe is their union.

Every branch first reduces the fact table to its distinct join keys (tokens
or ad ids) before touching the identity map, so the device-sized join sees
one row per key instead of one per event, and a token that sends a third of
all events costs one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscope.functions.columns import (
    OWNED_EXCHANGE_ID,
    OWNED_SELLER_ID,
    first_ad_id,
    first_device,
    in_period,
    is_impression,
    is_owned_inventory,
)

V1 = "v1"
V2 = "v2"


def _resolve_tokens(tokens: DataFrame, id_map: DataFrame, mode: str) -> DataFrame:
    """Device ids of distinct ``hardware_token`` rows through ``id_map``.

    ``v1`` keeps an unmatched token as a null device; ``v2`` drops it.
    """
    if mode not in (V1, V2):
        raise ValueError(f"mode must be {V1!r} or {V2!r}, not {mode!r}")
    how = "left" if mode == V1 else "inner"
    m = id_map.select("hardware_token", "device_id").filter(F.col("hardware_token").isNotNull())
    return tokens.join(m, "hardware_token", how).select("device_id").distinct()


def _period_country(df: DataFrame, start, end, country: str, country_col: str) -> DataFrame:
    return df.filter(in_period("partition_ts", start, end) & (F.col(country_col) == F.lit(country)))


def hardware_device_audience(
    hardware: DataFrame, id_map: DataFrame, start, end, country: str, mode: str = V1
) -> DataFrame:
    """Devices whose TV hardware reported in the period and country.

    ``id_map`` is the deduplicated map for ``v1`` and the raw map for ``v2``.
    """
    tokens = _period_country(hardware, start, end, country, "partition_country").select(
        "hardware_token"
    ).distinct()
    return _resolve_tokens(tokens, id_map, mode)


def app_open_device_audience(
    app_opens: DataFrame, raw_map: DataFrame, start, end, country: str, mode: str = V1
) -> DataFrame:
    """Devices that opened any app, resolved through the raw identity map.

    The raw map is used because app opens carry the upper-case hardware id's
    token, which the deduplicated map may have dropped.
    """
    tokens = _period_country(app_opens, start, end, country, "partition_country").select(
        "hardware_token"
    ).distinct()
    return _resolve_tokens(tokens, raw_map, mode)


def owned_impressions(
    deliveries: DataFrame,
    start,
    end,
    country: str,
    exchange_id: int = OWNED_EXCHANGE_ID,
    seller_id: str = OWNED_SELLER_ID,
) -> DataFrame:
    """Undropped impressions on owned inventory in the period and country."""
    return deliveries.filter(
        in_period("partition_ts", start, end)
        & is_impression()
        & is_owned_inventory(exchange_id, seller_id)
        & (F.col("device_country") == F.lit(country))
    )


def delivery_device_audience(
    deliveries: DataFrame,
    dedup_map: DataFrame | None,
    start,
    end,
    country: str,
    exchange_id: int = OWNED_EXCHANGE_ID,
    seller_id: str = OWNED_SELLER_ID,
) -> DataFrame:
    """Devices served an undropped impression on owned inventory.

    The device is the first element of ``device_ids``.  With ``dedup_map``
    (the v1 rule), a delivery without one falls back to the device of the map
    row whose ad id equals the first entry of ``ad_ids``; without a map (the
    v2 rule) it yields null.  Only the deliveries that need the fallback are
    joined with the map, after reducing them to distinct ad ids.
    """
    keys = owned_impressions(deliveries, start, end, country, exchange_id, seller_id).select(
        first_device().alias("first_device"), first_ad_id().alias("first_ad_id")
    )
    if dedup_map is None:
        return keys.select(F.col("first_device").alias("device_id")).distinct()
    return resolve_delivery_devices(keys, dedup_map).distinct()


def resolve_delivery_devices(keys: DataFrame, dedup_map: DataFrame) -> DataFrame:
    """Replace ``first_device, first_ad_id`` by ``device_id`` (v1 rule).

    Rows are reduced to distinct keys, then joined once with the map on a
    tagged key: rows with a first device carry ``(true, device)``, which no
    map row has, and keep their device; the rest carry ``(false, ad id)``
    and take the mapped device.  One scan of the facts feeds both cases,
    and no key is null, so no shuffle partition collects the direct rows.
    Other columns of ``keys`` are kept.
    """
    extra = [c for c in keys.columns if c not in ("first_device", "first_ad_id")]
    direct = F.col("first_device").isNotNull()
    tag = F.struct(
        direct.alias("direct"),
        F.when(direct, F.col("first_device")).otherwise(F.col("first_ad_id")).alias("id"),
    )
    left = keys.select(*extra, "first_device", tag.alias("k")).distinct()
    m = dedup_map.filter(F.col("ad_id").isNotNull()).select(
        F.struct(F.lit(False).alias("direct"), F.col("ad_id").alias("id")).alias("k"),
        F.col("device_id").alias("mapped"),
    )
    return left.join(m, "k", "left").select(
        *extra, F.coalesce("first_device", "mapped").alias("device_id")
    )


def delivery_device_audience_direct(
    deliveries: DataFrame, start, end, country: str,
    exchange_id: int = OWNED_EXCHANGE_ID, seller_id: str = OWNED_SELLER_ID,
) -> DataFrame:
    """The v2 delivery audience: only each delivery's own first device id."""
    return delivery_device_audience(deliveries, None, start, end, country, exchange_id, seller_id)


def device_universe_v1(
    hardware: DataFrame,
    deliveries: DataFrame,
    app_opens: DataFrame,
    raw_map: DataFrame,
    dedup_map: DataFrame,
    start,
    end,
    country: str,
    exchange_id: int = OWNED_EXCHANGE_ID,
    seller_id: str = OWNED_SELLER_ID,
) -> DataFrame:
    """The v1 universe: hardware, owned-delivery and app-open devices.

    Hardware and deliveries resolve through ``dedup_map`` with left joins,
    app opens through ``raw_map``.  A null device appears once if any branch
    yields one; consumers never match or count it.
    """
    hw = hardware_device_audience(hardware, dedup_map, start, end, country, V1)
    dl = delivery_device_audience(deliveries, dedup_map, start, end, country, exchange_id, seller_id)
    ao = app_open_device_audience(app_opens, raw_map, start, end, country, V1)
    return hw.unionByName(dl).unionByName(ao).distinct()


def restrict_to_universe(df: DataFrame, universe: DataFrame, key: str = "device_id") -> DataFrame:
    """Rows of ``df`` whose ``key`` is a device of ``universe``; null never matches."""
    u = universe.select(F.col("device_id").alias(key)).filter(F.col(key).isNotNull())
    return df.join(u, key, "left_semi")
