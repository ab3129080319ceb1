"""Column expressions shared by the operators."""

from adscope.functions.columns import (
    DEFAULT_PREFIX,
    LISTED_SELLERS,
    OWNED_EXCHANGE_ID,
    OWNED_SELLER_ID,
    day_of,
    end_of_day,
    epoch_micros,
    first_ad_id,
    first_device,
    hours_between_floor,
    in_period,
    is_impression,
    is_owned_inventory,
    minutes_crossed,
    not_true,
    request_number,
    seconds_crossed,
    ts,
)

__all__ = [
    "DEFAULT_PREFIX", "LISTED_SELLERS", "OWNED_EXCHANGE_ID", "OWNED_SELLER_ID",
    "day_of", "end_of_day", "epoch_micros", "first_ad_id", "first_device",
    "hours_between_floor", "in_period", "is_impression", "is_owned_inventory",
    "minutes_crossed", "not_true", "request_number", "seconds_crossed", "ts",
]
