"""Column functions shared by the operators, and their SQL registrations."""

from tickwright.functions.columns import (
    change, change_percent, epoch_ms_to_timestamp, json_epoch_ms, json_number,
    number_text, stat_key, utc_day_of_epoch_ms, utc_day_of_timestamp, zoned_day_of_epoch_ms,
)
