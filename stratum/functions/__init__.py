"""Column expressions: every function returns a Spark ``Column``."""

from stratum.functions.dates import date_parts, date_shift, month_label
from stratum.functions.keys import hash_key, surrogate_key
from stratum.functions.logic import (TRUTHY, any_null, classify, is_truthy, multiply,
                                     null_safe_equal, price_band, safe_ratio)
from stratum.functions.parse import (cast_strict, from_epoch, parse_bool, parse_timestamp,
                                     try_date, try_id, try_number, try_whole_number)
from stratum.functions.text import (clean_email, normalize_text, null_tokens, recode,
                                    replace_text, split_list, title_case, trim_upper)

__all__ = [
    "any_null", "cast_strict", "classify", "clean_email", "date_parts", "date_shift",
    "from_epoch", "hash_key", "is_truthy", "month_label", "multiply", "normalize_text",
    "null_safe_equal", "null_tokens", "parse_bool", "parse_timestamp", "price_band",
    "recode", "replace_text", "safe_ratio", "split_list", "surrogate_key", "title_case",
    "trim_upper", "try_date", "try_id", "try_number", "try_whole_number", "TRUTHY",
]
