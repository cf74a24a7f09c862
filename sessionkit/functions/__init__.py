"""Column expressions shared by the operators."""

from sessionkit.functions.time import epoch_second, utc_date, utc_instant, floor_div, hour_start
from sessionkit.functions.keys import session_key, text_key

__all__ = ["epoch_second", "utc_date", "utc_instant", "floor_div", "hour_start", "session_key", "text_key"]
