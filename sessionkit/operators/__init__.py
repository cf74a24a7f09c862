"""DataFrame operators: interval merging, gap sessions, numbering, nesting, runs, top-k."""

from sessionkit.operators.intervals import merge_intervals
from sessionkit.operators.nested import collect_sessions, flatten_sessions
from sessionkit.operators.ordering import global_row_number
from sessionkit.operators.sessions import (gap_session_table, interleaved_session_numbers,
                                           label_gap_sessions, number_sessions)

__all__ = ["merge_intervals", "collect_sessions", "flatten_sessions", "global_row_number",
           "gap_session_table", "interleaved_session_numbers",
           "label_gap_sessions", "number_sessions"]
