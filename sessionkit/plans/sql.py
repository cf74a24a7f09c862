"""Building blocks of the DuckDB reference SQL used to check the plans.

``SESSIONS_300`` defines the CTEs ``ev`` (bindable events with their whole
epoch second) and ``sessions`` (one row per 300-second gap session), the
textbook lag/running-sum formulation that the Spark plans must agree with.
Running sums use a RANGE frame so that repeated deliveries (peers in the
order) share one session whatever order the engine gives them.
"""

def events_cte(source: str = "shop_events", name: str = "ev") -> str:
    return f"""{name} AS (
  SELECT *, CAST(floor(epoch_us(event_time) / 1000000) AS BIGINT) AS sec
  FROM {source}
  WHERE user_id IS NOT NULL AND category IS NOT NULL AND event_time IS NOT NULL
)"""


EVENTS_CTE = events_cte()


def sessions_cte(gap: int = 300, source: str = "shop_events", suffix: str = "") -> str:
    """CTEs ev, flagged, numbered and sessions (each name followed by ``suffix``)."""
    body = events_cte(source) + f""",
flagged AS (
  SELECT *, CASE WHEN sec - lag(sec) OVER (PARTITION BY user_id, category
                                           ORDER BY event_time, event_id) <= {gap}
                 THEN 0 ELSE 1 END AS is_new
  FROM ev
), numbered AS (
  SELECT *, sum(is_new) OVER (PARTITION BY user_id, category ORDER BY event_time, event_id
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq
  FROM flagged
), sessions AS (
  SELECT user_id, category, seq, min(event_time) AS session_start, max(event_time) AS session_end,
         count(*) AS n_events, max(sec) - min(sec) + 1 AS duration_s, min(sec) AS start_sec
  FROM numbered GROUP BY user_id, category, seq
)"""
    if suffix:
        for name in ("flagged", "numbered", "sessions"):
            body = body.replace(name, name + suffix)
        body = body.replace("ev AS (", f"ev{suffix} AS (").replace("FROM ev\n", f"FROM ev{suffix}\n")
    return body


SESSIONS_300 = sessions_cte(300)

SESSION_ID_EXPR = ("strlen(user_id) || ':' || user_id || '|' || strlen(category) || ':' || category"
                   " || '|' || CAST(start_sec AS VARCHAR)")
