"""DuckDB reference queries for the revision jobs, as full rebuilds from the revised flights."""

from flightlens.plans.common_sql import FLIGHTS_CTE, UPDATES_CTE, links
from flightlens.plans.dashboard_sql import airport_totals_cte

LATEST_REVISIONS_CTE = f"""{UPDATES_CTE},
winners AS (
    SELECT DISTINCT ON (flight_id) * FROM updates ORDER BY revised_at DESC, update_id DESC
)"""

_REVISED_CTE = f"""{FLIGHTS_CTE}, {LATEST_REVISIONS_CTE},
revised AS (
    SELECT *, NULL::BIGINT AS applied_update_id FROM flights ANTI JOIN winners USING (flight_id)
    UNION ALL
    SELECT * EXCLUDE (update_id, revised_at, withdrawn), update_id
    FROM winners WHERE withdrawn IS NOT TRUE
)"""

REVISED_FLIGHTS = f"WITH {_REVISED_CTE} SELECT * FROM revised"

REVISED_LINKS = f"WITH {_REVISED_CTE}, {links('revised')} SELECT * FROM links"

REVISED_AIRPORT_REPORT = f"""
WITH {_REVISED_CTE}, {airport_totals_cte("revised", "airline")}
SELECT * EXCLUDE (total_delay_minutes) FROM sides WHERE airport IS NOT NULL AND airline IS NOT NULL
"""
