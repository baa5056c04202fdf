"""DuckDB reference queries for the change-feed streams' output after all input is processed."""

from finishline.plans.enrolments_sql import LATEST_UPDATES
from finishline.plans.shared_sql import COMPLETION_RATE, OUTCOME_COUNTS

CURRENT_ENROLMENTS = LATEST_UPDATES

COURSE_OUTCOMES = f"""
SELECT course_id, {OUTCOME_COUNTS}, count(*) - dropout - completed AS undecided, {COMPLETION_RATE}
FROM ({LATEST_UPDATES}) WHERE ndays_act >= 0 AND nevents >= 0 GROUP BY course_id"""
