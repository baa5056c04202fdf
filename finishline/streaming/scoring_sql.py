"""DuckDB reference query for the score monitor's output after all input is processed."""

from finishline.plans.shared_sql import CONFUSION_CELLS, SCORE

DAILY_SCORES = f"""
SELECT changed_at::DATE AS change_date, count(*) AS n_scored, avg(score) AS mean_score,
    {CONFUSION_CELLS}, (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy
FROM (SELECT DISTINCT *, {SCORE} AS score FROM learner_updates
    WHERE changed_at IS NOT NULL AND ndays_act >= 0 AND nevents >= 0 AND isfinite(e_value))
GROUP BY 1"""
