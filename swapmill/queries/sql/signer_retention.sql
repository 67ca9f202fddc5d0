WITH weeks AS (
    SELECT origin, week, min(week) OVER (PARTITION BY origin) AS cohort_week
    FROM (SELECT DISTINCT origin, date_trunc('week', block_date)::DATE AS week
          FROM ${swaps} WHERE origin IS NOT NULL)
), cohorts AS (SELECT cohort_week, count(DISTINCT origin) AS cohort_size FROM weeks GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS active_signers,
       cohort_size, active_signers / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week, cohort_size
