WITH active AS (
    SELECT reviewer_id, year(review_date) AS active_year,
        min(year(review_date)) OVER (PARTITION BY reviewer_id) AS first_year
    FROM reviews
    WHERE reviewer_id IS NOT NULL AND review_date IS NOT NULL
),
cohorts AS (SELECT first_year, count(DISTINCT reviewer_id) AS cohort_size FROM active GROUP BY ALL)
SELECT first_year::INTEGER AS cohort_year, (active_year - first_year)::INTEGER AS years_since,
    count(DISTINCT reviewer_id) AS active_reviewers, cohort_size, active_reviewers / cohort_size AS retention
FROM active JOIN cohorts USING (first_year)
GROUP BY first_year, active_year, cohort_size
