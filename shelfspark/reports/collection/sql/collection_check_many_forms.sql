WITH forms AS (
    SELECT * REPLACE (
               coalesce([code FOR code IN status IF code <> ''], []) AS status,
               coalesce([code FOR code IN branch IF code IS NOT NULL], []) AS branch,
               coalesce([code FOR code IN location IF code IS NOT NULL], []) AS location,
               coalesce([code FOR code IN media IF code IS NOT NULL], []) AS media),
           coalesce(old_and_out_limit, 10) AS published_years, coalesce(inactive_limit, 36) AS idle_months,
           coalesce(old_but_active_limit, 10) AS owned_years, coalesce(heavy_use_limit, 100) AS checkouts,
           coalesce(constant_use_limit, 15) AS per_year
    FROM collection_forms
    WHERE published_years BETWEEN 1 AND 50 AND idle_months BETWEEN 1 AND 120
      AND owned_years BETWEEN 1 AND 50 AND checkouts BETWEEN 1 AND 300 AND per_year BETWEEN 1 AND 50
), aged AS (
    SELECT c.*, r AS report, coalesce(c.cumulativehistory, 0)::BIGINT AS circs,
           DATE '2019-01-07' - c.creationdate::DATE AS days_owned,
           DATE '2019-01-07' - r.last_circ::DATE AS days_idle,
           DATE '2019-01-07' - make_date(if(regexp_full_match(r.publishingdate, '[0-9]{4}'),
                                            try_cast(r.publishingdate AS INT), 2009), 1, 1) AS days_old,
           date_diff('microsecond', c.creationdate, TIMESTAMP '2019-01-07')::HUGEINT AS age
    FROM {{collection_check}} r JOIN copies c ON c.item = coalesce(r.item, '')
)
SELECT form_id, report.* EXCLUDE (flag),
       CASE
           WHEN heavy_use_flag IS NOT FALSE AND circs > checkouts THEN 'heavy_use'
           WHEN constant_use_flag IS NOT FALSE AND days_owned > 0 AND circs * 365 > per_year * days_owned
               THEN 'constant_use'
           WHEN old_and_out_flag IS NOT FALSE AND report.status ILIKE '%checked out%'
               AND days_old > 365 * published_years THEN 'old_and_out'
           WHEN old_but_active_flag IS NOT FALSE AND days_idle * 12 <= 365 * idle_months
               AND days_owned > 365 * owned_years THEN 'old_but_active'
           WHEN inactive_flag IS NOT FALSE AND coalesce(days_idle, days_owned) * 12 > 365 * idle_months
               THEN if(days_idle IS NULL AND circs < 1, 'never_borrowed', 'inactive')
       END AS flag
FROM forms f, aged c
WHERE (f.status = [] OR c.status IN f.status) AND (f.branch = [] OR c.branch IN f.branch)
  AND (f.location = [] OR c.location IN f.location) AND (f.media = [] OR c.media IN f.media)
  AND (creationdate_from IS NULL OR c.creationdate >= creationdate_from)
  AND (creationdate_to IS NULL OR c.creationdate < creationdate_to)
  AND (statusdate_from IS NULL OR c.statusdate >= statusdate_from)
  AND (statusdate_to IS NULL OR c.statusdate < statusdate_to)
  AND (editdate_from IS NULL OR c.editdate >= editdate_from)
  AND (editdate_to IS NULL OR c.editdate < editdate_to)
  AND (old_and_out_filter IS NOT TRUE
       OR c.status IN ('C', 'CT', 'H', 'IH') AND days_old >= 365 * published_years
          AND regexp_full_match(report.publishingdate, '[1-9][0-9]{3}'))
  AND (inactive_filter IS NOT TRUE OR c.statusdate <= DATE '2019-01-07' - 30 * idle_months)
  AND (old_but_active_filter IS NOT TRUE OR c.creationdate <= DATE '2019-01-07' - 365 * owned_years)
  AND (heavy_use_filter IS NOT TRUE OR c.cumulativehistory >= checkouts)
  AND (constant_use_filter IS NOT TRUE
       OR age > 0 AND c.cumulativehistory::HUGEINT * 365 * 86400 * 1000000 >= per_year * age)
