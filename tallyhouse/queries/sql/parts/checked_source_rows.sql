-- Every source row with the end of its load window, and whether it breaks a constraint by itself.
SELECT *,
       time_bucket(INTERVAL 10 MINUTE, coalesce(updated_at, created_at)) + INTERVAL 10 MINUTE
         AS batch_end,
       length(coalesce(page_name, event_name)) > 50
         OR (entity = 'events' AND page_id NOT IN (SELECT id FROM site_pages)) AS faulty
FROM (${multi_project_union})
