SELECT *
FROM (
  SELECT project, user_id, id,
         least(last_activity_at, updated_at) < created_at AS ends_before_start,
         updated_at < last_activity_at AS updated_before_activity,
         (SELECT count(*)
          FROM user_sessions AS o
          WHERE o.project = s.project AND o.user_id = s.user_id AND o.id <> s.id
            AND greatest(o.created_at, s.created_at) <= least(o.updated_at, s.updated_at)
         ) AS n_overlaps
  FROM user_sessions AS s
)
WHERE ends_before_start OR updated_before_activity OR n_overlaps > 0
