SELECT *
FROM {{events}} e
ANTI JOIN {{all_rejections}} r ON e.tracking_id IS NOT DISTINCT FROM r.tracking_id
