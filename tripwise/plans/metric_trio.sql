-- F1 at 0.5, ROC area and average precision of drv_01 for class 1.
WITH s AS (
    SELECT (CASE WHEN drv_01 = -1 THEN 0e0 ELSE drv_01 END) AS t, sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS pos,
           sum(CASE WHEN target = 1 THEN 0 ELSE 1 END) AS neg
    FROM policies GROUP BY 1
),
cum AS (
    SELECT *, sum(pos) OVER (ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos,
              sum(neg) OVER (ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_neg
    FROM s
),
tot AS (SELECT sum(pos) AS p, sum(neg) AS n, sum(neg * (cum_pos - pos / 2e0)) AS area FROM cum),
c AS (
    SELECT count(*) FILTER (WHERE (CASE WHEN drv_01 = -1 THEN 0e0 ELSE drv_01 END) >= 0.5 AND target = 1) AS tp,
           count(*) FILTER (WHERE (CASE WHEN drv_01 = -1 THEN 0e0 ELSE drv_01 END) >= 0.5 AND target <> 1) AS fp,
           count(*) FILTER (WHERE (CASE WHEN drv_01 = -1 THEN 0e0 ELSE drv_01 END) < 0.5 AND target <> 1) AS tn,
           count(*) FILTER (WHERE (CASE WHEN drv_01 = -1 THEN 0e0 ELSE drv_01 END) < 0.5 AND target = 1) AS fn
    FROM policies
),
pr AS (SELECT coalesce(tp / nullif(tp + fp, 0), 0e0) AS p_, coalesce(tp / nullif(tp + fn, 0), 0e0) AS r_ FROM c),
ap AS (SELECT sum(pos * cum_pos / (cum_pos + cum_neg)) AS s_ FROM cum)
SELECT CASE WHEN p_ + r_ = 0 THEN 0e0 ELSE 2 * p_ * r_ / (p_ + r_) END AS f1,
       area / (p * n) AS roc_auc, s_ / p AS pr_auc
FROM pr, tot, ap
